"""Questions and their answers against reference SQL, and expertise against a linear solver."""

from __future__ import annotations

import os

import numpy as np
import pytest

from forumlake.operators import threads as T
from forumlake.plans import threads as P
from forumlake.runtime import work_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["question_answers_mart", "tag_experts", "post_links_check"])
def test_thread_jobs_match_reference_sql(spark, data_root, folder, name):
    data = os.path.join(data_root, folder)
    assert_same(getattr(P, name)(spark, data), data, getattr(P, name.upper() + "_SQL"))


def test_expertise_solves_its_equations(spark):
    # Invented questions (type 1) and answers (type 2): id, type, parent, owner.
    # Person 5 answers but never asks, 6 only answers themselves, one owner is unknown.
    rows = [(i, 1, None, i % 4) for i in range(12)] + [(20 + i, 2, i % 12, (i * 7) % 5) for i in range(40)]
    rows += [(90, 2, 3, 5), (91, 1, None, 6), (92, 2, 91, 6), (93, 2, 3, None), (94, 2, 999, 7)]
    frame = spark.createDataFrame(rows, "Id long, PostTypeId long, ParentId long, OwnerUserId long")
    got = {r.OwnerUserId: r for r in T.expert_rank(frame, work_dir(spark, "test_experts")).collect()}
    asked = {i: owner for i, kind, _, owner in rows if kind == 1}
    pairs = [(asked[q], owner) for _, kind, q, owner in rows if kind == 2 and owner is not None and q in asked and asked[q] != owner]
    people = sorted({p for pair in pairs for p in pair})
    assert sorted(got) == people
    n = len(people)
    given, counts = np.zeros(n), np.zeros((n, n))
    for a, b in pairs:
        counts[people.index(b), people.index(a)] += 1
    received = counts.sum(axis=0)
    move = np.where(received > 0, counts / received.clip(1), 1 / n)
    expected = np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))
    given = counts.sum(axis=1)
    for i, p in enumerate(people):
        assert (got[p].answers_given, got[p].answers_received) == (given[i], received[i])
        assert abs(got[p].expertise - expected[i]) < 1e-3 * expected[i]


def test_no_answers_give_no_experts(spark):
    none = spark.createDataFrame([], "Id long, PostTypeId long, ParentId long, OwnerUserId long")
    assert T.expert_rank(none, work_dir(spark, "test_experts")).count() == 0
