"""Source mixing with missing and repeated ids, and draws from very many blocks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumlake.llm import mixing


@pytest.mark.parametrize("doc_id", [None, 2**60 + 1])
def test_documents_without_ids_of_their_own_meet_the_target(spark, doc_id):
    rows = [(doc_id if i % 50 else 2**60 + 3, f"w{i} " * 400, "ab"[i % 2]) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.taken_words(documents).collect()
    for target in {r.target for r in taken}:
        assert abs(sum(r.taken for r in taken if r.target == target) - target) <= 2 * mixing.BLOCK
    blocks = mixing.mixed_blocks(documents)
    assert {r.doc_id for r in blocks.collect()} == {doc_id, 2**60 + 3}
    words = blocks.select(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0]
    assert words == sum(r.taken for r in taken)


def test_draws_follow_the_hypergeometric_distribution():
    rng = np.random.default_rng(5)
    for marked, others, take in ((30, 70, 20), (5, 3, 6), (1000, 10, 500)):
        own = [mixing.draw_marked(marked, others, take, rng) for _ in range(20_000)]
        library = rng.hypergeometric(marked, others, take, 20_000)
        shares = [np.bincount(x, minlength=take + 1) / 20_000 for x in (own, library)]
        assert np.abs(shares[0] - shares[1]).max() < 0.02


def test_shards_of_very_many_blocks_vary_as_if_shuffled():
    quotas = np.array([7 * 10**9, 10**9, 0, 5])
    parts = mixing.split(quotas, 64, np.random.default_rng(1))
    assert (parts.sum(axis=0) == quotas).all() and (parts >= 0).all()
    expected = quotas[1] / 64
    spread = (expected * 7 / 8) ** 0.5
    off = np.abs(parts[:, 1] - expected) / spread
    assert 0.3 < off.mean() < 1.5 and off.max() < 6
