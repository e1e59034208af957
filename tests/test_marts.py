"""Gold marts against reference SQL on the stored tables, plus estimate bounds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from forumlake.operators.ranking import top_ranks
from forumlake.plans import marts as P
from tests.oracle import assert_same, duck_rows

EXACT = [
    "stage_posts",
    "explode_post_tags",
    "top_tags_exact",
    "tag_ranking",
    "tag_trends",
    "monthly_top_tags",
    "gold_posts_users_mart",
    "tag_engagement",
    "top_users_by_tag",
    "tags_by_location",
    "monthly_active_authors",
    "user_signups_monthly",
    "user_engagement",
    "user_demographics",
    "activity_drilldown",
    "orphaned_posts_check",
    "duplicate_post_ids",
    "author_retention",
    "related_tags",
    "tag_author_overlap",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_mart_matches_reference_sql(spark, data_root, folder, name):
    data = os.path.join(data_root, folder)
    assert_same(getattr(P, name)(spark, data), data, getattr(P, name.upper() + "_SQL"))


@pytest.mark.parametrize(
    "name,sql,col", [("gold_top_tags_mart", "TOP_TAGS_EXACT_SQL", "tags_count"), ("tag_authors_approx", "TAG_AUTHORS_APPROX_SQL", "authors")]
)
def test_estimates_within_bounds(spark, sf001, name, sql, col):
    est = {r[0]: r[1] for r in getattr(P, name)(spark, sf001).collect()}
    _, rows = duck_rows(sf001, getattr(P, sql))
    exact = {r[0]: r[1] for r in rows}
    assert set(est) == set(exact)
    errors = [abs(est[t] - exact[t]) / exact[t] for t in exact if exact[t] > 0]
    assert all(est[t] == 0 for t in exact if exact[t] == 0)
    assert max(errors) <= 0.25
    assert sum(e <= 0.15 for e in errors) >= 0.99 * len(errors)


def test_top_tags_ordering(spark, sf001):
    rows = P.top_tags_exact(spark, sf001).collect()
    keys = [(-r.tags_count, r.tag_exploded) for r in rows]
    assert keys == sorted(keys)


def _brute_ranks(rows, k):
    out = set()
    for g, item, v in rows:
        greater = sum(1 for g2, _, v2 in rows if g2 == g and v2 > v)
        if greater + 1 <= k:
            out.add((g, item, v, greater + 1))
    return out


def test_top_ranks_matches_brute_force(spark):
    # Invented groups with ties, a hot group and a singleton.
    rows = [("a", i, v) for i, v in enumerate([5, 5, 4, 3, 3, 3, 1, 1])] + [("b", 0, 2), ("hot", 0, 9)]
    rows += [("hot", i, 7) for i in range(1, 40)]
    df = spark.createDataFrame(rows, "g string, item int, v int")
    for k in (1, 2, 3, 5):
        got = {tuple(r) for r in top_ranks(df, ["g"], "v", k, "rank").select("g", "item", "v", "rank").collect()}
        assert got == _brute_ranks(rows, k)
        flat = [("all", i, v) for _, i, v in rows]
        glob = {("all", r.item, r.v, r.rank) for r in top_ranks(df.select("item", "v"), [], "v", k, "rank").collect()}
        assert glob == _brute_ranks([("all", i, v) for _, i, v in rows], k) or glob == _brute_ranks(flat, k)


def test_tag_counts_plan_prunes_columns(spark, sf001):
    plan = P.top_tags_exact(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Body" not in plan and "Tags" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_wide_mart_columns(spark, sf001):
    df = P.gold_posts_users_mart(spark, sf001)
    assert len(df.columns) == 35 and df.columns[4] == "PostCreationDate" and df.columns[27] == "UserCreationDate"
    assert df.count() >= spark.read.parquet(os.path.join(sf001, "posts.parquet")).count()
    assert df.where(F.col("OwnerUserId").isNull() & F.col("Id").isNotNull()).count() == 0


def test_estimated_counts_are_close_for_every_tag(spark, sf001):
    from forumlake.operators.marts import estimate_distinct
    from forumlake.plans import inputs

    pairs = inputs.staged_posts(spark, sf001).select("PostId", F.explode("TagsArray").alias("tag_exploded"))
    est = {r[0]: r[1] for r in estimate_distinct(pairs, "tag_exploded", "PostId", "n").collect()}
    exact = {r[0]: r[1] for r in pairs.groupBy("tag_exploded").agg(F.count_distinct("PostId")).collect()}
    assert set(est) == set(exact)
    assert max(abs(est[t] - exact[t]) / max(exact[t], 1) for t in exact) <= 0.1


@pytest.mark.parametrize("name", ["gold_posts_users_mart", "tags_by_location", "user_demographics"])
def test_join_marts_with_hot_key_splitting(spark, sf001, name):
    # Small limits force the split path: NULL owners, broadcast hot authors, shuffled rest.
    spark.conf.set("forumlake.broadcast.maxBytes", "10")
    try:
        assert_same(getattr(P, name)(spark, sf001), sf001, getattr(P, name.upper() + "_SQL"))
    finally:
        spark.conf.unset("forumlake.broadcast.maxBytes")
