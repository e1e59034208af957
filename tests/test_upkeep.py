"""Marts that follow their inputs equal marts built anew, and write only what changed."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from forumlake.operators.incremental import IncrementalLoader
from forumlake.operators.marts import posts_users_wide
from forumlake.operators.upkeep import PostsUsersMart, TagSketchMart
from forumlake.plans import inputs
from forumlake.plans import loads as L
from forumlake.plans import upkeep as P
from forumlake.runtime import work_dir
from forumlake.schemas import USER_FIELDS
from forumlake.sources.tables import VersionedTable

POSTS = "PostId bigint, CreationDate timestamp_ntz, LastActivityDate timestamp_ntz, Score bigint, OwnerUserId bigint"
T0 = dt.datetime(2024, 1, 1)


def _content(df):
    return Counter(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mart_equals_the_join_of_the_final_tables(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    whole = posts_users_wide(L.incremental_load_by_activity(spark, data), L.users_dump_upsert(spark, data))
    got = P.posts_users_mart_upkeep(spark, data)
    assert got.columns == whole.columns and _content(got) == _content(whole)


def test_mart_follows_each_change_and_leaves_other_rows_alone(spark):
    root = work_dir(spark, "test_mart")
    table = VersionedTable(spark, f"{root}/posts")
    loader = IncrementalLoader(table, cursor="LastActivityDate")

    def users(*rows):
        known = spark.createDataFrame(list(rows), "Id bigint, Reputation bigint")
        return known.select(*[F.col(c) if c in known.columns else F.lit(None).cast(t).alias(c) for c, t in USER_FIELDS])

    def posts(day, *rows):
        at = T0 + dt.timedelta(days=day)
        return spark.createDataFrame([(i, T0, at, score, owner) for i, score, owner in rows], POSTS)

    def added(mart):
        return spark.read.parquet(f"{mart.path}/{mart.runs()[-1].folder}").count()

    old = users((1, 10), (1, 10), (2, 20), (None, 5))
    loader.full_refresh(posts(0, (1, 0, 1), (2, 0, 2), (2, 0, 2), (3, 0, 7), (None, 0, 1), (None, 0, 1), (4, 0, None)))
    mart = PostsUsersMart(spark, f"{root}/mart")
    mart.follow_posts(table, old)
    assert _content(mart.read()) == _content(posts_users_wide(table.read(), old))
    loader.apply(posts(1, (2, 5, 2), (5, 5, 1), (None, 5, 1)), "one")
    mart.follow_posts(table, old)
    assert added(mart) == 5  # author 1 has two records
    mart.follow_posts(table, old)
    assert len(mart.runs()) == 2  # nothing new to follow
    assert _content(mart.read()) == _content(posts_users_wide(table.read(), old))
    new = users((1, 11), (2, 20), (7, 70), (None, 5))
    mart.follow_authors(users((1, 0), (7, 0)), table, new)
    assert added(mart) == 6  # posts 1, 3 and 5 and three rows without an id
    assert _content(mart.read()) == _content(posts_users_wide(table.read(), new))
    loader.apply(posts(2, (1, 9, 1)), "two")
    loader.apply(posts(3, (3, 9, None)), "three")
    PostsUsersMart(spark, mart.path).follow_posts(table, new)  # another process catches up on both
    assert _content(mart.read()) == _content(posts_users_wide(table.read(), new))
    loader.full_refresh(posts(4, (8, 1, 1)), "replaced")
    mart.follow_posts(table, new)
    assert [r.PostId for r in mart.read().collect()] == [8]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tag_mart_estimates_every_load(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    seen, exact = defaultdict(set), {}
    loads = [(0, inputs.staged_posts(spark, data))]
    versions = inputs.post_versions(spark, data)
    loads += [(b, L.extract_batch(versions, b)) for b in L.batch_ids(versions)]
    for batch, rows in loads:
        for r in rows.select("PostId", "TagsArray").collect():
            for tag in r.TagsArray or []:
                seen[tag] |= {r.PostId} - {None}
        exact |= {(batch, tag): len(ids) for tag, ids in seen.items()}
    got = {(r.batch_id, r.tag_exploded): r.tags_count for r in P.top_tags_mart_upkeep(spark, data).collect()}
    assert got.keys() == exact.keys()
    errors = sorted(abs(got[k] - n) / max(n, 1) for k, n in exact.items())
    assert errors[-1] <= 0.25 and errors[int(0.99 * len(errors)) - 1] <= 0.15


def test_loading_twice_changes_no_estimate(spark):
    mart = TagSketchMart(spark, work_dir(spark, "test_tag_mart"))
    rows = spark.range(3000).select(F.col("id").alias("PostId"), F.array(F.lit("a"), (F.col("id") % 7).cast("string")).alias("TagsArray"))
    for load in (0, 1):
        mart.add(load, rows)
    by_load = defaultdict(dict)
    for r in mart.read().collect():
        by_load[r["load"]][r.tag_exploded] = r.tags_count
    assert all(abs(by_load[1][t] - n) <= 0.03 * n for t, n in by_load[0].items()) and abs(by_load[1]["a"] - 3000) < 150
