"""Staging: tag parsing, post type labels and the staged layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from forumlake.functions import normalize_location, post_type_label, reputation_band, split_tags, week_start
from forumlake.operators.staging import join_post_types, post_type_dimension, stage_posts
from forumlake.schemas import POSTS_SCHEMA, STAGED_COLUMNS


def test_split_tags_edge_cases(spark):
    rows = [("|a|b|",), ("a|b",), ("|a||a|",), ("",), (None,), ("<a><b>",), ("| x |C++|",)]
    df = spark.createDataFrame(rows, "t string").select(split_tags("t").alias("a"))
    got = [r.a for r in df.collect()]
    assert got == [["a", "b"], ["a", "b"], ["a", "a"], [], None, ["<a><b>"], [" x ", "C++"]]


def test_split_tags_other_delimiter(spark):
    df = spark.createDataFrame([("a.b..c",)], "t string").select(split_tags("t", ".").alias("a"))
    assert df.first().a == ["a", "b", "c"]


def test_post_type_labels(spark):
    df = spark.createDataFrame([(1,), (2,), (11,), (16,), (17,), (None,)], "k bigint")
    got = [r.l for r in df.select(post_type_label("k").alias("l")).collect()]
    assert got == ["Question", "Answer", None, None, "CollectiveCollection", None]


def test_dimension_join_matches_lookup(spark):
    df = spark.createDataFrame([(1,), (5,), (11,), (None,)], "PostTypeId bigint")
    joined = join_post_types(df, post_type_dimension(spark)).orderBy(F.col("PostTypeId").asc_nulls_first())
    looked = df.select("PostTypeId", post_type_label("PostTypeId").alias("PostType")).orderBy(F.col("PostTypeId").asc_nulls_first())
    assert joined.collect() == looked.collect()
    assert post_type_dimension(spark).count() == 15


def _raw_row(**kw):
    row = {f.name: None for f in POSTS_SCHEMA.fields}
    row.update(kw)
    return tuple(row[f.name] for f in POSTS_SCHEMA.fields)


def test_stage_posts_keeps_rows_and_layout(spark):
    t = dt.datetime(2020, 1, 2, 3, 4, 5, 678000)
    rows = [
        _raw_row(Id=1, PostTypeId=1, CreationDate=t, Tags="|sql|c++|", Score=1, CommentCount=0),
        _raw_row(Id=1, PostTypeId=1, CreationDate=t, Tags="|sql|c++|", Score=1, CommentCount=0),
        _raw_row(Id=None, PostTypeId=11, Tags="", Score=0, CommentCount=0),
    ]
    raw = spark.createDataFrame(rows, POSTS_SCHEMA)
    staged = stage_posts(raw)
    assert staged.columns == STAGED_COLUMNS
    got = staged.orderBy(F.col("PostId").asc_nulls_last()).collect()
    assert len(got) == 3
    assert got[0].TagsArray == ["sql", "c++"] and got[0].PostType == "Question"
    assert got[2].PostId is None and got[2].TagsArray == [] and got[2].PostType is None


def test_location_and_band(spark):
    df = spark.createDataFrame([("  Lima ",), ("LIMA",), ("   ",), (None,), (" Zoë\t",)], "l string")
    assert [r.n for r in df.select(normalize_location("l").alias("n")).collect()] == ["lima", "lima", None, None, "zoë"]
    reps = spark.createDataFrame([(1,), (9,), (10,), (999,), (1000,), (10000,), (None,)], "r bigint")
    got = [r.b for r in reps.select(reputation_band("r").alias("b")).collect()]
    assert got == ["1-9", "1-9", "10-99", "100-999", "1000-9999", "10000+", None]


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 7, 7, 23, 0),), (dt.datetime(2024, 7, 8, 0, 0),)], "t timestamp_ntz")
    got = [r.w for r in df.select(week_start("t").alias("w")).collect()]
    assert got == [dt.datetime(2024, 7, 1), dt.datetime(2024, 7, 8)]


def test_dimension_join_is_broadcast(spark):
    df = spark.range(10).select(F.col("id").alias("PostTypeId"))
    plan = join_post_types(df, post_type_dimension(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_broadcast_hint_respects_measured_size(spark):
    from forumlake.runtime import broadcast_if_small

    small = spark.range(10)
    big = spark.range(10)
    left = spark.range(1000)
    hinted = left.join(broadcast_if_small(small, 10, spark, limit=100), "id")._jdf.queryExecution().optimizedPlan().toString()
    plain = left.join(broadcast_if_small(big, 1000, spark, limit=100), "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in hinted.lower() and "broadcast" not in plain.lower()


def test_catalog_table_replace_and_read(spark):
    from forumlake.runtime import work_dir
    from forumlake.sources.tables import read_table, save_as_table

    path = f"{work_dir(spark, 'test_catalog')}/marts_top_tags"
    first = spark.createDataFrame([("sql", 3)], "tag_exploded string, tags_count bigint")
    old = save_as_table(first, "test_marts_top_tags", path)
    second = spark.createDataFrame([("sql", 4), ("c++", 1)], "tag_exploded string, tags_count bigint")
    save_as_table(second, "test_marts_top_tags", path)
    assert spark.catalog.tableExists("test_marts_top_tags")
    assert sorted(map(tuple, read_table(spark, "test_marts_top_tags").collect())) == [("c++", 1), ("sql", 4)]
    assert [tuple(r) for r in old.collect()] == [("sql", 3)]  # a reader that began before still finds its files
    wider = read_table(spark, "test_marts_top_tags").withColumn("new", F.lit(1))
    assert save_as_table(wider, "test_marts_top_tags", path).columns == ["tag_exploded", "tags_count", "new"]
    spark.sql("DROP VIEW test_marts_top_tags")
