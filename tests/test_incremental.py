"""Merge, source reduction, the versioned run loop, restarts and partitioned loads."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forumlake.operators import incremental as I
from forumlake.operators.marts import posts_users_wide
from forumlake.operators.partitioned import PARTITION_COLUMN, PartitionedUpsertLoader
from forumlake.operators.staging import stage_posts
from forumlake.plans import inputs, pipeline
from forumlake.plans import loads as P
from forumlake.runtime import work_dir
from forumlake.sources.tables import VersionedTable
from tests.oracle import assert_same

SCHEMA = "PostId bigint, LastActivityDate timestamp_ntz, Score bigint, Title string"
T0 = dt.datetime(2024, 1, 1)


def _t(days):
    return T0 + dt.timedelta(days=days)


def test_merge_replaces_whole_rows_and_keeps_others(spark):
    target = spark.createDataFrame([(1, _t(0), 5, "old"), (1, _t(0), 5, "old"), (2, _t(1), 1, "keep"), (None, _t(0), 0, "n")], SCHEMA)
    source = spark.createDataFrame([(1, _t(2), None, None), (3, _t(2), 7, "new"), (None, _t(2), 1, "m")], SCHEMA)
    got = sorted(I.merge_upsert(target, source, "PostId", 3).collect(), key=lambda r: (r.PostId is None, r.PostId or 0, r.Title or ""))
    assert [(r.PostId, r.Score, r.Title) for r in got] == [(1, None, None), (2, 1, "keep"), (3, 7, "new"), (None, 1, "m"), (None, 0, "n")]


def test_merge_plan_broadcasts_measured_keys(spark):
    target = spark.range(1000).select(F.col("id").alias("PostId"), F.lit(T0).alias("LastActivityDate"), F.lit(1).cast("bigint").alias("Score"), F.lit("t").alias("Title"))
    source = spark.createDataFrame([(1, _t(2), 2, "x")], SCHEMA)
    plan = I.merge_upsert(target, source, "PostId", 1)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_reduce_source_tie_breaks(spark):
    rows = [
        (1, _t(1), 5, "a"),
        (1, _t(2), 1, "b"),
        (1, _t(2), 3, None),
        (1, _t(2), 3, "c"),
        (2, None, 9, "x"),
        (2, _t(0), 0, "y"),
        (None, _t(0), 0, "n"),
        (None, _t(0), 0, "n"),
        (None, _t(1), 0, "n"),
    ]
    got = I.reduce_source(spark.createDataFrame(rows, SCHEMA), "PostId").collect()
    keyed = {r.PostId: r for r in got if r.PostId is not None}
    assert keyed[1].Title == "c" and keyed[2].Title == "y"
    assert len([r for r in got if r.PostId is None]) == 2


def test_cursor_filter_is_pushed_to_the_scan(spark, sf001):
    versions = inputs.post_versions(spark, sf001)
    plan = I.cursor_filter(versions, "LastActivityDate", T0)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "LastActivityDate" in plan.split("PushedFilters")[1].split("]")[0]


def test_loader_null_mark_rerun_and_restart(spark):
    path = f"{work_dir(spark, 'test_loader')}/t"
    table = VersionedTable(spark, path)
    loader = I.IncrementalLoader(table, key="PostId", cursor="LastActivityDate")
    empty = spark.createDataFrame([], SCHEMA)
    loader.full_refresh(empty, "empty")
    assert loader.mark() is None
    batch = spark.createDataFrame([(1, _t(1), 1, "a"), (2, None, 1, "b")], SCHEMA)
    report = loader.apply(batch, "b1")
    assert report.wrote and report.rows_after == 2  # a NULL mark passes every row
    again = loader.apply(batch, "b1-again", once=False)
    assert not again.wrote and table.latest().version == 1
    # A run that is written but never committed stays invisible, and a new writer redoes it.
    later = spark.createDataFrame([(1, _t(5), 2, "a2")], SCHEMA)
    loader.prepare(later, "b2")
    fresh = I.IncrementalLoader(VersionedTable(spark, path), key="PostId", cursor="LastActivityDate")
    assert fresh.table.latest().version == 1 and fresh.mark() == _t(1)
    fresh.apply(later, "b2")
    assert fresh.apply(later, "b2") is None
    rows = sorted((r.PostId or 0, r.Title) for r in fresh.table.read().collect())
    assert rows == [(1, "a2"), (2, "b")]
    assert [r.Title for r in fresh.table.read(1).orderBy("Title").collect()] == ["a", "b"]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 6)), st.integers(0, 3)), max_size=12),
    st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 6)), st.integers(0, 3)), max_size=8),
)
def test_merge_properties(spark, target_rows, source_rows):
    def frame(rows):
        return spark.createDataFrame([(k, _t(d), d, str(d)) for k, d in rows], SCHEMA)

    target, source = frame(target_rows), I.reduce_source(frame(source_rows), "PostId")
    once = I.merge_upsert(target, source, "PostId")
    twice = I.merge_upsert(once, source, "PostId")
    def key(r):
        return (r.PostId is None, r.PostId or 0, r.Title)

    # Merging the same source again changes nothing but re-inserts its NULL-key rows.
    source_nulls = [r for r in source.collect() if r.PostId is None]
    expected_twice = sorted(once.collect() + source_nulls, key=key)
    assert sorted(twice.collect(), key=key) == expected_twice
    keys = {r.PostId for r in once.collect() if r.PostId is not None}
    assert keys == {k for k, _ in target_rows if k is not None} | {k for k, _ in source_rows if k is not None}


def test_partitioned_run_leaves_other_months_untouched(spark):
    loader = PartitionedUpsertLoader(spark, f"{work_dir(spark, 'test_partitioned')}/t", key="PostId", cursor="LastActivityDate")
    schema = "PostId bigint, CreationDate timestamp_ntz, LastActivityDate timestamp_ntz, Score bigint"
    start = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 5), _t(10), 1), (2, dt.datetime(2024, 2, 5), _t(11), 1), (3, None, _t(12), 1)], schema
    )
    loader.full_refresh(start)

    def listing():
        out = {}
        for root, _, files in os.walk(loader.table.path):
            for f in files:
                if f.endswith(".parquet"):
                    p = os.path.join(root, f)
                    out[p] = os.stat(p).st_mtime_ns
        return out

    before = listing()
    report = loader.apply(spark.createDataFrame([(2, dt.datetime(2024, 2, 5), _t(20), 9), (4, dt.datetime(2024, 2, 9), _t(21), 1)], schema), "b1")
    after = listing()
    jan = {p: m for p, m in before.items() if "2024-01" in p}
    assert jan and all(after.get(p) == m for p, m in jan.items())
    assert any("2024-02" in p for p in after if p not in before)
    assert report.updated_rows == 1 and report.inserted_rows == 1
    rows = sorted((r.PostId, r.Score) for r in loader.read().collect())
    assert rows == [(1, 1), (2, 9), (3, 1), (4, 1)]
    assert PARTITION_COLUMN not in loader.read().columns


def test_months_are_rewritten_once_for_many_runs(spark):
    loader = PartitionedUpsertLoader(spark, f"{work_dir(spark, 'test_fold')}/t")
    schema = "PostId bigint, CreationDate timestamp_ntz, LastActivityDate timestamp_ntz, Score bigint"
    stored = [(i, dt.datetime(2024, 1 + i % 4, 5), _t(0), 0) for i in range(400)] + [(None, None, _t(0), 0)]
    loader.full_refresh(spark.createDataFrame(stored, schema))
    # A post moves from March to June, one of January is edited; others stay.
    runs = [[(2, dt.datetime(2024, 6, 1), _t(1), 1)], [(4, dt.datetime(2024, 1, 5), _t(2), 1), (None, None, _t(2), 1)], [(2, dt.datetime(2024, 6, 1), _t(3), 2)]]
    reports = [loader.apply(spark.createDataFrame(rows, schema), str(i)) for i, rows in enumerate(runs)]
    for version, rows in enumerate(runs, 1):
        assert spark.read.parquet(loader.table.version_path(version)).count() == len(rows)
    assert [tuple(r.counts) for r in reports] == [(0, 1, 401), (1, 1, 402), (0, 1, 402)]
    expected = sorted([r for r in stored if r[0] not in (2, 4)] + [runs[1][0], runs[1][1], runs[2][0]], key=str)
    assert sorted(map(tuple, loader.read().collect()), key=str) == expected
    before = loader.table.manifest(0)
    assert loader.fold() == {"2024-01", "2024-03", "2024-06", "__null__"}
    assert loader.fold() == set()
    assert loader.table.manifest() == before | dict.fromkeys(["2024-01", "2024-03", "2024-06", "__null__"], 4)
    assert 2 not in [r.PostId for r in loader.table.open_run(4, {"2024-03"}).collect()]
    assert sorted(map(tuple, loader.read().collect()), key=str) == expected
    assert loader.mark() == _t(3)
    assert loader.apply(spark.createDataFrame([(4, dt.datetime(2024, 1, 5), _t(4), 3)], schema), "after").updated_rows == 1


LOADS = [
    "merge_upsert",
    "upsert_metrics",
    "upsert_schema_evolution",
    "dedupe_latest_version",
    "post_history_scd2",
    "silver_posts_load",
    "incremental_load_by_activity",
    "incremental_load_lookback",
    "incremental_load_audit",
    "snapshot_read",
    "rerun_same_extract",
    "silver_restart_after_stop",
    "gated_incremental_load",
    "partitioned_upsert",
    "silver_drift_report",
    "staged_change_feed",
]


@pytest.mark.parametrize("name", LOADS)
def test_loads_match_reference_sql(spark, data_root, name):
    data = os.path.join(data_root, "sf0.001")
    assert_same(getattr(P, name)(spark, data), data, getattr(P, name.upper() + "_SQL"))


def _rank(row, names):
    """Sort key of a row by the named columns, NULL lowest."""
    return [(row[c] is not None, row[c] if row[c] is not None else 0) for c in names]


def _content(rows):
    return Counter(repr(sorted(r.asDict().items())) for r in rows)


def test_audit_stands_with_its_commit(spark):
    table = VersionedTable(spark, f"{work_dir(spark, 'test_audit')}/t")
    loader = I.IncrementalLoader(table, cursor="LastActivityDate")
    loader.apply(spark.createDataFrame([(1, _t(0), 1, "a")], SCHEMA), "0")
    loader._publish(loader.prepare(spark.createDataFrame([(1, _t(1), 1, "b"), (2, _t(1), 1, "c")], SCHEMA), "1"))  # stopped right after its commit
    again = I.IncrementalLoader(VersionedTable(spark, table.path), cursor="LastActivityDate")
    again.apply(spark.createDataFrame([(1, _t(1), 1, "b")], SCHEMA), "2")
    rows = [(r.source, r.mark_before, r.inserted_rows, r.updated_rows, r.rows_after, r.wrote) for r in I.load_audit(again.table).collect()]
    assert rows == [("1", _t(0), 1, 1, 2, True), ("2", _t(1), 0, 0, 2, False)]


def test_sync_with_dump_deletes_what_the_dump_lacks(spark):
    table = VersionedTable(spark, f"{work_dir(spark, 'test_sync')}/t")
    rows = [(1, _t(0), 1, "same"), (2, _t(0), 1, None), (3, _t(0), 1, "gone"), (4, _t(0), 1, "twice"), (4, _t(0), 1, "twice"), (None, _t(0), 1, "n")]
    I.IncrementalLoader(table, cursor=None).full_refresh(spark.createDataFrame(rows, SCHEMA))
    dump = spark.createDataFrame([(1, _t(0), 1, "same"), (2, _t(0), 1, ""), (4, _t(0), 1, "twice"), (5, _t(0), 1, "new")], SCHEMA)
    changed = {tuple(r) for r in I.sync_with_dump(table, dump, "PostId", "dump").collect()}
    assert changed == {(2, "update", 1), (3, "delete", 1), (4, "update", 2), (5, "insert", 0)}
    assert _content(table.read().collect()) == _content(dump.collect())


@pytest.mark.parametrize("monthly", [False, True])
def test_mark_falls_when_its_row_is_replaced(spark, monthly):
    path = f"{work_dir(spark, 'test_mark')}/t"
    schema = "PostId bigint, CreationDate timestamp_ntz, LastActivityDate timestamp_ntz, Score bigint"
    options = {"cursor": "CreationDate", "lookback": dt.timedelta(days=60)}
    loader = PartitionedUpsertLoader(spark, path, **options) if monthly else I.IncrementalLoader(VersionedTable(spark, path), **options)
    loader.apply(spark.createDataFrame([(1, _t(0), _t(0), 0), (2, _t(200), _t(200), 0)], schema), "1")
    loader.apply(spark.createDataFrame([(2, _t(150), _t(201), 0)], schema), "2")
    # 60 days before the new mark of day 150, but not before the old one.
    loader.apply(spark.createDataFrame([(3, _t(100), _t(202), 0)], schema), "3")
    assert sorted(r.PostId for r in loader.table.read().collect()) == [1, 2, 3]
    assert loader.mark() == _t(150)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_load_does_not_depend_on_the_session_zone(spark, data_root, zone):
    data = os.path.join(data_root, "sf0.001")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_same(P.silver_posts_load(spark, data), data, P.SILVER_POSTS_LOAD_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_gated_load_keeps_rows_with_null_type(spark, data_root):
    # The set rule skips NULLs: a post without a type passes the gate.
    data = os.path.join(data_root, "odd")
    assert_same(P.gated_incremental_load(spark, data), data, P.GATED_INCREMENTAL_LOAD_SQL)


def test_second_writer_cannot_commit_the_same_version(spark):
    path = f"{work_dir(spark, 'test_commit_race')}/t"
    a, b = VersionedTable(spark, path), VersionedTable(spark, path)
    df = spark.createDataFrame([(1, _t(0), 1, "x")], SCHEMA)
    a.write_version(df, 0)
    a.commit(0, "writer-a", None, None, 1)
    a.commit(0, "writer-a", None, None, 1)  # a retried commit of the same run is accepted
    with pytest.raises(RuntimeError):
        b.commit(0, "writer-b", None, None, 1)
    assert [c.source for c in VersionedTable(spark, path).commits()] == ["writer-a"]


def test_losing_writer_leaves_the_committed_rows(spark):
    path = f"{work_dir(spark, 'test_two_writers')}/t"
    a, b = VersionedTable(spark, path), VersionedTable(spark, path)
    a.write_version(spark.createDataFrame([(i, _t(0), 1, "a") for i in range(5)], SCHEMA), 0)
    a.commit(0, "writer-a", None, None, 5)
    b.write_version(spark.createDataFrame([(9, _t(0), 1, "b")], SCHEMA), 0)
    with pytest.raises(RuntimeError):
        b.commit(0, "writer-b", None, None, 1)
    assert VersionedTable(spark, path).read().count() == 5


def test_two_writers_with_one_label_both_load(spark):
    path = f"{work_dir(spark, 'test_same_label')}/t"
    first = spark.createDataFrame([(1, _t(0), 1, "first")], SCHEMA)
    I.incremental_upsert(VersionedTable(spark, path), first, "PostId", "LastActivityDate")
    a, b = VersionedTable(spark, path), VersionedTable(spark, path)
    a.commits(), b.commits()  # both start from the same version
    one = I.incremental_upsert(a, spark.createDataFrame([(2, _t(1), 1, "a")], SCHEMA), "PostId", "LastActivityDate")
    two = I.incremental_upsert(b, spark.createDataFrame([(3, _t(2), 1, "b")], SCHEMA), "PostId", "LastActivityDate")
    assert (one.version, two.version) == (1, 2) and two.inserted_rows == 1 and two.rows_after == 3
    assert sorted(r.PostId for r in VersionedTable(spark, path).read().collect()) == [1, 2, 3]


def test_counts_of_a_chain_of_runs(spark):
    table = VersionedTable(spark, f"{work_dir(spark, 'test_counts')}/t")
    loader = I.IncrementalLoader(table, cursor="LastActivityDate")
    loader.full_refresh(spark.createDataFrame([(1, _t(0), 1, "a"), (1, _t(0), 1, "a"), (2, _t(0), 1, "b"), (None, _t(0), 1, "n")], SCHEMA))
    runs = [[(1, _t(1), 1, "a"), (3, _t(1), 1, "c"), (None, _t(1), 1, "m")], [(3, _t(2), 1, "c"), (4, _t(2), 1, "d")]]
    reports = [loader.apply(spark.createDataFrame(rows, SCHEMA), str(i)) for i, rows in enumerate(runs)]
    loader.full_refresh(table.read(), "whole")
    reports.append(loader.apply(spark.createDataFrame([(4, _t(3), 1, "d")], SCHEMA), "last"))
    assert [tuple(r.counts) for r in reports] == [(2, 2, 5), (1, 1, 6), (0, 1, 6)]


def test_sync_sees_a_change_below_a_millisecond(spark):
    table = VersionedTable(spark, f"{work_dir(spark, 'test_sync_micros')}/t")
    I.IncrementalLoader(table, cursor=None).full_refresh(spark.createDataFrame([(1, _t(0), 1, "x"), (2, _t(0), 1, "x")], SCHEMA))
    dump = spark.createDataFrame([(1, _t(0) + dt.timedelta(microseconds=7), 1, "x"), (2, _t(0), 1, "x")], SCHEMA)
    assert [tuple(r) for r in I.sync_with_dump(table, dump, "PostId", "dump").collect()] == [(1, "update", 1)]


def test_replaced_copies_are_listed_and_kept(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    copies = pipeline.replaced_copies_report(spark, data).collect()
    months = sorted({r[0] for r in inputs.post_dump_lines(spark, data).select(F.substring("dump_file", 7, 7)).distinct().collect()})
    names = ["marts_posts_users", "marts_top_tags", "raw_posts", "raw_users"]
    assert sorted((c.table_name, c.month) for c in copies) == [(n, m) for n in names for m in months[:-1]]
    current = {os.path.dirname(f) for n in names for f in spark.table(n).inputFiles()}
    for c in copies:
        assert c.location not in current and spark.read.parquet(c.location).count() == c.table_rows
