"""Quality rules, suite reports, gating and report history."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from forumlake.operators import quality as Q
from forumlake.plans import quality as P
from forumlake.runtime import work_dir
from forumlake.schemas import POSTS_SCHEMA
from tests.oracle import assert_same

BOUND = dt.datetime(2025, 1, 1)


def _posts(spark, rows):
    full = []
    for r in rows:
        d = {f.name: None for f in POSTS_SCHEMA.fields}
        d.update(r)
        full.append(tuple(d[f.name] for f in POSTS_SCHEMA.fields))
    return spark.createDataFrame(full, POSTS_SCHEMA)


def test_rules_skip_nulls_and_bounds_are_inclusive(spark):
    df = _posts(
        spark,
        [
            {"Id": 1, "CreationDate": BOUND, "PostTypeId": 1},
            {"Id": 2, "CreationDate": BOUND + dt.timedelta(microseconds=1), "PostTypeId": 5},
            {"Id": None, "CreationDate": None, "PostTypeId": None},
        ],
    )
    report = {r.rule: r for r in P.validate_posts(df, BOUND).collect()}
    assert report["id_not_null"].unexpected_count == 1
    assert report["created_not_null"].missing_count == 1
    assert report["created_not_after"].unexpected_count == 1 and report["created_not_after"].missing_count == 1
    assert report["type_in_set"].unexpected_count == 1 and report["type_in_set"].missing_count == 1
    assert all(r.element_count == 3 for r in report.values())
    assert not report["id_not_null"].success


def test_empty_table_passes_every_rule(spark):
    rows = P.validate_posts(_posts(spark, []), BOUND).collect()
    assert [r.rule for r in rows] == ["id_not_null", "created_not_null", "created_not_after", "type_in_set"]
    assert all(r.success and r.element_count == 0 and r.unexpected_count == 0 for r in rows)


def test_suite_is_one_scan(spark, sf001):
    posts = spark.read.parquet(os.path.join(sf001, "posts.parquet"))
    plan = P.validate_posts(posts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_gate_partitions_input_and_names_rules(spark):
    df = _posts(
        spark,
        [
            {"Id": 1, "CreationDate": BOUND, "PostTypeId": 2},
            {"Id": 1, "CreationDate": BOUND, "PostTypeId": 2},
            {"Id": None, "CreationDate": dt.datetime(2125, 1, 1), "PostTypeId": 9},
            {"Id": 3, "CreationDate": None, "PostTypeId": None},
        ],
    )
    outcome = Q.gate(df, Q.posts_suite(BOUND), work_dir(spark, "test_gate"), 0.9)
    rejects = Q.read_gate_part(spark, outcome.quarantine_path, df, with_rules=True)
    passing = Q.gated_rows(spark, outcome, df)
    assert passing.count() == 2 and rejects.count() == 2 and outcome.rows == 4
    rules = sorted(r.broken_rules for r in rejects.collect())
    assert rules == [["created_not_null"], ["id_not_null", "created_not_after", "type_in_set"]]


def test_gate_blocks_above_limit(spark):
    df = _posts(spark, [{"Id": None, "CreationDate": BOUND, "PostTypeId": 1}, {"Id": 2, "CreationDate": BOUND, "PostTypeId": 1}])
    outcome = Q.gate(df, Q.posts_suite(BOUND), work_dir(spark, "test_gate_block"), 0.25)
    assert outcome.blocked
    with pytest.raises(Q.QualityGateBlocked):
        Q.gated_rows(spark, outcome, df)


def test_history_replaces_reloaded_batches(spark, sf001):
    versions = spark.read.parquet(os.path.join(sf001, "post_versions.parquet"))
    path = f"{work_dir(spark, 'test_history')}/history"
    P.record_batch_reports(P.validate_extracts(versions), path)
    P.record_batch_reports(P.validate_extracts(versions.where(F.col("batch_id") == 3)), path)
    hist = spark.read.parquet(path)
    assert hist.count() == 4 * versions.select("batch_id").distinct().count()
    assert hist.where("batch_id = 3").count() == 4
    assert "definition" in hist.columns


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["posts_validation_suite", "quality_gate", "quality_report_history"])
def test_quality_jobs_match_reference_sql(spark, data_root, folder, name):
    data = os.path.join(data_root, folder)
    assert_same(getattr(P, name)(spark, data), data, getattr(P, name.upper() + "_SQL"))
