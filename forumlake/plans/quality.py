"""Quality jobs: the posts suite report, the row gate, and per-batch report history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.operators import quality as Q
from forumlake.plans import inputs
from forumlake.runtime import work_dir
from forumlake.schemas import POST_COLUMNS

SUITE_NAME = "posts_validation_suite"
# The run's clock for the stored snapshot, fixed so reports are reproducible.
SNAPSHOT_BOUND = dt.datetime(2025, 1, 1)
# Largest share of rejected rows a load accepts before it is blocked.
DEFAULT_MAX_REJECT_RATIO = 0.10


def validate_posts(posts: DataFrame, bound=SNAPSHOT_BOUND) -> DataFrame:
    """The four-rule suite over ``posts``: one report row per rule, one scan."""
    return Q.validate(posts, Q.posts_suite(bound), SUITE_NAME).orderBy("rule_order").select(*Q.REPORT_COLUMNS)


def posts_validation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the posts suite on the raw posts table and report every rule."""
    return validate_posts(inputs.posts(spark, data_dir))


def _rule_rows_sql(source: str, bound: str, group: str = "") -> str:
    lead = f"{group}, " if group else ""
    c = f"""
WITH c AS (
  SELECT {lead}count(*) AS n,
    count(*) FILTER (WHERE Id IS NULL) AS m1,
    count(*) FILTER (WHERE CreationDate IS NULL) AS m2,
    count(*) FILTER (WHERE CreationDate > {bound}) AS u3,
    count(*) FILTER (WHERE PostTypeId IS NULL) AS m4,
    count(*) FILTER (WHERE PostTypeId NOT IN (1, 2, 3, 4)) AS u4
  FROM {source} {"GROUP BY " + group if group else ""}
)"""
    rows = [
        ("id_not_null", "Id", "m1", "m1"),
        ("created_not_null", "CreationDate", "m2", "m2"),
        ("created_not_after", "CreationDate", "m2", "u3"),
        ("type_in_set", "PostTypeId", "m4", "u4"),
    ]
    head = f"'{SUITE_NAME}' AS suite, " if not group else f"{group}, "
    selects = [
        f"SELECT {head}'{r}' AS rule, '{col}' AS column_name, n AS element_count, "
        f"{m} AS missing_count, {u} AS unexpected_count, {u} = 0 AS success FROM c"
        for r, col, m, u in rows
    ]
    return c + "\n" + "\nUNION ALL\n".join(selects)


POSTS_VALIDATION_SUITE_SQL = _rule_rows_sql("posts", "TIMESTAMP '2025-01-01 00:00:00'")


def quality_gate(spark: SparkSession, data_dir: str, max_reject_ratio: float = DEFAULT_MAX_REJECT_RATIO) -> DataFrame:
    """Split raw posts into passing rows and rejects; return the quarantine.

    Passing rows are written on for loading; when the reject share exceeds
    ``max_reject_ratio`` the load is blocked with :class:`QualityGateBlocked`.
    """
    posts = inputs.posts(spark, data_dir).select(*POST_COLUMNS)
    outcome = Q.gate(posts, Q.posts_suite(SNAPSHOT_BOUND), work_dir(spark, "quality_gate"), max_reject_ratio)
    if outcome.blocked:
        raise Q.QualityGateBlocked(outcome.rejects, outcome.rows, max_reject_ratio)
    return Q.read_gate_part(spark, outcome.quarantine_path, posts, with_rules=True)


_BROKEN = """list_filter([
    CASE WHEN Id IS NULL THEN 'id_not_null' END,
    CASE WHEN CreationDate IS NULL THEN 'created_not_null' END,
    CASE WHEN CreationDate > {bound} THEN 'created_not_after' END,
    CASE WHEN PostTypeId NOT IN (1, 2, 3, 4) THEN 'type_in_set' END], lambda x: x IS NOT NULL)"""

QUALITY_GATE_SQL = f"""
SELECT * FROM (
  SELECT *, {_BROKEN.format(bound="TIMESTAMP '2025-01-01 00:00:00'")} AS broken_rules FROM posts
) WHERE len(broken_rules) > 0
"""


def record_batch_reports(reports: DataFrame, history_path: str) -> None:
    """Write per-batch reports into the history table, replacing only the batches present.

    The table is partitioned by ``batch_id`` and written with dynamic
    partition overwrite, so reloading a batch replaces that batch's rows and
    leaves every other batch's report as it was.
    """
    (
        reports.withColumn("recorded_at", F.localtimestamp())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(history_path)
    )


def validate_extracts(versions: DataFrame) -> DataFrame:
    """One report per extract batch; a row's bound is its extract's time."""
    rules = Q.posts_suite(F.col("extracted_at"))
    return Q.validate(versions, rules, SUITE_NAME, group_cols=["batch_id"])


HISTORY_COLUMNS = ["batch_id", "rule", "column_name", "element_count", "missing_count", "unexpected_count", "success"]


def quality_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each weekly extract and keep every batch's report in a history table."""
    history = f"{work_dir(spark, 'quality_history')}/posts_quality_history"
    versions = inputs.post_versions(spark, data_dir)
    record_batch_reports(validate_extracts(versions), history)
    # Partition values come back with the type that their folder names suggest.
    return spark.read.parquet(history).withColumn("batch_id", F.col("batch_id").cast("bigint")).select(*HISTORY_COLUMNS)


QUALITY_REPORT_HISTORY_SQL = _rule_rows_sql("post_versions", "extracted_at", group="batch_id")
