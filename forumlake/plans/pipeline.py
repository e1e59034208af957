"""The whole chain in order: dumps to raw tables, validation, staged upsert, marts."""

from __future__ import annotations

import datetime as dt
import json
import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.operators import incremental as I
from forumlake.operators import marts as M
from forumlake.operators.staging import stage_posts
from forumlake.plans import inputs
from forumlake.plans.ingest import load_dump, publish_raw
from forumlake.plans.quality import SNAPSHOT_BOUND, validate_posts
from forumlake.runtime import work_dir
from forumlake.schemas import POST_FIELDS, STAGED_COLUMNS, USER_FIELDS
from forumlake.sources.tables import VersionedTable, create_text_once, list_files, name_files, read_text, replace_table, save_as_table


def refresh(
    spark: SparkSession,
    post_lines: DataFrame,
    user_lines: DataFrame,
    warehouse: str,
    as_of: dt.datetime = SNAPSHOT_BOUND,
    run_label: str = "refresh",
    table_prefix: str = "",
) -> DataFrame:
    """Run every stage once and return one summary row per stage.

    1. bronze: both dumps parsed with their declared schemas; rejects are
       quarantined with file and line;
    2. validation: the posts suite on the raw posts, report kept;
    3. silver: the raw posts staged and upserted into the staged table
       (creation-date cursor; the first run is a full refresh);
    4. gold: the tag popularity mart and the one-big-table mart rebuilt from
       the current staged table and the raw users.

    The tables are readable by name, with ``table_prefix`` before it:
    ``raw_posts``, ``raw_users``, ``stg_posts``, ``marts_top_tags`` and
    ``marts_posts_users``.  A later refresh under the same names replaces
    each whole.  ``run_label`` must differ between refreshes of a warehouse.
    """
    posts_load = load_dump(post_lines, POST_FIELDS, f"{warehouse}/bronze/posts-{run_label}")
    users_load = load_dump(user_lines, USER_FIELDS, f"{warehouse}/bronze/users-{run_label}")
    raw_posts = publish_raw(spark, posts_load, f"{table_prefix}raw_posts")
    raw_users = publish_raw(spark, users_load, f"{table_prefix}raw_users")

    report = replace_table(validate_posts(raw_posts, as_of), f"{warehouse}/quality/posts_report-{run_label}")
    passed = report.agg(F.bool_and("success")).first()[0]

    loader = I.IncrementalLoader(VersionedTable(spark, f"{warehouse}/silver/stg_posts"), key="PostId", cursor="CreationDate")
    run = loader.apply(stage_posts(raw_posts), run_label, once=False)
    if loader.table.latest().key is not None:
        # The marts read the whole table anyway; folding the increment in gives its name plain files.
        loader.full_refresh(loader.table.read(), f"{run_label}, whole")
    head = loader.table.version_path(loader.table.latest().version)
    staged = name_files(spark, f"{table_prefix}stg_posts", head, STAGED_COLUMNS)

    top_tags = save_as_table(
        M.tag_post_counts(staged, exact=False), f"{table_prefix}marts_top_tags", f"{warehouse}/gold/marts_top_tags"
    )
    wide = save_as_table(
        M.posts_users_wide(staged, raw_users), f"{table_prefix}marts_posts_users", f"{warehouse}/gold/marts_posts_users"
    )

    replaced = {"raw_posts": raw_posts, "raw_users": raw_users, "marts_top_tags": top_tags, "marts_posts_users": wide}
    copies = {name: posixpath.dirname(table.inputFiles()[0]) for name, table in replaced.items()}
    create_text_once(spark, f"{warehouse}/copies/{run_label}.json", json.dumps(copies))

    rows = [
        ("bronze", "raw_posts", raw_posts.count(), posts_load.rejects(spark).count()),
        ("bronze", "raw_users", raw_users.count(), users_load.rejects(spark).count()),
        ("validation", "posts_report", report.count(), report.where(~F.col("success")).count()),
        ("silver", "stg_posts", staged.count(), 0),
        ("gold", "marts_top_tags", top_tags.count(), 0),
        ("gold", "marts_posts_users", wide.count(), 0),
    ]
    summary = spark.createDataFrame(rows, "stage string, table_name string, rows bigint, rejected bigint")
    return summary.withColumn("suite_passed", F.lit(bool(passed))).withColumn(
        "silver_wrote", F.lit(bool(run.wrote) if run is not None else False)
    )


def replaced_copies(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stored copies of the named tables in ``warehouse`` that a later refresh has replaced.

    One row per table and refresh (``run_label``) with the copy's rows and its
    folder.  No name stands for these copies any more, so their owner can
    remove them once nobody reads them; nothing is removed here.
    """
    labels = [n.removesuffix(".json") for n in list_files(spark, f"{warehouse}/copies", ".json")]
    copies = [(label, json.loads(read_text(spark, f"{warehouse}/copies/{label}.json"))) for label in labels]
    current = set(copies[-1][1].values()) if copies else set()
    parts = [spark.createDataFrame([], "table_name string, run_label string, table_rows bigint, location string")]
    for label, of_run in copies:
        for name, location in of_run.items():
            if location not in current:
                count = spark.read.parquet(location).agg(F.count(F.lit(1)).alias("table_rows"))
                parts.append(count.select(F.lit(name).alias("table_name"), F.lit(label).alias("run_label"), "table_rows", F.lit(location).alias("location")))
    return reduce(DataFrame.unionByName, parts)


def refresh_by_month(spark: SparkSession, data_dir: str) -> str:
    """Refresh all named tables from each month's dumps in turn; returns the warehouse folder."""
    month = F.regexp_extract("dump_file", r"\d{4}-\d{2}", 0)
    posts, users = inputs.post_dump_lines(spark, data_dir), inputs.user_dump_lines(spark, data_dir)
    names = posts.select(month.alias("month")).union(users.select(month)).distinct()
    warehouse = work_dir(spark, "named_tables")
    for m in sorted(r[0] for r in names.collect()):  # one value per month
        refresh(spark, posts.where(month == m), users.where(month == m), warehouse, run_label=m)
    return warehouse


def named_tables_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts-and-users mart, read by name after a refresh from each month's dumps."""
    refresh_by_month(spark, data_dir)
    return spark.table("marts_posts_users")


def replaced_copies_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the monthly refreshes of the named tables left behind, by the month that wrote it."""
    return replaced_copies(spark, refresh_by_month(spark, data_dir)).withColumnRenamed("run_label", "month")


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole chain over the stored dump lines into a fresh warehouse folder."""
    return refresh(
        spark,
        inputs.post_dump_lines(spark, data_dir),
        inputs.user_dump_lines(spark, data_dir),
        work_dir(spark, "warehouse"),
        table_prefix="qa_",
    )
