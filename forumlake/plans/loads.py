"""Silver jobs: keep the staged posts table current from extracts and dumps.

The weekly extracts (``post_versions``) arrive as batches; each batch is one
run of an incremental load into a versioned table under the session's shared
working folder.  The jobs differ in cursor, lookback, gating and storage
layout, and all return the resulting table (or its audit) as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from forumlake.operators import incremental as I
from forumlake.operators import quality as Q
from forumlake.operators.partitioned import PartitionedUpsertLoader
from forumlake.operators.staging import stage_posts
from forumlake.plans import inputs
from forumlake.plans.ingest import load_dump
from forumlake.plans.quality import record_batch_reports, validate_extracts
from forumlake.plans.sqlparts import staged_from
from forumlake.runtime import work_dir
from forumlake.schemas import POST_COLUMNS, POST_FIELDS, STAGED_COLUMNS, USER_COLUMNS, USER_FIELDS
from forumlake.sources.tables import VersionedTable

LOOKBACK = dt.timedelta(days=60)


def batch_ids(versions: DataFrame) -> list[int]:
    """Extract batch ids in ascending order (one value per weekly extract)."""
    return [r[0] for r in versions.select("batch_id").distinct().orderBy("batch_id").collect() if r[0] is not None]


def extract_batch(versions: DataFrame, batch_id: int) -> DataFrame:
    """One extract's rows, staged, without the extract columns."""
    return stage_posts(versions.where(F.col("batch_id") == F.lit(batch_id)))


def replay_extracts(
    loader: I.IncrementalLoader,
    versions: DataFrame,
    batches: list[int] | None = None,
) -> list[I.RunReport]:
    """Apply each extract batch in ascending order as one run of ``loader``.

    Batches already committed to the table are skipped, so calling this
    again after a stop resumes with the first batch not yet committed.
    """
    reports = []
    for b in batches if batches is not None else batch_ids(versions):
        report = loader.apply(extract_batch(versions, b), str(b))
        if report is not None:
            reports.append(report)
    return reports


def staged_loader(spark: SparkSession, path: str, cursor: str = "LastActivityDate", lookback: dt.timedelta | None = None) -> I.IncrementalLoader:
    """A PostId loader with ``cursor`` over the staged table at ``path``."""
    return I.IncrementalLoader(VersionedTable(spark, path), key="PostId", cursor=cursor, lookback=lookback)


def _activity_load(spark: SparkSession, data_dir: str, name: str):
    """Staged posts as run 0, then every extract with the LastActivityDate cursor."""
    snapshot = inputs.staged_posts(spark, data_dir)
    loader = staged_loader(spark, f"{work_dir(spark, name)}/stg_posts")
    loader.full_refresh(snapshot, "snapshot")
    versions = inputs.post_versions(spark, data_dir)
    reports = replay_extracts(loader, versions)
    return loader, versions, reports


def silver_posts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts upserted on PostId with the creation date as cursor (first run refreshes)."""
    versions = inputs.post_versions(spark, data_dir)
    loader = staged_loader(spark, f"{work_dir(spark, 'silver_posts')}/stg_posts", cursor="CreationDate")
    replay_extracts(loader, versions)
    return loader.table.read()


def incremental_load_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts upserted into the staged snapshot with LastActivityDate as cursor."""
    loader, _, _ = _activity_load(spark, data_dir, "silver_by_activity")
    return loader.table.read()


def incremental_load_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation-date cursor with a 60-day lookback, so late posts still arrive."""
    versions = inputs.post_versions(spark, data_dir)
    path = f"{work_dir(spark, 'silver_lookback')}/stg_posts"
    loader = staged_loader(spark, path, cursor="CreationDate", lookback=LOOKBACK)
    replay_extracts(loader, versions)
    return loader.table.read()


def incremental_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per weekly run of the activity-cursor load."""
    loader, _, _ = _activity_load(spark, data_dir, "silver_audited")
    audit = I.load_audit(loader.table)
    return audit.select(F.col("source").cast("bigint").alias("batch_id"), *audit.columns[1:])


def staged_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row that each weekly run inserted or replaced, before and after."""
    loader, _, _ = _activity_load(spark, data_dir, "silver_feed")
    feed = loader.table.changes()
    return feed.select(F.col("source").cast("bigint").alias("batch_id"), *feed.columns[1:])


def rerun_same_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all extracts, then load the last one again: the table must not change."""
    loader, versions, _ = _activity_load(spark, data_dir, "silver_rerun")
    last = batch_ids(versions)[-1]
    loader.apply(extract_batch(versions, last), f"{last}-again", once=False)
    return loader.table.read()


def silver_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the weekly load mid-run, start it again, and finish all batches.

    The first attempt commits half of the batches and then stops while the
    next run's output is written but not committed.  The restart (a new
    loader over the same table) ignores that output, resumes from the last
    committed run and ends with the table of an uninterrupted load.
    """
    path = f"{work_dir(spark, 'silver_restart')}/stg_posts"
    versions = inputs.post_versions(spark, data_dir)
    batches = batch_ids(versions)
    first = staged_loader(spark, path)
    first.full_refresh(inputs.staged_posts(spark, data_dir), "snapshot")
    half = len(batches) // 2
    replay_extracts(first, versions, batches[:half])
    if half < len(batches):
        first.prepare(extract_batch(versions, batches[half]), str(batches[half]))  # stopped before its commit
    resumed = staged_loader(spark, path)
    replay_extracts(resumed, versions, batches)
    return resumed.table.read()


def snapshot_read(spark: SparkSession, data_dir: str, as_of_batch: int = 6) -> DataFrame:
    """The staged table as it stood after the run of ``as_of_batch``, read while later runs exist."""
    loader, versions, _ = _activity_load(spark, data_dir, "silver_snapshots")
    applied = {"snapshot"} | {str(b) for b in batch_ids(versions) if b <= as_of_batch}
    version = max(c.version for c in loader.table.commits() if c.source in applied)
    return loader.table.read(version)


def upsert_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge an extract carrying batch_id and extracted_at into the 23-column table."""
    table = VersionedTable(spark, f"{work_dir(spark, 'silver_evolve')}/stg_posts")
    loader = I.IncrementalLoader(table, key="PostId", cursor=None, add_new_columns=True)
    loader.full_refresh(inputs.staged_posts(spark, data_dir), "snapshot")
    versions = inputs.post_versions(spark, data_dir)
    first = batch_ids(versions)[0]
    source = inputs.staged_versions(spark, data_dir).where(F.col("batch_id") == first)
    source = source.select(*STAGED_COLUMNS, "batch_id", "extracted_at")
    loader.apply(source, str(first))
    return table.read()


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge extract batch 1 into the staged snapshot (no cursor): replace matched, insert new."""
    target = inputs.staged_posts(spark, data_dir)
    versions = inputs.post_versions(spark, data_dir)
    source = I.reduce_source(extract_batch(versions, batch_ids(versions)[0]), "PostId")
    return I.merge_upsert(target, source, "PostId", source.count())


def upsert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """What merging extract batch 1 into the staged snapshot inserts, updates and keeps."""
    target = inputs.staged_posts(spark, data_dir)
    versions = inputs.post_versions(spark, data_dir)
    source = I.reduce_source(extract_batch(versions, batch_ids(versions)[0]), "PostId")
    c = I.merge_counts(target, source, "PostId")
    row = (c.source_rows, c.inserted_rows, c.matched_keys, c.updated_rows, c.untouched_rows, c.rows_after)
    return spark.createDataFrame(
        [row],
        "source_rows bigint, inserted_rows bigint, matched_keys bigint, updated_rows bigint, "
        "untouched_rows bigint, rows_after bigint",
    )


def partitioned_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity-cursor load on a table partitioned by creation month."""
    loader = PartitionedUpsertLoader(spark, f"{work_dir(spark, 'silver_partitioned')}/stg_posts")
    loader.full_refresh(inputs.staged_posts(spark, data_dir), "snapshot")
    versions = inputs.post_versions(spark, data_dir)
    for b in batch_ids(versions):
        loader.apply(extract_batch(versions, b), str(b))
    loader.fold()
    return loader.read().select(*STAGED_COLUMNS)


def gated_incremental_load(spark: SparkSession, data_dir: str, max_reject_ratio: float = 1.0) -> DataFrame:
    """The activity-cursor load where each extract first passes the quality suite.

    Per batch, rows are flagged against the suite (bound: the extract's
    time), rejects go to that batch's quarantine, the batch report is kept
    in the history table, and only passing rows reach the cursor and merge.
    """
    root = work_dir(spark, "silver_gated")
    loader = staged_loader(spark, f"{root}/stg_posts")
    table = loader.table
    loader.full_refresh(inputs.staged_posts(spark, data_dir), "snapshot")
    versions = inputs.post_versions(spark, data_dir)
    for b in batch_ids(versions):
        raw = versions.where(F.col("batch_id") == F.lit(b))
        record_batch_reports(validate_extracts(raw), f"{root}/quality_history")
        rules = Q.posts_suite(F.col("extracted_at"))
        outcome = Q.gate(raw, rules, f"{root}/gate/batch_id={b}", max_reject_ratio)
        passing = Q.gated_rows(spark, outcome, raw)
        loader.apply(stage_posts(passing), str(b))
    return table.read()


def posts_dump_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """After the weekly extracts, apply each monthly posts dump file as a further run."""
    loader, _, _ = _activity_load(spark, data_dir, "silver_dumps")
    dumps = load_dump(inputs.post_dump_lines(spark, data_dir), POST_FIELDS, work_dir(spark, "raw_posts_dumps"))
    parsed = dumps.records(spark)
    files = [r[0] for r in parsed.select("dump_file").distinct().orderBy("dump_file").collect()]
    for name in files:
        rows = parsed.where(F.col("dump_file") == F.lit(name)).select(*POST_COLUMNS)
        loader.apply(stage_posts(rows), name)
    return loader.table.read()


def reduce_user_records(records: DataFrame) -> DataFrame:
    """One dump record per non-null user id: greatest LastAccessDate, then file, then line.

    Records without an id are all kept.
    """
    order = ["LastAccessDate", "dump_file", "line_no", *[c for c in USER_COLUMNS if c not in ("Id", "LastAccessDate")]]
    best = (
        records.where(F.col("Id").isNotNull())
        .groupBy("Id")
        .agg(F.max(F.struct(*order)).alias("_best"))
        .select("Id", *[F.col(f"_best.{c}").alias(c) for c in USER_COLUMNS if c != "Id"])
    )
    nulls = records.where(F.col("Id").isNull()).select(*USER_COLUMNS)
    return best.select(*USER_COLUMNS).unionByName(nulls)


def load_user_dumps(spark: SparkSession, data_dir: str, root: str) -> VersionedTable:
    """A users table with the stored users as version 0 and the users dump files upserted as version 1."""
    dumps = load_dump(inputs.user_dump_lines(spark, data_dir), USER_FIELDS, f"{root}/raw_user_dumps")
    table = VersionedTable(spark, f"{root}/users")
    I.IncrementalLoader(table, key="Id", cursor=None).full_refresh(inputs.users(spark, data_dir).select(*USER_COLUMNS), "stored")
    rows = Observation("user_dumps")
    table.write_version(reduce_user_records(dumps.records(spark)).observe(rows, F.count(F.lit(1)).alias("rows")), 1)
    table.commit(1, "user_dumps", None, None, rows.get["rows"], "Id")
    return table


def users_dump_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the users table up to date from the users dump files, one row per dumped id."""
    return load_user_dumps(spark, data_dir, work_dir(spark, "users_upsert")).read()


def dedupe_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known state of each post in the change feed (one row per non-null Id)."""
    versions = inputs.post_versions(spark, data_dir)
    latest = I.reduce_source(versions, "Id", tie_break=("batch_id", "LastActivityDate", "Score"))
    return latest.where(F.col("Id").isNotNull())


def post_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history: one version per post and extract, with its validity interval.

    A post's window partition holds one row per extract it appears in, so it
    stays small however hot the post's author or tags are.
    """
    versions = inputs.post_versions(spark, data_dir).where(F.col("Id").isNotNull())
    cols = versions.columns
    order = ["LastActivityDate", "Score", *[c for c in cols if c not in ("LastActivityDate", "Score")]]
    per_batch = (
        versions.groupBy("Id", "batch_id")
        .agg(F.max(F.struct(*order)).alias("_v"))
        .select(*[F.col(f"_v.{c}").alias(c) for c in cols])
    )
    w = Window.partitionBy("Id").orderBy("batch_id")
    valid_to = F.lead("extracted_at").over(w)
    return per_batch.select(
        "batch_id",
        F.col("extracted_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *POST_COLUMNS,
    )


def drift_report(staged: DataFrame, latest: DataFrame) -> DataFrame:
    """Posts whose latest version is missing from, or differs from, the staged table.

    ``latest`` has one staged row per PostId.  A staged PostId with several
    rows is stale when any of them differs (NULL equals NULL).  Identical
    staged copies are collapsed first (map-side), so a post stored many
    times is one row per distinct version in the join.
    """
    staged = staged.where(F.col("PostId").isNotNull()).dropDuplicates()
    same = None
    for c in STAGED_COLUMNS:
        eq = F.col(f"s.{c}").eqNullSafe(F.col(f"l.{c}"))
        same = eq if same is None else same & eq
    per_key = (
        staged.where(F.col("PostId").isNotNull())
        .alias("s")
        .join(latest.alias("l"), F.col("s.PostId") == F.col("l.PostId"), "inner")
        .groupBy(F.col("s.PostId").alias("PostId"))
        .agg(F.max(F.when(same, 0).otherwise(1)).alias("_differs"), F.max("s.LastActivityDate").alias("staged_activity"))
    )
    joined = latest.select("PostId", F.col("LastActivityDate").alias("latest_activity")).join(per_key, "PostId", "left")
    status = F.when(F.col("_differs").isNull(), F.lit("missing")).when(F.col("_differs") == 1, F.lit("stale"))
    return joined.select("PostId", status.alias("status"), "latest_activity", "staged_activity").where(
        F.col("status").isNotNull()
    )


def silver_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the creation-date-cursor table with the latest state of each post."""
    staged = silver_posts_load(spark, data_dir)
    latest = stage_posts(dedupe_latest_version(spark, data_dir).select(*POST_COLUMNS))
    return drift_report(staged, latest)


# --- reference SQL -------------------------------------------------------------
#
# With a strict cursor the mark before batch k is the greatest cursor of the
# starting table and of every earlier batch, and a key ends as the reduced
# row of the last batch in which it passed.  That closed form states the
# replayed loads without recursion.


_STAGED_LIST = ", ".join(STAGED_COLUMNS)
TIE_BREAK_ORDER_SQL = ", ".join(
    f"{c} DESC NULLS LAST" for c in ["LastActivityDate", "Score", *[c for c in STAGED_COLUMNS if c not in ("LastActivityDate", "Score")]]
)


def _replay_sql(
    cursor: str | None,
    initial: str,
    first_batch: int,
    last_batch: int | None = None,
    lookback_days: int = 0,
    gated: bool = False,
    extra_cols: str = "",
) -> str:
    """SQL of the table after replaying extract batches above ``first_batch``."""
    cols = _STAGED_LIST + (f", {extra_cols}" if extra_cols else "")
    init_cols = _STAGED_LIST + (", " + ", ".join(f"NULL AS {c}" for c in extra_cols.split(", ")) if extra_cols else "")
    return _replay_ctes(cursor, initial, first_batch, last_batch, lookback_days, gated, extra_cols) + f"""
SELECT {init_cols} FROM init WHERE PostId IS NULL OR PostId NOT IN (SELECT PostId FROM latest)
UNION ALL SELECT {cols} FROM latest
UNION ALL SELECT {cols} FROM nullrows
"""


def _replay_ctes(
    cursor: str | None,
    initial: str,
    first_batch: int,
    last_batch: int | None = None,
    lookback_days: int = 0,
    gated: bool = False,
    extra_cols: str = "",
) -> str:
    """The WITH clause of a replay: staged extracts, marks, passing, reduced and latest rows."""
    gate = (
        " WHERE PostId IS NOT NULL AND CreationDate IS NOT NULL AND CreationDate <= extracted_at"
        " AND (PostTypeId IS NULL OR PostTypeId IN (1, 2, 3, 4))"
        if gated
        else ""
    )
    upper = f" AND batch_id <= {last_batch}" if last_batch is not None else ""
    if cursor is None:
        marks = "marks AS (SELECT DISTINCT batch_id, CAST(NULL AS TIMESTAMP) AS mark FROM sv)"
        passing = "passing AS (SELECT sv.* FROM sv)"
    else:
        back = f" - INTERVAL {lookback_days} DAY" if lookback_days else ""
        marks = f"""bm AS (SELECT batch_id, max({cursor}) AS m FROM sv GROUP BY batch_id),
marks AS (
  SELECT b.batch_id,
         greatest((SELECT max({cursor}) FROM init),
                  (SELECT max(m) FROM bm p WHERE p.batch_id < b.batch_id)) AS mark
  FROM bm b
)"""
        passing = f"""passing AS (
  SELECT sv.* FROM sv JOIN marks USING (batch_id)
  WHERE marks.mark IS NULL OR sv.{cursor} > marks.mark{back}
)"""
    cols = _STAGED_LIST + (f", {extra_cols}" if extra_cols else "")
    return f"""
WITH sv AS (
  SELECT * FROM ({staged_from('post_versions', 'batch_id, extracted_at')}{gate})
  WHERE batch_id > {first_batch}{upper}
),
init AS ({initial}),
{marks},
{passing},
reduced AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, PostId ORDER BY {TIE_BREAK_ORDER_SQL}) AS rn
    FROM passing WHERE PostId IS NOT NULL
  ) WHERE rn = 1
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY PostId ORDER BY batch_id DESC) AS r2 FROM reduced)
  WHERE r2 = 1
),
nullrows AS (SELECT DISTINCT batch_id, {cols} FROM passing WHERE PostId IS NULL)
"""


_SNAPSHOT = staged_from("posts")
_FIRST_EXTRACT = f"SELECT * FROM ({staged_from('post_versions', 'batch_id')}) WHERE batch_id = 1"

INCREMENTAL_LOAD_BY_ACTIVITY_SQL = _replay_sql("LastActivityDate", _SNAPSHOT, 0)
RERUN_SAME_EXTRACT_SQL = INCREMENTAL_LOAD_BY_ACTIVITY_SQL
SILVER_RESTART_AFTER_STOP_SQL = INCREMENTAL_LOAD_BY_ACTIVITY_SQL
PARTITIONED_UPSERT_SQL = INCREMENTAL_LOAD_BY_ACTIVITY_SQL
SNAPSHOT_READ_SQL = _replay_sql("LastActivityDate", _SNAPSHOT, 0, last_batch=6)
GATED_INCREMENTAL_LOAD_SQL = _replay_sql("LastActivityDate", _SNAPSHOT, 0, gated=True)
SILVER_POSTS_LOAD_SQL = _replay_sql("CreationDate", f"SELECT {_STAGED_LIST} FROM ({_FIRST_EXTRACT})", 1)
INCREMENTAL_LOAD_LOOKBACK_SQL = _replay_sql(
    "CreationDate", f"SELECT {_STAGED_LIST} FROM ({_FIRST_EXTRACT})", 1, lookback_days=60
)
MERGE_UPSERT_SQL = _replay_sql(None, _SNAPSHOT, 0, last_batch=1)
UPSERT_SCHEMA_EVOLUTION_SQL = _replay_sql(None, _SNAPSHOT, 0, last_batch=1, extra_cols="batch_id, extracted_at").replace(
    "SELECT DISTINCT batch_id, " + _STAGED_LIST + ", batch_id, extracted_at", "SELECT DISTINCT " + _STAGED_LIST + ", batch_id, extracted_at"
)

_VERSION_TIE = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ["batch_id", "LastActivityDate", "Score", *[c for c in ["extracted_at", *POST_COLUMNS] if c not in ("LastActivityDate", "Score")]]
)
DEDUPE_LATEST_VERSION_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY Id ORDER BY {_VERSION_TIE}) AS rn
  FROM post_versions WHERE Id IS NOT NULL
) WHERE rn = 1
"""

_BATCH_TIE = ", ".join(
    f"{c} DESC NULLS LAST" for c in ["LastActivityDate", "Score", *[c for c in POST_COLUMNS if c not in ("LastActivityDate", "Score")]]
)
POST_HISTORY_SCD2_SQL = f"""
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY Id, batch_id ORDER BY {_BATCH_TIE}) AS rn
    FROM post_versions WHERE Id IS NOT NULL
  ) WHERE rn = 1
)
SELECT batch_id, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY Id ORDER BY batch_id) AS valid_to,
       lead(extracted_at) OVER (PARTITION BY Id ORDER BY batch_id) IS NULL AS is_current,
       {", ".join(POST_COLUMNS)}
FROM v
"""

_SAME = " AND ".join(f"s.{c} IS NOT DISTINCT FROM l.{c}" for c in STAGED_COLUMNS)
SILVER_DRIFT_REPORT_SQL = f"""
WITH staged AS ({SILVER_POSTS_LOAD_SQL}),
latest_raw AS ({DEDUPE_LATEST_VERSION_SQL}),
l AS ({staged_from('latest_raw')}),
cmp AS (
  SELECT l.PostId, max(CASE WHEN {_SAME} THEN 0 ELSE 1 END) AS differs, max(s.LastActivityDate) AS staged_activity
  FROM l JOIN staged s ON s.PostId = l.PostId GROUP BY l.PostId
)
SELECT l.PostId,
       CASE WHEN cmp.differs IS NULL THEN 'missing' ELSE 'stale' END AS status,
       l.LastActivityDate AS latest_activity,
       cmp.staged_activity
FROM l LEFT JOIN cmp ON l.PostId = cmp.PostId
WHERE cmp.differs IS NULL OR cmp.differs = 1
"""

UPSERT_METRICS_SQL = _replay_ctes(None, _SNAPSHOT, 0, last_batch=1) + """,
src AS (SELECT PostId FROM reduced UNION ALL SELECT PostId FROM nullrows),
m AS (SELECT count(*) AS matched FROM reduced WHERE PostId IN (SELECT PostId FROM init WHERE PostId IS NOT NULL)),
u AS (SELECT count(*) AS updated FROM init WHERE PostId IN (SELECT PostId FROM reduced)),
t AS (SELECT count(*) AS total FROM init),
n AS (SELECT count(*) AS source_rows FROM src)
SELECT source_rows, source_rows - matched AS inserted_rows, matched AS matched_keys, updated AS updated_rows,
       total - updated AS untouched_rows, total - updated + source_rows AS rows_after
FROM n, m, u, t
"""

STAGED_CHANGE_FEED_SQL = _replay_ctes("LastActivityDate", _SNAPSHOT, 0) + f""",
seen AS (SELECT *, lag(batch_id) OVER (PARTITION BY PostId ORDER BY batch_id) AS previous FROM reduced),
old AS (
  SELECT s.batch_id AS run, r.* FROM seen s JOIN reduced r ON r.PostId = s.PostId AND r.batch_id = s.previous
)
SELECT run AS batch_id, 'update_preimage' AS change_type, {_STAGED_LIST} FROM old
UNION ALL
SELECT s.batch_id, 'update_preimage', {", ".join(f"i.{c}" for c in STAGED_COLUMNS)}
FROM seen s JOIN init i ON i.PostId = s.PostId WHERE s.previous IS NULL
UNION ALL
SELECT batch_id,
       CASE WHEN previous IS NOT NULL OR PostId IN (SELECT PostId FROM init WHERE PostId IS NOT NULL)
            THEN 'update_postimage' ELSE 'insert' END, {_STAGED_LIST}
FROM seen
UNION ALL SELECT batch_id, 'insert', {_STAGED_LIST} FROM nullrows
"""

INCREMENTAL_LOAD_AUDIT_SQL = _replay_ctes("LastActivityDate", _SNAPSHOT, 0) + """,
src AS (
  SELECT batch_id, count(*) AS n
  FROM (SELECT batch_id FROM reduced UNION ALL SELECT batch_id FROM nullrows) GROUP BY batch_id
),
hits AS (
  SELECT r.batch_id, r.PostId,
         CASE WHEN EXISTS (SELECT 1 FROM reduced r0 WHERE r0.PostId = r.PostId AND r0.batch_id < r.batch_id) THEN 1
              ELSE (SELECT count(*) FROM init i WHERE i.PostId = r.PostId) END AS tgt_rows
  FROM reduced r
),
per AS (
  SELECT batch_id, count(*) FILTER (WHERE tgt_rows > 0) AS matched, sum(tgt_rows) AS updated
  FROM hits GROUP BY batch_id
),
reads AS (SELECT batch_id, count(*) AS rows_read FROM sv GROUP BY batch_id),
past AS (SELECT batch_id, count(*) AS n FROM passing GROUP BY batch_id)
SELECT reads.batch_id, marks.mark AS mark_before, reads.rows_read,
       coalesce(past.n, 0) AS rows_past_cursor,
       coalesce(src.n, 0) - coalesce(per.matched, 0) AS inserted_rows,
       CAST(coalesce(per.updated, 0) AS BIGINT) AS updated_rows,
       CAST((SELECT count(*) FROM init)
            + sum(coalesce(src.n, 0) - coalesce(per.updated, 0)) OVER (ORDER BY reads.batch_id) AS BIGINT) AS rows_after,
       coalesce(past.n, 0) > 0 AS wrote
FROM reads JOIN marks USING (batch_id)
LEFT JOIN past USING (batch_id) LEFT JOIN src USING (batch_id) LEFT JOIN per USING (batch_id)
"""
