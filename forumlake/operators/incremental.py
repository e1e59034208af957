"""Incremental loading: cursor filter, source reduction, merge upsert and the run loop.

The merge is expressed with plain DataFrame operators (no table format is
needed): target rows whose key appears in the source are dropped with an
anti-join and the source rows are appended with a union.  Each run of a
load writes its reduced increment only and commits it through the table's
log (:class:`~forumlake.sources.tables.VersionedTable`), which merges on
read; so a run's cost in writes follows its increment, a run is atomic, a
stopped run leaves no trace, and a rerun resumes after the last committed
run.  A full refresh with the table's own rows folds the increments in.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from forumlake.functions import timestamp_literal
from forumlake.runtime import broadcast_if_small
from forumlake.sources.tables import Commit, CommitConflict, VersionedTable

DEFAULT_TIE_BREAK = ("LastActivityDate", "Score")


def high_water_mark(df: DataFrame, cursor: str):
    """Greatest non-null cursor value, or None for an empty or all-NULL table."""
    return df.agg(F.max(cursor)).first()[0]


def cursor_filter(df: DataFrame, cursor: str, mark, lookback: dt.timedelta | None = None) -> DataFrame:
    """Rows strictly after the mark (minus ``lookback``); NULL cursors are skipped.

    A NULL mark (empty target) passes every row.  The mark is a literal, so
    the comparison is pushed down to the Parquet scan.
    """
    if mark is None:
        return df
    bound = mark - lookback if lookback else mark
    return df.where(F.col(cursor) > (timestamp_literal(bound) if isinstance(bound, dt.datetime) else F.lit(bound)))


def reduce_source(df: DataFrame, key: str, tie_break: tuple[str, ...] = DEFAULT_TIE_BREAK) -> DataFrame:
    """At most one source row per non-null key; identical rows count once.

    Per key the row kept is the greatest by ``tie_break`` columns, then by
    every other column in output order, NULL lowest.  This is one ``max``
    over a struct whose field order encodes that ordering, which Spark
    combines map-side before the shuffle.  Rows with a NULL key are kept,
    with exact repeats removed: they are grouped by their whole content.
    """
    cols = df.columns
    order = [c for c in tie_break if c in cols] + [c for c in cols if c not in tie_break]
    content = F.when(F.col(key).isNull(), F.struct(*cols)).alias("_content")
    best = df.groupBy(F.col(key).alias("_key"), content).agg(F.max(F.struct(*order)).alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in cols])


def align_columns(target: DataFrame, source: DataFrame, add_new_columns: bool = False) -> DataFrame:
    """``source`` with the target's columns and types, new columns last if they are allowed."""
    wanted, given = target.schema, source.schema
    extra = [c for c in given.names if c not in wanted.names]
    if extra and not add_new_columns:
        raise ValueError(f"source has columns the target lacks: {extra}")
    missing = [c for c in wanted.names if c not in given.names]
    if missing:
        raise ValueError(f"source lacks target columns: {missing}")
    if [(f.name, f.dataType) for f in wanted] == [(f.name, f.dataType) for f in given]:
        return source
    return source.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in wanted], *extra)


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    source_rows: int | None = None,
    add_new_columns: bool = False,
) -> DataFrame:
    """Replace every target row whose key is in ``source``; insert the rest.

    ``source`` must already be reduced (one row per non-null key).  NULL keys
    never match, so such source rows are inserted and such target rows kept.
    Matched rows are replaced whole, NULLs included; nothing is deleted.

    The source key set is broadcast when its measured size (``source_rows``)
    allows; otherwise the anti-join shuffles.  With ``add_new_columns`` the
    source may carry columns the target lacks: they are appended and older
    rows get NULL.  Shared columns keep the target's types.
    """
    aligned = align_columns(target, source, add_new_columns)
    keys = aligned.where(F.col(key).isNotNull()).select(key)
    if source_rows is not None:
        keys = broadcast_if_small(keys, source_rows, target.sparkSession)
    kept = target.join(keys, key, "left_anti")
    return kept.unionByName(aligned, allowMissingColumns=add_new_columns)


@dataclass(frozen=True)
class MergeCounts:
    source_rows: int
    inserted_rows: int
    matched_keys: int
    updated_rows: int
    untouched_rows: int
    rows_after: int


def merge_counts(
    target: DataFrame,
    source: DataFrame,
    key: str,
    source_rows: int | None = None,
    target_rows: int | None = None,
) -> MergeCounts:
    """What merging the reduced ``source`` into ``target`` inserts, replaces and keeps.

    Reads only the key column of the target: one aggregation of the target
    rows whose key is in the source, after a size-checked broadcast of the
    source keys.  Row counts already known (from a commit log or a write's
    metrics) can be passed in to skip counting.
    """
    spark = target.sparkSession
    if source_rows is None:
        source_rows = source.count()
    skeys = source.where(F.col(key).isNotNull()).select(key)
    hits = target.select(key).join(broadcast_if_small(skeys, source_rows, spark), key, "inner")
    agg = hits.agg(F.count(F.lit(1)).alias("updated"), F.count_distinct(key).alias("matched")).first()
    if target_rows is None:
        target_rows = target.count()
    updated = agg["updated"] or 0
    matched = agg["matched"] or 0
    return MergeCounts(
        source_rows=source_rows,
        inserted_rows=source_rows - matched,
        matched_keys=matched,
        updated_rows=updated,
        untouched_rows=target_rows - updated,
        rows_after=target_rows - updated + source_rows,
    )


class ChangeCounts(NamedTuple):
    """What one run did to the table."""

    inserted_rows: int
    updated_rows: int
    rows_after: int


@dataclass(frozen=True)
class RunReport:
    """Audit record of one run of an incremental load.

    What the run inserted and replaced is counted from the table's files when
    it is first asked for, so loads that nobody audits pay nothing for it.
    """

    table: VersionedTable
    source: str
    mark_before: dt.datetime | None
    rows_read: int
    rows_past_cursor: int
    version: int  # the table's version after the run
    wrote: bool
    known: ChangeCounts | None = None

    @cached_property
    def counts(self) -> ChangeCounts:
        if self.known is not None:
            return self.known
        counts = change_counts(self.table)[self.version]
        return counts if self.wrote else ChangeCounts(0, 0, counts.rows_after)

    @property
    def inserted_rows(self) -> int:
        return self.counts.inserted_rows

    @property
    def updated_rows(self) -> int:
        return self.counts.updated_rows

    @property
    def rows_after(self) -> int:
        return self.counts.rows_after


@dataclass
class PreparedRun:
    """A run whose output is written but not yet committed."""

    version: int
    source: str
    mark_before: dt.datetime | None
    mark_after: dt.datetime | None
    rows_read: int
    rows_past_cursor: int
    rows: int | None = None  # in the increment


class IncrementalLoader:
    """Keeps a versioned table current from successive source extracts.

    Each :meth:`apply` is one run: the high-water mark of ``cursor`` is taken
    from the table, source rows strictly after it (minus ``lookback``) are
    reduced to one row per key, written as an increment and committed.  When
    no row passes, nothing is committed.

    Runs are labelled by their source (an extract's batch id, a dump file
    name).  With ``once=True`` a source already committed is skipped, which
    makes a replay after a stop resume where it left off.
    """

    def __init__(
        self,
        table: VersionedTable,
        key: str = "PostId",
        cursor: str = "CreationDate",
        lookback: dt.timedelta | None = None,
        tie_break: tuple[str, ...] = DEFAULT_TIE_BREAK,
        add_new_columns: bool = False,
    ):
        self.table = table
        self.spark = table.spark
        self.key = key
        self.cursor = cursor
        self.lookback = lookback
        self.tie_break = tie_break
        self.add_new_columns = add_new_columns

    # -- state -------------------------------------------------------------
    def mark(self):
        head = self.table.latest()
        if head is None or self.cursor is None:
            return None
        if head.cursor == self.cursor:
            return head.mark
        return high_water_mark(self.table.read(), self.cursor)

    def applied_sources(self) -> set[str]:
        return {c.source for c in self.table.commits()}

    def _next_version(self) -> int:
        head = self.table.latest()
        return 0 if head is None else head.version + 1

    def _run_metrics(self) -> list:
        metrics = [F.count(F.lit(1)).alias("rows")]
        if self.cursor is not None:
            metrics.append(F.max(self.cursor).alias("mark"))
        return metrics

    def _passing(self, df: DataFrame, mark) -> DataFrame:
        if self.cursor is None:
            return df
        return cursor_filter(df, self.cursor, mark, self.lookback)

    # -- runs --------------------------------------------------------------
    def full_refresh(self, df: DataFrame, source: str = "full_refresh") -> RunReport:
        """Replace the table with ``df`` as it is (a new version)."""
        version = self._next_version()
        obs = Observation(f"refresh_{version}")
        self.table.write_version(df.observe(obs, *self._run_metrics()), version)
        m = obs.get
        rows = int(m.get("rows", 0) or 0)
        self.table.commit(version, source, self.cursor, m.get("mark"), rows)
        return RunReport(self.table, source, None, rows, rows, version, True, ChangeCounts(rows, 0, rows))

    def prepare(self, source_df: DataFrame, source: str) -> PreparedRun | None:
        """Write one run's output without committing it."""
        head = self.table.latest()
        if head is None:
            raise FileNotFoundError("target table missing: run a full refresh first")
        mark = self.mark()
        version = head.version + 1
        increment, rows_read, rows_past, source_rows, newest = self._stage_increment(source_df, version, mark)
        if rows_past == 0:
            return PreparedRun(head.version, source, mark, mark, rows_read, 0)
        newest = self._mark_after(head, increment, source_rows, newest)
        return PreparedRun(version, source, mark, newest, rows_read, rows_past, source_rows)

    def _stage_increment(self, source_df: DataFrame, version: int, mark):
        """Filter by the cursor, reduce to one row per key and write the result
        as this run's increment; counts and the newest cursor come from the write."""
        source_df = align_columns(self.table.empty(), source_df, self.add_new_columns)
        pass_obs = Observation(f"pass_{version}")
        reduced_obs = Observation(f"reduced_{version}")
        # Counted apart, so that the cursor filter reaches the scan.
        rows_read = source_df.count()
        passing = self._passing(source_df, mark).observe(pass_obs, F.count(F.lit(1)).alias("rows"))
        reduced = reduce_source(passing, self.key, self.tie_break).observe(reduced_obs, *self._run_metrics())
        self._write_increment(reduced, version)
        rows_past = int(pass_obs.get.get("rows", 0) or 0)
        source_rows = int(reduced_obs.get.get("rows", 0) or 0)
        return self.spark.read.schema(reduced.schema).parquet(self.table.own_path(version)), rows_read, rows_past, source_rows, reduced_obs.get.get("mark")

    def _write_increment(self, rows: DataFrame, version: int) -> None:
        self.table.write_version(rows, version)

    def _mark_after(self, head, increment: DataFrame, source_rows: int, newest):
        """Greatest cursor of the table once ``increment`` is in it.

        Rows that pass a strict mark are newer than the whole table.  With a
        lookback, the row that held the mark may be replaced by an older one,
        so the table's keys and cursors are read.
        """
        if self.cursor is None or self.lookback is None:
            return newest
        keys = increment.where(F.col(self.key).isNotNull()).select(self.key)
        stored = self.table.read(head.version, list({self.key: 0, self.cursor: 0}))
        kept = high_water_mark(stored.join(broadcast_if_small(keys, source_rows, self.spark), self.key, "left_anti"), self.cursor)
        return max([m for m in (kept, newest) if m is not None], default=None)

    def commit(self, run: PreparedRun) -> RunReport:
        wrote = run.rows_past_cursor > 0
        if wrote:
            self._publish(run)
        else:
            self.table.note_idle(run_record(run))
        return RunReport(self.table, run.source, run.mark_before, run.rows_read, run.rows_past_cursor, run.version, wrote)

    def _publish(self, run: PreparedRun) -> None:
        self.table.commit(run.version, run.source, self.cursor, run.mark_after, run.rows, self.key, run_record(run))

    def apply(self, source_df: DataFrame, source: str, once: bool = True, refresh: bool = False) -> RunReport | None:
        """One run; None when ``once`` and this source was already committed.

        With ``refresh``, or when there is no table yet, the rows become the
        whole table.  If another writer commits first, the run is done again
        on top of that writer's, so neither loses rows.
        """
        while True:
            if once and source in self.applied_sources():
                return None
            try:
                if refresh or not self.table.exists():
                    return self.full_refresh(source_df, source)
                return self.commit(self.prepare(source_df, source))
            except CommitConflict:
                self.table.refresh()


AUDIT_SCHEMA = (
    "source string, mark_before timestamp_ntz, rows_read bigint, rows_past_cursor bigint, "
    "inserted_rows bigint, updated_rows bigint, rows_after bigint, wrote boolean"
)


def run_record(run: PreparedRun) -> dict:
    """What the table's log keeps of a run for its audit."""
    return {
        "source": run.source,
        "version": run.version,
        "mark_before": run.mark_before.isoformat() if run.mark_before is not None else None,
        "rows_read": run.rows_read,
        "rows_past_cursor": run.rows_past_cursor,
        "wrote": run.rows_past_cursor > 0,
    }


def change_counts(table: VersionedTable) -> dict[int, ChangeCounts]:
    """What every version of ``table`` inserted and replaced, by version.

    One query for each whole table in the log compares the keys of the
    increments since with the keys that it holds; no other column is read.
    """
    counts: dict[int, ChangeCounts] = {}
    chain: list[Commit] = []
    for commit in [*table.commits(), None]:
        if chain and (commit is None or commit.key is None):
            counts |= _chain_counts(table, chain)
            chain = []
        if commit is not None:
            chain.append(commit)
    return counts


def _chain_counts(table: VersionedTable, chain: list[Commit]) -> dict[int, ChangeCounts]:
    """Counts of a whole table and of the increments on top of it."""
    whole, later = chain[0], chain[1:]
    total = whole.rows if whole.rows is not None else table.read(whole.version).count()
    counts = {whole.version: ChangeCounts(total, 0, total)}
    if not later:
        return counts
    key = later[0].key
    base = table.open_run(whole.version)
    runs = [table.open_run(c.version).select(key, F.lit(c.version).alias("run")) for c in later]
    keys = reduce(DataFrame.unionByName, runs).where(F.col(key).isNotNull())
    # How often the key was written before: by earlier increments, or else by the whole table.
    nth = F.row_number().over(Window.partitionBy(key).orderBy("run"))
    stored = base.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("stored"))
    before = F.when(nth > 1, 1).otherwise(F.coalesce("stored", F.lit(0)))
    replaced = keys.join(stored, key, "left").select("run", before.alias("before")).groupBy("run")
    replaced = {r["run"]: r for r in replaced.agg(F.sum("before").alias("rows"), F.count_if(F.col("before") > 0).alias("keys")).collect()}
    for commit in later:
        hit = replaced.get(commit.version)
        rows, matched = (hit["rows"], hit["keys"]) if hit else (0, 0)
        total += commit.rows - rows
        counts[commit.version] = ChangeCounts(commit.rows - matched, rows, total)
    return counts


def load_audit(table: VersionedTable) -> DataFrame:
    """One row per run after the first load, from the log that also commits the runs."""
    counts = change_counts(table)
    rows = []
    for r in table.run_counts():
        mark = dt.datetime.fromisoformat(r["mark_before"]) if r["mark_before"] else None
        known = counts[r["version"]]
        changed = known[:2] if r["wrote"] else (0, 0)
        rows.append((r["source"], mark, r["rows_read"], r["rows_past_cursor"], *changed, known.rows_after, r["wrote"]))
    return table.spark.createDataFrame(rows, AUDIT_SCHEMA)


def changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Keys that ``after`` inserts, updates or deletes, with their number of rows in ``before``.

    ``after`` holds each key once.  A key stored several times before counts
    as updated.  Rows are compared by digest, so whole texts are not shuffled.
    """
    # As text, timestamps keep their microseconds, which JSON would cut.
    exact = [F.col(c).cast("string").alias(c) if kind.startswith("timestamp") else F.col(c) for c, kind in before.dtypes]
    content = F.sha2(F.to_json(F.struct(*exact)), 256)
    old = before.where(F.col(key).isNotNull()).select(key, content.alias("old")).groupBy(key)
    old = old.agg(F.count(F.lit(1)).alias("target_rows"), F.max("old").alias("old"))
    new = after.where(F.col(key).isNotNull()).select(key, content.alias("new"))
    action = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .when((F.col("target_rows") > 1) | (F.col("old") != F.col("new")), "update")
    )
    rows = old.join(new, key, "full").select(key, action.alias("action"), F.coalesce("target_rows", F.lit(0)).alias("target_rows"))
    return rows.where(F.col("action").isNotNull())


def sync_with_dump(table: VersionedTable, dump: DataFrame, key: str, source: str) -> DataFrame:
    """Make ``table`` hold exactly the rows of a full dump, in one committed run.

    Returns the keys that changed; see :func:`changed_keys`.
    """
    before = table.read()
    IncrementalLoader(table, key=key, cursor=None).full_refresh(dump.select(*before.columns), source)
    return changed_keys(before, table.read(), key)


def month_key(c: Column | str) -> Column:
    """Partition value of the creation month: 'yyyy-MM', NULL for a NULL date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, "yyyy-MM")


def incremental_upsert(
    table: VersionedTable,
    df: DataFrame,
    unique_key: str,
    updated_at: str,
    full_refresh: bool = False,
    source: str = "load",
) -> RunReport:
    """One load of ``df`` into ``table``: a full refresh when the table has no
    committed run or when asked, else a cursor-filtered merge on ``unique_key``
    (nothing is written when no row is newer than the table's mark)."""
    loader = IncrementalLoader(table, key=unique_key, cursor=updated_at)
    return loader.apply(df, source, once=False, refresh=full_refresh)
