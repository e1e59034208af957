"""Incremental upserts into a table stored by creation month.

The table is a :class:`~forumlake.sources.tables.PartitionedVersionedTable`
partitioned by the calendar month of the creation date.  A run writes its
increment to the months that it concerns.  Rewriting these months whole in
every run would copy nearly the entire table each time, as edits reach most
months of a large one.  So the increments wait beside the months, where
readers merge them, until :meth:`PartitionedUpsertLoader.fold` rewrites each
month that changed, once for all runs since the last fold; every other month
keeps its files.  Runs and folds are atomic and older versions stay readable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from forumlake.operators.incremental import DEFAULT_TIE_BREAK, ChangeCounts, IncrementalLoader, PreparedRun, RunReport, month_key, run_record
from forumlake.runtime import broadcast_if_small
from forumlake.sources.tables import NULL_PART, CommitConflict, PartitionedVersionedTable

PARTITION_COLUMN = "creation_month"


class PartitionedUpsertLoader(IncrementalLoader):
    """Cursor-based upserts that write only to the creation months they touch."""

    def __init__(
        self,
        spark,
        path: str,
        key: str = "PostId",
        cursor: str = "LastActivityDate",
        month_of: str = "CreationDate",
        tie_break: tuple[str, ...] = DEFAULT_TIE_BREAK,
        lookback=None,
    ):
        super().__init__(PartitionedVersionedTable(spark, path, PARTITION_COLUMN), key, cursor, lookback, tie_break)
        self.month_of = month_of

    def _month(self):
        return month_key(self.month_of)

    def read(self, version: int | None = None) -> DataFrame:
        return self.table.read(version)

    def full_refresh(self, df: DataFrame, source: str = "full_refresh") -> RunReport:
        version = self._next_version()
        obs = Observation(f"partitioned_refresh_{version}")
        parts = self.table.write_parts(df.observe(obs, *self._run_metrics()), version, self._month())
        m = obs.get
        rows = int(m.get("rows", 0) or 0)
        self.table.commit_parts(version, source, self.cursor, m.get("mark"), rows, {p: version for p in parts})
        return RunReport(self.table, source, None, rows, rows, version, True, ChangeCounts(rows, 0, rows))

    def _write_increment(self, rows: DataFrame, version: int) -> None:
        self.table.write_parts(rows, version, self._month())

    def _publish(self, run: PreparedRun) -> None:
        parts = {p: run.version for p in self.table.written_parts(run.version)}
        self.table.commit_parts(run.version, run.source, self.cursor, run.mark_after, run.rows, parts, self.key, run_record(run))

    def fold(self) -> set[str]:
        """Rewrite the months that runs since the last fold touched, and return them.

        These are the months of the runs' rows and those of the rows that
        they replaced, so no replaced row stays in its old month's files.
        """
        while True:
            head = self.table.latest()
            whole, later = self.table.chain(head.version)
            if not later:
                return set()
            keys = reduce(DataFrame.unionByName, [self.table.open_run(c.version).select(self.key) for c in later])
            stored = self.table.open_run(whole.version).select(self.key, F.coalesce(self._month(), F.lit(NULL_PART)).alias("part"))
            replaced = stored.join(broadcast_if_small(keys, sum(c.rows for c in later), self.spark), self.key, "left_semi")
            touched = {r["part"] for r in replaced.select("part").distinct().collect()}.union(*(self.table.manifest(c.version) for c in later))
            version = head.version + 1
            written = self.table.write_parts(self.table.read_parts(touched), version, self._month())
            manifest = {p: r for p, r in self.table.manifest(whole.version).items() if p not in touched} | {p: version for p in written}
            try:
                self.table.commit_parts(version, None, head.cursor, head.mark, None, manifest)
                return touched
            except CommitConflict:
                self.table.refresh()
