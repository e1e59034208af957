"""Parquet tables: plain replace-on-write tables and a versioned table store.

The versioned store keeps every committed run of a table readable:

* each attempt at a run writes to a folder of its own, so writers never
  touch each other's files;
* a run is either the whole table or an increment: rows that replace those
  with the same key and are added otherwise;
* the run becomes visible when its commit entry, a small JSON file
  ``<path>/_commits/<version>.json``, is renamed into place whole.  Renames
  never replace an entry, so one writer at most commits a version.

Readers resolve a version from the log: the last whole table up to it and
the increments since.  Output of a run that stopped before its commit is
never read.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, asked of the path's Hadoop file system.

    Sessions without JVM access fall back to resolving the path as Parquet.
    """
    jvm = getattr(spark.sparkContext, "_jvm", None)
    if jvm is not None:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def create_text_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small UTF-8 file at ``path`` unless it exists (put-if-absent).

    The text is written beside it and renamed, so the file is never seen
    half written.  Returns False when the file was already there.
    """
    hpath, fs = _fs_path(spark, path)
    if fs.exists(hpath):
        return False
    jvm = spark.sparkContext._jvm
    hpath = fs.makeQualified(hpath)
    draft = jvm.org.apache.hadoop.fs.Path(f"{hpath}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(hpath.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(draft, hpath, spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
    except Py4JJavaError:
        fs.delete(draft, False)
        if fs.exists(hpath):
            return False
        raise
    return True


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small UTF-8 file."""
    hpath, fs = _fs_path(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode("utf-8")
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Names of the files directly under ``path`` ending with ``suffix`` (sorted)."""
    hpath, fs = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile() and st.getPath().getName().endswith(suffix))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the ``column=value`` folders directly under ``path`` (names only, no data read)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{column}="
    names = [st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()]
    return [n[len(prefix):] for n in names if n.startswith(prefix)]


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return a reader of it.

    The plan must not read ``path`` itself (write a new location instead).
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_as_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Replace the named table by ``df``, stored in a new folder under ``path``.

    The name moves to the new files once they are complete, so readers see
    the old table or the new one, and ``df`` may be built from the old one.
    """
    folder = f"{path}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return name_files(df.sparkSession, name, folder, df.columns)


def name_files(spark: SparkSession, name: str, path: str, columns: list[str]) -> DataFrame:
    """Let ``name`` stand for the Parquet files at ``path``, whatever it stood for before."""
    chosen = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {chosen} FROM parquet.`{path}`")
    return spark.table(name)


def read_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """A table by catalog name when the catalog knows it, else a Parquet path."""
    if "/" not in name_or_path and spark.catalog.tableExists(name_or_path):
        return spark.table(name_or_path)
    return spark.read.parquet(name_or_path)


def _iso(value) -> str | None:
    return value.isoformat() if value is not None else None


def _ts(value: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(value) if value else None


class CommitConflict(RuntimeError):
    """Another writer committed this version first."""


@dataclass(frozen=True)
class Commit:
    version: int
    source: str | None
    cursor: str | None
    mark: dt.datetime | None
    rows: int | None
    folder: str | None = None
    key: str | None = None  # of an increment; None for a whole table


class VersionedTable:
    """A Parquet table whose runs are committed atomically through a log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_commits"
        # The log as last read or written by this writer; a new instance reads it afresh.
        self._commits: list[Commit] | None = None
        self._writer = uuid.uuid4().hex[:12]
        self._schemas: dict[int, T.StructType] = {}

    def _own_folder(self, version: int) -> str:
        return f"run-{version:06d}-{self._writer}"

    def own_path(self, version: int) -> str:
        """Where this writer puts its attempt at a run."""
        return f"{self.path}/{self._own_folder(version)}"

    def version_path(self, version: int) -> str:
        """Where a run's files lie: the committed attempt's, or this writer's before any commit."""
        folders = {c.version: c.folder for c in self.commits()}
        return f"{self.path}/{folders.get(version) or self._own_folder(version)}"

    def commits(self) -> list[Commit]:
        """Committed runs in version order (one row per run, the log is tiny)."""
        if self._commits is None:
            self._commits = self._read_log()
        return list(self._commits)

    def refresh(self) -> None:
        """Forget the cached log (another writer may have committed)."""
        self._commits = None

    def _entry_path(self, version: int) -> str:
        return f"{self.log_path}/{version:010d}.json"

    def _read_entries(self) -> list[dict]:
        names = list_files(self.spark, self.log_path, ".json")
        return [json.loads(read_text(self.spark, f"{self.log_path}/{n}")) for n in names]

    def _read_log(self) -> list[Commit]:
        return [
            Commit(e["version"], e.get("source"), e.get("cursor"), _ts(e.get("mark")), e.get("rows"), e.get("folder"), e.get("key"))
            for e in sorted(self._read_entries(), key=lambda e: e["version"])
        ]

    def latest(self) -> Commit | None:
        commits = self.commits()
        return commits[-1] if commits else None

    def exists(self) -> bool:
        return self.latest() is not None

    def read(self, version: int | None = None, columns: list[str] | None = None) -> DataFrame:
        """The table as committed by ``version`` (default: the latest run).

        ``columns``, which must include the key of increments, are the only
        ones read then.
        """
        if version is None:
            head = self.latest()
            if head is None:
                raise FileNotFoundError(f"no committed run in {self.path}")
            version = head.version
        elif version not in {c.version for c in self.commits()}:
            raise FileNotFoundError(f"run {version} of {self.path} was never committed")
        whole, later = self.chain(version)
        return self._merged(self.open_run(whole.version), later, columns)

    def chain(self, version: int) -> tuple[Commit, list[Commit]]:
        """The last whole table up to ``version`` and the increments since."""
        runs = [c for c in self.commits() if c.version <= version]
        start = max(i for i, c in enumerate(runs) if c.key is None)
        return runs[start], runs[start + 1 :]

    def _merged(self, base: DataFrame, later: list[Commit], columns: list[str] | None = None) -> DataFrame:
        """``base`` with the increments on top of it."""
        base = base.select(*(columns or "*"))
        if not later:
            return base
        # The newest row of each key in the increments stands for all older ones.
        key = later[0].key
        parts = [self.open_run(c.version).select(*(columns or "*")).withColumn("_run", F.lit(c.version)) for c in later]
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        columns = [c for c in rows.columns if c != "_run"]
        keyed = rows.where(F.col(key).isNotNull())
        newest = keyed.groupBy(key).agg(F.max_by(F.struct(*columns), "_run").alias("row")).select("row.*")
        kept = base.join(keyed.select(key), key, "left_anti").select(*base.columns)
        added = newest.unionByName(rows.where(F.col(key).isNull()).select(*columns))
        return kept.unionByName(added, allowMissingColumns=True)

    def open_run(self, version: int) -> DataFrame:
        """One run's files; their schema is read from them once."""
        reader = self.spark.read.schema(self._schemas[version]) if version in self._schemas else self.spark.read
        df = reader.parquet(self.version_path(version))
        self._schemas[version] = df.schema
        return df

    def empty(self) -> DataFrame:
        """No rows, with the table's columns."""
        last = self.latest()
        return self.spark.createDataFrame([], self.open_run(last.version).schema)

    def write_version(self, df: DataFrame, version: int) -> None:
        """Write a run's output to this writer's folder; invisible until committed."""
        df.write.mode("overwrite").parquet(self.own_path(version))

    def changes(self) -> DataFrame:
        """What each increment since the last whole table inserted or replaced.

        Columns: ``source`` (the run's), ``change_type`` and the table's own.
        A replaced row appears as ``update_preimage`` as it stood before, its
        successor as ``update_postimage``, any other new row as ``insert``.
        The feed is read from the committed increments themselves, so it
        always agrees with the table.
        """
        runs = self.commits()
        start = max(i for i, c in enumerate(runs) if c.key is None)
        base, later = self.open_run(runs[start].version), runs[start + 1 :]
        if not later:
            return base.limit(0).select(F.lit("").alias("source"), F.lit("").alias("change_type"), "*")
        key, columns = later[0].key, base.columns
        row = F.struct(*columns)
        parts = [self.open_run(c.version).select(F.lit(c.version).alias("_run"), F.lit(c.source).alias("source"), row.alias("row")) for c in later]
        rows = reduce(DataFrame.unionByName, parts).withColumn("_key", F.col(f"row.{key}"))
        order = Window.partitionBy("_key").orderBy("_run")
        keyed = rows.where(F.col("_key").isNotNull()).withColumn("before", F.lag("row").over(order))
        first = keyed.where(F.col("before").isNull()).select("_key", "source")
        replaced = base.select(F.col(key).alias("_key"), row.alias("row")).join(first, "_key").select("_key", "source", "row")
        known = replaced.select("_key").distinct().withColumn("stored", F.lit(True))
        kind = F.when(F.col("before").isNotNull() | F.col("stored"), "update_postimage").otherwise("insert")

        def feed(df: DataFrame, change) -> DataFrame:
            return df.select("source", change.alias("change_type"), "row.*")

        return (
            feed(replaced, F.lit("update_preimage"))
            .unionByName(feed(keyed.where(F.col("before").isNotNull()).select("source", F.col("before").alias("row")), F.lit("update_preimage")))
            .unionByName(feed(keyed.join(known, "_key", "left"), kind))
            .unionByName(feed(rows.where(F.col("_key").isNull()), F.lit("insert")))
        )

    def note_idle(self, counts: dict) -> None:
        """Keep the counts of a run that had nothing to commit."""
        create_text_once(self.spark, f"{self.path}/_idle/{quote(counts['source'], safe='')}.json", json.dumps(counts))

    def run_counts(self) -> list[dict]:
        """Counts of all increments and idle runs (one small entry a run)."""
        idle = f"{self.path}/_idle"
        return [e["counts"] for e in self._read_entries() if e.get("counts")] + [
            json.loads(read_text(self.spark, f"{idle}/{n}")) for n in list_files(self.spark, idle, ".json")
        ]

    def commit(
        self, version: int, source: str | None, cursor: str | None, mark, rows: int | None, key: str | None = None, counts: dict | None = None
    ) -> Commit:
        """Publish a written run by creating its commit entry; with ``key`` it is an increment.

        ``counts``, what the run read and changed, become part of the entry.
        """
        folder = self._own_folder(version)
        entry = {"version": version, "source": source, "cursor": cursor, "mark": _iso(mark), "rows": rows, "folder": folder, "key": key, "counts": counts}
        self._create_entry(entry)
        commit = Commit(version, source, cursor, mark, rows, entry["folder"], key)
        self._remember(commit)
        return commit

    def _create_entry(self, entry: dict) -> None:
        entry["committed_at"] = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()
        if not create_text_once(self.spark, self._entry_path(entry["version"]), json.dumps(entry)):
            existing = json.loads(read_text(self.spark, self._entry_path(entry["version"])))
            if existing.get("folder") != entry["folder"]:
                raise CommitConflict(f"run {entry['version']} of {self.path} was committed by another writer")

    def _remember(self, commit: Commit) -> None:
        if self._commits is not None:
            self._commits = sorted([c for c in self._commits if c.version != commit.version] + [commit], key=lambda c: c.version)

# Stands for the partition of rows whose partition value is NULL.
NULL_PART = "__null__"


@dataclass(frozen=True)
class PartCommit(Commit):
    manifest: tuple[tuple[str, int], ...] = ()


class PartitionedVersionedTable(VersionedTable):
    """A versioned table stored by partition, where a run writes only its partitions.

    Run N writes just the partitions it changes, to ``<path>/run-N/part=<value>``.
    Its commit entry carries a manifest: for every partition of the run, the
    run whose folder holds its files.  An increment lists its own partitions;
    a whole table lists all, those that did not change at their earlier
    files.  So untouched partitions keep their files, every committed version
    stays readable, and a run is atomic (nothing is visible before its commit
    entry).
    """

    def __init__(self, spark: SparkSession, path: str, partition_column: str):
        super().__init__(spark, path)
        self.partition_column = partition_column
        self._schema: T.StructType | None = None

    def _read_log(self) -> list[Commit]:
        return [
            PartCommit(
                e["version"],
                e.get("source"),
                e.get("cursor"),
                _ts(e.get("mark")),
                e.get("rows"),
                e.get("folder"),
                e.get("key"),
                manifest=tuple((p, r) for p, r in e.get("manifest", [])),
            )
            for e in sorted(self._read_entries(), key=lambda e: e["version"])
        ]

    def part_path(self, run: int, part: str) -> str:
        return f"{self.version_path(run)}/{self.partition_column}={part}"

    def manifest(self, version: int | None = None) -> dict[str, int]:
        commits = self.commits()
        if not commits:
            return {}
        chosen = commits[-1] if version is None else next(c for c in commits if c.version == version)
        return dict(chosen.manifest)

    def open_run(self, version: int, parts: set[str] | None = None) -> DataFrame:
        """The rows that a run's manifest lists, optionally only of the given partitions."""
        manifest = self.manifest(version)
        wanted = [self.part_path(run, part) for part, run in sorted(manifest.items()) if parts is None or part in parts]
        if not wanted:
            return self.empty()
        return self.spark.read.schema(self._data_schema()).parquet(*wanted)

    def read_parts(self, parts: set[str]) -> DataFrame:
        """The latest rows of ``parts``, which must include all that increments wrote to."""
        whole, later = self.chain(self.latest().version)
        return self._merged(self.open_run(whole.version, parts), later)

    def _data_schema(self) -> T.StructType:
        if self._schema is None:
            part, run = next(iter(sorted(self.manifest().items())))
            self._schema = self.spark.read.parquet(self.part_path(run, part)).schema
        return self._schema

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self._data_schema())

    def write_parts(self, df: DataFrame, version: int, part_value) -> list[str]:
        """Write ``df`` into run ``version``'s folder, one folder per partition value.

        ``part_value`` is the Column giving each row's partition; the written
        partitions are returned (NULL as the NULL marker).  A REBALANCE hint
        lets AQE size the files of each partition.
        """
        keyed = df.withColumn(self.partition_column, F.coalesce(part_value, F.lit(NULL_PART)))
        keyed.hint("rebalance", self.partition_column).write.mode("overwrite").partitionBy(self.partition_column).parquet(
            self.version_path(version)
        )
        self._schema = T.StructType([f for f in keyed.schema.fields if f.name != self.partition_column])
        return self.written_parts(version)

    def written_parts(self, version: int) -> list[str]:
        """Partition folders of a run, listed from the file system (one name per partition)."""
        return partition_values(self.spark, self.version_path(version), self.partition_column)

    def commit_parts(
        self, version: int, source: str | None, cursor: str | None, mark, rows: int | None, manifest: dict[str, int], key: str | None = None, counts: dict | None = None
    ) -> Commit:
        """Publish a run with the manifest of its partition folders; with ``key`` it is an increment."""
        ordered = sorted(manifest.items())
        entry = {
            "folder": self._own_folder(version),
            "version": version,
            "source": source,
            "cursor": cursor,
            "mark": _iso(mark),
            "rows": rows,
            "manifest": [[p, r] for p, r in ordered],
            "key": key,
            "counts": counts,
        }
        self._create_entry(entry)
        commit = PartCommit(version, source, cursor, mark, rows, entry["folder"], key, manifest=tuple(ordered))
        self._remember(commit)
        return commit
