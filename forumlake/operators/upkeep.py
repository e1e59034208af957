"""Marts that follow the changes of their inputs instead of being rebuilt.

Each mart is a folder of runs.  A run holds only what one change of the
inputs added, and reading the mart puts the runs together.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.operators.joins import skew_aware_join
from forumlake.operators.marts import SKETCH_LOG2, explode_tags, posts_users_wide
from forumlake.runtime import broadcast_if_small
from forumlake.sources.tables import VersionedTable, partition_values, path_exists


class MartRun(NamedTuple):
    number: int
    cause: str  # 'whole', 'posts' or 'authors'
    version: int  # of the posts table that the mart had followed by then

    @property
    def folder(self) -> str:
        return f"run={self.number:06d}.{self.cause}.{self.version}"


class PostsUsersMart:
    """Every post with its author's record, kept current run by run.

    A posts run holds the mart rows of new and changed posts, an authors run
    those of all posts whose authors changed.  A stored row is current if no
    later posts run holds its post and no later authors run its author; so
    no row is written again unless its post or its author changed.  Rows of
    posts without an id are never replaced as posts, only with their author.

    A run counts once Spark has marked it as complete.  One that stopped
    half-way is written again, as the mart knows which versions of the posts
    table it has followed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def runs(self) -> list[MartRun]:
        """Complete runs since the mart was last built as a whole."""
        names = sorted(n for n in partition_values(self.spark, self.path, "run") if path_exists(self.spark, f"{self.path}/run={n}/_SUCCESS"))
        runs = [MartRun(int(number), cause, int(version)) for number, cause, version in (n.split(".") for n in names)]
        starts = [i for i, r in enumerate(runs) if r.cause == "whole"]
        return runs[starts[-1] :] if starts else []

    def _write(self, rows: DataFrame, cause: str, version: int) -> None:
        runs = self.runs()
        run = MartRun(runs[-1].number + 1 if runs else 0, cause, version)
        rows.write.mode("overwrite").parquet(f"{self.path}/{run.folder}")

    def follow_posts(self, posts: VersionedTable, users: DataFrame) -> None:
        """Take in all runs of the staged posts table that the mart has not seen.

        The first call, and a run that replaced the whole posts table, build
        the mart as a whole; other runs cost as much as their increment.
        """
        runs = self.runs()
        seen = runs[-1].version if runs else -1
        new = [c for c in posts.commits() if c.version > seen]
        whole = [c.version for c in new if c.key is None]
        if whole:
            self._write(posts_users_wide(posts.read(whole[-1]), users), "whole", whole[-1])
        for commit in new:
            if commit.version > max(whole, default=-1):
                rows = self.spark.read.parquet(posts.version_path(commit.version))
                owners = rows.select(F.col("OwnerUserId").alias("Id")).distinct()
                known = users.join(broadcast_if_small(owners, commit.rows), "Id", "left_semi")
                self._write(posts_users_wide(rows, known), "posts", commit.version)

    def follow_authors(self, changed: DataFrame, posts: VersionedTable, users: DataFrame) -> None:
        """Take in new records of the authors in ``changed`` (Id), found in ``users``.

        ``posts`` must have been followed up to its latest run.
        """
        ids = changed.select("Id").distinct()
        ids = broadcast_if_small(ids, ids.count())
        rows = posts.read().join(ids.select(F.col("Id").alias("OwnerUserId")), "OwnerUserId", "left_semi")
        self._write(posts_users_wide(rows, users.join(ids, "Id", "left_semi")), "authors", self.runs()[-1].version)

    def read(self) -> DataFrame:
        """The mart as it stands."""
        runs = self.runs()
        if not runs:
            raise FileNotFoundError(f"no complete run in {self.path}")
        parts = {r: self.spark.read.parquet(f"{self.path}/{r.folder}") for r in runs}
        columns = parts[runs[0]].columns
        rows = reduce(DataFrame.unionByName, [df.withColumn("_run", F.lit(r.number)) for r, df in parts.items()])
        for cause, key in (("posts", "PostId"), ("authors", "OwnerUserId")):
            later = [df.select(F.col(key).alias("_key"), F.lit(r.number).alias("_since")) for r, df in parts.items() if r.cause == cause]
            if later:
                since = reduce(DataFrame.unionByName, later).where("_key IS NOT NULL").groupBy("_key").agg(F.max("_since").alias("_since"))
                rows = skew_aware_join(rows, since, key, "_key").where("_since IS NULL OR _run >= _since").drop("_key", "_since")
        return rows.select(*columns)


class TagSketchMart:
    """Estimated distinct posts per tag after each load, from stored sketches.

    With each load the mart stores one sketch per tag of all post ids seen so
    far.  The next load merges its own sketches into them, so earlier posts
    are never read again.  Merging is a union: a post counts once however
    often it is loaded, and the error stays that of a single sketch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def loads(self) -> list[int]:
        done = (n for n in partition_values(self.spark, f"{self.path}/mart", "load") if path_exists(self.spark, f"{self.path}/mart/load={n}/_SUCCESS"))
        return sorted(int(n) for n in done)

    def add(self, load: int, staged: DataFrame) -> None:
        """Take in the rows of ``load``; loads must come in ascending order."""
        earlier = [n for n in self.loads() if n < load]
        sketches = explode_tags(staged).groupBy("tag_exploded").agg(F.hll_sketch_agg("PostId", SKETCH_LOG2).alias("sketch"))
        if earlier:
            stored = self.spark.read.parquet(f"{self.path}/sketches/load={earlier[-1]}")
            sketches = stored.unionByName(sketches).groupBy("tag_exploded").agg(F.hll_union_agg("sketch").alias("sketch"))
        folder = f"{self.path}/sketches/load={load}"
        sketches.write.mode("overwrite").parquet(folder)
        count = F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("bigint")
        mart = self.spark.read.parquet(folder).select("tag_exploded", count.alias("tags_count"))
        mart.write.mode("overwrite").parquet(f"{self.path}/mart/load={load}")

    def read(self) -> DataFrame:
        """The mart after every load: ``load``, ``tag_exploded`` and ``tags_count``."""
        parts = [self.spark.read.parquet(f"{self.path}/mart/load={n}").select(F.lit(n).cast("bigint").alias("load"), "*") for n in self.loads()]
        return reduce(DataFrame.unionByName, parts)
