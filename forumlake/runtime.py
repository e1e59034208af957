"""Session-level helpers: shared working folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of ids that may be broadcast.  A side is only hinted after
# its row count has been measured (or is bounded by design).
DEFAULT_BROADCAST_ROWS = 2_000_000
# Largest measured size of a side of whole rows (such as user records with
# profile text) that may be broadcast.
BROADCAST_BYTES = 64 << 20


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and working tables.

    This is ``spark.checkpoint.dir`` (or the checkpoint directory set on the
    SparkContext).  Every executor must be able to read it, so a job never
    falls back to a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all executors share"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one job run under the shared root."""
    return f"{shared_root(spark)}/forumlake/{name}-{uuid.uuid4().hex[:12]}"


def measured_bytes(df: DataFrame) -> int:
    """Bytes of all rows of ``df``, about: texts by their length, other values as eight bytes each."""
    fixed = {"bigint", "int", "double", "boolean", "date", "timestamp", "timestamp_ntz"}
    size = F.lit(8 * (len(df.columns) + 2))
    for name, kind in df.dtypes:
        if kind not in fixed:
            size = size + F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
    return int(df.agg(F.sum(size.cast("bigint"))).first()[0] or 0)


def broadcast_rows_if_small(df: DataFrame) -> tuple[DataFrame, bool]:
    """``df`` with a broadcast hint, and True, if its measured bytes are within
    ``forumlake.broadcast.maxBytes``; else ``df`` as it is, and False."""
    limit = int(df.sparkSession.conf.get("forumlake.broadcast.maxBytes", None) or BROADCAST_BYTES)
    small = measured_bytes(df) <= limit
    return (F.broadcast(df) if small else df), small


def broadcast_if_small(keys: DataFrame, rows: int, spark: SparkSession | None = None, limit: int | None = None) -> DataFrame:
    """Hint a broadcast of a set of ids only when its measured row count is within
    ``limit`` (default: ``forumlake.broadcast.maxRows``).

    Above the limit the side is left to a shuffle join (and to AQE, which may
    still convert it at run time from measured sizes).
    """
    if limit is None:
        limit = int((spark or keys.sparkSession).conf.get("forumlake.broadcast.maxRows", None) or DEFAULT_BROADCAST_ROWS)
    return F.broadcast(keys) if rows <= limit else keys
