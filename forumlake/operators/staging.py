"""Silver staging of raw posts: tag arrays, the PostId key and post type labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions import post_type_label, split_tags
from forumlake.runtime import broadcast_if_small
from forumlake.schemas import POST_COLUMNS, POST_TYPES, STAGED_COLUMNS


def tags_to_array(df: DataFrame, delimiter: str = "|") -> DataFrame:
    """Append ``TagsArray`` parsed from ``Tags`` and drop ``Tags``."""
    return df.withColumn("TagsArray", split_tags("Tags", delimiter)).drop("Tags")


def rename_post_key(df: DataFrame) -> DataFrame:
    """Rename ``Id`` to ``PostId`` in place."""
    return df.withColumnRenamed("Id", "PostId")


def add_post_type(df: DataFrame) -> DataFrame:
    """Append the ``PostType`` label of ``PostTypeId`` (NULL when unknown)."""
    return df.withColumn("PostType", post_type_label("PostTypeId"))


def post_type_dimension(spark: SparkSession) -> DataFrame:
    """The post type code table as a 15-row relation (a local VALUES table)."""
    values = ", ".join(f"({k}, '{v}')" for k, v in POST_TYPES)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t(PostTypeId, PostType)")


def join_post_types(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left join a post type dimension table, keeping the input's column order.

    A code table is small, so it is broadcast and every task gets a copy
    instead of shuffling the posts; its row count is measured first, and a
    dimension too large to broadcast is joined by shuffle instead.
    """
    dim = dimension.select(
        F.col("PostTypeId").cast("bigint").alias("_type_key"), F.col("PostType")
    )
    out = df.join(broadcast_if_small(dim, dim.count()), df["PostTypeId"] == dim["_type_key"], "left")
    return out.drop("_type_key")


def stage_posts(raw: DataFrame, extra_leading: list[str] | None = None) -> DataFrame:
    """Raw posts (22 columns) to staged posts (23 columns), one row per input row.

    ``extra_leading`` names columns kept in front of the post columns, such as
    the batch id of an extract.
    """
    lead = list(extra_leading or [])
    staged = raw.select(*lead, *POST_COLUMNS).transform(tags_to_array).transform(rename_post_key).transform(add_post_type)
    return staged.select(*lead, *STAGED_COLUMNS)
