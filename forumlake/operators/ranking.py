"""Top-k with ties, without moving a whole group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_ranks(
    counts: DataFrame,
    group_cols: list[str],
    value_col: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep rows whose rank within their group is at most ``k``.

    The rank is 1 plus the number of rows of the same group with a strictly
    greater value, so ties share a rank and the next rank is skipped.

    Spark cuts every task's rows to the leading ranks before the shuffle
    (``WindowGroupLimit``), so a hot group reaches its window as a few rows
    per task.
    """
    order = Window.partitionBy(*group_cols).orderBy(F.desc(value_col))
    return counts.withColumn(rank_col, F.rank().over(order)).where(F.col(rank_col) <= k)
