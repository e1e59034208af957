"""Declarative data-quality rules: suite reports, row gates and report history.

A rule is a column predicate.  A whole suite is evaluated in one aggregation
(one scan, every rule counted side by side), and gating tags each row with
the names of the rules it breaks in the same projection.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions import timestamp_literal


@dataclass(frozen=True)
class Rule:
    """One expectation on one column.

    ``kind`` is 'not_null', 'between' (inclusive ``low``/``high``, either
    optional, each a literal or a Column) or 'in_set' (``values``).  Range and
    set rules skip NULLs.
    """

    name: str
    column: str
    kind: str
    low: object = None
    high: object = None
    values: tuple = field(default_factory=tuple)

    def violation(self) -> Column:
        c = F.col(self.column)
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "between":
            broken = F.lit(False)
            if self.low is not None:
                broken = broken | (c < _as_col(self.low))
            if self.high is not None:
                broken = broken | (c > _as_col(self.high))
            return c.isNotNull() & F.coalesce(broken, F.lit(False))
        if self.kind == "in_set":
            return c.isNotNull() & ~c.isin(list(self.values))
        raise ValueError(f"unknown rule kind {self.kind}")

    def definition(self) -> str:
        if self.kind == "not_null":
            return f"{self.column} IS NOT NULL"
        if self.kind == "between":
            parts = []
            if self.low is not None:
                parts.append(f"{self.column} >= {_describe(self.low)}")
            if self.high is not None:
                parts.append(f"{self.column} <= {_describe(self.high)}")
            return " AND ".join(parts) + " (NULL skipped)"
        return f"{self.column} IN ({', '.join(map(str, self.values))}) (NULL skipped)"


def _as_col(v) -> Column:
    if isinstance(v, dt.datetime):
        return timestamp_literal(v)
    return v if isinstance(v, Column) else F.lit(v)


def _describe(v) -> str:
    """A constant as text, or the name of the column that holds each row's bound."""
    return str(v).removeprefix("Column<'").removesuffix("'>")


def posts_suite(bound) -> list[Rule]:
    """The four-rule posts suite: id and creation date present, no date after
    ``bound`` (a timestamp, or a Column for a per-row bound), type 1-4."""
    return [
        Rule("id_not_null", "Id", "not_null"),
        Rule("created_not_null", "CreationDate", "not_null"),
        Rule("created_not_after", "CreationDate", "between", high=bound),
        Rule("type_in_set", "PostTypeId", "in_set", values=(1, 2, 3, 4)),
    ]


REPORT_COLUMNS = [
    "suite",
    "rule",
    "column_name",
    "element_count",
    "missing_count",
    "unexpected_count",
    "success",
]


def validate(df: DataFrame, rules: list[Rule], suite: str, group_cols: list[str] | None = None) -> DataFrame:
    """One report row per rule (per group, when ``group_cols`` is given).

    All rules are counted in a single aggregation, then the per-rule counts
    are turned into rows with ``inline``.  An empty input gives one passing
    row per rule with zero counts.
    """
    group_cols = list(group_cols or [])
    aggs = [F.count(F.lit(1)).alias("_elements")]
    for i, r in enumerate(rules):
        aggs.append(F.count_if(F.col(r.column).isNull()).alias(f"_m{i}"))
        aggs.append(F.count_if(r.violation()).alias(f"_u{i}"))
    counted = df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("rule_order"),
                F.lit(r.name).alias("rule"),
                F.lit(r.column).alias("column_name"),
                F.lit(r.definition()).alias("definition"),
                F.col(f"_m{i}").alias("missing_count"),
                F.col(f"_u{i}").alias("unexpected_count"),
            )
            for i, r in enumerate(rules)
        ]
    )
    rows = counted.select(*group_cols, F.col("_elements").alias("element_count"), F.inline(entries))
    return rows.select(
        *group_cols,
        F.lit(suite).alias("suite"),
        "rule_order",
        "rule",
        "column_name",
        "definition",
        F.col("element_count").cast("bigint").alias("element_count"),
        F.col("missing_count").cast("bigint").alias("missing_count"),
        F.col("unexpected_count").cast("bigint").alias("unexpected_count"),
        (F.col("unexpected_count") == 0).alias("success"),
    )


def suite_passed(report: DataFrame) -> bool:
    """True when every rule of the report passed."""
    return report.agg(F.bool_and("success")).first()[0] is not False


def broken_rules(rules: list[Rule]) -> Column:
    """Names of the rules a row breaks, in suite order (empty when none)."""
    return F.array_compact(F.array(*[F.when(r.violation(), F.lit(r.name)) for r in rules])).cast("array<string>")


def flag_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Append ``broken_rules`` to every row."""
    return df.withColumn("broken_rules", broken_rules(rules))


class QualityGateBlocked(RuntimeError):
    """Raised when the share of rejected rows exceeds the allowed limit."""

    def __init__(self, rejects: int, total: int, limit: float):
        super().__init__(f"{rejects} of {total} rows rejected, above the limit of {limit:.2%}")
        self.rejects = rejects
        self.total = total
        self.limit = limit


@dataclass
class GateOutcome:
    passing_path: str
    quarantine_path: str
    rows: int
    rejects: int
    blocked: bool
    limit: float


def gate(df: DataFrame, rules: list[Rule], out_dir: str, max_reject_ratio: float) -> GateOutcome:
    """Split rows into passing rows and rejects in one scan and one write.

    Rows are flagged and written once, partitioned by a pass/reject marker,
    so the input is read a single time.  The reject share is then measured;
    above ``max_reject_ratio`` the outcome is marked blocked and the passing
    rows must not be loaded (see :func:`gated_rows`).
    """
    flagged = flag_rows(df, rules).withColumn(
        "_gate", F.when(F.size("broken_rules") > 0, F.lit("reject")).otherwise(F.lit("pass"))
    )
    flagged.write.mode("overwrite").partitionBy("_gate").parquet(out_dir)
    counts = {
        r["_gate"]: r["n"]
        for r in flagged.sparkSession.read.parquet(out_dir).groupBy("_gate").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    rejects = counts.get("reject", 0)
    rows = rejects + counts.get("pass", 0)
    blocked = rows > 0 and rejects / rows > max_reject_ratio
    return GateOutcome(f"{out_dir}/_gate=pass", f"{out_dir}/_gate=reject", rows, rejects, blocked, max_reject_ratio)


def read_gate_part(spark, path: str, like: DataFrame, with_rules: bool) -> DataFrame:
    """Read one side of a gate's output (empty with the right schema if absent)."""
    from pyspark.sql import types as T

    schema = T.StructType(like.schema.fields + [T.StructField("broken_rules", T.ArrayType(T.StringType(), True))])
    df = spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)
    return df if with_rules else df.drop("broken_rules")


def gated_rows(spark, outcome: GateOutcome, like: DataFrame) -> DataFrame:
    """Passing rows of a gate; raises :class:`QualityGateBlocked` when blocked."""
    if outcome.blocked:
        raise QualityGateBlocked(outcome.rejects, outcome.rows, outcome.limit)
    return read_gate_part(spark, outcome.passing_path, like, with_rules=False)


def _exists(spark, path: str) -> bool:
    from forumlake.sources.tables import path_exists

    return path_exists(spark, path)
