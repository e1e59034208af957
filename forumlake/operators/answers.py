"""How questions get answered: answer latency and unanswered questions per tag.

Answers are aggregated per question before any join (map-side, so a
question with very many answers is one partial row per task), and questions
are reduced to one row each, so every join here is between tables with
unique keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions import month_start, timestamp_literal
from forumlake.operators.incremental import reduce_source

# Relative accuracy parameter of the percentile sketches (1/accuracy error).
PERCENTILE_ACCURACY = 10_000


def questions(staged: DataFrame) -> DataFrame:
    """One row per question id (its latest stored version), with a creation date."""
    q = staged.where((F.col("PostTypeId") == 1) & F.col("PostId").isNotNull() & F.col("CreationDate").isNotNull())
    return reduce_source(q.drop("Body", "Title"), "PostId")


def first_answers(staged: DataFrame) -> DataFrame:
    """Per question id: the earliest answer time and the number of answer rows."""
    return (
        staged.where((F.col("PostTypeId") == 2) & F.col("ParentId").isNotNull())
        .groupBy(F.col("ParentId").alias("PostId"))
        .agg(F.min("CreationDate").alias("first_answer_at"), F.count(F.lit(1)).alias("answers"))
    )


def answer_times(staged: DataFrame) -> DataFrame:
    """Per answer id: its (earliest) creation time."""
    return (
        staged.where((F.col("PostTypeId") == 2) & F.col("PostId").isNotNull())
        .groupBy(F.col("PostId").alias("AcceptedAnswerId"))
        .agg(F.min("CreationDate").alias("accepted_at"), F.lit(True).alias("accepted_found"))
    )


def _hours(later: str, earlier: str):
    """Hours between two timestamps without time zone; NULL when ``later`` comes first."""
    gap = F.col(later) - F.col(earlier)
    # Days as a long: dates may lie a century apart.
    seconds = (F.extract(F.lit("DAY"), gap).cast("long") * 24 + F.extract(F.lit("HOUR"), gap)) * 3600 + F.extract(F.lit("MINUTE"), gap) * 60
    return F.when(F.col(later) >= F.col(earlier), (seconds + F.extract(F.lit("SECOND"), gap)).cast("double") / 3600)


def answer_latency(staged: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per tag and question month: questions, answered and accepted counts, and
    the median and 90th percentile hours to the first and to the accepted answer.

    A question is answered when some answer row names it as parent, and
    accepted when its accepted answer is among the stored answers; latencies
    use the answers' creation dates where they are known.

    Percentiles are sketch-based (``percentile_approx``), which merge
    map-side; a latency is left out when the answer predates the question.
    """
    q = questions(staged).select("PostId", "CreationDate", "AcceptedAnswerId", "TagsArray")
    q = q.join(first_answers(staged), "PostId", "left")
    # Most questions have no accepted answer; they would all meet in one task of the join.
    chosen = q.where(F.col("AcceptedAnswerId").isNotNull()).join(answer_times(staged), "AcceptedAnswerId", "left")
    joined = chosen.unionByName(q.where(F.col("AcceptedAnswerId").isNull()), allowMissingColumns=True)
    rows = joined.select(
        F.explode("TagsArray").alias("tag_exploded"),
        month_start("CreationDate").alias("month"),
        _hours("first_answer_at", "CreationDate").alias("first_h"),
        _hours("accepted_at", "CreationDate").alias("accept_h"),
        F.coalesce(F.col("answers") > 0, F.lit(False)).alias("answered"),
        F.coalesce(F.col("accepted_found"), F.lit(False)).alias("accepted"),
    )
    return rows.groupBy("tag_exploded", "month").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_if("answered").alias("answered"),
        F.count_if("accepted").alias("accepted"),
        F.percentile_approx("first_h", 0.5, accuracy).alias("median_hours_to_first_answer"),
        F.percentile_approx("first_h", 0.9, accuracy).alias("p90_hours_to_first_answer"),
        F.percentile_approx("accept_h", 0.5, accuracy).alias("median_hours_to_accepted_answer"),
    )


def unanswered_questions(staged: DataFrame, as_of: dt.datetime, grace: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Per tag and question month: questions old enough to judge (created at
    least ``grace`` before ``as_of``) and those with no answer and no accepted
    answer."""
    q = questions(staged).where(F.col("CreationDate") <= timestamp_literal(as_of - grace))
    answered = first_answers(staged).select("PostId", F.lit(True).alias("has_answer"))
    flagged = q.join(answered, "PostId", "left").select(
        F.explode("TagsArray").alias("tag_exploded"),
        month_start("CreationDate").alias("month"),
        (F.col("has_answer").isNull() & F.col("AcceptedAnswerId").isNull()).alias("unanswered"),
    )
    return flagged.groupBy("tag_exploded", "month").agg(
        F.count(F.lit(1)).alias("questions"), F.count_if("unanswered").alias("unanswered")
    )
