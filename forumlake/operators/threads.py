"""Questions joined to their answers: threads, experts, broken links and expertise.

Every function takes posts with one row per id, as :func:`current_posts`
gives them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.functions import split_tags
from forumlake.operators.incremental import reduce_source
from forumlake.runtime import broadcast_if_small
from forumlake.schemas import POST_COLUMNS

QUESTION, ANSWER = 1, 2


def current_posts(posts: DataFrame, columns: list[str]) -> DataFrame:
    """The latest stored row of every non-null id, with only ``columns`` beside the id.

    Few ids are stored more than once.  Only their rows are shuffled and
    compared in full; all others pass through with the wanted columns.
    """
    keyed = posts.where(F.col("Id").isNotNull())
    repeated = keyed.groupBy("Id").count().where("count > 1").select("Id")
    repeated = broadcast_if_small(repeated, repeated.count())
    single = keyed.select("Id", *columns).join(repeated, "Id", "left_anti")
    latest = reduce_source(keyed.select(*POST_COLUMNS).join(repeated, "Id", "left_semi"), "Id")
    return single.unionByName(latest.select("Id", *columns))


def _of_type(posts: DataFrame, code: int) -> DataFrame:
    return posts.where(F.col("PostTypeId") == code)


def question_threads(posts: DataFrame) -> DataFrame:
    """One row per question and answer in reading order, the accepted answer first.

    A question without answers has one row with NULL answer columns.
    """
    questions = _of_type(posts, QUESTION).select(
        F.col("Id").alias("QuestionId"),
        "AcceptedAnswerId",
        "Title",
        split_tags("Tags").alias("TagsArray"),
        F.col("Score").alias("QuestionScore"),
        F.col("CreationDate").alias("QuestionCreationDate"),
        F.col("OwnerUserId").alias("QuestionOwnerUserId"),
    )
    answers = _of_type(posts, ANSWER).where(F.col("ParentId").isNotNull()).select(
        F.col("ParentId").alias("QuestionId"),
        F.col("Id").alias("AnswerId"),
        F.col("Score").alias("AnswerScore"),
        F.col("CreationDate").alias("AnswerCreationDate"),
        F.col("OwnerUserId").alias("AnswerOwnerUserId"),
    )
    accepted = F.coalesce(F.col("AcceptedAnswerId") == F.col("AnswerId"), F.lit(False))
    rows = questions.join(answers, "QuestionId", "left").withColumn("is_accepted", F.when(F.col("AnswerId").isNotNull(), accepted))
    reading = Window.partitionBy("QuestionId").orderBy(
        F.desc("is_accepted"), F.desc("AnswerScore"), F.asc_nulls_last("AnswerCreationDate"), F.asc("AnswerId")
    )
    position = F.when(F.col("AnswerId").isNotNull(), F.row_number().over(reading))
    return rows.select(
        "QuestionId",
        "AnswerId",
        position.alias("answer_position"),
        "is_accepted",
        "Title",
        "TagsArray",
        *[f"Question{c}" for c in ("Score", "CreationDate", "OwnerUserId")],
        *[f"Answer{c}" for c in ("Score", "CreationDate", "OwnerUserId")],
    )


def tag_experts(posts: DataFrame) -> DataFrame:
    """Per tag and author: answers to questions carrying the tag, how many were accepted, and their score."""
    questions = _of_type(posts, QUESTION).select(
        F.col("Id").alias("ParentId"), "AcceptedAnswerId", F.array_distinct(split_tags("Tags")).alias("tags")
    )
    answers = _of_type(posts, ANSWER).where("ParentId IS NOT NULL AND OwnerUserId IS NOT NULL").select("Id", "ParentId", "OwnerUserId", "Score")
    rows = answers.join(questions, "ParentId").select(
        F.explode("tags").alias("tag_exploded"), "OwnerUserId", "Score", (F.col("Id") == F.col("AcceptedAnswerId")).alias("accepted")
    )
    return rows.groupBy("tag_exploded", "OwnerUserId").agg(
        F.count(F.lit(1)).alias("answers"), F.count_if("accepted").alias("accepted_answers"), F.sum("Score").alias("total_score")
    )


def broken_links(posts: DataFrame) -> DataFrame:
    """One row per post and problem with its links or its answer counter.

    ``question_missing``: an answer to no stored question.
    ``accepted_missing``: the accepted answer is no stored post.
    ``accepted_not_own``: it is a post, but no answer to this question.
    ``answer_count_differs``: the counter is not the number of stored answers.
    """
    questions, answers = _of_type(posts, QUESTION), _of_type(posts, ANSWER)

    def problem(rows: DataFrame, name: str | F.Column, stated: str, found=None) -> DataFrame:
        name = F.lit(name) if isinstance(name, str) else name
        found = F.lit(None).cast("bigint") if found is None else found
        return rows.select(F.col("Id").alias("PostId"), name.alias("problem"), F.col(stated).alias("stated"), found.alias("answers_found"))

    lost = answers.select("Id", "ParentId").join(questions.select(F.col("Id").alias("ParentId")), "ParentId", "left_anti")
    targets = posts.select(
        F.col("Id").alias("AcceptedAnswerId"), F.when(F.col("PostTypeId") == ANSWER, F.col("ParentId")).alias("answers_to"), F.lit(True).alias("stored")
    )
    accepted = questions.where(F.col("AcceptedAnswerId").isNotNull()).select("Id", "AcceptedAnswerId").join(targets, "AcceptedAnswerId", "left")
    wrong = accepted.where(~F.col("answers_to").eqNullSafe(F.col("Id")))
    kind = F.when(F.col("stored"), "accepted_not_own").otherwise("accepted_missing")
    counts = answers.where(F.col("ParentId").isNotNull()).groupBy(F.col("ParentId").alias("Id")).agg(F.count(F.lit(1)).alias("found"))
    counted = questions.select("Id", "AnswerCount").join(counts, "Id", "left").withColumn("found", F.coalesce("found", F.lit(0)))
    differs = counted.where(F.coalesce("AnswerCount", F.lit(0)) != F.col("found"))
    return (
        problem(lost, "question_missing", "ParentId")
        .unionByName(problem(wrong, kind, "AcceptedAnswerId"))
        .unionByName(problem(differs, "answer_count_differs", "AnswerCount", F.col("found")))
    )


def expert_rank(posts: DataFrame, folder: str, damping: float = 0.85, tolerance: float = 5e-4, steps: int = 6) -> DataFrame:
    """Expertise of everyone who answered somebody or was answered, summing to 1.

    People pass ``damping`` of their expertise on to those who answered them,
    in proportion to the answers; what is left is spread evenly.  Since the
    even part is the same for all, the scores are found up to a factor from
    ``score = 1 + damping * received`` and scaled at the end.

    ``steps`` rounds run as one job whose result is written to ``folder``;
    the jobs end when no score has grown by more than ``tolerance`` of itself.
    What is missing then is smaller still, as growth at least halves from job
    to job.
    """
    spark = posts.sparkSession
    questions = _of_type(posts, QUESTION).select(F.col("Id").alias("ParentId"), F.col("OwnerUserId").alias("asker"))
    answers = _of_type(posts, ANSWER).where(F.col("ParentId").isNotNull()).select("ParentId", F.col("OwnerUserId").alias("answerer"))
    pairs = answers.join(questions, "ParentId").where("asker <> answerer").groupBy("asker", "answerer").agg(F.count(F.lit(1)).alias("n"))
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    given = pairs.groupBy(F.col("answerer").alias("OwnerUserId")).agg(F.sum("n").alias("answers_given"))
    received = pairs.groupBy(F.col("asker").alias("OwnerUserId")).agg(F.sum("n").alias("answers_received"))
    people = given.join(received, "OwnerUserId", "full").fillna(0)
    shares = pairs.join(received.withColumnRenamed("OwnerUserId", "asker"), "asker").select(
        "asker", "answerer", (F.col("n") / F.col("answers_received")).alias("share")
    )
    people.write.parquet(f"{folder}/people")
    people = spark.read.parquet(f"{folder}/people")
    shares.write.parquet(f"{folder}/shares")
    shares = spark.read.parquet(f"{folder}/shares")
    even = people.select("OwnerUserId", F.lit(1.0).alias("score"))
    now, turn, grown = even, 0, 1.0
    while grown > tolerance:
        before = now
        for _ in range(steps):
            passed = shares.join(now.withColumnRenamed("OwnerUserId", "asker"), "asker")
            passed = passed.select(F.col("answerer").alias("OwnerUserId"), (damping * F.col("share") * F.col("score")).alias("score"))
            now = even.unionByName(passed).groupBy("OwnerUserId").agg(F.sum("score").alias("score"))
        turn += 1
        now.write.parquet(f"{folder}/scores-{turn}")
        now = spark.read.parquet(f"{folder}/scores-{turn}")
        change = now.join(before.withColumnRenamed("score", "old"), "OwnerUserId")
        grown = change.agg(F.max(1 - F.col("old") / F.col("score"))).first()[0] or 0.0
    total = now.agg(F.sum("score")).first()[0] or 1.0
    return people.join(now, "OwnerUserId").select("OwnerUserId", "answers_given", "answers_received", (F.col("score") / total).alias("expertise"))
