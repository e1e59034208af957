"""Jobs on questions and their answers: the thread mart, experts, link checks and expertise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlake.operators import threads as T
from forumlake.plans import inputs
from forumlake.plans.sqlparts import CURRENT_CTE, TAGS_ARRAY
from forumlake.runtime import work_dir
from forumlake.sources.tables import replace_table, save_as_table


def _current(spark: SparkSession, data_dir: str, folder: str, columns: list[str]) -> DataFrame:
    """One row per post id, stored once because the jobs join it to itself."""
    return replace_table(T.current_posts(inputs.posts(spark, data_dir), columns), f"{folder}/current")


def question_answers_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the thread mart: every question with its answers in reading order."""
    folder = work_dir(spark, "question_answers")
    columns = ["PostTypeId", "ParentId", "AcceptedAnswerId", "Title", "Tags", "Score", "CreationDate", "OwnerUserId"]
    threads = T.question_threads(_current(spark, data_dir, folder, columns))
    return save_as_table(threads, "marts_question_answers", folder)


_LINKED = f"""
WITH {CURRENT_CTE},
q AS (SELECT * FROM cur WHERE PostTypeId = 1),
a AS (SELECT * FROM cur WHERE PostTypeId = 2)
"""

QUESTION_ANSWERS_MART_SQL = _LINKED + f""",
t AS (
  SELECT q.Id AS QuestionId, a.Id AS AnswerId,
         CASE WHEN a.Id IS NOT NULL THEN coalesce(q.AcceptedAnswerId = a.Id, false) END AS is_accepted,
         q.Title, {TAGS_ARRAY.replace('Tags', 'q.Tags')} AS TagsArray,
         q.Score AS QuestionScore, q.CreationDate AS QuestionCreationDate, q.OwnerUserId AS QuestionOwnerUserId,
         a.Score AS AnswerScore, a.CreationDate AS AnswerCreationDate, a.OwnerUserId AS AnswerOwnerUserId
  FROM q LEFT JOIN a ON a.ParentId = q.Id
)
SELECT QuestionId, AnswerId,
       CASE WHEN AnswerId IS NOT NULL THEN CAST(row_number() OVER (
         PARTITION BY QuestionId
         ORDER BY is_accepted DESC, AnswerScore DESC, AnswerCreationDate ASC NULLS LAST, AnswerId
       ) AS INTEGER) END AS answer_position,
       * EXCLUDE (QuestionId, AnswerId)
FROM t
"""


def tag_experts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag, who answers its questions, with accepted answers and total score."""
    columns = ["PostTypeId", "ParentId", "AcceptedAnswerId", "Tags", "Score", "OwnerUserId"]
    return T.tag_experts(_current(spark, data_dir, work_dir(spark, "tag_experts"), columns))


TAG_EXPERTS_SQL = _LINKED + f""",
t AS (
  SELECT unnest(list_distinct({TAGS_ARRAY.replace('Tags', 'q.Tags')})) AS tag_exploded, a.OwnerUserId, a.Score,
         coalesce(q.AcceptedAnswerId = a.Id, false) AS accepted
  FROM q JOIN a ON a.ParentId = q.Id WHERE a.OwnerUserId IS NOT NULL
)
SELECT tag_exploded, OwnerUserId, count(*) AS answers, count(*) FILTER (WHERE accepted) AS accepted_answers,
       CAST(sum(Score) AS BIGINT) AS total_score
FROM t GROUP BY 1, 2
"""


def post_links_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken links between questions and answers, and answer counters that are off."""
    columns = ["PostTypeId", "ParentId", "AcceptedAnswerId", "AnswerCount"]
    return T.broken_links(_current(spark, data_dir, work_dir(spark, "post_links"), columns))


POST_LINKS_CHECK_SQL = _LINKED + """,
n AS (SELECT q.Id, count(a.Id) AS found FROM q LEFT JOIN a ON a.ParentId = q.Id GROUP BY q.Id)
SELECT Id AS PostId, 'question_missing' AS problem, ParentId AS stated, CAST(NULL AS BIGINT) AS answers_found
FROM a WHERE ParentId IS NULL OR ParentId NOT IN (SELECT Id FROM q)
UNION ALL
SELECT Id, 'accepted_missing', AcceptedAnswerId, NULL
FROM q WHERE AcceptedAnswerId IS NOT NULL AND AcceptedAnswerId NOT IN (SELECT Id FROM cur)
UNION ALL
SELECT Id, 'accepted_not_own', AcceptedAnswerId, NULL
FROM q WHERE AcceptedAnswerId IN (SELECT Id FROM cur)
  AND NOT EXISTS (SELECT 1 FROM a WHERE a.Id = q.AcceptedAnswerId AND a.ParentId = q.Id)
UNION ALL
SELECT q.Id, 'answer_count_differs', q.AnswerCount, n.found
FROM q JOIN n ON n.Id = q.Id WHERE coalesce(q.AnswerCount, 0) <> n.found
"""


def expert_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """People ranked by whom they answer: answering good answerers counts for more."""
    folder = work_dir(spark, "expert_rank")
    return T.expert_rank(_current(spark, data_dir, folder, ["PostTypeId", "ParentId", "OwnerUserId"]), folder)
