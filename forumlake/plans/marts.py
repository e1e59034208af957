"""Gold jobs: tag popularity, trends, author activity and the one-big-table mart.

Each job reads the stored tables of ``data_dir`` and returns a DataFrame.
Jobs that publish a mart write it to a fresh location under the session's
shared working folder and return a reader of what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.operators import marts as M
from forumlake.operators.overlap import tag_author_overlap as find_author_overlap
from forumlake.plans import inputs
from forumlake.plans.sqlparts import RAW_POST_LIST, STAGED_CTE, staged_from
from forumlake.runtime import work_dir
from forumlake.schemas import STAGED_COLUMNS, USER_COLUMNS
from forumlake.sources.tables import save_as_table

# --- staging and the tag bridge ---------------------------------------------


def stage_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw posts to staged posts: TagsArray, PostId key, PostType label."""
    return inputs.staged_posts(spark, data_dir)


STAGE_POSTS_SQL = staged_from("posts")


def explode_post_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post-tag bridge: one row per tag element of every staged post."""
    return M.explode_tags(inputs.staged_posts(spark, data_dir))


EXPLODE_POST_TAGS_SQL = f"""
WITH {STAGED_CTE}
SELECT PostId, unnest(TagsArray) AS tag_exploded FROM staged
"""

# --- tag popularity -----------------------------------------------------------

_EXACT_TAG_COUNTS = f"""
WITH {STAGED_CTE},
pairs AS (SELECT PostId, unnest(TagsArray) AS tag_exploded FROM staged)
SELECT tag_exploded, count(DISTINCT PostId) AS tags_count
FROM pairs GROUP BY tag_exploded
"""


def gold_top_tags_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tag mart: estimated distinct posts per tag, most popular first."""
    mart = M.tag_post_counts(inputs.staged_posts(spark, data_dir), exact=False)
    written = save_as_table(mart, "marts_top_tags", work_dir(spark, "marts_top_tags"))
    return written.orderBy(F.desc("tags_count"), F.asc("tag_exploded"))


# The mart's estimate is checked against the exact count.
TOP_TAGS_EXACT_SQL = _EXACT_TAG_COUNTS + " ORDER BY tags_count DESC, tag_exploded"


def top_tags_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct posts per tag, most popular first (audit of the estimate)."""
    return M.tag_post_counts(inputs.staged_posts(spark, data_dir), exact=True)


def tag_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags ranked by distinct posts, keeping ranks 1 to 10 with ties."""
    counts = M.tag_post_counts(inputs.staged_posts(spark, data_dir), exact=True)
    return M.tag_ranking(counts, 10)


TAG_RANKING_SQL = f"""
SELECT * FROM (
  SELECT tag_exploded, tags_count, CAST(rank() OVER (ORDER BY tags_count DESC) AS INTEGER) AS tag_rank
  FROM ({_EXACT_TAG_COUNTS})
) WHERE tag_rank <= 10
"""

_MONTHLY_TAG_POSTS = f"""
WITH {STAGED_CTE},
pairs AS (
  SELECT PostId, CAST(date_trunc('month', CreationDate) AS DATE) AS month, unnest(TagsArray) AS tag_exploded
  FROM staged WHERE PostId IS NOT NULL AND CreationDate IS NOT NULL
),
m AS (SELECT tag_exploded, month, count(DISTINCT PostId) AS posts FROM pairs GROUP BY 1, 2)
"""


def tag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per tag and month with the change on the previous month."""
    return M.tag_trends(inputs.staged_posts(spark, data_dir))


TAG_TRENDS_SQL = (
    _MONTHLY_TAG_POSTS
    + """
SELECT a.tag_exploded, a.month, a.posts,
       coalesce(b.posts, 0) AS prev_posts, a.posts - coalesce(b.posts, 0) AS change
FROM m a LEFT JOIN m b
  ON a.tag_exploded = b.tag_exploded AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""
)


def monthly_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most used tags of each month, ties included."""
    return M.monthly_top_tags(inputs.staged_posts(spark, data_dir), 5)


MONTHLY_TOP_TAGS_SQL = (
    _MONTHLY_TAG_POSTS
    + """
SELECT month, tag_exploded, posts, tag_rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY posts DESC) AS INTEGER) AS tag_rank FROM m
) WHERE tag_rank <= 5
"""
)


def tag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: rows, distinct posts, score, views, answered, accepted, closed."""
    return M.tag_engagement(inputs.staged_posts(spark, data_dir))


TAG_ENGAGEMENT_SQL = f"""
WITH {STAGED_CTE},
rows AS (SELECT *, unnest(list_distinct(TagsArray)) AS tag_exploded FROM staged)
SELECT tag_exploded,
       count(*) AS post_rows,
       count(DISTINCT PostId) AS distinct_posts,
       CAST(coalesce(sum(Score), 0) AS BIGINT) AS total_score,
       CAST(coalesce(sum(ViewCount), 0) AS BIGINT) AS total_views,
       count(*) FILTER (WHERE AnswerCount > 0) AS answered_rows,
       count(*) FILTER (WHERE AcceptedAnswerId IS NOT NULL) AS accepted_rows,
       count(*) FILTER (WHERE ClosedDate IS NOT NULL) AS closed_rows
FROM rows GROUP BY tag_exploded
"""


def top_users_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag, the three authors with the most distinct posts on it, ties included."""
    return M.top_users_by_tag(inputs.staged_posts(spark, data_dir), 3)


TOP_USERS_BY_TAG_SQL = f"""
WITH {STAGED_CTE},
pairs AS (
  SELECT PostId, OwnerUserId, unnest(TagsArray) AS tag_exploded
  FROM staged WHERE OwnerUserId IS NOT NULL AND PostId IS NOT NULL
),
c AS (SELECT tag_exploded, OwnerUserId, count(DISTINCT PostId) AS posts FROM pairs GROUP BY 1, 2)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY tag_exploded ORDER BY posts DESC) AS INTEGER) AS user_rank FROM c
) WHERE user_rank <= 3
"""


def tags_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per author location (case and padding ignored) and tag."""
    return M.tags_by_location(inputs.staged_posts(spark, data_dir), inputs.users(spark, data_dir))


TAGS_BY_LOCATION_SQL = rf"""
WITH {STAGED_CTE},
pairs AS (
  SELECT s.PostId, unnest(s.TagsArray) AS tag_exploded,
         nullif(lower(regexp_replace(u.Location, '^\s+|\s+$', '', 'g')), '') AS location
  FROM staged s JOIN users u ON s.OwnerUserId = u.Id
)
SELECT location, tag_exploded, count(DISTINCT PostId) AS posts
FROM pairs WHERE location IS NOT NULL AND PostId IS NOT NULL
GROUP BY 1, 2
"""


def tag_authors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per tag."""
    return M.tag_authors_approx(inputs.staged_posts(spark, data_dir))


# The estimate is checked against the exact count.
TAG_AUTHORS_APPROX_SQL = f"""
WITH {STAGED_CTE},
rows AS (SELECT OwnerUserId, unnest(TagsArray) AS tag_exploded FROM staged)
SELECT tag_exploded, count(DISTINCT OwnerUserId) AS authors FROM rows GROUP BY 1
"""

# --- authors and activity -----------------------------------------------------


def monthly_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: posts, active authors and first-time authors."""
    return M.monthly_active_authors(inputs.posts(spark, data_dir))


MONTHLY_ACTIVE_AUTHORS_SQL = """
WITH p AS (
  SELECT OwnerUserId, CAST(date_trunc('month', CreationDate) AS DATE) AS month
  FROM posts WHERE CreationDate IS NOT NULL
),
f AS (SELECT OwnerUserId, min(month) AS month FROM p WHERE OwnerUserId IS NOT NULL GROUP BY 1),
s AS (SELECT month, count(*) AS posts, count(DISTINCT OwnerUserId) AS active_authors FROM p GROUP BY 1),
n AS (SELECT month, count(*) AS new_authors FROM f GROUP BY 1)
SELECT s.month, s.posts, s.active_authors, coalesce(n.new_authors, 0) AS new_authors
FROM s LEFT JOIN n ON s.month = n.month
"""


def user_signups_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """New accounts per month and the running total."""
    return M.user_signups_monthly(inputs.users(spark, data_dir))


USER_SIGNUPS_MONTHLY_SQL = """
WITH f AS (SELECT Id, min(CreationDate) AS created FROM users WHERE Id IS NOT NULL GROUP BY 1),
m AS (
  SELECT CAST(date_trunc('month', created) AS DATE) AS month, count(*) AS signups
  FROM f WHERE created IS NOT NULL GROUP BY 1
)
SELECT month, signups, CAST(sum(signups) OVER (ORDER BY month) AS BIGINT) AS cumulative_users FROM m
"""


def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: posts, questions, answers, score, views, comments, first and last post."""
    return M.user_engagement(inputs.posts(spark, data_dir))


USER_ENGAGEMENT_SQL = """
SELECT OwnerUserId,
       count(*) AS posts,
       count(*) FILTER (WHERE PostTypeId = 1) AS questions,
       count(*) FILTER (WHERE PostTypeId = 2) AS answers,
       CAST(coalesce(sum(Score), 0) AS BIGINT) AS total_score,
       CAST(coalesce(sum(ViewCount), 0) AS BIGINT) AS total_views,
       CAST(coalesce(sum(CommentCount), 0) AS BIGINT) AS total_comments,
       min(CreationDate) AS first_post,
       max(CreationDate) AS last_post
FROM posts WHERE OwnerUserId IS NOT NULL GROUP BY OwnerUserId
"""


def user_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct authors and posts by location and reputation band."""
    return M.user_demographics(inputs.posts(spark, data_dir), inputs.users(spark, data_dir))


USER_DEMOGRAPHICS_SQL = """
SELECT u.Location,
       CASE WHEN u.Reputation IS NULL THEN NULL
            WHEN u.Reputation < 10 THEN '1-9'
            WHEN u.Reputation < 100 THEN '10-99'
            WHEN u.Reputation < 1000 THEN '100-999'
            WHEN u.Reputation < 10000 THEN '1000-9999'
            ELSE '10000+' END AS reputation_band,
       count(DISTINCT u.Id) AS authors,
       count(DISTINCT p.Id) AS posts
FROM posts p JOIN users u ON p.OwnerUserId = u.Id
GROUP BY 1, 2
"""


def activity_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and score by type, year and month with rollup subtotals."""
    return M.activity_drilldown(inputs.staged_posts(spark, data_dir))


ACTIVITY_DRILLDOWN_SQL = f"""
WITH {STAGED_CTE}
SELECT PostType, year, month,
       CAST(CASE grouping(PostType, year, month) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       count(*) AS posts, CAST(sum(Score) AS BIGINT) AS total_score
FROM (SELECT PostType, CAST(year(CreationDate) AS INTEGER) AS year,
             CAST(month(CreationDate) AS INTEGER) AS month, Score FROM staged)
GROUP BY ROLLUP (PostType, year, month)
"""

# The day up to which the stored posts are complete.
SNAPSHOT_DATE = dt.datetime(2024, 7, 1)


def author_retention(spark: SparkSession, data_dir: str, as_of: dt.datetime = SNAPSHOT_DATE) -> DataFrame:
    """Share of each signup month's authors who post again in the twelve months after."""
    return M.author_retention(inputs.posts(spark, data_dir), inputs.users(spark, data_dir), as_of)


AUTHOR_RETENTION_SQL = f"""
WITH p AS (
  SELECT DISTINCT OwnerUserId AS Id, date_trunc('month', CreationDate) AS month
  FROM posts WHERE CreationDate < TIMESTAMP '{SNAPSHOT_DATE}'
),
s AS (SELECT Id, date_trunc('month', min(CreationDate)) AS signup FROM users WHERE Id IS NOT NULL GROUP BY Id),
c AS (SELECT signup, count(*) AS authors FROM s WHERE Id IN (SELECT Id FROM p) GROUP BY 1),
g AS (
  SELECT signup, authors, CAST(k AS INTEGER) AS k FROM c, range(1, 13) r(k)
  WHERE signup + to_months(CAST(k + 1 AS INTEGER)) <= TIMESTAMP '{SNAPSHOT_DATE}'
),
n AS (
  SELECT signup, k, authors,
         (SELECT count(*) FROM s JOIN p ON p.Id = s.Id WHERE s.signup = g.signup AND p.month = g.signup + to_months(g.k)) AS active
  FROM g
)
SELECT CAST(signup AS DATE) AS signup_month, k AS months_after, authors, active AS active_authors, active / authors AS retention FROM n
"""


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags used together on the same posts, and how closely each pair is related."""
    return M.related_tags(inputs.staged_posts(spark, data_dir))


RELATED_TAGS_SQL = f"""
WITH {STAGED_CTE},
r AS (SELECT PostId, list_distinct(TagsArray) AS tags FROM staged WHERE PostId IS NOT NULL),
e AS (SELECT PostId, tags, unnest(tags) AS tag_a FROM r),
ab AS (SELECT PostId, tag_a, unnest(tags) AS tag_b FROM e),
pairs AS (SELECT tag_a, tag_b, count(DISTINCT PostId) AS n FROM ab WHERE tag_a < tag_b GROUP BY 1, 2),
t AS (SELECT DISTINCT PostId, tag_a AS tag FROM e),
one AS (SELECT tag, count(*) AS n FROM t GROUP BY 1),
met AS (SELECT x.tag AS tag_a, y.tag AS tag_b, count(*) AS n FROM t x JOIN t y ON x.PostId = y.PostId AND x.tag < y.tag GROUP BY 1, 2)
SELECT pairs.tag_a, pairs.tag_b, pairs.n AS posts_together, pairs.n / (a.n + b.n - met.n) AS similarity
FROM pairs JOIN one a ON a.tag = tag_a JOIN one b ON b.tag = tag_b
JOIN met ON met.tag_a = pairs.tag_a AND met.tag_b = pairs.tag_b
"""


def tag_author_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags that share a community: authors that each pair has in common."""
    return find_author_overlap(inputs.staged_posts(spark, data_dir))


# Exact counts, which the estimates equal while no tag has more authors than are kept of it.
TAG_AUTHOR_OVERLAP_SQL = f"""
WITH {STAGED_CTE},
t AS (SELECT DISTINCT unnest(TagsArray) AS tag, OwnerUserId AS author FROM staged WHERE OwnerUserId IS NOT NULL),
one AS (SELECT tag, count(*) AS n FROM t GROUP BY 1),
met AS (
  SELECT x.tag AS tag_a, y.tag AS tag_b, count(*) AS n FROM t x JOIN t y ON x.author = y.author AND x.tag < y.tag
  GROUP BY 1, 2 HAVING count(*) >= 10
)
SELECT tag_a, tag_b, met.n AS authors_both, a.n + b.n - met.n AS authors_either
FROM met JOIN one a ON a.tag = tag_a JOIN one b ON b.tag = tag_b
"""

# --- consistency checks -------------------------------------------------------


def orphaned_posts_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post authors without a user record, with their post counts."""
    return M.orphaned_posts(inputs.posts(spark, data_dir), inputs.users(spark, data_dir))


ORPHANED_POSTS_CHECK_SQL = """
SELECT OwnerUserId, count(*) AS post_rows, count(DISTINCT Id) AS distinct_posts
FROM posts
WHERE OwnerUserId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.Id = posts.OwnerUserId)
GROUP BY OwnerUserId
"""


def duplicate_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids stored on more than one row, with how many rows differ."""
    return M.duplicate_post_ids(inputs.posts(spark, data_dir))


DUPLICATE_POST_IDS_SQL = f"""
SELECT Id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM (SELECT {RAW_POST_LIST}, count(*) AS n FROM posts WHERE Id IS NOT NULL GROUP BY ALL)
GROUP BY Id HAVING sum(n) > 1
"""

# --- one-big-table --------------------------------------------------------------


def gold_posts_users_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the one-big-table mart: staged posts with their author's columns."""
    wide = M.posts_users_wide(inputs.staged_posts(spark, data_dir), inputs.users(spark, data_dir))
    return save_as_table(wide, "marts_posts_users", work_dir(spark, "marts_posts_users"))


_WIDE_POST_COLS = ", ".join(
    "s.CreationDate AS PostCreationDate" if c == "CreationDate" else f"s.{c}" for c in STAGED_COLUMNS
)
_WIDE_USER_COLS = ", ".join(
    "u.CreationDate AS UserCreationDate" if c == "CreationDate" else f"u.{c}" for c in USER_COLUMNS
)

GOLD_POSTS_USERS_MART_SQL = f"""
WITH {STAGED_CTE}
SELECT {_WIDE_POST_COLS}, {_WIDE_USER_COLS}
FROM staged s LEFT JOIN users u ON s.OwnerUserId = u.Id
"""
