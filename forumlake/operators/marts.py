"""Gold marts over staged posts and users.

All aggregations are declarative so Spark combines map-side before any
shuffle; distinct counts shuffle on (group, id) first, so a hot tag or
author is spread over many tasks rather than landing in one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.functions import month_start, normalize_location, reputation_band, timestamp_literal
from forumlake.operators.joins import skew_aware_join
from forumlake.operators.ranking import top_ranks
from forumlake.runtime import broadcast_if_small
from forumlake.schemas import POST_COLUMNS, USER_COLUMNS

# Base-2 logarithm of the registers of a distinct-count sketch; 12 gives a
# relative standard error of 1.6%, and small groups are counted exactly.
SKETCH_LOG2 = 12


def estimate_distinct(pairs: DataFrame, group: str, id_col: str, out: str, log2_registers: int = SKETCH_LOG2) -> DataFrame:
    """Estimated distinct non-null ``id_col`` per ``group`` value; 0 for a group without any.

    Sketches merge map-side, so a hot group is one row per task.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(id_col, log2_registers))
    return pairs.groupBy(group).agg(F.coalesce(estimate, F.lit(0)).cast("bigint").alias(out))


def explode_tags(staged: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per element of each row's ``TagsArray``: PostId and the tag.

    NULL and empty arrays give no row; a tag twice in a row gives two rows.
    """
    return staged.select("PostId", *(extra or []), F.explode("TagsArray").alias("tag_exploded"))


def tag_post_counts(staged: DataFrame, exact: bool = True) -> DataFrame:
    """Distinct non-null PostIds per tag, most popular first, ties by tag.

    ``exact=False`` estimates the counts with sketches (see :func:`estimate_distinct`).
    """
    pairs = explode_tags(staged)
    if exact:
        counts = pairs.groupBy("tag_exploded").agg(
            F.count_distinct("PostId").alias("tags_count")
        )
    else:
        counts = estimate_distinct(pairs, "tag_exploded", "PostId", "tags_count")
    return counts.orderBy(F.desc("tags_count"), F.asc("tag_exploded"))


def tag_ranking(counts: DataFrame, k: int = 10) -> DataFrame:
    """Tags with rank at most ``k`` by ``tags_count``, ties sharing a rank."""
    return top_ranks(counts, [], "tags_count", k, "tag_rank").select(
        "tag_exploded", "tags_count", "tag_rank"
    )


def _dated_tag_posts(staged: DataFrame) -> DataFrame:
    """Distinct (tag, month, PostId) of posts with a date and an id."""
    return (
        staged.where(F.col("PostId").isNotNull() & F.col("CreationDate").isNotNull())
        .select("PostId", month_start("CreationDate").alias("month"), F.explode("TagsArray").alias("tag_exploded"))
    )


def monthly_tag_posts(staged: DataFrame) -> DataFrame:
    """Distinct posts per tag and calendar month."""
    return _dated_tag_posts(staged).groupBy("tag_exploded", "month").agg(F.count_distinct("PostId").alias("posts"))


def tag_trends(staged: DataFrame) -> DataFrame:
    """Posts per tag and month with the change on the preceding calendar month.

    The previous month's count comes from ``lag`` over each tag's months; a
    tag's window partition holds one row per month, so even the hottest tag
    is a small partition.  A gap month counts as 0.
    """
    monthly = monthly_tag_posts(staged)
    w = Window.partitionBy("tag_exploded").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_posts = F.lag("posts").over(w)
    out = monthly.select(
        "tag_exploded",
        "month",
        "posts",
        F.when(prev_month == F.add_months("month", -1), prev_posts).otherwise(F.lit(0)).cast("bigint").alias("prev_posts"),
    )
    return out.withColumn("change", F.col("posts") - F.col("prev_posts"))


def monthly_top_tags(staged: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most used tags of each month by distinct posts, ties included."""
    monthly = monthly_tag_posts(staged)
    return top_ranks(monthly, ["month"], "posts", k, "tag_rank").select("month", "tag_exploded", "posts", "tag_rank")


def posts_users_wide(staged: DataFrame, users: DataFrame) -> DataFrame:
    """One-big-table: each staged post with every column of its author's user rows.

    Left join on ``OwnerUserId = users.Id``: a post appears once per matching
    user row and once with NULL user columns when the owner is NULL or
    unknown.  The hot author and the NULL owners are split off (see
    :func:`skew_aware_join`).
    """
    posts = staged.withColumnRenamed("CreationDate", "PostCreationDate")
    user_side = users.select(*USER_COLUMNS).withColumnRenamed("CreationDate", "UserCreationDate")
    return skew_aware_join(posts, user_side, "OwnerUserId", "Id", "left")


def tag_engagement(staged: DataFrame) -> DataFrame:
    """Per tag: rows, distinct posts, score, views, answered, accepted and closed rows.

    Every row counts; a tag listed twice in one row counts once for that row.
    """
    rows = staged.select(
        "PostId",
        "Score",
        "ViewCount",
        "AnswerCount",
        "AcceptedAnswerId",
        "ClosedDate",
        F.explode(F.array_distinct("TagsArray")).alias("tag_exploded"),
    )
    return rows.groupBy("tag_exploded").agg(
        F.count(F.lit(1)).alias("post_rows"),
        F.count_distinct("PostId").alias("distinct_posts"),
        F.coalesce(F.sum("Score"), F.lit(0)).cast("bigint").alias("total_score"),
        F.coalesce(F.sum("ViewCount"), F.lit(0)).cast("bigint").alias("total_views"),
        F.count_if(F.col("AnswerCount") > 0).alias("answered_rows"),
        F.count_if(F.col("AcceptedAnswerId").isNotNull()).alias("accepted_rows"),
        F.count_if(F.col("ClosedDate").isNotNull()).alias("closed_rows"),
    )


def top_users_by_tag(staged: DataFrame, k: int = 3) -> DataFrame:
    """Per tag, the ``k`` authors with the most distinct posts carrying it, ties included."""
    pairs = staged.where(F.col("OwnerUserId").isNotNull() & F.col("PostId").isNotNull()).select(
        "PostId", "OwnerUserId", F.explode("TagsArray").alias("tag_exploded")
    )
    counts = pairs.groupBy("tag_exploded", "OwnerUserId").agg(F.count_distinct("PostId").alias("posts"))
    return top_ranks(counts, ["tag_exploded"], "posts", k, "user_rank").select(
        "tag_exploded", "OwnerUserId", "posts", "user_rank"
    )


def tags_by_location(staged: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct posts per normalised author location and tag (matched authors only)."""
    locations = (
        users.select(F.col("Id").alias("_user_id"), normalize_location("Location").alias("location"))
        .where(F.col("location").isNotNull() & F.col("_user_id").isNotNull())
        .distinct()
    )
    posts = staged.where(F.col("PostId").isNotNull() & F.col("OwnerUserId").isNotNull()).select(
        "PostId", "OwnerUserId", "TagsArray"
    )
    matched = skew_aware_join(posts, locations, "OwnerUserId", "_user_id", "inner")
    return (
        matched.select("location", "PostId", F.explode("TagsArray").alias("tag_exploded"))
        .groupBy("location", "tag_exploded")
        .agg(F.count_distinct("PostId").alias("posts"))
    )


def monthly_active_authors(posts: DataFrame) -> DataFrame:
    """Per month: posts (rows), distinct authors, and authors in their first month."""
    dated = posts.where(F.col("CreationDate").isNotNull()).select("OwnerUserId", month_start("CreationDate").alias("month"))
    stats = dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("OwnerUserId").alias("active_authors"),
    )
    first = (
        dated.where(F.col("OwnerUserId").isNotNull())
        .groupBy("OwnerUserId")
        .agg(F.min("month").alias("month"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("new_authors"))
    )
    # Both sides have one row per calendar month.
    return stats.join(first, "month", "left").select(
        "month", "posts", "active_authors", F.coalesce("new_authors", F.lit(0)).cast("bigint").alias("new_authors")
    )


def user_signups_monthly(users: DataFrame) -> DataFrame:
    """New accounts per month (each id in the month of its least CreationDate) and the running total.

    The running total is a window over months: one row per calendar month, a
    few hundred rows for decades of data.
    """
    first = users.where(F.col("Id").isNotNull()).groupBy("Id").agg(F.min("CreationDate").alias("created"))
    monthly = (
        first.where(F.col("created").isNotNull())
        .groupBy(month_start("created").alias("month"))
        .agg(F.count(F.lit(1)).alias("signups"))
    )
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative_users", F.sum("signups").over(w).cast("bigint"))


def tag_authors_approx(staged: DataFrame) -> DataFrame:
    """Estimated distinct non-null authors per tag (0 when none)."""
    rows = staged.select("OwnerUserId", F.explode("TagsArray").alias("tag_exploded"))
    return estimate_distinct(rows, "tag_exploded", "OwnerUserId", "authors")


def user_engagement(posts: DataFrame) -> DataFrame:
    """Per non-null author: rows, questions, answers, score, views, comments, first and last post."""
    return (
        posts.where(F.col("OwnerUserId").isNotNull())
        .groupBy("OwnerUserId")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if(F.col("PostTypeId") == 1).alias("questions"),
            F.count_if(F.col("PostTypeId") == 2).alias("answers"),
            F.coalesce(F.sum("Score"), F.lit(0)).cast("bigint").alias("total_score"),
            F.coalesce(F.sum("ViewCount"), F.lit(0)).cast("bigint").alias("total_views"),
            F.coalesce(F.sum("CommentCount"), F.lit(0)).cast("bigint").alias("total_comments"),
            F.min("CreationDate").alias("first_post"),
            F.max("CreationDate").alias("last_post"),
        )
    )


def user_demographics(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct authors and posts by stored Location and reputation band (matched pairs only)."""
    user_side = users.where(F.col("Id").isNotNull()).select(
        F.col("Id").alias("_user_id"), "Location", reputation_band("Reputation").alias("reputation_band")
    ).distinct()
    post_side = posts.where(F.col("OwnerUserId").isNotNull()).select(F.col("Id").alias("_post_id"), "OwnerUserId")
    matched = skew_aware_join(post_side, user_side, "OwnerUserId", "_user_id", "inner")
    return matched.groupBy("Location", "reputation_band").agg(
        F.count_distinct("_user_id").alias("authors"),
        F.count_distinct("_post_id").alias("posts"),
    )


def activity_drilldown(staged: DataFrame) -> DataFrame:
    """Posts and score by type, year and month with rollup subtotals.

    ``level`` is 0 for (type, year, month), 1 for (type, year), 2 for type
    and 3 for the grand total, taken from ``grouping_id`` so a subtotal is
    never confused with a NULL type or date.
    """
    rows = staged.select(
        "PostType",
        F.year("CreationDate").alias("year"),
        F.month("CreationDate").alias("month"),
        "Score",
    )
    rolled = rows.rollup("PostType", "year", "month").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("posts"),
        F.sum("Score").cast("bigint").alias("total_score"),
    )
    level = (
        F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3).cast("int")
    )
    return rolled.select("PostType", "year", "month", level.alias("level"), "posts", "total_score")


def orphaned_posts(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Post authors with no user record, with their row and distinct post counts.

    Posts are aggregated per author first (map-side combine absorbs the hot
    author), so the anti-join sees one row per author.
    """
    per_owner = (
        posts.where(F.col("OwnerUserId").isNotNull())
        .groupBy("OwnerUserId")
        .agg(F.count(F.lit(1)).alias("post_rows"), F.count_distinct("Id").alias("distinct_posts"))
    )
    known = users.where(F.col("Id").isNotNull()).select(F.col("Id").alias("OwnerUserId")).distinct()
    return per_owner.join(known, "OwnerUserId", "left_anti")


def duplicate_post_ids(posts: DataFrame) -> DataFrame:
    """Ids on two or more rows, with the row count and the number of different rows.

    Only the Id column is shuffled to find repeated ids; the wide rows of
    just those ids are then compared in full.  The repeated-id list is
    broadcast only when its measured size allows.
    """
    keyed = posts.where(F.col("Id").isNotNull())
    repeated = keyed.groupBy("Id").agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
    n = repeated.count()
    rows = keyed.select(*POST_COLUMNS).join(broadcast_if_small(repeated.select("Id"), n), "Id", "left_semi")
    distinct_rows = rows.groupBy(*POST_COLUMNS).count().groupBy("Id").agg(F.count(F.lit(1)).alias("distinct_rows"))
    return repeated.join(distinct_rows, "Id", "inner").select("Id", "row_count", "distinct_rows")


def author_retention(posts: DataFrame, users: DataFrame, as_of: dt.datetime, months: int = 12) -> DataFrame:
    """Per signup month and each of the ``months`` after it: the share of authors who posted then.

    Authors are users with any post before ``as_of``; months that had not
    ended by then are left out.  Posts are first reduced to the months in
    which each author posted, so a busy author is a few hundred rows at most.
    """
    active = (
        posts.where(F.col("OwnerUserId").isNotNull() & (F.col("CreationDate") < timestamp_literal(as_of)))
        .select(F.col("OwnerUserId").alias("Id"), month_start("CreationDate").alias("month"))
        .distinct()
    )
    signups = users.where(F.col("Id").isNotNull()).groupBy("Id").agg(month_start(F.min("CreationDate")).alias("signup_month"))
    later = (F.months_between("month", "signup_month")).cast("int")
    # One row per signup month and distance; distance NULL counts every author once.
    by_author = active.join(signups, "Id").select("Id", "signup_month", later.alias("months_after"))
    counts = by_author.groupBy("signup_month", "months_after").agg(F.count(F.lit(1)).alias("active_authors"))
    cohorts = by_author.groupBy("signup_month").agg(F.count_distinct("Id").alias("authors"))
    grid = cohorts.withColumn("months_after", F.explode(F.sequence(F.lit(1), F.lit(months)))).where(
        F.add_months("signup_month", F.col("months_after") + 1) <= F.lit(as_of.date())
    )
    active_authors = F.coalesce("active_authors", F.lit(0))
    return grid.join(counts, ["signup_month", "months_after"], "left").select(
        "signup_month", "months_after", "authors", active_authors.alias("active_authors"), (active_authors / F.col("authors")).alias("retention")
    )


def related_tags(staged: DataFrame) -> DataFrame:
    """Pairs of tags used on the same posts, with the share of their posts that carry both.

    Tags are gathered per post, a handful each, and pairs are counted with a
    map-side sum, so two tags found on every post are one row per task.  A
    post stored in several rows counts a pair only if one row holds both.
    """
    rows = staged.where("PostId IS NOT NULL AND size(TagsArray) > 0").select("PostId", F.array_sort(F.array_distinct("TagsArray")).alias("tags"))
    posts = rows.groupBy("PostId").agg(F.collect_set("tags").alias("versions"))
    posts = posts.withColumn("tags", F.array_sort(F.array_distinct(F.flatten("versions"))))
    tagged = posts.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("posts"))
    pairs = posts.select("versions", "tags", F.explode("tags").alias("tag_a")).select("versions", "tag_a", F.explode("tags").alias("tag_b")).where("tag_a < tag_b")
    both = F.expr("exists(versions, v -> array_contains(v, tag_a) AND array_contains(v, tag_b))")
    counts = pairs.groupBy("tag_a", "tag_b").agg(F.count_if(both).alias("posts_together"), F.count(F.lit(1)).alias("shared")).where("posts_together > 0")
    counts = counts.join(tagged.select(F.col("tag").alias("tag_a"), F.col("posts").alias("a")), "tag_a")
    counts = counts.join(tagged.select(F.col("tag").alias("tag_b"), F.col("posts").alias("b")), "tag_b")
    return counts.select("tag_a", "tag_b", "posts_together", F.expr("posts_together / (a + b - shared)").alias("similarity"))
