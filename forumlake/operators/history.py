"""Authors over time: their records as of a date, activity sessions and reputation gained."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.functions import month_start
from forumlake.operators.joins import skew_aware_join
from forumlake.schemas import USER_COLUMNS


def latest_records(versions: DataFrame) -> DataFrame:
    """One row per user and extract: the last access, then the best reputation, then the other columns in order."""
    order = ["LastAccessDate", "Reputation", *[c for c in USER_COLUMNS if c not in ("Id", "LastAccessDate", "Reputation")]]
    best = versions.where("Id IS NOT NULL AND extracted_at IS NOT NULL").groupBy("Id", "extracted_at").agg(F.max(F.struct(*order)).alias("best"))
    return best.select("extracted_at", *[F.col("Id") if c == "Id" else F.col(f"best.{c}").alias(c) for c in USER_COLUMNS])


def posts_users_as_posted(staged: DataFrame, versions: DataFrame) -> DataFrame:
    """Each staged post with its author's record as known when the post was made.

    ``versions`` holds user records with the time (``extracted_at``) from which
    each is known.  Posts without an author, a date or an earlier record get
    NULLs.

    For every author and calendar month with posts, the records that can
    apply are the last one before the month and those within it: a handful.
    Posts are joined to them by author and month, so even the busiest
    author's posts are spread over months, and posts are shuffled once.
    """
    posts = staged.withColumnRenamed("CreationDate", "PostCreationDate").withColumn("_month", month_start("PostCreationDate"))
    asked = posts.where("OwnerUserId IS NOT NULL AND _month IS NOT NULL").select(F.col("OwnerUserId").alias("Id"), F.col("_month").alias("month")).distinct()
    records = latest_records(versions)
    known = records.groupBy("Id", month_start("extracted_at").alias("month")).agg(F.collect_list("extracted_at").alias("times"), F.max("extracted_at").alias("last"))
    months = asked.withColumn("asked", F.lit(True)).join(known, ["Id", "month"], "full")
    before = Window.partitionBy("Id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumn("carried", F.max("last").over(before)).where("asked")
    times = F.array_compact(F.concat(F.coalesce("times", F.array().cast("array<timestamp_ntz>")), F.array("carried")))
    candidates = months.select("Id", "month", F.explode(times).alias("extracted_at")).join(records, ["Id", "extracted_at"])
    candidates = candidates.groupBy(F.col("Id").alias("_author"), F.col("month").alias("_of")).agg(
        F.collect_list(F.struct("extracted_at", *USER_COLUMNS)).alias("_records")
    )
    wide = posts.join(candidates, (posts["OwnerUserId"] == candidates["_author"]) & (posts["_month"] == candidates["_of"]), "left")
    record = F.array_max(F.filter("_records", lambda r: r["extracted_at"] <= F.col("PostCreationDate")))
    wide = wide.withColumn("_record", record)
    user = [F.col(f"_record.{c}").alias("UserCreationDate" if c == "CreationDate" else c) for c in USER_COLUMNS]
    return wide.select(*[c for c in posts.columns if c != "_month"], "_record.extracted_at", *user)


def author_sessions(posts: DataFrame) -> DataFrame:
    """Each author's posts in sessions: neighbours less than 24 hours apart belong together.

    All posts of one calendar day belong to one session, so an author's
    history is first reduced to a row per day and sessions are found in
    those rows.  Posts are counted by author, day and id, which spreads a
    busy author over many tasks.
    """
    rows = posts.where("OwnerUserId IS NOT NULL AND CreationDate IS NOT NULL").select(
        "OwnerUserId", F.to_date("CreationDate").alias("day"), "CreationDate", "Id", "PostTypeId"
    )
    days = rows.groupBy("OwnerUserId", "day").agg(F.min("CreationDate").alias("first"), F.max("CreationDate").alias("last"))
    by_day = Window.partitionBy("OwnerUserId").orderBy("day")
    starts = F.coalesce(F.col("first") >= F.lag("last").over(by_day) + F.expr("INTERVAL '24' HOUR"), F.lit(True))
    days = days.withColumn("start", F.when(starts, F.col("first"))).withColumn("session_start", F.max("start").over(by_day))
    spans = days.groupBy("OwnerUserId", "session_start").agg(F.max("last").alias("session_end"))
    kinds = [F.max(F.coalesce(F.col("PostTypeId") == kind, F.lit(False))).alias(name) for name, kind in (("question", 1), ("answer", 2))]
    ids = rows.where("Id IS NOT NULL").groupBy("OwnerUserId", "day", "Id").agg(*kinds)
    ids = ids.join(days.select("OwnerUserId", "day", "session_start"), ["OwnerUserId", "day"])
    ids = ids.groupBy("OwnerUserId", "session_start", "Id").agg(F.max("question").alias("question"), F.max("answer").alias("answer"))
    counts = ids.groupBy("OwnerUserId", "session_start").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if("question").alias("questions"), F.count_if("answer").alias("answers")
    )
    numbers = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("posts", "questions", "answers")]
    return spans.join(counts, ["OwnerUserId", "session_start"], "left").select("OwnerUserId", "session_start", "session_end", *numbers)


def reputation_leagues(versions: DataFrame) -> DataFrame:
    """Users ranked by the reputation they gained in each calendar year.

    A user's reputation at the end of a year is that of the last extract
    that holds them, and 1 before the first.  Ranks come from the number of
    users per gain, so a year's users are never sorted in one task.
    """
    rows = versions.where("Id IS NOT NULL AND extracted_at IS NOT NULL")
    last = rows.groupBy("Id", F.year("extracted_at").alias("year")).agg(F.max(F.struct("extracted_at", "LastAccessDate", "Reputation")).alias("last"))
    last = last.select("year", "Id", F.col("last.Reputation").alias("reputation"))
    before = F.lag("reputation", 1, 1).over(Window.partitionBy("Id").orderBy("year"))
    gains = last.withColumn("gained", F.col("reputation") - before).where("gained > 0")
    ahead = Window.partitionBy("year").orderBy(F.desc("gained")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = gains.groupBy("year", "gained").agg(F.count(F.lit(1)).alias("users"))
    ranks = ranks.select("year", "gained", (F.coalesce(F.sum("users").over(ahead), F.lit(0)) + 1).cast("int").alias("league_rank"))
    return gains.join(ranks, ["year", "gained"]).select("year", "Id", "reputation", "gained", "league_rank")


def reputation_bands(users: DataFrame, posts: DataFrame, bands: int = 10, accuracy: int = 10_000) -> DataFrame:
    """Users in ``bands`` groups of equal size by reputation, and how much each group posts.

    The cuts come from a mergeable quantile summary with a rank error of
    1/``accuracy``; all counts are exact for these cuts.  Users of equal
    reputation share a band.
    """
    people = users.where("Id IS NOT NULL").groupBy("Id").agg(F.max("Reputation").alias("reputation"))
    shares = [i / bands for i in range(1, bands)]
    cuts = people.agg(F.percentile_approx("reputation", shares, accuracy)).first()[0] or []
    people = people.withColumn("band", F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < F.col("reputation"))) + 1)
    stats = people.groupBy("band").agg(F.min("reputation").alias("min_reputation"), F.max("reputation").alias("max_reputation"), F.count(F.lit(1)).alias("users"))
    owned = posts.where("Id IS NOT NULL AND OwnerUserId IS NOT NULL").select(F.col("Id").alias("post"), "OwnerUserId").distinct()
    counts = skew_aware_join(owned, people.select("Id", "band"), "OwnerUserId", "Id", "inner").groupBy("band").agg(F.count_distinct("post").alias("posts"))
    return stats.join(counts, "band", "left").select("band", "min_reputation", "max_reputation", "users", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"))
