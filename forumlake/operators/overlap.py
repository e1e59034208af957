"""Tags that share a community of authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.runtime import work_dir

# Authors in common from which a pair of tags is reported.
LEAST = 10
# Authors kept of each tag, about; the estimates' standard error is at most
# 1.1% of a pair's authors, and tags with fewer authors are counted exactly.
SAMPLE = 8192


def tag_author_overlap(staged: DataFrame, least: int = LEAST, sample: int = SAMPLE) -> DataFrame:
    """Pairs of tags with at least ``least`` authors in common, and how many have used both and either.

    Of a tag with more than ``sample`` authors, those with a small hash are
    kept.  Tags keep authors by the same hash, so what two of them have in
    common among the kept ones scales up to all.

    Tags meet through shared authors, but not through each tag's
    ``least - 1`` most versatile ones: a pair with ``least`` authors in common
    also shares one beyond these.  So people who post under every tag do not
    bring all tags together.  They are looked up for the pairs that met.
    """
    spark = staged.sparkSession
    folder = work_dir(spark, "tag_authors")
    used = staged.where("OwnerUserId IS NOT NULL").select(F.explode("TagsArray").alias("tag"), F.col("OwnerUserId").alias("author")).distinct()
    sizes = used.groupBy("tag").agg(F.count(F.lit(1)).alias("authors")).where(F.col("authors") >= least)
    kept = used.join(sizes, "tag").where(F.expr(f"shiftrightunsigned(xxhash64(author), 11) / power(2D, 53) * authors < {sample} OR authors <= {sample}"))
    kept = kept.withColumn("tags", F.count(F.lit(1)).over(Window.partitionBy("author")))
    place = F.row_number().over(Window.partitionBy("tag").orderBy(F.desc("tags"), "author"))
    kept.select("tag", "authors", "author", place.alias("place")).write.parquet(folder)
    kept = spark.read.parquet(folder)

    def side(name: str, rows: DataFrame, *columns: str) -> DataFrame:
        return rows.select(F.col("tag").alias(f"tag_{name}"), *[F.col(c).alias(f"{c}_{name}") for c in columns])

    rest = kept.where(F.col("place") >= least)
    pair = ["tag_a", "tag_b"]
    met = side("a", rest, "author").join(side("b", rest, "author"), F.expr("author_a = author_b AND tag_a < tag_b"))
    met = met.groupBy(*pair).agg(F.count(F.lit(1)).alias("n"))
    tops = kept.groupBy("tag", "authors").agg(F.collect_list(F.when(F.col("place") < least, F.col("author"))).alias("top"))
    met = met.join(side("a", tops, "authors", "top"), "tag_a").join(side("b", tops, "authors", "top"), "tag_b")
    asked = F.expr("concat(transform(top_a, x -> struct(tag_b AS tag, x AS author)), transform(array_except(top_b, top_a), x -> struct(tag_a AS tag, x AS author)))")
    keys = [*pair, "authors_a", "authors_b"]
    found = met.select(*keys, F.inline(asked)).join(kept.select("tag", "author"), ["tag", "author"], "left_semi")
    counts = met.select(*keys, "n").unionByName(found.select(*keys, F.lit(1).cast("long").alias("n")))
    counts = counts.groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    scale = F.greatest("authors_a", "authors_b", F.lit(sample)) / sample
    both = F.least(F.round(F.col("n") * scale).cast("bigint"), "authors_a", "authors_b")
    return counts.withColumn("authors_both", both).select(*pair, "authors_both", (F.col("authors_a") + F.col("authors_b") - F.col("authors_both")).alias("authors_either"))
