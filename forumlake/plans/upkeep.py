"""Jobs that keep marts current load by load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.operators.incremental import changed_keys
from forumlake.operators.upkeep import PostsUsersMart, TagSketchMart
from forumlake.plans import inputs
from forumlake.plans.loads import batch_ids, extract_batch, load_user_dumps, staged_loader
from forumlake.runtime import work_dir


def posts_users_mart_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts-and-users mart after all weekly extracts and the users dumps, followed load by load."""
    root = work_dir(spark, "mart_upkeep")
    loader = staged_loader(spark, f"{root}/stg_posts")
    loader.full_refresh(inputs.staged_posts(spark, data_dir), "snapshot")
    users = load_user_dumps(spark, data_dir, root)
    mart = PostsUsersMart(spark, f"{root}/marts_posts_users")
    before = users.read(0)
    mart.follow_posts(loader.table, before)
    versions = inputs.post_versions(spark, data_dir)
    for b in batch_ids(versions):
        loader.apply(extract_batch(versions, b), str(b))
        mart.follow_posts(loader.table, before)
    dumped = spark.read.parquet(users.version_path(1))
    stored = before.join(dumped.select("Id"), "Id", "left_semi").select(*before.columns)
    mart.follow_authors(changed_keys(stored, dumped, "Id"), loader.table, users.read())
    return mart.read()


def top_tags_mart_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimated tag mart after the stored posts (batch 0) and after each weekly extract."""
    mart = TagSketchMart(spark, f"{work_dir(spark, 'tag_upkeep')}/marts_top_tags")
    mart.add(0, inputs.staged_posts(spark, data_dir))
    versions = inputs.post_versions(spark, data_dir)
    for b in batch_ids(versions):
        mart.add(b, extract_batch(versions, b))
    return mart.read().withColumnRenamed("load", "batch_id").select("batch_id", "tag_exploded", F.col("tags_count"))
