"""Readers of the stored tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlake.operators.staging import stage_posts
from forumlake.schemas import VERSION_COLUMNS


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "posts")


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "users")


def post_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "post_versions")


def post_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "post_dump_lines")


def user_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "user_dump_lines")


def user_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "user_versions")


def post_xml_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "post_xml_lines")


def staged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts table staged (tags array, PostId key, post type label)."""
    return stage_posts(posts(spark, data_dir))


def staged_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly extracts staged, with batch_id and extracted_at kept in front."""
    return stage_posts(post_versions(spark, data_dir), extra_leading=VERSION_COLUMNS)
