"""Readers for the forum tables, each with a declared schema.

Declared schemas skip inference, and selecting only the needed columns lets
Parquet prune the rest at the scan. Each reader takes the folder that holds
the tables (``<folder>/<name>.parquet``) or an explicit path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("gilded", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("controversiality", T.LongType()),
        T.StructField("edited_utc", T.LongType()),
        T.StructField("stickied", T.BooleanType()),
    ]
)

# The seven comment columns the sentiment jobs use.
COMMENT_COLUMNS = ["id", "link_id", "body", "author_flair_text", "created_utc", "gilded", "score"]

THREAD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("author", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("is_self", T.BooleanType()),
        T.StructField("over_18", T.BooleanType()),
    ]
)

THREAD_COLUMNS = ["id", "title", "score"]

LABEL_SCHEMA = T.StructType(
    [
        T.StructField("assignment_id", T.StringType()),
        T.StructField("hit_id", T.StringType()),
        T.StructField("worker_id", T.StringType()),
        T.StructField("input_id", T.StringType()),
        T.StructField("label_code", T.StringType()),
        T.StructField("work_time_seconds", T.LongType()),
        T.StructField("submit_time", T.TimestampType()),
    ]
)

DUMP_LINE_SCHEMA = T.StructType(
    [
        T.StructField("dump_line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

REGION_SCHEMA = T.StructType(
    [
        T.StructField("long", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("group", T.DoubleType()),
        T.StructField("point_order", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("subregion", T.StringType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


def read_comments(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The comment table, by default only the seven columns the jobs use."""
    df = read_parquet(spark, table_path(folder, "forum_comments"), COMMENT_SCHEMA)
    return df.select(*(columns or COMMENT_COLUMNS))


def read_threads(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The thread table, by default key, title and score."""
    df = read_parquet(spark, table_path(folder, "forum_threads"), THREAD_SCHEMA)
    return df.select(*(columns or THREAD_COLUMNS))


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Crowd-worker answers: one row per answer."""
    return read_parquet(spark, table_path(folder, "comment_labels"), LABEL_SCHEMA)


def read_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw JSON dump lines, one row per line."""
    return read_parquet(spark, table_path(folder, "comment_dump_lines"), DUMP_LINE_SCHEMA)


def read_map_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Polygon vertices of the map regions."""
    return read_parquet(spark, table_path(folder, "map_regions"), REGION_SCHEMA)
