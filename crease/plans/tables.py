"""Access to a folder of tables, each stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.sources.feed import read_feed

FEED_TABLE = "feed_messages"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, table_path(folder, FEED_TABLE))


def feed_stream_path(folder: str) -> str:
    """The feed table as a path that can be replayed as a stream, whether it is a
    folder of part files or one file, which a stream accepts only by pattern."""
    return table_path(folder, FEED_TABLE).removesuffix("t") + "[t]"
