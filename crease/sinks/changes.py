"""Keyed tables kept current by appending what changed.

A live job changes few rows of a large table at a time, so each micro-batch
appends only those rows, with the time they were written, to one Parquet
table.  Readers take the latest row of each key.  Rows hold whole values, not
increments: a batch that is written twice, by a replay or from a new
checkpoint, leaves the table as it was.

Clocks of drivers that take over from each other must agree to within the time
between two micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from crease.sinks.tables import path_exists
from crease.sinks.upsert import upsert

WRITTEN_AT = "written_at"


def append_changes(rows: DataFrame, table_dir: str) -> None:
    """Append ``rows``, which are unique on the table's key."""
    rows.withColumn(WRITTEN_AT, F.current_timestamp()).write.mode("append").parquet(table_dir)


def read_current(spark: SparkSession, table_dir: str, keys: Sequence[str], schema: StructType,
                 seed: str | None = None) -> DataFrame:
    """The latest row of each key, without the time it was written.

    ``seed`` names a stored table that the changes started from: its rows stay
    where no change has their key.  A table that nothing was written to is
    empty.
    """
    latest = spark.createDataFrame([], schema)
    if path_exists(spark, table_dir):
        stamped = StructType([*schema.fields, StructField(WRITTEN_AT, TimestampType())])
        values = [name for name in schema.names if name not in keys]
        latest = (spark.read.schema(stamped).parquet(table_dir).groupBy(*keys)
                  .agg(F.max_by(F.struct(*values), WRITTEN_AT).alias("latest"))
                  .select(*(F.col(name if name in keys else f"latest.{name}") for name in schema.names)))
    return upsert(spark.read.parquet(seed), latest, keys, check_keys=False) if seed else latest
