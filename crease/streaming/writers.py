"""``foreachBatch`` writers for streaming statistics tables.

Update mode emits the whole current totals of every window that changed in
a micro-batch, so the latest row of a key holds.  A batch replayed after a
failure (Spark's sink guarantee is at-least-once) repeats the same rows, and
rows that must be appended once go to a folder of their own that a replay
overwrites.  Every micro-batch runs to its end,
because that is what saves its state; only then do empty ones write nothing.
"""

from __future__ import annotations

import logging
import traceback
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from crease.functions.columns import utc_date
from crease.schemas import FEED
from crease.sinks.changes import append_changes
from crease.sinks.tables import path_exists

log = logging.getLogger(__name__)

BatchWriter = Callable[[DataFrame, int], None]
ROWS_PER_FILE = 1_000_000
MESSAGE = ["topic", "partition_no", "msg_offset"]
ARCHIVE = StructType([*FEED.fields, StructField("archive_date", DateType())])


def _each_non_empty(write: Callable[[DataFrame], None]) -> BatchWriter:
    """Run every micro-batch to its end once and write those that have rows,
    in no more files than the rows need."""
    def writer(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if rows := batch.count():
                write(batch.coalesce(1 + rows // ROWS_PER_FILE))
        finally:
            batch.unpersist()
    return writer


def upsert_writer(table_dir: str) -> BatchWriter:
    """Append the changed rows of each micro-batch, whose latest values
    :func:`crease.sinks.changes.read_current` reads."""
    return _each_non_empty(lambda batch: append_changes(batch, table_dir))


def replace_writer(table_dir: str) -> BatchWriter:
    """Replace the whole table with each micro-batch (complete mode)."""
    return _each_non_empty(lambda batch: batch.write.mode("overwrite").parquet(table_dir))


def _write_batch(batch: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write a non-empty micro-batch into its own folder, in place of what an
    earlier attempt of the same batch left there.  The query's id is part of
    the folder: it stays the same over restarts, and a new checkpoint, whose
    batches count from 0 again, gets another."""
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"
    folder = f"{table_dir.rstrip('/')}/batch_id={batch_id}/{query}"
    _each_non_empty(lambda rows: rows.write.mode("overwrite").parquet(folder))(batch, batch_id)


def append_changes_writer(table_dir: str) -> BatchWriter:
    """Append each micro-batch's rows under ``batch_id=<id>``; reading the
    table folder gives ``batch_id`` as a column."""
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, table_dir, batch_id)
    return write


def archive_writer(archive_dir: str) -> BatchWriter:
    """Add the messages that the archive doesn't hold yet, in a folder for each
    topic and day of arrival.  A message read again, in the same micro-batch or
    any later one, is left out; only the days of the micro-batch are looked at."""
    def write(batch: DataFrame) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("archive_date", utc_date("received_at")).dropDuplicates(MESSAGE)
        days = [day for day, in rows.select("archive_date").distinct().collect()]
        held = read_archive(spark, archive_dir).where(F.col("archive_date").isin(days))
        new = rows.join(held.select(MESSAGE), MESSAGE, "left_anti").select(ARCHIVE.names)
        part = F.pmod(F.xxhash64(*MESSAGE), F.lit(1 + batch.count() // ROWS_PER_FILE))
        (new.repartition("topic", "archive_date", part).write.mode("append")
         .partitionBy("topic", "archive_date").parquet(archive_dir))
    return _each_non_empty(write)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The archived messages; filters on topic and day skip the other folders."""
    return read_batches(spark, archive_dir, ARCHIVE)


def read_batches(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The rows of all micro-batches written so far; none is an empty table.
    With a ``batch_id`` in ``schema`` it is read from the folder names."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_dir).select(schema.names)


def tolerant(writer: BatchWriter, quarantine_dir: str) -> BatchWriter:
    """Keep the stream alive when ``writer`` fails: the whole micro-batch goes
    to a quarantine table with the batch id and the error text, and the
    failure is logged.  Nothing is dropped silently."""
    def write(batch: DataFrame, batch_id: int) -> None:
        try:
            writer(batch, batch_id)
        except Exception as exc:
            log.error("micro-batch %s could not be written, quarantined: %s", batch_id, exc)
            text = "".join(traceback.format_exception_only(type(exc), exc)).strip()
            _write_batch(batch.withColumn("error", F.lit(text)), quarantine_dir, batch_id)
    return write
