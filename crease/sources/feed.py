"""The message feed, as a batch table or as a stream.

Online, the feed is a Kafka topic per message kind.  Offline, it is an
archive of the broker's records (topic, partition, offset, arrival time and
value) stored as Parquet files; Spark's file source replays such an archive
as a stream, one file or more per micro-batch, with its progress kept in the
checkpoint.  Both paths deliver the same columns (``crease.schemas.FEED``).

For a large archive, lay the files out by topic and arrival date
(``topic=.../date=...``) so that a topic filter prunes whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.schemas import FEED
from crease.sinks.tables import path_exists


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The whole feed archive as a batch DataFrame.

    Parsing JSON is the costly step of every feed job and runs in the scan's
    tasks.  A scan that would leave three quarters of the cores idle, such as
    that of a file with one large row group, is spread over all of them first;
    otherwise the shuffle would cost more than it gains.
    """
    feed = spark.read.schema(FEED).parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if 4 * feed.rdd.getNumPartitions() <= parallelism:
        feed = feed.repartition(parallelism)
    return feed


def read_feed_stream(spark: SparkSession, folder: str, topic: str | None = None,
                     max_files_per_trigger: int | None = None, starting_offsets: str = "earliest",
                     start_marker: str | None = None) -> DataFrame:
    """Replay a feed archive folder as a stream.

    ``starting_offsets="latest"`` delivers only messages added after the first
    start: the highest offset of every (topic, partition) present at that
    moment is stored at ``start_marker`` (keep it beside the query's
    checkpoint) and later starts reuse it, so a restart neither skips nor
    repeats messages.
    """
    reader = spark.readStream.schema(FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(folder)
    if topic:
        stream = stream.where(F.col("topic") == F.lit(topic))
    if starting_offsets == "earliest":
        return stream
    if starting_offsets != "latest":
        raise ValueError("starting_offsets must be 'earliest' or 'latest'")
    if not start_marker:
        raise ValueError("starting_offsets='latest' needs a start_marker path")
    if not path_exists(spark, start_marker):
        batch = spark.read.schema(FEED).parquet(folder)
        if topic:
            batch = batch.where(F.col("topic") == F.lit(topic))
        (batch.groupBy("topic", "partition_no").agg(F.max("msg_offset").alias("start_offset"))
         .write.mode("errorifexists").parquet(start_marker))
    # One row per (topic, partition) of the broker.
    marks = spark.read.parquet(start_marker)
    joined = stream.join(marks, ["topic", "partition_no"], "left")
    return joined.where(F.col("start_offset").isNull()
                        | (F.col("msg_offset") > F.col("start_offset"))).drop("start_offset")


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "latest", min_partitions: int | None = None,
                      **options: str) -> DataFrame:
    """Subscribe to one Kafka topic and deliver the feed columns.

    ``min_partitions`` splits the topic's partitions into at least that many
    Spark tasks without a shuffle, so a topic with few partitions is still
    parsed in parallel.  Needs the ``spark-sql-kafka-0-10`` connector
    matching the Spark version on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for key, value in options.items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        F.col("topic"), F.col("partition").alias("partition_no"),
        F.col("offset").alias("msg_offset"), F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("value"))
