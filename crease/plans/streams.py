"""Streaming jobs over a folder of tables.

The feed table of the folder is replayed as a stream by Spark's file source
(the stand-in for the broker topics), each job runs to the end of what is
available with its checkpoint in a fresh run folder under the session's
shared checkpoint folder, and the function returns the job's final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from crease.operators import season, timelines
from crease.operators.decode import BATTING_ROWS_CTE, BOWLING_ROWS_CTE, VALIDATED_ROWS_CTE, \
    decode_match_stats
from crease.operators.matches import current_match_state as current_state
from crease.operators.windows import (
    BATTING_WINDOWS_VALIDATED_SQL,
    _batting_windows_sql,
    half_up_sql,
)
from crease.plans.batch import VALIDATED_STORE_MERGE_SQL, store_merge_sql
from crease.plans.tables import feed_stream_path, table_path
from crease.schemas import (
    BATTING_STATS,
    BATTING_STATS_KEY,
    BATTING_TOPIC,
    BOWLING_STATS,
    BOWLING_STATS_KEY,
    BOWLING_TOPIC,
    MATCH_STATS_TOPIC,
    SUMMARY_TOPIC,
)
from crease.session import scratch_dir
from crease.sinks.changes import read_current
from crease.sources.feed import read_feed_stream
from crease.streaming import jobs
from crease.streaming.writers import read_archive, read_batches


def _stream(spark: SparkSession, folder: str, topic: str | None = None, starting: str = "earliest",
            marker: str | None = None) -> DataFrame:
    return read_feed_stream(spark, feed_stream_path(folder), topic=topic,
                            starting_offsets=starting, start_marker=marker)


def _batting_upsert(spark: SparkSession, folder: str, job: str, validated: bool,
                    seeded: bool = True, quarantine: bool = False) -> DataFrame:
    work = scratch_dir(spark, job)
    seed = table_path(folder, "window_batting_store") if seeded else None
    jobs.run(jobs.live_batting_stats(
        _stream(spark, folder, BATTING_TOPIC), f"{work}/window_batting_store",
        f"{work}/checkpoint", validated=validated,
        quarantine_dir=f"{work}/quarantine" if quarantine else None))
    return read_current(spark, f"{work}/window_batting_store", BATTING_STATS_KEY, BATTING_STATS, seed)


def live_batting_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Unvalidated batting windows streamed into the stored statistics."""
    return _batting_upsert(spark, folder, "live_batting_stats", validated=False)


def live_batting_stats_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Validated batting windows streamed into the stored statistics."""
    return _batting_upsert(spark, folder, "live_batting_stats_validated", validated=True)


def tolerant_batting_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The validated batting stream with failed writes quarantined."""
    return _batting_upsert(spark, folder, "tolerant_batting_stream", validated=True,
                           quarantine=True)


def stream_batting_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Final state of the watermarked validated batting window stream."""
    return _batting_upsert(spark, folder, "stream_batting_windows", validated=True,
                           seeded=False)


def live_bowling_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Bowling windows streamed into the stored bowling statistics."""
    work = scratch_dir(spark, "live_bowling_stats")
    seed = table_path(folder, "window_bowling_store")
    jobs.run(jobs.live_bowling_stats(_stream(spark, folder, BOWLING_TOPIC),
                                     f"{work}/window_bowling_store", f"{work}/checkpoint"))
    return read_current(spark, f"{work}/window_bowling_store", BOWLING_STATS_KEY, BOWLING_STATS, seed)


def stream_bowling_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Final state of the watermarked bowling window stream (economy as an
    unrounded double)."""
    work = scratch_dir(spark, "stream_bowling_windows")
    windows = jobs.bowling_window_stream(_stream(spark, folder, BOWLING_TOPIC), rounded=False)
    jobs.run(jobs.upsert_windows(windows, f"{work}/windows", f"{work}/checkpoint"))
    return read_current(spark, f"{work}/windows", BOWLING_STATS_KEY, windows.schema)


def _closed_windows(spark: SparkSession, folder: str, job: str, **settings: str) -> DataFrame:
    work = scratch_dir(spark, job)
    feed = _stream(spark, folder, BATTING_TOPIC)
    jobs.run(jobs.append_closed_windows(feed, f"{work}/batting_stats", f"{work}/checkpoint",
                                        **settings))
    return read_batches(spark, f"{work}/batting_stats", jobs.batting_window_stream(feed).schema)


def sink_stream_append(spark: SparkSession, folder: str) -> DataFrame:
    """Closed validated batting windows appended once each."""
    return _closed_windows(spark, folder, "sink_stream_append")


def configured_batting_stream(spark: SparkSession, folder: str, window: str = "5 minutes",
                              watermark: str = "1 minute") -> DataFrame:
    """Closed validated batting windows of the given size and watermark."""
    return _closed_windows(spark, folder, "configured_batting_stream", window=window,
                           watermark=watermark)


def sink_stream_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Complete-mode batting windows, the table replaced per micro-batch."""
    work = scratch_dir(spark, "sink_stream_overwrite")
    jobs.run(jobs.replace_with_complete(_stream(spark, folder, BATTING_TOPIC),
                                        f"{work}/batting_stats", f"{work}/checkpoint"))
    schema = jobs.batting_window_stream(_stream(spark, folder, BATTING_TOPIC)).schema
    return read_batches(spark, f"{work}/batting_stats", schema)


def match_result_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Result lines of the summary topic consumed from its earliest offset."""
    work = scratch_dir(spark, "match_result_feed")
    jobs.run(jobs.match_result_feed(_stream(spark, folder, SUMMARY_TOPIC),
                                    f"{work}/result_lines", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/result_lines")


def read_feed_topic(spark: SparkSession, folder: str, topic: str = BATTING_TOPIC,
                    starting: str = "earliest") -> DataFrame:
    """One topic's raw messages delivered by a stream from the chosen offsets."""
    work = scratch_dir(spark, "read_feed_topic")
    stream = _stream(spark, folder, topic, starting, marker=f"{work}/start_offsets")
    jobs.run(jobs.raw_topic_copy(stream, f"{work}/messages", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/messages")


def current_match_state(spark: SparkSession, folder: str) -> DataFrame:
    """Latest state of every match kept as streaming state."""
    work = scratch_dir(spark, "current_match_state")
    jobs.run(jobs.match_state_stream(_stream(spark, folder, MATCH_STATS_TOPIC),
                                     f"{work}/match_state", f"{work}/checkpoint"))
    schema = current_state(decode_match_stats(_stream(spark, folder, MATCH_STATS_TOPIC))).schema
    return read_current(spark, f"{work}/match_state", ["match_id"], schema)


def live_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Scorecard of every match, kept current from both ball topics."""
    work = scratch_dir(spark, "live_scorecard")
    stream = _stream(spark, folder)
    jobs.run(jobs.live_scorecard(stream, f"{work}/scorecard", f"{work}/checkpoint"))
    return read_current(spark, f"{work}/scorecard", jobs.SCORECARD_KEY,
                        season.live_scorecard(stream).schema)


def silent_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Matches that sent no message for more than 15 minutes."""
    work = scratch_dir(spark, "silent_matches")
    stream = _stream(spark, folder)
    jobs.run(jobs.match_activity(stream, f"{work}/activity", f"{work}/checkpoint"))
    return timelines.silences(read_current(spark, f"{work}/activity", timelines.ACTIVITY_KEY,
                                           timelines.match_activity(stream).schema))


def _player_seconds(spark: SparkSession, folder: str, job: str, topic: str | None, bowling: bool) -> DataFrame:
    work = scratch_dir(spark, job)
    stream = _stream(spark, folder, topic)
    jobs.run(jobs.player_seconds(stream, f"{work}/seconds", f"{work}/checkpoint", bowling=bowling))
    return read_current(spark, f"{work}/seconds", timelines.SECONDS_KEY,
                        timelines.player_seconds(stream, bowling=bowling).schema)


def milestone_feed(spark: SparkSession, folder: str) -> DataFrame:
    """When batters reached 50, 100, 150 and 200 runs in a match."""
    return timelines.milestones(_player_seconds(spark, folder, "milestone_feed", BATTING_TOPIC, False))


def batter_bowler_duels(spark: SparkSession, folder: str) -> DataFrame:
    """Each batter's runs against each bowler, matched by time."""
    return timelines.duels(_player_seconds(spark, folder, "batter_bowler_duels", None, True))


def feed_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The whole feed archived by topic and day, each message once."""
    work = scratch_dir(spark, "feed_archive")
    jobs.run(jobs.feed_archive(_stream(spark, folder), f"{work}/archive", f"{work}/checkpoint"))
    return read_archive(spark, f"{work}/archive")


def timed_trigger_batting_stream(spark: SparkSession, folder: str,
                                 interval: str = "5 seconds") -> DataFrame:
    """The validated batting window stream on a processing-time trigger; the
    changed windows of every trigger, tagged with the batch id."""
    work = scratch_dir(spark, "timed_trigger_batting_stream")
    feed = _stream(spark, folder, BATTING_TOPIC)
    query = jobs.changed_windows_per_trigger(feed, f"{work}/changes", f"{work}/checkpoint",
                                             {"processingTime": interval})
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    schema = StructType([*jobs.batting_window_stream(feed).schema,
                         StructField("batch_id", IntegerType())])
    return read_batches(spark, f"{work}/changes", schema)


# --- Result SQL (DuckDB) for the stream jobs --------------------------------

LIVE_BATTING_STATS_SQL = store_merge_sql(
    _batting_windows_sql(BATTING_ROWS_CTE, "batting_rows", rounded=True))
LIVE_BATTING_STATS_VALIDATED_SQL = VALIDATED_STORE_MERGE_SQL
TOLERANT_BATTING_STREAM_SQL = VALIDATED_STORE_MERGE_SQL
STREAM_BATTING_WINDOWS_SQL = BATTING_WINDOWS_VALIDATED_SQL
SINK_STREAM_OVERWRITE_SQL = BATTING_WINDOWS_VALIDATED_SQL

LIVE_BOWLING_STATS_SQL = store_merge_sql(
    "WITH " + BOWLING_ROWS_CTE + ",\n"
    "agg AS (SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start, bowler_name, "
    "CAST(SUM(wickets) AS BIGINT) AS total_wickets, CAST(SUM(runs_conceded) AS BIGINT) "
    "AS total_runs_conceded FROM bowling_rows WHERE event_time IS NOT NULL GROUP BY 1, 2)\n"
    "SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, bowler_name, "
    "total_wickets, total_runs_conceded, " + half_up_sql("total_runs_conceded", "25", 10)
    + " AS economy_rate FROM agg",
    store="window_bowling_store", name="bowler_name",
    measures="total_wickets, total_runs_conceded, economy_rate")

SINK_STREAM_APPEND_SQL = (
    f"WITH w AS ({BATTING_WINDOWS_VALIDATED_SQL}),\n"
    "v AS (WITH " + BATTING_ROWS_CTE + " SELECT MAX(event_time) AS hi FROM batting_rows WHERE "
    "player_name IS NOT NULL AND runs IS NOT NULL AND balls IS NOT NULL)\n"
    "SELECT w.* FROM w, v WHERE w.window_end <= v.hi - INTERVAL 15 MINUTE"
)

CONFIGURED_BATTING_STREAM_SQL = (
    "WITH w AS (" + _batting_windows_sql(VALIDATED_ROWS_CTE, "validated_rows", rounded=True,
                                         size_min=5) + "),\n"
    "v AS (WITH " + VALIDATED_ROWS_CTE + " SELECT MAX(event_time) AS hi FROM validated_rows)\n"
    "SELECT w.* FROM w, v WHERE w.window_end <= v.hi - INTERVAL 1 MINUTE"
)

FEED_ARCHIVE_SQL = (
    "SELECT DISTINCT ON (topic, partition_no, msg_offset) topic, partition_no, msg_offset, "
    "timezone('UTC', received_at) AS received_at, value, "
    "CAST(timezone('UTC', received_at) AS DATE) AS archive_date FROM feed_messages"
)

READ_FEED_TOPIC_SQL = (
    "SELECT topic, partition_no, msg_offset, timezone('UTC', received_at) AS received_at, value "
    "FROM feed_messages WHERE topic = 'batting-balls'"
)
