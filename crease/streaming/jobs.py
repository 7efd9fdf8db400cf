"""Structured Streaming jobs over the message feed.

Every job keeps its offsets and window state in a checkpoint folder, so a
stopped job resumes where it left off.  Window aggregates carry a 15-minute
event-time watermark, which bounds the state: a window's state is dropped
once the watermark passes its end, and later rows for it are ignored.

``trigger`` is either ``{"availableNow": True}`` (process what is there, then
stop: replays and catch-up runs) or ``{"processingTime": "5 seconds"}``
(a live job).
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crease.operators import season, timelines
from crease.operators.decode import (
    decode_batting,
    decode_bowling,
    decode_match_stats,
    decode_match_summaries,
)
from crease.operators.matches import current_match_state, result_line
from crease.operators.validate import validated_batting
from crease.operators.windows import WATERMARK, WINDOW, batting_totals, bowling_totals
from crease.session import DEFAULT_CONF
from crease.streaming.writers import (
    append_changes_writer,
    archive_writer,
    replace_writer,
    tolerant,
    upsert_writer,
)

#: How late a message may come and still count where every message should.
LONGEST_DELAY = "21 days"
SCORECARD_KEY = ("match_id", "player_name")
AVAILABLE_NOW = {"availableNow": True}


def batting_window_stream(feed: DataFrame, validated: bool = True, rounded: bool = True,
                          watermark: str = WATERMARK, window: str = WINDOW) -> DataFrame:
    """Feed stream to batting windows per player (update-able)."""
    events = decode_batting(feed)
    if validated:
        events = validated_batting(events)
    return batting_totals(events, window, watermark=watermark, rounded=rounded)


def bowling_window_stream(feed: DataFrame, rounded: bool = True, watermark: str = WATERMARK,
                          window: str = WINDOW) -> DataFrame:
    """Feed stream to bowling windows per bowler (no validation).  Economy is
    over a fixed number of overs, which suits 15-minute windows."""
    return bowling_totals(decode_bowling(feed), window, watermark=watermark, rounded=rounded)


NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_STARTING = Lock()  # a query starting meanwhile would take the settings over


def _start(df: DataFrame, writer, checkpoint: str, mode: str, trigger: dict,
           name: str | None = None) -> StreamingQuery:
    w = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .foreachBatch(writer).trigger(**trigger))
    if name:
        w = w.queryName(name)
    # In update mode a batch without new data emits nothing; it would only
    # evict expired state, which the next data batch does anyway.  State lies
    # in RocksDB, so it may outgrow the executors' memory.  The query keeps the
    # settings it was started with, so the session's are restored.
    conf = df.sparkSession.conf
    settings = {STATE_STORE: DEFAULT_CONF[STATE_STORE]}
    if mode == "update":
        settings[NO_DATA_BATCHES] = "false"
    with _STARTING:
        before = {key: conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                conf.set(key, value)
            return w.start()
        finally:
            for key, value in before.items():
                conf.set(key, value)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Late rows the stateful operators of ``query`` dropped, summed over the
    progress reports Spark keeps for the query."""
    return sum(op.get("numRowsDroppedByWatermark", 0)
               for progress in query.recentProgress
               for op in progress.get("stateOperators", []))


def upsert_windows(windows: DataFrame, table_dir: str, checkpoint: str,
                   trigger: dict = AVAILABLE_NOW,
                   quarantine_dir: str | None = None) -> StreamingQuery:
    """Keep a statistics table current: update mode, the changed windows of
    each micro-batch appended (failed writes optionally to ``quarantine_dir``)."""
    writer = upsert_writer(table_dir)
    if quarantine_dir:
        writer = tolerant(writer, quarantine_dir)
    return _start(windows, writer, checkpoint, "update", trigger)


def live_batting_stats(feed: DataFrame, table_dir: str, checkpoint: str, validated: bool = False,
                       trigger: dict = AVAILABLE_NOW, quarantine_dir: str | None = None,
                       window: str = WINDOW, watermark: str = WATERMARK) -> StreamingQuery:
    """Batting windows from a feed stream upserted into the batting
    statistics table, with the rate rounded to hundredths."""
    windows = batting_window_stream(feed, validated, True, watermark, window)
    return upsert_windows(windows, table_dir, checkpoint, trigger, quarantine_dir)


def live_bowling_stats(feed: DataFrame, table_dir: str, checkpoint: str,
                       trigger: dict = AVAILABLE_NOW, window: str = WINDOW,
                       watermark: str = WATERMARK) -> StreamingQuery:
    """Bowling windows from a feed stream upserted into the bowling
    statistics table, with economy rounded to hundredths."""
    windows = bowling_window_stream(feed, True, watermark, window)
    return upsert_windows(windows, table_dir, checkpoint, trigger)


def append_closed_windows(feed: DataFrame, out_dir: str, checkpoint: str,
                          trigger: dict = AVAILABLE_NOW, window: str = WINDOW,
                          watermark: str = WATERMARK) -> StreamingQuery:
    """Append mode: each validated batting window is written once, when the
    watermark closes it.  Micro-batches that close none write nothing."""
    windows = batting_window_stream(feed, True, True, watermark, window)
    return _start(windows, append_changes_writer(out_dir), checkpoint, "append", trigger)


def replace_with_complete(feed: DataFrame, table_dir: str, checkpoint: str,
                          trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Complete mode: each non-empty micro-batch replaces the table with the
    full window aggregate.  (Never paired with update mode, which would keep
    only the last batch's changed windows.)"""
    events = validated_batting(decode_batting(feed))
    windows = batting_totals(events, rounded=True)
    return _start(windows, replace_writer(table_dir), checkpoint, "complete", trigger)


def changed_windows_per_trigger(feed: DataFrame, out_dir: str, checkpoint: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """Validated batting windows, emitting the changed windows of every
    trigger (default every 5 seconds of processing time) with the batch id."""
    windows = batting_window_stream(feed, validated=True, rounded=True)
    return _start(windows, append_changes_writer(out_dir), checkpoint, "update",
                  trigger or {"processingTime": "5 seconds"})


def match_result_feed(feed: DataFrame, out_dir: str, checkpoint: str,
                      trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """One readable result line per summary message (NULL for a bad message;
    the stream never stops on one)."""
    summaries = decode_match_summaries(feed)
    lines = summaries.select("topic", "partition_no", "msg_offset", result_line().alias("line"))
    return (lines.writeStream.outputMode("append").format("parquet").option("path", out_dir)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def raw_topic_copy(feed: DataFrame, out_dir: str, checkpoint: str,
                   trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Deliver a topic's raw messages with their position metadata."""
    return (feed.select("topic", "partition_no", "msg_offset", "received_at", "value")
            .writeStream.outputMode("append").format("parquet").option("path", out_dir)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def match_state_stream(feed: DataFrame, table_dir: str, checkpoint: str,
                       trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Keep the latest snapshot of every match current: streaming state per
    match, each changed match upserted into the table."""
    state = current_match_state(decode_match_stats(feed))
    return _start(state, upsert_writer(table_dir), checkpoint,
                  "update", trigger)


def live_scorecard(feed: DataFrame, table_dir: str, checkpoint: str,
                   trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Keep every player's figures in every match current, from a feed stream
    that holds both ball topics."""
    return _start(season.live_scorecard(feed), upsert_writer(table_dir), checkpoint,
                  "update", trigger)


def match_activity(feed: DataFrame, table_dir: str, checkpoint: str, trigger: dict = AVAILABLE_NOW,
                   watermark: str = LONGEST_DELAY) -> StreamingQuery:
    """Keep the minutes in which each match sent messages current."""
    return _start(timelines.match_activity(feed, watermark), upsert_writer(table_dir), checkpoint, "update",
                  trigger)


def player_seconds(feed: DataFrame, table_dir: str, checkpoint: str, trigger: dict = AVAILABLE_NOW,
                   watermark: str = LONGEST_DELAY, bowling: bool = True) -> StreamingQuery:
    """Keep what each player did in each second of a match current."""
    return _start(timelines.player_seconds(feed, watermark, bowling), upsert_writer(table_dir), checkpoint,
                  "update", trigger)


def feed_archive(feed: DataFrame, archive_dir: str, checkpoint: str,
                 trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Archive every message of the feed once, by topic and day."""
    return _start(feed, archive_writer(archive_dir), checkpoint, "append", trigger)


__all__ = [
    "AVAILABLE_NOW", "append_closed_windows", "batting_window_stream",
    "bowling_window_stream", "changed_windows_per_trigger", "feed_archive", "live_batting_stats",
    "live_bowling_stats", "live_scorecard", "match_activity", "match_result_feed", "match_state_stream",
    "player_seconds", "raw_topic_copy",
    "replace_with_complete", "rows_dropped_by_watermark", "run", "upsert_windows",
]
