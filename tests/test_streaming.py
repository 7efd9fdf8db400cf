"""Structured Streaming behaviour on small feeds built by the tests: one file
per micro-batch, replayed with the file source."""

from __future__ import annotations

import datetime as dt
import json
import os
import time
from decimal import Decimal

from pyspark.sql import functions as F

from crease.operators.replay import dropped_late_rows, window_updates
from crease.operators.decode import decode_batting
from crease.operators.validate import validated_batting
from crease.schemas import BATTING_STATS, BATTING_STATS_KEY, FEED
from crease.sinks.changes import read_current
from crease.sources.feed import read_feed_stream
from crease.streaming import jobs
from crease.streaming.writers import tolerant, upsert_writer

T0 = dt.datetime(2024, 1, 1)

# A feed made up for the test.  Batches of (player, runs, minutes:seconds
# after T0): a late row that is still accepted in batch 1, two rows dropped
# by the watermark in batch 3.
BATCHES = [
    [("A", 4, "01:00"), ("A", 1, "14:59"), ("B", 6, "15:00")],
    [("A", 2, "05:00"), ("B", 0, "45:00")],
    [("B", 1, "46:00")],
    [("A", 6, "02:00"), ("B", 3, "20:00"), ("B", 2, "31:00")],
]


def _at(mmss: str) -> dt.datetime:
    m, s = mmss.split(":")
    return T0 + dt.timedelta(minutes=int(m), seconds=int(s))


def _feed_rows(batches, first_offset=0):
    rows, offset = [], first_offset
    for hour, batch in enumerate(batches):
        for name, runs, when in batch:
            value = json.dumps({"player_name": name, "runs": runs, "balls": 1,
                                "timestamp": int((_at(when) - dt.datetime(1970, 1, 1)).total_seconds()),
                                "event_type": "batting"})
            rows.append(("batting-balls", 0, offset, T0 + dt.timedelta(hours=hour, seconds=offset), value))
            offset += 1
    return rows


def write_batches(spark, folder, batches, first_index=0, first_offset=0):
    """One Parquet file per micro-batch, modification times in batch order."""
    rows = _feed_rows(batches, first_offset)
    start = 0
    for i, batch in enumerate(batches):
        part = rows[start:start + len(batch)]
        start += len(batch)
        path = f"{folder}/b{first_index + i:03d}"
        spark.createDataFrame(part, FEED).coalesce(1).write.parquet(path)
        stamp = time.time() - 1000 + 10 * (first_index + i)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (stamp, stamp))


def _source(spark, folder):
    return read_feed_stream(spark, f"{folder}/*", topic="batting-balls", max_files_per_trigger=1)


def _emitted(spark, folder, checkpoint):
    seen = []

    def collect(batch, batch_id):
        rows = sorted((r.window_start.strftime("%H:%M"), r.player_name, r.total_runs, r.balls_faced)
                      for r in batch.collect())
        if rows:
            seen.append(rows)

    windows = jobs.batting_window_stream(_source(spark, folder))
    jobs.run(windows.writeStream.outputMode("update").foreachBatch(collect)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return seen


EXPECTED_UPDATES = [
    [("00:00", "A", 5, 2), ("00:15", "B", 6, 1)],
    [("00:00", "A", 7, 3), ("00:45", "B", 0, 1)],
    [("00:45", "B", 1, 2)],
    [("00:30", "B", 2, 1)],
]


def test_update_mode_emits_cumulative_totals_of_changed_windows(spark, scratch):
    write_batches(spark, f"{scratch}/src", BATCHES)
    assert _emitted(spark, f"{scratch}/src", f"{scratch}/ck") == EXPECTED_UPDATES


def test_stream_reports_the_rows_its_watermark_dropped(spark, scratch):
    write_batches(spark, f"{scratch}/src", BATCHES)
    query = jobs.run(jobs.live_batting_stats(_source(spark, f"{scratch}/src"), f"{scratch}/t",
                                             f"{scratch}/ck", validated=True))
    assert jobs.rows_dropped_by_watermark(query) == 2


def test_replay_model_matches_the_stream(spark, scratch):
    feed = spark.createDataFrame(_feed_rows(BATCHES), FEED)
    validated = validated_batting(decode_batting(feed))
    model = window_updates(validated).collect()
    per_batch: dict = {}
    for r in model:
        per_batch.setdefault(r.batch_start, []).append(
            (r.window_start.strftime("%H:%M"), r.player_name, r.total_runs, r.balls_faced))
    assert [sorted(v) for _, v in sorted(per_batch.items())] == EXPECTED_UPDATES
    dropped = sorted(r.event_time.strftime("%H:%M") for r in dropped_late_rows(validated).collect())
    assert dropped == ["00:02", "00:20"]


def test_append_mode_writes_closed_windows_once(spark, scratch):
    write_batches(spark, f"{scratch}/src", BATCHES)
    jobs.run(jobs.append_closed_windows(_source(spark, f"{scratch}/src"), f"{scratch}/out",
                                        f"{scratch}/ck"))
    got = sorted((r.window_start.strftime("%H:%M"), r.player_name, r.total_runs, r.balls_faced)
                 for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [("00:00", "A", 7, 3), ("00:15", "B", 6, 1)]


def stats(spark, table, seed=None):
    return read_current(spark, table, BATTING_STATS_KEY, BATTING_STATS, seed)


def _store_rows(df):
    return sorted((r.window_start.strftime("%H:%M"), r.player_name, r.total_runs, r.balls_faced,
                   r.strike_rate) for r in df.collect())


def test_upsert_stream_survives_a_restart(spark, scratch):
    # Stored statistics made up for the test: one window the feed replaces,
    # one it leaves alone.
    seed = f"{scratch}/seed"
    spark.createDataFrame([(T0, T0 + dt.timedelta(minutes=15), "A", 1, 1, None),
                           (T0 - dt.timedelta(hours=1), T0 - dt.timedelta(minutes=45), "Z", 3, 3, None)],
                          BATTING_STATS).write.parquet(seed)
    write_batches(spark, f"{scratch}/once", BATCHES)
    jobs.run(jobs.live_batting_stats(_source(spark, f"{scratch}/once"), f"{scratch}/t1",
                                     f"{scratch}/ck1", validated=True))
    uninterrupted = _store_rows(stats(spark, f"{scratch}/t1", seed))

    write_batches(spark, f"{scratch}/twice", BATCHES[:2])
    jobs.run(jobs.live_batting_stats(_source(spark, f"{scratch}/twice"), f"{scratch}/t2",
                                     f"{scratch}/ck2", validated=True))
    write_batches(spark, f"{scratch}/twice", BATCHES[2:], first_index=2, first_offset=5)
    jobs.run(jobs.live_batting_stats(_source(spark, f"{scratch}/twice"), f"{scratch}/t2",
                                     f"{scratch}/ck2", validated=True))
    resumed = _store_rows(stats(spark, f"{scratch}/t2", seed))
    assert resumed == uninterrupted
    assert uninterrupted == [("00:00", "A", 7, 3, Decimal("233.33")),
                             ("00:15", "B", 6, 1, Decimal("600.00")),
                             ("00:30", "B", 2, 1, Decimal("200.00")),
                             ("00:45", "B", 1, 2, Decimal("50.00")),
                             ("23:00", "Z", 3, 3, None)]


def test_replayed_micro_batch_changes_nothing(spark, scratch):
    batch = spark.createDataFrame([(T0, T0 + dt.timedelta(minutes=15), "A", 4, 2, None)],
                                  BATTING_STATS)
    write = upsert_writer(f"{scratch}/t")
    write(batch, 0)
    write(batch, 0)
    write(batch.limit(0), 1)
    assert stats(spark, f"{scratch}/t").collect() == batch.collect()


def test_failed_writes_are_quarantined_and_the_stream_goes_on(spark, scratch):
    write_batches(spark, f"{scratch}/src", BATCHES)
    calls = []

    def broken(batch, batch_id):
        calls.append(batch_id)
        raise RuntimeError("statistics table unavailable")

    windows = jobs.batting_window_stream(_source(spark, f"{scratch}/src"))
    jobs.run(windows.writeStream.outputMode("update")
             .foreachBatch(tolerant(broken, f"{scratch}/quarantine"))
             .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    q = spark.read.parquet(f"{scratch}/quarantine")
    assert q.select("batch_id").distinct().count() == 4
    assert q.where(F.col("error").contains("statistics table unavailable")).count() == q.count() == 6


def test_latest_offsets_skip_messages_present_at_start(spark, scratch):
    write_batches(spark, f"{scratch}/src", BATCHES[:1])

    def run_copy():
        stream = read_feed_stream(spark, f"{scratch}/src/*", topic="batting-balls",
                                  starting_offsets="latest", start_marker=f"{scratch}/marker")
        jobs.run(jobs.raw_topic_copy(stream, f"{scratch}/out", f"{scratch}/ck"))

    run_copy()
    write_batches(spark, f"{scratch}/src", BATCHES[1:2], first_index=1, first_offset=3)
    run_copy()
    offsets = sorted(r.msg_offset for r in spark.read.parquet(f"{scratch}/out").collect())
    assert offsets == [3, 4]


def test_resumed_batch_runs_under_the_watermark_recorded_before_the_stop(spark, scratch):
    # First run: one micro-batch whose latest event is 00:50.  After the
    # restart, a ball at 00:05 arrives; the checkpoint holds the watermark the
    # first batch ran under (none), so the ball is counted, as it would be in
    # one run over both files.
    write_batches(spark, f"{scratch}/src", [[("A", 4, "01:00"), ("B", 6, "50:00")]])
    run = lambda: jobs.run(jobs.live_batting_stats(_source(spark, f"{scratch}/src"),
                                                   f"{scratch}/t", f"{scratch}/ck", validated=True))
    run()
    write_batches(spark, f"{scratch}/src", [[("A", 2, "05:00")]], first_index=1, first_offset=2)
    run()
    rows = _store_rows(stats(spark, f"{scratch}/t"))
    assert rows == [("00:00", "A", 6, 2, Decimal("300.00")), ("00:45", "B", 6, 1, Decimal("600.00"))]


def test_replay_model_matches_random_streams(spark, scratch):
    """Spark tests late rows against the previous micro-batch's watermark;
    with data batches back to back that is the model with lag_batches=1."""
    from hypothesis import HealthCheck, Phase, given, settings
    from hypothesis import strategies as st

    ball = st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 6),
                     st.integers(0, 179).map(lambda m: f"{m}:00"))
    feeds = st.lists(st.lists(ball, min_size=1, max_size=5), min_size=2, max_size=4)
    runs = iter(range(1000))

    @settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck),
              phases=[Phase.explicit, Phase.generate])
    @given(batches=feeds)
    def check(batches):
        folder = f"{scratch}/r{next(runs)}"
        write_batches(spark, f"{folder}/src", batches)
        streamed = _emitted(spark, f"{folder}/src", f"{folder}/ck")
        feed = spark.createDataFrame(_feed_rows(batches), FEED)
        model: dict = {}
        for r in window_updates(validated_batting(decode_batting(feed)), lag_batches=1).collect():
            model.setdefault(r.batch_start, []).append(
                (r.window_start.strftime("%H:%M"), r.player_name, r.total_runs, r.balls_faced))
        assert [sorted(v) for _, v in sorted(model.items())] == streamed

    check()
