"""What a real streaming query leaves after failures and new checkpoints."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crease.functions.columns import rate_hundredths
from crease.schemas import BATTING_STATS, BATTING_STATS_KEY, FEED
from crease.sinks.reports import plain_numbers
from crease.sinks.changes import append_changes, read_current
from crease.streaming import jobs
from crease.streaming.writers import upsert_writer


def add_balls(spark, folder, name, minute):
    """One made-up batting message in a new feed file."""
    value = json.dumps({"player_name": name, "runs": 4, "balls": 1, "match_id": "m",
                        "timestamp": 1_780_000_000 + 60 * minute})
    row = ("batting-balls", 0, minute, dt.datetime(2026, 6, 1), value)
    spark.createDataFrame([row], FEED).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder):
    return jobs.batting_window_stream(spark.readStream.schema(FEED).parquet(folder))


def test_restart_after_a_failure_between_publishing_and_commit(spark, scratch):
    feed, table, checkpoint = (f"{scratch}/{x}" for x in ("feed", "table", "checkpoint"))
    add_balls(spark, feed, "A", 0)
    write = upsert_writer(table)

    def failing(batch, batch_id):
        write(batch, batch_id)
        raise RuntimeError("stopped after publishing")

    with pytest.raises(Exception):
        jobs.run(jobs._start(stream(spark, feed), failing, checkpoint, "update",
                             jobs.AVAILABLE_NOW))
    add_balls(spark, feed, "B", 1)
    for _ in range(2):
        jobs.run(jobs.upsert_windows(stream(spark, feed), table, checkpoint))
    rows = {(r.player_name, r.total_runs) for r in read_current(spark, table, BATTING_STATS_KEY, BATTING_STATS).collect()}
    assert rows == {("A", 4), ("B", 4)}


def test_new_checkpoint_on_an_existing_table_loses_nothing(spark, scratch):
    table, changes = f"{scratch}/table", f"{scratch}/changes"
    for name in ("A", "B"):
        feed = f"{scratch}/feed{name}"
        add_balls(spark, feed, name, 0)
        jobs.run(jobs.upsert_windows(stream(spark, feed), table, f"{scratch}/c{name}"))
        jobs.run(jobs.changed_windows_per_trigger(
            spark.readStream.schema(FEED).parquet(feed), changes, f"{scratch}/d{name}",
            jobs.AVAILABLE_NOW))
    for found in (read_current(spark, table, BATTING_STATS_KEY, BATTING_STATS), spark.read.parquet(changes)):
        assert {r.player_name for r in found.collect()} == {"A", "B"}
    assert "batch_id" in spark.read.parquet(changes).columns


def files(folder):
    return {str(f): f.stat().st_mtime_ns for f in Path(folder).rglob("*.parquet")}


def test_appended_changes_give_the_latest_row_of_each_key(spark, scratch):
    table, schema = f"{scratch}/table", "name string, runs long"
    seed = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3), (None, 4)], schema)
    seed.write.parquet(f"{scratch}/seed")

    def current():
        rows = read_current(spark, table, ["name"], seed.schema, f"{scratch}/seed").collect()
        return sorted((str(r.name), r.runs) for r in rows)

    assert current() == [("A", 1), ("A", 2), ("B", 3), ("None", 4)]
    expected = {"B": 3}
    for change in ([("A", 5), (None, 6)], [("A", 7)], [("C", 8)], [("C", 8)], [("A", 9)]):
        before = files(scratch)
        append_changes(spark.createDataFrame(change, schema).coalesce(1), table)
        assert before.items() <= files(scratch).items()
        assert len(files(scratch)) == len(before) + 1
        expected |= {str(name): runs for name, runs in change}
        assert current() == sorted(expected.items())


def test_rates_round_from_the_exact_quotient(spark):
    row = spark.range(1).select(rate_hundredths(F.lit(333351), F.lit(1000003)).alias("a"),
                                rate_hundredths(F.lit(201), F.lit(20000)).alias("b"),
                                rate_hundredths(F.lit(1), F.lit(0)).alias("c")).first()
    assert [str(x) for x in row] == ["33.33", "1.01", "None"]


def test_report_numbers_have_no_exponent(spark):
    rows = spark.createDataFrame([(0.0005,), (12345678.5,), (3.25,), (None,)], "x double")
    assert [r.x for r in plain_numbers(rows).collect()] == ["0.0005", "12345678.5", "3.25", None]
