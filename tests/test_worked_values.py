"""Operators and jobs against values worked out by hand.  All rows are made up
for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from crease.operators import careers, catalogue, matches, replay, reports, trends, windows
from crease.operators.decode import decode_batting, decode_bowling
from crease.operators.validate import validated_batting
from crease.plans import batch
from crease.schemas import BATTING_STATS, BOWLING_STATS, CAREER_BATTING, CAREER_BOWLING, FEED

DAY = dt.datetime(2026, 3, 1)
CARD = "name string, runs int, ballsFaced int"
SPELLS = "name string, wickets int, conceded int, overs decimal(4,1)"


def at(minute: int) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minute)


def window(minute: int, name, first: int, second: int, rate):
    """A stored 15-minute row of batting or bowling statistics."""
    return at(minute), at(minute + 15), name, first, second, rate and Decimal(rate)


def messages(spark, topic: str, *rows):
    """Feed messages from (arrival minute, payload), in offset order."""
    return spark.createDataFrame(
        [(topic, 0, i, at(minute), json.dumps(value)) for i, (minute, value) in enumerate(rows)], FEED)


def ball(minute: int, name="A", runs=1, match="m"):
    seconds = int((at(minute) - dt.datetime(1970, 1, 1)).total_seconds())
    return {"player_name": name, "runs": runs, "balls": 1, "match_id": match, "timestamp": seconds}


def found(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


BATTING_CAREERS = [("A", 90, 120.0, 75, 40, 50.0, 4), ("B", 90, 80.0, 112, 60, None, 2),
                   ("C", 10, 40.0, 25, 10, 40.0, 1), ("D", None, None, 0, None, None, 1)]
BOWLING_CAREERS = [("B", 6, 7.5, 60, 3, 4.0, 4), ("E", 9, 5.0, 40, 4, None, 3),
                   ("F", 1, None, 12, 1, None, 0)]


@pytest.fixture(scope="module")
def bat(spark):
    return spark.createDataFrame(BATTING_CAREERS, CAREER_BATTING)


@pytest.fixture(scope="module")
def bowl(spark):
    return spark.createDataFrame(BOWLING_CAREERS, CAREER_BOWLING)


def test_rankings_reorder_the_leaders_only(bat, bowl):
    assert found(reports.strike_rate_ranking(bat, k=2), "rank") == [(1, "B", 80.0, 90), (2, "A", 120.0, 90)]
    assert found(reports.economy_ranking(bowl, k=2), "rank") == [(1, "E", 5.0, 9), (2, "B", 7.5, 6)]
    assert found(reports.economy_ranking(bowl), "rank")[-1] == (3, "F", None, 1)


def test_bowling_leaders_and_their_efficiency(bowl):
    assert found(reports.top_bowlers(bowl, k=2), "position") == [
        (1, "E", 9, 5.0, 4, 3, 40, 3.0), (2, "B", 6, 7.5, 3, 4, 60, 1.5)]
    assert found(reports.wicket_efficiency_baseline(bowl), "bowler") == [
        ("B", 1.5, 2.25), ("E", 3.0, 2.25), ("F", None, 2.25)]


def test_profile_scales_rates_over_the_leaders(bat):
    assert found(reports.batting_profile(bat, k=3), "player") == [
        ("A", 4, 90, 40, 1.0), ("B", 2, 90, 60, 0.5), ("C", 1, 10, 10, 0.0)]
    assert found(reports.batting_profile(bat, k=1), "player") == [("A", 4, 90, 40, 0.0)]


def test_players_eligible_by_discipline(bat, bowl):
    roles = catalogue.player_roles(bat, bowl)
    assert found(catalogue.filter_players_by_role(roles), "discipline", "player_name") == [
        ("batting", "A", "batsman"), ("batting", "B", "all-rounder"), ("batting", "C", "batsman"),
        ("batting", "D", "batsman"), ("bowling", "B", "all-rounder"), ("bowling", "E", "bowler"),
        ("bowling", "F", "bowler")]


def test_innings_spread(spark):
    card = spark.createDataFrame([("A", 2, 1), ("A", 4, 1), ("A", None, None), ("B", 7, 1), ("C", 0, 1),
                                  ("C", 0, 2), ("", 9, 9)], CARD)
    assert found(trends.batting_consistency(card), "player_name") == [
        ("A", 2, 3.0, pytest.approx(2**0.5), pytest.approx(2**0.5 / 3)), ("B", 1, 7.0, None, None),
        ("C", 2, 0.0, 0.0, None)]


def test_match_trend_follows_the_start_of_the_matches(spark):
    # The player joins match y after match x has begun, but y began first.
    feed = messages(spark, "batting-balls", *(
        (0, ball(*b)) for b in [(5, "Z", 1, "y"), (10, "A", 4, "x"), (20, "A", 1, "y"), (21, "A", 2, "y"),
                                (60, "A", 6, "w"), (90, "A", 0, "v"), (95, "A", 2, None)]))
    trend = trends.player_match_trend(validated_batting(decode_batting(feed))).where("player_name = 'A'")
    assert found(trend, "match_start") == [
        ("A", "y", at(5), 3, 2, 150.0, None, 3.0), ("A", "x", at(10), 4, 1, 400.0, 1, 3.5),
        ("A", "w", at(60), 6, 1, 600.0, 2, pytest.approx(13 / 3)),
        ("A", "v", at(90), 0, 1, 0.0, -6, pytest.approx(10 / 3))]


BATTING_STORE = [window(0, "A", 10, 10, "100.00"), window(15, "A", 5, 2, "250.00"),
                 window(30, "A", 1, 0, None), window(0, None, 3, 3, "100.00")]
BOWLING_STORE = [window(0, "B", 2, 10, "4.00"), window(15, "B", 1, 5, "2.00"), window(0, None, 0, 5, "2.00")]
CAREERS = [(None, 3, 100.0, 3, 3, 100.0, 1), ("A", 16, 175.0, 12, 10, 100.0, 3)]


def test_half_hours_and_bowling_careers(spark):
    stored = spark.createDataFrame(BATTING_STORE, BATTING_STATS)
    assert found(windows.batting_rollup(stored), "player_name", "window_start") == [
        (None, at(0), at(30), 3, 100.0), ("A", at(0), at(30), 15, 175.0), ("A", at(30), at(60), 1, None)]
    assert found(careers.career_bowling(spark.createDataFrame(BOWLING_STORE, BOWLING_STATS)),
                 "bowler_name") == [(None, 0, 2.0, 5, 0, 2.0, 1), ("B", 3, 3.0, 15, 2, 2.0, 2)]


def test_summaries_without_a_result_line_are_kept_with_the_reason(spark):
    whole = {"match_id": "m", "team1": "X", "team2": "Y", "venue": "V", "match_winner": "X",
             "result_type": "normal"}
    feed = messages(spark, "match-summaries", (0, whole), (0, {**whole, "venue": None}), (0, [whole]),
                    (0, {k: v for k, v in whole.items() if k != "team2"} | {"venue": None}))
    assert [(r.msg_offset, r.reason, r.value) for r in matches.summary_quarantine(feed)
            .orderBy("msg_offset").collect()] == [
        (1, "no_venue", json.dumps({**whole, "venue": None})), (2, "not_object", json.dumps([whole])),
        (3, "no_team2", json.dumps({k: v for k, v in whole.items() if k != "team2"} | {"venue": None}))]


#: Arrival minute and event minute: the second hour's watermark is 0:35, so
#: only the ball of the window that ends at 0:30 is late.
REPLAYED = [(1, 1), (51, 50), (61, 16), (62, 31), (63, 61)]


def test_late_rows_and_what_they_change(spark):
    feed = messages(spark, "batting-balls", *((arrival, ball(event)) for arrival, event in REPLAYED))
    balls = validated_batting(decode_batting(feed))
    assert found(replay.window_completeness(balls), "event_date") == [(DAY.date(), 5, 4, 0.8)]
    assert found(replay.stream_batch_agreement(balls), "window_start") == [(at(15), "A", None, None, 1, 1)]
    spells = messages(spark, "bowling-balls", *(
        (arrival, {"bowler_name": None, "timestamp": ball(event)["timestamp"]})
        for arrival, event in REPLAYED))
    assert found(replay.dropped_late_rows(decode_bowling(spells)), "msg_offset") == [
        (0, 2, at(16), at(15), at(35))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder of small tables for the jobs."""
    path = str(tmp_path_factory.mktemp("tables"))
    feed = messages(spark, "batting-balls", (0, ball(1, "A", 4)), (0, ball(2, "A", -2)), (0, ball(3, "G", 6)))
    tables = {
        "feed_messages": feed,
        "window_batting_store": spark.createDataFrame(BATTING_STORE, BATTING_STATS),
        "window_bowling_store": spark.createDataFrame(BOWLING_STORE, BOWLING_STATS),
        "career_batting_store": spark.createDataFrame(BATTING_CAREERS, CAREER_BATTING),
        "career_bowling_store": spark.createDataFrame(BOWLING_CAREERS, CAREER_BOWLING),
        "batting_card": spark.createDataFrame([("A", 1, 1), ("A", 1, 1), ("X", None, None), ("", 1, 1),
                                               (None, 1, 1)], CARD),
        "bowling_card": spark.createDataFrame([("E", 1, 4, Decimal("1.0")), ("B", 0, 4, None)], SPELLS)}
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return path


def test_imports_count_what_they_read_and_store(spark, folder):
    assert found(batch.import_audit(spark, folder), "discipline") == [
        ("batting", 5, 2, 5), ("bowling", 2, 2, 3)]


def test_recomputed_careers_replace_the_old_ones(spark, folder):
    assert found(batch.sink_table_overwrite(spark, folder), "player_name") == CAREERS
    assert found(batch.career_batch_refresh(spark, folder), "player_name") == CAREERS


def test_feed_windows_replace_stored_ones_before_careers_are_counted(spark, folder):
    # A's first window becomes 4 runs from 2 balls; G is new.
    assert found(batch.feed_to_careers(spark, folder), "player_name") == [
        (None, 3, 100.0, 3, 3, 100.0, 1), ("A", 10, 225.0, 4, 5, 200.0, 3), ("G", 6, 600.0, 1, 6, 600.0, 1)]
