"""Season totals on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyarrow import parquet

from crease.operators import forecast, season
from crease.plans import batch, streams
from crease.schemas import FEED
from crease.sinks.changes import read_current
from crease.streaming import jobs

T0 = 1704067200
CARD = "name string, season int, runs int, ballsFaced int"
SPELLS = "name string, season int, wickets int, conceded int, overs decimal(4,1)"


def feed(spark, *messages):
    """(topic, offset, payload) as feed messages that arrive in offset order."""
    return spark.createDataFrame(
        [(t, 0, i, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=i), json.dumps(p))
         for t, i, p in messages], FEED)


def bat(i, name, runs, match="m1", balls=1):
    return ("batting-balls", i, {"player_name": name, "runs": runs, "balls": balls,
                                 "match_id": match, "timestamp": T0})


def bowl(i, name, wickets, match="m1", conceded=2):
    return ("bowling-balls", i, {"bowler_name": name, "wickets": wickets, "match_id": match,
                                 "runs_conceded": conceded, "timestamp": T0})


def summary(i, match, one, two, winner, result="normal", toss=None):
    return ("match-summaries", i, {"match_id": match, "team1": one, "team2": two, "venue": "V",
                                   "match_winner": winner, "result_type": result,
                                   "toss_winner": toss, "date": "2024-01-02"})


def rows(df, key):
    return [tuple(r) for r in df.orderBy(key).collect()]


def test_careers_add_feed_and_cards_and_count_copies_once(spark):
    batting = spark.createDataFrame([("A", 2020, 10, 8), ("A", 2021, None, None),
                                     ("", 2021, 5, 5), (None, 2021, 5, 5)], CARD)
    bowling = spark.createDataFrame([("B", 2020, 2, 20, Decimal("3.4")),
                                     ("D", 2020, None, None, None)], SPELLS)
    messages = feed(spark, bat(0, "A", 4), bat(0, "A", 4), bat(1, "A", -2, balls=0),
                    bat(2, None, 6), bat(3, "B", 1), bowl(0, "C", 1), bowl(0, "C", 1))
    assert rows(season.combined_careers(batting, bowling, messages), "player_name") == [
        ("A", "batsman", 14, 10, 140.0, 0, 0, 0, 0.0),
        ("B", "all-rounder", 1, 1, 100.0, 2, 20, 22, 20 * 6 / 22),
        ("C", "bowler", 0, 0, 0.0, 1, 2, 1, 12.0),
        ("D", "bowler", 0, 0, 0.0, 0, 0, 0, 0.0)]


def test_seasons_are_compared_with_the_last_one_played(spark):
    batting = spark.createDataFrame([("A", 2019, 10, 10), ("A", 2022, 30, 20), ("A", 2022, None, 4),
                                     ("A", None, 9, 9)], CARD)
    bowling = spark.createDataFrame([("A", 2020, 3, 12, Decimal("2.0"))], SPELLS)
    assert rows(season.season_trends(batting, bowling), "season") == [
        ("A", 2019, 1, 10, 100.0, 0, 0.0, None, None),
        ("A", 2020, 0, 0, 0.0, 3, 6.0, -10, 3),
        ("A", 2022, 1, 30, 125.0, 0, 0.0, 30, -3)]


def test_standings_take_the_last_summary_of_each_match(spark):
    table = season.team_standings(feed(
        spark, summary(0, "m1", "X", "Y", "Y"), summary(1, "m1", "X", "Y", "X", toss="X"),
        summary(2, "m2", "Y", "Z", "Y", "tie", toss="Z"), summary(3, "m3", "Z", "X", "Q"),
        summary(4, "m4", "X", "X", "X"), summary(5, None, "X", "Y", "X"),
        summary(6, "m5", "Y", "X", "X", "no result", toss="Y"),
        summary(7, "m6", "Z", "Y", "Z", None, toss="Y")))
    assert rows(table, "team") == [
        ("X", 1, 3, 1, 0, 0, 2, 1, 1), ("Y", 3, 4, 0, 2, 1, 1, 2, 0), ("Z", 1, 3, 1, 0, 1, 1, 1, 0)]


def test_match_report_names_the_leaders(spark):
    score = ("match-stats", 0, {"match_id": "m1", "total_score": 9, "run_rate": 4.5,
                                "overs_completed": 2, "timestamp": T0})
    report = season.match_report(feed(
        spark, summary(0, "m1", "X", "Y", "X"), summary(1, "m2", "X", "Z", None), score,
        bat(0, "B", 4), bat(1, "A", 3), bat(2, "A", 1), bat(2, "A", 1), bat(3, "C", 9, "m3"),
        bowl(0, "E", 0), bowl(1, "D", None)))
    match = ("V", "X")
    assert rows(report, "match_id") == [
        ("m1", dt.date(2024, 1, 2), *match, "Y", "X", "normal", 9, 4.5, 2, "A", 4, "D", 0),
        ("m2", dt.date(2024, 1, 2), *match, "Z", None, "normal", *[None] * 7)]


def test_spellings_of_one_player(spark):
    names = ["Al  Bo", "al bo ", "al bo ", "AL BO", "\t", "", None, "Al-Bo", "b", "B"]
    found = season.player_identities(spark.createDataFrame([(n,) for n in names], "name string"))
    assert rows(found, "spelling") == [
        ("AL BO", "al bo ", 1), ("Al  Bo", "al bo ", 1), ("Al-Bo", "Al-Bo", 1), ("B", "B", 1),
        ("al bo ", "al bo ", 2), ("b", "B", 1)]


def test_streams_over_a_feed_without_the_topic_give_empty_tables(spark, scratch):
    others = feed(spark, ("commentary", 0, {"text": "rain"}))
    parquet.write_table(others.toArrow(), f"{scratch}/feed_messages.parquet")
    for job in (streams.sink_stream_append, streams.configured_batting_stream,
                streams.stream_batting_windows, streams.stream_bowling_windows,
                streams.current_match_state, streams.sink_stream_overwrite):
        assert job(spark, scratch).count() == 0


def test_live_scorecard_counts_copies_once_across_batches_and_restarts(spark, scratch):
    batches = [feed(spark, bat(0, "A", 4), bat(0, "A", 4), bat(1, "A", -1, balls=0), bowl(0, "A", 1)),
               feed(spark, bat(0, "A", 4), bat(2, "A", 1, balls=2), bat(3, None, 6), bat(4, "B", 1, match=None)),
               feed(spark, bowl(0, "A", 1), bowl(1, "C", None), bat(5, "D", None))]
    expected = [("m1", "A", 5, 4, Decimal("125.00"), 1, 2, 1), ("m1", "C", 0, 0, None, 0, 2, 1)]
    for messages in batches:
        messages.write.mode("append").parquet(f"{scratch}/feed")
        source = spark.readStream.schema(FEED).parquet(f"{scratch}/feed")
        jobs.run(jobs.live_scorecard(source, f"{scratch}/table", f"{scratch}/checkpoint"))
    whole = season.live_scorecard(spark.read.schema(FEED).parquet(f"{scratch}/feed"))
    assert rows(whole, "player_name") == expected
    assert rows(read_current(spark, f"{scratch}/table", jobs.SCORECARD_KEY, whole.schema),
                "player_name") == expected


INNINGS = "match_ref string, innings_no int, batting_position int, name string, team string, season int, runs int"


def test_forecast_knows_players_but_not_the_season_itself(spark):
    past = [("p", 1, 1, name, "T", 2020 + k % 2, runs + k % 5) for k in range(40)
            for name, runs in (("strong", 60), ("weak", 5))]
    now = [("n", 1, 1, "strong", "T", 2022, 0), ("n", 1, None, "new", None, 2022, 70),
           ("n", 2, 1, "weak", "T", 2022, 9), ("n", 2, 1, None, "T", 2022, 9), ("n", 1, 1, "weak", "T", None, 9),
           ("n", 1, 1, "weak", "T", 2022, None)]

    def forecasts(now):
        found = forecast.runs_forecast(spark.createDataFrame(past + now, INNINGS)).collect()
        assert sorted(r.runs for r in found) == sorted(r[6] for r in now if r[5] and r[6] is not None)
        return {r.player_name: round(r.forecast_runs, 6) for r in found}

    first = forecasts(now)
    assert abs(first["strong"] - 62) < 1 and abs(first["weak"] - 7) < 1
    assert first["new"] == first[None] == 34.5
    assert forecasts([(*r[:6], r[6] and r[6] + 50) for r in now]) == first
    assert forecast.runs_forecast(spark.createDataFrame(now, INNINGS)).count() == 0


def test_forecast_beats_the_mean_of_earlier_seasons(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = batch.runs_forecast(spark, folder).toPandas()
    card = spark.read.parquet(f"{folder}/batting_card.parquet").where("runs IS NOT NULL").toPandas()
    mean = card.runs[card.season < card.season.max()].mean()
    assert len(found) == (card.season == card.season.max()).sum()
    assert ((found.runs - found.forecast_runs)**2).mean() < ((found.runs - mean)**2).mean()


@pytest.mark.parametrize("last, settings, closed", [
    (660, {}, [(0, "A", 5), (300, "A", 6), (300, "B", 2)]),  # the watermark reaches the end of the second window
    (659, {}, [(0, "A", 5)]),  # one second short of it
    (720, {"window": "10 minutes", "watermark": "2 minutes"}, [(0, "A", 11), (0, "B", 2)])])
def test_closed_windows_follow_the_settings(spark, scratch, last, settings, closed):
    balls = [("A", 4, 30), ("A", 1, 299), ("A", 6, 300), ("B", 2, 420), ("C", 3, last)]
    feed(spark, *(("batting-balls", i, {"player_name": name, "runs": runs, "balls": 1, "timestamp": T0 + at})
                  for i, (name, runs, at) in enumerate(balls))).write.parquet(f"{scratch}/feed_messages.parquet")
    found = streams.configured_batting_stream(spark, scratch, **settings).selectExpr(
        f"unix_timestamp(window_start) - {T0}", "player_name", "total_runs").collect()
    assert sorted(map(tuple, found)) == closed
