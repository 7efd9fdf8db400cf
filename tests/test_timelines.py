"""Jobs that follow from the order of events in time, team ratings and
scorecard summaries, on messages and rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest

from crease.operators import innings, ratings, timelines
from crease.operators.decode import decode_batting, decode_bowling
from crease.operators.validate import validated_batting
from crease.schemas import FEED
from crease.streaming import jobs
from crease.streaming.writers import read_archive

START = dt.datetime(2026, 5, 1)


def at(seconds: int) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def message(number: int, topic: str, seconds: int, **fields) -> tuple:
    stamp = int((at(seconds) - dt.datetime(1970, 1, 1)).total_seconds())
    return topic, 0, number, START, json.dumps({"match_id": "m", "timestamp": stamp, **fields})


def ball(number: int, seconds: int, runs: int = 1, name: str = "Ann", match: str = "m") -> tuple:
    return message(number, "batting-balls", seconds, player_name=name, runs=runs, balls=1, match_id=match)


def bowled(number: int, seconds: int, wickets: int = 0, name: str = "Bob", match: str = "m") -> tuple:
    return message(number, "bowling-balls", seconds, bowler_name=name, wickets=wickets, runs_conceded=0,
                   match_id=match)


def score(number: int, seconds: int, total: int, overs: int | None) -> tuple:
    return message(number, "match-stats", seconds, total_score=total, overs_completed=overs)


@pytest.fixture()
def feed(spark):
    return lambda rows: spark.createDataFrame(rows, FEED)


def test_score_at_wicket_is_the_latest_before_it(feed):
    rows = [bowled(1, 5, 1), score(1, 10, 7, 1), score(2, 10, 9, None), bowled(2, 10, 1), bowled(2, 10, 1),
            score(3, 4000, 50, 8), bowled(3, 3999, 1), bowled(4, 99_000, 2), bowled(5, 99_001, 0),
            bowled(6, 50, 1, match="other")]
    found = {r.msg_offset: (r.score_as_of, r.total_score, r.overs_completed)
             for r in timelines.score_at_wicket(feed(rows)).collect()}
    assert found == {1: (None, None, None), 2: (at(10), 7, 1), 3: (at(10), 7, 1), 4: (at(4000), 50, 8),
                     6: (None, None, None)}


def test_spells_part_after_more_than_ten_minutes(feed):
    rows = [ball(1, 59, 4), ball(2, 0, 2, match="other"), ball(3, 659, 6), ball(4, 1260, 1), ball(4, 1260, 1)]
    found = timelines.batting_spells(validated_batting(decode_batting(feed(rows)))).collect()
    assert sorted((r.spell_start, r.last_ball, r.total_runs, r.balls_faced, float(r.strike_rate)) for r in found) == [
        (at(0), at(659), 12, 3, 400.0), (at(1260), at(1260), 2, 2, 100.0)]


def test_wicket_runs_cross_cells_of_time_and_skip_other_bowlers(feed):
    rows = [bowled(1, 10, 0), bowled(2, 500, 1), bowled(3, 700, 1), bowled(4, 701, 0, "Cid"), bowled(5, 1900, 1),
            bowled(5, 1900, 0), bowled(6, 1901, 0), bowled(7, 2000, 1), bowled(8, 3, 1, match="a"), bowled(9, 4, 0, match="a")]
    found = {r.bowler_name: tuple(r)[1:] for r in timelines.wicket_runs(decode_bowling(feed(rows))).collect()}
    assert found == {"Bob": (3, "m", at(500)), "Cid": (0, None, None)}


def test_silences_end_with_the_next_message_or_last(feed):
    rows = [ball(1, 0), score(1, 900, 1, 1), bowled(1, 1801), ball(2, 1810), ball(3, 1900, match="b"), ball(4, 2711, match="c")]
    found = timelines.silences(timelines.match_activity(feed(rows))).collect()
    assert sorted(map(tuple, found)) == [("m", at(900), at(1801)), ("m", at(1810), None)]


def test_milestones_count_late_and_repeated_messages_once(feed):
    rows = [ball(1, 0, 49), ball(1, 0, 49), ball(3, 9000, 60), ball(2, 5, 1), ball(4, 9001, 1), ball(5, 7, 49, "Eve")]
    found = timelines.milestones(timelines.player_seconds(feed(rows), bowling=False)).collect()
    assert sorted((r.milestone, r.reached_at, r.runs, r.balls_faced) for r in found) == [
        (50, at(5), 50, 2), (100, at(9000), 110, 3)]


def test_duels_go_to_the_nearest_bowler(feed):
    rows = [bowled(1, 100, name="Bob"), bowled(2, 110, name="Cid"), bowled(3, 110, name="Abe"),
            ball(1, 105, 4), ball(2, 106, 6), ball(2, 106, 6), ball(3, 90, 1), ball(4, 89, 2), ball(5, 121, 3)]
    found = timelines.duels(timelines.player_seconds(feed(rows))).collect()
    assert sorted(map(tuple, found)) == [("Ann", "Abe", 6, 1), ("Ann", "Bob", 5, 2)]


def most_rows(plan) -> int:
    """Rows that the largest step of a plan gave when it ran."""
    name, metrics, children = plan.nodeName(), plan.metrics(), plan.children()
    if name == "AdaptiveSparkPlan":
        return most_rows(plan.executedPlan())
    if name.endswith("QueryStage"):
        return most_rows(plan.plan())
    own = metrics.apply("numOutputRows").value() if metrics.contains("numOutputRows") else 0
    return max([own, *(most_rows(children.apply(i)) for i in range(children.size()))])


def test_duels_do_not_multiply_bowled_balls(feed):
    rows = [f(i, 50 * i) for i in range(200) for f in (bowled, ball)]
    duels = timelines.duels(timelines.player_seconds(feed(rows)))
    assert [r.balls_faced for r in duels.collect()] == [200]
    assert 200 < most_rows(duels._jdf.queryExecution().executedPlan()) <= 2 * len(rows)


def test_archive_holds_each_message_once(spark, scratch, feed):
    first, again = [ball(1, 0), ball(1, 0), score(1, 0, 1, 1)], [ball(1, 0), ball(2, 0)]
    for number, rows in enumerate((first, again)):
        feed(rows).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        source = spark.readStream.schema(FEED).parquet(f"{scratch}/feed")
        for checkpoint in ("kept", f"new{number}"):
            jobs.run(jobs.feed_archive(source, f"{scratch}/archive", f"{scratch}/{checkpoint}"))
    found = read_archive(spark, f"{scratch}/archive").collect()
    assert sorted((r.topic, r.msg_offset, r.archive_date) for r in found) == [
        ("batting-balls", 1, START.date()), ("batting-balls", 2, START.date()), ("match-stats", 1, START.date())]


def summaries(results: list[tuple]) -> list[tuple]:
    return [("match-summaries", 0, i, START, json.dumps({
        "match_id": f"m{i}", "date": date, "team1": a, "team2": b, "match_winner": winner, "result_type": kind}))
        for i, (date, a, b, winner, kind) in enumerate(results)]


def test_ratings_solve_all_equations_at_once(feed):
    draw = np.random.default_rng(1)
    results = []
    for _ in range(150):
        a, b = draw.choice(7, 2, replace=False)
        results.append(("2026-05-01", f"t{a}", f"t{b}", f"t{min(a, b) if draw.random() < 0.8 else max(a, b)}",
                        draw.choice(["normal", "tie", "no result"], p=[0.8, 0.1, 0.1])))
    results.append(("2026-05-01", "alone", "apart", "alone", "normal"))
    found = {r.team: r for r in ratings.team_ratings(feed(summaries(results))).collect()}
    assert abs(np.mean([r.rating for r in found.values()]) - 0.5) < 1e-6
    for team, row in found.items():
        met = [b if a == team else a for _, a, b, _, kind in results if team in (a, b) and kind != "no result"]
        assert row.played == len(met) == row.won + row.lost + row.tied
        right = (1 + (row.won - row.lost) / 2 + sum(found[o].rating for o in met)) / (2 + row.played)
        assert abs(row.rating - right) < 1e-6
    assert ratings.team_ratings(feed([ball(1, 0)])).count() == 0


def test_forecast_learns_from_earlier_months_only(feed):
    draw = np.random.default_rng(2)
    past = [("2026-0%d-03" % (3 + k % 3), *(("good", f"t{k % 5}") if k % 2 else (f"t{k % 5}", "good")), "good", "normal")
            for k in range(20)]
    past += [("2026-04-09", f"t{k % 5}", "bad", f"t{k % 5}", "normal") for k in range(20)]
    for _ in range(200):
        a, b = draw.choice(5, 2, replace=False)
        past.append(("2026-05-01", f"t{a}", f"t{b}", f"t{draw.choice([a, b])}", "normal"))
    pairs = [("good", "bad"), ("bad", "good"), ("t1", "t2"), ("new", "t1")]

    def chances(side: int) -> dict:
        now = [("2026-06-02", *pair, pair[side], "normal") for pair in pairs]
        found = ratings.result_forecast(feed(summaries(past + now))).collect()
        assert {r.team1_won for r in found} == {side == 0}
        return {(r.team1, r.team2): round(r.team1_chance, 9) for r in found}

    found = chances(0)
    assert found == chances(1) and list(sorted(found)) == sorted(pairs)
    assert found["good", "bad"] > 0.7 and found["bad", "good"] < 0.3 and abs(found["t1", "t2"] - 0.5) < 0.2
    assert ratings.result_forecast(feed(summaries(past[-1:]))).count() == 0


def test_innings_quantiles_come_from_summaries(spark):
    draw = np.random.default_rng(3)
    rows = [(int(s), t, int(r)) for s, t, r in zip(draw.integers(2020, 2023, 6000), draw.choice(["a", "b"], 6000),
                                                 draw.geometric(0.03, 6000))]
    rows += [(None, "a", 5), (2020, None, 7), (2020, "a", None)]
    card = spark.createDataFrame(rows, "season int, team string, runs int")
    halves = [innings.innings_summaries(card.where(f"runs % 2 = {k}")) for k in (0, 1)]
    found = innings.innings_quantiles(halves[0].unionByName(halves[1])).collect()
    assert len(found) == 8 + 4 + 3 + 1
    for row in found:
        own = np.array([r for s, t, r in rows if r is not None
                        and ("season" not in row.level or s == row.season)
                        and ("team" not in row.level or t == row.team)])
        assert row.innings == len(own)
        for share, value in ((0.5, row.median_runs), (0.9, row.p90_runs)):
            assert (own < value).mean() <= share + 0.01 and (own <= value).mean() >= share - 0.01


def test_fielders_are_read_from_dismissals(spark):
    texts = ["c Ann b Bob", "c A b B b Bob", "st Ann b Bob", "run out (Ann)", "run out (A) (sub)", "C Ann b Bob", "c  b Bob",
             "not out", None, "b Bob", "run out ()"]
    found = innings.fielding_records(spark.createDataFrame([(t,) for t in texts], "dismissal string")).collect()
    assert sorted(map(tuple, found)) == [("A b B", 1, 0, 0, 1), ("A) (sub", 0, 0, 1, 1), ("Ann", 1, 1, 1, 3)]
