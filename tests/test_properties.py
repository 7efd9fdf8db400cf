"""Laws that hold for any input, checked on generated feeds."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crease.operators import careers, catalogue, windows
from crease.operators.decode import decode_batting
from crease.operators.validate import validated_batting
from crease.schemas import BATTING_STATS_KEY, FEED
from crease.sinks.upsert import upsert

T0 = 1704067200

balls = st.lists(st.tuples(st.sampled_from(["A", "B", "c", "", None]),
                           st.one_of(st.none(), st.integers(-2, 7)),
                           st.one_of(st.none(), st.integers(-1, 2)),
                           st.integers(0, 4 * 3600)),
                 min_size=1, max_size=40)

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _feed(spark, rows):
    values = []
    for i, (name, runs, b, secs) in enumerate(rows):
        payload = {"runs": runs, "balls": b, "timestamp": T0 + secs}
        if name is not None:
            payload["player_name"] = name
        values.append(("batting-balls", 0, i, dt.datetime(2024, 1, 1), json.dumps(payload)))
    return decode_batting(spark.createDataFrame(values, FEED))


@SETTINGS
@given(rows=balls)
def test_runs_are_conserved_from_events_to_careers(spark, rows):
    v = validated_batting(_feed(spark, rows))
    total = v.agg(F.sum("runs")).first()[0]
    w = windows.batting_windows_validated(v)
    assert w.agg(F.sum("total_runs")).first()[0] == total
    assert careers.career_batting(w).agg(F.sum("career_runs")).first()[0] == total
    assert windows.batting_rollup(w).agg(F.sum("runs_in_window")).first()[0] == total


@SETTINGS
@given(rows=balls)
def test_sliding_windows_count_every_ball_three_times(spark, rows):
    ev = _feed(spark, rows)
    one = windows.batting_windows(ev).agg(F.sum("total_runs"), F.sum("balls_faced")).first()
    three = windows.batting_sliding_windows(ev).agg(F.sum("total_runs"), F.sum("balls_faced")).first()
    for a, b in zip(one, three):
        assert (a is None and b is None) or b == 3 * a


@SETTINGS
@given(rows=balls, stored=balls)
def test_window_upsert_is_idempotent(spark, rows, stored):
    target = windows.batting_windows_validated(validated_batting(_feed(spark, stored)))
    updates = windows.batting_windows_validated(validated_batting(_feed(spark, rows)))
    once = upsert(target, updates, BATTING_STATS_KEY)
    twice = upsert(once, updates, BATTING_STATS_KEY)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


names = st.sets(st.sampled_from(["A", "B", "C", "a", "A ", "Ø", "d-e"]), max_size=7)


@SETTINGS
@given(bat=names, bowl=names)
def test_roles_partition_the_names(spark, bat, bowl):
    b = spark.createDataFrame([(n,) for n in bat] or [("x",)], "player_name string")
    w = spark.createDataFrame([(n,) for n in bowl] or [("x",)], "bowler_name string")
    bat_set = set(bat) or {"x"}
    bowl_set = set(bowl) or {"x"}
    roles = {r.player_name: r.role for r in catalogue.player_roles(b, w).collect()}
    assert {n for n, r in roles.items() if r == "all-rounder"} == bat_set & bowl_set
    assert {n for n, r in roles.items() if r == "batsman"} == bat_set - bowl_set
    assert {n for n, r in roles.items() if r == "bowler"} == bowl_set - bat_set
