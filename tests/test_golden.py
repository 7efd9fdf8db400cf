"""Hand-worked cases on small rows built by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions.columns import rate_hundredths
from crease.functions.ordering import number_rows
from crease.operators import careers, catalogue, reports, trends, windows
from crease.operators.decode import decode_batting, decode_bowling, decode_match_stats, split_ball_messages
from crease.operators.matches import current_match_state, match_result_lines
from crease.operators.decode import decode_match_summaries
from crease.operators.validate import validated_batting
from crease.schemas import FEED
from crease.sinks.upsert import DuplicateKeyError, upsert

T0 = 1704067200  # 2024-01-01 00:00:00 UTC
UTC0 = dt.datetime(2024, 1, 1)


def feed_rows(spark, topic, values, hour=0):
    """Feed messages of one topic with offsets 0.. and a fixed arrival hour."""
    rows = [(topic, 0, i, UTC0 + dt.timedelta(hours=hour, seconds=i), v)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED)


# Payloads made up for the test, including deliberately broken ones.
DECODE_CASES = [
    '{"player_name":"A","runs":4,"balls":1,"timestamp":%d}' % T0,
    '{"player_name":"A","runs":2,"balls_faced":1,"timestamp":%d}' % T0,
    '{"player_name":"A","runs":-3,"balls":0,"timestamp":%d}' % T0,
    '{"player_name":"A","runs":"4","balls":1,"timestamp":%d}' % T0,
    '{"runs":6,"balls":1,"timestamp":%d}' % T0,
    '{"player_name":"A","runs":1,"balls":1}',
    'junk',
]


def test_decode_and_validate_cases(spark):
    events = decode_batting(feed_rows(spark, "batting-balls", DECODE_CASES))
    got = [(r.player_name, r.runs, r.balls) for r in events.orderBy("msg_offset").collect()]
    assert got == [("A", 4, 1), ("A", 2, 1), ("A", -3, 0), ("A", None, 1), (None, 6, 1),
                   ("A", 1, 1), (None, None, None)]
    kept = validated_batting(events).orderBy("msg_offset").collect()
    assert [(r.player_name, r.runs, r.balls) for r in kept] == [
        ("A", 4, 1), ("A", 2, 1), ("A", 0, 1), ("A", 1, 1)]
    assert kept[-1].event_time is None


# Values made up for the test that are not exactly one JSON object.
NOT_OBJECTS = ['{"match_id":"m"} and more', '{"match_id":"m"}{"match_id":"n"}',
               '{"match_id":"m"},{"match_id":"n"}', "{'match_id':'m'}", '{"match_id":"m"}]',
               '[{"match_id":"m"}]', '{"match_id":"m"', '"m"', '7', 'null', '', '  ', None]


@pytest.mark.parametrize("topic, decode, name", [
    ("batting-balls", decode_batting, "player_name"),
    ("bowling-balls", decode_bowling, "bowler_name"),
    ("match-stats", decode_match_stats, "match_id"),
    ("match-summaries", decode_match_summaries, "venue")])
def test_only_single_objects_and_text_names_are_decoded(spark, topic, decode, name):
    names = ['"7"', '7', '{"a":1}', '["x"]', 'true', 'null', r'"\u00c9 \"x\""', '""']
    values = [f' {{"{name}":{v},"extra":[1]}}\n' for v in names] + NOT_OBJECTS
    rows = decode(feed_rows(spark, topic, values)).orderBy("msg_offset").collect()
    assert [r[name] for r in rows[:8]] == ["7", None, None, None, None, None, '\u00c9 "x"', ""]
    position = ("topic", "partition_no", "msg_offset", "received_at")
    assert len(rows) == len(values)
    assert all(v is None for r in rows[8:] for c, v in r.asDict().items() if c not in position)


def test_numbers_and_lists_must_have_their_json_type(spark):
    rates = ['7', '7.25', '"7.25"', '"NaN"', 'NaN', '"Infinity"', 'null', '1e999']
    rows = decode_match_stats(feed_rows(spark, "match-stats", [
        f'{{"match_id":"m","run_rate":{v}}}' for v in rates])).orderBy("msg_offset").collect()
    assert [r.run_rate for r in rows] == [7.0, 7.25] + [None] * 6
    lists = ['["A","B"]', '[]', '"A"', 'null', '["A",null]']
    rows = decode_match_summaries(feed_rows(spark, "match-summaries", [
        f'{{"match_id":"m","umpires":{v}}}' for v in lists])).orderBy("msg_offset").collect()
    assert [r.umpires for r in rows] == [["A", "B"], [], None, None, ["A", None]]


def test_messages_that_are_not_objects_are_quarantined_as_such(spark):
    _, bad = split_ball_messages(feed_rows(spark, "batting-balls", NOT_OBJECTS))
    assert [r.reason for r in bad.collect()] == ["not_object"] * len(NOT_OBJECTS)


def test_validated_and_raw_windows(spark):
    events = decode_batting(feed_rows(spark, "batting-balls", DECODE_CASES))
    a2 = windows.batting_windows_validated(validated_batting(events)).collect()
    assert [(r.window_start, r.window_end, r.player_name, r.total_runs, r.balls_faced,
             r.strike_rate) for r in a2] == [
        (UTC0, UTC0 + dt.timedelta(minutes=15), "A", 6, 3, Decimal("200.00"))]
    a1 = {r.player_name: (r.total_runs, r.balls_faced, r.strike_rate)
          for r in windows.batting_windows(events).collect()}
    assert a1 == {"A": (3, 3, 100.0), None: (6, 1, 600.0)}


def test_out_of_range_timestamp_is_null_not_an_error(spark):
    events = decode_batting(feed_rows(spark, "batting-balls", [
        '{"player_name":"A","runs":1,"balls":1,"timestamp":99999999999999}',
        '{"player_name":"A","runs":1,"balls":1,"timestamp":1.7e9}']))
    assert [r.event_time for r in events.collect()] == [None, None]


@pytest.mark.parametrize("runs,balls,expected", [
    (201, 20000, Decimal("1.01")),     # exact quotient 1.005 rounds up
    (1, 3, Decimal("33.33")),
    (2, 3, Decimal("66.67")),
    (-201, 20000, Decimal("-1.01")),   # half away from zero
    (5, 0, None),
    (None, 3, None),
])
def test_rate_rounds_half_up_from_exact_quotient(spark, runs, balls, expected):
    df = spark.createDataFrame([(runs, balls)], "r long, b long")
    assert df.select(rate_hundredths("r", "b").alias("x")).first().x == expected


def test_zero_balls_gives_null_rate_without_error(spark):
    stats = spark.createDataFrame([("A", 4, 0, UTC0)], "player_name string, runs int, balls int, event_time timestamp")
    row = windows.batting_windows(stats).first()
    assert row.strike_rate is None and row.total_runs == 4


def test_economy_constant_divisor_and_by_balls(spark):
    rows = [("B", 0, r, UTC0 + dt.timedelta(seconds=i)) for i, r in enumerate([2, 2, 2, 2, 1, 1])]
    ev = spark.createDataFrame(rows, "bowler_name string, wickets int, runs_conceded int, event_time timestamp")
    assert windows.bowling_windows(ev).first().economy_rate == 4.0
    assert windows.bowling_windows_by_balls(ev).first().economy_rate == 10.0
    rounded = windows.bowling_totals(ev, rounded=True).first().economy_rate
    assert rounded == Decimal("4.00")


def test_mean_of_ratios_against_ratio_of_sums(spark):
    stats = spark.createDataFrame(
        [(UTC0, "A", 6, 1, Decimal("600.00")), (UTC0, "A", 3, 3, Decimal("100.00"))],
        "window_start timestamp, player_name string, total_runs long, balls_faced long, strike_rate decimal(10,2)")
    c = careers.career_batting(stats).first()
    assert (c.career_runs, c.avg_strike_rate, c.highest_score, c.lowest_strike_rate,
            c.innings_count) == (9, 350.0, 6, 100.0, 2)
    card = spark.createDataFrame([("A", 6, 1), ("A", 3, 3)], "name string, runs int, ballsFaced int")
    assert careers.career_batting_from_cards(card).first().avg_strike_rate == 225.0


def test_blank_card_rows(spark):
    card = spark.createDataFrame([("A", None, None), ("", 5, 5), (None, 5, 5)],
                                 "name string, runs int, ballsFaced int")
    rows = careers.career_batting_from_cards(card).collect()
    assert [(r.player_name, r.career_runs, r.avg_strike_rate, r.highest_score, r.innings_count)
            for r in rows] == [("A", 0, 0.0, None, 1)]


def test_overs_plain_and_in_balls(spark):
    card = spark.createDataFrame([("B", 1, 30, Decimal("3.4")), ("B", 0, 20, Decimal("2.4"))],
                                 "name string, wickets int, conceded int, overs decimal(4,1)")
    plain = careers.career_bowling_from_cards(card).first()
    assert plain.total_overs == Decimal("5.8")
    assert plain.avg_economy == pytest.approx(50 / 5.8)
    balls = careers.career_bowling_from_cards_balls(card).first()
    assert balls.total_balls == 38 and balls.avg_economy == pytest.approx(50 * 6 / 38)
    eff = trends.bowling_effectiveness(card).first()
    assert (eff.wickets, eff.balls, eff.runs_per_wicket, eff.balls_per_wicket) == (1, 38, 50.0, 38.0)


def test_upsert_keeps_unsupplied_columns_and_is_idempotent(spark):
    target = spark.createDataFrame([("A", 10, 50.0), ("B", 5, 20.0)],
                                   "name string, runs long, lowest double")
    updates = spark.createDataFrame([("A", 7), ("C", 1)], "name string, runs long")
    once = upsert(target, updates, ["name"])
    twice = upsert(once, updates, ["name"])
    expected = [("A", 7, 50.0), ("B", 5, 20.0), ("C", 1, None)]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_upsert_sets_null_and_matches_null_keys(spark):
    target = spark.createDataFrame([(None, 10, 1.0), ("B", 5, 2.0)], "name string, runs long, x double")
    updates = spark.createDataFrame([(None, None), ("B", 6)], "name string, runs long")
    got = sorted((tuple(r) for r in upsert(target, updates, ["name"]).collect()), key=str)
    assert got == sorted([(None, None, 1.0), ("B", 6, 2.0)], key=str)


def test_upsert_replaces_every_repeated_stored_row_by_one(spark):
    target = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3)], "name string, runs long")
    updates = spark.createDataFrame([("A", 9)], "name string, runs long")
    assert sorted(tuple(r) for r in upsert(target, updates, ["name"]).collect()) == [("A", 9), ("B", 3)]


def test_upsert_rejects_repeated_update_keys(spark):
    target = spark.createDataFrame([("A", 1)], "name string, runs long")
    updates = spark.createDataFrame([("A", 2), ("A", 3)], "name string, runs long")
    with pytest.raises(DuplicateKeyError):
        upsert(target, updates, ["name"])


def _careers(spark, bat, bowl):
    b = spark.createDataFrame([(n, 10) for n in bat], "player_name string, career_runs long")
    w = spark.createDataFrame([(n, 1) for n in bowl], "bowler_name string, career_wickets long")
    return b, w


def test_roles_catalogue_and_selection(spark):
    bat, bowl = _careers(spark, ["A", "B", "a", None], ["B", "C"])
    roles = catalogue.player_roles(bat, bowl)
    assert sorted(tuple(r) for r in roles.collect()) == [
        ("A", "batsman"), ("B", "all-rounder"), ("C", "bowler"), ("a", "batsman")]
    cat = catalogue.numbered_catalogue(roles)
    assert sorted(tuple(r) for r in cat.collect()) == [
        (1, "A", "batsman"), (2, "a", "batsman"), (3, "C", "bowler"), (4, "B", "all-rounder")]
    counts = {r.role: r.players for r in catalogue.role_counts(roles).collect()}
    assert counts == {"batsman": 2, "bowler": 1, "all-rounder": 1, "total": 4}
    # Analyst input made up for the test: spaces, junk, repeats, zero, out of range.
    picks = spark.createDataFrame([(1, "bowling", " 3, x,3,0,-2, 99 "), (2, "batting", "")],
                                  "selection_id long, discipline string, picks string")
    sel = sorted(tuple(r) for r in catalogue.select_players(picks, cat).collect())
    assert sel == [(1, 0, False, None, None), (1, 3, True, "C", "bowler"),
                   (1, 99, False, None, None)]


def test_role_counts_show_zero_for_missing_role(spark):
    bat, bowl = _careers(spark, ["A"], [])
    counts = {r.role: r.players for r in catalogue.role_counts(catalogue.player_roles(bat, bowl)).collect()}
    assert counts == {"batsman": 1, "bowler": 0, "all-rounder": 0, "total": 1}


def test_scout_report_defaults_and_empty_selections(spark):
    bat = spark.createDataFrame(
        [("A", 10, 50.0, 5, 2), ("B", 30, 60.0, 9, 3)],
        "player_name string, career_runs long, avg_strike_rate double, highest_score long, innings_count long")
    bowl = spark.createDataFrame(
        [("B", 4, 5.0, 20, 2, 4.0, 2), ("C", 6, 6.0, 30, 3, 5.0, 0)],
        "bowler_name string, career_wickets long, avg_economy double, total_runs_conceded long, "
        "best_bowling_figures long, best_economy double, spells_bowled long")
    cat = catalogue.numbered_catalogue(catalogue.player_roles(bat, bowl))
    # catalogue: 1 A batsman, 2 C bowler, 3 B all-rounder
    picks = spark.createDataFrame(
        [(1, "batting", "2"), (2, "batting", "77,99999999999999999999"), (3, "bowling", "3,2"), (4, "batting", "3,1")],
        "selection_id long, discipline string, picks string")
    rows, unknown = reports.scout_batting_report(picks, cat, bat)
    got = sorted((r.selection_id, r.position, r.player) for r in rows.collect())
    # 1: a bowler only -> no rows; 2: unknown only -> leaders; 4: B then A
    assert got == [(2, 1, "B"), (2, 2, "A"), (4, 1, "B"), (4, 2, "A")]
    assert sorted(tuple(r) for r in unknown.collect()) == [(2, "77"), (2, "99999999999999999999")]
    brows, _ = reports.scout_bowling_report(picks, cat, bowl)
    got = sorted((r.selection_id, r.position, r.bowler, r.wicket_efficiency) for r in brows.collect())
    assert got == [(3, 1, "C", None), (3, 2, "B", 2.0)]


def test_top_k_ties_break_by_name_with_nulls_last(spark):
    bat = spark.createDataFrame([("b", 5), ("a", 5), ("c", None), ("d", 7)],
                                "player_name string, career_runs long").withColumns(
        {"avg_strike_rate": F.lit(1.0), "highest_score": F.lit(1).cast("long"),
         "innings_count": F.lit(1).cast("long")})
    top = reports.top_batters(bat, k=3).orderBy("position").collect()
    assert [(r.position, r.player) for r in top] == [(1, "d"), (2, "a"), (3, "b")]


def test_quarantine_reasons_in_order(spark):
    # Broken payloads made up for the test.
    values = ['null', '{"player_name":"A","runs":1,"balls":1}', '{"runs":1,"timestamp":5}',
              '{"player_name":"A","timestamp":5,"balls":1}', '{"player_name":"A","runs":1,"timestamp":5}',
              '{"player_name":"A","runs":1,"balls":1,"timestamp":5}', None, '{"player_name":"A","runs":1']
    usable, quarantine = split_ball_messages(feed_rows(spark, "batting-balls", values))
    reasons = [r.reason for r in quarantine.orderBy("msg_offset").collect()]
    assert reasons == ["not_object", "no_time", "no_name", "no_runs", "no_balls", "not_object",
                       "not_object"]
    assert usable.count() == 1


def test_result_line_and_null_field(spark):
    values = ['{"match_id":"m1","venue":"V","team1":"X","team2":"Y","match_winner":"X",'
              '"result_type":"tie","date":"2026-03-01","umpires":["U1","U2","U3"]}',
              '{"match_id":"m2","team1":"X","team2":"Y","match_winner":"X","result_type":"normal",'
              '"date":"01/03/2026"}']
    summaries = decode_match_summaries(feed_rows(spark, "match-summaries", values))
    dates = [r.date for r in summaries.orderBy("msg_offset").collect()]
    assert dates == [dt.date(2026, 3, 1), None]
    assert summaries.orderBy("msg_offset").first().umpires == ["U1", "U2", "U3"]
    lines = [r.line for r in match_result_lines(summaries).orderBy("match_id").collect()]
    assert lines == ["Match ID: m1 | X vs Y at V | Winner: X (tie)", None]


def test_current_match_state_tie_breaks(spark):
    values = ['{"match_id":"m","total_score":10,"run_rate":5.0,"overs_completed":2,"timestamp":100}',
              '{"match_id":"m","total_score":12,"run_rate":4.0,"overs_completed":3,"timestamp":100}',
              '{"match_id":"m","total_score":99,"run_rate":9.0,"overs_completed":9,"timestamp":50}',
              '{"match_id":"m","total_score":13,"overs_completed":3,"timestamp":100}']
    state = current_match_state(decode_match_stats(feed_rows(spark, "match-stats", values))).first()
    assert (state.total_score, state.overs_completed, state.run_rate) == (13, 3, None)


def test_number_rows_matches_a_global_row_number(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k"),
                                     F.col("id").cast("string").alias("s"))
    numbered = number_rows(df, [F.col("k"), F.col("s")], num_partitions=7)
    brute = df.withColumn("idx", F.row_number().over(Window.orderBy("k", "s")))
    assert sorted(tuple(r) for r in numbered.select("k", "s", "idx").collect()) == \
        sorted(tuple(r) for r in brute.select("k", "s", "idx").collect())


def test_running_strike_rate_matches_a_single_window(spark):
    rows = []
    for day in range(3):
        for q in range(4):
            ts = UTC0 + dt.timedelta(days=day, minutes=15 * q)
            rows.append(("A", ts, q + day, 2))
            rows.append(("A", ts, None, 1))
            rows.append((None, ts, 1, None))
    schema = "player_name string, window_start timestamp, total_runs long, balls_faced long"
    stats = spark.createDataFrame(rows, schema)
    got = trends.running_strike_rate(stats)
    w = Window.partitionBy("player_name").orderBy("window_start").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    brute = stats.select("player_name", "window_start", "total_runs", "balls_faced",
                         F.sum("total_runs").over(w).alias("cum_runs"),
                         F.sum("balls_faced").over(w).alias("cum_balls"))
    key = lambda r: tuple(str(x) for x in r)
    assert sorted((tuple(r)[:6] for r in got.collect()), key=key) == \
        sorted((tuple(r) for r in brute.collect()), key=key)
    assert T.LongType() == got.schema["cum_runs"].dataType


@pytest.mark.parametrize("parts", [1, 2, 3, 7])
def test_range_reads_return_every_row_once(spark, scratch, parts):
    from crease.sources.stored import read_stored_table
    rows = [(UTC0 + dt.timedelta(minutes=15 * i), None if i % 5 == 0 else f"P{i % 3}", i)
            for i in range(40)] + [(None, "late", 1), (UTC0 + dt.timedelta(days=9), "far", 2)]
    spark.createDataFrame(rows * 2, "window_start timestamp, player_name string, total_runs long") \
        .write.parquet(f"{scratch}/store")
    got = read_stored_table(spark, f"{scratch}/store", "window_start", parts,
                            UTC0, UTC0 + dt.timedelta(hours=10))
    assert sorted(map(str, got.collect())) == sorted(
        map(str, spark.read.parquet(f"{scratch}/store").collect()))


def test_report_csv_quotes_and_blank_cells(spark, scratch):
    from crease.sinks.reports import read_text_lines, with_headers, write_report_csv
    # Player names made up for the test, with a comma and a quote.
    report = spark.createDataFrame(
        [(1, 'Smith, J', 30, None), (2, 'O"Neil', 20, 1.5), (3, " Lee ", 10, 120.0)],
        "position int, player string, career_runs long, avg_strike_rate double")
    shown = with_headers(report, ["position", "player", "career_runs", "avg_strike_rate"],
                         ["position", "Player", "Career Runs", "Avg Strike Rate"])
    write_report_csv(shown, f"{scratch}/r", ["position"])
    lines = [r.line for r in read_text_lines(spark, f"{scratch}/r").orderBy("line_no").collect()]
    assert lines == ["Player,Career Runs,Avg Strike Rate", '"Smith, J",30,', '"O""Neil",20,1.5',
                     " Lee ,10,120.0"]


def test_merge_statements_for_a_database_table():
    from crease.sinks.jdbc import merge_statement
    std = merge_statement("career_batting", "stage", ["player_name"],
                          ["player_name", "career_runs", "innings_count"])
    assert std == (
        "MERGE INTO career_batting t USING stage s ON ((t.player_name = s.player_name OR "
        "(t.player_name IS NULL AND s.player_name IS NULL))) WHEN MATCHED THEN UPDATE SET "
        "career_runs = s.career_runs, innings_count = s.innings_count WHEN NOT MATCHED THEN "
        "INSERT (player_name, career_runs, innings_count) VALUES (s.player_name, s.career_runs, "
        "s.innings_count)")
    pg = merge_statement("career_batting", "stage", ["player_name"],
                         ["player_name", "career_runs"], dialect="postgresql")
    assert pg == ("INSERT INTO career_batting (player_name, career_runs) SELECT player_name, "
                  "career_runs FROM stage ON CONFLICT (player_name) DO UPDATE SET "
                  "career_runs = EXCLUDED.career_runs")


def test_a_large_scorecard_file_is_read_by_many_tasks(spark, scratch):
    from crease.sources.cards import read_batting_card
    with open(f"{scratch}/card.csv", "w", encoding="utf-8") as out:
        out.write("runs,name,ballsFaced\n" + '4,"Bo, ""Al""",3\n' * 50_000 + ",,\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        card = read_batting_card(spark, f"{scratch}/card.csv")
        assert card.rdd.getNumPartitions() > 4
        assert sorted(map(tuple, card.groupBy(card.columns).count().collect()), key=str) == [
            ('Bo, "Al"', 4, 3, 50_000), (None, None, None, 1)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
