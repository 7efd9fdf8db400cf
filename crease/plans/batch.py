"""Batch jobs over a folder of tables.

Each function takes the session and the folder holding the tables
(``feed_messages``, ``batting_card``, ``bowling_card``,
``window_batting_store``, ``window_bowling_store``, ``career_batting_store``,
``career_bowling_store``, ``scout_picks``) and returns its result as a
DataFrame.  Jobs that publish tables write them under a fresh folder inside
the session's shared checkpoint folder and return what they published.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import careers as car
from crease.operators import catalogue as cat
from crease.operators import reports as rep
from crease.operators import forecast, innings, ratings, replay, season, timelines, trends
from crease.operators import windows as win
from crease.operators.decode import (
    decode_batting,
    decode_bowling,
    decode_match_stats,
    decode_match_summaries,
    QUARANTINE_COLUMNS,
    tag_ball_messages,
    USABLE_COLUMNS,
)
from crease.operators.careers import (
    _CAREER_BATTING_SELECT,
    CARD_CAREER_BATTING_CTE,
    CARD_CAREER_BOWLING_CTE,
    CAREER_BATTING_SQL,
)
from crease.operators.catalogue import PICKS_CTE, ROLES_CTE
from crease.operators.matches import current_match_state, match_result_lines, summary_quarantine
from crease.operators.windows import BATTING_WINDOWS_VALIDATED_SQL
from crease.operators.validate import (
    clamp_batting_values,
    drop_incomplete_batting,
    validated_batting,
)
from crease.plans.tables import feed, table, table_path
from crease.schemas import BATTING_REPORT_HEADERS, BATTING_STATS_KEY, BOWLING_REPORT_HEADERS
from crease.session import scratch_dir
from crease.sinks.reports import read_text_lines, with_headers, write_report_csv, \
    write_reports_per_key
from crease.sinks.tables import written
from crease.sinks.upsert import upsert
from crease.sources.stored import read_stored_table

log = logging.getLogger(__name__)

BATTING_EVENT_COLUMNS = ["partition_no", "msg_offset", "player_name", "runs", "balls",
                         "match_id", "event_time", "event_type"]
BOWLING_EVENT_COLUMNS = ["partition_no", "msg_offset", "bowler_name", "wickets",
                         "runs_conceded", "match_id", "event_time", "event_type"]
CHECKED_EVENT_COLUMNS = ["partition_no", "msg_offset", "player_name", "runs", "balls",
                         "event_time"]


def _batting(spark: SparkSession, folder: str) -> DataFrame:
    return decode_batting(feed(spark, folder))


def _validated(spark: SparkSession, folder: str) -> DataFrame:
    return validated_batting(_batting(spark, folder))


# --- The season as a whole ----------------------------------------------------

def combined_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the career table by scorecards and live feed taken together."""
    careers = season.combined_careers(table(spark, folder, "batting_card"),
                                      table(spark, folder, "bowling_card"), feed(spark, folder))
    return written(careers, f"{scratch_dir(spark, 'combined_careers')}/careers")


def season_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's scorecard figures per season and their change."""
    return season.season_trends(table(spark, folder, "batting_card"),
                                table(spark, folder, "bowling_card"))


def runs_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Runs to expect of every innings of the latest season on the scorecard."""
    return forecast.runs_forecast(table(spark, folder, "batting_card"))


def team_standings(spark: SparkSession, folder: str) -> DataFrame:
    """The season's table of teams from the match summaries."""
    return season.team_standings(feed(spark, folder))


def team_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Strength of the teams by their results and opponents."""
    return ratings.team_ratings(feed(spark, folder))


def result_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The first team's chance to win each match of the latest month."""
    return ratings.result_forecast(feed(spark, folder))


def innings_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of innings runs by season, team and overall,
    from stored summaries that later seasons can be added to."""
    summaries = innings.innings_summaries(table(spark, folder, "batting_card"))
    return innings.innings_quantiles(
        written(summaries, f"{scratch_dir(spark, 'innings_quantiles')}/summaries"))


def fielding_records(spark: SparkSession, folder: str) -> DataFrame:
    """Catches, stumpings and run-outs of every fielder on the scorecards."""
    return innings.fielding_records(table(spark, folder, "batting_card"))


def team_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's best eleven of the latest season on the scorecards."""
    return innings.team_selection(table(spark, folder, "batting_card"), table(spark, folder, "bowling_card"))


def match_report(spark: SparkSession, folder: str) -> DataFrame:
    """Result, last score and leading players of every summarised match."""
    return season.match_report(feed(spark, folder))


def player_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Which spellings in feed, scorecards and stored tables mean one player."""
    stored = {"batting_card": "name", "bowling_card": "name",
              "window_batting_store": "player_name", "window_bowling_store": "bowler_name",
              "career_batting_store": "player_name", "career_bowling_store": "bowler_name"}
    names = [table(spark, folder, t).select(F.col(c).alias("name")) for t, c in stored.items()]
    messages = feed(spark, folder)
    names += [events.dropDuplicates(season.MESSAGE).select(F.col(c).alias("name"))
              for events, c in ((decode_batting(messages), "player_name"),
                                (decode_bowling(messages), "bowler_name"))]
    return season.player_identities(reduce(DataFrame.unionByName, names))


# --- Decoding and validation -------------------------------------------------

def decode_batting_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every batting message as a typed event, either payload layout."""
    return _batting(spark, folder).select(*BATTING_EVENT_COLUMNS)


def decode_bowling_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every bowling message as a typed event."""
    return decode_bowling(feed(spark, folder)).select(*BOWLING_EVENT_COLUMNS)


def decode_match_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every match-state snapshot message as a typed row."""
    return decode_match_stats(feed(spark, folder)).select(
        "partition_no", "msg_offset", "match_id", "total_score", "run_rate",
        "overs_completed", "event_time")


def decode_match_summaries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every match-summary message as a typed row with date and umpires."""
    return decode_match_summaries(feed(spark, folder)).select(
        "partition_no", "msg_offset", "match_id", "date", "venue", "team1", "team2",
        "toss_winner", "match_winner", "result_type", "umpires")


def drop_incomplete_batting_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batting events that have a name, runs and balls."""
    return drop_incomplete_batting(_batting(spark, folder)).select(*CHECKED_EVENT_COLUMNS)


def clamp_batting_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Complete batting events with negative runs and non-positive balls raised."""
    return clamp_batting_values(drop_incomplete_batting(_batting(spark, folder))).select(
        *CHECKED_EVENT_COLUMNS)


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Split ball messages into usable events and a quarantine with reasons.

    One pass over the feed writes one table with a folder per outcome
    (``outcome=quarantine`` holds the raw messages and their reasons,
    ``outcome=usable`` the decoded events passed on); the quarantine is
    returned.
    """
    work = scratch_dir(spark, "quarantine_bad_messages")
    tagged = tag_ball_messages(feed(spark, folder))
    bad = F.col("reason").isNotNull()
    laid = (tagged.withColumn("outcome", F.when(bad, F.lit("quarantine")).otherwise(F.lit("usable")))
            .withColumn("value", F.when(bad, F.col("value"))))
    written(laid, f"{work}/ball_messages", ["outcome"])
    return ball_messages(spark, f"{work}/ball_messages", "quarantine")


def ball_messages(spark: SparkSession, table_dir: str, outcome: str) -> DataFrame:
    """One outcome of a quarantine run: ``quarantine`` (raw messages with
    their reason) or ``usable`` (the decoded events passed on)."""
    rows = spark.read.parquet(table_dir).where(F.col("outcome") == F.lit(outcome))
    return rows.select(*(QUARANTINE_COLUMNS if outcome == "quarantine" else USABLE_COLUMNS))


# --- Windows ----------------------------------------------------------------

def batting_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Unvalidated 15-minute batting windows with an unrounded strike rate."""
    return win.batting_windows(_batting(spark, folder))


def batting_windows_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Validated 15-minute batting windows, rate rounded to hundredths."""
    return win.batting_windows_validated(_validated(spark, folder))


def batting_windows_per_match(spark: SparkSession, folder: str) -> DataFrame:
    """Validated 15-minute batting windows per match and player."""
    return win.batting_windows_per_match(_validated(spark, folder))


def batting_sliding_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Batting totals over 15-minute windows sliding every 5 minutes."""
    return win.batting_sliding_windows(_batting(spark, folder))


def bowling_windows(spark: SparkSession, folder: str) -> DataFrame:
    """15-minute bowling windows, economy over a fixed 2.5 overs."""
    return win.bowling_windows(decode_bowling(feed(spark, folder)))


def bowling_windows_by_balls(spark: SparkSession, folder: str) -> DataFrame:
    """15-minute bowling windows, economy from the balls bowled."""
    return win.bowling_windows_by_balls(decode_bowling(feed(spark, folder)))


def top_run_scorers(spark: SparkSession, folder: str, k: int = rep.TOP_K) -> DataFrame:
    """Raw batting messages to the k leading run scorers: validate, total per
    window, roll up to careers, rank."""
    careers = car.career_batting(win.batting_windows_validated(_validated(spark, folder)))
    top = careers.orderBy(F.col("career_runs").desc_nulls_last(),
                          F.col("player_name").asc_nulls_last()).limit(k)
    return top.select("player_name", "career_runs", "avg_strike_rate", "innings_count")


# --- Stored statistics ------------------------------------------------------

def career_batting(spark: SparkSession, folder: str) -> DataFrame:
    """Batting careers from the stored 15-minute statistics."""
    return car.career_batting(table(spark, folder, "window_batting_store"))


def career_bowling(spark: SparkSession, folder: str) -> DataFrame:
    """Bowling careers from the stored 15-minute statistics."""
    return car.career_bowling(table(spark, folder, "window_bowling_store"))


def batting_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Stored batting statistics re-bucketed into 30-minute windows."""
    return win.batting_rollup(table(spark, folder, "window_batting_store"))


def running_strike_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative strike rate of each player across stored windows."""
    return trends.running_strike_rate(table(spark, folder, "window_batting_store"))


def read_stored_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored batting statistics read whole; Spark splits the files."""
    return read_stored_table(spark, table_path(folder, "window_batting_store"))


def career_batch_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Roll the stored statistics up into the 30-minute roll-up and both
    career tables, replacing all three; returns the batting careers."""
    work = scratch_dir(spark, "career_batch_refresh")
    bat = table(spark, folder, "window_batting_store")
    bowl = table(spark, folder, "window_bowling_store")
    written(win.batting_rollup(bat), f"{work}/windowed_batting_analysis")
    written(car.career_bowling(bowl), f"{work}/batch_bowling_analysis")
    return written(car.career_batting(bat), f"{work}/batch_batting_analysis")


def sink_table_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a copy of the batting career table with careers recomputed from
    the stored windows; none of the old rows remain."""
    target = f"{scratch_dir(spark, 'sink_table_overwrite')}/career_batting"
    written(table(spark, folder, "career_batting_store"), target)
    return written(car.career_batting(table(spark, folder, "window_batting_store")), target)


def window_store_replay_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert one micro-batch of validated feed windows into the stored
    statistics twice; the second application leaves the table unchanged.

    The micro-batch is written once as its own table, so both applications
    read the same rows and the feed is decoded only once.
    """
    work = scratch_dir(spark, "window_store_replay_upsert")
    stats = table(spark, folder, "window_batting_store")
    updates = written(win.batting_windows_validated(_validated(spark, folder)),
                      f"{work}/micro_batch")
    for time in ("once", "twice"):
        stats = written(upsert(stats, updates, BATTING_STATS_KEY), f"{work}/applied_{time}")
    return stats


def feed_to_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert validated feed windows into the stored statistics, then
    recompute batting careers from the merged table and publish both."""
    work = scratch_dir(spark, "feed_to_careers")
    # One row per (window, player) by construction of the aggregate, so the
    # updates need no separate uniqueness pass over the feed.
    updates = win.batting_windows_validated(_validated(spark, folder))
    merged = upsert(table(spark, folder, "window_batting_store"), updates, BATTING_STATS_KEY,
                    check_keys=False)
    stats = written(merged, f"{work}/window_batting_store")
    return written(car.career_batting(stats), f"{work}/batch_batting_analysis")


# --- Scorecards -------------------------------------------------------------

def career_batting_from_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Batting careers from the historical scorecard (ratio of sums)."""
    return car.career_batting_from_cards(table(spark, folder, "batting_card"))


def career_bowling_from_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Bowling careers from the scorecard, overs summed as written."""
    return car.career_bowling_from_cards(table(spark, folder, "bowling_card"))


def career_bowling_from_cards_balls(spark: SparkSession, folder: str) -> DataFrame:
    """Bowling economy from the scorecard with overs converted to balls."""
    return car.career_bowling_from_cards_balls(table(spark, folder, "bowling_card"))


def batting_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, sample standard deviation and variation of innings runs."""
    return trends.batting_consistency(table(spark, folder, "batting_card"))


def bowling_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Runs and balls per wicket per bowler from the scorecard."""
    return trends.bowling_effectiveness(table(spark, folder, "bowling_card"))


def _import(spark: SparkSession, folder: str, discipline: str) -> tuple[DataFrame, DataFrame, str]:
    if discipline == "batting":
        card = table(spark, folder, "batting_card")
        stored = table(spark, folder, "career_batting_store")
        fresh = car.career_batting_from_cards(card).select(
            "player_name", "career_runs", "avg_strike_rate", "total_balls_faced",
            "highest_score", "innings_count")
        key = "player_name"
    else:
        card = table(spark, folder, "bowling_card")
        stored = table(spark, folder, "career_bowling_store")
        fresh = car.career_bowling_from_cards(card).select(
            "bowler_name", "career_wickets", "avg_economy", "total_runs_conceded",
            "best_bowling_figures", "spells_bowled")
        key = "bowler_name"
    # Careers are grouped by name, so the updates are unique by construction.
    return card, upsert(stored, fresh, [key], check_keys=False), key


def _audit_row(card: DataFrame, merged: DataFrame, key: str, discipline: str) -> DataFrame:
    read = card.agg(F.count(F.lit(1)).alias("rows_read"),
                    F.count_distinct(F.when(F.col("name") != F.lit(""), F.col("name")))
                    .alias("names_read"))
    names_stored = merged.agg(F.count_distinct(key)).scalar()
    return read.select(F.lit(discipline).alias("discipline"), "rows_read", "names_read",
                       names_stored.alias("names_stored"))


def _scorecard_import(spark: SparkSession, folder: str, discipline: str) -> DataFrame:
    work = scratch_dir(spark, f"scorecard_{discipline}_import")
    card, merged, key = _import(spark, folder, discipline)
    result = written(merged, f"{work}/career_{discipline}")
    row = written(_audit_row(card, result, key, discipline), f"{work}/import_audit").first()
    log.info("%s import: %s rows read, %s names read, %s names stored", discipline,
             row["rows_read"], row["names_read"], row["names_stored"])
    return result


def scorecard_career_import(spark: SparkSession, folder: str) -> DataFrame:
    """Careers from the batting scorecard upserted into the batting career
    table; names already stored keep ``lowest_strike_rate``."""
    return _scorecard_import(spark, folder, "batting")


def scorecard_bowling_import(spark: SparkSession, folder: str) -> DataFrame:
    """Careers from the bowling scorecard upserted into the bowling career
    table; names already stored keep ``best_economy``."""
    return _scorecard_import(spark, folder, "bowling")


def import_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, names read and names stored after each scorecard import."""
    rows = []
    for discipline in ("batting", "bowling"):
        card, merged, key = _import(spark, folder, discipline)
        rows.append(_audit_row(card, merged, key, discipline))
    return rows[0].unionByName(rows[1])


def sink_keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert two scorecard-derived columns (career runs and innings) into
    the batting career table, keeping every other column, and publish it."""
    work = scratch_dir(spark, "sink_keyed_upsert")
    card = car.named_card_rows(table(spark, folder, "batting_card"))
    updates = card.groupBy(F.col("name").alias("player_name")).agg(
        F.coalesce(F.sum("runs"), F.lit(0)).cast("long").alias("career_runs"),
        F.count(F.lit(1)).alias("innings_count"))
    merged = upsert(table(spark, folder, "career_batting_store"), updates, ["player_name"])
    return written(merged, f"{work}/career_batting")


# --- Catalogue and reports --------------------------------------------------

def _roles(spark: SparkSession, folder: str) -> DataFrame:
    return cat.player_roles(table(spark, folder, "career_batting_store"),
                            table(spark, folder, "career_bowling_store"))


def player_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Every player of the career tables with their role."""
    return _roles(spark, folder)


def role_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Players per role and in total."""
    return cat.role_counts(_roles(spark, folder))


def numbered_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The player catalogue numbered from 1."""
    return cat.numbered_catalogue(_roles(spark, folder))


def filter_players_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Players eligible for the batting and the bowling report."""
    return cat.filter_players_by_role(_roles(spark, folder))


def select_players(spark: SparkSession, folder: str) -> DataFrame:
    """Every analyst selection's picks resolved against the catalogue."""
    return cat.select_players(table(spark, folder, "scout_picks"),
                              cat.numbered_catalogue(_roles(spark, folder)))


def top_batters(spark: SparkSession, folder: str) -> DataFrame:
    """Default batting report: the ten leading run scorers."""
    return rep.top_batters(table(spark, folder, "career_batting_store"))


def top_bowlers(spark: SparkSession, folder: str) -> DataFrame:
    """Default bowling report: the ten leading wicket takers."""
    return rep.top_bowlers(table(spark, folder, "career_bowling_store"))


def strike_rate_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The default batting report ranked by strike rate."""
    return rep.strike_rate_ranking(table(spark, folder, "career_batting_store"))


def economy_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The default bowling report ranked by economy."""
    return rep.economy_ranking(table(spark, folder, "career_bowling_store"))


def batting_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Comparison-chart data for the default batting report."""
    return rep.batting_profile(table(spark, folder, "career_batting_store"))


def wicket_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Wickets per spell of every bowling career."""
    return rep.wicket_efficiency(table(spark, folder, "career_bowling_store"))


def wicket_efficiency_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Reported bowlers' efficiency beside their mean."""
    return rep.wicket_efficiency_baseline(table(spark, folder, "career_bowling_store"))


def _scout(spark: SparkSession, folder: str, discipline: str) -> DataFrame:
    work = scratch_dir(spark, f"scout_{discipline}_report")
    selections = table(spark, folder, "scout_picks")
    catalogue = cat.numbered_catalogue(_roles(spark, folder))
    if discipline == "batting":
        rows, unknown = rep.scout_batting_report(
            selections, catalogue, table(spark, folder, "career_batting_store"))
        cols = ["player", "career_runs", "avg_strike_rate", "highest_score", "innings"]
        headers = BATTING_REPORT_HEADERS
    else:
        rows, unknown = rep.scout_bowling_report(
            selections, catalogue, table(spark, folder, "career_bowling_store"))
        cols = ["bowler", "wickets", "economy_rate", "best_figures", "spells", "runs_conceded",
                "wicket_efficiency"]
        headers = BOWLING_REPORT_HEADERS
    result = written(rows, f"{work}/report_rows")
    written(unknown, f"{work}/unknown_picks")
    csv_rows = result.select("selection_id", "position",
                             *[F.col(c).alias(h) for c, h in zip(cols, headers)])
    write_reports_per_key(csv_rows, f"{work}/csv", "selection_id", ["position"])
    return result


def scout_batting_report(spark: SparkSession, folder: str) -> DataFrame:
    """Batting report per analyst selection, one CSV per selection."""
    return _scout(spark, folder, "batting")


def scout_bowling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bowling report per analyst selection, one CSV per selection."""
    return _scout(spark, folder, "bowling")


def sink_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the default batting report as one headed CSV file and return
    its lines."""
    work = scratch_dir(spark, "sink_report_csv")
    report = rep.top_batters(table(spark, folder, "career_batting_store"))
    shown = with_headers(report, ["position", "player", "career_runs", "avg_strike_rate",
                                  "highest_score", "innings"],
                         ["position", *BATTING_REPORT_HEADERS])
    write_report_csv(shown, f"{work}/top_batters", ["position"])
    return read_text_lines(spark, f"{work}/top_batters")


# --- Matches and trends -----------------------------------------------------

def match_result_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """One result line per match-summary message."""
    return match_result_lines(decode_match_summaries(feed(spark, folder)))


def match_summary_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Summary messages that cannot give a result line, with the reason."""
    return summary_quarantine(feed(spark, folder))


def current_match_state_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Latest snapshot per match, computed in one batch aggregate."""
    return current_match_state(decode_match_stats(feed(spark, folder)))


def player_match_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per player and match: runs, strike rate, change and moving mean."""
    return trends.player_match_trend(_validated(spark, folder))


def score_at_wicket(spark: SparkSession, folder: str) -> DataFrame:
    """Fall of wickets: the match score last known when each wicket fell."""
    return timelines.score_at_wicket(feed(spark, folder))


def batting_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's spells at bat, split where 10 minutes pass without a ball."""
    return timelines.batting_spells(_validated(spark, folder))


def wicket_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each bowler's longest run of balls with a wicket, to find hat-tricks."""
    return timelines.wicket_runs(decode_bowling(feed(spark, folder)))


# --- Watermark replay -------------------------------------------------------

def stream_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Messages an hourly replay with a 15-minute watermark drops as late."""
    return replay.dropped_late_rows(_validated(spark, folder))


def stream_bowling_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Bowling messages an hourly replay of the (unvalidated) bowling stream
    with a 15-minute watermark drops as late."""
    return replay.dropped_late_rows(decode_bowling(feed(spark, folder)))


def stream_window_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Update-mode emissions of an hourly replay of the batting stream."""
    return replay.window_updates(_validated(spark, folder))


def stream_batch_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Windows where the replayed stream and a batch run disagree."""
    return replay.stream_batch_agreement(_validated(spark, folder))


def window_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of valid balls per event day that the watermarked stream counts."""
    return replay.window_completeness(_validated(spark, folder))


# --- Result SQL (DuckDB) for the composite jobs ------------------------------

def store_merge_sql(updates_sql: str, store: str = "window_batting_store",
                    name: str = "player_name",
                    measures: str = "total_runs, balls_faced, strike_rate") -> str:
    """DuckDB text of a stored statistics table after a keyed upsert: stored
    rows whose (window_start, window_end, name) appears in the updates are
    replaced by the update row; other rows stay."""
    return (
        f"WITH computed AS ({updates_sql}),\n"
        f"s AS (SELECT timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) "
        f"AS window_end, {name}, {measures} FROM {store})\n"
        f"SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM computed c WHERE "
        f"c.window_start = s.window_start AND c.window_end = s.window_end AND "
        f"c.{name} IS NOT DISTINCT FROM s.{name})\n"
        f"UNION ALL SELECT window_start, window_end, {name}, {measures} FROM computed"
    )


TOP_RUN_SCORERS_SQL = (
    f"WITH w AS ({BATTING_WINDOWS_VALIDATED_SQL})\n"
    "SELECT player_name, CAST(SUM(total_runs) AS BIGINT) AS career_runs, "
    "AVG(CAST(strike_rate AS DOUBLE)) AS avg_strike_rate, COUNT(*) AS innings_count FROM w "
    "GROUP BY player_name ORDER BY career_runs DESC, player_name LIMIT 10"
)

VALIDATED_STORE_MERGE_SQL = store_merge_sql(BATTING_WINDOWS_VALIDATED_SQL)

FEED_TO_CAREERS_SQL = (
    f"WITH store AS ({VALIDATED_STORE_MERGE_SQL})\n" + _CAREER_BATTING_SELECT
    + "FROM store GROUP BY player_name"
)

CAREER_BATCH_REFRESH_SQL = CAREER_BATTING_SQL

SCORECARD_CAREER_IMPORT_SQL = (
    "WITH " + CARD_CAREER_BATTING_CTE + ",\n"
    "f AS (SELECT *, CASE WHEN total_balls_faced = 0 THEN 0.0 ELSE CAST(career_runs AS DOUBLE) * 100 "
    "/ CAST(total_balls_faced AS DOUBLE) END AS rate FROM card_careers)\n"
    "SELECT COALESCE(f.player_name, s.player_name) AS player_name, "
    "CASE WHEN f.player_name IS NOT NULL THEN f.career_runs ELSE s.career_runs END AS career_runs, "
    "CASE WHEN f.player_name IS NOT NULL THEN f.rate ELSE s.avg_strike_rate END AS avg_strike_rate, "
    "CASE WHEN f.player_name IS NOT NULL THEN f.total_balls_faced ELSE s.total_balls_faced END "
    "AS total_balls_faced, "
    "CASE WHEN f.player_name IS NOT NULL THEN f.highest_score ELSE s.highest_score END AS highest_score, "
    "s.lowest_strike_rate, "
    "CASE WHEN f.player_name IS NOT NULL THEN f.innings_count ELSE s.innings_count END AS innings_count "
    "FROM career_batting_store s FULL OUTER JOIN f ON s.player_name = f.player_name"
)

SCORECARD_BOWLING_IMPORT_SQL = (
    "WITH " + CARD_CAREER_BOWLING_CTE + ",\n"
    "f AS (SELECT *, CASE WHEN total_overs = 0 THEN 0.0 ELSE CAST(total_runs_conceded AS DOUBLE) "
    "/ CAST(total_overs AS DOUBLE) END AS econ FROM card_bowling)\n"
    "SELECT COALESCE(f.bowler_name, s.bowler_name) AS bowler_name, "
    "CASE WHEN f.bowler_name IS NOT NULL THEN f.career_wickets ELSE s.career_wickets END AS career_wickets, "
    "CASE WHEN f.bowler_name IS NOT NULL THEN f.econ ELSE s.avg_economy END AS avg_economy, "
    "CASE WHEN f.bowler_name IS NOT NULL THEN f.total_runs_conceded ELSE s.total_runs_conceded END "
    "AS total_runs_conceded, "
    "CASE WHEN f.bowler_name IS NOT NULL THEN f.best_bowling_figures ELSE s.best_bowling_figures END "
    "AS best_bowling_figures, s.best_economy, "
    "CASE WHEN f.bowler_name IS NOT NULL THEN f.spells_bowled ELSE s.spells_bowled END AS spells_bowled "
    "FROM career_bowling_store s FULL OUTER JOIN f ON s.bowler_name = f.bowler_name"
)

IMPORT_AUDIT_SQL = (
    "SELECT 'batting' AS discipline, (SELECT COUNT(*) FROM batting_card) AS rows_read, "
    "(SELECT COUNT(DISTINCT name) FROM batting_card WHERE name <> '') AS names_read, "
    "(SELECT COUNT(*) FROM (SELECT player_name FROM career_batting_store UNION "
    "SELECT name FROM batting_card WHERE name IS NOT NULL AND name <> '')) AS names_stored\n"
    "UNION ALL SELECT 'bowling', (SELECT COUNT(*) FROM bowling_card), "
    "(SELECT COUNT(DISTINCT name) FROM bowling_card WHERE name <> ''), "
    "(SELECT COUNT(*) FROM (SELECT bowler_name FROM career_bowling_store UNION "
    "SELECT name FROM bowling_card WHERE name IS NOT NULL AND name <> ''))"
)

SINK_KEYED_UPSERT_SQL = (
    "WITH u AS (SELECT name AS player_name, CAST(COALESCE(SUM(runs), 0) AS BIGINT) AS career_runs, "
    "COUNT(*) AS innings_count FROM batting_card WHERE name IS NOT NULL AND name <> '' GROUP BY name)\n"
    "SELECT COALESCE(u.player_name, s.player_name) AS player_name, "
    "CASE WHEN u.player_name IS NOT NULL THEN u.career_runs ELSE s.career_runs END AS career_runs, "
    "s.avg_strike_rate, s.total_balls_faced, s.highest_score, s.lowest_strike_rate, "
    "CASE WHEN u.player_name IS NOT NULL THEN u.innings_count ELSE s.innings_count END AS innings_count "
    "FROM career_batting_store s FULL OUTER JOIN u ON s.player_name = u.player_name"
)

SINK_TABLE_OVERWRITE_SQL = CAREER_BATTING_SQL


def _scout_sql(discipline: str) -> str:
    if discipline == "batting":
        store, name, measure, roles = ("career_batting_store", "player_name", "career_runs",
                                       "('batsman', 'all-rounder')")
        cols = ("player_name AS player, career_runs, avg_strike_rate, highest_score, "
                "innings_count AS innings")
    else:
        store, name, measure, roles = ("career_bowling_store", "bowler_name", "career_wickets",
                                       "('bowler', 'all-rounder')")
        cols = ("bowler_name AS bowler, career_wickets AS wickets, avg_economy AS economy_rate, "
                "best_bowling_figures AS best_figures, spells_bowled AS spells, "
                "total_runs_conceded AS runs_conceded, CASE WHEN spells_bowled <> 0 THEN "
                "CAST(career_wickets AS DOUBLE) / CAST(spells_bowled AS DOUBLE) END AS wicket_efficiency")
    return (
        "WITH " + ROLES_CTE + ",\n" + PICKS_CTE + ",\n"
        f"sel AS (SELECT DISTINCT selection_id FROM scout_picks WHERE discipline = '{discipline}'),\n"
        "res AS (SELECT r.* FROM resolved r WHERE r.selection_id IN (SELECT selection_id FROM sel)),\n"
        "anyk AS (SELECT selection_id, bool_or(known) AS k FROM res GROUP BY selection_id),\n"
        "defaults AS (SELECT s.selection_id FROM sel s LEFT JOIN anyk a USING (selection_id) "
        "WHERE NOT COALESCE(a.k, false)),\n"
        f"leaders AS (SELECT {name} FROM {store} ORDER BY {measure} DESC NULLS LAST, {name} LIMIT 10),\n"
        f"chosen AS (SELECT selection_id, player_name AS {name} FROM res WHERE known AND role IN {roles} "
        f"UNION ALL SELECT d.selection_id, l.{name} FROM defaults d CROSS JOIN leaders l)\n"
        f"SELECT selection_id, CAST(row_number() OVER (PARTITION BY selection_id ORDER BY c.{measure} "
        f"DESC NULLS LAST, {name}) AS INTEGER) AS position, {cols} "
        f"FROM chosen JOIN {store} c USING ({name})"
    )


SCOUT_BATTING_REPORT_SQL = _scout_sql("batting")
SCOUT_BOWLING_REPORT_SQL = _scout_sql("bowling")

SINK_REPORT_CSV_SQL = (
    "WITH top AS (SELECT * FROM career_batting_store ORDER BY career_runs DESC NULLS LAST, "
    "player_name LIMIT 10),\n"
    "q AS (SELECT CASE WHEN player_name LIKE '%,%' OR player_name LIKE '%\"%' THEN "
    "'\"' || replace(player_name, '\"', '\"\"') || '\"' ELSE player_name END AS p, * FROM top),\n"
    "lines AS (SELECT 1 AS line_no, 'Player,Career Runs,Avg Strike Rate,Highest Score,Innings' AS line "
    "UNION ALL SELECT CAST(1 + row_number() OVER (ORDER BY career_runs DESC NULLS LAST, player_name) "
    "AS INTEGER), concat_ws(',', p, COALESCE(CAST(career_runs AS VARCHAR), ''), "
    "COALESCE(CAST(avg_strike_rate AS VARCHAR), ''), COALESCE(CAST(highest_score AS VARCHAR), ''), "
    "COALESCE(CAST(innings_count AS VARCHAR), '')) FROM q)\n"
    "SELECT CAST(line_no AS INTEGER) AS line_no, line FROM lines"
)
