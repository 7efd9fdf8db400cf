"""What a season adds up to: complete careers, match reports, team standings,
trends from season to season, and the spellings of each player's name.

A message that the feed holds twice (same topic, partition and offset) counts
once here.  Every total is a ``groupBy`` that combines before the shuffle, so
a match or player with very many messages isn't gathered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import overs_to_balls, rate_hundredths, ratio
from crease.operators.careers import named_card_rows
from crease.operators.decode import BATTING_ROWS_CTE, BOWLING_ROWS_CTE, decode_batting, \
    decode_bowling, decode_match_stats, decode_match_summaries
from crease.operators.matches import current_match_state
from crease.operators.validate import validated_batting
from crease.operators.windows import half_up_sql

MESSAGE = ["topic", "partition_no", "msg_offset"]


def _total(column: str | Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("long")


def _rate(numerator: str, denominator: str, scale: float) -> Column:
    return F.when(F.col(denominator) > 0, ratio(numerator, denominator, scale)).otherwise(0.0)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def combined_careers(batting_card: DataFrame, bowling_card: DataFrame,
                     feed: DataFrame) -> DataFrame:
    """One complete career per player from the scorecards and the live feed.

    Null and empty names are dropped.  A player with both batting and bowling
    rows, blank ones included, is an all-rounder.  Sums of nothing are 0, and
    so are rates without a positive divisor.
    """
    batted = [
        batting_card.select("name", "runs", F.col("ballsFaced").alias("balls_faced")),
        validated_batting(decode_batting(feed)).dropDuplicates(MESSAGE).select(
            F.col("player_name").alias("name"), "runs", F.col("balls").alias("balls_faced"))]
    bowled = [
        bowling_card.select("name", "wickets", F.col("conceded").alias("runs_conceded"),
                            overs_to_balls("overs").alias("balls_bowled")),
        decode_bowling(feed).dropDuplicates(MESSAGE).select(
            F.col("bowler_name").alias("name"), "wickets", "runs_conceded",
            F.lit(1).cast("long").alias("balls_bowled"))]
    rows = _union([_union(batted).withColumn("bats", F.lit(True)),
                   _union(bowled).withColumn("bowls", F.lit(True))])
    measures = ["runs", "balls_faced", "wickets", "runs_conceded", "balls_bowled"]
    role = (F.when(F.col("bats") & F.col("bowls"), "all-rounder")
            .when(F.col("bats"), "batsman").otherwise("bowler"))
    return (named_card_rows(rows).groupBy(F.col("name").alias("player_name"))
            .agg(*(_total(m).alias(m) for m in measures),
                 *(F.max(F.coalesce(c, F.lit(False))).alias(c) for c in ("bats", "bowls")))
            .select("player_name", role.alias("role"), "runs", "balls_faced",
                    _rate("runs", "balls_faced", 100).alias("strike_rate"), "wickets",
                    "runs_conceded", "balls_bowled",
                    _rate("runs_conceded", "balls_bowled", 6).alias("economy")))


def live_scorecard(feed: DataFrame) -> DataFrame:
    """Each player's batting and bowling in each match, from both ball topics
    of a feed table or stream.

    Messages without match or name are left out, as are batting messages
    without runs or balls.  A message read twice counts once however far apart
    the copies are, so a stream remembers the position of every message.
    """
    batted = validated_batting(decode_batting(feed)).select(
        *MESSAGE, "match_id", "player_name", "runs", F.col("balls").alias("balls_faced"))
    bowled = decode_bowling(feed).select(
        *MESSAGE, "match_id", F.col("bowler_name").alias("player_name"), "wickets",
        "runs_conceded", F.lit(1).alias("balls_bowled"))
    totals = (_union([batted, bowled]).where("match_id IS NOT NULL AND player_name IS NOT NULL")
              .dropDuplicates(MESSAGE).groupBy("match_id", "player_name")
              .agg(*(_total(c).alias(c) for c in (
                  "runs", "balls_faced", "wickets", "runs_conceded", "balls_bowled"))))
    return totals.select("match_id", "player_name", "runs", "balls_faced",
                         rate_hundredths("runs", "balls_faced").alias("strike_rate"), "wickets",
                         "runs_conceded", "balls_bowled")


def season_trends(batting_card: DataFrame, bowling_card: DataFrame) -> DataFrame:
    """Each player's figures per season, with the change in runs and wickets
    since the last season they are found in (null in the first)."""
    rows = _union([
        batting_card.select("name", "season", "runs", F.col("ballsFaced").alias("faced")),
        bowling_card.select("name", "season", "wickets", "conceded",
                            overs_to_balls("overs").alias("bowled"))])
    seasons = (named_card_rows(rows).where("season IS NOT NULL")
               .groupBy(F.col("name").alias("player_name"), "season")
               .agg(F.count("runs").alias("innings"), *(
                   _total(c).alias(c) for c in ("runs", "faced", "wickets", "conceded", "bowled"))))
    career = Window.partitionBy("player_name").orderBy("season")
    return seasons.select(
        "player_name", "season", "innings", "runs",
        _rate("runs", "faced", 100).alias("strike_rate"), "wickets",
        _rate("conceded", "bowled", 6).alias("economy"),
        *((F.col(c) - F.lag(c).over(career)).alias(f"{c}_change") for c in ("runs", "wickets")))


def latest_summaries(feed: DataFrame, usable: str = "true") -> DataFrame:
    """The last ``usable`` summary to arrive for each match, whole."""
    summaries = decode_match_summaries(feed).where("match_id IS NOT NULL").where(usable)
    fields = [c for c in summaries.columns if c not in (*MESSAGE, "received_at", "match_id")]
    return (summaries.groupBy("match_id")
            .agg(F.max_by(F.struct(*fields), F.struct("received_at", "partition_no", "msg_offset"))
                 .alias("last")).select("match_id", "last.*"))


def match_outcomes(feed: DataFrame) -> DataFrame:
    """The last summary of each match between two different teams, with whether
    it was ``tied`` or ``decided``.

    Without a winner among the two teams a match has no result; a tie is one
    whoever is named winner.
    """
    tied = F.coalesce(F.col("result_type") == "tie", F.lit(False))
    decided = (~tied & F.coalesce(F.col("result_type") != "no result", F.lit(True))
               & F.coalesce(F.col("match_winner").isin(F.col("team1"), F.col("team2")),
                            F.lit(False)))
    return latest_summaries(feed, "team1 != team2").withColumns({"tied": tied, "decided": decided})


def team_standings(feed: DataFrame) -> DataFrame:
    """The season's table of teams, with how often a won toss led to a win.
    Matches count as in :func:`match_outcomes`."""
    sides = match_outcomes(feed).withColumn("team", F.explode(F.array("team1", "team2")))
    won = F.col("decided") & (F.col("match_winner") == F.col("team"))
    toss = F.coalesce(F.col("toss_winner") == F.col("team"), F.lit(False))
    teams = sides.groupBy("team").agg(
        F.count("*").alias("played"), F.count_if(won).alias("won"),
        F.count_if(F.col("decided") & (F.col("match_winner") != F.col("team"))).alias("lost"),
        F.count_if("tied").alias("tied"), F.count_if(~F.col("decided") & ~F.col("tied"))
        .alias("no_result"), F.count_if(toss).alias("toss_won"),
        F.count_if(toss & won).alias("toss_and_match_won"))
    # One row for each different number of wins: few, however many the teams.
    better = Window.orderBy(F.desc("won")).rowsBetween(Window.unboundedPreceding, -1)
    places = teams.groupBy("won").count().select(
        "won", (1 + F.coalesce(F.sum("count").over(better), F.lit(0))).cast("int")
        .alias("position"))
    return teams.join(places, "won").select(
        "team", "position", "played", "won", "lost", "tied", "no_result", "toss_won",
        "toss_and_match_won")


def _leaders(events: DataFrame, player: str, measure: str, leader: str, best: str) -> DataFrame:
    """Per match, the player with most of ``measure``; the first name of equals."""
    totals = (events.dropDuplicates(MESSAGE).where(f"match_id IS NOT NULL AND {player} IS NOT NULL")
              .groupBy("match_id", player).agg(_total(measure).alias("total")))
    first = F.min(F.struct((-F.col("total")).alias("less"), F.col(player).alias("name")))
    return totals.groupBy("match_id").agg(first.alias("first")).select(
        "match_id", F.col("first.name").alias(leader), (-F.col("first.less")).alias(best))


def match_report(feed: DataFrame) -> DataFrame:
    """Each summarised match with its last known score, leading run scorer and
    leading wicket taker; what has no source is null."""
    summaries = latest_summaries(feed).select(
        "match_id", F.col("date").alias("match_date"), "venue", "team1", "team2", "match_winner",
        "result_type")
    scores = current_match_state(decode_match_stats(feed)).drop("as_of")
    return (summaries.join(scores, "match_id", "left")
            .join(_leaders(validated_batting(decode_batting(feed)), "player_name", "runs",
                           "top_scorer", "top_runs"), "match_id", "left")
            .join(_leaders(decode_bowling(feed), "bowler_name", "wickets",
                           "top_bowler", "top_wickets"), "match_id", "left"))


def player_identities(names: DataFrame) -> DataFrame:
    """Every spelling of a name with the spelling that its player goes by.

    ``names`` has one column ``name`` and a row for each use.  Spellings that
    differ only in case and white space are one player's, who goes by the most
    used of them, the first in code-point order among equals.  Blank and null
    names are left out.
    """
    uses = (names.groupBy(F.col("name").alias("spelling")).agg(F.count("*").alias("uses"))
            .withColumn("plain", F.lower(F.trim(F.regexp_replace("spelling", r"(?U)\s+", " "))))
            .where("plain != ''"))
    usual = uses.groupBy("plain").agg(
        F.min(F.struct((-F.col("uses")).alias("less"), "spelling"))["spelling"]
        .alias("player_name"))
    return uses.join(usual, "plain").select("spelling", "player_name", "uses")


# --- Result SQL (DuckDB) ----------------------------------------------------

SEASON_TRENDS_SQL = """
WITH cards AS (
  SELECT name, season, runs, ballsFaced AS faced, NULL AS wickets, NULL AS conceded, NULL AS bowled
  FROM batting_card
  UNION ALL
  SELECT name, season, NULL, NULL, wickets, conceded, floor(overs) * 6 + (overs - floor(overs)) * 10
  FROM bowling_card),
seasons AS (
  SELECT name AS player_name, season, count(runs) AS innings,
    CAST(coalesce(sum(runs), 0) AS BIGINT) AS runs, sum(faced) AS faced,
    CAST(coalesce(sum(wickets), 0) AS BIGINT) AS wickets, coalesce(sum(conceded), 0) AS conceded,
    CAST(sum(bowled) AS BIGINT) AS bowled
  FROM cards WHERE name <> '' AND season IS NOT NULL GROUP BY name, season)
SELECT player_name, season, innings, runs,
  CASE WHEN faced > 0 THEN runs * 100.0::DOUBLE / faced ELSE 0 END AS strike_rate, wickets,
  CASE WHEN bowled > 0 THEN conceded * 6.0::DOUBLE / bowled ELSE 0 END AS economy,
  runs - lag(runs) OVER career AS runs_change, wickets - lag(wickets) OVER career AS wickets_change
FROM seasons WINDOW career AS (PARTITION BY player_name ORDER BY season)
"""

LIVE_SCORECARD_SQL = (
    "WITH " + BATTING_ROWS_CTE + ",\n" + BOWLING_ROWS_CTE + """,
balls AS (
  SELECT DISTINCT 'batting' AS topic, partition_no, msg_offset, match_id, player_name,
    greatest(runs, 0) AS runs, greatest(balls, 1) AS faced, NULL AS wickets, NULL AS conceded, 0 AS bowled
  FROM batting_rows WHERE runs IS NOT NULL AND balls IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'bowling', partition_no, msg_offset, match_id, bowler_name, NULL, NULL, wickets,
    runs_conceded, 1
  FROM bowling_rows),
totals AS (
  SELECT match_id, player_name, CAST(coalesce(sum(runs), 0) AS BIGINT) AS runs,
    CAST(coalesce(sum(faced), 0) AS BIGINT) AS balls_faced,
    CAST(coalesce(sum(wickets), 0) AS BIGINT) AS wickets,
    CAST(coalesce(sum(conceded), 0) AS BIGINT) AS runs_conceded,
    CAST(sum(bowled) AS BIGINT) AS balls_bowled
  FROM balls WHERE match_id IS NOT NULL AND player_name IS NOT NULL GROUP BY 1, 2)
SELECT match_id, player_name, runs, balls_faced, """ + half_up_sql("runs", "balls_faced")
    + """ AS strike_rate, wickets, runs_conceded, balls_bowled FROM totals""")
