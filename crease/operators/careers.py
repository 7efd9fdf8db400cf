"""Career statistics, from stored window statistics or historical scorecards.

Two definitions of the average rate exist side by side: rolled up from
window statistics it is the mean of the window rates; from scorecards it is
a ratio of sums.  Every career is a single ``groupBy`` on the name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import overs_to_balls
from crease.operators.windows import WINDOW_BATTING_STORE_CTE, WINDOW_BOWLING_STORE_CTE


def career_batting(stats: DataFrame) -> DataFrame:
    """One career row per player from 15-minute batting statistics.

    Each stored window counts as an innings, repeated windows included; a
    NULL name is a group of its own.
    """
    return stats.groupBy("player_name").agg(
        F.sum("total_runs").alias("career_runs"),
        F.avg(F.col("strike_rate").cast("double")).alias("avg_strike_rate"),
        F.sum("balls_faced").alias("total_balls_faced"),
        F.max("total_runs").alias("highest_score"),
        F.min(F.col("strike_rate").cast("double")).alias("lowest_strike_rate"),
        F.count(F.lit(1)).alias("innings_count"))


def career_bowling(stats: DataFrame) -> DataFrame:
    """One career row per bowler from 15-minute bowling statistics."""
    return stats.groupBy("bowler_name").agg(
        F.sum("total_wickets").alias("career_wickets"),
        F.avg(F.col("economy_rate").cast("double")).alias("avg_economy"),
        F.sum("total_runs_conceded").alias("total_runs_conceded"),
        F.max("total_wickets").alias("best_bowling_figures"),
        F.min(F.col("economy_rate").cast("double")).alias("best_economy"),
        F.count(F.lit(1)).alias("spells_bowled"))


def named_card_rows(card: DataFrame, name_col: str = "name") -> DataFrame:
    """Scorecard rows with a usable name: NULL and empty names are dropped;
    other names are kept exactly (case and spaces matter)."""
    return card.where(F.col(name_col).isNotNull() & (F.col(name_col) != F.lit("")))


def career_batting_from_cards(card: DataFrame, balls_col: str = "ballsFaced") -> DataFrame:
    """Career batting per name from scorecard innings, rate as a ratio of sums.

    Sums of only blank cells are 0; the rate is 0 when no balls were faced;
    ``highest_score`` is NULL when every innings is blank; every row of the
    name is an innings.
    """
    agg = named_card_rows(card).groupBy(F.col("name").alias("player_name")).agg(
        F.coalesce(F.sum("runs"), F.lit(0)).cast("long").alias("career_runs"),
        F.coalesce(F.sum(balls_col), F.lit(0)).cast("long").alias("total_balls_faced"),
        F.max("runs").cast("long").alias("highest_score"),
        F.count(F.lit(1)).alias("innings_count"))
    rate = F.when(F.col("total_balls_faced") == 0, F.lit(0.0)).otherwise(
        F.col("career_runs").cast("double") * 100.0 / F.col("total_balls_faced").cast("double"))
    return agg.select("player_name", "career_runs", "total_balls_faced",
                      rate.alias("avg_strike_rate"), "highest_score", "innings_count")


def career_bowling_from_cards(card: DataFrame) -> DataFrame:
    """Career bowling per name, economy over the plain sum of overs as written
    (3.4 counts as 3.4); 0 when that sum is 0."""
    agg = named_card_rows(card).groupBy(F.col("name").alias("bowler_name")).agg(
        F.coalesce(F.sum("wickets"), F.lit(0)).cast("long").alias("career_wickets"),
        F.coalesce(F.sum("conceded"), F.lit(0)).cast("long").alias("total_runs_conceded"),
        F.coalesce(F.sum("overs"), F.lit(0)).cast("decimal(14,1)").alias("total_overs"),
        F.max("wickets").cast("long").alias("best_bowling_figures"),
        F.count(F.lit(1)).alias("spells_bowled"))
    economy = F.when(F.col("total_overs") == 0, F.lit(0.0)).otherwise(
        F.col("total_runs_conceded").cast("double") / F.col("total_overs").cast("double"))
    return agg.select("bowler_name", "career_wickets", "total_runs_conceded", "total_overs",
                      economy.alias("avg_economy"), "best_bowling_figures", "spells_bowled")


def career_bowling_from_cards_balls(card: DataFrame) -> DataFrame:
    """Career bowling economy with overs read in cricket notation (o.b is
    6*o + b balls): runs conceded * 6 / balls, or 0 without balls."""
    agg = named_card_rows(card).groupBy(F.col("name").alias("bowler_name")).agg(
        F.coalesce(F.sum(overs_to_balls("overs")), F.lit(0)).cast("long").alias("total_balls"),
        F.coalesce(F.sum("conceded"), F.lit(0)).cast("long").alias("total_runs_conceded"),
        F.count(F.lit(1)).alias("spells_bowled"))
    economy = F.when(F.col("total_balls") == 0, F.lit(0.0)).otherwise(
        F.col("total_runs_conceded").cast("double") * 6.0 / F.col("total_balls").cast("double"))
    return agg.select("bowler_name", "total_balls", "total_runs_conceded",
                      economy.alias("avg_economy"), "spells_bowled")


# --- Result SQL (DuckDB) ----------------------------------------------------

_CAREER_BATTING_SELECT = (
    "SELECT player_name, CAST(SUM(total_runs) AS BIGINT) AS career_runs, "
    "AVG(CAST(strike_rate AS DOUBLE)) AS avg_strike_rate, "
    "CAST(SUM(balls_faced) AS BIGINT) AS total_balls_faced, "
    "CAST(MAX(total_runs) AS BIGINT) AS highest_score, "
    "MIN(CAST(strike_rate AS DOUBLE)) AS lowest_strike_rate, COUNT(*) AS innings_count "
)

CAREER_BATTING_SQL = ("WITH " + WINDOW_BATTING_STORE_CTE + "\n" + _CAREER_BATTING_SELECT
                      + "FROM store GROUP BY player_name")

CAREER_BOWLING_SQL = (
    "WITH " + WINDOW_BOWLING_STORE_CTE + "\n"
    "SELECT bowler_name, CAST(SUM(total_wickets) AS BIGINT) AS career_wickets, "
    "AVG(CAST(economy_rate AS DOUBLE)) AS avg_economy, "
    "CAST(SUM(total_runs_conceded) AS BIGINT) AS total_runs_conceded, "
    "CAST(MAX(total_wickets) AS BIGINT) AS best_bowling_figures, "
    "MIN(CAST(economy_rate AS DOUBLE)) AS best_economy, COUNT(*) AS spells_bowled "
    "FROM bstore GROUP BY bowler_name"
)

CARD_CAREER_BATTING_CTE = (
    "card_careers AS (SELECT name AS player_name, CAST(COALESCE(SUM(runs), 0) AS BIGINT) AS career_runs, "
    "CAST(COALESCE(SUM(ballsFaced), 0) AS BIGINT) AS total_balls_faced, "
    "CAST(MAX(runs) AS BIGINT) AS highest_score, COUNT(*) AS innings_count "
    "FROM batting_card WHERE name IS NOT NULL AND name <> '' GROUP BY name)"
)

CAREER_BATTING_FROM_CARDS_SQL = (
    "WITH " + CARD_CAREER_BATTING_CTE + "\n"
    "SELECT player_name, career_runs, total_balls_faced, CASE WHEN total_balls_faced = 0 THEN 0.0 "
    "ELSE CAST(career_runs AS DOUBLE) * 100 / CAST(total_balls_faced AS DOUBLE) END AS avg_strike_rate, "
    "highest_score, innings_count FROM card_careers"
)

CARD_CAREER_BOWLING_CTE = (
    "card_bowling AS (SELECT name AS bowler_name, CAST(COALESCE(SUM(wickets), 0) AS BIGINT) AS career_wickets, "
    "CAST(COALESCE(SUM(conceded), 0) AS BIGINT) AS total_runs_conceded, "
    "CAST(COALESCE(SUM(overs), 0) AS DECIMAL(14,1)) AS total_overs, "
    "CAST(MAX(wickets) AS BIGINT) AS best_bowling_figures, COUNT(*) AS spells_bowled "
    "FROM bowling_card WHERE name IS NOT NULL AND name <> '' GROUP BY name)"
)

CAREER_BOWLING_FROM_CARDS_SQL = (
    "WITH " + CARD_CAREER_BOWLING_CTE + "\n"
    "SELECT bowler_name, career_wickets, total_runs_conceded, total_overs, "
    "CASE WHEN total_overs = 0 THEN 0.0 ELSE CAST(total_runs_conceded AS DOUBLE) / "
    "CAST(total_overs AS DOUBLE) END AS avg_economy, best_bowling_figures, spells_bowled "
    "FROM card_bowling"
)

OVERS_TO_BALLS_SQL = "(CAST(floor(overs) AS BIGINT) * 6 + CAST(round((overs - floor(overs)) * 10) AS BIGINT))"

CAREER_BOWLING_FROM_CARDS_BALLS_SQL = (
    "WITH b AS (SELECT name AS bowler_name, CAST(COALESCE(SUM(" + OVERS_TO_BALLS_SQL + "), 0) AS BIGINT) "
    "AS total_balls, CAST(COALESCE(SUM(conceded), 0) AS BIGINT) AS total_runs_conceded, "
    "COUNT(*) AS spells_bowled FROM bowling_card WHERE name IS NOT NULL AND name <> '' GROUP BY name)\n"
    "SELECT bowler_name, total_balls, total_runs_conceded, CASE WHEN total_balls = 0 THEN 0.0 "
    "ELSE CAST(total_runs_conceded AS DOUBLE) * 6 / CAST(total_balls AS DOUBLE) END AS avg_economy, "
    "spells_bowled FROM b"
)
