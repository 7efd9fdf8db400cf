"""Trends and consistency measures over windows, matches and scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import overs_to_balls, ratio, utc_date
from crease.operators.careers import OVERS_TO_BALLS_SQL, named_card_rows
from crease.operators.decode import VALIDATED_ROWS_CTE
from crease.operators.windows import WINDOW_BATTING_STORE_CTE


def running_strike_rate(stats: DataFrame) -> DataFrame:
    """Each player's cumulative runs, balls and strike rate across stored
    windows in time order (rows with the same window_start all included).

    The running sum is split in two levels so that a player holding a large
    share of all rows is not sorted in one task: totals per (player, day)
    are accumulated across days first (a few hundred rows per player), then
    each (player, day) partition adds its own rows on top of that offset.
    """
    keyed = stats.withColumn("_day", utc_date("window_start"))
    # Per (player, day) totals, then the totals of all earlier days.
    daily = keyed.groupBy("player_name", "_day").agg(
        F.sum("total_runs").alias("_day_runs"), F.sum("balls_faced").alias("_day_balls"))
    earlier = Window.partitionBy("player_name").orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = daily.select(
        "player_name", "_day",
        F.coalesce(F.sum("_day_runs").over(earlier), F.lit(0)).alias("_off_runs"),
        F.coalesce(F.sum("_day_balls").over(earlier), F.lit(0)).alias("_off_balls"),
        F.count(F.col("_day_runs")).over(earlier).alias("_off_nruns"),
        F.count(F.col("_day_balls")).over(earlier).alias("_off_nballs"))
    within = Window.partitionBy("player_name", "_day").orderBy("window_start").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = keyed.select(
        "player_name", "_day", "window_start", "total_runs", "balls_faced",
        F.sum("total_runs").over(within).alias("_cum_runs"),
        F.sum("balls_faced").over(within).alias("_cum_balls"))
    # A NULL name is a player of its own, so the names match null-safely.
    same_key = (local["_day"] == offsets["_day"]) & local["player_name"].eqNullSafe(
        offsets["player_name"])
    joined = local.join(offsets, same_key, "inner").select(
        local["player_name"], local["window_start"], local["total_runs"], local["balls_faced"],
        local["_cum_runs"], local["_cum_balls"], offsets["_off_runs"], offsets["_off_balls"],
        offsets["_off_nruns"], offsets["_off_nballs"])
    # A sum over only NULLs stays NULL, as a single running sum would.
    cum_runs = F.when(F.col("_cum_runs").isNull() & (F.col("_off_nruns") == 0), F.lit(None)) \
        .otherwise(F.coalesce(F.col("_cum_runs"), F.lit(0)) + F.col("_off_runs"))
    cum_balls = F.when(F.col("_cum_balls").isNull() & (F.col("_off_nballs") == 0), F.lit(None)) \
        .otherwise(F.coalesce(F.col("_cum_balls"), F.lit(0)) + F.col("_off_balls"))
    return joined.select(
        "player_name", "window_start", "total_runs", "balls_faced",
        cum_runs.cast("long").alias("cum_runs"), cum_balls.cast("long").alias("cum_balls")) \
        .withColumn("running_strike_rate", ratio("cum_runs", "cum_balls", 100.0))


def player_match_trend(validated: DataFrame) -> DataFrame:
    """Runs and strike rate per player and match, the change from the
    player's previous match and a three-match moving mean of runs.

    A match starts at its earliest validated event; matches are ordered per
    player by start, then match id.  Rows need a match id and an event time.
    """
    rows = validated.where(F.col("match_id").isNotNull() & F.col("event_time").isNotNull())
    per_match = rows.groupBy("player_name", "match_id").agg(
        F.sum("runs").alias("runs"), F.sum("balls").alias("balls"),
        F.min("event_time").alias("_first"))
    per_match = per_match.withColumn(
        "match_start", F.min("_first").over(Window.partitionBy("match_id")))
    order = Window.partitionBy("player_name").orderBy("match_start", "match_id")
    return per_match.select(
        "player_name", "match_id", "match_start", "runs", "balls",
        ratio("runs", "balls", 100.0).alias("strike_rate"),
        (F.col("runs") - F.lag("runs").over(order)).alias("runs_change"),
        F.avg(F.col("runs").cast("double")).over(order.rowsBetween(-2, 0)).alias("runs_avg3"))


def batting_consistency(card: DataFrame) -> DataFrame:
    """Mean, sample standard deviation and coefficient of variation of each
    player's innings runs (innings with runs only)."""
    rows = named_card_rows(card).where(F.col("runs").isNotNull())
    agg = rows.groupBy(F.col("name").alias("player_name")).agg(
        F.count(F.lit(1)).alias("innings"),
        F.avg(F.col("runs").cast("double")).alias("mean_runs"),
        F.stddev_samp(F.col("runs").cast("double")).alias("stddev_runs"))
    return agg.withColumn("cv", F.try_divide(F.col("stddev_runs"), F.col("mean_runs")))


def bowling_effectiveness(card: DataFrame) -> DataFrame:
    """Runs conceded per wicket and balls per wicket per bowler; NULL
    without a wicket.  Overs are read in cricket notation."""
    agg = named_card_rows(card).groupBy(F.col("name").alias("bowler_name")).agg(
        F.sum("wickets").cast("long").alias("wickets"),
        F.sum("conceded").cast("long").alias("runs_conceded"),
        F.coalesce(F.sum(overs_to_balls("overs")), F.lit(0)).cast("long").alias("balls"))
    return agg.select("bowler_name", "wickets", "runs_conceded", "balls",
                      ratio("runs_conceded", "wickets").alias("runs_per_wicket"),
                      ratio("balls", "wickets").alias("balls_per_wicket"))


# --- Result SQL (DuckDB) ----------------------------------------------------

RUNNING_STRIKE_RATE_SQL = (
    "WITH " + WINDOW_BATTING_STORE_CTE + ",\n"
    "c AS (SELECT player_name, window_start, total_runs, balls_faced, "
    "CAST(SUM(total_runs) OVER w AS BIGINT) AS cum_runs, CAST(SUM(balls_faced) OVER w AS BIGINT) AS cum_balls "
    "FROM store WINDOW w AS (PARTITION BY player_name ORDER BY window_start "
    "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))\n"
    "SELECT *, CASE WHEN cum_balls <> 0 THEN CAST(cum_runs AS DOUBLE) * 100 / CAST(cum_balls AS DOUBLE) "
    "END AS running_strike_rate FROM c"
)

PLAYER_MATCH_TREND_SQL = (
    "WITH " + VALIDATED_ROWS_CTE + ",\n"
    "r AS (SELECT * FROM validated_rows WHERE match_id IS NOT NULL AND event_time IS NOT NULL),\n"
    "starts AS (SELECT match_id, MIN(event_time) AS match_start FROM r GROUP BY match_id),\n"
    "pm AS (SELECT player_name, match_id, CAST(SUM(runs) AS BIGINT) AS runs, "
    "CAST(SUM(balls) AS BIGINT) AS balls FROM r GROUP BY player_name, match_id)\n"
    "SELECT pm.player_name, pm.match_id, s.match_start, runs, balls, "
    "CASE WHEN balls <> 0 THEN CAST(runs AS DOUBLE) * 100 / CAST(balls AS DOUBLE) END AS strike_rate, "
    "runs - LAG(runs) OVER w AS runs_change, "
    "AVG(CAST(runs AS DOUBLE)) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS runs_avg3 "
    "FROM pm JOIN starts s USING (match_id) "
    "WINDOW w AS (PARTITION BY pm.player_name ORDER BY s.match_start, pm.match_id)"
)

BATTING_CONSISTENCY_SQL = (
    "WITH a AS (SELECT name AS player_name, COUNT(*) AS innings, AVG(CAST(runs AS DOUBLE)) AS mean_runs, "
    "STDDEV_SAMP(CAST(runs AS DOUBLE)) AS stddev_runs FROM batting_card "
    "WHERE name IS NOT NULL AND name <> '' AND runs IS NOT NULL GROUP BY name)\n"
    "SELECT *, CASE WHEN mean_runs <> 0 THEN stddev_runs / mean_runs END AS cv FROM a"
)

BOWLING_EFFECTIVENESS_SQL = (
    "WITH a AS (SELECT name AS bowler_name, CAST(SUM(wickets) AS BIGINT) AS wickets, "
    "CAST(SUM(conceded) AS BIGINT) AS runs_conceded, "
    "CAST(COALESCE(SUM(" + OVERS_TO_BALLS_SQL + "), 0) AS BIGINT) AS balls "
    "FROM bowling_card WHERE name IS NOT NULL AND name <> '' GROUP BY name)\n"
    "SELECT *, CASE WHEN wickets <> 0 THEN CAST(runs_conceded AS DOUBLE) / CAST(wickets AS DOUBLE) END "
    "AS runs_per_wicket, CASE WHEN wickets <> 0 THEN CAST(balls AS DOUBLE) / CAST(wickets AS DOUBLE) END "
    "AS balls_per_wicket FROM a"
)
