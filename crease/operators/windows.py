"""Event-time window statistics.

Windows are epoch-aligned ``[start, end)`` buckets of the event time
(``window()``); events without an event time fall in no window.  Each
aggregate is one ``groupBy`` that Spark plans as a partial aggregate before
the shuffle, so a hot player or a hot window is combined map-side and never
gathered into one task.  The same functions run on streaming DataFrames:
pass ``watermark`` to bound the state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import rate_hundredths, ratio
from crease.operators.decode import BATTING_ROWS_CTE, BOWLING_ROWS_CTE, VALIDATED_ROWS_CTE

WINDOW = "15 minutes"
ROLLUP_WINDOW = "30 minutes"
WATERMARK = "15 minutes"
# Overs assumed per 15-minute window when economy is runs over a fixed count.
OVERS_PER_WINDOW = 2.5


def _windowed(events: DataFrame, size: str, slide: str | None,
              watermark: str | None) -> tuple[DataFrame, Column]:
    timed = events.where(F.col("event_time").isNotNull())
    if watermark:
        timed = timed.withWatermark("event_time", watermark)
    w = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    return timed, w.alias("window")


def _flatten(agg: DataFrame, keys: Sequence[str], measures: list[Column]) -> DataFrame:
    return agg.select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), *keys, *measures)


def batting_totals(events: DataFrame, size: str = WINDOW, slide: str | None = None,
                   keys: Sequence[str] = ("player_name",), watermark: str | None = None,
                   rounded: bool = False) -> DataFrame:
    """Runs and balls per window and ``keys``, with the strike rate.

    ``strike_rate = total_runs * 100 / balls_faced``: an unrounded double, or
    with ``rounded`` a DECIMAL(10,2) rounded half up from the exact quotient.
    NULL when ``balls_faced`` is 0 or NULL.  No validation happens here, so a
    NULL name is a group of its own and NULLs are skipped in the sums.
    """
    timed, w = _windowed(events, size, slide, watermark)
    agg = timed.groupBy(w, *keys).agg(F.sum("runs").alias("total_runs"),
                                      F.sum("balls").alias("balls_faced"))
    rate = (rate_hundredths("total_runs", "balls_faced") if rounded
            else ratio("total_runs", "balls_faced", 100.0))
    return _flatten(agg, keys, [F.col("total_runs"), F.col("balls_faced"),
                                rate.alias("strike_rate")])


def batting_windows(events: DataFrame, size: str = WINDOW) -> DataFrame:
    """Unvalidated batting windows with an unrounded strike rate."""
    return batting_totals(events, size)


def batting_windows_validated(validated: DataFrame, size: str = WINDOW,
                              watermark: str | None = None) -> DataFrame:
    """Validated batting windows; the strike rate is DECIMAL(10,2)."""
    return batting_totals(validated, size, watermark=watermark, rounded=True)


def batting_windows_per_match(validated: DataFrame, size: str = WINDOW) -> DataFrame:
    """Validated batting windows per match, so simultaneous matches stay apart.

    A NULL ``match_id`` (older layout) is a group of its own.
    """
    return batting_totals(validated, size, keys=("match_id", "player_name"), rounded=True)


def batting_sliding_windows(events: DataFrame, size: str = WINDOW,
                            slide: str = "5 minutes") -> DataFrame:
    """Batting windows of ``size`` sliding every ``slide``.

    Each event lands in ``size / slide`` windows (three for 15 and 5
    minutes), so these totals must never be rolled up into careers.
    """
    return batting_totals(events, size, slide=slide)


def bowling_totals(events: DataFrame, size: str = WINDOW,
                   overs_per_window: float | None = OVERS_PER_WINDOW,
                   watermark: str | None = None, rounded: bool = False) -> DataFrame:
    """Wickets and runs conceded per window and bowler, with economy.

    With ``overs_per_window`` the economy is ``total_runs_conceded`` over that
    fixed number of overs whatever the balls bowled; with ``None`` it is
    ``total_runs_conceded * 6`` over the number of messages (one ball each).
    ``rounded`` gives DECIMAL(10,2) rounded half up.
    """
    timed, w = _windowed(events, size, None, watermark)
    agg = timed.groupBy(w, "bowler_name").agg(
        F.sum("wickets").alias("total_wickets"),
        F.sum("runs_conceded").alias("total_runs_conceded"),
        F.count(F.lit(1)).alias("_balls"))
    if overs_per_window is None:
        economy = (rate_hundredths("total_runs_conceded", "_balls", 6) if rounded
                   else ratio("total_runs_conceded", "_balls", 6.0))
    else:
        tenths = int(round(overs_per_window * 10))
        economy = (rate_hundredths("total_runs_conceded", F.lit(tenths), 10) if rounded
                   else F.col("total_runs_conceded").cast("double") / F.lit(float(overs_per_window)))
    return _flatten(agg, ["bowler_name"], [F.col("total_wickets"), F.col("total_runs_conceded"),
                                            economy.alias("economy_rate")])


def bowling_windows(events: DataFrame, size: str = WINDOW) -> DataFrame:
    """Bowling windows with economy over a fixed 2.5 overs, as a double."""
    return bowling_totals(events, size)


def bowling_windows_by_balls(events: DataFrame, size: str = WINDOW) -> DataFrame:
    """Bowling windows with economy from the balls actually bowled."""
    return bowling_totals(events, size, overs_per_window=None)


def batting_rollup(stats: DataFrame, size: str = ROLLUP_WINDOW) -> DataFrame:
    """Re-bucket stored window statistics into coarser windows per player.

    Each stored row goes to the ``size`` window containing its
    ``window_start``.  ``window_strike_rate`` is the unweighted mean of the
    stored rates (NULLs skipped), as a double.
    """
    agg = stats.groupBy(F.window("window_start", size).alias("window"), "player_name").agg(
        F.sum("total_runs").alias("runs_in_window"),
        F.avg(F.col("strike_rate").cast("double")).alias("window_strike_rate"))
    return agg.select("player_name", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "runs_in_window",
                      "window_strike_rate")


# --- Result SQL (DuckDB) ----------------------------------------------------

def half_up_sql(num: str, den: str, scale: int = 100) -> str:
    """DuckDB text of ``num * scale / den`` rounded half up to DECIMAL(10,2)."""
    return (f"CASE WHEN ({den}) <> 0 THEN CAST(CAST(sign({num}) * sign({den}) * "
            f"((abs({num}) * {scale * 200} + abs({den})) // (2 * abs({den}))) AS DECIMAL(18,0))"
            f" * 0.01 AS DECIMAL(10,2)) END")


def _batting_windows_sql(source_cte: str, source: str, rounded: bool, size_min: int = 15,
                         slide_min: int | None = None, keys: str = "player_name") -> str:
    rate = (half_up_sql("total_runs", "balls_faced") if rounded else
            "CASE WHEN balls_faced <> 0 THEN CAST(total_runs AS DOUBLE) * 100 / "
            "CAST(balls_faced AS DOUBLE) END")
    if slide_min:
        starts = (f"(SELECT *, time_bucket(INTERVAL {slide_min} MINUTE, event_time) - "
                  f"INTERVAL (k * {slide_min}) MINUTE AS window_start FROM {source}, "
                  f"range(0, {size_min // slide_min}) AS r(k) WHERE event_time IS NOT NULL)")
    else:
        starts = (f"(SELECT *, time_bucket(INTERVAL {size_min} MINUTE, event_time) AS window_start "
                  f"FROM {source} WHERE event_time IS NOT NULL)")
    return (
        "WITH " + source_cte + ",\n"
        f"agg AS (SELECT window_start, {keys}, CAST(SUM(runs) AS BIGINT) AS total_runs, "
        f"CAST(SUM(balls) AS BIGINT) AS balls_faced FROM {starts} s GROUP BY window_start, {keys})\n"
        f"SELECT window_start, window_start + INTERVAL {size_min} MINUTE AS window_end, {keys}, "
        f"total_runs, balls_faced, {rate} AS strike_rate FROM agg"
    )


BATTING_WINDOWS_SQL = _batting_windows_sql(BATTING_ROWS_CTE, "batting_rows", rounded=False)
BATTING_WINDOWS_VALIDATED_SQL = _batting_windows_sql(VALIDATED_ROWS_CTE, "validated_rows",
                                                     rounded=True)
BATTING_WINDOWS_PER_MATCH_SQL = _batting_windows_sql(VALIDATED_ROWS_CTE, "validated_rows",
                                                     rounded=True, keys="match_id, player_name")
BATTING_SLIDING_WINDOWS_SQL = _batting_windows_sql(BATTING_ROWS_CTE, "batting_rows",
                                                   rounded=False, slide_min=5)


def _bowling_windows_sql(economy: str) -> str:
    return (
        "WITH " + BOWLING_ROWS_CTE + ",\n"
        "agg AS (SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start, bowler_name, "
        "CAST(SUM(wickets) AS BIGINT) AS total_wickets, "
        "CAST(SUM(runs_conceded) AS BIGINT) AS total_runs_conceded, COUNT(*) AS n "
        "FROM bowling_rows WHERE event_time IS NOT NULL GROUP BY 1, 2)\n"
        "SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, bowler_name, "
        f"total_wickets, total_runs_conceded, {economy} AS economy_rate FROM agg"
    )


BOWLING_WINDOWS_SQL = _bowling_windows_sql("CAST(total_runs_conceded AS DOUBLE) / 2.5")
BOWLING_WINDOWS_BY_BALLS_SQL = _bowling_windows_sql(
    "CAST(total_runs_conceded AS DOUBLE) * 6 / CAST(n AS DOUBLE)")

# Stored tables hold UTC instants; the reference SQL works on naive UTC times.
WINDOW_BATTING_STORE_CTE = (
    "store AS (SELECT timezone('UTC', window_start) AS window_start, "
    "timezone('UTC', window_end) AS window_end, player_name, total_runs, balls_faced, strike_rate "
    "FROM window_batting_store)"
)
WINDOW_BOWLING_STORE_CTE = (
    "bstore AS (SELECT timezone('UTC', window_start) AS window_start, "
    "timezone('UTC', window_end) AS window_end, bowler_name, total_wickets, total_runs_conceded, "
    "economy_rate FROM window_bowling_store)"
)

BATTING_ROLLUP_SQL = (
    "WITH " + WINDOW_BATTING_STORE_CTE + "\n"
    "SELECT player_name, time_bucket(INTERVAL 30 MINUTE, window_start) AS window_start, "
    "time_bucket(INTERVAL 30 MINUTE, window_start) + INTERVAL 30 MINUTE AS window_end, "
    "CAST(SUM(total_runs) AS BIGINT) AS runs_in_window, "
    "AVG(CAST(strike_rate AS DOUBLE)) AS window_strike_rate FROM store GROUP BY 1, 2"
)
