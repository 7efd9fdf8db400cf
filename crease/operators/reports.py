"""Leaderboards and scouting reports over the career tables.

Every ordering breaks ties by name in code-point order and puts NULLs last,
so reports are deterministic.  Top-k reports keep ``limit`` right after the
sort, which Spark plans as ``TakeOrderedAndProject`` (each task keeps its
own k best rows); windows are only applied to the k reported rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.catalogue import ELIGIBLE, oversized_picks, select_players
from crease.session import checkpoint_root

TOP_K = 10


def _top(df: DataFrame, measure: str, name: str, k: int) -> DataFrame:
    order = [F.col(measure).desc_nulls_last(), F.col(name).asc_nulls_last()]
    top = df.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def wicket_efficiency_col() -> Column:
    """Wickets per spell as a double; NULL when either is NULL or spells is 0."""
    return F.try_divide(F.col("career_wickets").cast("double"),
                        F.col("spells_bowled").cast("double"))


def top_batters(careers: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k leading run scorers with report columns."""
    return _top(careers, "career_runs", "player_name", k).select(
        F.col("position").cast("int"), F.col("player_name").alias("player"), "career_runs",
        "avg_strike_rate", "highest_score", F.col("innings_count").alias("innings"))


def bowling_report_columns(df: DataFrame) -> list[Column]:
    return [F.col("bowler_name").alias("bowler"), F.col("career_wickets").alias("wickets"),
            F.col("avg_economy").alias("economy_rate"),
            F.col("best_bowling_figures").alias("best_figures"),
            F.col("spells_bowled").alias("spells"),
            F.col("total_runs_conceded").alias("runs_conceded"),
            wicket_efficiency_col().alias("wicket_efficiency")]


def top_bowlers(careers: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k leading wicket takers with report columns and wicket efficiency."""
    top = _top(careers, "career_wickets", "bowler_name", k)
    return top.select(F.col("position").cast("int"), *bowling_report_columns(top))


def strike_rate_ranking(careers: DataFrame, k: int = TOP_K) -> DataFrame:
    """The default batting report re-sorted by strike rate, lowest first."""
    top = _top(careers, "career_runs", "player_name", k)
    order = [F.col("avg_strike_rate").asc_nulls_last(), F.col("player_name").asc_nulls_last()]
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      F.col("player_name").alias("player"), "avg_strike_rate", "career_runs")


def economy_ranking(careers: DataFrame, k: int = TOP_K) -> DataFrame:
    """The default bowling report re-sorted by economy, lowest first."""
    top = _top(careers, "career_wickets", "bowler_name", k)
    order = [F.col("avg_economy").asc_nulls_last(), F.col("bowler_name").asc_nulls_last()]
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      F.col("bowler_name").alias("bowler"),
                      F.col("avg_economy").alias("economy_rate"),
                      F.col("career_wickets").alias("wickets"))


def batting_profile(careers: DataFrame, k: int = TOP_K) -> DataFrame:
    """Data behind the batting comparison chart: the strike rate min-max
    scaled to [0, 1] over the reported players (0 when all rates are equal)."""
    top = _top(careers, "career_runs", "player_name", k)
    everyone = Window.partitionBy(F.lit(1))
    lo = F.min("avg_strike_rate").over(everyone)
    hi = F.max("avg_strike_rate").over(everyone)
    scaled = (F.when(F.col("avg_strike_rate").isNull(), F.lit(None).cast("double"))
              .when(hi == lo, F.lit(0.0))
              .otherwise((F.col("avg_strike_rate") - lo) / (hi - lo)))
    return top.select(F.col("player_name").alias("player"),
                      F.col("innings_count").alias("innings"), "career_runs", "highest_score",
                      scaled.alias("scaled_strike_rate"))


def wicket_efficiency(careers: DataFrame) -> DataFrame:
    """Wickets per spell beside each bowling career."""
    return careers.select("bowler_name", "career_wickets", "spells_bowled",
                          wicket_efficiency_col().alias("wicket_efficiency"))


def wicket_efficiency_baseline(careers: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each reported bowler's efficiency beside the unweighted mean efficiency
    of the reported bowlers only."""
    top = _top(careers, "career_wickets", "bowler_name", k).withColumn(
        "wicket_efficiency", wicket_efficiency_col())
    baseline = F.avg("wicket_efficiency").over(Window.partitionBy(F.lit(1)))
    return top.select(F.col("bowler_name").alias("bowler"), "wicket_efficiency",
                      baseline.alias("baseline"))


def _selection_report(selections: DataFrame, catalogue: DataFrame, careers: DataFrame,
                      discipline: str, name: str, measure: str, k: int) -> tuple[DataFrame, DataFrame]:
    """Rows (selection_id, <career row>) per selection plus the unknown picks
    (selection_id, pick) as text.

    A selection without any known pick (empty input or only unknown numbers)
    gets the k leaders instead; one with known picks but nobody eligible gets
    no rows.  The picks are resolved once and kept in the session's checkpoint
    folder, since three steps read them.
    """
    chosen = selections.where(F.col("discipline") == F.lit(discipline))
    checkpoint_root(selections.sparkSession)
    resolved = select_players(chosen, catalogue).checkpoint()
    unknown = resolved.where(~F.col("known")).select(
        "selection_id", F.col("pick_no").cast("string").alias("pick")).unionByName(
        oversized_picks(chosen))
    with_known = resolved.groupBy("selection_id").agg(F.max("known").alias("_any_known"))
    defaults = (chosen.select("selection_id").distinct()
                .join(with_known, "selection_id", "left")
                .where(F.coalesce(F.col("_any_known"), F.lit(False)) == F.lit(False))
                .select("selection_id"))
    leaders = careers.orderBy(F.col(measure).desc_nulls_last(),
                              F.col(name).asc_nulls_last()).limit(k)
    # The k leaders' rows travel as one bounded array, so that the many
    # default selections don't all join the careers on the same few names.
    leader_rows = leaders.select(F.collect_list(F.struct(*careers.columns))).scalar()
    default_rows = defaults.select("selection_id", F.explode(leader_rows).alias("leader")).select(
        "selection_id", "leader.*")
    picked = (resolved.where(F.col("known") & F.col("role").isin(*ELIGIBLE[discipline]))
              .select("selection_id", F.col("player_name").alias(name)))
    rows = picked.join(careers, name).unionByName(default_rows)
    order = [F.col(measure).desc_nulls_last(), F.col(name).asc_nulls_last()]
    rows = rows.withColumn("position", F.row_number().over(
        Window.partitionBy("selection_id").orderBy(*order)).cast("int"))
    return rows, unknown


def scout_batting_report(selections: DataFrame, catalogue: DataFrame, careers: DataFrame,
                         k: int = TOP_K) -> tuple[DataFrame, DataFrame]:
    """Batting report rows per selection, and the picks that match no player."""
    rows, unknown = _selection_report(selections, catalogue, careers, "batting",
                                      "player_name", "career_runs", k)
    return rows.select("selection_id", "position", F.col("player_name").alias("player"),
                       "career_runs", "avg_strike_rate", "highest_score",
                       F.col("innings_count").alias("innings")), unknown


def scout_bowling_report(selections: DataFrame, catalogue: DataFrame, careers: DataFrame,
                         k: int = TOP_K) -> tuple[DataFrame, DataFrame]:
    """Bowling report rows per selection with wicket efficiency, and the
    picks that match no player."""
    rows, unknown = _selection_report(selections, catalogue, careers, "bowling",
                                      "bowler_name", "career_wickets", k)
    return rows.select("selection_id", "position", *bowling_report_columns(rows)), unknown


# --- Result SQL (DuckDB) ----------------------------------------------------

def _top_sql(table: str, measure: str, name: str, k: int = TOP_K) -> str:
    return (f"top AS (SELECT *, CAST(row_number() OVER (ORDER BY {measure} DESC NULLS LAST, "
            f"{name} ASC) AS INTEGER) AS position FROM {table} "
            f"ORDER BY {measure} DESC NULLS LAST, {name} ASC LIMIT {k})")


_EFF = ("CASE WHEN spells_bowled <> 0 THEN CAST(career_wickets AS DOUBLE) / "
        "CAST(spells_bowled AS DOUBLE) END")

TOP_BATTERS_SQL = (
    "WITH " + _top_sql("career_batting_store", "career_runs", "player_name") + "\n"
    "SELECT position, player_name AS player, career_runs, avg_strike_rate, highest_score, "
    "innings_count AS innings FROM top"
)

TOP_BOWLERS_SQL = (
    "WITH " + _top_sql("career_bowling_store", "career_wickets", "bowler_name") + "\n"
    "SELECT position, bowler_name AS bowler, career_wickets AS wickets, avg_economy AS economy_rate, "
    "best_bowling_figures AS best_figures, spells_bowled AS spells, total_runs_conceded AS runs_conceded, "
    f"{_EFF} AS wicket_efficiency FROM top"
)

STRIKE_RATE_RANKING_SQL = (
    "WITH " + _top_sql("career_batting_store", "career_runs", "player_name") + "\n"
    "SELECT CAST(row_number() OVER (ORDER BY avg_strike_rate ASC NULLS LAST, player_name) AS INTEGER) "
    "AS rank, player_name AS player, avg_strike_rate, career_runs FROM top"
)

ECONOMY_RANKING_SQL = (
    "WITH " + _top_sql("career_bowling_store", "career_wickets", "bowler_name") + "\n"
    "SELECT CAST(row_number() OVER (ORDER BY avg_economy ASC NULLS LAST, bowler_name) AS INTEGER) "
    "AS rank, bowler_name AS bowler, avg_economy AS economy_rate, career_wickets AS wickets FROM top"
)

BATTING_PROFILE_SQL = (
    "WITH " + _top_sql("career_batting_store", "career_runs", "player_name") + ",\n"
    "b AS (SELECT MIN(avg_strike_rate) AS lo, MAX(avg_strike_rate) AS hi FROM top)\n"
    "SELECT player_name AS player, innings_count AS innings, career_runs, highest_score, "
    "CASE WHEN avg_strike_rate IS NULL THEN NULL WHEN hi = lo THEN 0.0 "
    "ELSE (avg_strike_rate - lo) / (hi - lo) END AS scaled_strike_rate FROM top, b"
)

WICKET_EFFICIENCY_SQL = (
    f"SELECT bowler_name, career_wickets, spells_bowled, {_EFF} AS wicket_efficiency "
    "FROM career_bowling_store"
)

WICKET_EFFICIENCY_BASELINE_SQL = (
    "WITH " + _top_sql("career_bowling_store", "career_wickets", "bowler_name") + ",\n"
    f"e AS (SELECT bowler_name, {_EFF} AS wicket_efficiency FROM top)\n"
    "SELECT bowler_name AS bowler, wicket_efficiency, AVG(wicket_efficiency) OVER () AS baseline FROM e"
)
