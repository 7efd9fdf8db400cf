"""Historical scorecards: how runs are spread, who takes catches, and each
team's best eleven."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from crease.operators.careers import named_card_rows

#: Size of the sketches; their quantiles are off by about 0.2 % of the rows.
SKETCH_SIZE = 2000
LEVELS = ("season and team", "season", "team", "all")


def innings_summaries(card: DataFrame) -> DataFrame:
    """Number of innings and a sketch of their runs for each season and team.
    The rows of new seasons can be added to a stored table of these."""
    return card.where("runs IS NOT NULL").groupBy("season", "team").agg(
        F.count("*").alias("innings"), F.kll_sketch_agg_bigint(F.col("runs").cast("long"), SKETCH_SIZE)
        .alias("runs"))


def innings_quantiles(summaries: DataFrame) -> DataFrame:
    """Median and 90th percentile of runs at four levels, from the summaries
    alone.  ``season`` and ``team`` are null where the level doesn't use them;
    a null season or team is a group of its own."""
    sets = [[F.col("season"), F.col("team")], [F.col("season")], [F.col("team")], []]
    merged = summaries.groupingSets(sets, "season", "team").agg(
        F.grouping_id().cast("int").alias("level"), F.sum("innings").alias("innings"),
        F.kll_merge_agg_bigint("runs", SKETCH_SIZE).alias("runs"))

    def quantile(share: float) -> Column:
        return F.kll_sketch_get_quantile_bigint("runs", F.lit(share)).cast("int")

    return merged.where("innings > 0").select(
        F.get(F.lit(list(LEVELS)), F.col("level")).alias("level"), "season", "team", "innings",
        quantile(0.5).alias("median_runs"), quantile(0.9).alias("p90_runs"))


def fielding_records(card: DataFrame) -> DataFrame:
    """Catches, stumpings and run-outs of every fielder whom a dismissal names:
    ``c X b Y``, ``st X b Y`` or ``run out (X)``.  Other texts name nobody."""
    kinds = {"catches": r"(?s)^c (.+) b ", "stumpings": r"(?s)^st (.+) b ", "run_outs": r"(?s)^run out \((.+)\)\z"}
    named = [F.nullif(F.regexp_extract("dismissal", pattern, 1), F.lit("")) for pattern in kinds.values()]
    rows = card.select(F.coalesce(*named).alias("player_name"),
                       *(name.isNotNull().alias(kind) for kind, name in zip(kinds, named)))
    return rows.where("player_name IS NOT NULL").groupBy("player_name").agg(
        *(F.count_if(kind).alias(kind) for kind in kinds), F.count("*").alias("dismissals"))


def team_selection(batting_card: DataFrame, bowling_card: DataFrame, bowlers: int = 5,
                   batters: int = 6) -> DataFrame:
    """Each team's best eleven of the latest season: first the bowlers with most
    wickets, then the batters with most runs among the others.

    Names and teams compare exactly; rows without either are left out.  Ties go
    to the first name.  A team with too few players gets fewer rows.
    """
    rows = batting_card.select("season", "team", "name", "runs", F.lit(True).alias("bats")).unionByName(
        bowling_card.select("season", "team", "name", "wickets", F.lit(True).alias("bowls")), allowMissingColumns=True)
    latest = rows.agg(F.max("season")).scalar()
    players = (named_card_rows(rows).where(F.col("team").isNotNull() & (F.col("season") == latest))
               .groupBy("team", F.col("name").alias("player_name"))
               .agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("runs", "wickets")),
                    *(F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("bats", "bowls"))))

    def best(rows: DataFrame, measure: str, k: int, picked_as: str) -> DataFrame:
        order = W.partitionBy("team").orderBy(F.desc(measure), "player_name")
        return (rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
                .select("team", "player_name", F.lit(picked_as).alias("picked_as"), "runs", "wickets"))

    picked = best(players.where("bowls"), "wickets", bowlers, "bowler")
    others = players.where("bats").join(picked, ["team", "player_name"], "left_anti")
    return picked.unionByName(best(others, "runs", batters, "batter"))


# --- Result SQL (DuckDB) ----------------------------------------------------

FIELDING_RECORDS_SQL = r"""
WITH named AS (
  SELECT nullif(regexp_extract(dismissal, '^c (.+) b ', 1, 's'), '') AS catcher,
    nullif(regexp_extract(dismissal, '^st (.+) b ', 1, 's'), '') AS keeper,
    nullif(regexp_extract(dismissal, '^run out \((.+)\)$', 1, 's'), '') AS thrower FROM batting_card)
SELECT coalesce(catcher, keeper, thrower) AS player_name, count(catcher) AS catches, count(keeper) AS stumpings,
  count(thrower) AS run_outs, count(*) AS dismissals
FROM named WHERE coalesce(catcher, keeper, thrower) IS NOT NULL GROUP BY 1
"""

TEAM_SELECTION_SQL = """
WITH cards AS (
  SELECT season, team, name, runs, NULL AS wickets, true AS bats, false AS bowls FROM batting_card
  UNION ALL SELECT season, team, name, NULL, wickets, false, true FROM bowling_card),
players AS (
  SELECT team, name AS player_name, CAST(coalesce(sum(runs), 0) AS BIGINT) AS runs,
    CAST(coalesce(sum(wickets), 0) AS BIGINT) AS wickets, bool_or(bats) AS bats, bool_or(bowls) AS bowls
  FROM cards WHERE season = (SELECT max(season) FROM cards) AND name <> '' AND team IS NOT NULL GROUP BY 1, 2),
bowlers AS (SELECT * FROM players WHERE bowls
  QUALIFY row_number() OVER (PARTITION BY team ORDER BY wickets DESC, player_name) <= 5),
batters AS (SELECT * FROM players p WHERE bats
    AND NOT EXISTS (SELECT 1 FROM bowlers b WHERE b.team = p.team AND b.player_name = p.player_name)
  QUALIFY row_number() OVER (PARTITION BY team ORDER BY runs DESC, player_name) <= 6)
SELECT team, player_name, 'bowler' AS picked_as, runs, wickets FROM bowlers
UNION ALL SELECT team, player_name, 'batter', runs, wickets FROM batters
"""
