"""The player catalogue: roles, numbering, eligibility and analyst picks.

A player's identity is the exact name string.  Roles come from presence
alone: named in both career tables is an all-rounder, only in batting a
batsman, only in bowling a bowler.  The roles are the intersection and the
two differences of the name sets, computed as one full outer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.ordering import number_rows

BATSMAN, BOWLER, ALL_ROUNDER = "batsman", "bowler", "all-rounder"
ROLE_ORDER = [BATSMAN, BOWLER, ALL_ROUNDER]
# Roles eligible for each report.
ELIGIBLE = {"batting": [BATSMAN, ALL_ROUNDER], "bowling": [BOWLER, ALL_ROUNDER]}


def player_roles(batting_careers: DataFrame, bowling_careers: DataFrame,
                 batting_name: str = "player_name", bowling_name: str = "bowler_name") -> DataFrame:
    """One row per distinct name of either career table: (player_name, role)."""
    bat = (batting_careers.where(F.col(batting_name).isNotNull())
           .select(F.col(batting_name).alias("player_name")).distinct()
           .withColumn("_bat", F.lit(True)))
    bowl = (bowling_careers.where(F.col(bowling_name).isNotNull())
            .select(F.col(bowling_name).alias("player_name")).distinct()
            .withColumn("_bowl", F.lit(True)))
    both = bat.join(bowl, "player_name", "full")
    role = (F.when(F.col("_bat") & F.col("_bowl"), F.lit(ALL_ROUNDER))
            .when(F.col("_bat"), F.lit(BATSMAN)).otherwise(F.lit(BOWLER)))
    return both.select("player_name", role.alias("role"))


def role_counts(roles: DataFrame) -> DataFrame:
    """Players per role, plus the total; a role without players shows 0."""
    counts = roles.agg(
        *[F.count_if(F.col("role") == F.lit(r)).alias(r) for r in ROLE_ORDER],
        F.count(F.lit(1)).alias("total"))
    pairs = ", ".join(f"'{r}', `{r}`" for r in ROLE_ORDER + ["total"])
    return counts.selectExpr(f"stack({len(ROLE_ORDER) + 1}, {pairs}) AS (role, players)")


def _role_rank() -> F.Column:
    return (F.when(F.col("role") == F.lit(BATSMAN), F.lit(0))
            .when(F.col("role") == F.lit(BOWLER), F.lit(1)).otherwise(F.lit(2)))


def numbered_catalogue(roles: DataFrame) -> DataFrame:
    """Number players from 1: batsmen, then bowlers, then all-rounders, each
    in code-point order of the name.  Numbering is distributed (see
    :func:`crease.functions.number_rows`)."""
    ranked = roles.withColumn("_rank", _role_rank())
    numbered = number_rows(ranked, [F.col("_rank"), F.col("player_name")])
    return numbered.select("idx", "player_name", "role")


def filter_players_by_role(roles: DataFrame) -> DataFrame:
    """(discipline, player_name, role) for every player eligible for a report:
    batting takes batsmen and all-rounders, bowling bowlers and all-rounders."""
    disciplines = (F.when(F.col("role") == F.lit(BATSMAN), F.array(F.lit("batting")))
                   .when(F.col("role") == F.lit(BOWLER), F.array(F.lit("bowling")))
                   .otherwise(F.array(F.lit("batting"), F.lit("bowling"))))
    return roles.select(F.explode(disciplines).alias("discipline"), "player_name", "role")


def _numbers(selections: DataFrame) -> DataFrame:
    """(selection_id, item, pick_no) of every typed item made of digits only."""
    items = selections.select("selection_id", F.explode(F.split(F.coalesce(
        F.col("picks"), F.lit("")), ",")).alias("item"))
    items = items.select("selection_id", F.trim(F.col("item")).alias("item"))
    return items.where(F.col("item").rlike("^[0-9]+$")).withColumn(
        "pick_no", F.col("item").try_cast("long"))


def parse_picks(selections: DataFrame) -> DataFrame:
    """Typed pick lists to (selection_id, pick_no): split on commas, trim
    spaces, keep items made of digits only, count each number once."""
    return _numbers(selections).where(F.col("pick_no").isNotNull()).select(
        "selection_id", "pick_no").distinct()


def oversized_picks(selections: DataFrame) -> DataFrame:
    """(selection_id, pick) of the numbers too large for a catalogue number,
    as typed."""
    return _numbers(selections).where(F.col("pick_no").isNull()).select(
        "selection_id", F.col("item").alias("pick")).distinct()


def select_players(selections: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Resolve each selection's picks against the numbered catalogue.

    ``known`` is true when the number is between 1 and the catalogue size;
    player_name and role are NULL for unknown numbers.
    """
    picks = parse_picks(selections)
    cat = catalogue.select(F.col("idx").alias("pick_no"), "player_name", "role")
    resolved = picks.join(cat, "pick_no", "left")
    return resolved.select("selection_id", "pick_no",
                           F.col("player_name").isNotNull().alias("known"),
                           "player_name", "role")


# --- Result SQL (DuckDB) ----------------------------------------------------

ROLES_CTE = (
    "bat_names AS (SELECT DISTINCT player_name FROM career_batting_store WHERE player_name IS NOT NULL),\n"
    "bowl_names AS (SELECT DISTINCT bowler_name AS player_name FROM career_bowling_store "
    "WHERE bowler_name IS NOT NULL),\n"
    "roles AS (SELECT COALESCE(a.player_name, b.player_name) AS player_name, "
    "CASE WHEN a.player_name IS NOT NULL AND b.player_name IS NOT NULL THEN 'all-rounder' "
    "WHEN a.player_name IS NOT NULL THEN 'batsman' ELSE 'bowler' END AS role "
    "FROM bat_names a FULL OUTER JOIN bowl_names b ON a.player_name = b.player_name),\n"
    "catalogue AS (SELECT row_number() OVER (ORDER BY CASE role WHEN 'batsman' THEN 0 "
    "WHEN 'bowler' THEN 1 ELSE 2 END, player_name) AS idx, player_name, role FROM roles)"
)

PLAYER_ROLES_SQL = "WITH " + ROLES_CTE + "\nSELECT player_name, role FROM roles"

ROLE_COUNTS_SQL = (
    "WITH " + ROLES_CTE + "\n"
    "SELECT r.role, CAST(COUNT(x.role) AS BIGINT) AS players FROM (VALUES ('batsman'), ('bowler'), "
    "('all-rounder')) r(role) LEFT JOIN roles x ON x.role = r.role GROUP BY r.role "
    "UNION ALL SELECT 'total', CAST(COUNT(*) AS BIGINT) FROM roles"
)

NUMBERED_CATALOGUE_SQL = "WITH " + ROLES_CTE + "\nSELECT idx, player_name, role FROM catalogue"

FILTER_PLAYERS_BY_ROLE_SQL = (
    "WITH " + ROLES_CTE + "\n"
    "SELECT 'batting' AS discipline, player_name, role FROM roles WHERE role IN ('batsman', 'all-rounder') "
    "UNION ALL SELECT 'bowling', player_name, role FROM roles WHERE role IN ('bowler', 'all-rounder')"
)

PICKS_CTE = (
    "pick_items AS (SELECT selection_id, trim(unnest(string_split(COALESCE(picks, ''), ','))) AS item "
    "FROM scout_picks),\n"
    "picks AS (SELECT DISTINCT selection_id, TRY_CAST(item AS BIGINT) AS pick_no FROM pick_items "
    "WHERE regexp_full_match(item, '[0-9]+') AND TRY_CAST(item AS BIGINT) IS NOT NULL),\n"
    "resolved AS (SELECT p.selection_id, p.pick_no, c.player_name IS NOT NULL AS known, "
    "c.player_name, c.role FROM picks p LEFT JOIN catalogue c ON c.idx = p.pick_no)"
)

SELECT_PLAYERS_SQL = ("WITH " + ROLES_CTE + ",\n" + PICKS_CTE + "\n"
                      "SELECT selection_id, pick_no, known, player_name, role FROM resolved")
