"""Match summaries and match-state snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.operators.decode import (
    _EVENT_TIME,
    MATCH_SUMMARY_ROWS_CTE,
    _int_field,
    _objects,
    _str_field,
    of_topic,
    parse_payload,
)
from crease.schemas import MATCH_STATS_TOPIC, SUMMARY_PAYLOAD, SUMMARY_TOPIC

RESULT_FIELDS = ["match_id", "team1", "team2", "venue", "match_winner", "result_type"]


def result_line(c: dict[str, Column] | None = None) -> Column:
    """``Match ID: {match_id} | {team1} vs {team2} at {venue} | Winner:
    {match_winner} ({result_type})`` with values inserted verbatim; NULL when
    any of them is NULL.  A tie or super over still names the given winner."""
    g = (lambda n: c[n]) if c else F.col
    return F.concat(F.lit("Match ID: "), g("match_id"), F.lit(" | "), g("team1"), F.lit(" vs "),
                    g("team2"), F.lit(" at "), g("venue"), F.lit(" | Winner: "),
                    g("match_winner"), F.lit(" ("), g("result_type"), F.lit(")"))


def match_result_lines(summaries: DataFrame) -> DataFrame:
    """One readable result line per decoded summary."""
    return summaries.select("match_id", result_line().alias("line"))


def summary_quarantine(feed: DataFrame) -> DataFrame:
    """Summary messages that cannot give a result line, with the reason: the
    value is not a JSON object (``not_object``), else the first of the six
    line fields that is absent or NULL (``no_match_id``, ``no_team1``, ...).
    The raw value is kept unchanged."""
    rows = parse_payload(of_topic(feed, SUMMARY_TOPIC), SUMMARY_PAYLOAD,
                         ["topic", "partition_no", "msg_offset", "value"])
    reason = F.when(~F.col("is_object"), F.lit("not_object"))
    for field in RESULT_FIELDS:
        reason = reason.when(F.col(field).isNull(), F.lit(f"no_{field}"))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("topic", "partition_no", "msg_offset", "reason", "value"))


def current_match_state(snapshots: DataFrame) -> DataFrame:
    """Latest snapshot per match: greatest event time, ties to more overs,
    then higher score, then higher run rate (NULLs lose).

    ``max`` of a struct compares field by field with NULL lowest, so this is
    one aggregate, usable both in batch and as streaming state.
    """
    usable = snapshots.where(F.col("match_id").isNotNull() & F.col("event_time").isNotNull())
    latest = usable.groupBy("match_id").agg(F.max(F.struct(
        F.col("event_time").alias("as_of"), "overs_completed", "total_score",
        "run_rate")).alias("s"))
    return latest.select("match_id", "s.as_of", "s.total_score", "s.run_rate",
                         "s.overs_completed")


# --- Result SQL (DuckDB) ----------------------------------------------------

MATCH_RESULT_LINES_SQL = (
    "WITH " + MATCH_SUMMARY_ROWS_CTE + "\n"
    "SELECT match_id, 'Match ID: ' || match_id || ' | ' || team1 || ' vs ' || team2 || ' at ' || venue "
    "|| ' | Winner: ' || match_winner || ' (' || result_type || ')' AS line FROM summary_rows"
)

CURRENT_MATCH_STATE_SQL = (
    "WITH " + _objects(MATCH_STATS_TOPIC, "stats_raw") + ",\n"
    "s AS (SELECT " + _str_field("match_id") + " AS match_id, " + _int_field("total_score")
    + " AS total_score, CASE WHEN json_type(j, '$.run_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "THEN TRY_CAST(j ->> '$.run_rate' AS DOUBLE) END AS run_rate, " + _int_field("overs_completed")
    + " AS overs_completed, " + _EVENT_TIME + " AS as_of FROM stats_raw),\n"
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY as_of DESC, "
    "overs_completed DESC NULLS LAST, total_score DESC NULLS LAST, run_rate DESC NULLS LAST) AS rn "
    "FROM s WHERE match_id IS NOT NULL AND as_of IS NOT NULL)\n"
    "SELECT match_id, as_of, total_score, run_rate, overs_completed FROM ranked WHERE rn = 1"
)

MATCH_RESULT_FEED_SQL = (
    "WITH " + MATCH_SUMMARY_ROWS_CTE + "\n"
    "SELECT topic, partition_no, msg_offset, 'Match ID: ' || match_id || ' | ' || team1 || ' vs ' || "
    "team2 || ' at ' || venue || ' | Winner: ' || match_winner || ' (' || result_type || ')' AS line "
    "FROM summary_rows"
)

MATCH_SUMMARY_QUARANTINE_SQL = (
    "WITH " + MATCH_SUMMARY_ROWS_CTE + "\n"
    "SELECT topic, partition_no, msg_offset, CASE WHEN json_valid(value) IS NOT TRUE "
    "OR json_type(CASE WHEN json_valid(value) THEN value END) <> 'OBJECT' THEN 'not_object' "
    + " ".join(f"WHEN {f} IS NULL THEN 'no_{f}'" for f in RESULT_FIELDS)
    + " END AS reason, value FROM summary_rows WHERE " + " OR ".join(f"{f} IS NULL" for f in RESULT_FIELDS)
)
