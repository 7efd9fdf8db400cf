"""Decoding of raw feed messages into typed events.

Each payload is parsed once with ``from_json`` against a declared schema.
Absent, null or mistyped fields (``"runs": "4"``, ``1.5`` for an integer,
a number as a name) come out NULL; a value that is not exactly one JSON object
gives all NULLs.  The feed's position columns are carried through so that rows can
be traced back to their message.

The ``*_SQL`` constants state the same decoding in DuckDB SQL over a view
named ``feed_messages``; they are used by the tests as an independent
statement of what the operators return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions.columns import epoch_seconds_to_timestamp
from crease.schemas import (
    BATTING_PAYLOAD,
    BATTING_TOPIC,
    BOWLING_PAYLOAD,
    BOWLING_TOPIC,
    MATCH_STATS_PAYLOAD,
    MATCH_STATS_TOPIC,
    SUMMARY_PAYLOAD,
    SUMMARY_TOPIC,
)

FEED_POSITION = ["topic", "partition_no", "msg_offset", "received_at"]


def of_topic(feed: DataFrame, topic: str) -> DataFrame:
    """Rows of one topic; the filter reaches the Parquet scan."""
    return feed.where(F.col("topic") == F.lit(topic))


def _position(feed: DataFrame) -> list:
    return [c for c in FEED_POSITION if c in feed.columns]


def _text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _untyped(kind: T.DataType) -> T.DataType:
    """Text is read with its JSON type, so that other tokens can be told apart."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_untyped(kind.elementType))
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _typed(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.ArrayType):
        return F.transform(value, _text)
    if isinstance(kind, T.StringType):
        return _text(value)
    if isinstance(kind, T.DoubleType):  # "NaN" and "Infinity" are text, not numbers
        return F.when(F.abs(value) < float("inf"), value)
    return value


def parse_payload(feed: DataFrame, payload: T.StructType, keep: list[str]) -> DataFrame:
    """Parse ``value`` once against ``payload``; its fields become columns,
    after ``is_object``, which tells whether the value is one JSON object.

    The value is parsed as the first of two elements of an array: text after
    the object or a second object makes the array malformed or longer.

    The parse sits in a generator (``inline`` of a one-element array), which
    filters on the parsed fields cannot be pushed below, so each message is
    parsed exactly once however many fields later steps test.  A NULL or
    unparsable value gives a row of NULL fields; no message is lost.
    """
    schema = T.ArrayType(T.StructType([T.StructField(f.name, _untyped(f.dataType))
                                       for f in payload]))
    parsed = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit(",{}]")), schema,
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    objects = F.transform(F.array(parsed), lambda found: F.when(
        F.size(found) == 2, F.get(found, F.lit(0))))
    rows = F.transform(objects, lambda found: F.struct(
        found.isNotNull().alias("is_object"),
        *(_typed(found[f.name], f.dataType).alias(f.name) for f in payload)))
    return feed.select(*keep, F.inline(rows))


def decode_batting(feed: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Batting messages of either layout to typed events.

    ``balls`` is taken from ``balls`` and, when that is absent or NULL, from
    the older ``balls_faced`` field.
    """
    keep = _position(feed) + (["value"] if keep_raw else [])
    rows = parse_payload(of_topic(feed, BATTING_TOPIC), BATTING_PAYLOAD, keep)
    return rows.select(
        *_position(feed), "player_name", "runs",
        F.coalesce(F.col("balls"), F.col("balls_faced")).alias("balls"),
        "match_id", epoch_seconds_to_timestamp(F.col("timestamp")).alias("event_time"),
        "event_type", *(["is_object", "value"] if keep_raw else []))


def decode_bowling(feed: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Bowling messages to typed events."""
    keep = _position(feed) + (["value"] if keep_raw else [])
    rows = parse_payload(of_topic(feed, BOWLING_TOPIC), BOWLING_PAYLOAD, keep)
    return rows.select(
        *_position(feed), "bowler_name", "wickets", "runs_conceded", "match_id",
        epoch_seconds_to_timestamp(F.col("timestamp")).alias("event_time"),
        "event_type", *(["is_object", "value"] if keep_raw else []))


def decode_match_stats(feed: DataFrame) -> DataFrame:
    """Match-state snapshots to typed rows."""
    rows = parse_payload(of_topic(feed, MATCH_STATS_TOPIC), MATCH_STATS_PAYLOAD, _position(feed))
    return rows.select(*_position(feed), "match_id", "total_score", "run_rate", "overs_completed",
                       epoch_seconds_to_timestamp(F.col("timestamp")).alias("event_time"))


def decode_match_summaries(feed: DataFrame) -> DataFrame:
    """Match summaries to typed rows; ``date`` only from ``YYYY-MM-DD`` text."""
    rows = parse_payload(of_topic(feed, SUMMARY_TOPIC), SUMMARY_PAYLOAD, _position(feed))
    date = F.when(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(F.col("date"), "yyyy-MM-dd"))
    return rows.select(*_position(feed), "match_id", date.alias("date"), "venue", "team1",
                       "team2", "toss_winner", "match_winner", "result_type", "umpires")


# Reasons a ball message is quarantined, in the order they are tested.
QUARANTINE_REASONS = ["not_object", "no_name", "no_time", "no_runs", "no_balls"]


def tag_ball_messages(feed: DataFrame) -> DataFrame:
    """Batting and bowling messages decoded, with ``reason`` set to the first
    failing test for an unusable message (NULL for a usable one).

    The tests, in order: the value is not a JSON object (``not_object``),
    the name is NULL (``no_name``), the event time is NULL (``no_time``),
    runs (batting) or runs conceded (bowling) is NULL (``no_runs``), batting
    balls is NULL (``no_balls``).
    """
    bat = decode_batting(feed, keep_raw=True).select(
        "topic", "partition_no", "msg_offset", "value", "is_object",
        F.col("player_name").alias("name"), "runs", "balls", "event_time", "match_id")
    bowl = decode_bowling(feed, keep_raw=True).select(
        "topic", "partition_no", "msg_offset", "value", "is_object",
        F.col("bowler_name").alias("name"), F.col("runs_conceded").alias("runs"),
        F.lit(1).alias("balls"), "event_time", "match_id")
    reason = (F.when(~F.col("is_object"), F.lit("not_object"))
              .when(F.col("name").isNull(), F.lit("no_name"))
              .when(F.col("event_time").isNull(), F.lit("no_time"))
              .when(F.col("runs").isNull(), F.lit("no_runs"))
              .when(F.col("balls").isNull(), F.lit("no_balls")))
    return bat.unionByName(bowl).withColumn("reason", reason)


QUARANTINE_COLUMNS = ["topic", "partition_no", "msg_offset", "reason", "value"]
USABLE_COLUMNS = ["topic", "partition_no", "msg_offset", "name", "runs", "balls", "event_time",
                  "match_id"]


def split_ball_messages(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split batting and bowling messages into (usable events, quarantine);
    the quarantine keeps the raw value unchanged."""
    tagged = tag_ball_messages(feed)
    quarantine = tagged.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    usable = tagged.where(F.col("reason").isNull()).select(*USABLE_COLUMNS)
    return usable, quarantine


# --- Result SQL (DuckDB) ----------------------------------------------------

def _int_field(name: str, sql_type: str = "INTEGER") -> str:
    return (f"CASE WHEN json_type(j, '$.{name}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(j ->> '$.{name}' AS {sql_type}) END")


def _str_field(name: str) -> str:
    return f"CASE WHEN json_type(j, '$.{name}') = 'VARCHAR' THEN j ->> '$.{name}' END"


_EVENT_TIME = ("CASE WHEN " + _int_field("timestamp", "BIGINT")
               + " BETWEEN -62135596800 AND 253402300799 THEN make_timestamp("
               + _int_field("timestamp", "BIGINT") + " * 1000000) END")


def _objects(topic: str, name: str) -> str:
    return (f"{name} AS (SELECT topic, partition_no, msg_offset, "
            f"timezone('UTC', received_at) AS received_at, value, "
            f"CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' "
            f"THEN value END END AS j FROM feed_messages WHERE topic = '{topic}')")


# CTE ``batting_rows``: decoded batting messages (all occurrences).
BATTING_ROWS_CTE = (
    _objects(BATTING_TOPIC, "batting_raw") + ",\n"
    "batting_rows AS (SELECT topic, partition_no, msg_offset, received_at, value, (j IS NOT NULL) AS is_object, "
    + _str_field("player_name") + " AS player_name, "
    + _int_field("runs") + " AS runs, "
    + "COALESCE(" + _int_field("balls") + ", " + _int_field("balls_faced") + ") AS balls, "
    + _str_field("match_id") + " AS match_id, "
    + _EVENT_TIME + " AS event_time, "
    + _str_field("event_type") + " AS event_type FROM batting_raw)"
)

# CTE ``bowling_rows``: decoded bowling messages (all occurrences).
BOWLING_ROWS_CTE = (
    _objects(BOWLING_TOPIC, "bowling_raw") + ",\n"
    "bowling_rows AS (SELECT topic, partition_no, msg_offset, received_at, value, (j IS NOT NULL) AS is_object, "
    + _str_field("bowler_name") + " AS bowler_name, "
    + _int_field("wickets") + " AS wickets, "
    + _int_field("runs_conceded") + " AS runs_conceded, "
    + _str_field("match_id") + " AS match_id, "
    + _EVENT_TIME + " AS event_time, "
    + _str_field("event_type") + " AS event_type FROM bowling_raw)"
)

# CTE ``validated_rows``: batting rows with name, runs and balls present,
# negative runs raised to 0 and non-positive balls raised to 1.
VALIDATED_ROWS_CTE = (
    BATTING_ROWS_CTE + ",\n"
    "validated_rows AS (SELECT partition_no, msg_offset, received_at, topic, player_name, "
    "CASE WHEN runs < 0 THEN 0 ELSE runs END AS runs, "
    "CASE WHEN balls <= 0 THEN 1 ELSE balls END AS balls, match_id, event_time "
    "FROM batting_rows WHERE player_name IS NOT NULL AND runs IS NOT NULL AND balls IS NOT NULL)"
)

DECODE_BATTING_EVENTS_SQL = (
    "WITH " + BATTING_ROWS_CTE + "\n"
    "SELECT partition_no, msg_offset, player_name, runs, balls, match_id, event_time, event_type "
    "FROM batting_rows"
)

DECODE_BOWLING_EVENTS_SQL = (
    "WITH " + BOWLING_ROWS_CTE + "\n"
    "SELECT partition_no, msg_offset, bowler_name, wickets, runs_conceded, match_id, event_time, "
    "event_type FROM bowling_rows"
)

DECODE_MATCH_STATS_SQL = (
    "WITH " + _objects(MATCH_STATS_TOPIC, "stats_raw") + "\n"
    "SELECT partition_no, msg_offset, " + _str_field("match_id") + " AS match_id, "
    + _int_field("total_score") + " AS total_score, "
    "CASE WHEN json_type(j, '$.run_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "THEN TRY_CAST(j ->> '$.run_rate' AS DOUBLE) END AS run_rate, "
    + _int_field("overs_completed") + " AS overs_completed, "
    + _EVENT_TIME + " AS event_time FROM stats_raw"
)

MATCH_SUMMARY_ROWS_CTE = (
    _objects(SUMMARY_TOPIC, "summary_raw") + ",\n"
    "summary_rows AS (SELECT topic, partition_no, msg_offset, value, "
    + _str_field("match_id") + " AS match_id, "
    "CASE WHEN regexp_full_match(" + _str_field("date") + ", '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(" + _str_field("date") + " AS DATE) END AS date, "
    + ", ".join(_str_field(c) + f" AS {c}" for c in
                ("venue", "team1", "team2", "toss_winner", "match_winner", "result_type")) + ", "
    "CASE WHEN json_type(j, '$.umpires') = 'ARRAY' THEN "
    "CAST(json_extract_string(j, '$.umpires[*]') AS VARCHAR[]) END AS umpires "
    "FROM summary_raw)"
)

DECODE_MATCH_SUMMARIES_SQL = (
    "WITH " + MATCH_SUMMARY_ROWS_CTE + "\n"
    "SELECT partition_no, msg_offset, match_id, date, venue, team1, team2, toss_winner, "
    "match_winner, result_type, umpires FROM summary_rows"
)

QUARANTINE_BAD_MESSAGES_SQL = (
    "WITH " + BATTING_ROWS_CTE + ",\n" + BOWLING_ROWS_CTE + ",\n"
    "balls AS (SELECT topic, partition_no, msg_offset, value, is_object, player_name AS name, runs, "
    "balls, event_time FROM batting_rows UNION ALL SELECT topic, partition_no, msg_offset, value, "
    "is_object, bowler_name, runs_conceded, 1, event_time FROM bowling_rows),\n"
    "tagged AS (SELECT *, CASE WHEN NOT is_object THEN 'not_object' WHEN name IS NULL THEN 'no_name' "
    "WHEN event_time IS NULL THEN 'no_time' WHEN runs IS NULL THEN 'no_runs' "
    "WHEN balls IS NULL THEN 'no_balls' END AS reason FROM balls)\n"
    "SELECT topic, partition_no, msg_offset, reason, value FROM tagged WHERE reason IS NOT NULL"
)
