"""Validation of decoded batting events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.decode import BATTING_ROWS_CTE, VALIDATED_ROWS_CTE


def drop_incomplete_batting(events: DataFrame) -> DataFrame:
    """Keep events whose player name, runs and balls are all present.

    An empty-string name is a name; values are left unchanged.
    """
    return events.where(F.col("player_name").isNotNull() & F.col("runs").isNotNull()
                        & F.col("balls").isNotNull())


def clamp_batting_values(events: DataFrame) -> DataFrame:
    """Raise negative runs to 0 and non-positive balls to 1; no upper bound.

    Meant to run after :func:`drop_incomplete_batting`; a NULL stays NULL.
    """
    return (events
            .withColumn("runs", F.when(F.col("runs") < 0, F.lit(0)).otherwise(F.col("runs")))
            .withColumn("balls", F.when(F.col("balls") <= 0, F.lit(1)).otherwise(F.col("balls"))))


def validated_batting(events: DataFrame) -> DataFrame:
    """Both validation steps, in order."""
    return clamp_batting_values(drop_incomplete_batting(events))


DROP_INCOMPLETE_BATTING_SQL = (
    "WITH " + BATTING_ROWS_CTE + "\n"
    "SELECT partition_no, msg_offset, player_name, runs, balls, event_time FROM batting_rows "
    "WHERE player_name IS NOT NULL AND runs IS NOT NULL AND balls IS NOT NULL"
)

CLAMP_BATTING_VALUES_SQL = (
    "WITH " + VALIDATED_ROWS_CTE + "\n"
    "SELECT partition_no, msg_offset, player_name, runs, balls, event_time FROM validated_rows"
)
