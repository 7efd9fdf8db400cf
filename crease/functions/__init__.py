"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from crease.functions.columns import (
    epoch_seconds_to_timestamp,
    hour_start,
    overs_to_balls,
    ratio,
    rate_hundredths,
    utc_date,
)
from crease.functions.ordering import number_rows

__all__ = [
    "epoch_seconds_to_timestamp",
    "hour_start",
    "overs_to_balls",
    "ratio",
    "rate_hundredths",
    "utc_date",
    "number_rows",
]
