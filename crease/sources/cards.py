"""Historical scorecards from headed CSV files.

Columns are selected by header name, never by position, and every cell is
read as text first: an explicit CSV schema would bind by position.  Empty
cells become NULL; names keep their exact text (spaces included); numbers
that are not integers become NULL.  A missing file is an error.  Every line is
a row, so a large file is read by many tasks; a cell cannot hold a line break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                    "mode": "PERMISSIVE"}


def _read(spark: SparkSession, path: str, needed: list[str]) -> DataFrame:
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    absent = [c for c in needed if c not in raw.columns]
    if absent:
        raise ValueError(f"{path}: missing columns {absent}")
    return raw


def _int(c: str) -> F.Column:
    return F.col(f"`{c}`").try_cast("int")


def _name(c: str = "name") -> F.Column:
    return F.when(F.col(c) != F.lit(""), F.col(c))


def read_batting_card(spark: SparkSession, path: str) -> DataFrame:
    """(name, runs, balls_faced) of every data line of a batting scorecard."""
    raw = _read(spark, path, ["name", "runs", "ballsFaced"])
    return raw.select(_name().alias("name"), _int("runs").alias("runs"),
                      _int("ballsFaced").alias("balls_faced"))


def read_bowling_card(spark: SparkSession, path: str) -> DataFrame:
    """(name, wickets, conceded, overs) of every data line of a bowling
    scorecard; overs stay in their written notation as DECIMAL(4,1)."""
    raw = _read(spark, path, ["name", "wickets", "conceded", "overs"])
    return raw.select(_name().alias("name"), _int("wickets").alias("wickets"),
                      _int("conceded").alias("conceded"),
                      F.col("overs").try_cast("decimal(4,1)").alias("overs"))
