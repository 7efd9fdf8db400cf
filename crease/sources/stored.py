"""Reading stored statistics tables whole, in parallel ranges.

A Parquet table is split by Spark into file ranges on its own.  A table in
a relational database is read with one query per range of a column; the
ranges below cover the whole column, NULLs and values outside the bounds
included, so no row is lost or read twice whatever the number of ranges.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def range_predicates(column: str, lower: datetime, upper: datetime, parts: int) -> list[str]:
    """SQL predicates splitting ``column`` into ``parts`` disjoint ranges that
    together cover every row: the first also takes NULLs and values below
    ``lower``, the last values from ``upper`` on."""
    if parts < 1:
        raise ValueError("parts must be at least 1")
    if parts == 1:
        return ["1 = 1"]
    step = (upper - lower) / parts
    cuts = [lower + step * i for i in range(1, parts)]
    lit = lambda t: f"TIMESTAMP '{t.strftime('%Y-%m-%d %H:%M:%S.%f')}'"
    preds = [f"{column} < {lit(cuts[0])} OR {column} IS NULL"]
    for a, b in zip(cuts, cuts[1:]):
        preds.append(f"{column} >= {lit(a)} AND {column} < {lit(b)}")
    preds.append(f"{column} >= {lit(cuts[-1])}")
    return preds


def read_stored_table(spark: SparkSession, path: str, range_column: str | None = None,
                      parts: int = 1, lower: datetime | None = None,
                      upper: datetime | None = None) -> DataFrame:
    """A stored Parquet table, optionally as ``parts`` range scans of
    ``range_column`` (each pushes its range into the scan)."""
    table = spark.read.parquet(path)
    if not range_column or parts <= 1:
        return table
    if lower is None or upper is None:
        raise ValueError("range reads need lower and upper bounds")
    scans = [table.where(F.expr(p)) for p in range_predicates(range_column, lower, upper, parts)]
    out = scans[0]
    for s in scans[1:]:
        out = out.unionByName(s)
    return out


def read_stored_table_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
                           range_column: str | None = None, parts: int = 1,
                           lower: datetime | None = None, upper: datetime | None = None) -> DataFrame:
    """A stored table from a database over JDBC, one query per range."""
    if not range_column or parts <= 1:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, predicates=range_predicates(range_column, lower, upper, parts),
                           properties=properties)


# Result SQL (DuckDB): the stored table exactly as it is.
READ_STORED_TABLE_SQL = (
    "SELECT timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end, "
    "player_name, total_runs, balls_faced, strike_rate FROM window_batting_store"
)
