"""Report files: headed CSV with display headers and no index column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV dialect of the reports: RFC 4180 quoting (a quote inside a value is
# doubled), NULL as an empty cell, values written exactly (names keep their
# leading and trailing spaces).
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
               "emptyValue": '""', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def with_headers(report: DataFrame, columns: Sequence[str], headers: Sequence[str]) -> DataFrame:
    """Pick report columns and give them display headers."""
    return report.select(*[F.col(c).alias(h) for c, h in zip(columns, headers)])


def plain_numbers(report: DataFrame) -> DataFrame:
    """Doubles as decimal text without an exponent (0.0005, not 5.0E-4)."""
    def plain(c: str):
        text = F.col(c).cast("string")
        digits = F.regexp_replace(F.col(c).try_cast("decimal(38,18)").cast("string"),
                                  r"(\.[0-9]+?)0+$", "$1")
        return F.when(text.contains("E"), F.coalesce(digits, text)).otherwise(text)
    return report.withColumns({c: plain(c) for c, kind in report.dtypes if kind == "double"})


def write_report_csv(report: DataFrame, path: str, order_by: Sequence[str]) -> str:
    """Write a bounded report (a top-k or one selection) as one headed CSV
    file in ``order_by`` order.  The order columns are not written."""
    body = [c for c in report.columns if c not in order_by]
    single = report.coalesce(1).sortWithinPartitions(*order_by).select(*body)
    plain_numbers(single).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def write_reports_per_key(report: DataFrame, path: str, key: str, order_by: Sequence[str]) -> str:
    """One headed CSV file per ``key`` value (folders ``key=value``).  Each
    key's rows go to one task; the rows of one key form one bounded report."""
    body = [c for c in report.columns if c not in order_by]
    laid = report.repartition(key).sortWithinPartitions(key, *order_by).select(*body)
    plain_numbers(laid).write.mode("errorifexists").partitionBy(key).options(**CSV_OPTIONS).csv(path)
    return path


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the report file(s) under ``path`` in file order: (line_no, line),
    line 1 being the header.  Meant for bounded report files."""
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")))
    return lines.select((F.col("pos") + 1).cast("int").alias("line_no"),
                        F.col("col").alias("line"))
