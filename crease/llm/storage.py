"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crease.session import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the session's shared checkpoint
    folder and read back.

    This cuts the lineage: later stages read files that every executor can
    reach, so a lost executor costs the stage that was running and no more,
    and a table that several steps read is computed once.
    """
    path = f"{scratch_dir(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
