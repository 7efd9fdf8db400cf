"""Running maxima and sums over time that don't sort a busy key in one task.

The time line of a key is cut into cells.  Each cell runs by itself, and what
all earlier cells of the key add up to, one row for each, is put on top.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from crease.session import checkpoint_root

CELL_SECONDS = 600


def so_far(rows: DataFrame, keys: Sequence[str], at: str, columns: Sequence[str],
           sums: bool = False) -> DataFrame:
    """``rows`` with each of ``columns`` replaced by its maximum, or sum, over
    the rows of the same ``keys`` up to and at the time ``at``.

    Nulls are skipped; a sum of nothing is 0, a maximum null.  Keys and times
    must not be null.  The rows are kept in the session's checkpoint folder,
    since they are read twice.
    """
    checkpoint_root(rows.sparkSession)
    total = F.sum if sums else F.max
    cell = [*keys, "_cell"]
    rows = rows.withColumn("_cell", F.floor(F.unix_seconds(at) / CELL_SECONDS)).checkpoint()
    before = W.partitionBy(*keys).orderBy("_cell").rowsBetween(W.unboundedPreceding, -1)
    earlier = rows.groupBy(*cell).agg(*(total(c).alias(c) for c in columns)).select(
        *cell, *(total(c).over(before).alias(f"_earlier_{c}") for c in columns))
    within = W.partitionBy(*cell).orderBy(at)
    none = F.lit(0)

    def merged(c: str):
        own, past = F.col(c), F.col(f"_earlier_{c}")
        return F.coalesce(own, none) + F.coalesce(past, none) if sums else F.greatest(own, past)

    return (rows.withColumns({c: total(c).over(within) for c in columns}).join(earlier, cell)
            .withColumns({c: merged(c) for c in columns}).select(*(c for c in rows.columns if c != "_cell")))
