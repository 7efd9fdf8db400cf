"""Gap-free row numbering over a global order without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Here the rows are range-partitioned and sorted by the order columns, each
row's position inside its partition comes from ``monotonically_increasing_id``
(partition index in the upper bits, position in the lower 33 bits), and a
small table of per-partition counts (one row per partition) gives each
partition its starting offset.  The sorted rows are checkpointed first, so the
partition layout that the counts describe is the one that gets numbered even
if an executor is lost and work is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33


def number_rows(df: DataFrame, order_by: list[Column], name: str = "idx",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N following ``order_by`` (which must be a total order)."""
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *order_by)
                .sortWithinPartitions(*order_by)
                .withColumn("_mid", F.monotonically_increasing_id()))
    from crease.session import checkpoint_root
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    with_part = (ranged
                 .withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
                 .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1)))
    # One row per non-empty partition: bounded by the partition count.
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (with_part.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_pos") + 1)
            .drop("_mid", "_part", "_pos", "_offset"))
