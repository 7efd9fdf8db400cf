"""Shards of nearly equal size by sampled splitters.

A sample of keys, drawn with probability in proportion to row size, gives the
splitters that cut the key range in cells of about equal size.  A key that
alone fills a cell is itself a splitter: its rows are a cell of their own, which
is subdivided.  With the exact sizes of the cells known, each row's offset in the whole order follows
from a running sum within its cell, and shards are equal stretches of that
order.  Everything is DataFrame functions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from crease.llm.storage import stored

CELLS_PER_SHARD = 16
CELL_SIZE = 1 << 32  # cells of large tables hold about so much
SAMPLES_PER_CELL = 16


def splitters(rows: DataFrame, key: str, size: str, tie: str, cells: int, total: int) -> list[int]:
    """Ascending keys that cut ``rows``, of ``total`` size, into at most ``cells``
    ranges of about equal size.

    A row is in the sample if its draw lies below a bound that about
    ``SAMPLES_PER_CELL`` rows for each range pass, so no others leave their
    tasks.  The sample is the same on every run; ``tie`` tells rows of equal key
    apart.
    """
    chance = (F.pmod(F.xxhash64(key, tie), F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
    drawn = -F.log(chance) / F.col(size) < cells * SAMPLES_PER_CELL / max(1, total)
    found = rows.where(F.col(size) > 0).where(drawn).select(key).toArrow()
    keys = np.sort(found[key].to_numpy())
    return np.unique(keys[len(keys) * np.arange(1, cells) // cells]).tolist() if len(keys) else []


def longs(values: list[int]) -> Column:
    """A constant array, however long, as one literal."""
    return F.lit(np.array(values, np.int64))


def range_index(key: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` are at or below ``key``, by binary
    search."""
    if not cuts:
        return F.lit(0)
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    table = longs(cuts)
    return F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0),
        lambda at, step: F.when(at + step > len(cuts), at)
        .when(F.element_at(table, F.least(at + step, F.lit(len(cuts)))) <= key, at + step)
        .otherwise(at))


def shard_rows(rows: DataFrame, shards: int, key: str, size: str, tie: str) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0,
    without gaps, within the shard).

    ``key`` is a long column; rows of equal key lie side by side, so at most
    ``shards`` - 1 keys and those that overfill a cell are spread over shards.  ``size``
    is a positive long column: the total size of each shard differs from an
    equal share by less than the largest row.  ``tie`` orders rows of equal
    key.  Null keys count as the smallest.  Columns named ``shard`` or
    ``slot`` are replaced, and an empty table stays empty.
    """
    rows = rows.drop("shard", "slot").withColumn(
        "_key", F.coalesce(key, F.lit(-(1 << 63)))).withColumn("_size", F.col(size))
    total = int(rows.agg(F.sum("_size")).first()[0] or 0)
    wanted = max(shards * CELLS_PER_SHARD, total // CELL_SIZE)
    cuts = splitters(rows, "_key", "_size", tie, wanted, total)
    # Even cells hold the rows of a splitter, odd ones those of the keys after it.
    cut = F.get(longs([-(1 << 63), *cuts]), F.col("_range"))
    rows = rows.withColumn("_range", range_index(F.col("_key"), cuts)).withColumn(
        "_cell", 2 * F.col("_range") + ((F.col("_range") == 0) | (F.col("_key") != cut)).cast("int")).drop("_range")
    held = dict(rows.where("_cell % 2 = 0").groupBy("_cell").agg(F.sum("_size").cast("long")).collect())
    pieces = longs([max(1, held.get(2 * i, 0) * wanted // max(1, total)) for i in range(len(cuts) + 1)])
    rows = rows.withColumn("_piece", F.when(F.col("_cell") % 2 == 0, F.pmod(
        F.xxhash64(tie), F.get(pieces, (F.col("_cell") / 2).cast("int")))).otherwise(0))
    place = ["_cell", "_piece"]
    before = W.orderBy(*place).rowsBetween(W.unboundedPreceding, -1)
    starts = rows.groupBy(*place).agg(F.sum("_size").alias("_size"), F.count("*").alias("_n"))
    starts = starts.select(*place, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_from"),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    order = W.partitionBy(*place).orderBy("_key", tie, "_size")
    middle = (F.col("_from") + F.sum("_size").over(order.rowsBetween(W.unboundedPreceding, 0))
              - F.col("_size") / 2)
    placed = rows.join(starts, place).select(
        *rows.columns, F.least(F.lit(shards - 1), F.floor(middle * shards / max(1, total)))
        .cast("int").alias("shard"),
        (F.col("_first") + F.row_number().over(order)).alias("_row"))
    placed = stored(placed.drop("_key", "_size", *place), "placed")
    firsts = placed.groupBy("shard").agg(F.min("_row").alias("_start"))
    return (placed.join(firsts, "shard").withColumn("slot", F.col("_row") - F.col("_start"))
            .drop("_row", "_start"))


def write_shards(rows: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write sharded rows as one folder of Parquet files for each shard."""
    part = F.floor(F.col("slot") / rows_per_file)
    (rows.repartition("shard", part).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))

