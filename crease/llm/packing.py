"""Packing documents into training sequences by best fit under conflicts.

A sequence (bin) holds a fixed number of words.  Pieces are placed from large
to small, each in the bin that it fills most closely.  Every bin carries two
bitmaps, of its sources and of its duplicate clusters: a piece may not join a
bin that holds a copy of it, nor one that would then mix more than
``MOST_SOURCES`` sources.  The search goes on through the bins in order of
free room until it meets a compatible one.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.storage import stored

CAPACITY = 2048
MOST_SOURCES = 4
TASK_WORDS = 2_000_000
TASK_PIECES = 20_000


def best_fit(sizes, sources, clusters, capacity: int = CAPACITY,
             most_sources: int = MOST_SOURCES) -> list[int]:
    """Bin of each piece; ``sources`` and ``clusters`` are small integers."""
    bins, room, held = [0] * len(sizes), [], []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size, source, cluster = sizes[i], 1 << sources[i], 1 << clusters[i]
        at = bisect_left(room, (size, -1))
        while at < len(room):
            own = held[room[at][1]]
            if not own[1] & cluster and (own[0] | source).bit_count() <= most_sources:
                break
            at += 1
        if at < len(room):
            left, k = room.pop(at)
            held[k][0] |= source
            held[k][1] |= cluster
        else:
            left, k = capacity, len(held)
            held.append([source, cluster])
        bins[i] = k
        if left > size:
            insort(room, (left - size, k))
    return bins


def _packed(capacity: int, most_sources: int):
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("id", "first_word", "n_words")])
        codes = [np.unique(table[c].to_numpy(), return_inverse=True)[1].tolist()
                 for c in ("source", "cluster")]
        sizes = table["n_words"].to_numpy()
        bins = np.array(best_fit(sizes.tolist(), *codes, capacity, most_sources), np.int64)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(sizes[order])
        first = np.concatenate([[True], np.diff(bins[order]) != 0])
        begin = ends - sizes[order]
        begin -= np.maximum.accumulate(np.where(first, begin, 0))
        task = table["task"][0].as_py()
        table = table.take(pa.array(order))
        return pa.table({"id": table["id"], "first_word": table["first_word"],
                         "n_words": table["n_words"], "bin": pa.array(bins[order] + (task << 32)),
                         "offset": pa.array(begin)})

    return pack


def pack_documents(docs: DataFrame, id_col: str, words_col: str, source_col: str,
                   cluster_col: str, capacity: int = CAPACITY,
                   most_sources: int = MOST_SOURCES) -> DataFrame:
    """Where every word of every document goes.

    A document longer than ``capacity`` is cut into pieces.  Returns a row for
    each piece: the id, ``first_word`` and ``n_words`` (its stretch of the
    document), ``bin`` and ``offset`` (where it starts in the sequence).

    Pieces are dealt at random, but the same way on every run, to tasks of
    about ``TASK_WORDS`` words, which pack by themselves; each leaves a few
    unfilled bins at most.  A repeated row is a copy and goes to another bin.
    Documents without words (or null counts) get one row with a null bin.  A
    null source or cluster is a value like any other.
    """
    rows = stored(docs.select(
        F.col(id_col).alias("id"), F.coalesce(words_col, F.lit(0)).cast("long").alias("words"),
        F.xxhash64(source_col).alias("source"), F.xxhash64(cluster_col).alias("cluster")), "sizes")
    total = rows.agg(F.sum("words"), F.count("*")).first()
    tasks = max(1, (total[0] or 0) // TASK_WORDS, total[1] // TASK_PIECES)
    pieces = (rows.where("words > 0")
              .withColumn("first_word", F.explode(F.sequence(
                  F.lit(0), F.col("words") - 1, F.lit(capacity)))))
    pieces = pieces.select(
        "id", "source", "cluster", "first_word",
        F.least(F.lit(capacity), F.col("words") - F.col("first_word")).alias("n_words"),
        F.pmod(F.xxhash64("id", "first_word", F.lit(5)), F.lit(tasks)).alias("task"))
    kind = dict(rows.dtypes)["id"]
    packed = pieces.groupBy("task").applyInArrow(
        _packed(capacity, most_sources),
        f"id {kind}, first_word long, n_words long, bin long, offset long")
    empty = rows.where("words <= 0").selectExpr(
        "id", "0L AS first_word", "0L AS n_words", "CAST(NULL AS LONG) AS bin",
        "CAST(NULL AS LONG) AS offset")
    return packed.unionByName(empty).withColumnRenamed("id", id_col)
