"""Hard negatives: for an anchor and each of its positives, the rows of other
labels that score highest among those within a range below the positive.

Every anchor is scored against every row, in blocks of anchors that each task
holds while it reads its rows once.  The ranges of an anchor's positives
overlap, but their upper limits cut the scores into disjoint slots.  Each task
keeps the best few rows of every slot, and so does the merge of the tasks.  The
rows below any upper limit are those of its slot and all lower ones, so one
descending list of the slots answers all ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from crease.llm.storage import stored
from crease.session import scratch_dir

SCALE = 256
#: Vector components of the anchors that a task holds at a time.
BLOCK_VALUES = 1 << 22
PART_ANCHORS, FIRST_ROWS, MOST_ROWS = 1024, 64, 4096  # what is scored at a time
_EXACT = float(1 << 24)  # 32-bit floats add and multiply integers exactly below this
_ANY = np.array([[[-np.inf, np.inf]]])


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Scaled and floored rows of a list column of vectors of one length."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(SCALE * flat).reshape(-1, size)


class Part:
    """Some anchors with vectors of one length, and the best rows so far in each
    of their slots.  Without ``slots``, rows of the anchor's own label count."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
                 slots: np.ndarray | None, k: int) -> None:
        self.ids, self.labels, self.vectors, self.k = ids, labels, vectors, k
        self.same = slots is None
        self.slots = np.broadcast_to(_ANY, (len(ids), 1, 2)) if self.same else slots
        self.norm = np.sqrt((vectors**2).sum(axis=1).max())
        self.least = self.slots[:, :, 0].copy()  # scores that a new row must reach
        self.place, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.seen = 0

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Rows are scored a few at first: these tell what the others must exceed."""
        first = 0
        norm = self.norm * np.sqrt((vectors**2).sum(axis=1).max(initial=0))
        kind = np.float32 if norm < _EXACT else np.float64
        own, vectors = self.vectors.astype(kind), vectors.astype(kind)
        while first < len(ids):
            rows = slice(first, first + min(max(FIRST_ROWS, self.seen), MOST_ROWS))
            score = own @ vectors[rows].T
            fits = self.labels[:, None] == labels[rows]
            fits = fits & (self.ids[:, None] != ids[rows]) if self.same else ~fits
            found = []
            for slot in range(self.slots.shape[1]):
                low, high = self.least[:, slot].astype(kind), self.slots[:, slot, 1].astype(kind)
                anchor, row = np.nonzero(fits & (score >= low[:, None]) & (score <= high[:, None]))
                found.append((anchor * self.slots.shape[1] + slot, ids[rows][row],
                              score[anchor, row].astype(np.int64)))
            self._keep(*(np.concatenate(x) for x in zip((self.place, self.id, self.score), *found)))
            self.seen += len(ids[rows])
            first = rows.stop

    def _keep(self, place: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        if len(place) == len(self.place):
            return
        order = np.lexsort((ids, -score, place))
        place, ids, score = place[order], ids[order], score[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        last = rank == self.k - 1
        self.least.reshape(-1)[place[last]] = score[last]
        self.place, self.id, self.score = (x[rank < self.k] for x in (place, ids, score))

    def found(self) -> pa.RecordBatch:
        anchor, slot = np.divmod(self.place, self.slots.shape[1])
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[anchor]), pa.array(slot.astype(np.int32)), pa.array(self.id),
             pa.array(self.score)], ["anchor", "slot", "id", "score"])


def _best(rows: DataFrame, anchors: list[tuple], k: int) -> DataFrame:
    """The ``k`` best rows of each slot of each anchor, with their ``rank``."""
    held = rows.sparkSession.sparkContext.broadcast(anchors)  # one block, so bounded

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [Part(*(None if x is None else x[i:i + PART_ANCHORS] for x in block), k)
                 for block in held.value for i in range(0, len(block[0]), PART_ANCHORS)]
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                same = batch.take(pa.array(np.flatnonzero(sizes == size)))
                row = (same["id"].to_numpy(), same["label"].to_numpy(), _matrix(same["vector"], size))
                for part in parts:
                    if part.vectors.shape[1] == size:
                        part.add(*row)
        for part in parts:
            yield part.found()

    order = W.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(scan, "anchor long, slot int, id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def _limits(anchors: np.ndarray, found: pa.Table, positives: int, least: int, most: int) -> np.ndarray:
    """(lowest, highest) score of each slot of each anchor, from its positives.
    Scores below a slot's own range lie below those of all better positives."""
    score = np.full((len(anchors), positives), np.iinfo(np.int64).min)
    own = np.isin(found["anchor"].to_numpy(), anchors)
    order = np.argsort(anchors)
    at = order[np.searchsorted(anchors, found["anchor"].to_numpy()[own], sorter=order)]
    score[at, found["rank"].to_numpy()[own] - 1] = found["score"].to_numpy()[own]
    there = score > np.iinfo(np.int64).min
    score = np.where(there, score, 0)
    high = np.where(there, score * most // 100, -np.inf)
    below = np.concatenate([high[:, 1:] + 1, np.full((len(anchors), 1), -np.inf)], axis=1)
    return np.stack([np.maximum(np.where(there, -(-score * least // 100), np.inf), below), high], axis=2)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label", positives: int = 5,
                   negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """Up to ``negatives`` hard negatives for each anchor and positive.

    Scores are inner products of the vectors' components, each multiplied by
    ``SCALE`` and rounded down.  An anchor's ``positives`` are the other rows of
    its label that score highest; a negative has another label and from
    ``least`` to ``most`` percent of the positive's score.  Higher scores come
    first, then smaller ids.  Returns ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without id, label or vector, or with a null or non-finite component,
    take no part.  Only vectors of equal length are compared.  A repeated row is
    a candidate each time it stands there; of anchors that share an id, the one
    with the smallest label and vector counts.  Scores are exact up to 2**53.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).alias("vector"), is_anchor.alias("is_anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
                      & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    anchors = stored(rows.where("is_anchor").groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("of")).select("id", "of.*"), "anchors")
    rows = rows.drop("is_anchor")
    values = anchors.agg(F.sum(F.size("vector"))).first()[0] or 0
    blocks, work = -(-values // BLOCK_VALUES), scratch_dir(spark, "llm")
    near, far = f"{work}/positives", f"{work}/negatives"
    schema = "anchor long, slot int, id long, score long, rank int"
    for path in (near, far):
        spark.createDataFrame([], schema).write.parquet(path)
    for block in range(blocks):
        table = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        sizes = table["vector"].combine_chunks().value_lengths().to_numpy()
        held = []
        for size in np.unique(sizes):
            own = table.take(pa.array(np.flatnonzero(sizes == size))).combine_chunks()
            held.append((own["id"].to_numpy(), own["label"].to_numpy(),
                         _matrix(own["vector"].combine_chunks(), size)))
        best = stored(_best(rows, [(*x, None) for x in held], positives), "best")
        best.write.mode("append").parquet(near)
        found = best.toArrow()
        ranged = [(*x, _limits(x[0], found, positives, least, most)) for x in held]
        _best(rows, ranged, negatives).write.mode("append").parquet(far)
    # At most positives * negatives rows for each anchor.
    listed = spark.read.schema(schema).parquet(far).groupBy("anchor").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("less"), "id", "slot"))).alias("rows"))
    place, lowest = F.col("rank") - 1, F.ceil(F.col("score") * least / 100)
    within = F.slice(F.filter("rows", lambda x: x["slot"] >= place), 1, negatives)
    return (spark.read.schema(schema).parquet(near).join(listed, "anchor")
            .select(F.col("anchor").alias("anchor_id"), F.col("id").alias("positive_id"),
                    F.col("score").alias("positive_score"), F.posexplode(
                        F.filter(within, lambda x: -x["less"] >= lowest)).alias("at", "row"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"),
                    F.col("row.id").alias("negative_id"), "positive_score",
                    (-F.col("row.less")).alias("negative_score")))
