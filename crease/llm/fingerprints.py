"""Document fingerprints: the smallest hashes of a text's word shingles.

A sketch is the ascending list of the ``size`` smallest shingle hashes.  The
sketch of a union is the smallest hashes of both sketches, so sketches of
parts merge exactly.  From two sketches follow estimates of resemblance
(Jaccard similarity), containment and the number of distinct shingles; for
texts of no more than ``size`` shingles they are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from crease.llm.sharding import range_index, splitters
from crease.llm.textarrays import SHINGLE_BITS, blocks, list_array, shingle_sets

SKETCH_SIZE = 256
SHINGLE_WORDS = 5
#: Bytes of text in a range of ids, which comes to Python at once.
CELL_BYTES = 4 << 20
MOST_CELLS = 16_384
#: Rows whose texts are compared at once.
COMPARED_ROWS = 256


def _smallest(texts: pa.Array, size: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The sketches of texts one after the other, and where each begins."""
    found, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for data, offsets in blocks(texts):
        values, firsts = shingle_sets(data, offsets, words)
        n = np.diff(firsts)
        found.append(values[np.arange(len(values)) - np.repeat(firsts[:-1], n) < size])
        sizes.append(np.minimum(n, size))
    return np.concatenate(found), np.cumsum(np.concatenate(sizes))


def sketch(text: Column, size: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> Column:
    """The sketch of a text; that of a null or blank text is empty."""
    @F.arrow_udf("array<long>")
    def smallest(texts: pa.Array) -> pa.Array:
        return list_array(*_smallest(texts, size, words), pa.int64())

    return smallest(text)


def merged(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def merge_sketches(rows: DataFrame, group: list[str], column: str,
                   size: int = SKETCH_SIZE) -> DataFrame:
    """One sketch for each group of rows.

    Spark cuts every task's rows to the smallest ``size`` hashes of each group
    before the shuffle, so a large group isn't gathered in one task."""
    hashes = rows.select(*group, F.explode(column).alias("_hash"))
    first = W.partitionBy(*group).orderBy("_hash")
    return (hashes.distinct().withColumn("_rank", F.row_number().over(first))
            .where(F.col("_rank") <= size).groupBy(*group)
            .agg(F.array_sort(F.collect_list("_hash")).alias(column)))


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity; 1 for two empty sketches."""
    union = merged(a, b, size)
    both = F.size(F.array_intersect(F.array_intersect(union, a), b))
    return F.when(F.size(union) == 0, 1.0).otherwise(both / F.size(union))


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = F.element_at(a, -1) / float(1 << SHINGLE_BITS)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of a's shingles that b holds; 1 if a is empty."""
    both = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.least(F.lit(1.0), both / distinct_shingles(a, size)))


def encoded(a: Column) -> Column:
    """A sketch as text: 13 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda x: F.lower(F.lpad(F.hex(x), 13, "0"))), "")


def _encoded(values: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """``encoded`` for sketches one after the other."""
    digits = np.frombuffer(values.astype(">u8").tobytes().hex().encode(), np.uint8)
    digits = np.ascontiguousarray(digits.reshape(-1, 16)[:, 3:])
    return pa.StringArray.from_buffers(len(firsts) - 1, pa.py_buffer((firsts * 13).astype(np.int32)),
                                       pa.py_buffer(digits))


def _resemblances(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], size: int) -> np.ndarray:
    """``resemblance`` for sketches one after the other."""
    edges = np.arange(len(a[1]), dtype=np.uint64)
    keyed = np.concatenate([np.repeat(edges[:-1] << np.uint64(SHINGLE_BITS), np.diff(firsts)) | values
                            for values, firsts in (a, b)])
    union, times = np.unique(keyed, return_counts=True)
    row = (union >> np.uint64(SHINGLE_BITS)).astype(np.int64)
    firsts = np.searchsorted(row, edges)
    both = (times == 2) & (np.arange(len(union)) - firsts[row] < size)
    sizes = np.minimum(np.diff(firsts), size)
    return np.where(sizes == 0, 1.0, np.bincount(row[both], minlength=len(sizes)) / np.maximum(sizes, 1))


def compared(rows: DataFrame, text: str, others: list[str], wanted: list[str] | None = None,
             group: str | None = None) -> DataFrame:
    """``rows`` with ``<column>_fingerprint`` for every named text column and, for
    each of ``others``, ``near_<column>``: how alike it is to ``text``.

    Only the columns in ``wanted`` are returned, if given.  Rows come to Python in
    batches, which never hold rows of two ``group`` values: groups of a few
    megabytes keep memory low.  Sketches are made and dropped for a few rows at a
    time, as they can take more memory than the texts."""
    columns = [text, *others]
    added = StructType([*(StructField(f"{c}_fingerprint", StringType()) for c in columns),
                        *(StructField(f"near_{c}", DoubleType()) for c in others)])
    schema = StructType([f for f in [*rows.schema, *added] if wanted is None or f.name in wanted])
    names = schema.names

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), COMPARED_ROWS):
                part = batch.slice(first, COMPARED_ROWS)
                found = {c: _smallest(part[c], SKETCH_SIZE, SHINGLE_WORDS) for c in columns}
                values = dict(zip(part.schema.names, part.columns))
                values |= {f"{c}_fingerprint": _encoded(*found[c]) for c in columns if f"{c}_fingerprint" in names}
                values |= {f"near_{c}": pa.array(_resemblances(found[text], found[c], SKETCH_SIZE)) for c in others}
                yield pa.RecordBatch.from_arrays([values[name] for name in names], names)

    return rows.groupBy(group).applyInArrow(compare, schema) if group else rows.mapInArrow(compare, schema)


def with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id and text of each row, with ``next_text``, the text of the row with
    the next higher id; the last row is followed by the first.  ``cell`` is the
    row's range of ids.

    Rows are cut into ranges of about ``CELL_BYTES`` of text (more if there would
    be over ``MOST_CELLS`` of them), and the first row
    of each range is also put at the end of the range before it.  So texts
    are shuffled once and no task orders the whole table.  Null ids come
    first, and rows of equal id are ordered by text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.coalesce(F.col("id").cast("long"), F.lit(-(1 << 63))))
    sizes = rows.select("key", (F.octet_length("text") + 1).cast("long").alias("size"))
    total = int(sizes.agg(F.sum("size")).first()[0] or 0)
    cells = min(MOST_CELLS, total // CELL_BYTES)
    cuts = splitters(sizes, "key", "size", "key", cells, total) if cells > 1 else []
    rows = rows.withColumn("cell", range_index(F.col("key"), cuts))
    firsts = sorted((r["key"], r["cell"]) for r in rows.groupBy("cell").agg(F.min("key").alias("key"))
                    .collect())
    ends = docs.sparkSession.createDataFrame(
        [(key, firsts[i - 1][1]) for i, (key, _) in enumerate(firsts)], "key long, before int")
    # One row of two numbers for each range of texts, so it can be broadcast.
    both = rows.join(F.broadcast(ends), "key", "left").select("id", "text", "key", F.explode(F.when(
        F.col("before").isNull(), F.array(F.struct(F.col("cell"), F.lit(False).alias("again"))))
        .otherwise(F.array(F.struct(F.col("cell"), F.lit(False).alias("again")),
                           F.struct(F.col("before").alias("cell"), F.lit(True).alias("again")))))
        .alias("at")).select("id", "text", "key", "at.*")
    order = W.partitionBy("cell").orderBy("again", "key", "text")
    return (both.withColumn("next_text", F.lead("text").over(order)).where(~F.col("again"))
            .select("id", "text", "next_text", "cell"))
