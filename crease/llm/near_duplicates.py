"""Near-duplicate documents by a multi-index join of MinHash signatures.

Two documents are linked when the Jaccard similarity of their word-shingle
sets reaches a threshold; linked documents form groups.

* A document's signature holds ``POSITIONS`` MinHash values of 16 bits.  Sets
  at the threshold differ in a known number of positions on average;
  ``signature_distance`` gives the distance that they exceed once in 100,000
  pairs.
* By the pigeonhole principle, signatures within that distance r agree but
  for one position in at least one of r//2 + 1 chunks.  So every document is
  filed under each chunk with each of its positions left out: all pairs
  within the distance share a key.
* All documents of a key are gathered around its smallest id.  Within such a
  family, similarities are computed exactly on the full shingle sets, in
  blocks of bounded size, and each block returns only which documents hang
  together.  Pairs are never written out, and documents with equal sets are
  one member.
* In a family of several blocks, all members are compared with the first
  document, and only those that are not linked with it with the rest.  So the
  comparisons of many near copies of a text grow with their number.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.blockpairs import BLOCK_ROWS, SALTS, in_blocks, in_tasks, with_group_value
from crease.llm.components import connected_components
from crease.llm.storage import stored
from crease.llm.textarrays import blocks, list_array, mix, shingle_sets

POSITIONS = 40
POSITION_BITS = 16
MISS_RATE = 1e-5
#: Most rows of the bitmap of compared documents: 16 MB.
MARKS = 1 << 20
_COLUMNS = 4096
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def signature_distance(percent: int) -> int:
    """Positions in which the signatures of two sets of ``percent`` percent
    similarity differ at most, but for a share of ``MISS_RATE``."""
    p, tail, r = 1 - percent / 100, 1.0, -1
    while tail > MISS_RATE:
        r += 1
        tail -= comb(POSITIONS, r) * p**r * (1 - p)**(POSITIONS - r)
    return r


def chunk_keys(signatures: np.ndarray, distance: int) -> np.ndarray:
    """One key for every chunk of a signature and position left out of it."""
    keys = []
    for k, chunk in enumerate(np.array_split(np.arange(POSITIONS), distance // 2 + 1)):
        parts = [mix(signatures[:, i] + np.uint64(i << POSITION_BITS)) for i in chunk]
        total = sum(parts[1:], parts[0])
        keys += [mix(total - part + np.uint64(64 * k + i)) for i, part in enumerate(parts)]
    return np.stack(keys, axis=1)


def _signed(texts: Column, words: int, percent: int) -> Column:
    """Set size, 128-bit hash of the set and signature keys of each text."""
    distance = signature_distance(percent)
    factors = mix(np.arange(1, POSITIONS + 1, dtype=np.uint64)) | np.uint64(1)
    shift = np.uint64(64 - POSITION_BITS)

    @F.arrow_udf("n long, set_a long, set_b long, keys array<long>")
    def signed(texts: pa.Array) -> pa.Array:
        out = []
        for data, offsets in blocks(texts):
            values, firsts = shingle_sets(data, offsets, words)
            sizes = np.diff(firsts)
            full = sizes > 0
            starts = firsts[:-1][full]
            sums = np.zeros((2, len(sizes)), np.uint64)
            keys = np.zeros((0, POSITIONS), np.uint64)
            if len(starts):
                for k in (0, 1):
                    sums[k, full] = np.add.reduceat(mix(values + np.uint64(k)), starts)
                keys = chunk_keys(np.stack(
                    [np.minimum.reduceat(values * f, starts) * _SPREAD >> shift
                     for f in factors], axis=1), distance)
            at = np.concatenate([[0], np.cumsum(full * POSITIONS)])
            out.append(pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(sums[0].view(np.int64)),
                 pa.array(sums[1].view(np.int64)),
                 list_array(keys.ravel().view(np.int64), at, pa.int64())],
                ["n", "set_a", "set_b", "keys"]))
        return pa.concat_arrays(out)

    return signed(texts)


def _flat_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingle sets of all texts, one after the other, and where each begins."""
    values, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for data, offsets in blocks(texts):
        found, firsts = shingle_sets(data, offsets, words)
        values.append(found)
        sizes.append(np.diff(firsts))
    return np.concatenate(values), np.cumsum(np.concatenate(sizes))


def intersections(left: np.ndarray, left_at: np.ndarray, right: np.ndarray,
                  right_at: np.ndarray) -> np.ndarray:
    """Number of common values of each left and each right set, given flat."""
    n, m = len(left_at) - 1, len(right_at) - 1
    _, column = np.unique(np.concatenate([left, right]), return_inverse=True)
    row = [np.repeat(np.arange(len(at) - 1), np.diff(at)) for at in (left_at, right_at)]
    column = [column[:len(left)], column[len(left):]]
    width = max((int(c.max(initial=-1)) for c in column)) + 1
    shared = np.logical_and(*(np.bincount(c, minlength=width) > 0 for c in column))
    place = np.cumsum(shared) - 1
    keep = [shared[c] for c in column]
    row, column = [r[k] for r, k in zip(row, keep)], [place[c[k]] for c, k in zip(column, keep)]
    order = [np.argsort(c, kind="stable") for c in column]
    row, column = [r[o] for r, o in zip(row, order)], [c[o] for c, o in zip(column, order)]
    common = np.zeros((n, m), np.float32)
    for first in range(0, int(shared.sum()), _COLUMNS):
        sides = []
        for r, c, rows in zip(row, column, (n, m)):
            a, b = np.searchsorted(c, [first, first + _COLUMNS])
            side = np.zeros((rows, _COLUMNS), np.float32)
            side[r[a:b], c[a:b] - first] = 1
            sides.append(side)
        common += sides[0] @ sides[1].T
    return common


def hang_together(rows: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
    """Smallest index reachable from each of ``n`` nodes over the given links."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, rows, label[columns])
        np.minimum.at(new, columns, label[rows])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _family_links(words: int, percent: int):
    """Links within the families of one task; see ``_linked``."""
    def links(table: pa.Table) -> pa.Table:
        flat, firsts = _flat_sets(table["text"], words)
        order = pc.sort_indices(table, [(c, "ascending") for c in ("family", "left", "right", "id")])
        family, left, right, block, ids = (table[c].to_numpy()[order] for c in
                                           ("family", "left", "right", "block", "id"))
        starts, lengths = firsts[:-1][order], np.diff(firsts)[order]
        new = (np.diff(family) != 0) | (np.diff(left) != 0) | (np.diff(right) != 0)
        cuts = np.concatenate([[0], np.flatnonzero(new) + 1, [len(ids)]])
        found = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            sides = [a + np.flatnonzero(block[a:b] == k) for k in (left[a], right[a])]
            if not all(map(len, sides)):
                continue
            sets = []
            for side in sides:
                sizes = lengths[side]
                ends = np.cumsum(sizes)
                take = np.arange(ends[-1]) + np.repeat(starts[side] - ends + sizes, sizes)
                sets += [flat[take], np.concatenate([[0], ends])]
            common = intersections(*sets)
            union = np.diff(sets[1])[:, None] + np.diff(sets[3])[None, :] - common
            x, y = np.nonzero(100 * common.astype(np.int64) >= percent * union.astype(np.int64))
            x, y = sides[0][x] - a, sides[1][y] - a
            root = hang_together(x, y, b - a)
            linked = np.flatnonzero(root != np.arange(b - a))
            found.append(np.stack([ids[a + linked], ids[a + root[linked]]]))
        found = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": found[0], "b": found[1]})

    return links


def _most_others_left_out(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``texts`` without most of those whose id is not among ``ids``.

    The ids are marked in a bitmap of ``64 * MARKS`` hashes, which has at most
    ``MARKS`` rows and so can be broadcast.  It spares the shuffle of texts
    that are not compared; the more ids there are, the more others pass.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(64 * MARKS))
    marks = ids.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("mark")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(place & 63 AS INT))")).alias("bits"))
    return (texts.withColumn("place", place).withColumn("mark", F.shiftright("place", 6))
            .join(F.broadcast(marks), "mark")
            .where(F.getbit("bits", F.col("place").bitwiseAND(F.lit(63)).cast("int")) == 1)
            .select(texts.columns))


def _links(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join all members of ``left`` and ``right`` blocks that
    their similarities join."""
    # A semi join with the ids here would be planned before the bitmap and shuffle all texts.
    compared = _most_others_left_out(texts, pairs.select("id").distinct()).dropDuplicates(["id"])
    tasks = in_tasks(pairs, ["family"], pairs.count())
    return tasks.join(compared, "id").groupBy("task").applyInArrow(
        _family_links(words, percent), "a long, b long")


def with_first(members: DataFrame) -> DataFrame:
    """The comparisons of a family's members with its first document, or with
    each other if the family has one block."""
    several, first = F.col("n_blocks") > 1, F.col("id") == F.col("family")
    own = F.array("block")
    return (members.withColumn("right", F.explode(F.when(
                several & first, F.sequence(F.lit(0), F.col("n_blocks") - 1)).otherwise(own)))
            .withColumn("left", F.when(several, -1).otherwise(0))
            .withColumn("block", F.when(several & first, -1).otherwise(F.col("block"))))


def with_others(members: DataFrame, apart: DataFrame) -> DataFrame:
    """The comparisons of the members ``apart`` with each other and with all
    other members of their family."""
    n_apart = apart.groupBy("family").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("n_apart"))
    rows = with_group_value(members, n_apart, ["family"], "inner").join(
        apart.withColumn("apart", F.lit(True)), ["family", "id"], "left")
    block = F.when(F.col("apart"), F.pmod(F.xxhash64("id"), "n_apart").cast("int")).otherwise(
        F.col("n_apart") + F.col("block"))
    last = F.col("n_apart") - 1 + F.when(F.col("apart"), F.col("n_blocks")).otherwise(0)
    return (rows.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
            .withColumn("left", F.least("block", "other"))
            .withColumn("right", F.greatest("block", "other")))


def _linked(families: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between members of the same family that join all that
    their similarities join."""
    members = in_blocks(families, ["family"])
    links = stored(_links(with_first(members), texts, words, percent), "links_with_first")
    large = members.where("n_blocks > 1")
    apart = stored(large.where("id != family").join(
        links, (F.col("id") == F.col("a")) & (F.col("family") == F.col("b")), "left_anti")
        .select("family", "id"), "apart")
    if apart.isEmpty():
        return links
    return links.union(_links(with_others(large, apart), texts, words, percent))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document.

    ``words`` is the length of a shingle and ``percent`` the least Jaccard
    similarity of linked documents.  Returns, for every row of ``docs``, the
    id, ``n_shingles`` (distinct shingles), ``component_id`` (the smallest id
    in its group) and ``kept`` (whether it is that one).

    A null or empty text has no shingles and is linked with nothing, as is a
    row without id (its component is null).  Rows that repeat an id get the
    same answer each.  Other columns of ``docs`` don't matter.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(texts.select("id", _signed(F.col("text"), words, percent).alias("s"))
                    .select("id", "s.*"), "signed")
    same = ["n", "set_a", "set_b"]
    first = stored(signed.where("n > 0 AND id IS NOT NULL").groupBy(*same)
                   .agg(F.min_by("keys", "id").alias("keys"), F.min("id").alias("first"),
                        F.count("*").alias("rows")), "first")
    keys = first.select(F.col("first").alias("id"), F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("family"), F.max("id").alias("last"))
    families = stored(keys.join(shared.where("family < last"), "key")
                      .select("family", "id").distinct(), "families")
    groups = connected_components(_linked(families, texts, words, percent))
    of_set = first.join(groups, first["first"] == groups["node"], "left").select(
        *same, "rows", F.coalesce("component", "first").alias("component"))
    # The rows of a text with very many copies are dealt to many tasks, each of
    # which gets its component; the second join then leaves them where they are.
    salts = F.sequence(F.lit(1).cast("long"), F.lit(SALTS).cast("long"))
    often = of_set.where(F.col("rows") > BLOCK_ROWS).select(
        *same, F.explode(salts).alias("salt"), F.col("component").alias("often"))
    rows = signed.select("id", *same, (F.pmod(F.xxhash64("id"), F.lit(SALTS)) + 1).alias("salt")).join(
        often, [*same, "salt"], "left")
    rows = rows.withColumn("salt", F.when(F.col("often").isNull(), 0).otherwise(F.col("salt")))
    others = of_set.select(*same, F.lit(0).cast("long").alias("salt"), "component")
    return (rows.join(others, [*same, "salt"], "left")
            .withColumn("component_id", F.coalesce("often", "component"))
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))
