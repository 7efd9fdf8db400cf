"""Near-duplicate vectors by spherical k-means cells.

The vectors of each label have cells of their own; a label of few vectors is one
cell.  Every vector belongs to the cell of its nearest centroid, and cosines are
computed as blocked matrix products within cells.  Two close vectors can lie
on either side of a border between cells.  A vector's distance to the border
follows from its products with the two centroids, so a vector that a partner
across a border could reach also visits the other cell.  With that rule every
pair at or above the threshold meets in exactly one cell, and the result is
the same as that of comparing all pairs.

Equal vectors are one member with a count.  A task returns, per vector, the
number of its links and where it hangs, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.blockpairs import block_pairs
from crease.llm.components import connected_components
from crease.llm.near_duplicates import hang_together
from crease.llm.storage import stored

CELL_ROWS = 8192
SAMPLE_ROWS = 20_000
MAX_CELLS = 1_000
ROUNDS = 12


def spherical_kmeans(sample: np.ndarray, k: int, rounds: int = ROUNDS) -> np.ndarray:
    """Unit centroids of at most ``k`` cells of the unit rows of ``sample``."""
    centroids = sample[np.random.default_rng(7).permutation(len(sample))[:k]]
    for _ in range(rounds):
        nearest = np.argmax(sample @ centroids.T, axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centroids)
    return centroids


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column of vectors of one length."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _cells(labels: Column, vectors: Column, centroids: dict[tuple[int, int], np.ndarray],
           least_cosine: float) -> Column:
    """Cells in which each vector is compared; its own comes first."""
    reach = np.sqrt(max(0.0, 2 - 2 * least_cosine)) + 1e-9

    @F.arrow_udf("array<int>")
    def cells(labels: pa.Array, vectors: pa.Array) -> pa.Array:
        out = np.empty(len(vectors), object)
        out[:] = [[0]] * len(vectors)
        sizes, labels = vectors.value_lengths().to_numpy(), labels.to_numpy()
        for (label, size), own in centroids.items():
            rows = np.flatnonzero((sizes == size) & (labels == label))
            if not len(rows):
                continue
            apart = np.linalg.norm(own[:, None] - own[None], axis=2)
            x = _matrix(vectors.take(pa.array(rows)))
            near = x / np.linalg.norm(x, axis=1, keepdims=True) @ own.T
            home = np.argmax(near, axis=1)
            gap = near[np.arange(len(x)), home][:, None] - near
            visits = (gap <= reach * apart[home]) & (np.arange(len(own)) < home[:, None])
            for row, h, v in zip(rows, home, visits):
                out[row] = [int(h), *np.flatnonzero(v).tolist()]
        return pa.array(out.tolist(), pa.list_(pa.int32()))

    return cells(labels, vectors)


def _cell_links(least_cosine: float):
    group = ["label", "size", "cell", "left", "right"]

    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in [*group, "id"]]).combine_chunks()
        columns = [table[c].to_numpy() for c in group]
        ids, block, visits, copies = (table[c].to_numpy() for c in
                                      ("id", "block", "visits", "copies"))
        new = np.logical_or.reduce([np.diff(c) != 0 for c in columns])
        cuts = np.concatenate([[0], np.flatnonzero(new) + 1, [len(ids)]])
        out = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            x = _matrix(table["vector"].slice(a, b - a).combine_chunks())
            left, right = (np.flatnonzero(block[a:b] == c[a]) for c in columns[3:])
            norms = np.linalg.norm(x, axis=1)
            close = x[left] @ x[right].T >= least_cosine * np.outer(norms[left], norms[right])
            close &= ~np.outer(visits[a:b][left], visits[a:b][right])
            if columns[3][a] == columns[4][a]:
                close = np.triu(close, 1)
            i, j = np.nonzero(close)
            i, j = left[i], right[j]
            root = hang_together(i, j, b - a)
            n = (np.bincount(i, copies[a:b][j], b - a) + np.bincount(j, copies[a:b][i], b - a))
            linked = np.flatnonzero(n)
            out.append(np.stack([ids[a + linked], ids[a + root[linked]],
                                 n[linked].astype(np.int64)]))
        out = np.concatenate(out, axis=1)
        return pa.table({"id": out[0], "root": out[1], "n": out[2]})

    return links


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label",
                           least_cosine: float = 0.98) -> DataFrame:
    """Links and group of every vector among those of the same label.

    Returns, for every row, the id, ``n_links`` (other vectors whose cosine
    with it is at least ``least_cosine``), ``component_id`` (the smallest id
    reachable over links) and ``kept`` (whether it is that one).

    A vector that is null, empty or zero, or holds a null or non-finite
    component, is linked with nothing, as is a row without label or id.  Only
    vectors of equal length are compared.  The centroids are fitted to at most
    ``SAMPLE_ROWS`` vectors of each label; they decide the speed, not the result.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.withColumn("usable", F.coalesce(
        F.col("id").isNotNull() & F.col("label").isNotNull() & finite
        & F.exists("vector", lambda x: x != 0), F.lit(False)))
    same = ["label", "vector"]
    members = stored(rows.where("usable").groupBy(*same).agg(
        F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("size", F.size("vector")), "vectors")
    centroids = {}
    large = members.groupBy("label", "size").count().where(F.col("count") > CELL_ROWS)
    for label, size, n in large.collect():
        sample = (members.where((F.col("label") == label) & (F.col("size") == size))
                  .orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toArrow())
        x = _matrix(sample["vector"].combine_chunks())
        centroids[label, size] = spherical_kmeans(x / np.linalg.norm(x, axis=1, keepdims=True),
                                                  min(-(-n // CELL_ROWS), MAX_CELLS))
    placed = (members.withColumn("cells", _cells(F.col("label"), F.col("vector"), centroids, least_cosine))
              .select("*", F.posexplode("cells").alias("at", "cell"))
              .withColumn("visits", F.col("at") > 0).drop("at", "cells"))
    found = stored(block_pairs(stored(placed, "cells"), ["label", "size", "cell"]).groupBy("task")
                   .applyInArrow(_cell_links(least_cosine), "id long, root long, n long"), "found")
    groups = connected_components(found.select("id", "root"))
    linked = found.groupBy("id").agg(F.sum("n").alias("n"))
    of_vector = (members.join(linked, "id", "left")
                 .join(groups, F.col("id") == F.col("node"), "left")
                 .select(*same, F.lit(True).alias("usable"),
                         (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "id").alias("component_id")))
    return (rows.join(of_vector, [*same, "usable"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))
