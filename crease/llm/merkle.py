"""A Merkle manifest of a dataset, with an inclusion proof for every row.

Rows are the leaves of one tree for each group (such as a language), and the
roots of the groups are the leaves of a tree of their own.  Neighbours are
hashed in pairs, level by level; a node without a neighbour is hashed alone.
Digests are lower-case hexadecimal text, and what is hashed is their text.

The leaves of a tree are cut into chunks of 2**``CHUNK_LEVELS`` neighbours.  A
chunk works out its part of the tree by itself.  All that the proofs of its
rows need besides are the neighbours of the nodes on the way from its top to
the root.  It asks for the union of these coordinates once, works out the nodes
that its proofs share, and expands the proof of each row on the spot.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from crease.functions.ordering import number_rows
from crease.llm.storage import stored

CHUNK_LEVELS = 12
NODE = "tree long, level int, at long, digest string, n long"
PROOF = T.ArrayType(T.StructType([T.StructField("before", T.BooleanType()),
                                  T.StructField("digest", T.StringType())]))


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row: for each field its size in bytes, a colon and its text,
    or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root to which ``proof`` leads from a leaf."""
    other = lambda step: F.coalesce(step["digest"], F.lit(""))
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.when(
        step["before"], F.concat(other(step), node)).otherwise(F.concat(node, other(step))), 256))


def siblings(proof: Column) -> Column:
    """The digests that a proof holds, from the leaf up."""
    return F.array_compact(F.transform(proof, lambda step: step["digest"]))


def _parents(nodes: np.ndarray) -> np.ndarray:
    """Digests one level up of neighbours of which the first has an even place."""
    text = nodes.tobytes()
    return np.array([sha256(text[i:i + 128]).hexdigest() for i in range(0, len(text), 128)], "S64")


def _levels(n: int) -> int:
    """Levels above ``n`` leaves."""
    return (n - 1).bit_length()


def _tops(rows: DataFrame, levels: int) -> DataFrame:
    """The node at the top of each chunk of leaves."""
    def top(table: pa.Table) -> pa.Table:
        table = table.select(["tree", "at", "n", "leaf"]).sort_by("at")
        tree, at, n = (table[c][0].as_py() for c in ("tree", "at", "n"))
        nodes, level = np.array(table["leaf"].to_pylist(), "S64"), min(levels, _levels(n))
        for _ in range(level):
            nodes = _parents(nodes)
        return pa.table({"tree": [tree], "level": pa.array([level], pa.int32()), "at": [at >> level],
                         "digest": [nodes[0].decode()], "n": [-(-n >> level)]})

    return rows.select("tree", "chunk", "at", "n", "leaf").groupBy("tree", "chunk").applyInArrow(top, NODE)


def _with_parents(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes``, which are one level of each tree, and all nodes above them;
    ``n`` says how many nodes a tree has on their level."""
    def above(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        tree, level, at, n = (table[c][0].as_py() for c in ("tree", "level", "at", "n"))
        digests, out = np.array(table["digest"].to_pylist(), "S64"), []
        for _ in range(min(levels, _levels(n))):
            digests, level, at, n = _parents(digests), level + 1, at // 2, (n + 1) // 2
            out += [{"tree": tree, "level": level, "at": at + i, "digest": d.decode(), "n": n}
                    for i, d in enumerate(digests)]
        return pa.Table.from_pylist(out, pa.schema([
            ("tree", pa.int64()), ("level", pa.int32()), ("at", pa.int64()), ("digest", pa.string()),
            ("n", pa.int64())]))

    every = nodes = stored(nodes, "nodes")
    while (nodes := nodes.where("n > 1")).take(1):
        more = stored(nodes.groupBy("tree", F.shiftright("at", levels)).applyInArrow(above, NODE), "nodes")
        every = every.union(more)
        highest = more.groupBy("tree").agg(F.max("level").alias("level"))
        nodes = more.join(highest, ["tree", "level"]).select(*more.columns)
    return every


def _missing(chunks: DataFrame, levels: int) -> DataFrame:
    """Coordinates of the neighbours of all nodes on the way up from each chunk:
    in its own tree, then, as tree -1, in that of the groups."""
    def path(tree: Column, at: Column, lowest: int, n: Column) -> Column:
        steps = F.sequence(F.lit(lowest), F.greatest(F.lit(lowest), F.length(F.bin(n - 1))))
        return F.transform(steps, lambda level: F.struct(
            tree.alias("tree"), level.alias("level"), F.floor(
                at / F.pow(F.lit(2.0), level - lowest)).cast("long").bitwiseXOR(F.lit(1)).alias("at")))

    own = path(F.col("tree"), F.col("chunk"), levels, F.col("n"))
    groups = path(F.lit(-1).cast("long"), F.col("tree"), 0, F.col("trees"))
    return chunks.select(F.col("tree").alias("of_tree"), "chunk", F.inline(F.concat(own, groups)))


def _expand(schema: T.StructType, levels: int):
    def expand(rows: pa.Table, fetched: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        tree, chunk, n, trees = (rows[c][0].as_py() for c in ("tree", "chunk", "n", "trees"))
        nodes, at = np.array(rows["leaf"].to_pylist(), "S64"), rows["at"].to_numpy()
        place = at - at[0]
        digests, before = [], []
        for _ in range(min(levels, _levels(n))):
            held = np.append(nodes, np.zeros(1, "S64"))  # the last node may have no neighbour
            digests.append(held[np.minimum(place ^ 1, len(nodes))])
            before.append(place % 2 == 1)
            nodes, place = _parents(nodes), place >> 1
        others = {(t, k): d for t, k, d in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "digest")))}
        node = subroot = nodes[0].decode()
        way = [(tree, k, chunk >> k - levels) for k in range(levels, _levels(n))]
        for t, level, place in way + [(-1, k, tree >> k) for k in range(_levels(trees))]:
            other = others.get((t, level), "")
            digests.append(np.full(len(at), other, "S64"))
            before.append(np.full(len(at), place % 2 == 1))
            node = sha256((other + node if place % 2 else node + other).encode()).hexdigest()
            subroot = node if t == tree else subroot
        steps = len(digests)
        flat = np.stack(digests, axis=1).ravel() if steps else np.zeros(0, "S64")
        sides = np.stack(before, axis=1).ravel() if steps else np.zeros(0, bool)
        proof = pa.ListArray.from_arrays(
            pa.array(np.arange(len(at) + 1) * steps, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(sides), pa.array(flat.astype("U64").astype(object), pa.string(), mask=flat == b"")],
                ["before", "digest"]))
        return pa.table([rows["row"], pa.array([subroot] * len(at)), pa.array([node] * len(at)), proof],
                        schema.names)

    return expand


def inclusion_proofs(rows: DataFrame, id_col: str, group_col: str, leaf_col: str,
                     chunk_levels: int = CHUNK_LEVELS) -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` of the whole
    and the ``proof`` that leads from the leaf to the root.

    ``leaf_col`` holds the digests of the rows (see :func:`leaf_digest`).  A
    group's leaves ascend by id, null first, rows of one id by their digest;
    groups ascend by name, null first.  A proof has a step for each level:
    ``digest`` is that of the neighbour, null if there is none, and ``before``
    says whether the neighbour comes first.  A table of one row has an empty
    proof, and its leaf is the root.  Columns called ``subroot``, ``root`` or
    ``proof`` are replaced.  One task orders the groups, which should be no more
    than some millions; rows are never gathered.
    """
    rows = rows.drop("subroot", "root", "proof")
    leaves = stored(rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"),
                                F.col(group_col).alias("name"), F.col(id_col).alias("id"),
                                F.col(leaf_col).alias("leaf")), "leaves")
    leaves = number_rows(leaves, [F.asc_nulls_first("name"), F.asc_nulls_first("id"), F.asc("leaf")], "place")
    trees = leaves.groupBy("name").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    trees = stored(trees.select(
        F.col("name").alias("of"), "first", "n", F.count("*").over(W.partitionBy(F.lit(0))).alias("trees"),
        (F.row_number().over(W.orderBy(F.asc_nulls_first("name"))) - 1).cast("long").alias("tree")), "trees")
    placed = (leaves.join(trees, F.col("name").eqNullSafe(F.col("of")))
              .withColumn("at", F.col("place") - F.col("first"))
              .withColumn("chunk", F.shiftright("at", chunk_levels))
              .select("row", "leaf", "tree", "trees", "n", "at", "chunk"))
    nodes = _with_parents(_tops(placed, chunk_levels), chunk_levels)
    groups = nodes.where("n = 1").select(F.lit(-1).cast("long").alias("tree"), F.lit(0).alias("level"),
                                         F.col("tree").alias("at"), "digest")
    groups = groups.join(trees.select(F.col("tree").alias("at"), F.col("trees").alias("n")), "at")
    nodes = nodes.union(_with_parents(groups.select(*nodes.columns), chunk_levels))
    chunks = trees.select("tree", "n", "trees", F.explode(F.sequence(
        F.lit(0).cast("long"), F.shiftright(F.col("n") - 1, chunk_levels))).alias("chunk"))
    fetched = _missing(chunks, chunk_levels).join(nodes, ["tree", "level", "at"]).select(
        "of_tree", "chunk", "tree", "level", "digest")
    schema = T.StructType([placed.schema["row"], T.StructField("subroot", T.StringType()),
                           T.StructField("root", T.StringType()), T.StructField("proof", PROOF)])
    proved = placed.groupBy("tree", "chunk").cogroup(fetched.groupBy("of_tree", "chunk")).applyInArrow(
        _expand(schema, chunk_levels), schema)
    return proved.select("row.*", "subroot", "root", "proof")
