"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has two columns of node ids; direction, repeats and links of a
    node with itself don't matter, and links with a null end are ignored.
    Returns ``node`` and ``component`` (the smallest id reachable) for every
    node linked with another.  An empty graph gives an empty table.

    Each round hangs all neighbours of a node on the smallest of them, first
    the larger ones, then the smaller ones, until every component is a star.
    That takes a number of rounds logarithmic in the longest path.  The
    smallest neighbour comes from a ``groupBy``, which combines before the
    shuffle, so a node with very many links isn't gathered in one task.
    """
    a, b = links.columns
    edges = stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct(), "links")
    mark = _mark(edges)
    while True:
        both = edges.union(edges.select("component", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
        larger = (both.join(least, "node").where("component > node")
                  .select(F.col("component").alias("node"), F.col("least").alias("component"))
                  .distinct())
        larger = stored(larger, "larger")
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = (larger.join(least, "node").where("component != least")
                   .select(F.col("component").alias("node"), F.col("least").alias("component")))
        edges = stored(smaller.union(least).distinct(), "links")
        before, mark = mark, _mark(edges)
        if mark == before:
            return edges


def _mark(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component")),
                           F.sum(F.xxhash64("component", "node").cast("decimal(20)"))).first())
