"""Mixing sources to target weights by a minimum-cost flow.

Documents may belong to several sources.  They are counted by membership
pattern; then words flow from patterns to the quotas of their sources.  Each
further repetition of a pattern's documents costs more than the one before,
so nothing is repeated while fresh text is left.  The flow network has one
node for each pattern and source and is solved on the driver; choosing the
documents runs on Spark.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from crease.llm.storage import stored

MOST_COPIES = 2
FILL_ROUNDS = 4
_BIN_BITS = 12


def quotas(sizes: dict, weights: dict, total: float, most: float = MOST_COPIES) -> dict:
    """Share ``total`` by weight; no source gets over ``most`` times its size,
    and what is over goes to the others by weight."""
    out, free = {}, {s for s in sizes if weights[s] > 0}
    while free:
        unit = max(0.0, total - sum(out.values())) / sum(weights[s] for s in free)
        full = {s for s in free if unit * weights[s] >= most * sizes[s]}
        if not full:
            return {s: out.get(s, unit * weights[s] if s in free else 0.0) for s in sizes}
        out |= {s: float(most * sizes[s]) for s in full}
        free -= full
    return {s: out.get(s, 0.0) for s in sizes}


def route(patterns: list[tuple[tuple, int]], wanted: dict, most: int = MOST_COPIES) -> list[int]:
    """Words to take from each (sources, size) pattern so that the sources'
    quotas are met as far as possible with the fewest repetitions."""
    first = 1 + len(patterns)
    place = {s: first + i for i, s in enumerate(wanted)}
    end = first + len(place)
    graph: list[list[list]] = [[] for _ in range(end + 1)]

    def edge(a: int, b: int, room: int, cost: int) -> None:
        graph[a].append([b, room, cost, len(graph[b])])
        graph[b].append([a, 0, -cost, len(graph[a]) - 1])

    for i, (sources, size) in enumerate(patterns):
        for copy in range(most):
            edge(0, 1 + i, size, copy)
        for s in sources:
            edge(1 + i, place[s], most * size, 0)
    for s, node in place.items():
        edge(node, end, round(wanted[s]), 0)
    while True:
        cost, via, queue = {0: 0}, {}, deque([0])
        while queue:
            a = queue.popleft()
            for k, (b, room, price, _) in enumerate(graph[a]):
                if room and cost[a] + price < cost.get(b, 1 << 60):
                    cost[b], via[b] = cost[a] + price, (a, k)
                    queue.append(b)
        if end not in via:
            return [sum(room for b, room, _, _ in graph[1 + i] if b == 0)
                    for i in range(len(patterns))]
        path, node = [], end
        while node:
            path.append(via[node])
            node = via[node][0]
        room = min(graph[a][k][1] for a, k in path)
        for a, k in path:
            graph[a][k][1] -= room
            b, back = graph[a][k][0], graph[a][k][3]
            graph[b][back][1] += room


def mix_sources(docs: DataFrame, id_col: str, size_col: str, sources_col: str,
                weigh, share: float = 1.5, seed: int = 17) -> tuple[DataFrame, dict]:
    """How many copies of each document a mix takes.

    ``sources_col`` is an array of source names (null is a source like any
    other); ``weigh`` gives the weights for the list of sources in code-point
    order, null last.  The mix takes ``share`` times the total size.

    Returns the rows ``(id, size, sources, copies)`` and, for each source, its
    (size, target).  Every document of a pattern is taken equally often, and
    some of them, in an order fixed by ``seed``, once more; the last gap is
    filled with the documents that fit it best.  A null size counts as 0.
    Rows of one id are taken alike.  Two runs give the same mix.
    """
    rows = stored(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("size"),
        F.array_sort(F.array_distinct(sources_col)).alias("sources")), "sizes")
    found = [(tuple(r["sources"]), r["n"]) for r in rows.groupBy("sources").agg(
        F.sum("size").alias("n")).collect()]
    found.sort(key=lambda p: [(s is None, s or "") for s in p[0]])
    names = sorted({s for p, _ in found for s in p}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(n for p, n in found if s in p) for s in names}
    targets = quotas(sizes, dict(zip(names, weigh(names))), share * sum(n for _, n in found))
    flow = route(found, targets)
    taken = [(list(p), i, f // n if n else 0, f % n if n else 0)
             for i, ((p, n), f) in enumerate(zip(found, flow))]
    plan = docs.sparkSession.createDataFrame(
        taken, "sources array<string>, pattern int, base long, rest long")
    rows = rows.join(plan, "sources").withColumn(
        "draw", F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 52)))
    rows = rows.withColumn("bin", F.shiftright("draw", 52 - _BIN_BITS))
    bins = rows.groupBy("pattern", "bin").agg(F.sum("size").alias("n"))
    upto = W.partitionBy("pattern").orderBy("bin")
    bins = bins.select("pattern", "bin", (F.sum("n").over(upto) - F.col("n")).alias("before"),
                       F.sum("n").over(upto).alias("after"))
    rows = stored(rows.join(bins, ["pattern", "bin"]), "draws")
    order = W.partitionBy("pattern").orderBy("draw", "id").rowsBetween(W.unboundedPreceding, 0)
    split = F.col("after") > F.col("rest")
    edge = (rows.where(split & (F.col("before") < F.col("rest")))
            .withColumn("more", F.col("before") + F.sum("size").over(order) <= F.col("rest")))
    rows = stored(rows.where(~split).withColumn("more", F.lit(True)).unionByName(edge).unionByName(
        rows.where(split & (F.col("before") >= F.col("rest"))).withColumn("more", F.lit(False))),
        "drawn")
    return _filled(rows), {s: (sizes[s], targets[s]) for s in names}


def _filled(rows: DataFrame) -> DataFrame:
    """Fill what each pattern lacks with the largest documents that fit."""
    gaps = {r["pattern"]: r["gap"] for r in rows.groupBy("pattern").agg(
        (F.first("rest") - F.sum(F.when(F.col("more"), F.col("size")).otherwise(0))).alias("gap"))
        .collect()}
    extra: list[tuple[int, int]] = []
    for _ in range(FILL_ROUNDS):
        if not any(gaps.values()):
            break
        room = F.array(*(F.lit(max(0, gaps.get(i, 0))) for i in range(max(gaps) + 1)))
        fits = rows.where(~F.col("more") & (F.col("size") > 0)
                          & (F.col("size") <= F.get(room, F.col("pattern"))))
        if extra:
            fits = fits.where(~F.col("id").isin([i for _, i in extra]))
        best = fits.groupBy("pattern").agg(F.max(F.struct("size", "id")).alias("b")).collect()
        for r in best:
            gaps[r["pattern"]] -= r["b"]["size"]
            extra.append((r["pattern"], r["b"]["id"]))
    more = F.col("more")
    if extra:
        more = more | F.coalesce(F.col("id").isin([i for _, i in extra]), F.lit(False))
    return rows.select("id", "size", "sources", (F.col("base") + more.cast("long")).alias("copies"))
