"""Corpus operators against brute force on small tables made up for the test."""

from __future__ import annotations

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crease.llm import (blockpairs, fingerprints, main_text, near_duplicates, packing, partial_matching,
                        quality, sharding, source_mix, toxicity, vector_duplicates)

SCHEMA = "doc_id long, text string, source string"


def texts(n: int = 60) -> list[tuple]:
    """Random texts with near copies, a copy, short ones, an empty and a null one."""
    draw = np.random.default_rng(1)
    rows = []
    for i in range(n):
        words = [f"w{k}" for k in draw.integers(0, 400, 60)]
        if i % 3 and rows:
            words = rows[-1][1].split()
            words[draw.integers(len(words))] = f"new{i}"
        rows.append((i, " ".join(words), f"s{i % 3}"))
    return [*rows, (n, rows[0][1], None), (n + 1, "", "s0"), (n + 2, None, "s1"), (n + 3, "One two", "s2"),
            (n + 4, "one  TWO", "s2")]


def shingles(text: str | None, size: int) -> set:
    words = (text or "").lower().split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


@pytest.mark.parametrize("block_rows", [1024, 8])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(blockpairs, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block_rows)
    rows = texts() + [(200 + i, "many copies of one text", "s0") for i in range(20)]
    base = rows[0][1].split()  # a family of several blocks
    rows += [(100 + i, " ".join([*base[:i], f"other{i}", *base[i + 1:]]), "s0") for i in range(50)]
    for i in range(40):  # a chain, most of whose documents are not like its first
        base[i % 59 + 1] = f"step{i}"
        rows.append((300 + i, " ".join(base), "s0"))
    sets = {i: shingles(t, 3) for i, t, _ in rows}
    ids = sorted(sets)
    close = np.array([[bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])
                       for j in ids] for i in ids]) | np.eye(len(ids), dtype=bool)
    group = {i: ids[c] for i, c in zip(ids, smallest_reachable(close))}
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), words=3,
                                                  percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert fingerprints.with_next(none, "doc_id", "text").count() == 0
    sized = none.withColumn("n", F.lit(1).cast("long"))
    assert sharding.shard_rows(sized, 4, "doc_id", "n", "doc_id").count() == 0
    assert packing.pack_documents(sized, "doc_id", "n", "source", "text").count() == 0


def smallest_reachable(close: np.ndarray) -> list[int]:
    group = np.arange(len(close))
    for _ in group:
        group = np.where(close, group, len(close)).min(axis=1)
    return group.tolist()


@pytest.mark.parametrize("cell_rows, block_rows", [(8192, 1024), (60, 16)])
def test_vectors_match_all_pairs(spark, monkeypatch, cell_rows, block_rows):
    monkeypatch.setattr(vector_duplicates, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(blockpairs, "BLOCK_ROWS", block_rows)
    draw, n = np.random.default_rng(2), 600
    x = draw.normal(size=(n, 6))
    x[n // 2:] = x[:n // 2] + draw.normal(size=(n // 2, 6)) * 0.15
    x[:90] = x[0] + draw.normal(size=(90, 6)) * 0.1  # a large group
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    rows += [(n, None, 0), (n + 1, [0.0] * 6, 0), (n + 2, [float("nan")] * 6, 1), (n + 3, x[0].tolist(), None)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (np.arange(n)[:, None] % 2 == np.arange(n) % 2)
    found = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        **{i: (int(close[i].sum()) - 1, c) for i, c in enumerate(smallest_reachable(close))},
        **{i: (0, i) for i in range(n, n + 4)}}


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = [(i, 7 if i % 3 == 0 else i * 977 % 1000, 1 + i % 50) for i in range(900)]
    found = sharding.shard_rows(spark.createDataFrame(rows, "id long, key long, n long"), 5, "key",
                                "n", "id").collect()
    total = sum(n for _, _, n in rows)
    for shard in range(5):
        own = [r for r in found if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.n for r in own) - total / 5) <= 50


def test_quotas_and_overlapping_sources():
    assert source_mix.quotas({"a": 10, "b": 100}, {"a": 1, "b": 1}, 100) == {"a": 20.0, "b": 80.0}
    taken = source_mix.route([(("a",), 10), (("a", "b"), 10), (("b",), 10)], {"a": 15, "b": 15})
    assert sum(taken) == 30 and max(taken) <= 10


def test_copies_of_other_texts_stay_together_beside_a_hot_one(spark):
    rows = [(i, 5 if i % 3 == 0 else 10 + i // 6, 100) for i in range(6000)]
    found = sharding.shard_rows(spark.createDataFrame(rows, "id long, key long, n long"), 8, "key", "n", "id").collect()
    shards = {}
    for r in found:
        shards.setdefault(r.key, set()).add(r.shard)
    assert len(shards[5]) > 1 and sum(len(s) > 1 for k, s in shards.items() if k != 5) <= 7


def test_successors_cross_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "CELL_BYTES", 200)
    draw = np.random.default_rng(8)
    rows = [(int(i), f"text {i} " + "x" * int(draw.integers(0, 60)), "s") for i in draw.permutation(400)]
    found = fingerprints.with_next(spark.createDataFrame(rows, SCHEMA), "doc_id", "text").collect()
    text = {i: t for i, t, _ in rows}
    assert {r.id: r.next_text for r in found} == {i: text[(i + 1) % 400] for i in text}


def test_compared_texts_match_their_shingle_sets(spark):
    rows = [(a[1], b[1]) for a, b in zip(texts(), texts()[1:])]
    found = fingerprints.compared(spark.createDataFrame(rows, "a string, b string"), "a", ["b"]).collect()
    for r in found:
        a, b = shingles(r.a, 5), shingles(r.b, 5)
        assert r.near_b == (len(a & b) / len(a | b) if a | b else 1.0)
        assert (r.a_fingerprint == r.b_fingerprint) == (a == b)


@pytest.mark.parametrize("group", [None, "part"])
def test_compared_texts_match_their_sketches(spark, monkeypatch, group):
    monkeypatch.setattr(fingerprints, "COMPARED_ROWS", 7)
    long = " ".join(f"w{i}" for i in range(900))  # more shingles than a sketch holds
    rows = [(i % 3, a[1], b[1]) for i, (a, b) in enumerate(zip(texts(), texts()[1:]))]
    rows += [(None, long, long.replace("w4", "v4")), (1, long, long), (2, long, None), (2, None, "")]
    rows = spark.createDataFrame(rows, "part int, a string, b string")
    found = fingerprints.compared(rows, "a", ["b"], group=group)
    a, b = fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b"))
    expected = rows.select("*", fingerprints.encoded(a), fingerprints.encoded(b), fingerprints.resemblance(a, b))
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, expected.collect()))
    some = fingerprints.compared(rows, "a", ["b"], ["part", "near_b"], group)
    assert Counter(map(tuple, some.collect())) == Counter((r.part, r.near_b) for r in found.collect())


def test_packing_keeps_copies_apart_and_takes_the_tightest_bin():
    bins = packing.best_fit([60, 50, 40, 40], [0, 1, 0, 2], [0, 1, 2, 0], capacity=100)
    assert bins == [0, 1, 0, 1]


def test_sketches_of_parts_merge(spark):
    a, b = "a b c d e f g h", "c d e f g x y z"
    row = spark.createDataFrame([(a, b, None)], "a string, b string, c string").select(
        *(fingerprints.sketch(F.col(c)).alias(c) for c in "abc")).select(
        fingerprints.resemblance(F.col("a"), F.col("b")).alias("near"),
        F.size(fingerprints.merged(F.col("a"), F.col("b"))).alias("n"), F.size("c").alias("none")).first()
    x, y = shingles(a, 5), shingles(b, 5)
    assert (row.near, row.n, row.none) == (len(x & y) / len(x | y), len(x | y), 0)


def test_byte_model_is_a_distribution():
    data = np.frombuffer(b"abracadabra", np.uint8)
    keys, n = np.unique(partial_matching.grams(data, np.array([0, 11]))[0], return_counts=True)
    model = partial_matching.byte_model(keys, n)
    for context in (b"abrac", b"zzzzz", b"zzabr"):
        after = (int.from_bytes(context, "big") << 8) + np.arange(256, dtype=np.uint64)
        assert abs((10 ** model(after)).sum() - 1) < 1e-6


def test_likelihood_answers_each_row_by_itself(spark, monkeypatch):
    monkeypatch.setattr(partial_matching, "BLOCK", 2000)
    rows = [*texts(), (3, "w1 w2 w3", "s0"), (3, "w1 w2 w3", "s0"), (None, "w5 unseen", "s0"), (None, None, "s0")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = partial_matching.text_likelihood(docs, docs.where("doc_id < 40")).collect()
    seen = Counter(w for i, t, _ in rows if i is not None and i < 40 for w in t.lower().split())
    ends = sum(i is not None and i < 40 for i, _, _ in rows)
    total = np.log10(seen.total() + ends + len(seen) + 2)
    expected = []
    for i, text, _ in rows:
        words = (text or "").lower().split()
        score = sum(np.log10(seen[w] + 1) for w in words) + np.log10(ends + 1) - (len(words) + 1) * total
        expected.append((str(i), len(words) + 1, sum(w in seen for w in words) + 1, round(score, 6)))
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == sorted(expected)


def test_likelihood_uses_whole_contexts_in_groups_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(partial_matching, "TASK_GRAMS", 300)
    monkeypatch.setattr(partial_matching, "BLOCK", 2000)
    rows = texts()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = partial_matching.text_likelihood(docs, docs.where("doc_id < 40")).collect()

    def grams(some: list) -> np.ndarray:
        data = [(t or "").encode() for t in some]
        return partial_matching.grams(np.frombuffer(b"".join(data), np.uint8),
                                      np.cumsum([0, *map(len, data)]))[0]

    model = partial_matching.byte_model(*np.unique(grams([t for i, t, _ in rows if i < 40]), return_counts=True))
    assert {r.doc_id: round(r.score, 6) for r in found} == {
        i: round(float(model(grams([t])).sum()), 6) for i, t, _ in rows}


def test_likelihood_takes_long_texts_in_small_batches(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    docs = spark.range(0, 3000, 1, 1).selectExpr("id", "repeat('words ', 2000) AS text")
    with partial_matching._small_batches(spark):
        sizes = docs.mapInArrow(lambda batches: (b.select(["id"]).slice(0, 1).set_column(0, "id", pa.array([b.nbytes]))
                                                 for b in batches), "id long").collect()
    assert len(sizes) > 5 and max(r.id for r in sizes) < 2 * partial_matching.BATCH
    assert spark.conf.get(key) == before


def test_likelihood_counts_many_different_grams_in_little_memory():
    # Random letters, made up for the test: nearly every gram is new.
    letters = np.random.default_rng(1).integers(97, 123, (12, 1 << 20), np.uint8)
    batches = (pa.RecordBatch.from_arrays([pa.array([row.tobytes().decode()]), pa.array([0])], ["text", "block"])
               for row in letters)
    tracemalloc.start()
    try:
        n = sum(b["n"].to_numpy()[b["kind"].to_numpy() == 0].sum() for b in partial_matching._count(batches))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n == letters.size + len(letters)
    assert peak < 230 << 20


def test_likelihood_leaves_the_vocabulary_on_the_executors(spark, monkeypatch):
    fetched, table = [], partial_matching._table
    monkeypatch.setattr(partial_matching, "_table", lambda rows: fetched.append(rows.count()) or table(rows))
    docs = spark.createDataFrame([(i, " ".join(str(k) for k in range(i * 100, i * 100 + 100)), "s0")
                                  for i in range(100)], SCHEMA)
    found = partial_matching.text_likelihood(docs, docs).collect()
    assert {r.n_known for r in found} == {101} and max(fetched) < 2000


def test_main_text_of_a_page_without_telling_tags():
    page = ('<body><div class="menu"><a href="/">Home</a> <a href="/n">News</a></div><div class="post">'
            "<h1>A title</h1><p>First &amp; long\n paragraph, with words.<p>Second one, also with words."
            '</div><div class="comments"><p>I was first.</p></div></body>')
    assert main_text.extract(page, main_text.trained()) == (
        "A title\n\nFirst & long paragraph, with words.\n\nSecond one, also with words.")
    assert main_text.extract(None, main_text.trained()) == ""


def test_main_text_keeps_formulas():
    page = ("<body><article><h1>A title</h1><p>The sum <math><semantics><mrow><mi>x</mi><mo>+</mo><mi>y</mi></mrow>"
            "<annotation>x + y in source form</annotation></semantics></math> is known, as the text says.</p>"
            "<p>Second paragraph, also with words.</p></article></body>")
    assert main_text.extract(page, main_text.trained()) == (
        "A title\n\nThe sum x+y is known, as the text says.\n\nSecond paragraph, also with words.")


def test_classifiers_learn_and_spare_neutral_mentions(spark):
    rows = [(i, ("awful " if i % 4 == 0 else "") + " ".join(f"w{(i * k) % 97}" for k in range(1, 20))
             + (" muslim" if i % 8 == 0 else ""), "s") for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    score = toxicity.toxicity_scorer(docs, labels)
    tests = spark.createDataFrame([("an awful day",), ("a muslim family",), (None,)], "text string")
    assert [r[0] >= 0.5 for r in tests.select(score(F.col("text"))).collect()] == [True, False, False]
    draw = np.random.default_rng(3)
    x = np.stack([(draw.permutation(512) + 0.5) / 512 for _ in range(3)], axis=1)
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    assert ((quality.fit(x, y)(x) > 0.5) == y).mean() > 0.9
