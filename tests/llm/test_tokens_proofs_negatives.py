"""Encoding, manifests and hard negatives against plain versions, on rows made
up for the tests."""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from crease.llm import byte_pairs, hard_negatives, merkle


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def odd_texts() -> list[str | None]:
    draw = np.random.default_rng(5)
    letters = [*map(chr, range(0x20, 0x250)), "\n", "\r\n", " " * 5, "\x1c", "\u0085", "　", "東京",
               "\U0001f600", "é", "<|endoftext|>", "'ll", " the", "123"]
    return [None, "", " ", "a", "It's the 3rd  test.\n\n", "a" * 3000, "=-" * 900, " " * 700 + "x",
            "".join(draw.choice(list("etaoinshr"), 2000)),
            *("".join(draw.choice(letters, draw.integers(1, 80))) for _ in range(300))]


def test_token_ids_are_those_of_the_vocabularys_own_library(spark, ranks_path):
    tokens = byte_pairs.read_ranks(ranks_path)
    known = tiktoken.Encoding("own", pat_str=(
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"),
        mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rows = spark.createDataFrame([(i, t, "of the table") for i, t in enumerate(odd_texts())],
                                 "id int, text string, ids string")
    decode = byte_pairs.decoder(rows, ranks_path)
    found = byte_pairs.encode_texts(rows, ranks_path).withColumn("back", decode(F.col("ids"))).collect()
    for row, text in zip(sorted(found), odd_texts()):
        assert np.frombuffer(row.ids, np.uint32).tolist() == known.encode_ordinary(text or "")
        assert bytes(row.back) == (text or "").encode()


def test_pieces_are_forgotten_without_harm(ranks_path, monkeypatch):
    monkeypatch.setattr(byte_pairs, "KNOWN_PIECES", 3)
    encode = byte_pairs.Encoder(byte_pairs.Vocabulary(byte_pairs.read_ranks(ranks_path)))
    once = [list(encode([text])) for text in ("zyx wvu tsr", "zyx qqq", "zyx wvu tsr")]
    assert once[0] == once[2] != once[1]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(level: list[str]) -> list[list[str]]:
    levels = [level]
    while len(level) > 1:
        level = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)]
        levels.append(level)
    return levels


def test_proofs_are_those_of_a_whole_tree(spark):
    rows = [(i, "abc"[i % 10 // 4], f"text {i}") for i in range(75)]
    rows += [(None, None, "no id"), (7, "ä", ""), (7, "ä", None), (7, "ä", None)]
    leaves = spark.createDataFrame(rows, "id long, lang string, text string").select(
        "*", F.lit("of the table").alias("root"), F.lit(0).alias("at"),
        merkle.leaf_digest(F.col("id"), F.col("text")).alias("leaf"))
    found = merkle.inclusion_proofs(leaves, "id", "lang", "leaf", chunk_levels=2).select(
        "*", merkle.folded(F.col("leaf"), F.col("proof")).alias("folded"),
        merkle.folded(F.lit("forged"), F.col("proof")).alias("forged")).collect()

    def leaf(row):
        return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (row[0], row[2])))

    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, x))
    trees = {g: tree([leaf(r) for r in sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] or -1, leaf(r)))])
             for g in langs}
    roots = tree([trees[g][-1][0] for g in langs])
    assert sorted(r.leaf for r in found) == sorted(map(leaf, rows))
    for r in found:
        assert (r.subroot, r.root, r.folded, r["at"]) == (trees[r.lang][-1][0], roots[-1][0], r.root, 0)
        assert r.forged != r.root
        at, way = trees[r.lang][0].index(r.leaf), []
        for levels, at in ((trees[r.lang], at), (roots, langs.index(r.lang))):
            for level in levels[:-1]:
                way.append((at % 2 == 1, level[at ^ 1] if at ^ 1 < len(level) else None))
                at //= 2
        if r.id != 7 or r.lang != "ä":  # equal rows have each other's places
            assert [tuple(step) for step in r.proof] == way


def test_small_manifests(spark):
    rows = spark.createDataFrame([(1, None, "leaf")], "id long, lang string, leaf string")
    only = merkle.inclusion_proofs(rows, "id", "lang", "leaf").first()
    assert (only.subroot, only.root, only.proof) == ("leaf", "leaf", [])
    assert merkle.inclusion_proofs(rows.where("false"), "id", "lang", "leaf").count() == 0


def test_hard_negatives_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 60)  # several blocks of anchors
    monkeypatch.setattr(hard_negatives, "PART_ANCHORS", 4)
    draw = np.random.default_rng(6)
    x = np.round(draw.normal(size=(700, 6)), 1)
    x[300:330] = x[:30]
    labels = draw.integers(0, 4, 700)
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, labels))]
    odd = [(700, None, 0), (705, [1.0, None] * 3, 0), (710, [float("nan")] * 6, 0), (715, [1.0] * 6, None),
           (None, [9.0] * 6, 0), (720, [], 0), (725, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").select(
        "*", F.lit("of the table").alias("rank"))
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 35 == 0, negatives=4).collect()
    score, expected = np.floor(256 * x).astype(int), []
    score = score @ score.T
    for a in range(0, 700, 35):
        order = np.lexsort((np.arange(700), -score[a]))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            within = [i for i in order if labels[i] != labels[a]
                      and 30 * score[a, p] <= 100 * score[a, i] <= 90 * score[a, p]]
            expected += [(a, p, k, n, score[a, p], score[a, n]) for k, n in enumerate(within[:4], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert hard_negatives.hard_negatives(table.where("false"), F.lit(True)).count() == 0
