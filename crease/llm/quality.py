"""Document quality by a generalised additive model with interactions.

The score is the sum of one lookup table for each feature and one for each of
a few pairs of features.  The tables are learned by boosting: features take
turns, and each turn adds a shallow tree over that feature alone.  Scoring is
a few table lookups and additions on whole columns.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.textarrays import blocks, list_array, shingle_sets, word_hashes

FEATURES = ("bytes", "words", "word_length", "upper", "digits", "symbols", "exclamations", "bars",
            "stops", "lines", "distinct_words", "repeats", "distinct_shingles", "marked_words")
BINS, GRID, PAIRS = 32, 8, 10
ROUNDS, RATE = 150, 0.15
MOST_TRAINING_ROWS = 50_000

_KINDS = [np.isin(np.arange(256), list(chars)) for chars in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*+/<=>@[\\]^_`{}~", b"!", b"|", b".,;:?",
    b"\n")]


def text_features(text: Column) -> Column:
    """The values named in ``FEATURES``: counts on a log scale and shares.  A
    null text counts as empty, and all values of an empty text are 0."""
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        out = [pa.array([], pa.list_(pa.float64()))]
        for data, offsets in blocks(texts):
            n = np.diff(offsets)
            words, firsts = word_hashes(data, offsets)
            n_words = np.diff(firsts)
            text_of = np.repeat(np.arange(len(n)), n_words)

            def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(flags)])[at])

            kinds = [per_text(kind[data], offsets) for kind in _KINDS]
            same = np.zeros(len(words), bool)
            same[1:] = (words[1:] == words[:-1]) & (text_of[1:] == text_of[:-1])
            letters = np.maximum(n, 1)
            some = np.maximum(n_words, 1)
            columns = [np.log1p(n), np.log1p(n_words), n / some,
                       *(k / letters for k in kinds[:5]), kinds[5] / some, kinds[6] / some,
                       np.diff(shingle_sets(data, offsets, 1)[1]) / some,
                       per_text(same, firsts) / some,
                       np.diff(shingle_sets(data, offsets, 3)[1]) / some,
                       (kinds[2] + kinds[3]) / some]
            flat = np.where(n[:, None] > 0, np.stack(columns, axis=1), 0.0)
            at = np.arange(len(n) + 1) * len(FEATURES)
            out.append(list_array(flat.ravel(), at, pa.float64()))
        return pa.concat_arrays(out)

    return features(text)


def _cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best split of a row of bins."""
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    if not len(g):
        return 0.0, 0
    gain = g**2 / (w + 1) + (gradient.sum() - g)**2 / (weight.sum() - w + 1)
    best = int(np.argmax(gain))
    return float(gain[best] - gradient.sum()**2 / (weight.sum() + 1)), best + 1


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Value for each bin of a tree that splits the row of bins ``depth`` times."""
    gain, at = _cut(gradient, weight) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(gradient), gradient.sum() / (weight.sum() + 1))
    return np.concatenate([shallow_tree(gradient[:at], weight[:at], depth - 1),
                           shallow_tree(gradient[at:], weight[at:], depth - 1)])


def pair_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The same for a grid: one split across, then one along each half."""
    _, at = _cut(gradient.sum(axis=1), weight.sum(axis=1))
    halves = [shallow_tree(g.sum(axis=0), w.sum(axis=0), 1)[None].repeat(len(g), 0) for g, w in (
        (gradient[:at], weight[:at]), (gradient[at:], weight[at:])) if len(g)]
    return np.concatenate(halves)


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; call it with a matrix of features."""
    cuts: list[np.ndarray]
    base: float
    single: np.ndarray
    pairs: list[tuple[int, int]]
    double: np.ndarray

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, j], "right") for j, c in enumerate(self.cuts)])

    def __call__(self, x: np.ndarray) -> np.ndarray:
        bins = self.bins(x)
        total = np.full(len(x), self.base)
        for table, b in zip(self.single, bins):
            total += table[b]
        for table, (i, j) in zip(self.double, self.pairs):
            total += table[bins[i] * GRID // BINS, bins[j] * GRID // BINS]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boosted lookup tables for the labels ``y`` (0 or 1).  Without rows of
    both labels, every score is the share of label 1 (one half if no rows)."""
    n, d = x.shape
    cuts = [np.unique(np.quantile(x[:, j], np.arange(1, BINS) / BINS)) if n else np.zeros(0)
            for j in range(d)]
    rate = (y.sum() + 0.5) / (n + 1)
    model = AdditiveModel(cuts, float(np.log(rate / (1 - rate))), np.zeros((d, BINS)), [],
                          np.zeros((PAIRS, GRID, GRID)))
    if not 0 < y.sum() < n:
        return model
    bins = model.bins(x)
    total = np.full(n, model.base)

    def boost(index: np.ndarray, shape: tuple, table: np.ndarray, tree) -> None:
        p = 1 / (1 + np.exp(-total))
        size = int(np.prod(shape))
        step = RATE * tree(np.bincount(index, y - p, size).reshape(shape),
                           np.bincount(index, p * (1 - p), size).reshape(shape))
        table += step
        np.add(total, step.ravel()[index], out=total)

    for _ in range(ROUNDS):
        for j in range(d):
            boost(bins[j], (BINS,), model.single[j], shallow_tree)
    coarse = bins * GRID // BINS
    rest = y - 1 / (1 + np.exp(-total))

    def strength(pair: tuple[int, int]) -> float:
        index = coarse[pair[0]] * GRID + coarse[pair[1]]
        return float((np.bincount(index, rest)**2 / (np.bincount(index) + 10)).sum())

    model.pairs = sorted(combinations(range(d), 2), key=strength, reverse=True)[:PAIRS]
    for _ in range(ROUNDS // 3):
        for k, (i, j) in enumerate(model.pairs):
            boost(coarse[i] * GRID + coarse[j], (GRID, GRID), model.double[k], pair_tree)
    return model


def quality_scorer(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "quality"
                   ) -> Callable[[Column], Column]:
    """A function that turns a text column into a score from 0 to 1: how
    likely its label is 1.

    ``labels`` holds the ids and labels to learn from, of which at most
    ``MOST_TRAINING_ROWS`` are used (those of the smallest id hashes); rows
    with other labels than 0 and 1 are left out.  Only the text decides a
    score, and a null text counts as empty.
    """
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y"))
             .where("y IN (0, 1)").orderBy(F.xxhash64("id"), "id").limit(MOST_TRAINING_ROWS))
    # The sample has a bounded number of rows of two numbers, so it can be broadcast.
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(F.broadcast(known), "id").select("id", "y", text_features(F.col("text"))
                                                     .alias("x")).orderBy("id").toArrow())
    x = sample["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    model = fit(x, sample["y"].to_numpy().astype(float))

    @F.arrow_udf("double")
    def score(x: pa.Array) -> pa.Array:
        return pa.array(model(x.flatten().to_numpy(zero_copy_only=False)
                              .reshape(-1, len(FEATURES))))

    return lambda text: score(text_features(text))
