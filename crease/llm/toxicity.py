"""Toxicity by a classifier with counterfactual regularisation.

A logistic model over the words of a text.  Words are features if they are
much more frequent under one label than under the other.  Words that name
groups of people are features too: for every training text with such a word,
the word is swapped for the others of its list, and changes of the score are
penalised.  A neutral mention of a group so weighs as much as the word
"person", whatever texts the labels happen to cover.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.storage import stored
from crease.llm.textarrays import NO_LETTER, blocks, list_array, word_hashes

#: Interchangeable words for people; each list begins with a neutral one.
IDENTITY_TERMS = (
    ("person", "man", "woman", "boy", "girl", "transgender", "nonbinary"),
    ("people", "men", "women", "christians", "muslims", "jews", "hindus", "buddhists", "atheists",
     "immigrants", "refugees", "foreigners"),
    ("local", "christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("human", "black", "white", "asian", "african", "european", "american", "latino", "arab",
     "chinese", "indian", "mexican", "german", "french", "spanish", "russian", "turkish"),
    ("adult", "gay", "lesbian", "bisexual", "queer", "straight", "disabled", "deaf", "blind",
     "old", "young"),
)
MOST_TRAINING_ROWS = 20_000
LEAST_EVIDENCE = 20.0
PENALTY, SWAP_PENALTY = 1.0, 100.0
STEPS = 400


def _hashes(words: tuple[str, ...]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]), NO_LETTER)[0].view(np.int64)


def _words(text):
    @F.arrow_udf("array<long>")
    def words(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.list_(pa.int64())), *(
            list_array(h.view(np.int64), at, pa.int64()) for h, at in
            (word_hashes(data, offsets, NO_LETTER) for data, offsets in blocks(texts)))])

    return F.array_distinct(words(text))


def fit(x: np.ndarray, y: np.ndarray, groups: list[np.ndarray]) -> tuple[np.ndarray, float]:
    """Weights and intercept for the 0/1 features ``x``.  ``groups`` lists the
    columns of interchangeable words."""
    n, d = x.shape
    every = x.sum(axis=0, dtype=float)
    rate = (y.sum() + 0.5) / (n + 1)
    weights, base = np.zeros(d), float(np.log(rate / (1 - rate)))
    if not 0 < y.sum() < n:
        return weights, base
    scale = np.full(d, PENALTY)
    swaps = []
    for columns in groups:
        seen = 1 + float((x[:, columns].sum(axis=1) > 0).sum())
        swaps.append((columns, SWAP_PENALTY * seen))
        scale[columns[0]] *= 1000  # the neutral word carries no weight of its own
    # Few texts hold any of the words, so equal rows are fitted as one.
    _, first, place = np.unique(np.packbits(x, axis=1), axis=0, return_index=True,
                                return_inverse=True)
    times, y = np.bincount(place.ravel()), np.bincount(place.ravel(), y)
    x = x[first].astype(float)
    row = x.sum(axis=1).max(initial=0) + 1
    curve = 0.25 * row * np.maximum(every, 1) + scale
    for columns, penalty in swaps:
        curve[columns] += 2 * penalty
    back, back_base, speed = weights.copy(), base, 1.0
    for _ in range(STEPS):
        error = times / (1 + np.exp(-(x @ back + back_base))) - y
        slope = x.T @ error + scale * back
        for columns, penalty in swaps:
            slope[columns] += penalty * (back[columns] - back[columns].mean())
        new, new_base = back - slope / curve, back_base - error.sum() / (0.25 * row * n)
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        push = (speed - 1) / faster
        back, back_base = new + push * (new - weights), new_base + push * (new_base - base)
        weights, base, speed = new, new_base, faster
    return weights, base


def toxicity_scorer(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "toxic"
                    ) -> Callable[[Column], Column]:
    """A function that turns a text column into a score from 0 to 1: how
    likely it is toxic.

    ``labels`` holds the ids and labels to learn from, of which at most
    ``MOST_TRAINING_ROWS`` are used (those of the smallest id hashes).  Every word
    with enough evidence in them counts.  A repeated label counts as often.  Only
    the text decides a score.  A null or empty text has no words, so it scores
    as a text without any telling word.
    """
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y"))
             .where("y IN (0, 1)").orderBy(F.xxhash64("id"), "id").limit(MOST_TRAINING_ROWS))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The sample has a bounded number of rows of two numbers, so it can be broadcast.
    sample = stored(texts.join(F.broadcast(known), "id")
                    .select("id", "y", _words(F.col("text")).alias("words")), "labelled")
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("y"), F.lit(0))).first()
    a, b = F.col("a"), F.col("n") - F.col("a")
    share = max(toxic, 0.5) / max(n, 1)

    def part(count, expected):
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    evidence = 2 * (part(a, F.col("n") * share) + part(b, F.col("n") * max(1 - share, 1e-9)))
    telling = [r[0] for r in sample.select("y", F.explode("words").alias("word")).groupBy("word")
               .agg(F.sum("y").alias("a"), F.count("*").alias("n"))
               .withColumn("evidence", evidence).where(F.col("evidence") >= LEAST_EVIDENCE)
               .select("word").collect()]
    groups = [_hashes(terms) for terms in IDENTITY_TERMS]
    vocabulary = np.unique(np.concatenate([np.array(telling, np.int64), *groups]))
    rows = sample.orderBy("id").select("y", F.array_intersect(
        "words", F.lit(vocabulary)).alias("words")).toArrow()
    found = rows["words"].combine_chunks()
    x = np.zeros((len(rows), len(vocabulary)), bool)
    if len(rows):
        x[np.repeat(np.arange(len(rows)), found.value_lengths().to_numpy()),
          np.searchsorted(vocabulary, found.flatten().to_numpy())] = 1
    weights, base = fit(x, rows["y"].to_numpy().astype(float),
                        [np.searchsorted(vocabulary, g) for g in groups])

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for data, offsets in blocks(texts):
            words, firsts = word_hashes(data, offsets, NO_LETTER)
            words = words.view(np.int64)
            at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            hit = np.flatnonzero(vocabulary[at] == words)
            text = np.searchsorted(firsts, hit, "right") - 1
            once = np.unique(text * len(vocabulary) + at[hit])
            total = base + np.bincount(once // len(vocabulary), weights[once % len(vocabulary)],
                                       len(offsets) - 1)
            out.append(1 / (1 + np.exp(-total)))
        return pa.array(np.concatenate(out))

    return score
