"""Likelihood of texts under a byte model with prediction by partial matching.

The model counts which byte followed each context of up to ``ORDER`` bytes in
the training texts.  A byte that a context has seen is predicted from its
count; otherwise the context escapes to the next shorter one, with a
probability that grows with its number of different followers, and bytes that
it has already ruled out are excluded there.

Counting runs on Spark, and the counts stay there: contexts of up to ``SHORT``
bytes are few enough for every task, and longer ones are worked on in groups
that share their last bytes.  Blocks of texts ask these groups for the probability of
each distinct gram that they hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from crease.llm.storage import stored
from crease.llm.textarrays import blocks, list_array, word_hashes

ORDER = 5
#: Context bytes of the part of the model that every task holds.  There are at
#: most 2**24 different grams of so many, and as many that share one byte more.
SHORT = 2
#: Distinct grams and words that are worked on together, on average.
TASK_GRAMS = 300_000
#: Groups of grams and words for each block of texts that asks for them.
BLOCK_GROUPS = 6
#: Bytes of text that are scored together.
BLOCK = 64 << 20
#: Bytes of rows that a task takes from Spark at a time.
BATCH = 4 << 20
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 64  # what a row counts besides its text
#: Distinct keys that a counting task holds before it passes them on.
_HELD = 2_000_000
#: Keys that it gathers before it adds them to those.
_FRESH = 500_000
#: Bytes of text whose grams are worked out at once, which takes many times their size.
_RUN = 1 << 18
_TEXT = 2  # kind of a row that holds a text; grams are 0, words 1
_EDGE = 255  # no UTF-8 text holds this byte; it stands before and after a text
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text and its end: the byte with the ``ORDER``
    before it as one number, and where each text's begin."""
    ends = offsets[1:] + ORDER * np.arange(1, len(offsets))
    inside = np.ones(len(data) + ORDER * len(offsets), bool)
    inside[:ORDER] = False
    for k in range(ORDER):
        inside[ends + k] = False
    padded = np.full(len(inside), _EDGE, np.uint8)
    padded[inside] = _FOLD[data]
    inside[ends] = True
    value = padded.astype(np.uint64)
    for k in range(1, ORDER + 1):
        value[k:] |= np.left_shift(padded[:-k], 8 * k, dtype=np.uint64)
    return value[inside], offsets + np.arange(len(offsets))


def _gathered(texts: DataFrame) -> DataFrame:
    """``texts`` in tasks of most of a block, if its own are smaller: what many
    texts have in common then counts once for all of them."""
    size = texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES)).first()[0]
    return texts.coalesce(max(1, -(-(size or 0) // (BLOCK // 4 * 3))))


def _blocked(texts: DataFrame) -> DataFrame:
    """``texts`` with the number of their ``block``: rows that follow each
    other and hold about ``BLOCK`` bytes."""
    most = BLOCK

    def number(batches):
        first, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            ends = size + np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(
                zero_copy_only=False).astype(np.int64) + _ROW_BYTES)
            size = int(ends[-1]) if len(ends) else size
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first + ends // most)],
                                             [*batch.schema.names, "block"])

    return texts.mapInArrow(number, StructType([*texts.schema, StructField("block", LongType())]))


def _added(keys: np.ndarray, n: np.ndarray, more: np.ndarray, m: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray]:
    """Ascending ``keys`` and their counts ``n``, with the counts ``m`` of
    ``more`` keys added.

    Only the added ones are sorted, so this takes little memory besides the result.
    """
    order = np.argsort(more, kind="stable")
    more, m = more[order], m[order]
    first = np.flatnonzero(np.concatenate([[True], more[1:] != more[:-1]]))
    more, m = more[first], np.add.reduceat(m, first)
    at = _find(keys, more)
    n[at[at >= 0]] += m[at >= 0]
    more, m = more[at < 0], m[at < 0]
    at = np.searchsorted(keys, more)
    return np.insert(keys, at, more), np.insert(n, at, m)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``_counts`` for the texts of one task."""
    none = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    held, fresh, block = [none, none], [[], []], 0

    def merged(kind: int) -> tuple[np.ndarray, np.ndarray]:
        if fresh[kind]:
            more, m = (np.concatenate(x) for x in zip(*fresh[kind]))
            fresh[kind] = []
            held[kind] = _added(*held[kind], more, m)
        return held[kind]

    def rows(kind: int):
        keys, n = merged(kind)
        held[kind] = none
        for a in range(0, len(keys), 100_000):
            k = keys[a:a + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(k), block)), pa.array(np.full(len(k), kind, np.int32)),
                 pa.array(k.view(np.int64)), pa.array(n[a:a + 100_000])],
                ["block", "kind", "key", "n"])

    for batch in batches:
        numbers = batch["block"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(numbers)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a < b and numbers[a] != block:
                yield from rows(0)
                yield from rows(1)
                block = numbers[a]
            for data, offsets in blocks(batch["text"].slice(a, b - a), _RUN):
                for kind, keys in enumerate((grams(data, offsets)[0],
                                             word_hashes(data, offsets)[0])):
                    if len(keys):
                        fresh[kind].append(np.unique(keys, return_counts=True))
                    if sum(len(f[0]) for f in fresh[kind]) > _FRESH and len(merged(kind)[0]) > _HELD:
                        yield from rows(kind)
    yield from rows(0)
    yield from rows(1)


def _counts(texts: DataFrame) -> DataFrame:
    """``block``, ``kind`` (0: gram, 1: word), ``key`` and ``n``, how often the
    key stands in the ``text`` of the block.  A key may come in several rows."""
    return texts.select("text", "block").mapInArrow(_count, "block long, kind int, key long, n long")


@dataclass
class ByteModel:
    """Log10 probabilities by order: of seen (context, byte) pairs, and of
    escaping from each context with the exclusions counted in."""
    keys: list[np.ndarray]
    seen: list[np.ndarray]
    contexts: list[np.ndarray]
    escape: list[np.ndarray]

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each (ascending) gram."""
        total = np.zeros(len(grams))
        open_ = np.arange(len(grams))
        for order in reversed(range(len(self.keys))):
            part = grams[open_] & _mask(order + 1)
            at = _find(self.keys[order], part)
            hit = at >= 0
            total[open_[hit]] += self.seen[order][at[hit]]
            open_, part = open_[~hit], part[~hit]
            at = _find(self.contexts[order], part >> np.uint64(8))
            known = at >= 0
            total[open_[known]] += self.escape[order][at[known]]
        total[open_] -= np.log10(256)
        return total


def _mask(n_bytes: int) -> np.uint64:
    return np.uint64((1 << 8 * n_bytes) - 1)


def _find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value in an ascending table, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def byte_model(keys: np.ndarray, counts: np.ndarray, order: int = ORDER,
               short: ByteModel | None = None) -> ByteModel:
    """The model for counted grams of ``order`` context bytes.

    ``short`` is a model of all texts with fewer context bytes, to which the
    longer contexts are added.  The grams may then be a part of all, if it holds
    every gram that shares the shortest added context with one of them.
    """
    model = ByteModel([], [], [], []) if short is None else ByteModel(
        [*short.keys], [*short.seen], [*short.contexts], [*short.escape])
    for k in range(len(model.keys), order + 1):
        own, place = np.unique(keys & _mask(k + 1), return_inverse=True)
        n = np.bincount(place, counts, len(own)).astype(float)
        context, of = np.unique(own >> np.uint64(8), return_inverse=True)
        followers = np.bincount(of, minlength=len(context))
        all_n = np.bincount(of, n, len(context))
        if k:
            ruled_out = np.bincount(of, 10**model.seen[-1][_find(model.keys[-1], own & _mask(k))],
                                    len(context))
        else:
            ruled_out = followers / 256
        left = np.maximum(1 - ruled_out, 1e-9)
        model.keys.append(own)
        model.seen.append(np.log10((n - 0.5) / all_n[of]))
        model.contexts.append(context)
        model.escape.append(np.log10(0.5 * followers / all_n / left))
    return model


def _sum_by_text(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0.0], np.cumsum(values)])[firsts])


def _gram_sums(known: np.ndarray, value: np.ndarray, found: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum of the values of each text's grams, all of which are known.

    A gram leaves room for the number of its text, so that plain numbers are
    sorted, which is much faster than sorting places.
    """
    n = len(firsts) - 1
    bits = np.uint64(64 - 8 * (ORDER + 1))
    assert n <= 1 << int(bits)
    pairs = np.sort(found << bits | np.repeat(np.arange(n, dtype=np.uint64), np.diff(firsts)))
    found = pairs >> bits
    first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
    each = np.repeat(value[_find(known, found[first].view(np.int64))], np.diff(np.append(first, len(found))))
    return np.bincount((pairs & np.uint64((1 << int(bits)) - 1)).astype(np.int64), each, n)


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, Spark hands rows to Python in batches of ``BATCH`` bytes: with
    its usual ones, long texts take more memory than the model."""
    before = spark.conf.get(_BATCH_BYTES)
    spark.conf.set(_BATCH_BYTES, BATCH)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES, before)


def _values(counts: DataFrame, asked: DataFrame, n_blocks: int) -> DataFrame:
    """Values of the ``asked`` keys: ``keys`` and their ``values`` in lists, of
    which a ``block`` and ``kind`` have several.  A gram's value is its log10
    probability in a model of the counted ones, that of a counted word
    log10(n + 1); other words have none.

    Grams that share the shortest context outside ``SHORT`` are worked on
    together.  Their counts come before what is asked, so a task holds the model
    of one group and a batch of questions at a time.
    """
    low = F.lit((1 << 8 * (SHORT + 1)) - 1)
    short = counts.where("kind = 0").groupBy(F.col("key").bitwiseAND(low).alias("key")).agg(
        F.sum("n").alias("n"))
    short = counts.sparkSession.sparkContext.broadcast(byte_model(*_table(short), SHORT))

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)]]
        model = None
        for batch in batches:
            counted = batch["block"].null_count
            if counted:
                held.append([batch[c].slice(0, counted).to_numpy().copy() for c in ("kind", "key", "n")])
            batch = batch.slice(counted)
            if not len(batch):
                continue
            if model is None:
                kind, key, n = (np.concatenate(x) for x in zip(*held))
                held, gram = [], kind == 0
                model = byte_model(key[gram].view(np.uint64), n[gram], short=short.value)
                order = np.argsort(key[~gram])
                words, gains = key[~gram][order], np.log10(n[~gram][order] + 1)
            block, kind, key = (batch[c].to_numpy() for c in ("block", "kind", "key"))
            cuts = [0, *(np.flatnonzero((np.diff(block) != 0) | (np.diff(kind) != 0)) + 1), len(key)]
            found = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                own = np.sort(key[a:b])
                if kind[a] == 0:
                    found.append((own, model(own.view(np.uint64))))
                else:
                    at = _find(words, own)
                    found.append((own[at >= 0], gains[at[at >= 0]]))
            ends = np.cumsum([0, *(len(keys) for keys, _ in found)])
            keys, value = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(block[cuts[:-1]]), pa.array(kind[cuts[:-1]]), list_array(keys, ends, pa.int64()),
                 list_array(value, ends, pa.float64())], ["block", "kind", "keys", "values"])

    # A block may ask for every key again, so the groups also grow in number with the blocks.
    tasks = -(-counts.count() // TASK_GRAMS) + BLOCK_GROUPS * n_blocks
    group = F.when(F.col("kind") == 0, F.shiftright("key", 8).bitwiseAND(low)).otherwise(F.col("key"))
    return (counts.unionByName(asked, allowMissingColumns=True)
            .withColumn("task", F.pmod(F.xxhash64("kind", group), F.lit(tasks)))
            .repartition("task").sortWithinPartitions("task", F.asc_nulls_first("block"), "kind").groupBy("task")
            .applyInArrow(values, "block long, kind int, keys array<long>, values array<double>"))


def _scored(texts: DataFrame, values: DataFrame) -> DataFrame:
    """For every text its ``n_tokens``, ``n_known`` (words that have a value),
    ``gain`` (the sum of their values) and ``score`` (that of its grams), from
    the values of its block.

    A block's values come before its texts, so a task holds the keys and values
    of one block once, and a batch of its texts at a time.
    """
    id_type = texts.schema["id"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[list] = [[], []]
        tables = None
        for batch in batches:
            kinds = batch["kind"].to_numpy()
            for kind in (0, 1):
                a, b = np.searchsorted(kinds, [kind, kind + 1])
                if a < b:
                    parts[kind].append([batch[c].slice(a, b - a).flatten().to_numpy().copy()
                                        for c in ("keys", "values")])
            batch = batch.slice(int(np.searchsorted(kinds, _TEXT)))
            if not len(batch):
                continue
            if tables is None:
                tables = []
                while parts:
                    own = parts.pop(0) or [[np.zeros(0, np.int64), np.zeros(0)]]
                    keys, value = (np.concatenate(x) for x in zip(*own))
                    del own
                    order = np.argsort(keys)
                    keys = keys[order]
                    value = value[order]
                    tables.append((keys, value))
                    del keys, value, order
            out = []
            for data, offsets in blocks(batch["text"], _RUN):
                total = _gram_sums(*tables[0], *grams(data, offsets))
                found, firsts = word_hashes(data, offsets)
                known, value = tables[1]
                distinct, place = np.unique(found.view(np.int64), return_inverse=True)
                at = _find(known, distinct)
                each = np.where(at >= 0, value[at] if len(value) else 0.0, 0.0)
                out.append(np.stack([np.diff(firsts) + 1, _sum_by_text((at >= 0)[place], firsts),
                                     _sum_by_text(each[place], firsts), total]))
            n_tokens, n_known, gain, total = np.concatenate(out, axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n_tokens.astype(np.int64)), pa.array(n_known.astype(np.int64)),
                 pa.array(gain), pa.array(total)], schema.names)

    schema = StructType([id_type, StructField("n_tokens", LongType()), StructField("n_known", LongType()),
                         StructField("gain", DoubleType()), StructField("score", DoubleType())])
    rows = values.unionByName(texts.withColumn("kind", F.lit(_TEXT)), allowMissingColumns=True)
    return (rows.repartition("block").sortWithinPartitions("block", "kind").groupBy("block")
            .applyInArrow(score, schema))


def _table(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    found = rows.select("key", "n").toArrow()
    keys, n = found["key"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(keys)
    return keys[order], n[order]


def text_likelihood(docs: DataFrame, training: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Log10 probability of every text, under two models of ``training``.

    Returns, for each row of ``docs``: the id, ``n_tokens`` (words and one end),
    ``n_known`` (those that the training texts hold), ``train_tokens``,
    ``base_score`` (words counted by themselves, with one added to each count)
    and ``score`` (the byte model).  Letters A-Z count as a-z.  A null text
    counts as empty, and has only its end.

    The byte model has contexts of up to ``ORDER`` bytes.  What a task holds is
    bounded, and every word and byte is scored, however large the corpus.
    """
    with _small_batches(docs.sparkSession):
        learned = _gathered(training.select(F.col(text_col).alias("text")))
        counts = stored(_counts(learned.withColumn("block", F.lit(0).cast("long")))
                        .groupBy("kind", "key").agg(F.sum("n").alias("n")), "counts")
        texts = stored(_blocked(_gathered(docs.select(F.col(id_col).alias("id"),
                                                      F.col(text_col).alias("text")))), "texts")
        n_blocks = 1 + texts.select("block").distinct().count()
        scored = stored(_scored(texts, _values(counts, _counts(texts).drop("n"), n_blocks)), "scores")
    ends = training.count()
    total, distinct = counts.where("kind = 1").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n, v = total + ends, distinct + (ends > 0)
    return scored.select(
        F.col("id").alias(id_col), "n_tokens",
        (F.col("n_known") + int(ends > 0)).alias("n_known"), F.lit(n).cast("long")
        .alias("train_tokens"),
        (F.col("gain") + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(n + v + 1)))
        .alias("base_score"), "score")
