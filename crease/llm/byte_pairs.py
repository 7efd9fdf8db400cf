"""Byte-level BPE: texts to token ids and back, on padded matrices.

A text is split by a pattern, and each piece is encoded by itself.  A piece
that is a token needs no more.  The others lie as rows of token ids in padded
matrices, one for each range of lengths, and all rows of a matrix are merged
together: each round looks every pair of neighbours up in a hash table, joins
the leftmost pair of the lowest rank in every row and closes the gaps.

Ids are bytes of little-endian 32-bit integers, as files of training tokens
hold them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

#: How the vocabulary's texts are split: contractions, words, numbers, other
#: characters, white space.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
BLOCK_CHARS = 1 << 20  # texts whose pieces are encoded together
KNOWN_PIECES = 1 << 18  # pieces whose ids a task remembers
MATRIX_CELLS = 1 << 20
_NONE = np.int64(1 << 40)  # ranks after every pair that is no token
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in the order of their ids."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"the ranks of {path} have gaps")
    return [token for _, token in ranked]


class Vocabulary:
    """Tokens with their ids, and the hash table of pairs that make a token."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.ids = {token: i for i, token in enumerate(tokens)}
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.ends = np.cumsum([len(t) for t in tokens])
        self.sizes = np.diff(self.ends, prepend=0)
        self.longest = int(self.sizes.max())
        self.of_byte = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        pairs = [(left << 32 | right, whole) for token, whole in self.ids.items()
                 for cut in range(1, len(token))
                 if (left := self.ids.get(token[:cut])) is not None
                 and (right := self.ids.get(token[cut:])) is not None]
        keys, merged = np.array(pairs, np.int64).reshape(-1, 2).T
        self.bits = max(4, (4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, _NONE)
        at, waiting = self._slot(keys), np.arange(len(keys))
        while len(waiting):
            free = waiting[self.keys[at[waiting]] < 0]
            self.keys[at[free]] = keys[free]  # of several for one slot, the last stays
            waiting = waiting[self.keys[at[waiting]] != keys[waiting]]
            at[waiting] = (at[waiting] + 1) & (len(self.keys) - 1)
        self.merged[at] = merged

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _SPREAD >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of the token that each pair makes, or ``_NONE``."""
        keys = left << 32 | right
        keys[(left < 0) | (right < 0)] = -1
        shape, keys = keys.shape, keys.ravel()
        at = self._slot(keys)
        found = self.keys[at]
        out = np.where(found == keys, self.merged[at], _NONE)
        open_ = np.flatnonzero((found != keys) & (found >= 0) & (keys >= 0))
        while len(open_):
            at[open_] = (at[open_] + 1) & (len(self.keys) - 1)
            found = self.keys[at[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.merged[at[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return out.reshape(shape)


def _least_before(ranks: np.ndarray, reach: int) -> np.ndarray:
    """The least of the ``reach`` ranks before each one."""
    out = np.pad(ranks, ((0, 0), (1, 0)), constant_values=_NONE)[:, :-1]
    covered = 1
    while covered < reach:
        step = min(covered, reach - covered)
        out[:, step:] = np.minimum(out[:, step:], out[:, :-step])
        covered += step
    return out


def _lowest(ranks: np.ndarray, longest: int, leftmost: bool) -> np.ndarray:
    """Where the pairs of the lowest rank in their row stand.

    In a row of more tokens than the longest one has bytes, those are all that
    are lowest within that many tokens: others cannot grow into them before
    their turn.  ``leftmost`` leaves out pairs that follow an equal one.
    """
    if ranks.shape[1] <= longest:
        least = ranks.min(axis=1, initial=_NONE)[:, None]
        if leftmost:
            return (np.arange(ranks.shape[1]) == np.argmin(ranks, axis=1)[:, None]) & (least < _NONE)
        return (ranks == least) & (ranks < _NONE)
    before = _least_before(ranks, longest)
    after = _least_before(ranks[:, ::-1], longest)[:, ::-1]
    return (ranks < before + (not leftmost)) & (ranks <= after) & (ranks < _NONE)


def _joined(rows: np.ndarray, ranks: np.ndarray, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``rows`` with the pairs at ``where`` joined and the gaps closed, and
    which tokens are new."""
    rows, new = rows.copy(), np.pad(where, ((0, 0), (0, 1)))
    rows[new] = ranks[where]
    keep = rows >= 0
    keep[:, 1:] &= ~where
    size = keep.sum(axis=1)
    filled = np.arange(int(size.max(initial=0))) < size[:, None]
    closed, fresh = np.full(filled.shape, -1, np.int64), np.zeros(filled.shape, bool)
    closed[filled], fresh[filled] = rows[keep], new[keep]
    return closed, fresh


def merge_rows(rows: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Merge the rows of a matrix of token ids, padded with -1, to the end.

    Equal pairs of a row are joined in one round, so that a long run of one
    character takes few.  If a new token would go on to a pair of lower rank
    than its own, that pair comes before the other equal ones, and only the
    leftmost of these is joined.
    """
    done = np.full_like(rows, -1)
    number = np.arange(len(rows))
    ranks = vocabulary.rank(rows[:, :-1], rows[:, 1:])
    while True:
        where = _lowest(ranks, vocabulary.longest, leftmost=False)
        ended = ~where.any(axis=1)
        if ended.any():
            done[number[ended], :rows.shape[1]] = rows[ended]
            rows, ranks, where, number = (x[~ended] for x in (rows, ranks, where, number))
            if not len(rows):
                return done
        # Of equal pairs that overlap, such as those of "aaa", every second counts.
        column = np.arange(where.shape[1])
        begins = where.copy()
        begins[:, 1:] &= ~where[:, :-1]
        where &= (column - np.maximum.accumulate(np.where(begins, column, 0), axis=1)) % 2 == 0
        new, fresh = _joined(rows, ranks, where)
        new_ranks = vocabulary.rank(new[:, :-1], new[:, 1:])
        early = ((new_ranks < new[:, :-1]) & fresh[:, :-1]) | ((new_ranks < new[:, 1:]) & fresh[:, 1:])
        early = early.any(axis=1) & (where.sum(axis=1) > 1)
        if early.any():
            where[early] = _lowest(ranks[early], vocabulary.longest, leftmost=True)
            new, _ = _joined(rows, ranks, where)
            new_ranks = vocabulary.rank(new[:, :-1], new[:, 1:])
        rows, ranks = new, new_ranks


def _stretches(ends: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Places of the ``counts`` values before each of ``ends``, in a row."""
    last = np.cumsum(counts)
    return np.arange(last[-1] if len(last) else 0) + np.repeat(ends - last, counts)


def encode_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pieces, one after the other, and how many each has."""
    whole = np.array([vocabulary.ids.get(p, -1) for p in pieces], np.int64)
    size = np.array([*map(len, pieces)], np.int64)
    ends, data = np.cumsum(size), np.frombuffer(b"".join(pieces), np.uint8)
    counts = np.ones(len(pieces), np.int64)
    parts = [(np.flatnonzero(whole >= 0), whole[whole >= 0])]
    split = np.flatnonzero(whole < 0)
    bucket = np.ceil(np.log2(np.maximum(size[split], 1)) * 2)  # two for each doubling
    for members in (split[bucket == b] for b in np.unique(bucket)):
        width = int(size[members].max())
        step = max(1, MATRIX_CELLS // width)
        for chosen in (members[i:i + step] for i in range(0, len(members), step)):
            rows = np.full((len(chosen), width), -1, np.int64)
            rows[np.arange(width) < size[chosen][:, None]] = vocabulary.of_byte[
                data[_stretches(ends[chosen], size[chosen])]]
            rows = merge_rows(rows, vocabulary)
            counts[chosen] = (rows >= 0).sum(axis=1)
            parts.append((np.repeat(chosen, counts[chosen]), rows[rows >= 0]))
    piece, ids = (np.concatenate(x) for x in zip(*parts))
    return ids[np.argsort(piece, kind="stable")].astype(np.uint32), counts


class Encoder:
    """Encodes texts, and remembers the ids of up to ``KNOWN_PIECES`` pieces."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = PATTERN) -> None:
        self.vocabulary, self.pattern = vocabulary, regex.compile(pattern)
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text."""
        if len(self.number) > KNOWN_PIECES:
            self._forget()
        number, known = self.number, len(self.number)
        found = []
        for text in texts:
            pieces = self.pattern.findall(text)
            for piece in set(pieces).difference(number):
                number[piece] = len(number)
            found.append(np.fromiter(map(number.__getitem__, pieces), np.int64, len(pieces)))
        ids, counts = encode_pieces([p.encode() for p in islice(number, known, None)],
                                    self.vocabulary)
        self.ids, self.counts = np.append(self.ids, ids), np.append(self.counts, counts)
        ends = np.cumsum(self.counts)
        for own in found:
            yield self.ids[_stretches(ends[own], self.counts[own])].tobytes()


@lru_cache(maxsize=2)
def _vocabulary(tokens: tuple[bytes, ...]) -> Vocabulary:
    return Vocabulary(list(tokens))


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    """Texts of about ``BLOCK_CHARS`` together; null counts as empty."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "ids",
                 pattern: str = PATTERN) -> DataFrame:
    """``docs`` with the token ids of ``text_col`` in ``ids_col``, in its place.

    The ids are those of ordinary text: strings that name special tokens are
    split like any others.  A null or empty text has no ids.  A column that is
    already called ``ids_col`` is replaced.  Other columns are kept.
    """
    # A vocabulary has some ten thousand short tokens whatever the corpus.
    tokens = docs.sparkSession.sparkContext.broadcast(tuple(read_ranks(ranks_path)))
    kept = [c for c in docs.columns if c not in (text_col, ids_col)]
    schema = StructType([*(docs.schema[c] for c in kept), StructField(ids_col, BinaryType())])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(_vocabulary(tokens.value), pattern)
        for batch in batches:
            first = 0
            for texts in _blocks(batch.column(len(kept))):
                part = batch.slice(first, len(texts))
                first += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(encode(texts), pa.binary())],
                    [*kept, ids_col])

    return docs.select(*kept, text_col).mapInArrow(encoded, schema)


def decoder(docs: DataFrame, ranks_path: str):
    """A function that turns a column of token ids into the bytes of the text.
    An id that the vocabulary doesn't have is an error."""
    tokens = docs.sparkSession.sparkContext.broadcast(tuple(read_ranks(ranks_path)))

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(tokens.value)
        out = []
        for ids in column:
            own = np.frombuffer(ids.as_py() or b"", np.uint32).astype(np.int64)
            out.append(vocabulary.bytes[_stretches(vocabulary.ends[own], vocabulary.sizes[own])]
                       .tobytes())
        return pa.array(out, pa.binary())

    def decode(ids: Column) -> Column:
        return decoded(ids)

    return decode
