"""Word hashes and shingle sets of many texts at once, on numpy arrays.

Arrow hands a batch of texts to Python as one byte buffer with offsets.  The
functions here work on that buffer as a whole, a block of about a megabyte at
a time, so memory stays bounded however long the texts are (a text longer
than a block is a block of its own) and no Python string is made.

A word is a maximal run of bytes other than space and 0x09-0x0D; A-Z count as
a-z.  Words are told apart by a 64-bit polynomial hash, shingles by 52 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 4096
SHINGLE_BITS = 52

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_LOW = np.uint64((1 << SHINGLE_BITS) - 1)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII character but letters and digits.
NO_LETTER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (xor-shift and multiply)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE[65:91] = _BYTE[97:123]


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def up_to(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)
    return up_to(_BASE), up_to(pow(_BASE, -1, 1 << 64))


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets) of successive runs of texts, of ``most`` bytes or one
    text; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), first + BLOCK_TEXTS, len(texts))
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and where each text's words begin in them.
    ``between`` tells which bytes part words."""
    inside = ~between[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = inside[inner]
    ends[inner - 1] = inside[inner - 1]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE
                ) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each text's words begin in them."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    start, end, firsts = word_spans(data, offsets, between)
    power, inverse = _powers(max(BLOCK_BYTES, 1 << (len(data) - 1).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start]), firsts


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of every text, ascending by hash, and
    where each text's shingles begin.  A text of fewer words has one shingle,
    its whole word sequence; a text without words has none."""
    words, firsts = word_hashes(data, offsets)
    counts = np.diff(firsts)
    weights = mix(np.arange(1, size + 1, dtype=np.uint64))
    n = max(0, len(words) - size + 1)
    values = np.zeros(n, np.uint64)
    for k in range(size):
        values += words[k:k + n] * weights[k]
    text = np.repeat(np.arange(len(counts)), counts)
    whole = np.arange(n) + size <= firsts[1:][text[:n]]
    values, text = values[whole], text[:n][whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    few = np.full(len(short), 0x5851F42D4C957F2D, np.uint64) + counts[short].astype(np.uint64)
    for k in range(size - 1):
        has = counts[short] > k
        few[has] += words[firsts[short[has]] + k] * weights[k]
    values, text = np.concatenate([values, few]), np.concatenate([text, short])
    keyed = (text.astype(np.uint64) << np.uint64(SHINGLE_BITS)) | (mix(values) & _LOW)
    keyed.sort()
    keyed = keyed[np.concatenate([[True], keyed[1:] != keyed[:-1]])] if len(keyed) else keyed
    edges = np.arange(len(counts) + 1, dtype=np.uint64)
    at = np.searchsorted(keyed >> np.uint64(SHINGLE_BITS), edges)
    return keyed & _LOW, at


def list_array(values: np.ndarray, firsts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A column of lists from flat values."""
    return pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(values).cast(kind))
