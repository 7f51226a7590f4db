"""Word hashes and shingles of a whole batch of texts with array operations.

A word is a run of ASCII letters, digits and non-ASCII characters, in lower
case. Hashes depend only on the characters, so they agree between tasks,
machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20  # texts are hashed in slices of about this size, to stay in cache

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEEDS = np.random.default_rng(20240601)
_BYTE_VALUES = _SEEDS.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_WORD_FACTORS = _SEEDS.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64; grows when a longer text comes."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, CHUNK_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.cumprod(table, dtype=np.uint64)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def byte_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into them) of consecutive runs of rows
    that hold about CHUNK_BYTES; null is an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else \
        np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the number of words up to each row
    (so the words of row i are ``hashes[ends[i]:ends[i + 1]]``)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = _IS_WORD[data]
    fresh = np.zeros(len(data) + 1, bool)  # a row's first byte never continues a word
    fresh[offsets] = True
    starts = np.flatnonzero(inside & (fresh[:-1] | ~np.concatenate(([False], inside[:-1]))))
    stops = np.flatnonzero(inside & (fresh[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data))[:len(data)], out=sums[1:])
    hashes = (sums[stops] - sums[starts]) * _power_table(_INVERSE, len(data))[starts]
    return mix(hashes), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of five words, and the number of shingles up to each
    row. A text of one to four words has one shingle, its whole word sequence;
    a text without words has none."""
    counts = np.diff(ends)
    sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, (counts > 0).astype(int))
    out_ends = np.concatenate(([0], np.cumsum(sizes)))
    padded = np.concatenate((words, np.zeros(SHINGLE_WORDS, np.uint64)))
    first = np.repeat(ends[:-1] - out_ends[:-1], sizes) + np.arange(out_ends[-1])
    left = np.repeat(ends[1:], sizes) - first  # words from here to the end of the row
    total = np.zeros(len(first), np.uint64)
    for k, factor in enumerate(_WORD_FACTORS):
        total += np.where(left > k, padded[first + k], 0).astype(np.uint64) * factor
    return mix(total), out_ends


def text_shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, shingle hashes, ends by row) for consecutive runs of rows."""
    for first, data, offsets in byte_slices(pc.utf8_lower(pc.fill_null(texts, ""))):
        yield first, *shingles(*word_hashes(data, offsets))
