"""Vectorised word and shingle hashes of whole text batches.

A word is a maximal run of letters, digits and non-ASCII characters in the
lower-cased text; ASCII white space and punctuation separate words. Every
function works on all words of a text, and equal word sequences give equal
hashes on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_RANDOM = np.random.default_rng(20_000_003)
_BYTE_VALUE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_SHINGLE_FACTOR = _RANDOM.integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


@dataclass(frozen=True)
class Words:
    """All words of consecutive rows: ``hashes`` in text order, ``bounds[i]:bounds[i + 1]`` those of row i."""

    first_row: int
    hashes: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """The row (counted within this slice) of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if length <= 2 * SLICE_BYTES:
            _powers[base] = table
    return table[:length]


def hash_words(texts: pa.Array | pa.ChunkedArray, lower: Callable = pc.utf8_lower) -> Iterator[Words]:
    """Word hashes of a column of texts (null: no words), slice by slice in row order; ``lower`` puts them in lower case."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    slice_of = np.concatenate([[0], np.cumsum(sizes)[:-1]]) // SLICE_BYTES if len(sizes) else sizes
    edges = np.flatnonzero(np.diff(slice_of, prepend=-1, append=-1))
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        yield _hash_slice(start, lower(texts.slice(start, end - start)))


def _hash_slice(first_row: int, texts: pa.LargeStringArray) -> Words:
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    text = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = _WORD_BYTE[text]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    row_starts = offsets[(offsets > 0) & (offsets < len(text))]
    starts[row_starts] = inside[row_starts]
    ends[row_starts - 1] = inside[row_starts - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[text] * _power_table(_BASE, len(text)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(text) + 1)[starts])
    return Words(first_row, hashes, np.searchsorted(starts, offsets))


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and their bounds per row.

    A text of fewer words has one shingle, made of all its words; a text
    without words has none.
    """
    counts = np.diff(words.bounds)
    n_shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n_shingles)])
    row = np.repeat(np.arange(len(counts)), n_shingles)
    first = words.bounds[row] + np.arange(bounds[-1]) - bounds[row]
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(first), np.uint64)
    short = np.flatnonzero(counts[row] < size)
    for k in range(size):
        part = padded[first + k] * _SHINGLE_FACTOR[k]
        part[short[counts[row[short]] <= k]] = 0
        total += part
    return mix(total), bounds
