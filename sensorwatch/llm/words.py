"""Words of whole texts as flat arrays: one set of numpy arrays for many texts at once.

A word is a run of bytes other than space and tab to carriage return, with A-Z in lower case. Texts
arrive as Arrow batches inside Spark tasks and are worked through in slices of a few megabytes, so
memory stays bounded by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUE = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 3
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, kept between calls."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        grown = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            grown.append(np.multiply.accumulate(steps))
        if size > 4 * SLICE_BYTES:
            return tuple(grown)
        _powers = tuple(grown)
    return _powers


@dataclass
class Words:
    """Words of ``n_rows`` texts in reading order."""

    n_rows: int
    row: np.ndarray       # text each word belongs to
    start: np.ndarray     # first byte of the word in ``data``
    length: np.ndarray    # bytes in the word
    hash: np.ndarray      # 64-bit hash of the lower-cased word
    data: np.ndarray      # bytes of all texts, as given
    lower: np.ndarray     # the same with A-Z in lower case
    sums: np.ndarray      # running hash sums over ``lower``, from which any stretch has its hash

    def hash_of(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Hashes of stretches of the lower-cased bytes."""
        inverses = _base_powers(len(self.data) + 1)[1]
        return mix((self.sums[start + length] - self.sums[start]) * inverses[start] + length.astype(np.uint64))

    @property
    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.bincount(self.row, minlength=self.n_rows)

    def take(self, index: np.ndarray) -> pa.Array:
        """The lower-cased words at ``index`` as an Arrow binary array."""
        lengths = self.length[index]
        ends = np.cumsum(lengths)
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        at = np.arange(offsets[-1]) + np.repeat(self.start[index] - offsets[:-1], lengths)
        data = self.lower[at]
        return pa.Array.from_buffers(pa.binary(), len(index), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of an Arrow string or binary array; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return offsets - offsets[0], data


def split_words(texts: pa.Array) -> Words:
    offsets, data = flat_bytes(texts)
    lower = _LOWER[data]
    size = len(data)
    # A boundary after each text keeps words of neighbouring texts apart.
    solid = ~_SPACE[data]
    first = np.zeros(size + 1, dtype=bool)
    first[offsets] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | first[1:size]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | first[1:size]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    powers, _ = _base_powers(size + 1)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[lower] * powers[:size], out=sums[1:])
    words = Words(len(offsets) - 1, row, start, end - start, start, data, lower, sums)
    words.hash = words.hash_of(start, end - start)
    return words


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds a few megabytes of ``column`` (or one longer text)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets, _ = flat_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1
            end = min(max(end, at + 1), at + SLICE_ROWS, batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``size`` words per text, as (text, 53-bit hash) sorted by both.

    A text of fewer words, but at least one, has its whole sequence as its only run. Texts number
    at most ``SLICE_ROWS``, so text and hash share one sortable 64-bit key.
    """
    n, counts = len(words.hash), words.counts
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    firsts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    left = (firsts + counts)[words.row] - np.arange(n)     # words from here to the text's end
    run = np.zeros(n, dtype=np.uint64)
    padded = np.concatenate([words.hash, np.zeros(size, np.uint64)])
    for j in range(size):
        run = run * np.uint64(0xD6E8FEB86659FD93) + np.where(left > j, padded[j:j + n], np.uint64(0))
    whole = (counts[words.row] < size) & (np.arange(n) == firsts[words.row])
    keep = (left >= size) | whole
    key = (words.row[keep].astype(np.uint64) << np.uint64(53)) | (mix(run[keep]) >> np.uint64(11))
    key = np.sort(key)
    key = key[np.concatenate([[True], key[1:] != key[:-1]])]
    return (key >> np.uint64(53)).astype(np.int64), key & np.uint64((1 << 53) - 1)
