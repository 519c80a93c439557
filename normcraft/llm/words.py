"""Words of whole Arrow batches as NumPy arrays.

Texts are split at separator bytes and every word becomes a 64-bit fingerprint, all with
array operations, so a task reads tens of megabytes a second without a Python object per
word. Equal words have equal fingerprints. Bytes are mixed in one after the other and words
are weighted by unrelated numbers, so patterned texts collide no more than others: with a
chance of about one in 2^64, which the operators treat as never.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = np.uint64(0x9E3779B97F4A7C13)
_KEEP = np.array([256**i - 1 for i in range(9)], np.uint64)  # the first i of eight bytes
_weights = np.zeros(0, np.uint64)


def byte_table(members: bytes) -> np.ndarray:
    """Lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


SPACES = byte_table(b"\x20\t\n\x0b\x0c\r")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def weights(count: int) -> np.ndarray:
    """At least ``count`` odd numbers without a pattern, always the same."""
    global _weights
    if len(_weights) < count:
        _weights = mix(np.arange(1, 2 * count + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
    return _weights


@dataclass(frozen=True)
class Words:
    """Words of several texts, one after the other.

    ``first[i]`` is the number of the first word of text i, ``first[-1]`` the number of
    words; ``start`` and ``end`` are byte positions in ``data``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    prints: np.ndarray
    first: np.ndarray

    def text(self, row: int) -> range:
        return range(self.first[row], self.first[row + 1])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text begins and ends; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0]:offsets[-1]] if data_buffer else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def fingerprints(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit fingerprint of every byte range, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each position
    left, at = end - start, start
    prints, some = left.astype(np.uint64), np.arange(len(start))
    while len(some):
        prints[some] = mix((prints[some] ^ (eight[at] & _KEEP[np.minimum(left, 8)])) + _STEP)
        more = left > 8
        some, left, at = some[more], left[more] - 8, at[more] + 8
    return prints


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the values, one after the other."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())]


def split_words(texts: pa.Array, separators: np.ndarray = SPACES, fold: np.ndarray | None = None) -> Words:
    """Words of each text; a null text has none. ``fold`` maps bytes before the split."""
    data, offsets = text_bytes(texts)
    if fold is not None:
        data = fold[data]
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    touching = edges[inside[edges] & inside[edges + 1]]  # the last word of a text meets the first of the next
    begins[touching] = ends[touching] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(data, start, end, fingerprints(data, start, end), np.searchsorted(start, offsets))


def grams(prints: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of the ``size`` words that start at each position, where they fit."""
    count = max(len(prints) - size + 1, 0)
    total = np.full(count, size, np.uint64)
    for i, weight in enumerate(weights(size)[:size]):
        total += prints[i:i + count] * weight
    return mix(total)


def run_prints(prints: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Fingerprint of each run of words, whatever its length."""
    end = np.cumsum(length)
    place = np.arange(length.sum()) - np.repeat(end - length, length)
    sums = np.zeros(len(place) + 1, np.uint64)
    np.cumsum(gather(prints, start, length) * weights(int(length.max(initial=0)))[place], out=sums[1:])
    return mix(sums[end] - sums[end - length] + length.astype(np.uint64))


def slices(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The rows in runs of at most ``most_bytes`` of text, or one longer text."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0)).astype(np.int64)
        ends, at = np.cumsum(sizes), 0
        while at < len(sizes):
            before = ends[at - 1] if at else 0
            to = max(int(np.searchsorted(ends, before + most_bytes, "right")), at + 1)
            yield batch.slice(at, to - at)
            at = to
        pa.default_memory_pool().release_unused()  # the executor shares its memory with other tasks
