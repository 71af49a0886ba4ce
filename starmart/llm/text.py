"""Words of whole Arrow batches as 64-bit hashes, computed with numpy on the UTF-8 bytes.

A word is a longest run of bytes that are not separators. ``SPACES`` are
space and the control characters tab to carriage return; ``NON_LETTERS``
also takes every other ASCII character that is no letter or digit, so
punctuation neither joins nor changes words. A to Z are lower-cased; all
other bytes stay as they are.

Hashes stand for the words. Those of words have 64 bits: any two of ten million different words
collide with a probability below 0.00001. Those of shingles have 52 bits, so there it is about 1 %.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
NON_LETTERS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finalizer of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 to base**(n-1), modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)[:n]


_CHAR = mix(np.arange(1, 257, dtype=np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and where each begins (and the last ends).

    Nulls count as empty texts.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text, so that working arrays stay small.

    A longer text gets a batch of its own; no text is cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows, start + 4096)
            yield batch.slice(start, stop - start)
            start = stop


@dataclass
class Words:
    """All words of a batch in order; text i has those from first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words(column: pa.Array, separators: np.ndarray = SPACES) -> Words:
    data, offsets = text_bytes(column)
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    # A word begins where the byte before is a separator or belongs to another text.
    edge[:-1] = inside
    edge[1:-1] &= ~inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    edge[cuts] = inside[cuts]
    begin = np.flatnonzero(edge[:-1])
    stop = np.zeros(len(data) + 1, bool)
    stop[1:] = inside
    stop[1:-1] &= ~inside[1:]
    stop[cuts] = inside[cuts - 1]
    end = np.flatnonzero(stop)
    first = np.searchsorted(begin, offsets)
    if not len(begin):
        return Words(np.zeros(0, np.uint64), first, begin, end)
    length = end - begin
    # Bytes of words only, each weighed by its place in the word.
    kept = np.flatnonzero(inside)
    starts = np.concatenate([[0], np.cumsum(length)[:-1]])
    place = np.arange(len(kept)) - np.repeat(starts, length)
    weighed = _CHAR[_LOWER[data[kept]]] * powers(_BASE, int(length.max()))[place]
    return Words(mix(np.add.reduceat(weighed, starts)), first, begin, end)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` successive words, in order; texts are not told apart."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out *= _STEP
        out += hashes[i:i + n]
    return mix(out)


def owners(first: np.ndarray) -> np.ndarray:
    """For the items of texts that begin at ``first``, the text of each."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and where each text's begin.

    A text of fewer words than ``size`` has its whole sequence as its one
    shingle; a text without words has none. Shingles are hashes of 52 bits:
    with the text's number above them one plain sort serves all texts. At most
    4096 texts at a time.
    """
    counts = found.counts
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), per_text)
    first = np.concatenate([[0], np.cumsum(per_text)])
    at = np.arange(first[-1]) + np.repeat(found.first[:-1] - first[:-1], per_text)
    full = windows(found.hashes, size)
    out = full[np.minimum(at, len(full) - 1)] if len(full) else np.zeros(len(at), np.uint64)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = found.hashes[found.first[i]:found.first[i + 1]]
        out[first[i]] = mix(windows(own, len(own)) + np.uint64(len(own)))[0]
    keys = np.sort((text << np.uint64(52)) | (out >> np.uint64(12)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    first = np.searchsorted(keys >> np.uint64(52), np.arange(len(counts) + 1, dtype=np.uint64))
    return keys & np.uint64((1 << 52) - 1), first
