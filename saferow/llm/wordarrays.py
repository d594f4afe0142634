"""Words of whole columns of text as numpy arrays, for tasks that read Arrow batches.

A batch is cut into pieces of bounded size (a longer document is a piece of its
own), and the words of a piece are found and hashed together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2_000_000
HASH_BYTES = 4_000_000

_IS_BLANK = np.zeros(256, dtype=bool)
_IS_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_TO_LOWER = np.arange(256, dtype=np.uint8)
_TO_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so its powers have inverses modulo 2^64


def mixed(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values, so that every bit depends on all."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of one odd number modulo 2^64, as far as they were needed yet."""

    def __init__(self, base: int) -> None:
        self.base, self.known = np.uint64(base), np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            steps = np.full(n, self.base, dtype=np.uint64)
            steps[0] = 1
            self.known = np.cumprod(steps, dtype=np.uint64)
        return self.known[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(pow(_BASE, -1, 1 << 64))


@dataclass
class Words:
    """Words of some documents: document k holds words first[k] to first[k + 1]."""

    data: np.ndarray  # the bytes of all texts, with a line feed after each
    begin: np.ndarray  # of each word, in data
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray  # where each text begins in data, and where the last ends

    def owner(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each run of `width` words that lies in one document."""
        n = len(self.hash) - width + 1
        if n <= 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        inside = self.first[1:][self.owner()[:n]] >= np.arange(n) + width
        start = np.flatnonzero(inside)
        return start, window_hashes(self.hash, width)[start]


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of `width` values, by joining runs of doubled length."""
    done, covered, power = None, 0, words
    size, factor = 1, np.uint64(0xD6E8FEB86659FD93)
    total = len(words) - width + 1
    while size <= width:
        if width & size:
            part = power[covered : covered + total]
            done = part if done is None else mixed(done * factor + part)
            covered += size
        if 2 * size <= width:
            power = mixed(power[:-size] * factor + power[size:])
        size *= 2
    return mixed(done + np.uint64(width))


def find_words(texts: pa.Array, lower: bool, edges: bytes = b"") -> Words:
    """Words of each text, split at ASCII blanks; null texts have none.

    `lower` turns A-Z into a-z. Bytes listed in `edges` are cut from both ends of
    each word, and words of nothing else are left out.
    """
    raw = pc.fill_null(texts, "").cast(pa.binary())
    lengths = np.asarray(pc.binary_length(raw)).astype(np.int64) + 1
    data = np.frombuffer(b"\n".join(raw.to_pylist()) + b"\n", dtype=np.uint8)
    if lower:
        data = _TO_LOWER[data]
    blank = _IS_BLANK[data]
    edge = np.flatnonzero(np.diff(blank, prepend=True))
    begin, end = edge[0::2], edge[1::2]
    if edges:
        loose = np.isin(np.arange(256), np.frombuffer(edges, dtype=np.uint8))
        solid = np.concatenate((np.flatnonzero(~loose[data] & ~blank), [len(data)]))
        first_solid, after_solid = np.searchsorted(solid, begin), np.searchsorted(solid, end)
        full = first_solid < after_solid
        begin, end = solid[first_solid[full]], solid[after_solid[full] - 1] + 1
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    first = np.searchsorted(begin, bounds)
    return Words(data, begin, end, first, _hashes(data, begin, end), bounds)


def _hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    found, k = np.empty(len(begin), dtype=np.uint64), 0
    while k < len(begin):
        stop = max(k + 1, int(np.searchsorted(end, begin[k] + HASH_BYTES, "right")))
        a, b = begin[k], end[stop - 1]
        sums = np.zeros(b - a + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[data[a:b]] * _UP.upto(b - a), out=sums[1:])
        s, e = begin[k:stop] - a, end[k:stop] - a
        found[k:stop] = (sums[e] - sums[s]) * _DOWN.upto(b - a)[s]
        k = stop
    return mixed(found)


def pieces(batches: Iterator[pa.RecordBatch], text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows in runs whose texts take about `limit` bytes at most."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        size = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(column), 0)).astype(np.int64))
        k = 0
        while k < batch.num_rows:
            done = size[k - 1] if k else 0
            stop = max(k + 1, int(np.searchsorted(size, done + limit, "right")))
            yield batch.slice(k, stop - k)
            k = stop


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One list for each count, of consecutive values."""
    bounds = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values, type=kind))
