"""Periodic runs of words: stretches in which the same few words come again and again.

A run is a stretch with smallest period q (words q apart are equal) that no neighbouring
word extends. Texts are searched by internal pattern matching. Blocks of 4, 8, 16, ... words
that overlap by half lie so close that every run holds a block together with its next copy,
less than three block lengths away. The suffix array of a text lists the places of all words
that begin alike, so a block's copies are one range of it, and a wavelet tree finds the
next copy after any place (range successor). Copies nearer than half a block form
progressions, whose ends give the few periods left to try. Each candidate is extended
both ways as far as it holds.

All texts of a batch are searched together, in arrays. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saferow.llm.wordarrays import Words, find_words, pieces

SMALLEST_BLOCK = 2  # as a power of two
BATCH_BYTES = 1_000_000


class SuffixArray:
    """Suffixes of some texts, sorted within each text, with ranks for their first 1, 2, 4, ... words.

    `order` holds, text after text, the places of its sorted suffixes. `ranks[k][i]` is where
    the suffixes that begin with the same 2^k words as suffix i start in `order`.
    """

    def __init__(self, words: np.ndarray, first: np.ndarray) -> None:
        n = len(words)
        self.owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        self.first = first
        kinds, code = np.unique(words, return_inverse=True)
        key = self.owner * len(kinds) + code
        self.order = np.argsort(key, kind="stable").astype(np.int32)
        self.ranks = [np.full(n + 1, -1, dtype=np.int32)]  # one more than there are places, and equal to no other
        self.ranks = [self._renewed(key[self.order], np.arange(n))]
        open_ = np.flatnonzero(self._shared(self.ranks[0][self.order]))
        while len(open_):
            rank, step = self.ranks[-1], 1 << (len(self.ranks) - 1)
            item = self.order[open_]
            after = item + step
            inside = after < first[self.owner[item] + 1]
            key = rank[item].astype(np.int64) * (n + 1) + np.where(inside, rank[np.minimum(after, n)] + 1, 0)
            place = np.argsort(key, kind="stable")
            self.order[open_] = item[place]
            self.ranks.append(self._renewed(key[place], open_))
            open_ = open_[self._shared(self.ranks[-1][self.order[open_]])]

    def _renewed(self, key: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The last ranks, renewed for the suffixes that stand at `at` in the order, sorted by `key`."""
        rank = self.ranks[-1].copy()
        new = np.concatenate(([True], key[1:] != key[:-1]))[: len(key)]
        rank[self.order[at]] = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        return rank

    @staticmethod
    def _shared(rank: np.ndarray) -> np.ndarray:
        """Which of some sorted ranks occur more than once."""
        same = np.concatenate(([False], rank[1:] == rank[:-1], [False]))
        return (same[1:] | same[:-1])[: len(rank)]

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal from places a and b on, a < b being in one text."""
        length = np.zeros(len(a), dtype=np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            rank = self.ranks[k]
            length += (rank[a + length] == rank[b + length]).astype(np.int64) << k
        return length

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal before places a and b, a < b being in one text."""
        length, start = np.zeros(len(a), dtype=np.int64), self.first[self.owner[a]]
        for k in range(len(self.ranks) - 1, -1, -1):
            i, j, rank = a - length - (1 << k), b - length - (1 << k), self.ranks[k]
            length += ((i >= start) & (rank[np.maximum(i, 0)] == rank[np.maximum(j, 0)])).astype(np.int64) << k
        return length


class WaveletTree:
    """Range successor: the smallest value from x on among values[left:right], for many queries at once."""

    def __init__(self, values: np.ndarray) -> None:
        self.bits = int(values.max(initial=0)).bit_length()
        self.zeros = []  # by bit, highest first: how many of the first i values lack it
        for bit in range(self.bits - 1, -1, -1):
            lacks = (values >> bit & 1) == 0
            self.zeros.append(np.concatenate(([0], np.cumsum(lacks))).astype(np.int32))
            values = np.concatenate((values[lacks], values[~lacks]))

    def successor(self, left: np.ndarray, right: np.ndarray, x: np.ndarray, none: int) -> np.ndarray:
        """`none` stands where no value is as large as x."""
        a, b, smaller = left, right, np.where(x >> self.bits > 0, right - left, 0)
        for k, zeros in enumerate(self.zeros):
            high = (x >> (self.bits - 1 - k) & 1) == 1
            za, zb = zeros[a], zeros[b]
            smaller = smaller + np.where(high & (x >> self.bits == 0), zb - za, 0)
            a, b = np.where(high, zeros[-1] + a - za, za), np.where(high, zeros[-1] + b - zb, zb)
        found = smaller < right - left
        a, b, place, value = left, right, np.where(found, smaller, 0), np.zeros(len(x), dtype=np.int64)
        for zeros in self.zeros:
            za, zb = zeros[a], zeros[b]
            high = place >= zb - za
            value = value * 2 + high
            place = np.where(high, place - (zb - za), place)
            a, b = np.where(high, zeros[-1] + a - za, za), np.where(high, zeros[-1] + b - zb, zb)
        return np.where(found, value, none)


def _candidates(suffixes: SuffixArray, tree: WaveletTree, level: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) pairs among which, for each run that suits blocks of 2^level words, is its period."""
    size, rank, first = 1 << level, suffixes.ranks[level], suffixes.first
    lengths = np.diff(first)
    blocks = np.maximum(0, (lengths - size) // (size // 2) + 1) * (lengths >= size)
    block = np.repeat(first[:-1], blocks) + (np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * (size // 2)
    left = rank[block].astype(np.int64)
    right = left + np.bincount(rank[:-1], minlength=len(rank))[left]
    more = right - left > 1
    block, left, right = block[more], left[more], right[more]
    base = first[suffixes.owner[block]]
    far = 4 * len(rank)  # beyond every place

    def copy_from(place: np.ndarray, of: np.ndarray) -> np.ndarray:
        """The first copy of the blocks `of` from these places on."""
        return base[of] + tree.successor(left[of], right[of], place - base[of], far)

    def stretch(place: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the period that holds at a place begins and ends."""
        return place - suffixes.behind(place, place + period), place + period + suffixes.ahead(place, place + period)

    # Copies nearer than half a block continue the block itself; their distance is its period.
    of = np.arange(len(block))
    place = copy_from(block + 1, of)
    near = place - block <= size // 2
    yield block[near], (place - block)[near]
    place[near] = copy_from(stretch(block[near], (place - block)[near])[1] - size + 1, of[near])
    while True:
        some = place - block[of] < 3 * size
        of, place = of[some], place[some]
        if not len(of):
            return
        following = copy_from(place + 1, of)
        near = following - place <= size // 2
        yield block[of[~near]], (place - block[of])[~near]
        # A progression of copies: it and the block itself lie in two stretches of one small period. A run
        # shifts one onto the other, so that their ends or their beginnings meet, unless they touch.
        period = (following - place)[near]
        own, other = block[of[near]], place[near]
        (own_start, own_end), (start, end) = stretch(own, period), stretch(other, period)
        yield own, end - own_end
        yield own, start - own_start
        last = np.minimum(end - size, own + 3 * size - 1)
        many = np.where(start <= own_end, (last - other) // period + 1, 1)
        step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        yield np.repeat(own, many), np.repeat(other - own, many) + step * np.repeat(period, many)
        place = following
        place[near] = copy_from(end - size + 1, of[near])


def find_runs(words: np.ndarray, first: np.ndarray, shortest: int) -> np.ndarray:
    """Rows (text, start, length, period) of all runs of `shortest` words and two periods at least, sorted.

    `words` are numbers that stand for words; text t holds words first[t] to first[t + 1].
    """
    suffixes = SuffixArray(words, first)
    found = [np.zeros((0, 4), dtype=np.int64)]
    if len(suffixes.ranks) > SMALLEST_BLOCK:
        tree = WaveletTree(suffixes.order - first[suffixes.owner[suffixes.order]])
        for level in range(SMALLEST_BLOCK, len(suffixes.ranks)):
            for place, period in _candidates(suffixes, tree, level):
                fits = (period > 0) & (place + period < first[suffixes.owner[place] + 1])
                place, period = place[fits], period[fits]
                start = place - suffixes.behind(place, place + period)
                length = place + period + suffixes.ahead(place, place + period) - start
                long = length >= np.maximum(shortest, 2 * period)
                text = suffixes.owner[place]
                found.append(np.stack((text, start - first[text], length, period), axis=1)[long])
    runs = np.unique(np.concatenate(found), axis=0)
    # A multiple of a run's period gives the same stretch again.
    smallest = np.concatenate(([True], (runs[1:, :3] != runs[:-1, :3]).any(axis=1)))[: len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapsed(words: Words, runs: np.ndarray) -> pa.Array:
    """Each text's words, without those that only repeat a run's first period, joined by single blanks."""
    n = len(words.begin)
    change = np.zeros(n + 1, dtype=np.int64)
    at = words.first[runs[:, 0]] + runs[:, 1]
    np.add.at(change, at + runs[:, 3], 1)
    np.add.at(change, at + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(change)[:n] == 0)
    last = np.zeros(len(kept), dtype=bool)
    last[np.searchsorted(kept, words.first[1:])[np.diff(np.searchsorted(kept, words.first)) > 0] - 1] = True
    inside = np.zeros(len(words.data) + 1, dtype=np.int8)
    np.add.at(inside, words.begin[kept], 1)
    np.add.at(inside, words.end[kept] + ~last, -1)  # the blank after a word comes along, but not after the last
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    blank = np.zeros(len(words.data), dtype=bool)
    blank[words.end[kept]] = True
    data = np.where(blank, np.uint8(32), words.data)[inside]
    bounds = np.concatenate(([0], np.cumsum(inside)))[words.bounds].astype(np.int32)
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shortest: int = 12) -> DataFrame:
    """(doc_id, runs, collapsed) for every document.

    `runs` lists all runs of at least `shortest` words and two periods, as (start, length, period) in
    words counted from 0, by start and then period. `collapsed` is the text without the words that lie
    in a run after its first period, joined by single blanks. Null and blank texts have no runs and
    collapse to an empty text; repeated rows give repeated results, an empty table an empty one.
    """
    columns = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", BATCH_BYTES):
            words = find_words(piece.column(1), lower=False)
            runs = find_runs(words.hash, words.first, shortest)
            each = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], fields=list(run))
            bounds = np.searchsorted(runs[:, 0], np.arange(piece.num_rows + 1)).astype(np.int32)
            listed = pa.ListArray.from_arrays(pa.array(bounds), each)
            yield pa.RecordBatch.from_arrays([piece.column(0), listed, _collapsed(words, runs)], names=["doc_id", "runs", "collapsed"])

    kind = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(
        search, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    )
