"""Remove passages that an earlier document already holds, by joining hashes of blocks and windows.

A word is a duplicate if it lies in a window of `width` words that a document
with a smaller id holds too.

Texts are indexed by blocks. Anchors are words chosen by content: of each
`width - ANCHOR + 1` consecutive runs of ANCHOR words, the one with the smallest
hash. Equal passages of `width` words hence share an anchor. The block of an anchor holds all
windows of `width` words whose first anchor it is, about twenty of them. Most of
a long passage is found by whole blocks: if a smaller id holds an equal block, all
its windows are duplicates. At the ends of passages, where a block as a
whole is new but its anchor isn't, the single windows are looked up.

Ids order the documents; null ids come last. Rows that share an id are of one
age and don't remove each other's words. Null and blank texts have no words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saferow.llm.columns import saved, written
from saferow.llm.wordarrays import Words, find_words, lists, mixed, pieces, window_hashes
from saferow.operators.keys import lookup_join

ANCHOR = 8
LAST = (1 << 63) - 1


def _first_anchor(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and hash of each window of `width` words, and the place of its anchor."""
    start, hashes = words.windows(width)
    if not len(start):
        return start, hashes, start
    runs = window_hashes(words.hash, ANCHOR)
    span = width - ANCHOR + 1
    # The smallest of `span` values from each place on, rightmost of equals, by runs of doubled length.
    best, size = np.arange(len(runs)), 1
    while size < span:
        step = min(size, span - size)
        a, b = best[:-step], best[step:]
        best = np.where(runs[b] <= runs[a], b, a)
        size += step
    return start, hashes, best[start]


def _blocks(words: Words, width: int) -> tuple[np.ndarray, ...]:
    """Blocks in order: their first window (as a position in start), windows, document, and hashes of anchor and block."""
    start, hashes, anchor = _first_anchor(words, width)
    owner = words.owner()[start]
    new = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]))))
    if not len(start):
        new = start
    size = np.diff(np.append(new, len(start)))
    # The first and the last window and their distance make up the block's hash, with those between.
    order = np.arange(len(start)) - np.repeat(new, size)
    parts = mixed(hashes ^ mixed(order.astype(np.uint64)))
    block = np.add.reduceat(parts, new) if len(new) else parts
    runs = window_hashes(words.hash, ANCHOR)[anchor[new]] if len(new) else hashes
    return new, size, owner[new], runs, mixed(block + size.astype(np.uint64)), start, hashes


def _index(width: int):
    """Tasks that list (row, age, number, anchor, block) for each block of each text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            new, _, owner, anchor, block, _, _ = _blocks(find_words(piece.column(2), lower=False), width)
            number = np.arange(len(new)) - np.searchsorted(owner, owner)
            columns = [piece.column(k).take(pa.array(owner)) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(number.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(block.view(np.int64))],
                names=["row", "age", "number", "anchor", "block"],
            )

    return scan


def _kept(words: Words, gone: np.ndarray) -> list[str]:
    """SHA-256 of each text's remaining words, joined by one space."""
    found = []
    for k, (a, b) in enumerate(pairwise(words.bounds)):
        left = compress(words.data[a:b].tobytes().split(), ~gone[words.first[k] : words.first[k + 1]])
        found.append(hashlib.sha256(b" ".join(left)).hexdigest())
    return found


def _covered(words: Words, starts: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in one of the windows."""
    steps = np.zeros(len(words.hash) + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + width, -1)
    return np.cumsum(steps)[:-1] > 0


def _parse(width: int):
    """Tasks that mark the words of known blocks and list the windows to look up one by one."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words = find_words(piece.column(3), lower=False)
            new, size, owner, _, _, start, hashes = _blocks(words, width)
            first = np.searchsorted(owner, np.arange(piece.num_rows))
            known, open_ = np.zeros(len(new), bool), np.zeros(len(new), bool)
            for marked, column in ((known, 4), (open_, 5)):
                for k, numbers in enumerate(piece.column(column)):
                    if numbers.is_valid:
                        marked[first[k] + np.asarray(numbers.values)] = True
            found = start[np.repeat(known, size)]
            asked = np.repeat(open_, size)
            at, which = start[asked] - words.first[np.repeat(owner, size)[asked]], np.repeat(owner, size)[asked]
            counts = np.bincount(which, minlength=piece.num_rows)
            spans = words.owner()[found] if len(found) else found
            known_counts = np.bincount(spans, minlength=piece.num_rows)
            gone = _covered(words, found, width)
            n = np.diff(words.first)
            removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[words.first])
            yield pa.RecordBatch.from_arrays(
                [
                    *(piece.column(k) for k in (0, 1, 2)), pa.array(n), pa.array(removed), pa.array(_kept(words, gone)),
                    lists(np.where(counts[spans] > 0, found - words.first[spans], -1).astype(np.int32), known_counts, pa.int32()),
                    lists(at.astype(np.int32), counts, pa.int32()), lists(hashes[asked].view(np.int64), counts, pa.int64()),
                ],
                names=["row", "age", "doc_id", "n_words", "n_removed", "kept_sha256", "known", "starts", "windows"],
            )

    return scan


def _finish(width: int):
    """Tasks that add the duplicate windows found one by one."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words = find_words(piece.column(1), lower=False)
            starts = [
                words.first[k] + np.asarray(numbers.values)
                for column in (2, 3)
                for k, numbers in enumerate(piece.column(column))
                if numbers.is_valid and len(numbers.values)
            ]
            gone = _covered(words, np.concatenate(starts or [np.zeros(0, np.int64)]), width)
            removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[words.first])
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.array(np.diff(words.first)), pa.array(removed), pa.array(_kept(words, gone))],
                names=["doc_id", "n_words", "n_removed", "kept_sha256"],
            )

    return scan


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) for every document.

    Texts are shuffled once, to meet the numbers of their duplicate blocks, and stored
    nowhere; those in which single windows are duplicates too are read again.
    `doc_id` is a whole number.
    """
    key = F.col(doc_id)
    rows = docs.select(
        F.xxhash64(key, F.col(text)).alias("row"), F.coalesce(key.cast("bigint"), F.lit(LAST)).alias("age"),
        key.alias("doc_id"), F.col(text).alias("text"),
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    blocks = written(
        rows.select("row", "age", "text").mapInArrow(_index(width), "row bigint, age bigint, number int, anchor bigint, block bigint")
    )
    oldest = blocks.groupBy("anchor", "block").agg(F.min("age").alias("oldest"), F.max("age").alias("newest"))
    shared = oldest.groupBy("anchor").agg(F.min("oldest").alias("a"), F.max("newest").alias("b"), F.count(F.lit(1)).alias("n")).where("a < b")
    # Equal windows have equal anchors, so where an anchor has one block only, its first holder has no window to look up.
    known = oldest.join(shared, "anchor").select("anchor", "block", "oldest", (F.col("n") > 1).alias("varied"))
    duplicate = F.col("oldest") < F.col("age")
    marked = blocks.join(known, ["anchor", "block"]).where(duplicate | F.col("varied")).groupBy("row").agg(
        F.collect_set(F.when(duplicate, F.col("number"))).alias("known"),
        F.collect_set(F.when(~duplicate, F.col("number"))).alias("open"),
    )
    parsed = written(
        rows.join(marked, "row", "left").mapInArrow(
            _parse(width),
            f"row bigint, age bigint, doc_id {kind}, n_words bigint, n_removed bigint, kept_sha256 string, "
            "known array<int>, starts array<int>, windows array<bigint>",
        )
    )
    result = ["doc_id", "n_words", "n_removed", "kept_sha256"]
    windows = parsed.select("row", "age", F.explode(F.arrays_zip("starts", "windows")).alias("w")).select(
        "row", "age", F.col("w.starts").alias("start"), F.col("w.windows").alias("window")
    )
    first = windows.groupBy("window").agg(F.min("age").alias("oldest"), F.max("age").alias("newest")).where("oldest < newest")
    found = windows.join(first, "window").where("oldest < age").groupBy("row").agg(F.collect_set("start").alias("found"))
    # Only texts with further duplicates are read again.
    again = saved(parsed.select("row", "known").join(found, "row").dropDuplicates(["row"]))
    finished = lookup_join(rows, again, ["row"], "inner", salt_ways=1).select("doc_id", "text", "known", "found").mapInArrow(
        _finish(width), f"doc_id {kind}, n_words bigint, n_removed bigint, kept_sha256 string"
    )
    return parsed.join(again, "row", "left_anti").select(result).unionByName(finished)
