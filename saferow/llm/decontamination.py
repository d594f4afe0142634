"""Find documents that contain benchmark passages, also with their parts reordered.

Greedy string tiling: a document and a benchmark item that share a run of
`tile` words are compared by marking the longest run of words that both hold
and neither has marked yet, again and again, until no run of `tile` words is
left. The share of the item's words under tiles is its coverage, whatever order
the parts stand in. Shared runs are found by hashes of running word windows
(Karp-Rabin), checked and extended word by word.

The benchmark is taken in blocks of bounded size: each block goes to every task,
and all documents are read once for each block. Words are compared without
case and without punctuation around them. Items with fewer words than a tile
match nothing, and neither do null or blank texts. Repeated items and repeated
documents are each reported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saferow.llm.wordarrays import find_words, pieces

BLOCK_CHARACTERS = 8_000_000
EDGES = b".,;:!?'\"()[]{}*_#$%&|<>-"


def plain_words(text: str | None) -> list[bytes]:
    """Words in lower case (A-Z), without punctuation around them."""
    bare = (w.strip(EDGES) for w in (text or "").encode().lower().split())
    return [w for w in bare if w]


def tiles(doc: list[bytes], item: list[bytes], tile: int) -> list[tuple[int, int, int]]:
    """(start in doc, start in item, length) of the greedy tiling, longest first."""
    at = defaultdict(list)
    for j in range(len(item) - tile + 1):
        at[tuple(item[j : j + tile])].append(j)
    waiting = defaultdict(list)  # common runs by length
    reached: dict[int, int] = {}  # by the distance of the two starts: where the last run ends in doc
    for i in range(len(doc) - tile + 1):
        for j in at.get(tuple(doc[i : i + tile]), ()):
            if reached.get(i - j, -1) >= i + tile:
                continue
            n = tile
            while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n]:
                n += 1
            reached[i - j] = i + n
            waiting[n].append((i, j))
    in_doc, in_item, found = np.zeros(len(doc), bool), np.zeros(len(item), bool), []
    for n in range(max(waiting, default=0), tile - 1, -1):
        for i, j in waiting.pop(n, ()):
            marked = np.flatnonzero(in_doc[i : i + n] | in_item[j : j + n])
            if len(marked) == 0:
                in_doc[i : i + n] = in_item[j : j + n] = True
                found.append((i, j, n))
                continue
            for a, b in zip([-1, *marked], [*marked, n]):  # what is left of the run waits among the shorter ones
                if b - a - 1 >= tile:
                    waiting[b - a - 1].append((i + a + 1, j + a + 1))
    return found


class Block:
    """Some benchmark items, with an index of their runs of `tile` words."""

    def __init__(self, items: list[tuple], tile: int) -> None:
        self.tile = tile
        self.items = [(key, plain_words(text)) for key, text in items]
        self.holders = defaultdict(set)
        for k, (_, words) in enumerate(self.items):
            for j in range(len(words) - tile + 1):
                self.holders[tuple(words[j : j + tile])].add(k)
        texts = pa.array([text for _, text in items], pa.string())
        self.runs = np.unique(find_words(texts, lower=True, edges=EDGES).windows(tile)[1])

    def touched(self, texts: pa.Array) -> np.ndarray:
        """Positions of the texts that share a run with any item."""
        if not len(self.runs):
            return np.zeros(0, dtype=np.int64)
        words = find_words(texts, lower=True, edges=EDGES)
        start, hashes = words.windows(self.tile)
        near = np.minimum(np.searchsorted(self.runs, hashes), len(self.runs) - 1)
        return np.unique(words.owner()[start[self.runs[near] == hashes]])

    def matches(self, text: str, coverage: float) -> Iterator[tuple]:
        doc = plain_words(text)
        shared = set()
        for i in range(len(doc) - self.tile + 1):
            shared |= self.holders.get(tuple(doc[i : i + self.tile]), set())
        for k in sorted(shared):
            key, item = self.items[k]
            runs = tiles(doc, item, self.tile)
            covered = sum(n for _, _, n in runs)
            if covered >= coverage * len(item):
                yield key, len(runs), max(n for _, _, n in runs), covered, len(item), covered / len(item)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    """The items in blocks of at most BLOCK_CHARACTERS (or one longer item), one partition at a time."""
    block, size = [], 0
    for key, text in benchmark.toLocalIterator():
        if block and size + len(text or "") > BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
        block.append((key, text))
        size += len(text or "")
    if block:
        yield block


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    tile: int = 5,
    coverage: float = 0.5,
) -> DataFrame:
    """(doc_id, item_id, n_tiles, longest_tile, covered_words, item_words, coverage) of each match.

    A document matches an item when tiles cover at least `coverage` of the item's words.
    """
    spark = docs.sparkSession
    columns = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    kinds = [columns.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()]
    schema = (
        f"doc_id {kinds[0]}, item_id {kinds[1]}, n_tiles int, longest_tile int, covered_words int, "
        "item_words int, coverage double"
    )
    names = [part.split()[0] for part in schema.split(", ")]

    def scan_for(sent):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = Block(sent.value, tile)
            for piece in pieces(batches, "text"):
                ids, texts = piece.columns
                rows = [
                    (ids[int(d)].as_py(), *match)
                    for d in block.touched(texts)
                    for match in block.matches(texts[int(d)].as_py(), coverage)
                ]
                if rows:
                    whole = pa.int32()
                    types = [ids.type, None, whole, whole, whole, whole, pa.float64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        return scan

    found = spark.createDataFrame([], schema)
    for block in _blocks(items):
        found = found.unionByName(columns.mapInArrow(scan_for(spark.sparkContext.broadcast(block)), schema))
    return found
