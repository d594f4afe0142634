"""Documents as sequences of tokens of one size, with little padding.

`tokenised` cuts each document's tokens into pieces no longer than a sequence.
`pack` puts pieces together: from the counts of their lengths alone it works out
patterns, such as "700, 200 and 124, 3,000 times", by taking lengths from the longest
down and adding each to the pack that is shortest so far. Pieces of a length are
ranked, and their rank says which place of which pattern is theirs. `sequences` writes
out the packed tokens.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saferow.llm.ranking import ranked
from saferow.llm.wordarrays import pieces

# How the tokenizer splits texts before it merges bytes; a parameter of byte-level vocabularies of this kind.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


def encoding(ranks: bytes, split: str = SPLIT, special: Mapping[str, int] = SPECIAL) -> tiktoken.Encoding:
    """A tokenizer of the content of a rank file: on each line a token in base 64 and its id."""
    merges = {base64.b64decode(token): int(number) for token, number in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=merges, special_tokens=dict(special))


def tokenised(
    docs: DataFrame, ranks: str, size: int = 1024, end: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, doc_tokens, start, length, ids): each document's tokens in pieces of at most `size`.

    `ranks` is the path of the tokenizer's rank file, which the driver reads. `end` is the id
    put behind every document. `ids` holds 32-bit numbers, lowest byte first. Null and
    empty texts consist of `end` alone.
    """
    columns = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(Path(ranks).read_bytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, last = encoding(model.value), np.array([end], dtype=np.uint32)
        for piece in pieces(batches, "text"):
            found = [tokenizer.encode_to_numpy(x or "", allowed_special="all") for x in piece.column(1).to_pylist()]
            tokens = np.array([len(x) + 1 for x in found])
            ids = np.concatenate([part for x in found for part in (x, last)]).astype("<u4")
            parts = -(-tokens // size)
            owner = np.repeat(np.arange(len(tokens)), parts)
            start = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * size
            length = np.minimum(size, tokens[owner] - start)
            bounds = (np.concatenate(([0], np.cumsum(length))) * 4).astype(np.int64)
            cut = pa.Array.from_buffers(pa.large_binary(), len(owner), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [piece.column(0).take(pa.array(owner)), *map(pa.array, (tokens[owner], start, length)), cut.cast(pa.binary())],
                names=["doc_id", "doc_tokens", "start", "length", "ids"],
            )

    kind = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(encode, f"doc_id {kind}, doc_tokens bigint, start bigint, length bigint, ids binary")


def patterns(counts: Mapping[int, int], size: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Packs that hold `counts[n]` pieces of each length n: (how often, [(length, how many of it), ...]).

    The longest pieces come first, and each goes to the pack with most room. Packs that are
    alike are handled together, so the work depends on `size`, not on the number of pieces.
    """
    packs: list[tuple[int, int, int, list[tuple[int, int]]]] = []  # by room: (-room, number, how often, content)
    made = 0

    def put(room: int, often: int, content: list[tuple[int, int]]) -> None:
        nonlocal made
        made += 1
        heapq.heappush(packs, (-room, made, often, content))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if packs and -packs[0][0] >= length:
                room, _, often, content = heapq.heappop(packs)
                taken = min(often, left)
                if taken < often:
                    put(-room, often - taken, content)
                same = content[-1][1] if content[-1][0] == length else 0
                put(-room - length, taken, [*(content[:-1] if same else content), (length, same + 1)])
                left -= taken
            else:  # new packs, filled with this length one after the other
                each = size // length
                if left >= each:
                    put(size - each * length, left // each, [(length, each)])
                if left % each:
                    put(size - left % each * length, 1, [(length, left % each)])
                left = 0
    return [(often, content) for _, _, often, content in sorted(packs)]


def _places(counts: Mapping[int, int], size: int) -> list[tuple[int, ...]]:
    """For runs of ranks within a length: (length, first rank, rank after, pieces a pack, first pack, offset in it)."""
    rank, pack, rows = dict.fromkeys(counts, 0), 0, []
    for often, content in patterns(counts, size):
        offset = 0
        for length, each in content:
            rows.append((length, rank[length], rank[length] + often * each, each, pack, offset))
            rank[length] += often * each
            offset += length * each
        pack += often
    return rows


def pack(parts: DataFrame, size: int = 1024, order: Sequence[str] = ("doc_id", "start")) -> DataFrame:
    """Add `sequence_id` and `offset`: the sequence that holds a piece, and the tokens before it there.

    `order` names columns that tell pieces apart; rows equal in them should be equal in all.
    `parts` is read three times and should be stored. Only `length` decides what goes together,
    so no more than `size` counts reach the driver, and the table of places, which is broadcast,
    has a bound that `size` sets too. Pieces without a length from 1 to `size` get nulls. Columns
    that have one of the new names are replaced.
    """
    plain = parts.drop("sequence_id", "offset")
    fits = F.col("length").between(1, size)
    counts = {r[0]: r[1] for r in plain.where(fits).groupBy("length").count().collect()}
    places = parts.sparkSession.createDataFrame(
        _places(counts, size), "_length bigint, _from bigint, _to bigint, _each bigint, _pack bigint, _offset bigint"
    )
    group = F.when(fits, F.col("length")).otherwise(0).cast("bigint")
    keyed = plain.select(F.struct(*plain.columns).alias("piece"), group.alias("_group"), F.xxhash64(*order).alias("_key"))
    within = F.col("_rank") - F.col("_from")
    return (
        ranked(keyed, ["_group"], "_key", [F.col(f"piece.{c}") for c in order], "_rank", sum(counts.values()))
        .join(F.broadcast(places), F.expr("_group = _length and _rank >= _from and _rank < _to"), "left")
        .select(
            "piece.*",
            (F.col("_pack") + F.floor(within / F.col("_each"))).alias("sequence_id"),
            (F.col("_offset") + F.pmod(within, F.col("_each")) * F.col("_length")).alias("offset"),
        )
    )


def sequences(packed: DataFrame, size: int = 1024, pad: int = 0) -> DataFrame:
    """(sequence_id, tokens, ids): each sequence's tokens, padded to `size` unless they are a power of two."""
    joined = F.transform(F.sort_array(F.collect_list(F.struct("offset", "ids"))), lambda p: F.hex(p["ids"]))
    whole = packed.where("sequence_id is not null").groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), F.array_join(joined, "").alias("_hex")
    )
    filled = F.rpad("_hex", 8 * size, pad.to_bytes(4, "little").hex())
    exact = F.col("tokens").bitwiseAND(F.col("tokens") - 1) == 0
    return whole.select("sequence_id", "tokens", F.unhex(F.when(exact, F.col("_hex")).otherwise(filled)).alias("ids"))
