"""Link documents whose sets of word shingles are alike, by a grouped prefix join.

A document's set holds its distinct runs of five words. Documents with equal
sets count as one. Two sets whose Jaccard similarity reaches the threshold t
must share a token among their first n - ceil(t * n) + 1 tokens in any common
order (their prefixes), so only sets that meet in a prefix are compared:

1. Sets that share several of their few smallest hashes with another are compared
   with it, which joins nearly all groups of near copies at little cost.
2. All prefixes are taken in an order that puts tokens of many documents last.
   Documents are counted by a fixed number of counters that tokens share, which is
   exact enough for an order and keeps it small at every size. Sets of one size with
   identical prefixes form a group. Groups that meet in a token are compared in blocks,
   inside tasks, by size, place of the token and signature; none of these rules out a
   pair that reaches the threshold. The groups left are expanded, and members that
   aren't yet in one component are compared: first each with its nearest, which joins
   most of them, then all pairs that are still apart.

The second step misses no link; the first spares it the pairs within groups of
near copies. Texts are read as words in lower case (A-Z). With fewer words than
a shingle the whole sequence is one token; null and blank texts have none and are
linked with nothing. Ids needn't be unique; null ids are linked but never name a
component.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saferow.llm.columns import BLANKS, free_name, saved, written
from saferow.llm.components import components
from saferow.llm.wordarrays import find_words, lists, mixed, pieces, window_hashes
from saferow.operators.keys import lookup_join

SHINGLE = 5
SKETCH = 8  # smallest hashes that the first step looks at
HUBS = 2  # sets of a group that all its others are compared with at first, about
SKETCH_SHARED = 3  # how many of them a set must share with another to be compared with it there
TOKEN_BITS = 49  # tokens leave room for the number of a text in its batch
COUNTER_BITS = 22  # tokens are counted in 2^22 counters, by their first bits
CHUNK_BITS = 16  # counters in one row, while they are summed
SIGNATURE_WORDS = 16  # 64-bit words of a set's signature
EARLIER = 6  # tokens before a token by which a pair is known to have met already
BLOCK = 4096  # groups of one token that are compared with each other in one go, about


def token_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct tokens of each text, one after the other, and how many each has."""
    words = find_words(texts, lower=True)
    start, hashes = words.windows(SHINGLE)
    owner, n = words.owner()[start], np.diff(words.first)
    for k in np.flatnonzero((n > 0) & (n < SHINGLE)):
        owner = np.append(owner, k)
        hashes = np.append(hashes, window_hashes(words.hash[words.first[k] : words.first[k + 1]], int(n[k])))
    keys = np.sort((hashes >> np.uint64(64 - TOKEN_BITS)) | (owner.astype(np.uint64) << np.uint64(TOKEN_BITS)))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    sizes = np.bincount((keys >> np.uint64(TOKEN_BITS)).astype(np.int64), minlength=len(n))
    return keys & np.uint64((1 << TOKEN_BITS) - 1), sizes


def _ranked(tokens: np.ndarray, sizes: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The tokens of each set in order of rank (one byte for each counter), which takes the place of their last bits."""
    leading = rank[(tokens >> np.uint64(TOKEN_BITS - COUNTER_BITS)).astype(np.int64)].astype(np.uint64)
    owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    keys = (tokens >> np.uint64(8)) | (leading << np.uint64(TOKEN_BITS - 8)) | (owner << np.uint64(TOKEN_BITS))
    return np.sort(keys) & np.uint64((1 << TOKEN_BITS) - 1)


def _signatures(tokens: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """For each set, one bit for each kind of token: whether it holds an odd number of that kind.

    Signatures never differ in more bits than their sets differ in tokens.
    """
    width = np.uint64(SIGNATURE_WORDS)
    found = np.zeros(len(sizes) * SIGNATURE_WORDS, dtype=np.uint64)
    place = np.repeat(np.arange(len(sizes)) * SIGNATURE_WORDS, sizes) + ((tokens >> np.uint64(6)) % width).astype(np.int64)
    np.bitwise_xor.at(found, place, np.uint64(1) << (tokens & np.uint64(63)))
    ends = np.arange(len(sizes) + 1, dtype=np.int32) * (8 * SIGNATURE_WORDS)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(found)])


def _heads(sizes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the first `lengths` tokens of each set."""
    return np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def _keys(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One value for each set of tokens; 0 for empty sets."""
    found = np.zeros(len(sizes), dtype=np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        found[full] = mixed(np.add.reduceat(mixed(tokens + np.uint64(1)), (np.cumsum(sizes) - sizes)[full]) ^ sizes[full].astype(np.uint64))
    return found.view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, key and smallest tokens of each text's set; last, rows with the task's counters of tokens."""
    names = ["row", "doc_id", "size", "node", "sketch", "chunk", "counters"]
    counters, waiting, id_type = np.zeros(1 << COUNTER_BITS, dtype=np.int64), [], None
    for piece in pieces(batches, "text"):
        tokens, sizes = token_sets(piece.column(2))
        id_type, few = piece.column(1).type, np.minimum(sizes, SKETCH)
        sketch = lists(tokens[_heads(sizes, few)].view(np.int64), few, pa.int64())
        none = [pa.nulls(piece.num_rows, pa.int32()), pa.nulls(piece.num_rows, pa.binary())]
        columns = [piece.column(0), piece.column(1), pa.array(sizes), pa.array(_keys(tokens, sizes)), sketch, *none]
        yield pa.RecordBatch.from_arrays(columns, names=names)
        waiting.append((tokens >> np.uint64(TOKEN_BITS - COUNTER_BITS)).astype(np.int32))
        if len(waiting) == 16:
            counters += np.bincount(np.concatenate(waiting), minlength=len(counters))
            waiting.clear()
    if id_type is not None:
        counters += np.bincount(np.concatenate([*waiting, np.zeros(0, np.int32)]), minlength=len(counters))
        packed = [zlib.compress(x.astype(np.uint32).tobytes(), 1) for x in counters.reshape(-1, 1 << CHUNK_BITS)]
        none = [pa.nulls(len(packed), t) for t in (pa.int64(), id_type, pa.int64(), pa.int64(), pa.list_(pa.int64()))]
        chunk = pa.array(np.arange(len(packed), dtype=np.int32))
        yield pa.RecordBatch.from_arrays([*none, chunk, pa.array(packed, pa.binary())], names=names)


def _ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the counters of each chunk, as ranks of one byte (eight for each doubling)."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own = np.frombuffer(zlib.decompress(packed), dtype=np.uint32)
            sums[chunk] = sums.get(chunk, np.zeros(len(own), dtype=np.int64)) + own
    ranks = [np.minimum(8 * np.log2(x + 1), 255).astype(np.uint8).tobytes() for x in sums.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(ranks, pa.binary())], names=["chunk", "ranks"])


PREFIXES = "token bigint, grp bigint, size bigint, place bigint, node bigint, signature binary"


def _prefixes(rank: np.ndarray, percent: int):
    """Tasks that list each set's prefix (token, group, size, place in the set), and its node, group and signature once."""
    names = ["token", "grp", "size", "place", "node", "signature"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for piece in pieces(batches, "text"):
            tokens, sizes = token_sets(piece.column(0))
            nodes = _keys(tokens, sizes)
            new = np.zeros(len(nodes), bool)
            for k in np.flatnonzero(sizes):
                new[k] = int(nodes[k]) not in seen
                seen.add(int(nodes[k]))
            if len(seen) > 1_000_000:
                seen.clear()
            length = np.where(new, sizes - (percent * sizes + 99) // 100 + 1, 0)
            heads = _ranked(tokens, sizes, rank)[_heads(sizes, length)]
            group = _keys(heads, length) ^ mixed(sizes.astype(np.uint64)).view(np.int64)
            place = np.arange(len(heads)) - np.repeat(np.cumsum(length) - length, length)
            posted = [heads.view(np.int64), np.repeat(group, length), np.repeat(sizes, length), place]
            none = [pa.nulls(len(heads), pa.int64()), pa.nulls(len(heads), pa.binary())]
            yield pa.RecordBatch.from_arrays([*map(pa.array, posted), *none], names=names)
            members = [nodes[new], group[new], sizes[new], np.zeros(new.sum(), np.int64), nodes[new]]
            signatures = _signatures(tokens, sizes).filter(pa.array(new))
            yield pa.RecordBatch.from_arrays([*map(pa.array, members), signatures], names=names)

    return scan


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)


def _whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Sorted rows in tables that don't cut a run of equal keys."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        last = int(np.searchsorted(keys, keys[-1])) if len(keys := np.asarray(rows[key])) else 0
        if last:
            yield rows.slice(0, last).combine_chunks()
        rest = rows.slice(last)
    if rest is not None and rest.num_rows:
        yield rest.combine_chunks()


def _meeting(percent: int):
    """Tasks that keep, once for each group, the tokens it shares with a group of like size, and all rows that name a node.

    Rows come in order of token, size and group, so a group meets another of like size in a token
    exactly if the group just before or after it there is one. Only the last row is held back.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sent = None, False
        for batch in batches:
            named = batch.column(batch.schema.get_field_index("node")).is_valid()
            yield batch.filter(named)
            rows = pa.Table.from_batches([batch.filter(pc.invert(named))])
            rows = rows if held is None else pa.concat_tables([held, rows])
            if not rows.num_rows:
                continue
            token, group = np.asarray(rows["token"]), np.asarray(rows["grp"])
            new = np.flatnonzero(np.concatenate(([True], (token[1:] != token[:-1]) | (group[1:] != group[:-1]))))
            token, size = token[new], np.asarray(rows["size"])[new]
            near = (token[1:] == token[:-1]) & (100 * size[:-1] >= percent * size[1:])
            kept = np.append(near, False) | np.insert(near, 0, False)
            kept[0] &= not sent
            yield from rows.take(pa.array(new[kept])).combine_chunks().to_batches()
            held, sent = rows.slice(int(new[-1]), 1), bool(kept[-1] or (len(new) == 1 and sent))

    return scan


def _close(percent: int, nearest: bool):
    """Tasks that list pairs of groups which may hold alike sets.

    Rows come in order of cell; the groups of a cell hold a token in common. A pair
    has to be listed only for the first such token, so no token before it counts for
    its sets, and it is left out where tokens shortly before are common as well.
    With `nearest`, each group is listed with one other of its cell, whose signature
    is the most alike.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_runs(batches, "cell"):
            group, size, place, low, high = (np.asarray(rows[c]) for c in ("grp", "size", "place", "low", "high"))
            known = np.asarray(rows["signature"].is_valid())
            filled = rows["signature"].fill_null(bytes(8 * SIGNATURE_WORDS)).to_pylist()
            signature = np.frombuffer(b"".join(filled), dtype=np.uint64).reshape(-1, SIGNATURE_WORDS)
            earlier = None if nearest else np.asarray(rows["earlier"].combine_chunks().flatten()).reshape(-1, EARLIER)
            new = _runs(np.asarray(rows["cell"]))
            end = np.repeat(np.append(new[1:], len(group)), np.diff(np.append(new, len(group))))
            best, other = np.full(len(group), np.iinfo(np.int64).max), np.full(len(group), -1)
            a, step = np.arange(len(group)), 0
            while len(a):
                step += 1
                a = a[a + step < end[a]]
                b = a + step
                both, left = size[a] + size[b], np.minimum(size[a] - place[a], size[b] - place[b])
                may = (np.minimum(low[a], low[b]) < np.maximum(high[a], high[b])) & ((100 + percent) * left >= percent * both)
                may &= 100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])
                x, y, both = a[may], b[may], both[may]
                gap = np.bitwise_count(signature[x] ^ signature[y]).sum(axis=1, dtype=np.int64) * (known[x] & known[y])
                near = (100 + percent) * (both - gap) >= 2 * percent * both
                x, y, gap = x[near], y[near], gap[near]
                if nearest:
                    for one, two in ((x, y), (y, x)):
                        nearer = gap < best[one]
                        best[one[nearer]], other[one[nearer]] = gap[nearer], two[nearer]
                    continue
                met = (earlier[x][:, :, None] == earlier[y][:, None, :]) & (earlier[x] >= 0)[:, :, None]
                x, y = (group[k[~met.any(axis=(1, 2))]] for k in (x, y))
                if len(x):
                    pairs = [np.minimum(x, y), np.maximum(x, y), np.zeros(len(x), dtype=np.int64)]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, pairs)], names=["grp_a", "grp_b", "gap"])
            x = np.flatnonzero(other >= 0)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (group[x], group[other[x]], best[x]))], names=["grp_a", "grp_b", "gap"])

    return compare


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        tokens, sizes = token_sets(piece.column(0))
        columns = [pa.array(_keys(tokens, sizes)), lists(tokens.view(np.int64), sizes, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["node", "tokens"])


def _alike(pairs: DataFrame, rows: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Of pairs (a, b) of nodes, those whose sets reach the threshold."""
    asked = saved(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "row"), "node").select("row"))
    texts = lookup_join(rows.select("row", "text"), asked, ["row"], "left_semi", salt_ways=1)
    sets = texts.select("text").mapInArrow(_sets, "node bigint, tokens array<bigint>").dropDuplicates(["node"])
    left, right = (sets.select(F.col("node").alias(x), F.col("tokens").alias(f"{x}_tokens")) for x in "ab")
    both = pairs.join(right, "b").join(left, "a")
    shared = F.size(F.array_intersect("a_tokens", "b_tokens"))
    union = F.size("a_tokens") + F.size("b_tokens") - shared
    return both.where(100 * shared >= percent * union).select("a", "b")


def _likely(nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes that share several of their smallest hashes.

    For each hash, one node that has it is compared with all others. The choice
    is the same for all hashes that are equal modulo HUBS, so a group of near
    copies is compared with about so many of its members.
    """
    met = nodes.withColumn("token", F.explode("sketch")).withColumn("turn", F.xxhash64("node", F.pmod("token", F.lit(HUBS))))
    chosen = met.groupBy("token").agg(F.min(F.struct("turn", "node", "size", "sketch")).alias("hub"), F.count(F.lit(1)).alias("n"))
    near = (F.col("size") * 100 >= F.col("hub.size") * percent) & (F.col("hub.size") * 100 >= F.col("size") * percent)
    shared = F.size(F.array_intersect("sketch", "hub.sketch"))
    likely = shared >= F.least(F.lit(SKETCH_SHARED), F.ceil(F.least("size", F.lit(SKETCH)) / 2))
    ends = [f(F.col("node"), F.col("hub.node")).alias(x) for f, x in ((F.least, "a"), (F.greatest, "b"))]
    pairs = met.join(chosen.where("n > 1"), "token").where(near & likely & (F.col("hub.node") != F.col("node")))
    return pairs.select(*ends).distinct()


def _candidates(meeting: DataFrame, joined: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs (a, b) of nodes in different components that may be alike; with `nearest`, about one for each node."""
    placed = meeting.where("node is not null").dropDuplicates(["node"]).join(joined, "node", "left")
    placed = written(placed.select("node", "grp", "signature", F.coalesce("component", "node").alias("component")))
    groups = placed.groupBy("grp").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.when(F.count(F.lit(1)) == 1, F.first("signature")).alias("signature"),
    )
    posted = meeting.where("node is null").select("token", "grp", "size", "place")
    posted = written(posted.join(groups.select("grp", "low", "high"), "grp"))
    tokens = posted.groupBy("token").agg(F.min("low").alias("l"), F.max("high").alias("h"), F.count(F.lit(1)).alias("n"))
    tokens = tokens.where("l < h").select("token", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    # Each block of a token's groups meets each other block in a cell.
    own, cell = F.pmod(F.xxhash64("grp"), F.col("blocks")), lambda x: F.xxhash64("token", F.least("own", x), F.greatest("own", x))
    dealt = posted.join(tokens, "token").withColumn("own", own)
    if not nearest:
        before = Window.partitionBy("grp").orderBy("place")
        dealt = dealt.withColumn("earlier", F.array(*[F.lag("token", k, -1).over(before) for k in range(1, EARLIER + 1)]))
    dealt = dealt.join(groups.select("grp", "signature"), "grp")
    dealt = dealt.withColumn("cell", F.explode(F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), cell)))
    dealt = dealt.drop("token", "own", "blocks").repartition("cell").sortWithinPartitions("cell")
    close = dealt.mapInArrow(_close(percent, nearest), "grp_a bigint, grp_b bigint, gap bigint")
    inside = groups.where("low < high").select(F.col("grp").alias("grp_a"), F.col("grp").alias("grp_b"))
    others = placed
    if nearest:  # one other group for each, and one member of that
        close = close.groupBy("grp_a").agg(F.min(F.struct("gap", "grp_b")).alias("best")).select("grp_a", F.col("best.grp_b").alias("grp_b"))
        others = placed.groupBy("grp").agg(F.min(F.struct("component", "node")).alias("m")).select("grp", "m.node", "m.component")
    ends = [
        side.select(F.col("grp").alias(f"grp_{x}"), F.col("node").alias(x), F.col("component").alias(f"at_{x}"))
        for x, side in (("a", placed), ("b", others))
    ]
    met = close.select("grp_a", "grp_b").unionByName(inside).distinct().join(ends[0], "grp_a").join(ends[1], "grp_b").where("at_a <> at_b")
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def link(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """(row, doc_id, n_shingles, component_id, class) for every document.

    Two documents are linked when 100 * common tokens >= percent * all their
    tokens; component_id is the smallest id reachable by links. `row` is a hash
    of id and text, `class` names the component also where ids are null, and is
    null for texts without words.
    """
    rows = docs.select(F.xxhash64(doc_id, text).alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    described = written(
        rows.mapInArrow(
            _describe, f"row bigint, doc_id {kind}, size bigint, node bigint, sketch array<bigint>, chunk int, counters binary"
        )
    )
    members = described.where("node is not null").drop("chunk", "counters")
    nodes = written(
        members.where("size > 0").groupBy("node").agg(F.min("row").alias("row"), F.first("size").alias("size"), F.first("sketch").alias("sketch"))
    )

    # First step: each set against a few others.
    found = saved(_alike(saved(_likely(nodes, percent)), rows, nodes, percent))
    joined = components(found)

    # Second step: all prefixes.
    counted = described.where("chunk is not null").select("chunk", "counters").repartition("chunk")
    ranks = counted.mapInArrow(_ranks, "chunk int, ranks binary").orderBy("chunk").toArrow()["ranks"].to_pylist()
    rank = np.frombuffer(b"".join(ranks), dtype=np.uint8) if ranks else np.zeros(1 << COUNTER_BITS, dtype=np.uint8)
    prefixes = rows.select("text").mapInArrow(_prefixes(rank, percent), PREFIXES)
    ordered = prefixes.repartition("token").sortWithinPartitions("token", "size", "grp", "place")
    meeting = written(ordered.mapInArrow(_meeting(percent), PREFIXES))

    for nearest in (True, False):
        more = saved(_candidates(meeting, joined, percent, nearest))
        if not more.limit(1).count():
            break
        found = saved(found.unionByName(_alike(more, rows, nodes, percent)))
        joined = components(found)

    in_classes = members.join(joined, "node", "left").withColumn("class", F.coalesce("component", "node"))
    names = in_classes.where("size > 0").groupBy("class").agg(F.min("doc_id").alias("smallest"))
    return in_classes.join(names, "class", "left").select(
        "row", "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("size") > 0, F.col("class")).alias("class"),
    )


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """The documents without all but one of each group: the one with the smallest id. Texts without words stay."""
    linked = saved(link(docs, doc_id, text, percent))
    grouped = linked.where("class is not null").groupBy("class")
    chosen = grouped.agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("first")).select("first.row")
    row = free_name(docs, "row")
    alone = linked.where("class is null").select("row").distinct()
    keys = saved(chosen.unionByName(alone).withColumnRenamed("row", row))
    kept = lookup_join(docs.withColumn(row, F.xxhash64(doc_id, text)), keys, [row], "left_semi", salt_ways=1)
    repeats = linked.where("class is not null").groupBy("row").count().where("count > 1").limit(1).count()
    if repeats:  # rows with the same id and text: one of them stays, unless they have no words
        wordless = F.length(F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(BLANKS))) == 0
        kept = kept.where(~wordless).dropDuplicates([row]).unionByName(kept.where(wordless))
    return kept.select(docs.columns)
