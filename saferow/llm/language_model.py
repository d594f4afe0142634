"""Score texts with prediction by partial matching (PPM), trained on the corpus.

The model predicts each byte from the `ORDER` bytes before it, over blanks into
the words before. For every context it holds how often each byte followed. The longest known
context predicts first; a byte that never followed there costs an escape, whose
chance is half the number of distinct bytes seen there against all counts (method D),
and passes to the context that is one byte shorter, with the bytes already
ruled out excluded. What no context knows is spread evenly.

Nothing that was seen is left out, so the counts grow with the corpus and no
task holds all of them. Texts are dealt into blocks of bounded size. A block
sends each distinct run of a context and its byte once, with its count, to the part that
belongs to the three bytes before the last. That part has all counts of the contexts of three
bytes and more that end so; the shorter ones are few, and every task knows them. It
prices the runs and sends one price for each back to the blocks, which add them up for each text.

Texts come in several languages, so each language (any grouping of the texts) with a
fair share of all training words has counts of its own, by which its texts are scored.
Texts of other groups, or of none, are scored by the counts of all training texts together.

Beside the model stands a plain estimate from word counts. Counts of
frequent words (at least one in `WORD_SHARE` of all, so a bounded number) go to
every task; all other words are joined to the table of words.

Texts are read as words in lower case (A-Z), each closed by a blank, and one end.
Null and blank texts are an end alone. Repeated rows are scored each.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saferow.llm.columns import saved
from saferow.llm.wordarrays import lists, mixed, pieces

ORDER = 7  # with the byte that follows, a context fills 64 bits
SHORT = 2  # contexts of so many bytes at most are known to every task
PARTS = 1 << 8
BLOCK_BYTES = 24_000_000
GROUP_SHARE = 1 << 5  # a group with at least one in so many training words has its own trie
WORD_SHARE = 1 << 21
WORDS_AT_ONCE = 400_000
END = b"\n"  # no word holds a line feed


def tokens(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def runs(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte to be coded with the `ORDER` bytes before it (the byte lowest, then the nearest), and where each text's begin.

    Before a text stand ends, which no text has inside.
    """
    start = END * ORDER
    joined = [b" ".join(x) for x in texts]
    raw = np.frombuffer(start + start.join(joined), dtype=np.uint8).astype(np.uint64)
    for size in (1, 2, 4):
        raw[size:] |= raw[:-size] << np.uint64(8 * size)
    length = np.array([len(x) for x in joined], dtype=np.int64)
    first = np.cumsum(length) - length
    coded = np.ones(len(raw), dtype=bool)
    coded[((first + ORDER * np.arange(len(texts)))[:, None] + np.arange(ORDER)).ravel()] = False
    return raw[coded], first


def context_of(run: np.ndarray, length: int = ORDER) -> np.ndarray:
    """The context of a run: its bytes, the nearest lowest, below a byte of its length."""
    return (run >> np.uint64(8)) | np.uint64(length << 56)


def counted_runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of a sorted array, and how often each occurs."""
    new = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) else np.zeros(0, np.int64)
    return ordered[new], np.diff(new, append=len(ordered))


def levels(run: np.ndarray, n: np.ndarray, longest: int, shortest: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(length, runs, counts) of the contexts of each length, from the shortest on, given those of the longest."""
    found = []
    for length in range(longest, shortest - 1, -1):
        run = run & np.uint64((1 << 8 * (length + 1)) - 1)
        order = np.argsort(run, kind="stable")
        run, n = run[order], n[order]
        new = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1]))) if len(run) else np.zeros(0, np.int64)
        run, n = run[new], np.add.reduceat(n, new) if len(new) else n
        found.append((length, run, n))
    return found[::-1]


def shorter(context: np.ndarray) -> np.ndarray:
    """Each context (not the empty one) without its farthest byte."""
    length = (context >> np.uint64(56)) - np.uint64(1)
    return (context & ((np.uint64(1) << (np.uint64(8) * length)) - np.uint64(1))) | (length << np.uint64(56))


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Position of each key in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


@dataclass
class Trie:
    """Contexts in order, their totals, and the count of each byte that followed each of them."""

    context: np.ndarray
    entry: np.ndarray  # position of the context, times 256, plus the byte
    count: np.ndarray

    def __post_init__(self) -> None:
        at = self.entry // 256
        self.total = np.bincount(at, self.count, len(self.context))
        self.distinct = np.bincount(at, minlength=len(self.context))
        # What a context has seen counts less in the next shorter one: its bytes are excluded there.
        longer = np.flatnonzero(self.context >> np.uint64(56))
        self.parent = np.full(len(self.context), -1)
        self.parent[longer] = _find(self.context, shorter(self.context[longer]))
        below = self.parent[at] >= 0
        there = _find(self.entry, self.parent[at[below]] * 256 + self.entry[below] % 256)
        self.excluded = np.bincount(at[below], self.count[there], len(self.context))

    def log10(self, symbol: np.ndarray, context: np.ndarray) -> np.ndarray:
        """Log10 probability of each symbol in its context."""
        result, at_once = np.zeros(len(symbol)), np.arange(len(symbol))
        before = np.full(len(symbol), -1)  # the longer context that was escaped from
        while len(at_once):
            at = _find(self.context, context)
            known, ruled = at >= 0, before >= 0
            total = np.where(known, self.total[at], 0) - np.where(ruled, self.excluded[before], 0) * known
            fresh = np.where(known, self.distinct[at], 0) - np.where(ruled, self.distinct[before], 0) * known
            entry = np.where(known, _find(self.entry, at * 256 + symbol), -1)
            hit = entry >= 0
            share = np.where(hit, 2 * self.count[entry] - 1, fresh)
            result[at_once] += np.log10(np.where(known & (share > 0), share / np.maximum(2 * total, 1), 1.0))
            before = np.where(known, at, before)
            last = ~hit & (context == 0)
            result[at_once[last]] -= np.log10(256 - np.where(before[last] >= 0, self.distinct[before[last]], 0))
            on = ~hit & ~last
            at_once, symbol, before, context = at_once[on], symbol[on], before[on], shorter(context[on])
        return result


def trie_of(found: list[tuple[int, np.ndarray, np.ndarray]]) -> Trie:
    """The trie of contexts given by length, from the shortest on."""
    context = np.concatenate([context_of(run, length) for length, run, _ in found])
    symbol = np.concatenate([run & np.uint64(255) for _, run, _ in found]).astype(np.int64)
    new = np.concatenate(([True], context[1:] != context[:-1]))
    return Trie(context[new], (np.cumsum(new) - 1) * 256 + symbol, np.concatenate([n for *_, n in found]))


class Places:
    """Positions of keys in an array of distinct keys that has them all."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys, self.bits = keys, (2 * len(keys)).bit_length()
        self.table = np.full(1 << self.bits, -1, dtype=np.int32)
        left, at = np.arange(len(keys), dtype=np.int32), self._home(keys)
        while len(left):
            free = self.table[at] < 0
            self.table[at[free]] = left[free]
            on = self.table[at] != left
            left, at = left[on], (at[on] + 1) % len(self.table)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (mixed(keys) >> np.uint64(64 - self.bits)).astype(np.int64)

    def of(self, keys: np.ndarray) -> np.ndarray:
        at = self._home(keys)
        found = self.table[at]
        left = np.flatnonzero(self.keys[found] != keys)
        at = at[left]
        while len(left):
            at = (at + 1) % len(self.table)
            found[left] = self.table[at]
            on = self.keys[found[left]] != keys[left]
            left, at = left[on], at[on]
        return found


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(family, word, n) of the words of a task; null is the family of texts that don't train."""

    def table(counts: dict[str | None, Counter]) -> Iterator[pa.RecordBatch]:
        for family, words in counts.items():
            columns = [pa.array([family] * len(words), pa.string()), pa.array(list(words), pa.binary())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(list(words.values()), pa.int64())], names=["family", "word", "n"])

    counts: dict[str | None, Counter] = defaultdict(Counter)
    for piece in pieces(batches, "text"):
        for text, family in zip(piece.column(0).cast(pa.binary()).to_pylist(), piece.column(1).to_pylist()):
            counts[family].update(tokens(text))
        if sum(map(len, counts.values())) > 4 * WORDS_AT_ONCE:
            yield from table(counts)
            counts.clear()
    yield from table(counts)


def _count_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(family, run, n) of the contexts of `SHORT` bytes in the texts of a task."""
    held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for piece in pieces(batches, "text"):
        families = np.asarray(piece.column(1))
        for family in np.unique(families).tolist():
            texts = piece.column(0).filter(pa.array(families == family)).cast(pa.binary()).to_pylist()
            run, n = counted_runs(np.sort((runs([tokens(x) for x in texts])[0] & np.uint64((1 << 8 * (SHORT + 1)) - 1)).astype(np.uint32)))
            before = held.get(family, (run[:0], n[:0]))
            ((_, *held[family]),) = levels(np.concatenate((before[0], run)).astype(np.uint64), np.concatenate((before[1], n)), SHORT, SHORT)
    for family, (run, n) in held.items():
        columns = [pa.array(np.full(len(run), family), pa.int32()), pa.array(run.astype(np.int64)), pa.array(n, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["family", "run", "n"])


def packed(values: np.ndarray) -> bytes:
    """The first bytes of all rows, then the second bytes and so on: shuffles compress these well where neighbours are alike."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpacked(raw: bytes, kind: type, columns: int = 1) -> np.ndarray:
    """Rows of so many columns from `packed` bytes."""
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(columns * np.dtype(kind).itemsize, -1).T).view(kind)


def _block_runs(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of a block's texts by part, their counts, and where each part begins.

    In a part, runs with the same last bytes are neighbours, as they often have the same price.
    """
    found = []
    for piece in pieces(block.select(["text"]).to_batches(), "text"):
        found.append(runs([tokens(x) for x in piece.column(0).cast(pa.binary()).to_pylist()])[0])
    together = np.concatenate(found)
    del found
    together.byteswap(inplace=True).sort()
    run, n = counted_runs(together)
    run = run.byteswap()
    near = (run >> np.uint64(8)) & np.uint64((1 << 8 * (SHORT + 1)) - 1)
    part = (mixed(near) % np.uint64(PARTS)).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    return run[order], n[order], np.searchsorted(part[order], np.arange(PARTS + 1))


def _send_runs(block: pa.Table) -> pa.Table:
    """(part, block, place, train, runs, counts) of a block's distinct runs."""
    run, n, first = _block_runs(block)
    parts = np.flatnonzero(np.diff(first))
    place, train = block["place"][0].as_py(), block["train"][0].as_py()
    cut = lambda values: pa.array([packed(values[first[p] : first[p + 1]]) for p in parts], pa.binary())
    columns = [pa.array(parts, pa.int32()), pa.array([block["block"][0].as_py()] * len(parts), pa.int64())]
    columns += [pa.array([place] * len(parts), pa.int32()), pa.array([train] * len(parts)), cut(run), cut(n.astype(np.uint32))]
    return pa.Table.from_arrays(columns, names=["part", "block", "place", "train", "runs", "counts"])


def _price_runs(sent):
    """A part's function that gives each block the log10 probabilities of its runs, in their order."""

    def price(part: pa.Table) -> pa.Table:
        asked = [unpacked(x, np.uint64).ravel() for x in part["runs"].to_pylist()]
        counts = [unpacked(x, np.uint32).ravel() for x in part["counts"].to_pylist()]
        places, trains, prices = part["place"].to_pylist(), part["train"].to_pylist(), [b""] * len(asked)
        for place in set(places):
            own = [k for k, p in enumerate(places) if p == place]
            run = counted_runs(np.sort(np.concatenate([asked[k] for k in own])))[0]
            found = np.full(len(run), -np.log10(256))
            if short := sent.value.get(place):
                taught = [k for k, p in enumerate(places) if trains[k] and place in (0, p)]
                seen = [np.concatenate([x[k] for k in taught] or [x[0][:0]]) for x in (asked, counts)]
                trie = trie_of(short + levels(seen[0], seen[1].astype(np.int64), ORDER, SHORT + 1))
                found = trie.log10((run & np.uint64(255)).astype(np.int64), context_of(run))
            for k in own:
                prices[k] = packed(found.astype(np.float32)[np.searchsorted(run, asked[k])])
        return pa.Table.from_arrays([part["block"], part["part"], pa.array(prices, pa.binary())], names=["block", "part", "prices"])

    return price


def _add_up(sent):
    """A block's function that gives each text its tokens, the sums over its frequent words, its other words, and its score."""

    def add(block: pa.Table, priced: pa.Table) -> pa.Table:
        frequent, table = sent.value
        place = dict(zip(frequent, range(1, len(frequent) + 1)))
        place_of = lambda w: place.get(w, 0)
        table = np.vstack((np.zeros(table.shape[1]), table))  # the first row is for words that aren't listed
        known = Places(_block_runs(block)[0])
        prices = np.concatenate([unpacked(x, np.float32).ravel() for x in priced.sort_by("part")["prices"].to_pylist()])
        found = []
        for piece in pieces(block.select(["doc_id", "text", "train"]).to_batches(), "text"):
            texts = [tokens(x) for x in piece.column(1).cast(pa.binary()).to_pylist()]
            n = np.array([len(x) for x in texts])
            words = list(chain.from_iterable(texts))
            at, first = np.fromiter(map(place_of, words), np.int64, len(words)), np.cumsum(n) - n
            sums = np.add.reduceat(table[at], first, axis=0)
            rest = np.flatnonzero(at == 0)
            n_rest = np.add.reduceat(at == 0, first, dtype=np.int64)
            run, begin = runs(texts)
            scores = np.add.reduceat(prices[known.of(run)], begin, dtype=np.float64)
            listed = lists(sums.ravel(), np.full(len(n), sums.shape[1]), pa.float64())
            others = lists([words[k] for k in rest], n_rest, pa.binary())
            columns = [piece.column(0), piece.column(2), pa.array(n), listed, others, pa.array(scores)]
            found.append(pa.RecordBatch.from_arrays(columns, names=["doc_id", "train", "n_tokens", "sums", "others", "score"]))
        return pa.Table.from_batches(found)

    return add


def score(docs: DataFrame, train_on: Column, doc_id: str = "doc_id", text: str = "text", family: str = "lang") -> DataFrame:
    """(doc_id, train, n_tokens, n_known, train_tokens, base_score, score) for every document.

    Documents for which `train_on` holds teach the model, in families. `score` is
    the model's log10 probability of the text, `base_score` the plain estimate: for
    each token the log10 of (count + 0.5) / (all + 0.5 * (distinct + 1)).
    """
    train_on = F.coalesce(train_on, F.lit(False))
    group = F.coalesce(F.col(family).cast("string"), F.lit(""))
    taught = docs.select(F.col(text).alias("text"), F.when(train_on, group).alias("family"))
    counted = saved(
        taught.mapInArrow(_count_words, "family string, word binary, n bigint").groupBy("family", "word").agg(F.sum("n").alias("n"))
    )
    trained = F.coalesce(F.sum(F.when(F.col("family").isNotNull(), F.col("n"))), F.lit(0))
    words = saved(counted.groupBy("word").agg(trained.alias("trained"), F.sum("n").alias("n")))
    sums = words.agg(F.sum("trained"), F.count_if(F.col("trained") > 0), F.sum("n")).first()
    trained, distinct, total = (int(x or 0) for x in sums)

    # Large families have places from 1 on, the others share place 0, where all training texts count.
    sizes = counted.where("family is not null").groupBy("family").agg(F.sum("n").alias("n"))
    large = {r["family"]: r["n"] for r in sizes.where(F.col("n") >= trained / GROUP_SHARE).orderBy("family").collect()}
    place = (F.coalesce(F.array_position(F.array(*map(F.lit, large)), group), F.lit(0)) if large else F.lit(0)).cast("int")
    columns = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), train_on.alias("train"), place.alias("place"))
    short = columns.where("train").select("text", "place").mapInArrow(_count_short, "family int, run bigint, n bigint")
    short = short.groupBy("family", "run").agg(F.sum("n").alias("n")).toArrow()
    of, run, n = (np.asarray(short.column(c)) for c in ("family", "run", "n"))
    spark = docs.sparkSession
    own = {int(k): of == k for k in np.unique(of)} | ({0: of >= 0} if len(of) else {})
    shortest = {k: levels(run[which].astype(np.uint64), n[which], SHORT, 0) for k, which in own.items()}

    # A block has texts of one place, which all train or all don't.
    kind = F.col("place") * 2 + F.col("train").cast("int")
    held = {r["kind"]: r["size"] or 0 for r in columns.groupBy(kind.alias("kind")).agg(F.sum(F.octet_length("text")).alias("size")).collect()}
    blocks = F.array(*[F.lit(held.get(k, 0) // BLOCK_BYTES + 1) for k in range(2 * len(large) + 2)])
    block = F.pmod(F.xxhash64("doc_id", "text"), F.get(blocks, kind)) * (2 * len(large) + 2) + kind
    dealt = columns.withColumn("block", block.cast("bigint")).repartition("block")
    asked = dealt.groupBy("block").applyInArrow(_send_runs, "part int, block bigint, place int, train boolean, runs binary, counts binary")
    price = _price_runs(spark.sparkContext.broadcast(shortest))
    priced = asked.groupBy("part").applyInArrow(price, "block bigint, part int, prices binary")

    # What a word adds to a text: 1 if it is known, and its part of the plain estimate.
    parts = F.array((F.col("trained") > 0).cast("double"), F.log10(F.col("trained") + 0.5)).alias("parts")
    listed = words.select("word", (F.col("n") >= total / WORD_SHARE).alias("frequent"), parts)
    frequent = listed.where("frequent").select("word", "parts").toArrow().combine_chunks()
    table = np.asarray(frequent["parts"].combine_chunks().flatten()).reshape(-1, 2)
    add = _add_up(spark.sparkContext.broadcast((frequent["word"].to_pylist(), table)))
    id_type = columns.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, train boolean, n_tokens bigint, sums array<double>, others array<binary>, score double"
    texts = saved(dealt.groupBy("block").cogroup(priced.groupBy("block")).applyInArrow(add, schema))
    texts = texts.withColumn("row", F.monotonically_increasing_id())

    rare = texts.select("row", F.explode("others").alias("word")).join(listed.where("not frequent"), "word")
    added = rare.groupBy("row").agg(F.array(*[F.sum(F.col("parts")[k]) for k in range(2)]).alias("added"))
    whole = texts.drop("others").join(added, "row", "left")
    part = [F.col("sums")[k] + F.coalesce(F.col("added")[k], F.lit(0.0)) for k in range(2)]
    spread = float(np.log10(trained + 0.5 * (distinct + 1)))
    return whole.select(
        "doc_id", "train", "n_tokens", F.round(part[0]).cast("bigint").alias("n_known"),
        F.lit(trained).cast("bigint").alias("train_tokens"),
        (part[1] - F.col("n_tokens") * spread).alias("base_score"), "score",
    )
