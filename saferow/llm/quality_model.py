"""Score texts for quality with a factorisation machine.

A text becomes shares of hashed words and a few numbers on its structure. The
model adds a weight for each feature and, for each pair of features, the product
of their short vectors; all pairs together cost no more than one pass, since

    sum over pairs of (v_i . v_j) x_i x_j = (|sum v_i x_i|^2 - sum |v_i x_i|^2) / 2.

It is fitted on a bounded sample of labelled texts and then scores every text in
the tasks that read it. Null and blank texts have no words and are scored by
their structure alone; without any labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saferow.llm.wordarrays import Words, find_words, lists, pieces

WORD_FEATURES = 1 << 15
STRUCTURE = ("length", "word_length", "distinct", "upper", "digit", "stop", "symbol", "beyond_ascii", "line_length")
_GROUPS = {
    "upper": range(65, 91), "digit": range(48, 58), "stop": b".,;:!?'\"()-", "symbol": b"#*$%&|<>@^_=+~/\\{}[]`",
    "beyond_ascii": range(128, 256),
}


@dataclass
class Features:
    """Sparse rows: row k has values value[first[k]:first[k + 1]] of the features in index."""

    first: np.ndarray
    index: np.ndarray
    value: np.ndarray

    def rows(self, chosen: np.ndarray) -> Features:
        counts = np.diff(self.first)[chosen]
        first = np.concatenate(([0], np.cumsum(counts)))
        at = np.repeat(self.first[chosen] - first[:-1], counts) + np.arange(first[-1])
        return Features(first, self.index[at], self.value[at])


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each run of consecutive rows; runs aren't empty."""
    return np.add.reduceat(values, first[:-1], axis=0)


def structure(words: Words, distinct: np.ndarray) -> np.ndarray:
    """The numbers of STRUCTURE for each text."""
    n = np.diff(words.first)
    ends = np.flatnonzero(words.data == 10)
    length = words.end - words.begin
    letters = np.concatenate(([0], np.cumsum(length)))[words.first]
    letters = np.maximum(np.diff(letters), 1)
    columns = [np.log1p(n), letters / np.maximum(n, 1), distinct / np.maximum(n, 1)]
    bounds = words.bounds
    for group in _GROUPS.values():
        member = np.isin(np.arange(256), list(group))[words.data]
        columns.append(np.diff(np.concatenate(([0], np.cumsum(member)))[bounds]) / letters)
    lines = np.diff(np.searchsorted(ends, bounds))
    columns.append(np.log1p(letters / np.maximum(lines, 1)))
    return np.column_stack(columns)


def features(texts: pa.Array) -> Features:
    """Word shares (scaled by the root of the number of words) and structure of each text."""
    words = find_words(texts, lower=False)
    n = np.diff(words.first)
    keys, counts = np.unique(words.owner() * WORD_FEATURES + (words.hash % np.uint64(WORD_FEATURES)).astype(np.int64), return_counts=True)
    owner = keys // WORD_FEATURES
    distinct = np.bincount(owner, minlength=len(n))
    numbers = structure(words, distinct)
    rows, width = len(n), numbers.shape[1]
    owner = np.concatenate((owner, np.repeat(np.arange(rows), width)))
    index = np.concatenate((keys % WORD_FEATURES, np.tile(WORD_FEATURES + np.arange(width), rows)))
    value = np.concatenate((counts / np.sqrt(np.maximum(n, 1))[keys // WORD_FEATURES], numbers.ravel()))
    order = np.argsort(owner, kind="stable")
    first = np.concatenate(([0], np.cumsum(distinct + width)))
    return Features(first, index[order].astype(np.int32), value[order].astype(np.float32))


class FactorisationMachine:
    """Weights, and a vector of `factors` numbers, for each feature."""

    def __init__(self, size: int, factors: int, seed: int) -> None:
        self.bias = 0.0
        self.weight = np.zeros(size, dtype=np.float32)
        self.vector = np.random.default_rng(seed).normal(0, 0.02, (size, factors)).astype(np.float32)
        self.mean, self.scale = np.zeros(len(STRUCTURE), np.float32), np.ones(len(STRUCTURE), np.float32)

    def scaled(self, x: Features) -> Features:
        """Structure numbers in standard units of the training texts, within 5 of their mean."""
        number = x.index - WORD_FEATURES
        value = x.value.copy()
        k = number[number >= 0]
        value[number >= 0] = np.clip((value[number >= 0] - self.mean[k]) / self.scale[k], -5, 5)
        return Features(x.first, x.index, value)

    def raw(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each row, and its sum of vectors."""
        parts = self.vector[x.index] * x.value[:, None]
        total = _sums(parts, x.first)
        pairs = ((total**2).sum(1) - _sums((parts**2).sum(1), x.first)) / 2
        return self.bias + _sums(self.weight[x.index] * x.value, x.first) + pairs, total

    def score(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(self.scaled(x))[0], -30, 30)))

    def fit(self, x: Features, label: np.ndarray, epochs: int, batch: int, rate: float, decay: float, seed: int) -> None:
        """Adaptive gradient steps on the logistic loss, over shuffled batches."""
        dense = x.value.reshape(-1)[x.index >= WORD_FEATURES].reshape(len(label), -1)
        self.mean, self.scale = dense.mean(0), dense.std(0) + 1e-6
        x, rng = self.scaled(x), np.random.default_rng(seed)
        share = np.clip(label.mean(), 0.01, 0.99)
        self.bias = float(np.log(share / (1 - share)))
        seen_w, seen_v = np.full_like(self.weight, 1e-6), np.full_like(self.vector, 1e-6)
        for _ in range(epochs):
            order = rng.permutation(len(label))
            for k in range(0, len(order), batch):
                part = x.rows(order[k : k + batch])
                raw, total = self.raw(part)
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label[order[k : k + batch]]) / len(raw)
                each = np.repeat(error, np.diff(part.first)) * part.value
                slopes = np.repeat(total, np.diff(part.first), axis=0) - self.vector[part.index] * part.value[:, None]
                used, place = np.unique(part.index, return_inverse=True)
                step_w = np.bincount(place, each) + decay * self.weight[used]
                steps = [np.bincount(place, each * slopes[:, f]) for f in range(slopes.shape[1])]
                step_v = np.column_stack(steps) + decay * self.vector[used]
                seen_w[used] += step_w**2
                seen_v[used] += step_v**2
                self.weight[used] -= rate * step_w / np.sqrt(seen_w[used])
                self.vector[used] -= rate * step_v / np.sqrt(seen_v[used])
                self.bias -= rate * float(error.sum())


def fit(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_rows: int = 8_000,
    factors: int = 6,
    epochs: int = 8,
    seed: int = 5,
) -> FactorisationMachine:
    """Fit on the documents of at most `max_rows` labels, those whose ids have the smallest hashes."""
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("doc_id"))
    chosen = known.agg(F.min(label).cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            x = features(piece.column(1))
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), piece.column(2), lists(x.index, np.diff(x.first), pa.int32()), lists(x.value, np.diff(x.first), pa.float32())],
                names=["doc_id", "label", "index", "value"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(scan, f"doc_id {kind}, label double, index array<int>, value array<float>").toArrow()
    model = FactorisationMachine(WORD_FEATURES + len(STRUCTURE), factors, seed)
    if found.num_rows:
        found = found.combine_chunks().sort_by("doc_id")
        index, value = (found.column(c).combine_chunks() for c in ("index", "value"))
        counts = np.diff(np.asarray(index.offsets))
        x = Features(np.concatenate(([0], np.cumsum(counts))), np.asarray(index.flatten()), np.asarray(value.flatten()))
        model.fit(x, np.asarray(found.column("label")), epochs, batch=128, rate=0.1, decay=1e-5, seed=seed)
    return model


def score(docs: DataFrame, model: FactorisationMachine, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) for every document; score is the estimated chance of label 1."""
    columns = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            scores = model.score(features(piece.column(1))).astype(np.float64)
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(scores)], names=["doc_id", "score"])

    return columns.mapInArrow(scan, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, score double")
