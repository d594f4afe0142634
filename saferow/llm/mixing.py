"""Mix sources to target weights by entropy balancing.

Every source gets a target in words. Within a source, each document gets a rate
(how often it is taken, on average) as close to 1 as the target allows: the
rates minimise relative entropy under the constraint that expected words meet
the target. The solution of the dual problem is an exponential tilt,
rate = exp(lambda * z), held at `max_copies`; z grows from 0 to 1 with the
document's words, so that a source is thinned or repeated mainly by its long
documents while short ones stay near their natural rate. Newton's method finds
lambda for all sources in parallel.

The rate depends on the source and the size class alone, so the sums of the
dual are taken once, over classes, and no iteration reads documents again.
Rates are rounded into whole copies from the largest class down; what one class
takes too much or too little is made up by the next, so a source misses its
target by about its smallest documents.

Documents without words are taken once and count nothing. Null sources form one
source, which comes last. Rows that share an id and text are taken alike, so
reruns agree. Columns with one of the new names are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saferow.llm.columns import saved
from saferow.llm.ranking import ranked
from saferow.operators.keys import lookup_join

CLASSES_PER_DOUBLING = 32


def source_key(source: Column) -> Column:
    """Text key of a source that is never null and sorts null last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_copies: int) -> DataFrame:
    """(_source, source_size, target): the words of all sources shared out by weight.

    Weights repeat over the sources in code-point order. A share above
    `max_copies` times its source is cut to that, and the excess goes to the
    others by weight until none is above. The windows see one row for each source.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("_place") % len(weights) + 1)
    ranks = sizes.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    ranks = ranks.withColumn("_place", F.row_number().over(Window.orderBy("_source")) - 1).withColumn("_weight", weight)
    # Sources reach their cap in the order of cap by weight.
    fill = Window.orderBy(F.col("source_size") / F.col("_weight"), "_source")
    cap = F.col("source_size") * float(max_copies)
    total = F.sum("source_size").over(everything)
    left = total - F.coalesce(F.sum(cap).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("_weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    filled = ranks.withColumn("_capped", cap * others <= F.col("_weight") * left)
    free_words = total - F.coalesce(F.sum(F.when(F.col("_capped"), cap)).over(everything), F.lit(0.0))
    free_weight = F.sum(F.when(~F.col("_capped"), F.col("_weight"))).over(everything)
    target = F.when(F.col("_capped"), cap).otherwise(F.col("_weight") * free_words / free_weight)
    return filled.select("_source", "source_size", target.alias("target"))


def tilt(words: np.ndarray, docs: np.ndarray, target: float, max_copies: int, steps: int = 60) -> np.ndarray:
    """Rates of size classes whose expected words meet the target, by Newton's method on the dual.

    The slope of the dual is sum(words * rate) - target, which rises with lambda;
    a step that would leave the bracket around its root halves the bracket.
    """
    mean = words / docs
    z = mean / (mean + words.sum() / docs.sum())
    if target >= max_copies * words.sum():
        return np.full(len(words), float(max_copies))
    # At `low` no rate is above the share that is wanted; at `high` all are at their maximum.
    share = np.log(target / words.sum())
    low, high = min(share, 0.0) / z.min() - 1, np.log(max_copies) / z.min() + 1
    at = np.clip(share, low, high)
    for _ in range(steps):
        free = np.exp(np.minimum(at * z, 700))
        rate = np.minimum(free, max_copies)
        slope = (words * rate).sum() - target
        if abs(slope) <= 1e-9 * target:
            break
        low, high = (low, at) if slope > 0 else (at, high)
        curve = (words * rate * z)[free < max_copies].sum()
        step = at - slope / curve if curve > 0 else low
        at = step if low < step < high else (low + high) / 2
    return np.minimum(np.exp(np.minimum(at * z, 700)), max_copies)


def whole_copies(words: np.ndarray, docs: np.ndarray, rates: np.ndarray, max_copies: int) -> np.ndarray:
    """Copies taken from each class in all, from the largest documents down, carrying over what is missed."""
    mean, carry, taken = words / docs, 0.0, np.zeros(len(docs), dtype=np.int64)
    for k in np.argsort(-mean, kind="stable"):
        wanted = words[k] * rates[k] + carry
        taken[k] = min(max(round(wanted / mean[k]), 0), max_copies * int(docs[k]))
        carry = wanted - taken[k] * mean[k]
    return taken


def mix(
    docs: DataFrame,
    size: str,
    doc_id: str = "doc_id",
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    max_copies: int = 3,
    seed: int = 29,
) -> DataFrame:
    """Add source_size, target and copies (0 to max_copies) to documents with a column of their words.

    The documents are read twice: id, source and size alone at first. Tables of
    at most one row for each source and size class are joined to them.
    """
    plain = docs.drop("source_size", "target", "copies")
    placed = plain.select(
        F.struct(*plain.columns).alias("row"),
        source_key(F.col(source)).alias("_source"),
        F.coalesce(F.col(size), F.lit(0)).cast("bigint").alias("_size"),
        F.xxhash64(F.lit(seed), F.col(doc_id)).alias("_key"),
    ).withColumn(
        "_class", F.when(F.col("_size") > 0, F.floor(F.log2("_size") * CLASSES_PER_DOUBLING)).otherwise(-1).cast("int")
    )
    narrow = saved(placed.select("_source", "_size", "_key", "_class"))
    targets = saved(source_targets(narrow, weights, max_copies))
    cells = narrow.where("_size > 0").groupBy("_source", "_class").agg(
        F.sum("_size").alias("words"), F.count(F.lit(1)).alias("docs")
    )

    def solve(of: pd.DataFrame) -> pd.DataFrame:
        words, n = of["words"].to_numpy(float), of["docs"].to_numpy(float)
        taken = whole_copies(words, n, tilt(words, n, float(of["target"].iloc[0]), max_copies), max_copies)
        each, more = np.divmod(taken, of["docs"].to_numpy())
        return pd.DataFrame({"_source": of["_source"], "_class": of["_class"], "_each": each, "_more": more})

    plan = saved(
        cells.join(targets.where("target > 0"), "_source")
        .groupBy("_source")
        .applyInPandas(solve, "_source string, _class int, _each bigint, _more bigint")
    )
    # The documents of a class that are taken once more than the others: those with the smallest hashes.
    chosen = narrow.join(plan.where("_more > 0"), ["_source", "_class"])
    last = (
        ranked(chosen, ["_source", "_class"], "_key", [], "_rank", narrow.count())
        .where("_rank = _more - 1")
        .select("_source", "_class", F.col("_key").alias("_last"))
    )
    rule = targets.join(plan.join(last, ["_source", "_class"], "left"), "_source", "left").drop("_more")
    no_words = targets.select("_source", "source_size", "target", F.lit(-1).alias("_class"), F.lit(1).alias("_each"), F.lit(None).cast("bigint").alias("_last"))
    rules = saved(rule.where("_class is not null").unionByName(no_words))
    copies = F.col("_each") + F.when(F.col("_key") <= F.col("_last"), 1).otherwise(0)
    return (
        lookup_join(placed, rules, ["_source", "_class"], "inner")
        .withColumn("copies", copies.cast("int"))
        .select("row.*", "source_size", "target", "copies")
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """Each document as often as its copies say; those with none go."""
    plain = [c for c in mixed.columns if c not in ("source_size", "target", "copies")]
    times = mixed.where("copies > 0").select(F.struct(*plain).alias("row"), F.explode(F.expr("sequence(1, copies)")))
    return times.select("row.*")
