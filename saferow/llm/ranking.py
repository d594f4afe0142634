"""Ranks within groups of any size, without a group ever meeting in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saferow.session import shuffle_partitions

ROWS_PER_BUCKET = 1_000_000


def bucket_bits(df: DataFrame, rows: int) -> int:
    """Bits of a 64-bit hash that cut `rows` rows into buckets for single tasks."""
    buckets = max(rows / ROWS_PER_BUCKET, 4 * shuffle_partitions(df.sparkSession))
    return min(40, math.ceil(math.log2(buckets)))


def ranked(df: DataFrame, groups: Sequence[str], key: str, ties: Sequence[Column], out: str, rows: int) -> DataFrame:
    """Add `out`: the 0-based rank of each row in its group by (key, *ties).

    `key` is a 64-bit hash. Its first bits cut each group into buckets; counts of
    the buckets give the rank at which each begins, and tasks rank one bucket
    at a time. `groups` may not hold null. `df` is read twice, `key` and
    `groups` alone the first time.
    """
    cut = F.shiftright(F.col(key), 64 - bucket_bits(df, rows)) if rows else F.lit(0)
    placed = df.withColumn("_bucket", cut)
    sizes = placed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select(*groups, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_begin"))
    inside = Window.partitionBy(*groups, "_bucket").orderBy(F.col(key), *ties)
    return (
        placed.join(begins, [*groups, "_bucket"])
        .withColumn(out, F.col("_begin") + F.row_number().over(inside) - 1)
        .drop("_bucket", "_begin")
    )
