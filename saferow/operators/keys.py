"""Distributed building blocks: dense numbering and size-checked lookups.

Both avoid the two classic single-task traps: a global `row_number()` window
(every row in one partition) and an unchecked broadcast of a side that grows
with the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saferow.session import shuffle_partitions, wide_rows
from saferow.sources.raw import quote_name

# Rows per numbering bucket; each bucket is sorted by one task.
ROWS_PER_BUCKET = 2_000_000
# Largest lookup side that is broadcast, in rows and in bytes of its values;
# larger sides take a salted shuffle join.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
# Copies of the lookup side in a salted join, i.e. ways a hot key is split.
SALT_WAYS = 32


def dense_index(
    df: DataFrame,
    key: str,
    out: str,
    tiebreak: Sequence[str] = (),
    rows_per_bucket: int = ROWS_PER_BUCKET,
    weight: str | None = None,
) -> DataFrame:
    """Add `out`: 0-based dense position of each row in (key, *tiebreak) order.

    With `weight`, a column of counts, a row stands for so many positions and `out` is its first.

    `key` must be a numeric column spread roughly evenly over its range, such as a
    file position or a 64-bit hash. Rows are cut into equal-width key ranges;
    one small job counts rows per range, the running offsets are broadcast, and
    each range is numbered by its own task. The result depends only on the
    ordering columns, never on partitioning. `df` should be cheap to read twice
    (a scan or a checkpoint).
    """
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.col(key)).cast("double").alias("lo"),
        F.max(F.col(key)).cast("double").alias("hi"),
    ).first()
    n = int(stats["n"])
    if n == 0:
        return df.withColumn(out, F.lit(None).cast("bigint"))
    buckets = max(math.ceil(n / rows_per_bucket), shuffle_partitions(df.sparkSession))
    buckets = max(1, min(buckets, n))
    lo, hi = float(stats["lo"]), float(stats["hi"])
    width = (hi - lo) / buckets
    if width > 0:
        # Monotone in the key, so bucket order agrees with key order.
        bucket = F.least(F.floor((F.col(key).cast("double") - F.lit(lo)) / F.lit(width)), F.lit(buckets - 1))
    else:
        bucket = F.lit(0)
    tagged = df.withColumn("_bucket", bucket.cast("int"))

    places = F.lit(1) if weight is None else F.col(weight)
    counts = tagged.groupBy("_bucket").agg(F.sum(places).alias("_n"))
    # One row per bucket: a bounded, driver-sized table.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))

    within = Window.partitionBy("_bucket").orderBy(F.col(key), *[F.col(c) for c in tiebreak])
    upto = F.row_number().over(within) if weight is None else F.sum(weight).over(within.rowsBetween(Window.unboundedPreceding, 0))
    numbered = tagged.withColumn("_upto", upto)
    return (
        numbered.join(F.broadcast(offsets), "_bucket")
        .withColumn(out, (F.col("_offset") + F.col("_upto") - places).cast("bigint"))
        .drop("_bucket", "_upto", "_offset")
    )


def position_index(df: DataFrame, key: str) -> DataFrame:
    """The values of `key`, an integer column without repeats, as bitmaps, and how many smaller ones there are.

    One row holds up to 4,096 neighbouring values: which of its 64 words of 64 bits are not empty
    (`_used`), those words, and the number of values before each. File positions take about a quarter
    of a byte each, so the index of many million records can be broadcast where a list of them can't.
    """
    value = quote_name(key)
    words = (
        df.selectExpr(f"shiftright({value}, 6) AS word", f"shiftleft(1L, cast({value} & 63 AS int)) AS bit")
        .groupBy("word").agg(F.bit_or("bit").alias("bits"))
    )
    blocks = words.groupBy(F.shiftright("word", 6).alias("_block")).agg(
        F.expr("bit_or(shiftleft(1L, cast(word & 63 AS int)))").alias("_used"),
        F.expr("transform(sort_array(collect_list(struct(word, bits))), w -> w.bits)").alias("_words"),
    )
    counted = blocks.withColumn(
        "_before", F.expr("transform(_words, (w, i) -> aggregate(slice(_words, 1, i), 0L, (n, x) -> n + bit_count(x)))")
    ).withColumn("_n", F.expr("aggregate(_words, 0L, (n, x) -> n + bit_count(x))"))
    with wide_rows(df.sparkSession):
        stored = counted.checkpoint()
    return dense_index(stored, "_block", "_first", weight="_n").drop("_n")


def rows_at(df: DataFrame, index: DataFrame, key: str, rank: str | None = None) -> DataFrame:
    """The rows of `df` whose `key` is in the `position_index`, with the number of smaller values there as `rank`.

    Rows stay where they are unless the index is too large to be broadcast.
    """
    value = quote_name(key)
    found = lookup_join(df.withColumn("_block", F.expr(f"shiftright({value}, 12)")), index, ["_block"], "inner", salt_ways=1)
    word, bit = f"cast(shiftright({value}, 6) & 63 AS int)", f"cast({value} & 63 AS int)"
    at = f"bit_count(_used & ~shiftleft(-1L, {word}))"
    held = found.where(f"getbit(_used, {word}) = 1 AND getbit(get(_words, {at}), {bit}) = 1")
    if rank is None:
        return held.select(*df.columns)
    smaller = F.expr(f"_first + get(_before, {at}) + bit_count(get(_words, {at}) & ~shiftleft(-1L, {bit}))")
    return held.select(smaller.cast("bigint").alias(rank), *df.columns)


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    salt_ways: int = SALT_WAYS,
    max_broadcast_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Join a large table to a lookup table that holds each key at most once.

    The lookup side is broadcast only after measuring it: one job over at most
    `max_broadcast_rows + 1` of its rows counts them and sums the bytes of their
    values, and both must be within bounds. Beyond that the join shuffles, with
    the large side salted by a hash of its own row and the lookup side copied
    `salt_ways` times, so a hot key (say a third of all rows) is spread over
    that many tasks instead of one. Where keys of the large side hardly repeat,
    `salt_ways=1` makes it a plain join. Row order and row content never affect
    the result.
    """
    keys = list(keys)
    if _fits_broadcast(small, max_broadcast_rows, max_broadcast_bytes):
        return big.join(F.broadcast(small), keys, how)
    if salt_ways == 1:
        return big.join(small, keys, how)
    salt: Column = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salt_ways)).cast("int")
    salted_big = big.withColumn("_salt", salt)
    copies = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_ways - 1))))
    return salted_big.join(copies, keys + ["_salt"], how).drop("_salt")


def _fits_broadcast(small: DataFrame, max_rows: int, max_bytes: int) -> bool:
    """True when `small` has at most `max_rows` rows whose values take at most `max_bytes`."""
    def size(field: T.StructField) -> Column:
        kind, value = field.dataType.simpleString(), F.col(field.name)
        if kind in ("string", "binary"):
            return F.coalesce(F.octet_length(value), F.lit(0))
        return F.greatest(F.size(value), F.lit(0)) * 8 if kind.startswith("array") else F.lit(8)

    width = [size(f) for f in small.schema.fields]
    row_bytes = sum(width[1:], width[0]) + F.lit(16) if width else F.lit(16)
    probe = small.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(row_bytes), F.lit(0)).alias("b")
    ).first()
    return int(probe["n"]) <= max_rows and int(probe["b"]) <= max_bytes
