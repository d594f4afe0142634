"""Shards that each hold the same mixture of sources, in shuffled order.

Rows are shuffled within their source by a seeded hash and ranked. Row r of a
source with n rows gets the fraction (r + 1/2) / n; sorting all rows by it
interleaves the sources in proportion, and cutting that order into equal runs
gives every shard its share of every source. Shards differ by one row at most.

Rows without a source form a source of their own. Repeated rows are placed one
by one, texts may be null, an empty table gives an empty result, and columns
that have one of the new names are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saferow.llm.ranking import ROWS_PER_BUCKET, ranked
from saferow.session import shuffle_partitions


def interleave(
    docs: DataFrame, shards: int, doc_id: str = "doc_id", source: str = "source", seed: int = 17, ties: tuple = ()
) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (gapless from 0 within the shard).

    `ties` are columns that order rows of the same id. The rows are shuffled
    twice, with all their columns; only one row for each source and bucket is
    gathered besides.
    """
    plain = docs.drop("shard", "slot")
    keyed = plain.select(
        F.struct(*plain.columns).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("_source"),
        F.xxhash64(F.lit(seed), F.col(doc_id)).alias("_key"),
    )
    totals = keyed.groupBy("_source").agg(F.count(F.lit(1)).alias("_n"))
    rows = totals.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    within = ranked(keyed, ["_source"], "_key", [F.col(f"row.{c}") for c in (doc_id, *ties)], "_rank", rows)

    # The fractions are known from the counts alone, and so is how many rows precede each equal part of [0, 1).
    parts = max(rows // ROWS_PER_BUCKET, 4 * shuffle_partitions(docs.sparkSession))
    begins = (
        totals.select("_n", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part"))
        .groupBy("_part")
        .agg(F.sum(F.expr(f"(2 * _part * _n + {parts - 1}) div {2 * parts}")).alias("_begin"))
    )
    order = Window.partitionBy("_part").orderBy("_fraction", "_source", "_rank")
    placed = (
        within.join(totals, "_source")
        .withColumn("_part", F.expr(f"cast((2 * _rank + 1) * {parts} div (2 * _n) as int)"))
        .withColumn("_fraction", (F.col("_rank") + 0.5) / F.col("_n"))
        .join(begins, "_part")
        .withColumn("_place", F.col("_begin") + F.row_number().over(order) - 1)
        .withColumn("shard", F.expr(f"cast(_place * {shards} div {max(rows, 1)} as int)"))
        .withColumn("slot", F.expr(f"_place - (shard * {rows}L + {shards - 1}) div {shards}"))
    )
    return placed.select("row.*", "shard", "slot")
