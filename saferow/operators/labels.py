"""Labelling free text: rules first, the cache for the rest, and the bookkeeping around it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saferow import vehicles as V
from saferow.functions import text
from saferow.functions.stats import share
from saferow.operators.keys import dense_index, lookup_join

KEY = ["feature", "raw_value"]
SOURCES = ["rule", "llm", "unresolved"]


def rule_classify(equipment: DataFrame, value_col: str = "raw_value") -> DataFrame:
    """Add rule_level and rule_confidence; the value itself is unchanged."""
    level = text.rule_level(value_col)
    return equipment.withColumn("rule_level", level).withColumn("rule_confidence", text.rule_confidence(F.col("rule_level")))


def distinct_values(equipment: DataFrame) -> DataFrame:
    """Distinct exact (feature, raw_value) pairs: the problem set for labelling."""
    return equipment.select(*KEY).distinct()


def rule_residual(pairs: DataFrame) -> DataFrame:
    """Each pair with its rule level and whether the rule resolves it."""
    return pairs.select(*KEY, text.rule_level("raw_value").alias("rule_level")).withColumn(
        "resolved", F.col("rule_level").isNotNull()
    )


def uncached_values(residual: DataFrame, effective: DataFrame) -> DataFrame:
    """Unresolved pairs whose exact key is absent from the effective cache."""
    unresolved = residual.where(~F.col("resolved")).select(*KEY)
    return unresolved.join(effective.select(*KEY), KEY, "left_anti")


def label_batches(pairs: DataFrame, batch_size: int = V.BATCH_SIZE) -> DataFrame:
    """Cut pairs into request batches of `batch_size`, indexed from 0 within each.

    Pairs are numbered densely in the order of a 64-bit hash of the key (which
    spreads each feature over many batches), ties broken by the key itself.
    """
    keyed = pairs.select(*KEY).withColumn("_h", F.xxhash64(*KEY))
    numbered = dense_index(keyed, "_h", "_pos", tiebreak=KEY)
    return numbered.select(
        (F.col("_pos") / F.lit(batch_size)).cast("bigint").alias("batch_no"),
        F.pmod(F.col("_pos"), F.lit(batch_size)).cast("int").alias("idx"),
        *KEY,
    )


def cache_lookup(equipment: DataFrame, effective: DataFrame) -> DataFrame:
    """Attach the effective cache's level by exact key; one output row per input row."""
    lookup = effective.select(*KEY, F.col("level").alias("cached_level"))
    return lookup_join(equipment, lookup, KEY, "left")


def resolve_levels(
    core_equipment: DataFrame, effective: DataFrame, id_cols: tuple[str, ...] = (V.ID_COL,), carry: tuple[str, ...] = ()
) -> DataFrame:
    """Level by rule, else the cache (source 'llm'), else null ('unresolved'); every row is kept.

    `carry` names per-entity columns (year, rating, ...) melted alongside the
    values, so later per-entity aggregates need no join back to the entity table.
    """
    ruled = core_equipment.withColumn("_rule", text.rule_level("raw_value"))
    joined = cache_lookup(ruled, effective)
    level = F.coalesce(F.col("_rule"), F.col("cached_level"))
    source = (
        F.when(F.col("_rule").isNotNull(), F.lit("rule"))
        .when(F.col("cached_level").isNotNull(), F.lit("llm"))
        .otherwise(F.lit("unresolved"))
    )
    return joined.select(*id_cols, "feature", level.cast("int").alias("level"), source.alias("source"), *carry)


def join_rule_and_model(residual: DataFrame, effective: DataFrame) -> DataFrame:
    """Rule-resolved pairs that the cache also holds, with both levels."""
    resolved = residual.where(F.col("resolved")).select(*KEY, "rule_level")
    cached = effective.select(*KEY, F.col("level").alias("cached_level"), F.col("source").alias("cached_source"))
    return resolved.join(cached, KEY, "inner")


def compared_pairs(residual: DataFrame, effective: DataFrame) -> DataFrame:
    """Rule-resolved pairs whose cached label came from the model."""
    return join_rule_and_model(residual, effective).where(F.col("cached_source") == F.lit("llm"))


def label_agreement(compared: DataFrame, model_col: str = "cached_level") -> DataFrame:
    """n_compared, n_agree and pct_agree (0 when nothing is compared)."""
    return compared.agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.count_if(F.col(model_col) == F.col("rule_level")).cast("bigint").alias("n_agree"),
    ).select(
        "n_compared",
        "n_agree",
        F.coalesce(F.try_divide(F.col("n_agree") * F.lit(100.0), F.col("n_compared")), F.lit(0.0)).alias("pct_agree"),
    )


def label_disagreements(compared: DataFrame, model_col: str = "cached_level") -> DataFrame:
    """Pairs where the model's level differs from the rule's."""
    return compared.where(F.col(model_col) != F.col("rule_level")).select(
        *KEY, "rule_level", F.col(model_col).alias("llm_level")
    )


def validation_sample(residual: DataFrame, n: int = 40) -> DataFrame:
    """N rule-resolved pairs, chosen by a hash of the key: repeatable and spread over features."""
    if n <= 0:
        return residual.select(*KEY, "rule_level").limit(0)
    resolved = residual.where(F.col("resolved")).select(*KEY, "rule_level")
    return resolved.orderBy(F.md5(F.concat_ws("\u0000", *KEY)), *KEY).limit(n)


def source_counts(levels: DataFrame) -> DataFrame:
    """Rows per source, always three rows; absent sources count 0."""
    counts = levels.agg(*[F.count_if(F.col("source") == F.lit(s)).cast("bigint").alias(s) for s in SOURCES])
    return counts.select(
        F.explode(F.array(*[F.struct(F.lit(s).alias("source"), F.col(s).alias("n_rows")) for s in SOURCES])).alias("r")
    ).select("r.source", "r.n_rows")


def label_coverage(levels: DataFrame) -> DataFrame:
    """Share of rows resolved by rule, and by rule or cached model label."""
    agg = levels.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("source") == F.lit("rule")).alias("_rule"),
        F.count_if(F.col("source").isin("rule", "llm")).alias("_any"),
    )
    return agg.select(
        "n_rows",
        share(F.col("_rule"), F.col("n_rows")).alias("share_rule"),
        share(F.col("_any"), F.col("n_rows")).alias("share_with_model"),
    )


def label_worklist_counts(residual: DataFrame, effective: DataFrame) -> DataFrame:
    """Sizes of the labelling problem as one row: distinct, unresolved, uncached and cached pairs.

    One pass over the distinct pairs: each is flagged against the cache keys
    with a measured lookup join and all three pair counts come from one
    aggregate, so the raw records are read once. The effective cache holds each
    key once, so the flag never multiplies a pair.
    """
    cached_keys = effective.select(*KEY).withColumn("_cached", F.lit(True))
    flagged = lookup_join(residual.select(*KEY, "resolved"), cached_keys, KEY, "left")
    unresolved = ~F.col("resolved")
    pair_counts = flagged.agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(unresolved).cast("bigint").alias("n_unresolved"),
        F.count_if(unresolved & F.col("_cached").isNull()).cast("bigint").alias("n_uncached"),
    ).select(
        F.inline(
            F.array(
                *[F.struct(F.lit(n).alias("k"), F.col(n).alias("v")) for n in ("n_distinct", "n_unresolved", "n_uncached")]
            )
        )
    )
    cache_count = effective.agg(F.lit("n_cached").alias("k"), F.count(F.lit(1)).alias("v"))
    stacked = pair_counts.unionByName(cache_count)
    names = ["n_distinct", "n_unresolved", "n_uncached", "n_cached"]
    return stacked.agg(*[F.max(F.when(F.col("k") == F.lit(n), F.col("v"))).cast("bigint").alias(n) for n in names])


def rule_change_impact(core_equipment: DataFrame, effective: DataFrame, added: Mapping[str, int], id_col: str = V.ID_COL) -> DataFrame:
    """Entities of which some level would change if the rule knew the `added` tokens, with their scores before and after.

    Both versions of the rule are evaluated in one pass, before the cache fills what they leave open.
    """
    ruled = core_equipment.withColumns(
        {"_before": text.rule_level("raw_value"), "_after": text.rule_level("raw_value", added)}
    )
    before, after = (F.coalesce(F.col(c), F.col("cached_level")) for c in ("_before", "_after"))
    impact = cache_lookup(ruled, effective).groupBy(id_col).agg(
        F.count_if(~before.eqNullSafe(after)).alias("n_changed"), F.avg(before).alias("score_before"), F.avg(after).alias("score_after")
    )
    return impact.where("n_changed > 0")


def rule_token_review(core_equipment: DataFrame, effective: DataFrame) -> DataFrame:
    """For each token that the rule doesn't know: the rows it would settle, their features, and the classifier's levels.

    Levels are counted over all cached texts with that token, once for each cached pair.
    """
    open_rows = core_equipment.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).where(text.rule_level("raw_value").isNull())
    found = open_rows.groupBy(text.rule_token("raw_value").alias("token")).agg(
        F.sum("n").alias("n_rows"), F.count_distinct("feature").alias("n_features")
    )
    names = {"n_standard": 2, "n_optional": 1, "n_absent": 0}
    given = effective.where("source = 'llm'").groupBy(text.rule_token("raw_value").alias("token")).agg(
        *[F.count_if(F.col("level") == level).alias(name) for name, level in names.items()]
    )
    return found.join(given, "token", "left").na.fill(0, list(names))
