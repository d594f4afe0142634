"""Rolling labels up into one score per entity, and attaching scores to entities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saferow import vehicles as V


def equipment_score(levels: DataFrame, id_col: str = V.ID_COL, carry: Sequence[str] = ()) -> DataFrame:
    """Unweighted mean of the resolved levels per entity, and how many were used.

    Unresolved and missing features are not zeros: an entity with no resolved
    level gets no row. All rows of one entity come from one melted record and so
    sit in one partition; the partial aggregate reduces them to one row before
    the shuffle. `carry` columns are constant per entity and come along as
    `any_value`.
    """
    return (
        levels.where(F.col("level").isNotNull())
        .groupBy(id_col)
        .agg(
            *[F.any_value(c).alias(c) for c in carry],
            F.avg("level").alias("equipment_score"),
            F.count("level").alias("n_features_scored"),
        )
    )


def score_variants(levels: DataFrame, id_col: str = V.ID_COL, carry: Sequence[str] = ()) -> DataFrame:
    """Full and rule-only score per entity that has any level row; either may be null.

    `carry` columns are constant per entity and come along as `any_value`, which
    saves a join back to the entity table.
    """
    return levels.groupBy(id_col).agg(
        *[F.any_value(c).alias(c) for c in carry],
        F.avg("level").alias("score_full"),
        F.avg(F.when(F.col("source") == F.lit("rule"), F.col("level"))).alias("score_rule_only"),
    )


def join_scores(vehicles: DataFrame, scores: DataFrame, id_col: str = V.ID_COL) -> DataFrame:
    """Vehicles with their score; unscored vehicles drop out (one to one on the id)."""
    return vehicles.join(scores, id_col, "inner").select(*vehicles.columns, "equipment_score", "n_features_scored")


def join_score_variants(rated: DataFrame, variants: DataFrame, id_col: str = V.ID_COL) -> DataFrame:
    """Rated vehicles of any type with both score variants (nulls kept)."""
    return rated.select(id_col, V.YEAR_COL, V.STARS_COL).join(variants.select(id_col, "score_full", "score_rule_only"), id_col, "inner")


def score_delta(variants: DataFrame) -> DataFrame:
    """Mean absolute and signed change of the score due to model labels, over complete rows."""
    both = variants.where(F.col("score_full").isNotNull() & F.col("score_rule_only").isNotNull())
    d = F.col("score_full") - F.col("score_rule_only")
    return both.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(d)).alias("mean_abs_delta"), F.avg(d).alias("mean_delta"))
