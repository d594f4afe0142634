"""Trends, stratified correlations, profiles and value statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saferow import vehicles as V
from saferow.functions.stats import pearson


def trend_by_year(rated: DataFrame, year: str = V.YEAR_COL, stars: str = V.STARS_COL) -> DataFrame:
    """Mean rating and count per year (a null year is its own group), ordered by year."""
    return (
        rated.groupBy(year)
        .agg(F.avg(stars).alias("avg_overall_stars"), F.count(F.lit(1)).alias("n"))
        .orderBy(F.asc_nulls_last(year))
    )


def trend_by_year_type(segments: DataFrame, year: str = V.YEAR_COL, vtype: str = V.TYPE_COL, stars: str = V.STARS_COL) -> DataFrame:
    """Mean rating and count per (year, type)."""
    return segments.groupBy(year, vtype).agg(F.avg(stars).alias("avg_overall_stars"), F.count(F.lit(1)).alias("n"))


def sort_by_year(trend: DataFrame, year: str = V.YEAR_COL, vtype: str = V.TYPE_COL) -> DataFrame:
    """Trend rows with a 1-based position by year (nulls last), then type.

    The window has no partition, but the input has one row per (year, type),
    so it is bounded by the calendar, not by the data.
    """
    w = Window.orderBy(F.asc_nulls_last(year), F.asc_nulls_last(vtype))
    return trend.select(F.row_number().over(w).cast("bigint").alias("pos"), year, vtype, "avg_overall_stars", "n")


def pooled_correlation(paired: DataFrame, stars: str = V.STARS_COL) -> DataFrame:
    """Row count and Pearson r of each score variant against the rating."""
    return paired.agg(
        F.count(F.lit(1)).alias("n"),
        pearson("score_full", stars).alias("corr_full"),
        pearson("score_rule_only", stars).alias("corr_rule_only"),
    )


def binned_correlation(paired: DataFrame, year: str = V.YEAR_COL, stars: str = V.STARS_COL, width: int = V.YEAR_BIN_WIDTH) -> DataFrame:
    """Per non-null five-year bin: all rows, and Pearson r of each variant with the rating."""
    binned = paired.withColumn("yr_bin", (F.floor(F.col(year) / F.lit(width)) * F.lit(width)).cast("bigint"))
    return (
        binned.where(F.col("yr_bin").isNotNull())
        .groupBy("yr_bin")
        .agg(
            F.count(F.lit(1)).alias("n"),
            pearson("score_full", stars).alias("corr_full"),
            pearson("score_rule_only", stars).alias("corr_rule_only"),
        )
    )


def segment_profile(rated_with_scores: DataFrame, vtype: str = V.TYPE_COL, stars: str = V.STARS_COL) -> DataFrame:
    """Per exact type (null its own group): rated and scored volume, mean score, mean rating."""
    return rated_with_scores.groupBy(vtype).agg(
        F.count(F.lit(1)).alias("n_rated"),
        F.count("equipment_score").alias("n_scored"),
        F.avg("equipment_score").alias("avg_equipment_score"),
        F.avg(stars).alias("avg_overall_stars"),
    )


def value_frequency(equipment: DataFrame) -> DataFrame:
    """Rows per exact (feature, raw_value); hot values are combined map-side."""
    return equipment.groupBy("feature", "raw_value").agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_per_feature(equipment: DataFrame, features: Sequence[str] | None = V.DISTINCT_FEATURES) -> DataFrame:
    """Exact count of distinct raw texts per listed feature, largest first.

    Planned as a two-level aggregate: distinct (feature, raw_value) first, spread
    over all pairs, then a count per feature, so a feature with most of the rows
    does not land in one task.
    """
    rows = equipment if features is None else equipment.where(F.col("feature").isin(list(features)))
    pairs = rows.select("feature", "raw_value").distinct()
    return pairs.groupBy("feature").agg(F.count(F.lit(1)).alias("n_distinct_values")).orderBy(
        F.desc("n_distinct_values"), "feature"
    )


def approx_distinct_per_feature(equipment: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct raw texts per feature (relative std. error `rsd`).

    Sketches merge map-side, so the cost is one small sketch per feature per
    task however many rows a feature has.
    """
    return equipment.groupBy("feature").agg(
        F.approx_count_distinct("raw_value", rsd).cast("double").alias("n_distinct_estimate")
    )


def sort_by_measure(counts: DataFrame) -> DataFrame:
    """Features with a 1-based position by distinct count descending, then name (one row per feature)."""
    w = Window.orderBy(F.desc("n_distinct_values"), F.asc("feature"))
    return counts.select(F.row_number().over(w).cast("bigint").alias("pos"), "feature", "n_distinct_values")


def within_group_slopes(rows: DataFrame, groups: Sequence[str], term: str = "term", x: str = "x", y: str = V.STARS_COL) -> DataFrame:
    """For each term, the least-squares slope of `y` on `x` with an intercept for each group.

    Sums centred within a group don't depend on its intercept, so all terms are fitted from one
    aggregate of groups. Rows where `x` or `y` is null don't count. The slope is null when `x`
    varies in no group.
    """
    complete = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    cells = complete.groupBy(term, *groups).agg(
        F.count(F.lit(1)).alias("n"),
        # The centred sums of a constant may keep a rounding remainder, so constants are told by their range.
        (F.min(x) < F.max(x)).alias("varies"),
        F.regr_sxy(F.col(y).cast("double"), F.col(x).cast("double")).alias("sxy"),
        F.regr_sxx(F.col(y).cast("double"), F.col(x).cast("double")).alias("sxx"),
    )
    of_varying = [F.sum(F.when(F.col("varies"), F.col(c))) for c in ("sxy", "sxx")]
    return cells.groupBy(term).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_groups"), F.try_divide(*of_varying).alias("coefficient")
    )


def adoption(levels: DataFrame, year: str = V.YEAR_COL) -> DataFrame:
    """For each year and feature, the share of entities that have it as standard, as an option, not at all, or unknown.

    `levels` holds every feature of every entity, with a null level where nothing is known.
    """
    level, n = F.col("level"), F.count(F.lit(1))
    shares = {"standard": level == 2, "optional": level == 1, "absent": level == 0, "unknown": level.isNull()}
    return levels.groupBy(year, "feature").agg(
        n.alias("n_vehicles"), *[(F.count_if(condition) / n).alias(f"share_{name}") for name, condition in shares.items()]
    )
