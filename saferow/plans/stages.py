"""The stages of the vehicle pipeline over one folder of input tables.

`VehicleStages` builds each stage lazily and once per instance, so a job that
needs several stages plans them over shared subplans. Inputs are named tables
(`<name>.parquet`) in `data_dir`.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saferow import vehicles as V
from saferow.functions import text
from saferow.operators import analysis, clean, labels, score
from saferow.sources import label_cache
from saferow.sources.raw import FeatureCatalog, read_catalog, scan_raw, table_path


class VehicleStages:
    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        raw_table: str = "safety_raw",
        catalog_table: str = "feature_catalog",
        cache_paths: tuple[str, ...] | None = None,
        raw: DataFrame | None = None,
        catalog: FeatureCatalog | None = None,
    ):
        """`raw` and `catalog` stand in for the stored tables, for deliveries that come in another form."""
        self.spark = spark
        self.data_dir = data_dir
        self.raw_table = raw_table
        self.catalog_table = catalog_table
        if raw is not None:
            self.raw = raw
        if catalog is not None:
            self.catalog = catalog
        self.cache_paths = cache_paths if cache_paths is not None else (table_path(data_dir, "label_cache"),)

    # ---- inputs -----------------------------------------------------------
    @cached_property
    def catalog(self) -> FeatureCatalog:
        return read_catalog(self.spark, table_path(self.data_dir, self.catalog_table))

    @cached_property
    def raw(self) -> DataFrame:
        """Raw records with declared types and missing-data tokens read as null."""
        return scan_raw(self.spark, table_path(self.data_dir, self.raw_table), text_columns=self.catalog.features)

    @cached_property
    def cache_rows(self) -> DataFrame:
        return label_cache.read_cache_rows(self.spark, *self.cache_paths)

    @cached_property
    def effective_cache(self) -> DataFrame:
        return label_cache.effective_cache(self.cache_rows)

    # ---- cleaning -----------------------------------------------------------
    @cached_property
    def kept(self) -> DataFrame:
        """Distinct raw records, first in file order kept."""
        return clean.dedupe_rows(self.raw)

    @property
    def records(self) -> DataFrame:
        """Kept records for results that never name a vehicle id, keyed by file position.

        The file position is one-to-one with the vehicle id, so counts, distinct
        values and per-entity aggregates come out the same without the numbering
        pass.
        """
        return self.kept

    @cached_property
    def wide(self) -> DataFrame:
        """Kept records, numbered densely in file order, with values normalised."""
        return clean.surrogate_id(self.kept).transform(clean.normalize_values)

    @cached_property
    def vehicles(self) -> DataFrame:
        return clean.split_entity_table(self.wide, self.catalog.features)

    @cached_property
    def equipment(self) -> DataFrame:
        return clean.equipment_table(self.wide, self.catalog.features)

    def equipment_for(self, features) -> DataFrame:
        """Equipment rows of the listed features only; the other columns are never melted."""
        return clean.equipment_table(self.wide, list(features))

    @cached_property
    def core_equipment(self) -> DataFrame:
        return self.equipment_for(self.catalog.core)

    def record_equipment_for(self, features, carry: tuple[str, ...] = ()) -> DataFrame:
        """Equipment rows of the listed features keyed by file position, with `carry` columns alongside."""
        return clean.equipment_table(self.records, list(features), id_cols=(V.ORDER_COL, *carry))

    @cached_property
    def record_equipment(self) -> DataFrame:
        return self.record_equipment_for(self.catalog.features)

    @cached_property
    def record_core(self) -> DataFrame:
        return self.record_equipment_for(self.catalog.core)

    # ---- labelling ------------------------------------------------------------
    @cached_property
    def pairs(self) -> DataFrame:
        return labels.distinct_values(self.record_core)

    @cached_property
    def residual(self) -> DataFrame:
        return labels.rule_residual(self.pairs)

    @cached_property
    def uncached(self) -> DataFrame:
        return labels.uncached_values(self.residual, self.effective_cache)

    @cached_property
    def levels(self) -> DataFrame:
        return labels.resolve_levels(self.core_equipment, self.effective_cache)

    @cached_property
    def record_levels(self) -> DataFrame:
        """Core levels keyed by file position: for counts and shares over rows."""
        return labels.resolve_levels(self.record_core, self.effective_cache, id_cols=(V.ORDER_COL,))

    # ---- scores -----------------------------------------------------------------
    @cached_property
    def scores(self) -> DataFrame:
        return score.equipment_score(self.levels)

    @cached_property
    def variants(self) -> DataFrame:
        return score.score_variants(self.levels)

    @cached_property
    def record_variants(self) -> DataFrame:
        """Both score variants keyed by file position: for statistics over vehicles."""
        return score.score_variants(self.record_levels, id_col=V.ORDER_COL)

    @cached_property
    def rated(self) -> DataFrame:
        return self.vehicles.where(F.col(V.STARS_COL).isNotNull())

    @cached_property
    def rated_record_scores(self) -> DataFrame:
        """Every rated kept record with type, rating and equipment score (null when nothing resolves).

        One pass, no join: the melt emits one extra marker row per record (null
        feature and text), so a record whose core features are all blank still
        reaches the per-record aggregate, where the mean ignores the marker's
        null level.
        """
        carry = (V.TYPE_COL, V.STARS_COL)
        rated = self.rated_records
        present = [f for f in self.catalog.core if f in set(rated.columns)]
        marker = F.struct(F.lit(None).cast("string").alias("feature"), F.lit(None).cast("string").alias("raw_value"))
        items = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("raw_value")) for f in present]
        long = rated.select(V.ORDER_COL, *carry, F.inline(F.array(marker, *items)))
        rows = long.where(F.col("feature").isNull() | (text.strip("raw_value") != F.lit("")))
        lv = labels.resolve_levels(rows, self.effective_cache, id_cols=(V.ORDER_COL,), carry=carry)
        return lv.groupBy(V.ORDER_COL).agg(
            *[F.any_value(c).alias(c) for c in carry], F.avg("level").alias("equipment_score")
        )

    @cached_property
    def rated_records(self) -> DataFrame:
        """Rated kept records: year, type and rating are not touched by the value fixes."""
        return self.records.where(F.col(V.STARS_COL).isNotNull())

    @cached_property
    def segments(self) -> DataFrame:
        return clean.filter_rated_segments(self.vehicles)

    @cached_property
    def scored_vehicles(self) -> DataFrame:
        return score.join_scores(self.vehicles, self.scores)

    @cached_property
    def scored_segments(self) -> DataFrame:
        return clean.filter_rated_segments(self.scored_vehicles)

    @cached_property
    def scored_segment_rows(self) -> DataFrame:
        """Id, year, type, rating and score of the rated, scored vehicles of the main types.

        The same rows as `scored_segments` restricted to those columns, built
        without a vehicle-sized join: the segment filter runs before the melt and
        the per-vehicle columns ride along with each level row.
        """
        return self.scored_rows(clean.filter_rated_segments(self.wide))

    def every_core_level(self, carry: tuple[str, ...]) -> DataFrame:
        """Every core feature of every kept record, also blank ones, with its level or null."""
        columns = set(self.records.columns)
        known = [F.when(text.strip(f) != "", F.col(f)) if f in columns else F.lit(None) for f in self.catalog.core]
        items = [F.struct(F.lit(f).alias("feature"), v.cast("string").alias("raw_value")) for f, v in zip(self.catalog.core, known)]
        long = self.records.select(V.ORDER_COL, *carry, F.inline(F.array(*items)))
        return labels.resolve_levels(long, self.effective_cache, id_cols=(V.ORDER_COL,), carry=carry)

    @cached_property
    def segment_terms(self) -> DataFrame:
        """Rated records of the main types: a row for their score and for each resolved core level, as (term, x)."""
        carry = (V.YEAR_COL, V.TYPE_COL, V.STARS_COL)
        segments = clean.filter_rated_segments(self.records)
        core = clean.equipment_table(segments, self.catalog.core, id_cols=(V.ORDER_COL, *carry))
        lv = labels.resolve_levels(core, self.effective_cache, id_cols=(V.ORDER_COL,), carry=carry).where("level is not null")
        x = F.col("level").cast("double").alias("x")
        entity = lv.groupBy(V.ORDER_COL).agg(
            *[F.any_value(c).alias(c) for c in carry],
            F.avg("level").alias("x"), F.collect_list(F.struct(F.col("feature").alias("term"), x)).alias("levels"),
        )
        score = F.array(F.struct(F.lit("equipment_score").alias("term"), F.col("x")))
        return entity.select(*carry, F.inline(F.concat(score, "levels")))

    def scored_rows(self, records: DataFrame) -> DataFrame:
        """Id, year, type, rating and score of those of the numbered `records` that have a score."""
        carry = (V.YEAR_COL, V.TYPE_COL, V.STARS_COL)
        core = clean.equipment_table(records, self.catalog.core, id_cols=(V.ID_COL, *carry))
        lv = labels.resolve_levels(core, self.effective_cache, id_cols=(V.ID_COL,), carry=carry)
        return score.equipment_score(lv, carry=carry)

    @cached_property
    def paired_variants(self) -> DataFrame:
        """Rated vehicles with both score variants, computed in one pass over the kept records.

        The rating filter reaches the scan; year and rating ride along the melt,
        so no vehicle-sized join is needed. The entity key here is the kept
        record's file position, which is one-to-one with the vehicle id.
        """
        rated_kept = self.kept.where(F.col(V.STARS_COL).isNotNull())
        carry = (V.YEAR_COL, V.STARS_COL)
        core = clean.equipment_table(rated_kept, self.catalog.core, id_cols=(V.ORDER_COL, *carry))
        lv = labels.resolve_levels(core, self.effective_cache, id_cols=(V.ORDER_COL,), carry=carry)
        return score.score_variants(lv, id_col=V.ORDER_COL, carry=carry)

    def era_correlation(self) -> DataFrame:
        """Score-versus-rating correlation per five-year bin, straight from raw records and cache."""
        return analysis.binned_correlation(self.paired_variants)
