"""Every query of the pipeline as a function of (spark, data_dir).

`data_dir` is a folder of input tables (`safety_raw`, `feature_catalog`,
`label_cache`, `cache_snapshots`, `classifier_calls`, each `<name>.parquet`).
Queries that write tables keep them under `spark.checkpoint.dir`, in a folder
named after the query, so reruns replace earlier results there. What a query
appends to the label cache goes to a folder of its own run, so results depend
on its input tables alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saferow import vehicles as V
from saferow.operators import analysis, clean, labels, ml, score
from saferow.plans import jobs
from saferow.plans.stages import VehicleStages
from saferow.session import work_dir
from saferow.sources import label_cache, snapshots
from saferow.sources.raw import read_table, table_path
from saferow.sources.store import TableStore, table_scan as scan_named_table
from saferow.streaming import response_ingest


def _stages(spark: SparkSession, data_dir: str) -> VehicleStages:
    return VehicleStages(spark, data_dir)


def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, f"{work_dir(spark)}/saferow/{name}")


# ---- scans and cleaning ---------------------------------------------------------------
def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records with declared types; missing-data tokens and NaN read as null."""
    return _stages(spark, data_dir).raw


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records without exact repeats, first in file order kept."""
    return _stages(spark, data_dir).kept


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.duplicate_count(_stages(spark, data_dir).raw)


def sentinel_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.sentinel_count(_stages(spark, data_dir).kept)


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.sentinel_to_null(_stages(spark, data_dir).raw).select(V.ORDER_COL, V.WEIGHT_COL)


def normalize_drive_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.normalize_drive_train(_stages(spark, data_dir).raw).select(V.ORDER_COL, V.DRIVE_COL)


def normalize_body_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.normalize_body_frame(_stages(spark, data_dir).raw).select(V.ORDER_COL, V.FRAME_COL)


def extract_first_int(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.extract_first_int(_stages(spark, data_dir).raw).select(V.ORDER_COL, V.SEATING_COL, V.SEATING_MIN_COL)


def surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.surrogate_id(_stages(spark, data_dir).kept.select(V.ORDER_COL)).select(V.ID_COL, V.ORDER_COL)


def unpivot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _stages(spark, data_dir)
    return clean.unpivot_features(st.wide, st.catalog.features)


def drop_blank_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).equipment


def split_entity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).vehicles


def filter_features(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _stages(spark, data_dir)
    return clean.filter_features(st.equipment, st.catalog.core)


def filter_rated_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).segments


def protocol_era(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _stages(spark, data_dir).vehicles
    return v.select(V.ID_COL, V.YEAR_COL, clean.protocol_era().alias("protocol_era"))


def year_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _stages(spark, data_dir).vehicles
    return v.select(V.ID_COL, V.YEAR_COL, clean.year_bin().alias("yr_bin"))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.table_counts(_stages(spark, data_dir))


# ---- stored tables and files ------------------------------------------------------------
def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_named_table(spark, data_dir, "label_cache")


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two replaces of one table name; the second frame is all that remains readable."""
    st = _stages(spark, data_dir)
    store = _store(spark, "table_replace")
    store.replace("vehicles", st.vehicles)
    first = store.read("vehicles")
    store.replace("vehicles", first.where(F.col(V.YEAR_COL) >= F.lit(V.PROTOCOL_YEAR)))
    return store.read("vehicles")


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _stages(spark, data_dir)
    path = f"{_store(spark, 'dashboard_export').location('export')}/v={uuid.uuid4().hex}"
    return jobs.dashboard_export(st.vehicles, st.scores, path).rows


def clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.clean_load(_stages(spark, data_dir), _store(spark, "clean_load")).rows


def score_build(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _stages(spark, data_dir)
    store = _store(spark, "score_build")
    cleaned = jobs.clean_load(st, store)
    return jobs.score_build(cleaned.tables["equipment"], st.effective_cache, list(st.catalog.core), store).rows


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.end_to_end_refresh(_stages(spark, data_dir), _store(spark, "end_to_end_refresh")).rows


# ---- the label cache ----------------------------------------------------------------------
def label_cache_read(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).effective_cache


def cache_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined cache rows with the reason; accepted and quarantined rows are both written."""
    rows = label_cache.read_cache_rows(spark, table_path(data_dir, "label_cache"))
    accepted, quarantined = label_cache.validate_cache(rows)
    store = _store(spark, "cache_validate")
    store.replace("label_cache_accepted", accepted)
    store.replace("label_cache_quarantine", quarantined)
    return store.read("label_cache_quarantine")


def cache_snapshot_import(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = snapshots.parse_snapshots(read_table(spark, data_dir, "cache_snapshots"))
    return snapshots.snapshot_rows(parsed)


def cache_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each old cache file whether it parsed, and how many entries it gave and lost."""
    return snapshots.snapshot_report(snapshots.parse_snapshots(read_table(spark, data_dir, "cache_snapshots")))


def cache_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cache after merging old JSON cache files; only keys it lacked are appended."""
    store = _store(spark, "cache_migrate")
    appended = store.location(f"label_cache_appended-{uuid.uuid4().hex}")
    st = VehicleStages(spark, data_dir, cache_paths=(table_path(data_dir, "label_cache"), appended))
    parsed = snapshots.parse_snapshots(read_table(spark, data_dir, "cache_snapshots"))
    fresh = snapshots.migration_rows(st.effective_cache, snapshots.snapshot_rows(parsed))
    label_cache.append_rows(fresh, appended)
    store.replace("snapshot_report", snapshots.snapshot_report(parsed))
    after = VehicleStages(spark, data_dir, cache_paths=(table_path(data_dir, "label_cache"), appended))
    return after.effective_cache.select("feature", "raw_value", "level", "confidence", "source")


# ---- labelling -------------------------------------------------------------------------------
def rule_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.rule_classify(_stages(spark, data_dir).equipment)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).pairs


def rule_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).residual


def uncached_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).uncached


def label_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.label_batches(_stages(spark, data_dir).uncached.checkpoint())


def _fresh_store(spark: SparkSession, name: str) -> TableStore:
    """A store that no earlier run wrote to, so answers of the classifier depend on the input tables alone."""
    return TableStore(spark, _store(spark, name).location(uuid.uuid4().hex))


def resolve_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).levels


def cache_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _stages(spark, data_dir)
    return labels.cache_lookup(st.core_equipment, st.effective_cache).select(V.ID_COL, "feature", "raw_value", "cached_level")


def join_rule_and_model(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _stages(spark, data_dir)
    return labels.join_rule_and_model(st.residual, st.effective_cache)


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _stages(spark, data_dir)
    return labels.label_agreement(labels.compared_pairs(st.residual, st.effective_cache))


def label_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _stages(spark, data_dir)
    return labels.label_disagreements(labels.compared_pairs(st.residual, st.effective_cache))


def validation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.validation_sample(_stages(spark, data_dir).residual, 40)


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.source_counts(_stages(spark, data_dir).record_levels)


def label_worklist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _stages(spark, data_dir)
    return labels.label_worklist_counts(st.residual, st.effective_cache)


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.label_coverage(_stages(spark, data_dir).record_levels)


def response_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole classifier log as a stream, then return the grown cache."""
    store = _store(spark, "response_stream_ingest")
    run = uuid.uuid4().hex[:8]
    schema = read_table(spark, data_dir, "classifier_calls").schema
    labels_dir = store.location(f"labels-{run}")
    query = response_ingest.start_ingest(
        spark, table_path(data_dir, "classifier_calls"), schema, labels_dir, store.location(f"checkpoint-{run}")
    )
    query.awaitTermination()
    eff = _stages(spark, data_dir).effective_cache
    return response_ingest.cache_after_ingest(eff, response_ingest.streamed_labels(spark, labels_dir))


# ---- scores and analysis ---------------------------------------------------------------------
def equipment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).scores


def score_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).variants


def join_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).scored_vehicles


def join_score_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _stages(spark, data_dir)
    return score.join_score_variants(st.rated, st.variants)


def score_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return score.score_delta(_stages(spark, data_dir).record_variants)


def trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.trend_by_year(_stages(spark, data_dir).rated_records)


def trend_by_year_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.trend_by_year_type(clean.filter_rated_segments(_stages(spark, data_dir).records))


def sort_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    segments = clean.filter_rated_segments(_stages(spark, data_dir).records)
    return analysis.sort_by_year(analysis.trend_by_year_type(segments))


def pooled_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.pooled_correlation(_stages(spark, data_dir).paired_variants)


def binned_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).era_correlation()


def era_correlation_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records and cache → correlation per five-year bin: no writes, no classifier calls."""
    return _stages(spark, data_dir).era_correlation()


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.segment_profile(_stages(spark, data_dir).rated_record_scores)


def value_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.value_frequency(_stages(spark, data_dir).record_equipment)


def distinct_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _stages(spark, data_dir)
    return analysis.distinct_per_feature(st.record_equipment_for(V.DISTINCT_FEATURES), V.DISTINCT_FEATURES)


def sort_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _stages(spark, data_dir)
    return analysis.sort_by_measure(analysis.distinct_per_feature(st.record_equipment, list(st.catalog.features)))


def approx_distinct_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.approx_distinct_per_feature(_stages(spark, data_dir).record_equipment)


def within_segment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether equipment goes with better ratings among vehicles of one type and five-year window, by feature."""
    st = _stages(spark, data_dir)
    rows = st.segment_terms.where(F.col(V.YEAR_COL).isNotNull()).withColumn("yr_bin", clean.year_bin())
    terms = spark.createDataFrame([(t,) for t in ("equipment_score", *st.catalog.core)], "term string")
    return terms.join(analysis.within_group_slopes(rows, [V.TYPE_COL, "yr_bin"]), "term", "left").na.fill(0, ["n", "n_groups"])


def equipment_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each model year's vehicles that have a core feature as standard, as an option, or not."""
    return analysis.adoption(_stages(spark, data_dir).every_core_level((V.YEAR_COL,)))


def rule_change_impact(spark: SparkSession, data_dir: str, added: dict[str, int] | None = None) -> DataFrame:
    """Vehicles whose levels would change if the rule read a bare "a" as standard, or other `added` tokens."""
    st = _stages(spark, data_dir)
    return labels.rule_change_impact(st.core_equipment, st.effective_cache, {"a": 2} if added is None else added)


def rule_token_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens the rule could learn, with the rows each would settle."""
    st = _stages(spark, data_dir)
    return labels.rule_token_review(st.record_core, st.effective_cache)


def duplicates_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles that differed from an earlier one only in spellings that cleaning evens out."""
    st = _stages(spark, data_dir)
    return clean.repeats_after_cleaning(st.wide, st.catalog.features)


# ---- modelling -----------------------------------------------------------------------------------
def _model_rows(spark: SparkSession, data_dir: str, stages: VehicleStages | None = None):
    segments = (stages or _stages(spark, data_dir)).scored_segment_rows.checkpoint(eager=True)
    types = ml.observed_types(segments)
    rows = ml.model_features(segments, types).withColumn("is_test", ml.is_test()).checkpoint(eager=True)
    return rows, types


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    segments = _stages(spark, data_dir).scored_segment_rows.checkpoint(eager=True)
    return ml.model_features(segments, ml.observed_types(segments))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.train_test_split(model_features(spark, data_dir))


def _linear(spark: SparkSession, data_dir: str):
    rows, types = _model_rows(spark, data_dir)
    names = ml.feature_names(types)
    fit = ml.fit_linear(rows.where(~F.col("is_test")), names, len(types))
    return fit, rows


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    fit, rows = _linear(spark, data_dir)
    return ml.predict_linear(fit, rows.where(F.col("is_test")))


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    fit, _ = _linear(spark, data_dir)
    return ml.coefficients_frame(spark, fit)


def _forest(spark: SparkSession, data_dir: str):
    rows, types = _model_rows(spark, data_dir)
    names = ml.feature_names(types)
    return ml.fit_forest(rows.where(~F.col("is_test")), names), rows, names


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    model, rows, names = _forest(spark, data_dir)
    return ml.predict_forest(model, rows.where(F.col("is_test")), names)


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _, names = _forest(spark, data_dir)
    return ml.importances_frame(spark, model, names)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.star_model_training(spark, _stages(spark, data_dir).scored_segment_rows).metrics


def star_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _stages(spark, data_dir)
    return jobs.star_model_training(spark, st.scored_segment_rows, _store(spark, "star_model_training")).metrics


def unrated_star_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings that both models expect for scored vehicles of the main types that were never tested."""
    st = _stages(spark, data_dir)
    rated, types = _model_rows(spark, data_dir, st)
    names, train = ml.feature_names(types), rated.where(~F.col("is_test"))
    unrated = st.wide.where(F.col(V.STARS_COL).isNull() & F.col(V.TYPE_COL).isin(V.MAIN_TYPES))
    vehicles = st.scored_rows(unrated).checkpoint(eager=True)
    rows = ml.model_features(vehicles, types)
    linear = ml.predict_linear(ml.fit_linear(train, names, len(types)), rows)
    forest = ml.predict_forest(ml.fit_forest(train, names), rows, names)
    predicted = [p.select(V.ID_COL, F.col("prediction").alias(f"prediction_{n}")) for n, p in (("linear", linear), ("forest", forest))]
    plain = vehicles.select(V.ID_COL, V.YEAR_COL, V.TYPE_COL, "equipment_score")
    return plain.join(predicted[0], V.ID_COL).join(predicted[1], V.ID_COL)
