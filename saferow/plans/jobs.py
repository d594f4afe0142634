"""Whole jobs: clean and load, label, score, export, refresh and model.

Each job reads its inputs, writes its tables through a `TableStore` (new
version per run, readers see only committed versions) and returns the rows
its caller asked for plus a small report.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saferow import vehicles as V
from saferow.operators import clean, labels, ml, responses, score
from saferow.plans import labelling
from saferow.plans.labelling import LabelLedger
from saferow.plans.stages import VehicleStages
from saferow.sources.csv_export import write_csv
from saferow.sources.csv_records import scan_csv
from saferow.sources.raw import FeatureCatalog
from saferow.sources.store import TableStore


@dataclass
class JobResult:
    rows: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    report: dict[str, object] = field(default_factory=dict)


# ---- clean and load -------------------------------------------------------------
def clean_load(stages: VehicleStages, store: TableStore) -> JobResult:
    """Raw records → deduplicated, normalised `vehicles` and long `equipment`, with matching ids.

    A record's id depends on the positions of the kept records alone, so the ids
    of both tables agree.
    """
    store.replace("vehicles", stages.vehicles)
    store.replace("equipment", stages.equipment)
    vehicles, equipment = store.read("vehicles"), store.read("equipment")
    raw_rows = stages.raw.count()
    report = {
        "raw_rows": raw_rows,
        "duplicates": raw_rows - stages.kept.count(),
        "zero_weights": clean.sentinel_count(stages.kept).first()["n_zero"],
    }
    return JobResult(vehicles, {"vehicles": vehicles, "equipment": equipment}, report)


def csv_load(spark: SparkSession, path: str, catalog: FeatureCatalog, store: TableStore) -> JobResult:
    """The same from a source CSV file, where a record's position in the file takes the place of `src_row`."""
    folder = f"{store.location('csv_records')}/{uuid.uuid4().hex}"
    store.replace("csv_fields", scan_csv(spark, path, folder, catalog.features))  # fields are taken apart once
    stages = VehicleStages(spark, "", raw=store.read("csv_fields"), catalog=catalog)
    return clean_load(stages, store)


# ---- score ------------------------------------------------------------------------
def score_build(equipment: DataFrame, effective: DataFrame, core: list[str], store: TableStore) -> JobResult:
    """Core equipment → `equipment_levels` (rule, then cache) → `vehicle_equipment_score`."""
    levels = labels.resolve_levels(clean.filter_features(equipment, core), effective)
    store.replace("equipment_levels", levels)
    stored_levels = store.read("equipment_levels")
    store.replace("vehicle_equipment_score", score.equipment_score(stored_levels))
    scores = store.read("vehicle_equipment_score")
    counts = {r["source"]: r["n_rows"] for r in labels.source_counts(stored_levels).collect()}
    return JobResult(scores, {"equipment_levels": stored_levels, "vehicle_equipment_score": scores}, {"source_counts": counts})


# ---- export -------------------------------------------------------------------------
def export_rows(vehicles: DataFrame, scores: DataFrame) -> DataFrame:
    """Rated, scored vehicles of the main types with their protocol era, in export columns."""
    rows = clean.filter_rated_segments(score.join_scores(vehicles, scores))
    return rows.withColumn("protocol_era", clean.protocol_era()).select(*V.EXPORT_COLUMNS)


def dashboard_export(vehicles: DataFrame, scores: DataFrame, path: str) -> JobResult:
    """Write the flat export as one CSV file ordered by model year (nulls last), then id."""
    rows = export_rows(vehicles, scores)
    write_csv(rows, path, [F.asc_nulls_last(V.YEAR_COL), F.asc(V.ID_COL)], single_file=True)
    return JobResult(rows, report={"path": path})


def end_to_end_refresh(stages: VehicleStages, store: TableStore) -> JobResult:
    """Rebuild every stored table and the export from raw records and the cache (no classifier calls)."""
    cleaned = clean_load(stages, store)
    scored = score_build(cleaned.tables["equipment"], stages.effective_cache, list(stages.catalog.core), store)
    path = f"{store.location('dashboard_export')}/v={uuid.uuid4().hex}"
    exported = dashboard_export(cleaned.tables["vehicles"], scored.rows, path)
    tables = {**cleaned.tables, **scored.tables}
    return JobResult(exported.rows, tables, {**cleaned.report, **scored.report, **exported.report})


# ---- labelling ------------------------------------------------------------------------
def classify_residual(
    stages: VehicleStages,
    store: TableStore,
    cache_append_path: str,
    classifier,
    features: list[str] | None = None,
    **how,
) -> JobResult:
    """Send uncached residual pairs of the features (by default the core ones) to the classifier.

    Answers are saved wave by wave, so a run that fails or is stopped resumes
    where it was, and pairs already cached are never sent. `how` takes the
    options of `LabelLedger.send_missing`.
    """
    ledger = LabelLedger(stages, store, cache_append_path)
    pairs = labelling.unresolved_pairs(stages, list(stages.catalog.core) if features is None else features)
    sent = ledger.send_missing(pairs, classifier, **how)
    report = {"run_id": sent.run_id, "n_batches": sent.n_requests, "failed_batches": 0}
    cols = ["feature", "raw_value", "level", "confidence", "source"]
    if sent.labels is None:
        return JobResult(ledger.cache().limit(0).select(*cols), report=report)
    report["failed_batches"] = responses.failed_batches(responses.judged_attempts(sent.log)).count()
    return JobResult(sent.labels.select(*cols), {"classifier_log": sent.log}, report)


def agreement_check_run(
    stages: VehicleStages, store: TableStore, classifier, n: int | None = 40, cache_append_path: str | None = None, **how
) -> JobResult:
    """Compare the classifier with the rule on N pairs that the rule resolves, or on all if N is None.

    Labels the cache holds are reused, whatever their source, and new answers are saved there,
    so no check is paid for twice.
    """
    ledger = LabelLedger(stages, store, cache_append_path)
    resolved = stages.residual.where("resolved") if n is None else labels.validation_sample(stages.residual, n)
    compared, sent = labelling.compared_with_rule(ledger, resolved, classifier, **how)
    tables = {
        "by_feature": labelling.agreement_by_feature(compared),
        "disagreements": labels.label_disagreements(compared, "llm_level"),
    }
    if sent.log is not None:
        tables["classifier_log"] = sent.log
    return JobResult(labels.label_agreement(compared, "llm_level"), tables, {"run_id": sent.run_id, "n_batches": sent.n_requests})


# ---- modelling ------------------------------------------------------------------------
@dataclass
class ModelRun:
    features: DataFrame
    split: DataFrame
    linear_predictions: DataFrame
    coefficients: DataFrame
    forest_predictions: DataFrame
    importances: DataFrame
    metrics: DataFrame


def star_model_training(spark: SparkSession, scored_segments: DataFrame, store: TableStore | None = None) -> ModelRun:
    """Features, one split, a linear and a forest model, metrics, coefficients and importances.

    The modelling rows are written once (or checkpointed) so both models train
    on exactly the same rows; each model is fitted once.
    """
    scored_segments = scored_segments.checkpoint(eager=True)
    types = ml.observed_types(scored_segments)
    features = ml.model_features(scored_segments, types).withColumn("is_test", ml.is_test())
    if store is not None:
        store.replace("model_rows", features)
        features = store.read("model_rows")
    else:
        features = features.checkpoint(eager=True)
    names = ml.feature_names(types)
    train = features.where(~F.col("is_test"))
    test = features.where(F.col("is_test"))
    lin = ml.fit_linear(train, names, len(types))
    lin_pred = ml.predict_linear(lin, test)
    forest = ml.fit_forest(train, names)
    rf_pred = ml.predict_forest(forest, test, names)
    metrics = ml.regression_metrics(lin_pred, "linear").unionByName(ml.regression_metrics(rf_pred, "forest"))
    run = ModelRun(
        features=features.drop("is_test"),
        split=features.select(V.ID_COL, "is_test"),
        linear_predictions=lin_pred,
        coefficients=ml.coefficients_frame(spark, lin),
        forest_predictions=rf_pred,
        importances=ml.importances_frame(spark, forest, names),
        metrics=metrics,
    )
    if store is not None:
        store.replace("linear_coefficients", run.coefficients)
        store.replace("feature_importances", run.importances)
        store.replace("regression_metrics", run.metrics)
        run.metrics = store.read("regression_metrics")
    return run


def table_counts(stages: VehicleStages) -> DataFrame:
    """Row and column counts per stage, from raw records to scores."""
    stage_frames = [
        ("raw", stages.raw),
        ("vehicles", stages.vehicles),
        ("equipment", stages.equipment),
        ("equipment_levels", stages.levels),
        ("vehicle_equipment_score", stages.scores),
    ]
    parts = [
        df.agg(F.lit(name).alias("stage"), F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("bigint").alias("n_columns"))
        for name, df in stage_frames
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
