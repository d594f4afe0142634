"""Results that may not depend on the cluster, on earlier runs, or on how a table is cut into files."""

import json

import pytest
from pyspark.sql import functions as F

from saferow.functions.stats import pearson
from saferow.operators import ml
from saferow.plans import queries as q

LABELS = ["feature", "raw_value", "level", "confidence", "source"]


def test_constant_side_has_no_correlation(spark):
    rows = spark.range(49 * 6).select((F.col("id") * 0 + 0.1).alias("same"), F.rand(3).alias("other")).repartition(6)
    got = rows.agg(pearson("same", "other").alias("a"), pearson("other", "same").alias("b"), pearson("other", "other").alias("c")).first()
    assert got.a is None and got.b is None and got.c == pytest.approx(1.0)


def test_constant_labels_have_no_r2(spark):
    rows = spark.range(49 * 6).select(F.lit(0.1).alias("OVERALL_STARS"), F.rand(3).alias("prediction")).repartition(6)
    assert ml.regression_metrics(rows, "m").first().r2 is None


def test_snapshot_report_adds_up(spark, small_dir):
    report = q.cache_snapshot_report(spark, small_dir).collect()
    assert all(r.n_imported + r.n_dropped == r.n_entries if r.parsed else r.n_entries is None for r in report)
    assert sum(r.n_imported or 0 for r in report) == q.cache_snapshot_import(spark, small_dir).count()


def test_models_learn_from_complete_rows_and_predict_null_for_others(spark):
    """Rows without a year change neither model, and get no prediction."""
    rows = [(k, None if k % 9 == 0 else 2011 + k % 12, k % 5 / 2, int(k % 2 == 0), int(k % 2 == 1), 1.0 + k % 5) for k in range(90)]
    rows = spark.createDataFrame(rows, "vehicle_id bigint, MODEL_YR bigint, equipment_score double, a int, b int, OVERALL_STARS double")
    names, known = ["MODEL_YR", "equipment_score", "a", "b"], rows.where("MODEL_YR is not null")
    with_gaps, without = ml.fit_linear(rows, names, 2), ml.fit_linear(known, names, 2)
    assert with_gaps.coefficients == pytest.approx(without.coefficients)
    forests = [ml.fit_forest(r, names, trees=5) for r in (rows, known)]
    for predicted in (ml.predict_linear(with_gaps, rows), ml.predict_forest(forests[0], rows, names)):
        got = {r.vehicle_id: r.prediction for r in predicted.collect()}
        assert len(got) == 90 and {k for k, p in got.items() if p is None} == {k for k in range(90) if k % 9 == 0}
    same = [{tuple(r) for r in ml.predict_forest(f, known, names).collect()} for f in forests]
    assert same[0] == same[1]


def test_forest_draws_blocks_of_equal_rows_and_counts_every_row(spark):
    """Ten kinds of rows, two ratings each: however many rows there are, a forest keeps about as many blocks as asked for."""
    rows = spark.range(20_000).selectExpr(
        "id AS vehicle_id", "2011 + id % 10 AS MODEL_YR", "1D AS equipment_score", "IF(id % 40 < 10, 5D, 1D + id % 10 / 10) AS OVERALL_STARS"
    )
    names = ["MODEL_YR", "equipment_score"]
    drawn = ml.drawn_rows(rows, names, 500)
    assert drawn.count() <= 500 + 20
    counted = {tuple(r) for r in drawn.groupBy(*names, "OVERALL_STARS").agg(F.round(F.sum("weight")).cast("bigint")).collect()}
    assert counted == {tuple(r) for r in rows.groupBy(*names, "OVERALL_STARS").count().collect()}
    assert {tuple(r) for r in ml.drawn_rows(rows, names).drop("weight").collect()} == {tuple(r) for r in rows.collect()}
    means = {r[0]: r[1] for r in rows.groupBy("MODEL_YR").agg(F.avg("OVERALL_STARS")).collect()}
    predicted = ml.predict_forest(ml.fit_forest(rows, names, trees=40, draws=500), rows.limit(10), names)
    for r in predicted.join(rows, "vehicle_id").collect():
        assert r.prediction == pytest.approx(means[r.MODEL_YR], abs=0.15)
