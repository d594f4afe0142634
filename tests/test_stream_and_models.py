"""Streaming ingest of the classifier log, and the modelling laws."""

import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F
from saferow.plans import jobs
from saferow.plans import queries as q
from saferow.plans.stages import VehicleStages


@pytest.fixture(scope="module")
def model_run(spark, small_dir):
    return jobs.star_model_training(spark, VehicleStages(spark, small_dir).scored_segment_rows)


def test_linear_is_minimum_norm_least_squares(model_run):
    rows = model_run.features.toPandas().merge(model_run.split.toPandas(), on="vehicle_id")
    train, test = rows[~rows.is_test], rows[rows.is_test]
    names = ["MODEL_YR", "equipment_score", "VEHICLE_TYPE_MPV", "VEHICLE_TYPE_PC", "VEHICLE_TYPE_TRUCK"]
    x = train[names].to_numpy(float)
    xc, yc = x - x.mean(0), train.OVERALL_STARS.to_numpy(float) - train.OVERALL_STARS.mean()
    beta = np.linalg.lstsq(xc, yc, rcond=None)[0]
    coefs = model_run.coefficients.toPandas().set_index("feature").coefficient
    assert np.allclose([coefs[n] for n in names], beta, atol=1e-6)
    intercept = train.OVERALL_STARS.mean() - x.mean(0) @ beta
    assert abs(coefs["intercept"] - intercept) < 1e-5
    pred = model_run.linear_predictions.toPandas().set_index("vehicle_id").prediction
    expected = intercept + test[names].to_numpy(float) @ beta
    assert np.allclose(pred.loc[test.vehicle_id].to_numpy(), expected, atol=1e-6)


def test_forest_laws(model_run):
    rows = model_run.features.toPandas().merge(model_run.split.toPandas(), on="vehicle_id")
    train = rows[~rows.is_test]
    pred = model_run.forest_predictions.toPandas()
    assert pred.prediction.between(train.OVERALL_STARS.min(), train.OVERALL_STARS.max()).all()
    mae = (pred.prediction - pred.OVERALL_STARS).abs().mean()
    assert mae < (pred.OVERALL_STARS - train.OVERALL_STARS.mean()).abs().mean()
    imp = model_run.importances.toPandas()
    assert abs(imp.importance.sum() - 1) < 1e-6 and imp.importance.between(0, 1).all()
    metrics = model_run.metrics.toPandas().set_index("model")
    lin = model_run.linear_predictions.toPandas()
    sse = ((lin.OVERALL_STARS - lin.prediction) ** 2).sum()
    sst = ((lin.OVERALL_STARS - lin.OVERALL_STARS.mean()) ** 2).sum()
    assert abs(metrics.loc["linear", "r2"] - (1 - sse / sst)) < 1e-9
    assert metrics.loc["forest", "n_test"] == len(pred)


def test_split_depends_only_on_id(spark, small_dir):
    a = q.train_test_split(spark, small_dir).toPandas().set_index("vehicle_id").is_test
    share = a.mean()
    assert 0.1 < share < 0.3
    import hashlib
    assert all(v == (hashlib.md5(f"42:{k}".encode()).hexdigest() < "33333333") for k, v in a.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_model_rows_without_join_equal_joined_scores(spark, data_root, folder):
    st = VehicleStages(spark, f"{data_root}/{folder}")
    cols = ["vehicle_id", "MODEL_YR", "VEHICLE_TYPE", "OVERALL_STARS", "equipment_score", "n_features_scored"]
    joined, carried = st.scored_segments.select(*cols), st.scored_segment_rows.select(*cols)
    assert joined.count() == carried.count()
    assert joined.exceptAll(carried).count() == 0 and carried.exceptAll(joined).count() == 0


def test_forest_layout_keeps_fit_repeatable(spark, small_dir):
    rows, types = q._model_rows(spark, small_dir)
    from saferow.operators import ml

    names = ml.feature_names(types)
    train = rows.where(~F.col("is_test"))
    first = ml.fit_forest(train, names, trees=20)
    again = ml.fit_forest(train.repartition(3), names, trees=20)
    assert list(first.featureImportances.toArray()) == list(again.featureImportances.toArray())
