"""Modelling the star rating from year, equipment score and vehicle type with Spark MLlib.

Only coefficients, importances and metrics reach the driver; data stays in
DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saferow import vehicles as V


# Memory for the split statistics of one group of tree nodes, per task.
FOREST_NODE_GROUP_MB = 512
FOREST_LEAST_PARTITIONS = 16
FOREST_ROWS_PER_PARTITION = 250_000
# Training rows that a forest draws one by one; of more, equal rows are drawn in blocks.
FOREST_DRAWS = 1_000_000


def observed_types(rows: DataFrame, vtype: str = V.TYPE_COL) -> list[str]:
    """Distinct type values, sorted; the input is already limited to the main types, so this is tiny."""
    return sorted(r[0] for r in rows.select(vtype).distinct().collect())


def model_features(scored_segments: DataFrame, types: Sequence[str], vtype: str = V.TYPE_COL) -> DataFrame:
    """Year, score, one 0/1 indicator per type (sorted, none dropped) and the rating label."""
    indicators = [(F.col(vtype) == F.lit(t)).cast("int").alias(f"{vtype}_{t}") for t in types]
    return scored_segments.select(V.ID_COL, V.YEAR_COL, "equipment_score", *indicators, V.STARS_COL)


def feature_names(types: Sequence[str], vtype: str = V.TYPE_COL) -> list[str]:
    return [V.YEAR_COL, "equipment_score"] + [f"{vtype}_{t}" for t in types]


def is_test(id_col: str = V.ID_COL, seed: int = V.SPLIT_SEED, threshold: str = V.SPLIT_THRESHOLD) -> F.Column:
    """Test row when md5('<seed>:<id>') sorts below the threshold: depends only on the id."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    return digest < F.lit(threshold)


def train_test_split(features: DataFrame) -> DataFrame:
    return features.select(V.ID_COL, is_test().alias("is_test"))


def complete(names: Sequence[str]) -> F.Column:
    """Whether a row has every feature; models learn from such rows only, and predict null for others."""
    return reduce(and_, [F.col(n).isNotNull() for n in names])


def _assembled(df: DataFrame, names: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    label = F.col(V.STARS_COL).cast("double").alias("label")
    return VectorAssembler(inputCols=list(names), outputCol="features").transform(
        df.select(*[F.col(n).cast("double").alias(n) for n in names], V.ID_COL, label, *carry)
    )


@dataclass
class LinearFit:
    names: list[str]
    coefficients: list[float]
    intercept: float
    model: object


def fit_linear(train: DataFrame, names: Sequence[str], n_indicators: int) -> LinearFit:
    """Least squares with an intercept, no penalty; returns the minimum-norm coefficients.

    The type indicators sum to one, so with an intercept the design is
    rank-deficient. The fit drops the last indicator (fitted values are the
    same for every least-squares solution), then moves along the null space to
    the solution with the smallest coefficient norm: shift the indicator
    coefficients by minus their mean and add that mean to the intercept.
    """
    names = list(names)
    kept = names[:-1] if n_indicators > 0 else names
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, elasticNetParam=0.0,
                          solver="normal", standardization=False, fitIntercept=True)
    model = lr.fit(_assembled(train.where(complete(names)), kept))
    coefs = list(model.coefficients.toArray()) + ([0.0] if n_indicators > 0 else [])
    intercept = float(model.intercept)
    if n_indicators > 0:
        k = len(names) - n_indicators
        shift = sum(coefs[k:]) / n_indicators
        coefs = coefs[:k] + [c - shift for c in coefs[k:]]
        intercept += shift
    return LinearFit(names, [float(c) for c in coefs], float(intercept), model)


def predict_linear(fit: LinearFit, rows: DataFrame) -> DataFrame:
    """Predictions as intercept + coefficients · features (native expressions)."""
    pred = F.lit(fit.intercept)
    for name, coef in zip(fit.names, fit.coefficients):
        pred = pred + F.lit(coef) * F.col(name).cast("double")
    return rows.select(V.ID_COL, V.STARS_COL, pred.alias("prediction"))


def coefficients_frame(spark: SparkSession, fit: LinearFit) -> DataFrame:
    rows = list(zip(fit.names, fit.coefficients)) + [("intercept", fit.intercept)]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def training_layout(train: DataFrame, id_col: str = V.ID_COL) -> DataFrame:
    """Rows placed by a hash of the id, sorted by id within each partition.

    Bootstrap draws are taken per partition in row order, so a seeded fit
    repeats only if rows always lie alike. The number of partitions depends on
    the rows alone, never on the cluster.
    """
    parts = FOREST_LEAST_PARTITIONS + train.count() // FOREST_ROWS_PER_PARTITION
    return train.repartition(parts, F.col(id_col)).sortWithinPartitions(id_col)


def drawn_rows(train: DataFrame, names: Sequence[str], most: int = FOREST_DRAWS, id_col: str = V.ID_COL) -> DataFrame:
    """What each tree draws from: the training rows, or blocks of equal ones, with the rows each stands for as `weight`.

    A forest keeps two numbers per tree for everything it can draw, so 200 trees take 1.6 KB for each.
    Beyond `most` rows, those equal in all features and the label are put together in blocks, of a size that
    makes about `most` of them. Every row counts in full; trees only differ a little more from each other
    where blocks are large. Rows that equal no other stay on their own.
    """
    size = math.ceil(train.count() / most)
    if size <= 1:
        return train.withColumn("weight", F.lit(1.0))
    values = [*names, V.STARS_COL]
    alike = train.groupBy(*values).agg(F.count(F.lit(1)).alias("n")).withColumn("blocks", F.ceil(F.col("n") / size))
    blocks = alike.selectExpr(*values, "n / blocks AS weight", "explode(sequence(1L, blocks)) AS block")
    return blocks.select(F.xxhash64(*values, "block").alias(id_col), *values, "weight")


def fit_forest(
    train: DataFrame, names: Sequence[str], trees: int = V.FOREST_TREES, depth: int = V.FOREST_DEPTH, seed: int = V.SPLIT_SEED,
    draws: int = FOREST_DRAWS,
):
    """Bootstrap forest, every feature tried at each split, squared-error impurity.

    Split statistics per tree level take trees x nodes x features x bins
    doubles, about 275 MB for 200 trees of depth 6 over these features, which
    does not grow with the rows. A 512 MB node group lets each level be found
    in one pass over the data; cached node ids spare re-walking every tree per
    row. Neither setting changes the fitted forest.
    """
    rf = RandomForestRegressor(
        featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed,
        featureSubsetStrategy="all", bootstrap=True, subsamplingRate=1.0, impurity="variance", maxBins=256,
        maxMemoryInMB=FOREST_NODE_GROUP_MB, cacheNodeIds=True, weightCol="weight",
    )
    rows = drawn_rows(train.where(complete(names)), names, draws)
    return rf.fit(_assembled(training_layout(rows), names, ["weight"]))


def predict_forest(model, rows: DataFrame, names: Sequence[str]) -> DataFrame:
    scored = model.transform(_assembled(rows.where(complete(names)), names))
    unknown = rows.where(~complete(names)).select(V.ID_COL, F.col(V.STARS_COL).cast("double"), F.lit(None).cast("double").alias("prediction"))
    return scored.select(V.ID_COL, F.col("label").alias(V.STARS_COL), F.col("prediction")).unionByName(unknown)


def importances_frame(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    values = model.featureImportances.toArray()
    rows = [(n, float(values[i])) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(F.desc("importance"), "feature")


def regression_metrics(predictions: DataFrame, model_name: str) -> DataFrame:
    """n_test, R² (null when the labels are constant) and mean absolute error of the rows with a prediction, in one aggregate."""
    y, p = F.col(V.STARS_COL), F.col("prediction")
    agg = predictions.where(p.isNotNull()).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum((y - p) * (y - p)).alias("_sse"),
        F.var_pop(y).alias("_var"),
        F.avg(F.abs(y - p)).alias("mae"),
        (F.min(y) < F.max(y)).alias("_varies"),
    )
    sst = F.col("_var") * F.col("n_test")
    return agg.select(
        F.lit(model_name).alias("model"),
        "n_test",
        F.when(F.col("_varies"), F.lit(1.0) - F.try_divide(F.col("_sse"), sst)).alias("r2"),
        "mae",
    )
