"""The label cache: one ordinal label per (feature, exact raw text).

The cache is an append-only Parquet table. Several runs may have written the
same key, so every reader goes through `effective_cache`, which keeps one
valid label per key deterministically: the earliest written wins, because a
label is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saferow.functions.text import normalize_confidence, strip
from saferow.sources.raw import LABEL_SCHEMA

KEY = ["feature", "raw_value"]
LEVELS = [0, 1, 2]
CONFIDENCES = ["high", "medium", "low"]
SOURCES = ["llm", "rule"]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_cache_rows(spark: SparkSession, *paths: str) -> DataFrame:
    """All stored cache rows from the given locations; missing locations read as empty."""
    frames = [
        spark.read.parquet(p).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LABEL_SCHEMA.fields])
        for p in paths
        if p and path_exists(spark, p)
    ]
    if not frames:
        return spark.createDataFrame([], LABEL_SCHEMA)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def effective_cache(rows: DataFrame) -> DataFrame:
    """One valid label per exact (feature, raw_value) key.

    Rows with a null or out-of-range level are ignored. Among the rest the
    earliest `cached_at` wins; ties go to the lower level, then confidence and
    source in code-point order, nulls first, so exact repeats count once. The
    winner's confidence is stripped, lower-cased and nulled unless it is
    high, medium or low. A partial aggregate per key runs before the shuffle.
    """
    valid = rows.where(F.col("level").isin(LEVELS))
    winner = F.min(F.struct("cached_at", "level", "confidence", "source")).alias("w")
    return valid.groupBy(*KEY).agg(winner).select(
        *KEY,
        F.col("w.level").alias("level"),
        normalize_confidence(F.col("w.confidence")).alias("confidence"),
        F.col("w.source").alias("source"),
        F.col("w.cached_at").alias("cached_at"),
    )


def invalid_reason() -> F.Column:
    """Why a stored cache row fails the enums: 'level', else 'confidence', else 'source'; null when valid."""
    conf = F.lower(strip(F.col("confidence")))
    return (
        F.when(~F.coalesce(F.col("level").isin(LEVELS), F.lit(False)), F.lit("level"))
        .when(~F.coalesce(conf.isin(CONFIDENCES), F.lit(False)), F.lit("confidence"))
        .when(~F.coalesce(F.col("source").isin(SOURCES), F.lit(False)), F.lit("source"))
    )


def validate_cache(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored cache rows into (accepted, quarantined-with-reason); repeats are kept."""
    tagged = rows.withColumn("reason", invalid_reason())
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return accepted, quarantined


def new_label_rows(effective: DataFrame, candidates: DataFrame, order_cols: list[str], source: str | None) -> DataFrame:
    """Labels for keys the effective cache lacks, one per key, in stored-cache schema.

    `candidates` holds feature, raw_value, level, confidence, an optional
    source and the `order_cols` that rank competing labels for one key (the
    smallest wins). Only keys absent from `effective` survive, so appending the
    result can never rewrite an existing key.
    """
    payload = ["level", "confidence"] + (["source"] if source is None else [])
    ranked = candidates.groupBy(*KEY).agg(F.min(F.struct(*order_cols, *payload)).alias("w"))
    fresh = ranked.join(effective.select(*KEY), KEY, "left_anti")
    src = F.col("w.source") if source is None else F.lit(source)
    return fresh.select(
        *KEY,
        F.col("w.level").cast("int").alias("level"),
        F.col("w.confidence").cast("string").alias("confidence"),
        src.cast("string").alias("source"),
    )


def append_rows(new_rows: DataFrame, cache_path: str, written_at: F.Column | None = None, mode: str = "append") -> None:
    """Append label rows to the stored cache (one job commit; earlier rows are never touched).

    With mode "overwrite" `cache_path` is one part of the cache, which is written anew.
    """
    stamp = written_at if written_at is not None else F.current_timestamp()
    out = new_rows.select(
        "feature", "raw_value", F.col("level").cast("int"), "confidence", "source", stamp.cast(T.TimestampType()).alias("cached_at")
    )
    out.write.mode(mode).parquet(cache_path)


def merged_view(effective: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The effective cache after an append, without cached_at: existing keys first, new keys added."""
    cols = ["feature", "raw_value", "level", "confidence", "source"]
    return effective.select(*cols).unionByName(new_rows.select(*cols))
