"""Reading raw records and the feature catalog.

Raw records arrive as Parquet or, through `csv_records`, as CSV files. Either
way declared types are applied to the known columns, missing-data tokens read as
null and floating-point NaN turned into null.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saferow import vehicles as V


def table_path(data_dir: str, name: str) -> str:
    """Location of a named input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def scan_raw(
    spark: SparkSession, path: str, text_columns: Iterable[str] = (), spread_key: str | None = V.ORDER_COL
) -> DataFrame:
    """Scan stored raw records with declared types and missing-data handling.

    When the files yield read splits for at most half of the cluster's cores,
    rows are hash-spread on `spread_key` right after the read so the per-value
    work runs on every core. Only small tables do: Spark cuts larger ones into
    about as many splits as there are cores, often a few less, and moving
    their wide records for that would cost far more than an idle core.
    """
    df = spark.read.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    if spread_key in df.columns and df.rdd.getNumPartitions() <= cores // 2:
        df = df.repartition(cores, spread_key)
    return typed(df, text_columns=text_columns)


def typed(
    df: DataFrame,
    declared: Sequence[tuple[str, str]] = V.DECLARED_COLUMNS,
    text_columns: Iterable[str] = (),
    missing_tokens: Sequence[str] = V.MISSING_TOKENS,
) -> DataFrame:
    """Raw records with one notion of "missing".

    Declared columns are cast with `try_cast`; `text_columns` (the equipment
    columns) are cast to string. Every text column has the missing-data tokens
    nulled; every double column has NaN nulled. Unknown columns pass through in
    their original position.
    """
    types = dict(declared)
    for c in text_columns:
        types.setdefault(c, "string")
    tokens = ", ".join(sql_string(t) for t in missing_tokens)
    exprs = []
    for field in df.schema.fields:
        name = quote_name(field.name)
        target = types.get(field.name)
        value = name
        if target is not None and field.dataType.simpleString() != target:
            value = f"try_cast({name} AS {target})"
        out_type = target or field.dataType.simpleString()
        if out_type == "string":
            value = f"CASE WHEN {value} IN ({tokens}) THEN NULL ELSE {value} END"
        elif out_type in ("double", "float"):
            value = f"nanvl({value}, CAST(NULL AS {out_type}))"
        exprs.append(f"{value} AS {name}")
    # One batch of SQL expressions: a wide table would otherwise cost thousands of
    # client round trips just to build the projection.
    return df.selectExpr(*exprs)


def sql_string(text: str) -> str:
    """A SQL string literal for `text`."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_name(name: str) -> str:
    """A quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class FeatureCatalog:
    """The equipment columns, in source-file order, and which of them are scored."""

    features: tuple[str, ...]
    core: tuple[str, ...]


def read_catalog(spark: SparkSession, path: str) -> FeatureCatalog:
    """Load the feature catalog. It describes columns, so it is bounded by the table's width."""
    rows = spark.read.parquet(path).select("feature", "is_core", "position").orderBy("position", "feature").collect()
    return FeatureCatalog(
        features=tuple(r["feature"] for r in rows),
        core=tuple(r["feature"] for r in rows if r["is_core"]),
    )


LABEL_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("raw_value", T.StringType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("confidence", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("cached_at", T.TimestampType()),
    ]
)
