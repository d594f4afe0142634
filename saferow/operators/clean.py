"""Cleaning and reshaping: dedupe, fix values, number records, melt attributes.

Every function maps DataFrames to DataFrames. Column names come in as
arguments with the vehicle configuration as defaults.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saferow import vehicles as V
from saferow.functions import text
from saferow.operators.keys import position_index, rows_at
from saferow.session import wide_rows


# Types that JSON renders without loss; columns of other types are compared as they are.
PLAIN_TYPES = ("string", "binary", "boolean", "tinyint", "smallint", "int", "bigint", "double", "date")


def record_identity(raw: DataFrame, order_col: str = V.ORDER_COL) -> list[Column]:
    """Columns that are equal for records equal in every column but `order_col`, to group them by.

    One digest stands for all plain values, so that grouping wide records shuffles 32 bytes for each.
    """
    fields = {f.name: f.dataType.simpleString() for f in raw.schema.fields if f.name != order_col}
    # A list of values without their names takes far less time to render and digest than an object.
    plain = [_as_text(name, kind) for name, kind in fields.items() if kind in PLAIN_TYPES]
    digest = [F.unhex(F.sha2(F.to_json(F.array(*plain)), 256)).alias("_digest")] if plain else []
    return digest + [F.col(name) for name, kind in fields.items() if kind not in PLAIN_TYPES]


def _as_text(name: str, kind: str) -> Column:
    """A plain value as text that is equal for equal values only."""
    value = F.col(name)
    if kind == "binary":
        return F.base64(value)
    # Adding zero makes a negative zero a plain one, which it equals.
    return (value + 0.0 if kind == "double" else value).cast("string")


def dedupe_rows(raw: DataFrame, order_col: str = V.ORDER_COL) -> DataFrame:
    """Drop records equal in every column but `order_col`, keeping the first in file order.

    `order_col` holds each record's position, no position twice. Only digests and positions are
    shuffled: the positions to keep become bitmaps, by which a second read of `raw` picks its records
    in place. So `raw` should be cheap to read twice.
    """
    first = raw.groupBy(*record_identity(raw, order_col)).agg(F.min(order_col).alias(order_col))
    return rows_at(raw, position_index(first, order_col), order_col)


def record_digest(raw: DataFrame, order_col: str = V.ORDER_COL) -> Column:
    """Equal for records that are equal in every column but `order_col`, null being equal to null."""
    fields = [
        # Adding zero makes a negative zero a plain one, which it equals.
        (F.col(f.name) + 0.0).alias(f.name) if f.dataType.simpleString() == "double" else F.col(f.name)
        for f in sorted(raw.schema.fields, key=lambda f: f.name)
        if f.name != order_col
    ]
    return F.sha2(F.to_json(F.struct(*fields)), 256)


def duplicate_count(raw: DataFrame, order_col: str = V.ORDER_COL) -> DataFrame:
    """Surplus copies: rows minus distinct records (all columns but `order_col`)."""
    per_record = raw.groupBy(*record_identity(raw, order_col)).agg(F.count(F.lit(1)).alias("_n"))
    return per_record.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("n_duplicates"))


def sentinel_count(df: DataFrame, col: str = V.WEIGHT_COL, sentinel: float = 0.0) -> DataFrame:
    """Rows whose value equals the sentinel (nulls and other values do not count)."""
    return df.agg(F.count_if(F.col(col) == F.lit(sentinel)).cast("bigint").alias("n_zero"))


def sentinel_to_null(df: DataFrame, col: str = V.WEIGHT_COL, sentinel: float = 0.0) -> DataFrame:
    """Replace the sentinel value by null; every other value, and every other column, is unchanged."""
    c = F.col(col)
    return df.withColumn(col, F.when(c == F.lit(sentinel), F.lit(None).cast("double")).otherwise(c))


def normalize_drive_train(df: DataFrame, col: str = V.DRIVE_COL) -> DataFrame:
    """Strip, upper-case, blank to null, and fix the known misspellings."""
    return df.withColumn(col, text.normalize_upper_code(col, V.DRIVE_TRAIN_FIXES))


def normalize_body_frame(df: DataFrame, col: str = V.FRAME_COL) -> DataFrame:
    """Collapse spelling variants to canonical names; other values are only stripped."""
    return df.withColumn(col, text.normalize_named_variant(col, V.BODY_FRAME_NAMES))


def extract_first_int(df: DataFrame, col: str = V.SEATING_COL, out: str = V.SEATING_MIN_COL) -> DataFrame:
    """Add `out`: the first run of decimal digits in `col` as a number; `col` is kept."""
    return df.withColumn(out, text.first_int(col))


def normalize_values(df: DataFrame) -> DataFrame:
    """The four value fixes of the cleaning job, in order."""
    return (
        df.transform(sentinel_to_null)
        .transform(normalize_drive_train)
        .transform(normalize_body_frame)
        .transform(extract_first_int)
    )


def surrogate_id(kept: DataFrame, order_col: str = V.ORDER_COL, id_col: str = V.ID_COL) -> DataFrame:
    """Number kept records densely from 0 in `order_col` order, as the first column.

    A record's number is that of the kept positions before its own, which bitmaps of the positions
    tell, so records are neither sorted nor moved.
    """
    return rows_at(kept, position_index(kept, order_col), order_col, id_col)


def unpivot_features(
    wide: DataFrame,
    features: Sequence[str],
    id_cols: Sequence[str] = (V.ID_COL,),
    feature_col: str = "feature",
    value_col: str = "raw_value",
) -> DataFrame:
    """Melt the listed attribute columns that exist into (ids, feature, raw_value).

    Values are cast to text first so columns of mixed types can share one
    output column; nulls are kept. The melt is a narrow generator over an
    array of (name, value) structs: no shuffle, and it stays inside whole-stage
    code generation together with the filters and labels that follow it.
    """
    present = [f for f in features if f in set(wide.columns)]
    pairs = [F.struct(F.lit(f).alias(feature_col), F.col(f).cast("string").alias(value_col)) for f in present]
    if not pairs:
        return wide.select(*id_cols, F.lit(None).cast("string").alias(feature_col), F.lit(None).cast("string").alias(value_col)).limit(0)
    return wide.select(*id_cols, F.inline(F.array(*pairs)))


def drop_blank_values(long: DataFrame, value_col: str = "raw_value") -> DataFrame:
    """Keep rows whose value is not null and not only whitespace; survivors keep their padding."""
    return long.where(text.strip(value_col) != F.lit(""))


def equipment_table(wide: DataFrame, features: Sequence[str], id_cols: Sequence[str] = (V.ID_COL,)) -> DataFrame:
    """Melt, then drop blanks: the long equipment table for the given features.

    Passing only the features a job needs prunes the rest at the scan, which is
    why filtering features is usually done here rather than after the melt.
    """
    return drop_blank_values(unpivot_features(wide, features, id_cols))


def split_entity_table(
    wide: DataFrame, features: Sequence[str], seating_min_col: str = V.SEATING_MIN_COL
) -> DataFrame:
    """The entity table: every non-attribute column in input order, derived seat count last."""
    drop = set(features)
    cols = [c for c in wide.columns if c not in drop and c != seating_min_col]
    return wide.select(*cols, seating_min_col)


def filter_features(long: DataFrame, features: Sequence[str], feature_col: str = "feature") -> DataFrame:
    """Keep rows whose feature equals a listed name exactly; an empty list keeps nothing."""
    features = list(features)
    if not features:
        return long.limit(0)
    return long.where(F.col(feature_col).isin(features))


def filter_rated_segments(
    vehicles: DataFrame,
    types: Sequence[str] = V.MAIN_TYPES,
    type_col: str = V.TYPE_COL,
    stars_col: str = V.STARS_COL,
) -> DataFrame:
    """Keep rated rows of the main types, matched exactly (no trimming or case folding)."""
    return vehicles.where(F.col(stars_col).isNotNull() & F.col(type_col).isin(list(types)))


def protocol_era(year: str = V.YEAR_COL) -> Column:
    """'Post-2011 protocol' from the protocol year on; anything else, null included, is pre."""
    return (
        F.when(F.col(year) >= F.lit(V.PROTOCOL_YEAR), F.lit(V.POST_PROTOCOL))
        .otherwise(F.lit(V.PRE_PROTOCOL))
    )


def year_bin(year: str = V.YEAR_COL, width: int = V.YEAR_BIN_WIDTH) -> Column:
    """The largest multiple of `width` not above the year; null stays null."""
    return (F.floor(F.col(year) / F.lit(width)) * F.lit(width)).cast("bigint")


def repeats_after_cleaning(wide: DataFrame, features: Sequence[str], id_col: str = V.ID_COL, order_col: str = V.ORDER_COL) -> DataFrame:
    """Entities that equal one with a smaller id in all cleaned columns and non-blank attributes, with the smallest such id.

    Records are told by digests of all their columns, so a record repeated very often is reduced to one row
    for each task before the shuffle. Ids and digests are stored, so that the wide records are read once.
    """
    blank = {f: F.when(text.strip(f) != "", F.col(f)) for f in features if f in wide.columns}
    cleaned = wide.withColumns(blank)
    with wide_rows(wide.sparkSession):
        keyed = cleaned.select(id_col, F.unhex(record_digest(cleaned.drop(id_col), order_col)).alias("digest")).checkpoint()
    first = keyed.groupBy("digest").agg(F.min(id_col).alias(f"first_{id_col}"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return keyed.join(first, "digest").where(F.col(id_col) > F.col(f"first_{id_col}")).select(id_col, f"first_{id_col}")
