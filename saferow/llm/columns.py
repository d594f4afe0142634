"""Column helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saferow.session import work_dir

# Blanks that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = "[ \\t\\n\\x0B\\f\\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` evaluated once, however often the body reads it.

    Inside lambda functions Spark evaluates an outer expression again for every
    element; binding it as a lambda variable keeps array code linear.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Array of the words of a text; empty for null and for texts without words."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.regexp_count(trimmed, F.lit(BLANK_RUN)) + 1).cast("bigint")


def saved(df: DataFrame) -> DataFrame:
    """`df` written once to the shared checkpoint folder, so later steps never recompute it.

    Spark deletes the shuffle files of earlier steps when the driver's JVM collects
    garbage. Jobs of many short steps would fill disks long before that happens by
    itself, so it is asked for here.
    """
    work_dir(df.sparkSession)
    written = df.checkpoint()
    df.sparkSession.sparkContext._jvm.System.gc()
    return written


def written(df: DataFrame) -> DataFrame:
    """Like `saved`, but as Parquet, which takes far less room where columns repeat or hold small numbers."""
    path = f"{work_dir(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """`name`, or a longer one where the table already has such a column (case aside)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
