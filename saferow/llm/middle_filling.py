"""Texts rearranged for training models to fill in their middle.

A text is cut into units, each a word with the blanks before it (blanks at the
end are a unit too). Two cuts between units give prefix, middle and suffix, which
are written behind markers with the middle last: `<P>`prefix`<S>`suffix`<M>`middle
("psm") or `<S>`suffix`<P>`prefix`<M>`middle ("spm"). Other texts stay "plain".

One match of (unit)* over the whole text keeps the place of every repetition, so the
number of units and the places of both cuts are read off it. Cuts and form depend on a
seeded hash of the document's id alone.

Null and empty texts, and texts that hold a marker themselves, stay plain; null
reads as empty. Rows that share an id get the same draws, a null id counts as an
empty one, and an empty table gives an empty result.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKERS = "<[PSM]>"
UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")


CUTS = T.StructType().add("units", T.LongType()).add("first", T.IntegerType()).add("second", T.IntegerType())


@F.pandas_udf(CUTS)
def _cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """Number of units, and the code points before the first and the second of two drawn cuts."""
    rows = []
    for text, *draws in zip(texts, one, other):
        ends = UNITS.fullmatch(text).ends(1)
        first, second = sorted(draw % (len(ends) + 1) for draw in draws)
        rows.append((len(ends), ends[first - 1] if first else 0, ends[second - 1] if second else 0))
    return pd.DataFrame(rows, columns=CUTS.names)


def rearrange(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 42, percent: int = 50, suffix_first: int = 80
) -> DataFrame:
    """(doc_id, units, form, prefix_chars, middle_chars, output) for every document.

    `percent` of the texts are rearranged, `suffix_first` percent of these as "spm".
    Lengths are code points, and null for plain texts.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint").alias(f"draw{k}") for k in range(4)]
    drawn = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), *draws)
    cut = drawn.withColumn("cut", _cuts("text", "draw0", "draw1"))

    whole, first, second = F.col("text"), F.col("cut.first"), F.col("cut.second")
    plain = (whole == "") | whole.rlike(MARKERS) | (F.col("draw2") % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first, "spm").otherwise("psm")
    prefix, middle = F.substring(whole, F.lit(1), first), F.substring(whole, first + 1, second - first)
    suffix = F.substring(whole, second + 1, F.char_length(whole))
    moved = cut.withColumn("form", form)
    return moved.select(
        "doc_id",
        F.col("cut.units").alias("units"),
        "form",
        F.when(F.col("form") != "plain", first).cast("bigint").alias("prefix_chars"),
        F.when(F.col("form") != "plain", second - first).cast("bigint").alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(F.lit("<P>"), prefix, F.lit("<S>"), suffix, F.lit("<M>"), middle))
        .when(F.col("form") == "spm", F.concat(F.lit("<S>"), suffix, F.lit("<P>"), prefix, F.lit("<M>"), middle))
        .otherwise(whole)
        .alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that `output` was made of."""
    part = F.split(output, MARKERS)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
