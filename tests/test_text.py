"""Unit vectors for the native text expressions (inputs are made up for the test)."""

import pytest
from pyspark.sql import functions as F

from saferow.functions import text
from saferow import vehicles as V


def _eval(spark, values, expr_fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["x"] for r in df.select("i", expr_fn("v").alias("x")).orderBy("i").collect()]


RULE_CASES = [
    ("Standard", 2), (" STD. ", 2), ("S", 2), ("\tS ", 2), ("std (57%)", 2), ("S (a]", 2),
    ("Standard (optional on base)", 2), ("Optional", 1), ("opt", 1), ("O", 1), ("AVL", 1), ("Available", 1),
    ("Avail [23%]", 1), ("Not Available", 0), ("NONE", 0), ("N", 0), ("no", 0), ("A", None), ("Ab", None),
    ("Sd", None), ("S2", None), ("opt.", None), ("not  available", None), ("std (a) (b)", None), ("S ((a))", None),
    ("(57%)", None), ("  ", None), (None, None), (" S", 2), ("Standard ", 2), ("S​", None),
    ("ＳＴＤ", None), ("STANDARDİ", None), ("Front: Std / Rear: Opt", None), ("std\n", 2),
]


def test_rule_level_vectors(spark):
    got = _eval(spark, [c[0] for c in RULE_CASES], text.rule_level)
    assert got == [c[1] for c in RULE_CASES]


def test_strip_is_python_whitespace(spark):
    ws = "".join(c for c in map(chr, range(0x110000)) if c.strip() == "")
    values = [ws + "x" + ws, "​x​", " a b "]
    assert _eval(spark, values, text.strip) == [v.strip() for v in values]


def test_drive_train(spark):
    cases = [(" adw ", "AWD"), ("4x4", "4WD"), ("4X2", "2WD"), ("rwd/awd", "RWD/AWD"), ("4x2/4x4", "4X2/4X4"),
             (" ", None), (None, None), ("fwd", "FWD"), ("Awd", "AWD")]
    got = _eval(spark, [c[0] for c in cases], lambda c: text.normalize_upper_code(c, V.DRIVE_TRAIN_FIXES))
    assert got == [c[1] for c in cases]


def test_body_frame(spark):
    cases = [("Uni Body ", "Uni-Body"), ("Frame-Based", "Body-on-Frame"), ("unibody", "unibody"),
             (" Space Frame ", "Space Frame"), ("BODY ON FRAME", "Body-on-Frame"), ("\t", None), (None, None)]
    got = _eval(spark, [c[0] for c in cases], lambda c: text.normalize_named_variant(c, V.BODY_FRAME_NAMES))
    assert got == [c[1] for c in cases]


def test_first_int(spark):
    cases = [("5 or 6", 5), ("8 or 7", 8), ("2+2", 2), ("Seats 5", 5), ("unknown", None), ("٥", 5),
             (None, None), ("", None), (" 7 ", 7), ("5-7", 5), ("\U0001d7d0\U0001d7d1", 23)]
    assert _eval(spark, [c[0] for c in cases], text.first_int) == [c[1] for c in cases]


def test_confidence(spark):
    cases = [(" High", "high"), ("LOW", "low"), ("medium ", "medium"), ("sure", None), (None, None)]
    assert _eval(spark, [c[0] for c in cases], text.normalize_confidence) == [c[1] for c in cases]


def test_missing_tokens(spark):
    cases = [("None", None), ("N/A", None), ("", None), ("NONE", "NONE"), ("none", "none"), (" None", " None")]
    assert _eval(spark, [c[0] for c in cases], lambda c: text.null_tokens(c, V.MISSING_TOKENS)) == [c[1] for c in cases]
