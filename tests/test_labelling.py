"""Classifier answers, the label cache and the labelling job (all inputs here are made up for the test)."""

import json
import sys
import uuid

import pandas as pd
import pytest
from pyspark import cloudpickle
from saferow.operators import labels
from saferow.plans.stages import VehicleStages
from saferow.sources import label_cache
from saferow.sources.raw import LABEL_SCHEMA


# The fake classifiers below run inside Spark tasks, which must receive them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def answer(entries):
    return json.dumps({"classifications": entries})


def _log_row(call_id, batch_id, status, text, items, requested="2026-01-01 00:00:00", run="r1", attempt=1):
    at = pd.Timestamp(requested).to_pydatetime()
    return (call_id, batch_id, run, attempt, at, None, at, "m",
            [{"index": i, "feature": f, "raw_value": v} for i, (f, v) in enumerate(items)], status, text)


def test_effective_cache_rules(spark):
    def t(x):
        return pd.Timestamp(x).to_pydatetime()

    rows = [
        ("ABS", "A", 1, "High ", "llm", t("2026-01-02")),
        ("ABS", "A", 2, "low", "llm", t("2026-01-01")),
        ("ABS", "A", 2, "low", "llm", t("2026-01-01")),
        ("ABS", "A ", 9, "low", "llm", t("2026-01-01")),
        ("ABS", "A ", None, "low", "llm", t("2026-01-01")),
        ("ABS", "O", 0, "sure", "llm", t("2026-01-03")),
        ("ABS", "O", 1, None, "llm", t("2026-01-03")),
    ]
    df = spark.createDataFrame(rows, LABEL_SCHEMA)
    got = {(r.raw_value): (r.level, r.confidence) for r in label_cache.effective_cache(df).collect()}
    assert got == {"A": (2, "low"), "O": (0, None)}
    accepted, quarantined = label_cache.validate_cache(df)
    assert accepted.count() + quarantined.count() == len(rows)
    assert sorted(r.reason for r in quarantined.collect()) == ["confidence", "confidence", "level", "level"]


def test_missing_cache_reads_empty(spark, scratch):
    df = label_cache.read_cache_rows(spark, f"{scratch}/no-such-cache")
    assert df.count() == 0 and [f.name for f in df.schema.fields] == [f.name for f in LABEL_SCHEMA.fields]


class Broken:
    def __call__(self, items):
        return '{"classifications": ['


def test_label_batches_laws(spark, small_dir):
    pairs = labels.distinct_values(VehicleStages(spark, small_dir).core_equipment)
    n = pairs.count()
    got = labels.label_batches(pairs, 25).toPandas()
    assert len(got) == n and not got.duplicated(["feature", "raw_value"]).any()
    sizes = got.groupby("batch_no").size()
    assert sorted(sizes.index) == list(range(-(-n // 25)))
    assert (sizes == 25).sum() >= len(sizes) - 1
    for _, g in got.groupby("batch_no"):
        assert sorted(g.idx) == list(range(len(g)))
