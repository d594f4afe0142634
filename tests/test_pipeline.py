"""The vehicle pipeline checked against plain pandas versions of the same rules."""

import numpy as np
import pandas as pd
import pytest
from saferow.plans import queries as q


def run(spark, fn, d):
    return fn(spark, d).toPandas()


def test_segment_profile_counts_rated_vehicles_without_scores(spark, small_dir, scratch):
    import uuid

    from pyspark.sql import functions as F

    from saferow.plans import queries as q
    from saferow.plans.stages import VehicleStages
    from saferow.sources.raw import table_path

    core = VehicleStages(spark, small_dir).catalog.core
    raw = spark.read.parquet(table_path(small_dir, "safety_raw"))
    template = raw.orderBy("src_row").limit(1)

    def row(src, model, vtype, stars, abs_text):
        cols = []
        for f in raw.schema.fields:
            c = f.name
            if c == "src_row":
                v = F.lit(src).cast("bigint")
            elif c == "MODEL":
                v = F.lit(model)
            elif c == "VEHICLE_TYPE":
                v = F.lit(vtype).cast("string")
            elif c == "OVERALL_STARS":
                v = F.lit(stars).cast("double")
            elif c == "ABS":
                v = F.lit(abs_text).cast("string")
            elif c in core:
                v = F.lit(" \t")
            else:
                v = F.col(c)
            cols.append(v.cast(f.dataType).alias(c))
        return template.select(*cols)

    built = (
        row(1, "M1", "PC", 4.0, "Standard")  # scored: one resolved core feature
        .unionByName(row(2, "M2", "PC", 2.0, None))  # rated, every core feature blank
        .unionByName(row(3, "M2", "PC", 2.0, None))  # exact repeat of the row above
        .unionByName(row(4, "M3", None, 3.0, None))  # rated, no type, nothing to score
        .unionByName(row(5, "M4", "PC", None, "S"))  # scored but not rated
    )
    folder = f"{scratch}/built-{uuid.uuid4().hex[:6]}"
    built.write.parquet(table_path(folder, "safety_raw"))
    for name in ("feature_catalog", "label_cache"):
        spark.read.parquet(table_path(small_dir, name)).write.parquet(table_path(folder, name))

    got = {r["VEHICLE_TYPE"]: r.asDict() for r in q.segment_profile(spark, folder).collect()}
    assert set(got) == {"PC", None}
    assert (got["PC"]["n_rated"], got["PC"]["n_scored"]) == (2, 1)
    assert got["PC"]["avg_equipment_score"] == 2.0 and got["PC"]["avg_overall_stars"] == 3.0
    assert (got[None]["n_rated"], got[None]["n_scored"], got[None]["avg_equipment_score"]) == (1, 0, None)
