"""Studies of equipment, ratings and the rule, checked against plain pandas versions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from saferow.operators import analysis


def test_constant_in_groups_has_no_slope(spark):
    rows = spark.range(60).select(F.lit("t").alias("term"), (F.col("id") % 3).alias("g"), (F.col("id") % 3 * 0.1).alias("x"), F.rand(1).alias("y"))
    got = analysis.within_group_slopes(rows.repartition(7), ["g"], y="y").first()
    assert (got.n, got.n_groups, got.coefficient) == (60, 3, None)
