"""Each query against its reference SQL, run in DuckDB over the same input tables."""

import duckdb
import pytest

from compare import assert_same
from saferow.plans import queries as q
from saferow.plans.reference_sql import BY_QUERY

TABLES = ["safety_raw", "feature_catalog", "label_cache", "cache_snapshots", "classifier_calls"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


@pytest.mark.parametrize("name", sorted(BY_QUERY))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference(spark, data_root, name, folder):
    d = f"{data_root}/{folder}"
    expected = duck(d, BY_QUERY[name])
    got_df = getattr(q, name)(spark, d)
    got = got_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = [c for c in got.columns if c != "cached_at"]
    assert_same(got, expected, cols)
