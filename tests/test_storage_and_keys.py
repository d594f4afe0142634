"""Table replacement, CSV export, dense numbering and size-checked lookups."""

import uuid

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from saferow.operators.clean import dedupe_rows, surrogate_id
from saferow.operators.keys import dense_index, lookup_join, position_index, rows_at
from saferow.sources.raw import scan_raw
from saferow.sources.store import TableStore


def test_replace_leaves_no_stale_rows_and_survives_failed_write(spark, scratch):
    store = TableStore(spark, f"{scratch}/store-{uuid.uuid4().hex[:6]}")
    store.replace("t", spark.range(10))
    store.replace("t", spark.range(3))
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]
    bad = spark.range(5).select((F.col("id") / F.when(F.col("id") < 4, 1)).cast("int").alias("id")).where(
        F.assert_true(F.col("id").isNotNull()).isNull()
    )
    with pytest.raises(Exception):
        store.replace("t", bad)
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=300, unique=True), st.integers(1, 7))
def test_dense_index_is_rank(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    got = {r.k: r.i for r in dense_index(df, "k", "i", rows_per_bucket=17).collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


def test_lookup_join_salted_path_matches_broadcast(spark):
    big = spark.range(5000).select((F.col("id") % 3).cast("string").alias("key"), F.col("id"))
    small = spark.createDataFrame([("0", 10), ("1", 11)], "key string, v int")
    a = lookup_join(big, small, ["key"], "left").orderBy("id").collect()
    b = lookup_join(big, small, ["key"], "left", max_broadcast_rows=0, salt_ways=4).orderBy("id").collect()
    assert a == b and len(a) == 5000


def test_lookup_join_byte_bound_takes_salted_path(spark):
    big = spark.createDataFrame([(i, f"k{i % 5}") for i in range(200)], "id long, key string")
    # A few long lookup texts: small in rows, large in bytes.
    small = spark.createDataFrame([(f"k{i}", "x" * 5000) for i in range(5)], "key string, note string")
    a = lookup_join(big, small, ["key"], "left").orderBy("id").collect()
    b = lookup_join(big, small, ["key"], "left", max_broadcast_bytes=1000, salt_ways=3).orderBy("id").collect()
    assert a == b and len(b) == 200
    plan = lookup_join(big, small, ["key"], "left", max_broadcast_bytes=1000)._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan


@pytest.mark.parametrize("keys", [range(0, 9000, 2), [-4097, -64, -1, 0, 63, 64, 127, 4095, 4096, 2**40, 2**40 + 63], []])
def test_rows_at_indexed_positions_are_ranked(spark, keys):
    held = spark.createDataFrame([(k,) for k in keys], "k bigint")
    near = sorted({k + d for k in keys for d in (-64, -1, 0, 1, 64)})
    rows = spark.createDataFrame([(f"row {k}", k) for k in near], "name string, k bigint")
    got = {(r.name_, r.k, r.i) for r in rows_at(rows, position_index(held, "k"), "k", "i").withColumnRenamed("name", "name_").collect()}
    assert got == {(f"row {k}", k, i) for i, k in enumerate(sorted(keys))}


@pytest.mark.parametrize("files, moved", [(2, True), (6, False)])
def test_scan_moves_records_only_where_most_cores_would_idle(spark, scratch, files, moved):
    path = f"{scratch}/raw-{uuid.uuid4().hex}"
    spark.range(60).selectExpr("id AS src_row", "'x' AS MAKE").repartition(files).write.parquet(path)
    raw = scan_raw(spark, path)
    assert ("Repartition" in raw._jdf.queryExecution().optimizedPlan().toString()) == moved
    assert raw.count() == 60


def test_dedupe_tells_values_of_every_plain_type_apart(spark):
    rows = [(0, b"\xff", 1.0, "1.0"), (1, b"\xfe", 1.0, "1.0"), (2, None, 1.0, "1.0"), (3, b"\xff", None, "1.0"), (4, b"\xff", 1.0, None), (5, b"\xff", 1.0, "1.0")]
    raw = spark.createDataFrame(rows, "src_row bigint, x binary, y double, z string")
    assert sorted(r.src_row for r in dedupe_rows(raw).collect()) == [0, 1, 2, 3, 4]


def test_dedupe_and_numbering_move_no_records(spark):
    rows = [(9 - i, "a" if i % 3 else None, None if i % 3 else "a", -0.0 if i % 2 else 0.0) for i in range(10)]
    raw = spark.createDataFrame(rows, "src_row bigint, x string, y string, z double")
    numbered = surrogate_id(dedupe_rows(raw))
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan.split("Join")[0] and "Repartition" not in plan
    assert sorted((r.vehicle_id, r.src_row, r.x, r.y) for r in numbered.collect()) == [(0, 0, None, "a"), (1, 1, "a", None)]
    assert "hashpartitioning(src_row" not in numbered._jdf.queryExecution().executedPlan().toString()
