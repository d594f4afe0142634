"""Deliveries merged one after the other leave the tables that a full rebuild gives, apart from ids."""

import uuid

import pytest
from saferow.sources.store import GrowingTables

TABLES = {
    "vehicles": "vehicles", "equipment": "equipment", "equipment_levels": "levels", "vehicle_equipment_score": "scores",
}


def test_parts_without_a_marker_are_not_read(spark, scratch):
    tables = GrowingTables(spark, f"{scratch}/growing-{uuid.uuid4().hex}")
    tables.add({"a": spark.range(3), "b": spark.range(2)})
    with pytest.raises(AttributeError):
        tables.add({"a": spark.range(5), "b": None})  # stops between the tables
    assert tables.read("a").count() == 3 and tables.read("b").count() == 2
