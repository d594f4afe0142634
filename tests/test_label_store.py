"""A label cache under many appends: compaction changes no label, loses none and leaves few files."""

import datetime as dt
import uuid

import pytest

from saferow.sources import label_store
from saferow.sources.label_cache import effective_cache
from saferow.sources.label_store import LabelStore
from saferow.sources.raw import LABEL_SCHEMA


def label(value, level, day, confidence="high", source="llm"):
    return ("ABS", value, level, confidence, source, dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc))


# Made-up labels: repeats, overruled and invalid ones, texts that differ in case and padding, odd confidences.
APPENDS = [
    [label("S", 2, 3), label("s ", 1, 3, " HIGH")],
    [label("S", 0, 2), label("S", 2, 3), label("x", 7, 1)],
    [label("x", None, 1), label("é", 1, 4, None), label("s ", 1, 3, "sure")],
    [label("late", 0, 9)],
]


@pytest.fixture
def store(spark, scratch):
    return LabelStore(spark, f"{scratch}/labels-{uuid.uuid4().hex}")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def grow(store, appends):
    for part in appends:
        store.append(store.spark.createDataFrame(part, LABEL_SCHEMA))


def test_compaction_keeps_one_label_for_each_key(store):
    grow(store, APPENDS)
    before = rows(effective_cache(store.read()))
    store.compact()
    assert rows(store.read()) == rows(effective_cache(store.read())) == before
    assert [(r[1], r[2]) for r in before] == [("S", 0), ("late", 0), ("s ", 1), ("é", 1)]
    assert len(store.paths()) == 1 and len(store.read().inputFiles()) == 1
    store.compact()
    assert rows(store.read()) == before


def test_later_and_concurrent_appends_count(store, monkeypatch):
    grow(store, APPENDS[:2])
    mark = label_store.mark_committed

    def append_then_mark(spark, folder):
        grow(store, APPENDS[2:3])  # arrives while the compaction is being written
        mark(spark, folder)

    monkeypatch.setattr(label_store, "mark_committed", append_then_mark)
    store.compact()
    monkeypatch.undo()
    grow(store, APPENDS[3:])
    everything = store.spark.createDataFrame(sum(APPENDS, []), LABEL_SCHEMA)
    assert rows(effective_cache(store.read())) == rows(effective_cache(everything))
    assert len(store.paths()) == 3
    store.compact()
    assert rows(store.read()) == rows(effective_cache(everything))


def test_stopped_compaction_changes_nothing(store, monkeypatch):
    grow(store, APPENDS)
    before, paths = rows(store.read()), store.paths()

    def stop(spark, folder):
        raise RuntimeError("stopped")

    monkeypatch.setattr(label_store, "mark_committed", stop)
    with pytest.raises(RuntimeError):
        store.compact()
    assert store.paths() == paths and rows(store.read()) == before


def test_empty_caches_stay_readable(store):
    store.compact()
    assert rows(store.read()) == []
    grow(store, [[], [label("x", 7, 1)]])
    store.compact()
    assert rows(store.read()) == [] and len(store.paths()) == 1
    grow(store, APPENDS[3:])
    assert len(rows(store.read())) == 1
