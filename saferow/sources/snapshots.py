"""Importing old JSON cache files into label rows and merging them into the cache."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saferow.functions.answers import parsed_snapshot
from saferow.functions.text import normalize_confidence
from saferow.sources.label_cache import KEY, new_label_rows


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each snapshot file with its parse result (parsed flag, dropped entry count, entries)."""
    return snapshots.select("snapshot_id", "path", "written_at", parsed_snapshot(F.col("body")).alias("p"))


def snapshot_rows(parsed: DataFrame) -> DataFrame:
    """One label row per (file, valid entry); files that do not parse give none."""
    return parsed.where(F.col("p.parsed")).select(
        "snapshot_id", "written_at", F.explode("p.entries").alias("e")
    ).select(
        "snapshot_id",
        "written_at",
        F.col("e.feature").alias("feature"),
        F.col("e.raw_value").alias("raw_value"),
        F.col("e.level").cast("int").alias("level"),
        F.col("e.confidence").alias("confidence"),
        F.col("e.source").alias("source"),
    )


def snapshot_report(parsed: DataFrame) -> DataFrame:
    """Per file: whether it parsed and, if so, how many entries it has, gave as labels and lost."""
    ok = F.coalesce(F.col("p.parsed"), F.lit(False))
    imported, dropped = F.coalesce(F.size("p.entries"), F.lit(0)).cast("bigint"), F.col("p.n_dropped").cast("bigint")
    return parsed.select(
        "snapshot_id",
        "path",
        ok.alias("parsed"),
        F.when(ok, imported + dropped).alias("n_entries"),
        F.when(ok, imported).alias("n_imported"),
        F.when(ok, dropped).alias("n_dropped"),
    )


def migration_rows(effective: DataFrame, rows: DataFrame) -> DataFrame:
    """Snapshot labels for keys the effective cache lacks: earliest file wins, then lower file id."""
    candidates = rows.select(
        *KEY, "level", normalize_confidence(F.col("confidence")).alias("confidence"), "source", "written_at", "snapshot_id"
    )
    return new_label_rows(effective, candidates, ["written_at", "snapshot_id"], source=None)
