"""A label cache that takes many small appends and can be compacted while others read it.

Each append is a folder of its own. Compaction writes the labels in force to a new
folder, together with the names of the appends that it covers, and marks it last.
Readers take the newest marked one and the appends that it doesn't cover. So they see
the same labels before, during and after it, and an append that is committed meanwhile
still counts. A stopped compaction leaves nothing that anyone reads.

No folder is ever removed, so running readers keep their files. Whoever owns the
store may delete covered appends and older compactions once no reader is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saferow.sources.label_cache import effective_cache
from saferow.sources.raw import LABEL_SCHEMA
from saferow.sources.store import VERSION_PREFIX, committed, mark_committed, new_version

COMPACTED_PREFIX = "compacted-"


class LabelStore:
    """The label cache under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def append(self, rows: DataFrame) -> None:
        """Add label rows, which may repeat or contradict stored ones; the earliest valid label of a key counts."""
        columns = [rows[f.name].cast(f.dataType).alias(f.name) for f in LABEL_SCHEMA.fields]
        rows.select(columns).write.parquet(f"{self.root}/{new_version()}")

    def _state(self) -> tuple[list[str], list[str]]:
        """Folders to read, and the names of all appends whose rows they hold."""
        # Appends are listed first: one that a later compaction covers is then known to it.
        appends = {path.rsplit("/", 1)[1]: path for path in committed(self.spark, self.root, VERSION_PREFIX)}
        compacted = committed(self.spark, self.root, COMPACTED_PREFIX)
        if not compacted:
            return list(appends.values()), list(appends)
        covered = {r.value for r in self.spark.read.text(f"{compacted[-1]}/covered").toLocalIterator()}
        rest = [path for name, path in appends.items() if name not in covered]
        return [f"{compacted[-1]}/labels", *rest], sorted(covered | set(appends))

    def paths(self) -> list[str]:
        """Folders that together hold the cache, for readers that take paths."""
        return self._state()[0]

    def _rows(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], LABEL_SCHEMA)
        return self.spark.read.schema(LABEL_SCHEMA).parquet(*paths)

    def read(self) -> DataFrame:
        """All stored rows; right after a compaction, one valid label for each key."""
        return self._rows(self.paths())

    def compact(self) -> None:
        """Write the labels in force to as few files as their size asks for. Nothing happens where no append is new."""
        paths, covered = self._state()
        if not any(path.rsplit("/", 1)[1].startswith(VERSION_PREFIX) for path in paths):
            return
        folder = f"{self.root}/{COMPACTED_PREFIX}{new_version()}"
        labels = effective_cache(self._rows(paths)).select(LABEL_SCHEMA.names)
        labels.hint("rebalance").write.parquet(f"{folder}/labels")
        self.spark.createDataFrame([(name,) for name in covered], "value string").coalesce(1).write.text(f"{folder}/covered")
        mark_committed(self.spark, folder)
