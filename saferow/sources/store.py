"""Named tables under one root folder, replaced atomically by version.

`replace(name, df)` writes a new version folder next to the old ones. Spark
marks a version committed by writing `_SUCCESS` when the job commits, and
readers always take the newest committed version. So a rerun never leaves
stale rows behind, and a failed write leaves the previous version readable.
Old versions are left in place; removing them is a separate, explicit step
for whoever owns the folder.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def new_version() -> str:
    """A folder name that sorts behind all earlier ones."""
    return f"{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Folders in `folder` that begin with `prefix` and whose write was completed, in the order of their names."""
    fs, base = _fs(spark, folder)
    if not fs.exists(base):
        return []
    found = [s.getPath() for s in fs.listStatus(base) if s.isDirectory() and s.getPath().getName().startswith(prefix)]
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted((p.toString() for p in found if fs.exists(marker(p, "_SUCCESS"))), key=lambda p: p.rsplit("/", 1)[1])


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Mark a folder of several tables as complete, once all of them are written."""
    fs, marker = _fs(spark, f"{folder}/_SUCCESS")
    fs.create(marker, False).close()


class TableStore:
    """A folder of named, versioned Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def committed_versions(self, name: str) -> list[str]:
        """Committed version folders of a table, oldest first."""
        return committed(self.spark, self.location(name), VERSION_PREFIX)

    def replace(self, name: str, df: DataFrame) -> str:
        """Write `df` as the newest version of `name`; returns the version folder."""
        path = f"{self.location(name)}/{new_version()}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def read(self, name: str) -> DataFrame:
        """The newest committed version of `name`."""
        versions = self.committed_versions(name)
        if not versions:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        return self.spark.read.parquet(versions[-1])

    def has(self, name: str) -> bool:
        return bool(self.committed_versions(name))


class GrowingTables:
    """Tables that grow together: a commit adds a part to each of them, or to none.

    A part is a folder with one Parquet table for each name. Its marker is written last,
    and readers look at marked parts only.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def parts(self) -> list[str]:
        return committed(self.spark, self.root, VERSION_PREFIX)

    def add(self, tables: Mapping[str, DataFrame]) -> None:
        part = f"{self.root}/{new_version()}"
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{part}/{name}")
        mark_committed(self.spark, part)

    def read(self, name: str) -> DataFrame:
        """All committed rows of a table; there must be a part."""
        return self.spark.read.parquet(*[f"{part}/{name}" for part in self.parts()])


def table_scan(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a stored table and register it for SQL under `name`.

    `path` may be a store root holding versioned tables, or a folder holding a
    plain `<name>.parquet` file or folder.
    """
    store = TableStore(spark, path)
    if store.has(name):
        df = store.read(name)
    elif exists(spark, f"{path.rstrip('/')}/{name}.parquet"):
        df = spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")
    else:
        df = spark.read.parquet(store.location(name))
    df.createOrReplaceTempView(name)
    return spark.table(name)
