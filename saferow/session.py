"""Session settings and the shared work folder.

Jobs cut lineage and keep intermediate tables in the folder the cluster names in
`spark.checkpoint.dir`; the library reads that setting and never invents a
machine-local folder of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables, from `spark.checkpoint.dir`.

    Registers it as the SparkContext checkpoint folder when only the
    configuration names it, so `DataFrame.checkpoint()` writes there too.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        # setCheckpointDir(d) checkpoints into d/<uuid>; stored tables live in d.
        return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a folder that every executor can reach "
        "(for example on HDFS or object storage) before running saferow jobs"
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Run the jobs within by code that the JVM compiles also for very wide rows.

    Spark fuses a scan and what follows into one method, and the JVM only interprets methods of more
    than 8,000 bytes. Beyond that size Spark then runs each step on its own, which takes about half the time.
    """
    setting = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "8000")
    try:
        yield
    finally:
        spark.conf.set(setting, before) if before else spark.conf.unset(setting)
