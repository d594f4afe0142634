"""Structured Streaming: read the classifier log as it arrives and grow the label cache.

Each micro-batch judges its attempts (the same checks as the batch job) and
writes the labels of accepted attempts to its own epoch folder. A folder that
is already committed is skipped on replay, so a restart appends nothing twice.
The cache is then the stored cache plus, for every key it lacks, the label of
the earliest accepted attempt (requested_at, call_id, index). Taking the
earliest over everything written makes the result independent of arrival
order: a late row that was requested earlier still wins, and a repeated log
row changes nothing.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saferow.operators import responses
from saferow.sources import label_cache
from saferow.sources.store import _fs

EPOCH_PREFIX = "epoch="


def _namespace(checkpoint_dir: str) -> str:
    """Epoch numbers restart with every checkpoint, so each stream writes under its own folder."""
    return "stream=" + hashlib.sha1(checkpoint_dir.encode()).hexdigest()[:12]


def _committed_epoch_dirs(spark: SparkSession, folder: str) -> dict[int, str]:
    fs, base = _fs(spark, folder)
    if not fs.exists(base):
        return {}
    found: dict[int, str] = {}
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(EPOCH_PREFIX)):
            continue
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if fs.exists(marker):
            epoch = int(name[len(EPOCH_PREFIX):].split(".", 1)[0])
            found.setdefault(epoch, status.getPath().toString())
    return found


def _is_committed(spark: SparkSession, folder: str, epoch: int) -> bool:
    """Whether a finished write of this epoch exists; looks at its own folders alone."""
    fs, _ = _fs(spark, folder)
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{EPOCH_PREFIX}{epoch}.*/_SUCCESS")
    return len(fs.globStatus(pattern) or []) > 0


def _labels_of(batch: DataFrame) -> DataFrame:
    judged = responses.judged_attempts(batch)
    accepted = judged.where(F.col("outcome") == F.lit("accepted"))
    items = accepted.select("call_id", "requested_at", "levels", "confidences", F.explode("items").alias("item"))
    pos = F.col("item.index") + F.lit(1)
    return items.select(
        F.col("item.feature").alias("feature"),
        F.col("item.raw_value").alias("raw_value"),
        F.try_element_at("levels", pos).cast("int").alias("level"),
        F.try_element_at("confidences", pos).alias("confidence"),
        "requested_at",
        "call_id",
        F.col("item.index").cast("int").alias("index"),
    )


def start_ingest(
    spark: SparkSession,
    source: str,
    schema,
    labels_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the stream over the log at `source`: a folder that files arrive in, or a single file."""
    fs, path = _fs(spark, source)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        source = f"{source[:-1]}[{source[-1]}]"  # a stream takes folders and patterns: one that matches this file alone
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    folder = f"{labels_dir.rstrip('/')}/{_namespace(checkpoint_dir)}"

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        if _is_committed(batch.sparkSession, folder, epoch_id):
            return
        target = f"{folder}/{EPOCH_PREFIX}{epoch_id}.{uuid.uuid4().hex[:8]}"
        _labels_of(batch).write.mode("errorifexists").parquet(target)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def streamed_labels(spark: SparkSession, labels_dir: str) -> DataFrame:
    """Every label row written by committed micro-batches of every stream into `labels_dir`."""
    fs, base = _fs(spark, labels_dir)
    streams = [st.getPath().toString() for st in fs.listStatus(base)] if fs.exists(base) else []
    dirs = sorted(d for s in streams for d in _committed_epoch_dirs(spark, s).values())
    schema = "feature string, raw_value string, level int, confidence string, requested_at timestamp, call_id bigint, index int"
    if not dirs:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*dirs)


def cache_after_ingest(effective: DataFrame, streamed: DataFrame) -> DataFrame:
    """The effective cache plus the earliest accepted label of each key it lacks."""
    fresh = label_cache.new_label_rows(effective, streamed, ["requested_at", "call_id", "index"], source="llm")
    return label_cache.merged_view(effective, fresh)
