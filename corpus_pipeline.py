"""From raw documents to training shards, in five stages.

Documents that break the quality rules go, one document of each group of near
copies stays, documents that hold benchmark passages go, sources are mixed to
target weights (documents are dropped or repeated), and the rest is put into
shards that all hold the same mixture. Every stage is written before the next
one reads it, so a lost executor never costs more than the stage it worked on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saferow.llm import decontamination, mixing, quality_rules, sharding, similarity_join
from saferow.llm.columns import documents, free_name, saved, word_count
from saferow.operators.keys import lookup_join
from saferow.session import work_dir

SHARDS = 24


def passing_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that keep the quality rules."""
    row = free_name(docs, "row_key")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text", "lang"))
    passed = quality_rules.judge(keyed, [row]).where("kept").select(row).distinct()
    return lookup_join(keyed, passed, [row], "left_semi", salt_ways=1).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return similarity_join.one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    row = free_name(docs, "row")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = saved(decontamination.contaminated(keyed, benchmark, doc_id=row).select(F.col("doc_id").alias(row)).distinct())
    return lookup_join(keyed, found, [row], "left_anti", salt_ways=1).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    whole = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.repeated(mixing.mix(whole, "size")).select("document.*")


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    return sharding.interleave(docs, SHARDS)


STAGES = [
    ("quality rules", passing_quality),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmarks),
    ("source mixture", mixed_sources),
    ("shards", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; stages are written under the shared work folder."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
