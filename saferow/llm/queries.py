"""One function of (spark, folder) for each text operator, over the folder's whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saferow.llm import (
    credentials, decontamination, language_model, licences, middle_filling, mixing, packing, quality_model, quality_rules,
    repetition, sharding, similarity_join, substring_dedup,
)
from saferow.llm.columns import documents, saved, word_count


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Plain counts of each document and whether it passes the quality rules."""
    return quality_rules.judge(documents(spark, folder), ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "character_distance", "word_distance",
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of sources by weights 5, 2, 1 takes from each document."""
    sized = saved(documents(spark, folder).select("doc_id", "source", word_count(F.col("text")).alias("size")))
    mixed = mixing.mix(sized, "size")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shard and slot of each document, with every shard holding the same mixture of sources."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = documents(spark, folder).select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.interleave(sized, shards, ties=("text_crc32",)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each pair of a document and a benchmark item that it contains, perhaps reordered."""
    return decontamination.contaminated(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def licence_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each known licence text or notice that a document or one of its lines is."""
    return licences.licences(documents(spark, folder), licences.known_licences(spark))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, tokens and keys of each document: counts by kind and where they stand."""
    found = credentials.find_secrets(documents(spark, folder))
    base = ["assign", "access", "hex"]

    def joined(spans: Column) -> Column:
        parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(parts, ",")

    def of_kinds(kinds: list[str]) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(kinds))

    return found.select(
        "doc_id",
        *[F.size(of_kinds([kind])).cast("bigint").alias(f"n_{kind}") for kind in base],
        F.sha2(joined(of_kinds(base)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated quality of each document, by a model that never sees labels of a fixed quarter of ids."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = quality_model.score(docs, quality_model.fit(docs, labels.where(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document, by a byte model and by word counts, a fifth of the ids being held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = language_model.score(documents(spark, folder), ~held_out)
    return scored.select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of each document without passages of 50 words that start in an earlier one."""
    return substring_dedup.remove_repeats(documents(spark, folder))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similarity_join.link(documents(spark, folder)).select("doc_id", "n_shingles", "component_id")


def packed_sequences(spark: SparkSession, folder: str, ranks: str | None = None, size: int = 1024) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens.

    `ranks` is a tokenizer's rank file, by default the one for English in the folder that TOKENIZER_DIR names.
    """
    ranks = ranks or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    parts = packing.tokenised(documents(spark, folder), ranks, size)
    stored = saved(parts.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
    return packing.pack(stored, size, order=("doc_id", "start", "ids_crc32"))


def filled_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document rearranged for filling in its middle, and of the text got back from that."""
    moved = middle_filling.rearrange(documents(spark, folder))
    return moved.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(middle_filling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest periodic run of words of each document, and digests of all its runs and of the text without them."""
    found = repetition.periodic_runs(docs)
    # Longest first, then by the smallest start and period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    length, start, period = longest["length"], -longest["col2"], -longest["col3"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
