"""Corpus jobs over a folder of tables: ``(spark, root) -> DataFrame``.

``root`` holds ``documents``, ``labels`` and ``benchmark`` as Parquet. Every job reads whole
tables and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import class_lm, decontamination, exact_dedup, language, licenses, packing, quality, quality_rules, sharding, simhash, substring_dedup
from meterline.llm.sampling import held_out


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document with its group of texts equal but for white space, and which one stays."""
    found = exact_dedup.exact_duplicates(_documents(spark, root))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards by id, with their places and where a 17th shard would take them."""
    placed = sharding.shard_documents(_documents(spark, root), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of the ids."""
    stats = _documents(spark, root).select("doc_id", quality.text_statistics(F.col("text")).alias("statistics")).checkpoint()
    aside = held_out(F.col("doc_id"), 5, 0)
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~aside).select("doc_id", "quality")
    forest = quality.fit_quality(stats.join(labels, "doc_id"))
    scored = stats.select("doc_id", aside.alias("held_out"), quality.quality_score(F.col("statistics"), forest).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in each document, with the places of the three base notices."""
    return licenses.scan_licenses(_documents(spark, root)).drop("places")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, and where."""
    return decontamination.leaked_items(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet")).drop("text_key")


def pack_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as pieces of sequences of at most 2048 tokens.

    ``tokenizers`` is the folder of tokenizer files; by default the one that TOKENIZER_DIR names.
    """
    return packing.pack(_documents(spark, root), packing.read_ranks(tokenizers), with_ids=False)


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Each document's words left after removing passages of 35 words or more that occur again."""
    found = substring_dedup.remove_repeats(_documents(spark, root), 35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def score_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a class model learned from six sevenths of the ids."""
    documents = _documents(spark, root)
    aside = held_out(F.col("doc_id"), 7, 2)
    model = class_lm.fit_class_model(documents.where(~aside))
    return class_lm.score_texts(documents, model).select(
        "doc_id", aside.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score", "score")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of documents linked by few bits."""
    return simhash.near_duplicates(_documents(spark, root), shingle=3, distance=3)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the ids."""
    documents = _documents(spark, root)
    aside = held_out(F.col("doc_id"), 4, 2)
    model = language.fit_language_model(documents.where(~aside))
    found = documents.select("doc_id", aside.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def apply_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether it keeps within the limits of its language and source."""
    return quality_rules.judge(_documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")
