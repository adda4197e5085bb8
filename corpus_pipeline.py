"""Prepares a document table for training: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame that is written to the
shared folder and read again by the next, so a lost executor costs one stage's tasks at most.
All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.config import fresh_dir
from meterline.llm import decontamination, exact_dedup, language, packing, simhash

LEAST_CONFIDENCE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language is recognised; null texts, texts without letters and unclear ones go."""
    model = language.fit_language_model(docs)
    found = exact_dedup.free_name(docs, "found")
    sure = (F.col(found)["lang"] != language.UNKNOWN) & (F.col(found)["score"] >= LEAST_CONFIDENCE)
    return docs.withColumn(found, language.identify(F.col("text"), model)).where(sure).drop(found)


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space."""
    return exact_dedup.exact_dedup(docs)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=3)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of at most 2048 ids, as pieces of documents."""
    return packing.pack(docs, packing.read_ranks())


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near deduplication", distinct_fingerprints),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
