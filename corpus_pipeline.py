"""The corpus pipeline: from raw documents to training batches.

Each stage takes the session, the documents that its predecessor kept and the
dataset folder, and returns a DataFrame, which is written as Parquet and read
again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.llm.language import keep_identified
from snapflow.llm.line_dedup import drop_boilerplate
from snapflow.llm.packing import pack, word_count
from snapflow.llm.privacy import pseudonymise, session_key
from snapflow.llm.simhash import keep_one_of_each
from snapflow.llm.tables import read_table, stored


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in none of the known languages and fills in missing ones."""
    return keep_identified(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the lines that a source repeats on many of its pages."""
    return drop_boilerplate(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def protect_privacy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data with pseudonyms."""
    return pseudonymise(docs, session_key(spark))


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assigns every document to a batch of similar lengths."""
    return pack(docs.withColumn("n_tokens", word_count(F.col("text"))))


STAGES = [
    ("language", identify_language),
    ("lines", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("privacy", protect_privacy),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the remaining ones, cleaned, with their batches."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
