"""Prepares the documents table for training, stage by stage.

Each stage gets what the one before kept and writes its result as Parquet, so a
lost executor repeats one stage at most. All stages but the last return rows of
the documents table; the last packs them into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpulse.llm import exact_dedup, language, near_copies, packing, quality
from marketpulse.llm.queries import tokenizer_file
from marketpulse.llm.tables import documents, staged


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that break a quality rule."""
    return quality.keep_good(docs)


def language_id(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that are in none of the languages the labelled ones have."""
    return language.in_a_language(docs, language.fit_on(docs))


def exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one of each group linked by a similarity of 0.8 or more on five-word shingles."""
    return near_copies.without_near_copies(docs, words=5, percent=80)


def sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Packs the documents into sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", language_id),
    ("exact_copies", exact_copies),
    ("near_duplicates", near_duplicates),
    ("sequences", sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to the documents of a table folder."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name)
    return docs
