"""Corpus queries over a folder of tables, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm import (byte_bpe, chat, exact_dedup, filter_audit, html_text, language, line_dedup, near_copies,
                             packing, quality, token_counts, token_files, whitening)
from marketpulse.llm.tables import documents, staged
from marketpulse.session import work_dir


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.quality_report(documents(spark, base_dir))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return exact_dedup.copy_report(documents(spark, base_dir))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 1024 tokens."""
    pieces = packing.pack(documents(spark, base_dir), tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def token_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the ids of all documents to a token store and gives each document's digest as read back."""
    path = work_dir(spark, "token-store")
    ids = token_files.token_ids(documents(spark, base_dir), tokenizer_file("word_bpe_49k.json"), end_id=1)
    token_files.write_tokens(ids, path)
    return token_files.token_digests(token_files.read_tokens(spark, path))


def byte_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encodes every document with the byte-level vocabulary, decodes the ids, and digests both."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    # Staged in between, so that a task holds one Python process at a time and not one for each direction.
    encoded = staged(byte_bpe.encode(documents(spark, base_dir), ranks).select("doc_id", "ids"), "byte-ids")
    return byte_bpe.round_trip_digests(byte_bpe.decode(encoded, ranks))


def document_tokens(spark: SparkSession, base_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        counts = token_counts.count_tokens(documents(spark, base_dir), f.read())
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    return near_copies.near_copies(documents(spark, base_dir), words=3, percent=90)


def repaired_chats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every recorded turn with its repaired role and its piece of the rendered conversation."""
    return chat.repaired_turns(spark.read.parquet(f"{base_dir}/conversations.parquet"))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that resemble an earlier line."""
    return line_dedup.without_repeated_lines(documents(spark, base_dir))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out third."""
    docs = documents(spark, base_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit_on(docs.filter(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding, with how well they fit."""
    grid = staged(whitening.on_grid(spark.read.parquet(f"{base_dir}/embeddings.parquet")), "grid")
    model = whitening.fit(grid)
    if model is None or not len(model.values):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.values])
    rows = whitening.whiten(grid, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                       "whitened", F.get(explained, "place").alias("explained"),
                       F.lit(model.identity_error).alias("identity_error"))


def filter_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order they could run in."""
    failed = filter_audit.failed_filters(documents(spark, base_dir))
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return filter_audit.order_report(filter_audit.survivors(failed, labels))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    texts = html_text.main_text(spark.read.parquet(f"{base_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
