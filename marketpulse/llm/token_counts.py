"""Token counts of documents without encoding them.

No piece of the vocabulary holds a space after another character, or a line
break with anything else, so a text's token count is the sum over its
pre-tokens. Each distinct pre-token is encoded once for the whole corpus. The
counts of the most frequent ones go to every task; only the rare rest of the
documents' pre-tokens is shuffled to meet its counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marketpulse.llm.encoding import text_slices
from marketpulse.llm.tables import staged
from marketpulse.session import ship_package

#: The library writes a space as this character, which a text may also hold.
BLANK = "▁"
PRE_TOKENS = re.compile(f"[ {BLANK}]*[^ {BLANK}\n]+|[ {BLANK}]+|\n+")
#: Pre-tokens whose counts every task gets: a few megabytes at any size of the corpus.
FREQUENT = 100_000
#: Distinct pre-tokens that a task collects before it passes them on.
MOST_HELD = 500_000


def pre_tokens(text: str) -> list[str]:
    """The pre-tokens of a text; the library puts a space before the text."""
    return PRE_TOKENS.findall(f" {text}") if text else []


def _by_document(frequent: dict[str, int]):
    """A row per document with its bytes and frequent pieces, and a row for each other pre-token it holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, texts in text_slices(batch.column("text")):
                out: list[tuple] = []
                for doc_id, text in zip(doc_ids[first:first + len(texts)], texts):
                    counts, row = Counter(pre_tokens(text)), row + 1
                    rare = [(row, doc_id, 0, p, n) for p, n in counts.items() if p not in frequent]
                    known = sum(n * frequent[p] for p, n in counts.items() if p in frequent)
                    # No pre-token has a digit behind a line break, so this key meets no count.
                    out.append((row, doc_id, len(text.encode("utf-8", "surrogatepass")), f"\n{row}", known))
                    out.extend(rare)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64()))],
                    ["row", "doc_id", "bytes", "pre_token", "n"])
    return run


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def flush() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                         ["pre_token", "n"])
        counts.clear()
        return out

    for batch in batches:
        for _, texts in text_slices(batch.column("text")):
            for text in texts:
                counts.update(pre_tokens(text))
            if len(counts) > MOST_HELD:
                yield flush()
    yield flush()


def _pieces(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        # Behind a line break nothing merges with what the library puts before the text.
        before = len(processor.encode("\n"))
        for batch in batches:
            encoded = processor.encode(["\n" + p for p in batch.column("pre_token").to_pylist()], num_threads=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("pre_token"), batch.column("n"), pa.array([len(e) - before for e in encoded], pa.int32())],
                ["pre_token", "n", "pieces"])
    return run


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: doc_id, n_bytes of its text in UTF-8, and n_tokens.

    ``model`` is the content of a sentencepiece model file. Needs doc_id (long)
    and text; null counts as empty and has no tokens. Rows that repeat a doc_id
    each keep their own count.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    counts = staged(
        texts.mapInArrow(_totals, "pre_token string, n long").groupBy("pre_token").agg(F.sum("n").alias("n"))
        .mapInArrow(_pieces(model), "pre_token string, n long, pieces int"), "pieces")
    top = counts.orderBy(F.desc("n"), "pre_token").limit(FREQUENT).select("pre_token", "pieces").collect()
    rows = texts.mapInArrow(_by_document({r.pre_token: r.pieces for r in top}),
                            "row long, doc_id long, bytes long, pre_token string, n long")
    pieces = F.col("n") * F.coalesce("pieces", F.lit(1))
    return rows.join(counts.select("pre_token", "pieces"), "pre_token", "left").groupBy("row", "doc_id").agg(
        F.sum("bytes").alias("n_bytes"), F.sum(pieces).alias("n_tokens")).drop("row")
