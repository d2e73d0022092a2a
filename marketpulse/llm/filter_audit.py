"""How quality filters overlap: what each removes in every order they could run in.

Five filters can run in 120 orders, and a document that fails several of them is
removed by whichever comes first. No order is run here. Each document becomes a
32-bit word whose bit s says whether it survives the set s of filters, bit 0
being the empty set. Counting the set bits by position over all documents gives
the survivors of every set, and the figures of every order are differences of
those counts.

The words of a batch are counted with carry-save adders: three words of one
weight become one of the same weight and one of twice the weight, for all 32
positions at once.

The filters, in the order of their bits:

* A: fewer than 50 words
* B: fewer than 65 distinct words in 100
* C: more than 5 capitals (A to Z) in 100 characters
* D: any of the characters ``#$%&*|``
* E: the text of a document with a smaller doc_id

Words are what white space (the space and the characters 9 to 13) separates, and
case counts. A null text is empty. Parts are the values of ``source``, null
being the empty string. Labels are looked up by doc_id; where a document has
several, any that says 1 counts. Rows that repeat a doc_id with an equal text are
no copies of each other, and a row without doc_id neither is nor has a copy.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.tables import staged
from marketpulse.session import ship_package

FILTERS = "ABCDE"
SETS = 1 << len(FILTERS)
LABELS = ("all", "good", "toxic")

#: For each set of failed filters, the word of the filter sets that a document survives.
SURVIVED = np.array([sum(1 << s for s in range(SETS) if not s & failed) for failed in range(SETS)], np.uint32)

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOL = re.compile(rb"[#$%&*|]")


def text_failures(raw: bytes, n_chars: int) -> int:
    """The filters A to D that a UTF-8 text fails, as bits."""
    words = raw.split()  # splits bytes at exactly the six white-space characters
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    return ((len(words) < 50) | (100 * len(set(words)) < 65 * len(words)) << 1
            | (100 * capitals > 5 * n_chars) << 2 | (_SYMBOL.search(raw) is not None) << 3)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch.column("text"), "")
        failed, digests = [], []
        for raw, n_chars in zip(texts.cast(pa.binary()), pc.utf8_length(texts).to_pylist()):
            raw = raw.as_py()
            failed.append(text_failures(raw, n_chars))
            digests.append(hashlib.sha256(raw).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), pa.array(failed, pa.int32()), pa.array(digests, pa.binary())],
            ["doc_id", "part", "failed", "digest"])


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed) of every document, ``failed`` holding a bit for each filter it fails.

    Copies are found without gathering them: the smallest doc_id of each text is
    joined back by doc_id, which is spread evenly however many copies a text has.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    measured = staged(rows.mapInArrow(_measured, "doc_id long, part string, failed int, digest binary"), "filters")
    firsts = (measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
                      .select("doc_id", "digest", F.lit(True).alias("first")))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return measured.join(firsts, ["doc_id", "digest"], "left").select(
        "doc_id", "part", F.when(copy, F.col("failed") + F.lit(1 << FILTERS.index("E"))).otherwise(F.col("failed")).alias("failed"))


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            either = a ^ b
            carries.append(a & b | either & c)
            words = np.concatenate([either ^ c, words[3 * third:]])
        for word in words:
            counts += weight * (int(word) >> np.arange(32) & 1)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def _columns(label: str) -> list[str]:
    return [f"{label}_{s}" for s in range(SETS)]


def _tallied(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["part", *(c for label in LABELS for c in _columns(label))]
    for frame in frames:
        rows = []
        for part, group in frame.groupby("part", sort=False):
            words = SURVIVED[group["failed"].to_numpy()]
            chosen = (words, words[group["good"].to_numpy(bool)], words[group["toxic"].to_numpy(bool)])
            rows.append([part, *np.concatenate([positional_popcount(w) for w in chosen])])
        yield pd.DataFrame(rows, columns=names)


def survivors(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, the documents that survive each set of filters: all, good and toxic ones.

    The columns ``all_s``, ``good_s`` and ``toxic_s`` count the survivors of set
    ``s``. Each batch is counted where it lies, and only counts are shuffled.
    """
    ship_package(failed.sparkSession)
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    marked = failed.join(marks, "doc_id", "left").select(
        "part", "failed", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    columns = [c for label in LABELS for c in _columns(label)]
    counts = marked.mapInPandas(_tallied, "part string, " + ", ".join(f"{c} long" for c in columns))
    return counts.groupBy("part").agg(*[F.sum(c).alias(c) for c in columns])


REPORT = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _ordered(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        tallies = [frame[_columns(label)].to_numpy() for label in LABELS]
        for part, left, good, toxic in zip(frame["part"], *tallies):
            rows, total = [], dict.fromkeys(FILTERS, 0)
            for order in permutations(FILTERS):
                before = 0
                for step, letter in enumerate(order, 1):
                    own = 1 << FILTERS.index(letter)
                    after = before | own
                    removed = left[before] - left[after]
                    total[letter] += removed
                    rows.append([part, "".join(order), step, left[after], removed, left[0] - left[own] - removed,
                                 left[SETS - 1 - own] - left[SETS - 1], good[before] - good[after],
                                 toxic[before] - toxic[after]])
                    before = after
            report = pd.DataFrame(rows, columns=REPORT[:-1])
            report["shapley"] = [total[order[step - 1]] for order, step in zip(report["filter_order"], report["step"])]
            yield report


def order_report(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step of that order, from the counts of :func:`survivors`.

    ``kept`` and ``removed`` count what the step leaves and takes; ``redundant``
    what fails its filter but was gone before; ``unique_fails`` what fails no
    other filter; ``good_lost`` and ``toxic_lost`` the labelled part of
    ``removed``; ``shapley`` what its filter removes, summed over all orders.
    """
    ship_package(counts.sparkSession)
    longs = ", ".join(f"{c} long" for c in REPORT[3:])
    return counts.mapInPandas(_ordered, f"part string, filter_order string, step int, {longs}")
