"""Exact duplicates through an exchange of Golomb-coded fingerprints.

Most documents have no copy, so their texts need not travel. Each input
partition (a sender) hashes its normalised texts into a small range, sorts the
hashes and sends each owner of a part of the range its hashes as Golomb-Rice
codes, a little over a byte each. The owner answers with one bit per hash: seen
more than once or not. Only documents with a set bit, the suspects, are then
shuffled with their texts and compared byte by byte.

Texts are equal when they are identical after each run of white space (the
space and the characters 9 to 13) became one space; null counts as empty. Of
equal texts the smallest doc_id stays. Rows that repeat a doc_id with an equal
text are one document.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.tables import staged
from marketpulse.session import ship_package

#: The hash range has this many places per document: one document in so many becomes a suspect by chance.
PLACES_PER_DOCUMENT = 256
#: Documents of one sender, and hashes of one owner, on average. Both bound what a task holds.
SENDER_DOCUMENTS = 500_000
OWNER_DOCUMENTS = 50_000

_ENDS = b" \t\n\x0b\f\r"


def squeezed(text: str | None) -> bytes:
    """The UTF-8 text with each run of white space as one space."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()  # splits bytes at exactly these six characters
    if not words:
        return b" " if raw else b""
    return b" " * (raw[0] in _ENDS) + b" ".join(words) + b" " * (raw[-1] in _ENDS)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, seen = TaskContext.get().partitionId(), 0
    for batch in batches:
        digests = [hashlib.sha256(squeezed(t.as_py())).digest() for t in batch.column("text")]
        sender = (part << 32) + seen // SENDER_DOCUMENTS
        seen += len(digests)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([sender] * len(digests), pa.int64()), pa.array(digests, pa.binary()),
             pa.array([int.from_bytes(d[:8], "big") >> 1 for d in digests], pa.int64())],
            ["doc_id", "sender", "digest", "fingerprint"])


def rice_encode(values: np.ndarray, shift: int) -> tuple[bytes, bytes]:
    """Golomb-Rice codes of the steps between ascending values: unary quotients, and ``shift``-bit remainders."""
    steps = np.diff(values, prepend=0)
    ends = np.cumsum((steps >> shift) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    low = (steps[:, None] >> np.arange(shift)) & 1
    return np.packbits(unary).tobytes(), np.packbits(low.astype(np.uint8).ravel()).tobytes()


def rice_decode(unary: bytes, low: bytes, count: int, shift: int) -> np.ndarray:
    """The values given to :func:`rice_encode`."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:count]
    high = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(low, np.uint8))[:count * shift].reshape(count, shift).astype(np.int64)
    return np.cumsum((high << shift) + (bits << np.arange(shift)).sum(axis=1))


def _suspects(prints: DataFrame, count: int) -> DataFrame:
    """doc_id and digest of every document whose hash another document shares."""
    places = max(1, count) * PLACES_PER_DOCUMENT
    owners = math.ceil(count / OWNER_DOCUMENTS) or 1
    span = -(-places // owners)

    def place(fingerprints: pd.Series) -> np.ndarray:
        return fingerprints.to_numpy(np.int64) % places

    def send(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values, copies = np.unique(place(rows["fingerprint"]), return_counts=True)
        sent = []
        for owner in np.unique(values // span):
            lo, hi = np.searchsorted(values, (owner * span, (owner + 1) * span))
            own = values[lo:hi] - owner * span
            shift = max(0, int(math.log2(max(1, span / len(own)))))
            sent.append((int(owner), key[0], len(own), shift, *rice_encode(own, shift),
                         np.packbits(copies[lo:hi] > 1).tobytes()))
        return pd.DataFrame(sent, columns=["owner", "sender", "n", "shift", "unary", "low", "repeated"])

    def answer(key: tuple, lists: pd.DataFrame) -> pd.DataFrame:
        values = [rice_decode(r.unary, r.low, r.n, r.shift) for r in lists.itertuples()]
        found, senders = np.unique(np.concatenate(values), return_counts=True)
        shared = found[senders > 1]
        bits = [np.packbits(np.isin(v, shared, assume_unique=True)
                            | np.unpackbits(np.frombuffer(r.repeated, np.uint8))[:r.n].astype(bool)).tobytes()
                for v, r in zip(values, lists.itertuples())]
        return pd.DataFrame({"owner": key[0], "sender": lists["sender"], "n": lists["n"], "bits": bits})

    def marked(key: tuple, rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        at = place(rows["fingerprint"])
        values = np.unique(at)
        flags = np.concatenate([np.unpackbits(np.frombuffer(r.bits, np.uint8))[:r.n]
                                for r in answers.sort_values("owner").itertuples()])
        return rows.loc[flags[np.searchsorted(values, at)] == 1, ["doc_id", "digest"]]

    small = prints.select("doc_id", "sender", "digest", "fingerprint")
    lists = small.select("sender", "fingerprint").groupBy("sender").applyInPandas(
        send, "owner long, sender long, n int, shift int, unary binary, low binary, repeated binary")
    answers = lists.groupBy("owner").applyInPandas(answer, "owner long, sender long, n int, bits binary")
    return small.groupBy("sender").cogroup(answers.groupBy("sender")).applyInPandas(
        marked, "doc_id long, digest binary")


def _normalised() -> Column:
    """The column ``text`` as :func:`squeezed` gives it."""
    return F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def copies(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept and digest (SHA-256 of the normalised text).

    Needs the columns doc_id (long) and text; others are ignored. A null doc_id
    is kept as a document without a number and never preferred to a number.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    prints = staged(texts.mapInArrow(_digests, "doc_id long, sender long, digest binary, fingerprint long"), "digests")
    suspects = _suspects(prints, prints.count())
    verified = texts.join(suspects.select(F.col("doc_id").alias("id"), "digest").distinct(),
                          F.col("doc_id").eqNullSafe(F.col("id"))).select(
        "doc_id", "digest", _normalised().alias("text"))
    # Rows that share a doc_id, or have none, also met each other's digests.
    verified = verified.filter(F.col("digest") == F.unhex(F.sha2("text", 256)))
    groups = verified.groupBy("digest", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.filter("group_size > 1").select(F.col("digest").alias("of"), "keep_id", "group_size")
    found = prints.join(groups, prints["digest"] == groups["of"], "left")
    keep = F.when(F.col("of").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        keep.eqNullSafe(F.col("doc_id")).alias("kept"), "digest")


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows that stay, with their own columns; one row of those that repeat a doc_id and text.

    Rows with a doc_id are joined by it and stay so arranged for the removal of
    repeated rows, so their texts travel once. The others are found by digest.
    """
    kept = copies(docs).filter("kept").select(F.col("doc_id").alias("__kept_id"), "digest")
    numbered = docs.join(kept.select("__kept_id").distinct(), docs["doc_id"] == kept["__kept_id"], "left_semi")
    digest = F.unhex(F.sha2(_normalised(), 256))
    alone = kept.filter("__kept_id is null").select(F.col("digest").alias("__digest")).distinct()
    others = docs.filter("doc_id is null").join(alone, digest == alone["__digest"], "left_semi")
    return numbered.dropDuplicates(["doc_id", "text"]).unionByName(others.dropDuplicates(["text"]))


def copy_report(docs: DataFrame) -> DataFrame:
    """:func:`copies` with the digest as lower-case hexadecimal text."""
    return copies(docs).select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
