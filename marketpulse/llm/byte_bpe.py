"""Byte-level BPE from a rank file: encoding with offsets, and decoding.

A rank file lists byte strings in merge order. The tokenizers library works on
characters, so each byte is written as one printable character; that mapping
and the ranks make a tokenizer of the library. Encoding gives, besides the ids,
the character of the text in which each token starts. Decoding looks each id's
bytes up and joins them; a character whose bytes lie in several tokens appears
once all of them are there.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from marketpulse.llm.encoding import byte_characters, library_encoder, text_slices
from marketpulse.session import ship_package

#: The split pattern published with the rank files.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Documents in a batch that decoding hands over.
DECODED_ROWS = 512


def read_ranks(text: str) -> list[bytes]:
    """The byte strings of a rank file, by id."""
    pairs = (line.split() for line in text.splitlines() if line)
    ranks = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [ranks[i] for i in range(len(ranks))]


def tokenizer_of(ranks: list[bytes]) -> str:
    """A tokenizer of the library with these ranks, as its JSON text.

    Two neighbours merge whenever their bytes together have a rank, the lowest
    rank first, so every way to cut a token into two others is a merge.
    """
    characters = byte_characters()
    written = ["".join(characters[b] for b in token) for token in ranks]
    known = set(written)
    merges = [(w[:i], w[i:]) for w in written for i in range(1, len(w)) if w[:i] in known and w[i:] in known]
    tokenizer = Tokenizer(models.BPE({w: i for i, w in enumerate(written)}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(PATTERN), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer.to_str()


def _encoded(tokenizer_json: str, sizes: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_json, spaced=True)
        for batch in batches:
            for first, texts in text_slices(batch.column("text"), 500_000):
                ids, counts = encoder.encode(texts)
                bounds = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)),
                     pa.ListArray.from_arrays(bounds, pa.array(ids.astype(np.int32))),
                     pa.ListArray.from_arrays(bounds, pa.array(token_characters(texts, ids, sizes)))],
                    ["doc_id", "ids", "starts"])
    return run


def token_characters(texts: list[str], ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each token of the texts in a row, the character of its text that holds its first byte."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    characters = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32) - 1  # counts first bytes of characters
    at = np.cumsum(sizes[ids]) - sizes[ids]  # a text's tokens hold its bytes, so texts stay aligned
    before = np.r_[0, np.cumsum([len(t) for t in texts])].astype(np.int32)
    ends = np.cumsum([len(r) for r in raw])
    return characters[at] - before[np.searchsorted(ends, at, side="right")] if len(at) else characters


def encode(docs: DataFrame, ranks: list[bytes]) -> DataFrame:
    """doc_id, the ids of the whole text, and the characters in which the tokens start.

    Needs doc_id (long) and text; null counts as empty and has no ids. Special
    tokens have no meaning in a text.
    """
    ship_package(docs.sparkSession)
    sizes = np.array([len(r) for r in ranks], np.int64)
    return docs.select("doc_id", "text").mapInArrow(
        _encoded(tokenizer_of(ranks), sizes), "doc_id long, ids array<int>, starts array<int>")


def _decoded(ranks: list[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), DECODED_ROWS):
                rows = batch.slice(first, DECODED_ROWS)
                lists = rows.column("ids")
                values, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
                joined = [b"".join(map(ranks.__getitem__, values[a:b].tolist())) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists, pa.array(joined, pa.binary())],
                                                 ["doc_id", "ids", "decoded"])
    return run


def decode(encoded: DataFrame, ranks: list[bytes]) -> DataFrame:
    """doc_id, ids and the bytes they stand for. Cast ``decoded`` to a string for the text."""
    return encoded.select("doc_id", "ids").mapInArrow(_decoded(ranks), "doc_id long, ids array<int>, decoded binary")


def text_stream(ids: Iterable[int], ranks: list[bytes]) -> Iterator[str]:
    """The text of ids that arrive one by one; a split character comes with the id that completes it."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for i in ids:
        if text := decoder.decode(ranks[i]):
            yield text
    if rest := decoder.decode(b"", final=True):
        yield rest


def round_trip_digests(decoded: DataFrame) -> DataFrame:
    """Per document: the number of tokens, and SHA-256 of its ids as text and of its decoded bytes."""
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
