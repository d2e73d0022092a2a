"""Token ids on disk as canonical Huffman codes.

A token store is a folder of Parquet files. Each row is one block of whole
documents that can be decoded without any other block: the documents' ids as
codes in a row, and the bit at which every 64th id starts. The codes follow
from one table of code lengths per store, built from the counts of all its ids
and limited to 18 bits, so that a single lookup of 18 bits finds an id.

Blocks come in ascending doc_id order: by part, then by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.llm.encoding import library_encoder, text_slices
from marketpulse.llm.tables import staging
from marketpulse.session import ship_package

LONGEST_CODE = 18
#: Ids between two checkpoints.
STEP = 64
#: Ids after which a block ends. A longer document makes a longer block.
BLOCK_IDS = 250_000

BLOCK = "part int, block int, doc_ids array<long>, lengths array<int>, bits binary, checkpoints binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """The best code lengths of at most ``longest`` bits, 0 where the count is 0 (package-merge)."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    leaves_of, merged = [], np.empty(0, np.int64)
    for _ in range(longest):
        both = np.concatenate([weights, merged])
        order = np.argsort(both, kind="stable")
        leaves_of.append(np.cumsum(order < len(weights)))
        both = both[order]
        merged = both[0:len(both) // 2 * 2:2] + both[1::2]
    take = 2 * len(used) - 2
    for leaves in reversed(leaves_of):
        if not take:
            break
        own = int(leaves[take - 1])
        lengths[used[:own]] += 1
        take = 2 * (take - own)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    codes = np.zeros(len(lengths), np.uint64)
    code, last = 0, 0
    for i in np.lexsort((np.arange(len(lengths)), lengths)):
        if lengths[i]:
            code <<= int(lengths[i]) - last
            last = int(lengths[i])
            codes[i] = code
            code += 1
    return codes


def encode_ids(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, bytes]:
    """The ids' codes in a row, and how many bits each run of STEP ids takes."""
    size = lengths[ids].astype(np.int64)
    code = codes[ids]
    ends = np.cumsum(size)
    starts = ends - size
    words = np.zeros(int(ends[-1]) // 64 + 2, np.uint64)
    word, room = starts >> 6, 64 - (starts & 63) - size
    over = np.flatnonzero(room < 0)
    shifted = np.where(room >= 0, code << np.maximum(room, 0).astype(np.uint64), code >> np.maximum(-room, 0).astype(np.uint64))
    first = np.flatnonzero(np.diff(word, prepend=-1))
    words[word[first]] = np.bitwise_or.reduceat(shifted, first)
    words[word[over] + 1] |= code[over] << (64 + room[over]).astype(np.uint64)
    runs = np.diff(np.r_[starts[::STEP], ends[-1]]).astype("<u2")
    return words.astype(">u8").tobytes()[:(int(ends[-1]) + 7) // 8], runs.tobytes()


def decoding_table(lengths: np.ndarray) -> np.ndarray:
    """For every LONGEST_CODE bits: the id whose code they begin with, and the code's length in the low 5 bits."""
    table = np.zeros(1 << LONGEST_CODE, np.uint32)
    used = np.lexsort((np.arange(len(lengths)), lengths))
    used = used[lengths[used] > 0]
    filled = np.repeat((used.astype(np.uint32) << np.uint32(5)) | lengths[used], 1 << (LONGEST_CODE - lengths[used].astype(np.int64)))
    table[:len(filled)] = filled
    return table


def decode_ids(bits: bytes, checkpoints: bytes, count: int, table: np.ndarray) -> np.ndarray:
    """The ids given to :func:`encode_ids`; all runs are decoded side by side."""
    raw = np.frombuffer(bits + bytes(8), np.uint8).astype(np.uint32)
    windows = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
    runs = np.frombuffer(checkpoints, "<u2").astype(np.int64)
    at = np.cumsum(runs) - runs
    out = np.empty((len(runs), STEP), np.uint32)
    for i in range(STEP):
        if i and i == count - (len(runs) - 1) * STEP:
            at = at[:-1]  # the last run has ended
        peek = (windows[at >> 3] >> (32 - LONGEST_CODE - (at & 7)).astype(np.uint32)) & np.uint32((1 << LONGEST_CODE) - 1)
        entry = table[peek]
        out[:len(at), i] = entry >> 5
        at = at + (entry & 31)
    return out.ravel()[:count]


def _ids_of_texts(tokenizer_json: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_json, spaced=False)
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                ids, counts = encoder.encode(texts)
                ends = np.cumsum(counts)
                whole = [np.append(ids[e - n:e], np.uint32(end_id)).astype("<u4").tobytes() for n, e in zip(counts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(whole, pa.binary())], ["doc_id", "ids"])
    return run


def token_ids(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """doc_id and the ids of the whole text with ``end_id`` behind them, as little-endian 32-bit integers."""
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_ids_of_texts(tokenizer_json, end_id), "doc_id long, ids binary")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        own = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u4"))
        if len(own) > len(total):
            own, total = total, own
        total[:len(own)] += own
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])


def _blocks(lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, part = canonical_codes(lengths), TaskContext.get().partitionId()
        doc_ids, held, size, block = [], [], 0, 0

        def flush() -> pa.RecordBatch:
            nonlocal doc_ids, held, size, block
            bits, checkpoints = encode_ids(np.concatenate(held), lengths, codes)
            out = pa.RecordBatch.from_pylist(
                [{"part": part, "block": block, "doc_ids": doc_ids, "lengths": [len(x) for x in held], "bits": bits,
                  "checkpoints": checkpoints}],
                pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                           ("lengths", pa.list_(pa.int32())), ("bits", pa.binary()), ("checkpoints", pa.binary())]))
            doc_ids, held, size, block = [], [], 0, block + 1
            return out

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                doc_ids.append(doc_id)
                held.append(np.frombuffer(ids.as_py(), "<u4"))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield flush()
        if held:
            yield flush()
    return run


def write_tokens(ids: DataFrame, path: str) -> None:
    """Writes the rows of :func:`token_ids` to a new token store at ``path``.

    Nulls come first and rows that repeat a doc_id stay next to each other.
    """
    with staging(ids, "token-ids") as ids:
        # At most one row per id of the vocabulary reaches the driver.
        found = ids.mapInArrow(_counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
        counts[found["id"].to_numpy(np.int64)] = found["n"]
        lengths = code_lengths(counts)
        ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids").mapInArrow(_blocks(lengths), BLOCK) \
            .write.parquet(f"{path}/blocks")
        ids.sparkSession.createDataFrame([(lengths.tobytes(),)], "code_lengths binary").write.parquet(f"{path}/codes")


def _decoded(lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_ids(row["bits"], row["checkpoints"], sum(row["lengths"]), table).astype("<u4")
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + ends - row["lengths"], pa.int64()),
                     pa.array([ids[e - k:e].tobytes() for k, e in zip(row["lengths"], ends)], pa.binary())],
                    ["doc_id", "start", "ids"])
    return run


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token store: doc_id, start (the ids of all documents before it) and ids."""
    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks")
    codes = spark.read.schema("code_lengths binary").parquet(f"{path}/codes").first()
    lengths = np.frombuffer(codes["code_lengths"], np.uint8)
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x).alias("n"))
    # Parts are few (one per writing task), so their running total may pass through one task.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    before = sizes.join(parts, "part").select("part", "block", (
        F.col("before_part") + F.sum("n").over(Window.partitionBy("part").orderBy("block")) - F.col("n")).alias("before"))
    # Blocks are joined as they are stored: decoded they would be several times as large.
    return blocks.join(before, ["part", "block"]).mapInArrow(_decoded(lengths), "doc_id long, start long, ids binary")


def token_digests(tokens: DataFrame) -> DataFrame:
    """Per document of :func:`read_tokens`: doc_id, start, n_tokens and the CRC-32 of its ids."""
    return tokens.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
