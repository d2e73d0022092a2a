"""Packing documents into training sequences by hierarchical best fit.

Every partition encodes its documents, cuts those longer than a sequence and
packs the pieces with best fit, longest first. Sequences that are nearly full
are done. The others travel on as items and are packed again with those of
other partitions, over fewer partitions each round and with a wider margin for
"nearly full", until all are done. A round moves only what the round before
left open, and the number of items in a task is bounded in every round.

Token ids are written once, by the first round. Later rounds move sequences by
number and length only; their places are joined to the ids at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.encoding import library_encoder, text_slices
from marketpulse.llm.tables import staged
from marketpulse.session import ship_package

#: Free places with which a sequence counts as full, round by round.
MARGINS = (8, 64, 256)
#: Items that a task packs in the rounds after the first, and pieces a task packs at once in the first.
TASK_ITEMS = 100_000
#: Token ids that a task holds at once in the first round, as far as single texts allow.
TASK_TOKENS = 16_000_000
#: Pieces in a batch that a task hands over.
BATCH_PIECES = 4096

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("filled", pa.int64()), ("done", pa.bool_())])
FIRST = ("doc_id long, piece int, start long, length long, ids binary, "
         "sequence_id long, offset long, filled long, done boolean")
#: The parts are sequences of the first round.
BINS = "sequence_id long, filled long, done boolean, offsets array<long>, parts array<struct<part:long,length:long>>"


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest first, into the fullest bin that still takes it."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free places
    some = 0  # bit k is set when a bin has k free places
    bins, count = np.empty(len(lengths), np.int64), 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        fits = some >> need
        if fits:
            free = need + (fits & -fits).bit_length() - 1
            own = open_bins[free].pop()
            if not open_bins[free]:
                some &= ~(1 << free)
        else:
            free, own, count = capacity, count, count + 1
        bins[item] = own
        if free > need:
            open_bins[free - need].append(own)
            some |= 1 << (free - need)
    return bins


def _packed(parts: pa.StructArray, sizes: np.ndarray, lengths: np.ndarray, capacity: int, margin: int,
            first_id: int) -> pa.RecordBatch:
    """Packs items, each of ``sizes`` parts in a row, into sequences."""
    bins = best_fit(lengths, capacity)
    order = np.argsort(bins, kind="stable")
    starts = np.cumsum(sizes) - sizes
    own = sizes[order]
    ends = np.cumsum(own)
    take = np.repeat(starts[order] - (ends - own), own) + np.arange(int(own.sum()))
    parts = parts.take(pa.array(take))
    filled = np.bincount(bins, lengths).astype(np.int64)
    counts = np.bincount(bins, sizes).astype(np.int64)
    bounds = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32))
    length = parts.field("length").to_numpy()
    offsets = np.cumsum(length) - length - np.repeat(np.cumsum(filled) - filled, counts)
    return pa.RecordBatch.from_arrays(
        [pa.array(first_id + np.arange(len(filled))), pa.array(filled), pa.array(filled >= capacity - margin),
         pa.ListArray.from_arrays(bounds, pa.array(offsets)), pa.ListArray.from_arrays(bounds, parts)],
        ["sequence_id", "filled", "done", "offsets", "parts"])


def pieces_of(ids: np.ndarray, capacity: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Number, start, length and ids of each piece; only the first may be shorter than a sequence."""
    first = (len(ids) - 1) % capacity + 1
    for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
        start = max(0, end - capacity) if piece else 0
        yield piece, start, end - start, ids[start:end].astype("<u4", copy=False).tobytes()


def _first_round(tokenizer_json: str, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_json, spaced=True)
        next_id, rows, tokens = TaskContext.get().partitionId() << 40, [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal next_id, rows, tokens
            lengths = np.array([r[3] for r in rows], np.int64)
            bins = best_fit(lengths, capacity)
            order = np.argsort(bins, kind="stable")
            bins, lengths = bins[order], lengths[order]
            filled = np.bincount(bins, lengths).astype(np.int64)
            offsets = np.cumsum(lengths) - lengths - (np.cumsum(filled) - filled)[bins]
            for at in range(0, len(rows), BATCH_PIECES):
                own = slice(at, at + BATCH_PIECES)
                full = filled[bins[own]]
                columns = [*zip(*(rows[i] for i in order[own].tolist())), next_id + bins[own], offsets[own], full, full >= capacity - MARGINS[0]]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)
            next_id, rows, tokens = next_id + len(filled), [], 0

        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, texts in text_slices(batch.column("text")):
                ids, counts = encoder.encode(texts)
                ends = np.cumsum(counts)
                for doc_id, n, end in zip(doc_ids[first:first + len(texts)], counts.tolist(), ends.tolist()):
                    whole = np.append(ids[end - n:end], np.uint32(end_id))
                    rows.extend((doc_id, *piece) for piece in pieces_of(whole, capacity))
                tokens += len(ids) + len(texts)
                if len(rows) >= TASK_ITEMS or tokens >= TASK_TOKENS:
                    yield from flush()
        if rows:
            yield from flush()
    return run


def _later_round(number: int, capacity: int, margin: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if items := list(batches):
            table = pa.Table.from_batches(items)
            lists = table.column("parts").combine_chunks()
            yield _packed(lists.flatten(), np.diff(lists.offsets.to_numpy()).astype(np.int64),
                          table.column("filled").to_numpy(), capacity, margin,
                          (number << 60) + (TaskContext.get().partitionId() << 40))
    return run


def pack(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Packs all documents; one row per piece with its token ids, its sequence and its place there.

    The pieces of a sequence by ``offset`` are the whole sequence; ``ids`` are
    little-endian 32-bit integers. ``tokenizer_json`` is a tokenizer of the
    ``tokenizers`` library as text; ``end_id`` closes each document. Needs
    doc_id (long, may be null or repeat) and text (null counts as empty, so that
    only ``end_id`` remains); other columns are ignored. An empty table gives an
    empty result.
    """
    ship_package(docs.sparkSession)
    pieces = staged(docs.select("doc_id", "text").mapInArrow(_first_round(tokenizer_json, end_id, capacity), FIRST), "pieces")
    own = ["doc_id", "piece", "start", "length", "ids"]
    packed = pieces.filter("done").select(*own, "sequence_id", "offset")
    left = pieces.filter("not done and offset = 0").select(
        "filled", F.array(F.struct(F.col("sequence_id").alias("part"), F.col("filled").alias("length"))).alias("parts"))
    moved = None
    for number, margin in enumerate((*MARGINS[1:], capacity), 1):
        tasks = -(-left.count() // TASK_ITEMS)
        if not tasks:
            break
        bins = staged(left.repartition(tasks).mapInArrow(_later_round(number, capacity, margin), BINS), "bins")
        done, left = bins.filter("done"), bins.filter("not done").select("filled", "parts")
        moved = done if moved is None else moved.unionByName(done)
    if moved is None:
        return packed
    places = moved.select(F.col("sequence_id").alias("into"), F.inline(F.arrays_zip("parts", "offsets"))).select(
        "into", "parts.part", F.col("offsets").alias("shift"))
    return packed.unionByName(pieces.filter("not done").join(places, F.col("sequence_id") == F.col("part")).select(
        *own, F.col("into").alias("sequence_id"), (F.col("offset") + F.col("shift")).alias("offset")))
