"""Exact Jaccard join of documents on their word n-grams, and the groups it links.

Two documents link when their sets of n-grams have a Jaccard similarity of at
least a threshold. No link is missed, yet few sets ever meet:

1. Documents with equal sets are one. Each set is hashed, sorted, and cut to a
   prefix: two similar sets share several of the first elements of both.
2. Elements found in one prefix only prove nothing, so a set with too few
   shared ones has no partner. The others enter index lists under their rarest
   shared elements. A list is cut into blocks of similar set sizes, and only
   the same or neighbouring blocks can hold partners; all other blocks are
   skipped. What the lists connect is a candidate group.
3. The more texts there are, the more elements unrelated ones share by chance,
   until most of them hang together. So a group that is too large for one task
   is split: its sets enter new lists under runs of neighbouring elements, in the
   order of their hashes. Similar sets still share some runs, others hardly any.
   The higher the threshold, the longer the runs can be.
4. In a candidate group one set's differences to all others are computed in
   full. Every other set's answers follow from those: the distance of two sets
   is the number of elements in which their differences from the first set
   differ, so a few index lists of differing elements give them, however long
   the texts are.

Words are runs of characters other than the space and the characters 9 to 13,
with A-Z in lower case. A text with fewer words than an n-gram has one element,
all its words; a text without words, or null, has none and links with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.llm.components import connected_components
from marketpulse.llm.tables import staged
from marketpulse.session import ship_package

#: Elements of sets that a task compares at once, as far as single sets allow.
BLOCK_ELEMENTS = 1_500_000
#: Words whose hashes a task remembers.
MOST_WORDS = 500_000
#: Share of a set, in percent, by which prefixes are longer than one shared element needs.
EXTRA_PERCENT = 5
#: Share of a set's runs, in percent, that the differences of two similar sets may break.
BROKEN_PERCENT = 60
#: Lowest similarity in percent at which runs of three elements or more are surely shared.
LEAST_PERCENT_OF_RUNS = 80
#: Runs that a task hands over at once, as far as single sets allow.
BATCH_RUNS = 200_000
#: Bits that tell which texts may be needed. Their number is fixed, and so is the memory for them.
SLOTS = 1 << 25


class Shingler:
    """Sets of n-grams as ascending 64-bit hashes."""

    def __init__(self, words: int):
        self.words, self._known = words, {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and spaces only
        known = self._known
        if len(known) > MOST_WORDS:
            known.clear()
        for w in set(words).difference(known):
            known[w] = xxhash.xxh3_64_intdigest(w)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        size = min(self.words, len(words))
        if not size:
            return hashes
        mixed = np.full(len(words) - size + 1, size, np.uint64)
        for i in range(size):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(mixed)]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return np.unique(mixed ^ (mixed >> np.uint64(32)))


def least_overlap(size: int, percent: int) -> int:
    """Elements that a set of this size shares with every partner."""
    return -(-size * percent // 100)


def shared_in_prefixes(size: int) -> int:
    """Elements that the prefixes of two partners share, when the smaller one has this size."""
    return max(1, size * EXTRA_PERCENT // 100)


def _prefixes(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(words)
        for batch in batches:
            digests, sizes, needs, prefixes = [], [], [], []
            for text in batch.column("text"):
                own = shingle(text.as_py())
                n = len(own)
                digests.append(xxhash.xxh3_128_digest(own.tobytes()))
                sizes.append(n)
                overlap = least_overlap(n, percent)
                needs.append(shared_in_prefixes(overlap))
                prefixes.append(own[:n - overlap + shared_in_prefixes(n)].view(np.int64) if n else own.view(np.int64))
            bounds = np.r_[0, np.cumsum([len(p) for p in prefixes])].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(needs, pa.int32()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(prefixes)))],
                ["doc_id", "n", "need", "digest", "prefix"])
    return run


def run_length(percent: int) -> int:
    """Neighbouring elements in a run."""
    return min(8, BROKEN_PERCENT // max(1, 100 - percent))


def runs(own: np.ndarray, percent: int) -> np.ndarray:
    """The first runs of a set, of which it shares one or more with every similar set.

    An element that only one of two sets has breaks as many runs of that set as
    a run has elements, and one less of the other. So many runs may differ, and
    the next ones are common. Small sets may have no common run; their single
    elements are added.
    """
    n, length = len(own), run_length(percent)
    mixed = own[:max(0, n - length + 1)]
    for i in range(1, length):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + own[i:i + len(mixed)]
    first = mixed[:length * (100 - percent) * n // 100 + shared_in_prefixes(n)]
    return np.concatenate([first, own]) if n * (100 - BROKEN_PERCENT) <= 100 * length else first


def _runs(words: int, percent: int):
    def rows(ids: list, found: list[np.ndarray], sizes: list[int]) -> pa.RecordBatch:
        counts = [len(f) for f in found]
        needs = [shared_in_prefixes(least_overlap(n, percent)) for n in sizes]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(ids, np.int64), counts)), pa.array(np.repeat(np.array(sizes, np.int64), counts)),
             pa.array(np.repeat(np.array(needs, np.int32), counts)), pa.array(np.concatenate(found).view(np.int64))],
            ["id", "n", "need", "h"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(words)
        for batch in batches:
            ids, found, sizes, held = [], [], [], 0
            for i, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                own = shingle(text.as_py())
                ids.append(i)
                found.append(runs(own, percent))
                sizes.append(len(own))
                held += len(found[-1])
                if held > BATCH_RUNS:
                    yield rows(ids, found, sizes)
                    ids, found, sizes, held = [], [], [], 0
            if ids:
                yield rows(ids, found, sizes)
    return run


def _shared_elements(sets: DataFrame) -> DataFrame:
    """id, n, need, h and df: the elements in the prefixes of several sets, and of how many."""
    elements = sets.select("id", "n", "need", F.explode("prefix").alias("h"))
    return elements.join(elements.groupBy("h").agg(F.count("*").alias("df")).filter("df > 1"), "h")


def _texts_of(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """id, the other columns of ``nodes`` and text of the documents in ``nodes``.

    Texts that no node can have are dropped before the shuffle, by one bit for
    each slot that the nodes' ids fall on. The rest is merged with the nodes at
    every size; a broadcast of the nodes would suit small corpora only.
    """
    def slot(doc_id: str) -> Column:
        return F.pmod(F.xxhash64(doc_id), F.lit(SLOTS))

    taken = nodes.groupBy(F.bitmap_bucket_number(slot("id")).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot("id"))).alias("bits"))
    place = F.bitmap_bit_position(slot("doc_id"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    bit = F.call_function("shiftright", byte, (place % 8).cast("int")).bitwiseAND(1)
    possible = texts.withColumn("bucket", F.bitmap_bucket_number(slot("doc_id"))).join(F.broadcast(taken), "bucket").filter(
        bit == 1).select("doc_id", "text")
    return possible.join(nodes.hint("merge"), F.col("doc_id") == F.col("id")).select(*nodes.columns, "text")


def _split(groups: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``groups`` (node, component, n) with those that are too large for one task split by their runs."""
    large = groups.groupBy("component").agg(F.sum("n").alias("all")).filter(F.col("all") > BLOCK_ELEMENTS).select("component")
    if percent < LEAST_PERCENT_OF_RUNS or large.isEmpty():
        return groups
    members = groups.join(large, "component", "left_semi").select(F.col("node").alias("id"), "n")
    own = _texts_of(members.select("id"), texts)
    # Runs are rarely shared, so counting them where they meet saves a second shuffle of them all.
    found = own.mapInArrow(_runs(words, percent), "id long, n long, need int, h long").withColumn(
        "df", F.count("*").over(Window.partitionBy("h"))).filter("df > 1")
    parts = _candidates(found, percent).join(members.withColumnRenamed("id", "node"), "node").select(*groups.columns)
    return staged(groups.join(large, "component", "left_anti").select(*groups.columns).unionByName(parts), "split-candidates")


def _candidates(shared: DataFrame, percent: int) -> DataFrame:
    """node and component: the sets that index lists connect, directly or through others."""
    own = Window.partitionBy("id")
    # Sizes of partners differ by the threshold at most, so they lie in the same or in neighbouring blocks.
    block = F.floor(F.log("n") / F.lit(math.log(100 / percent) * 1.000001)) if percent < 100 else F.col("n")
    lists = staged(
        shared.select(
            "id", "h", block.cast("long").alias("block"), "need", F.count("*").over(own).alias("shared"),
            F.row_number().over(own.orderBy("df", "h")).alias("place"))
        .filter("place <= shared - need + 1").select("id", "h", "block"), "lists")
    heads = lists.groupBy("h", "block").agg(F.min("id").alias("head"))
    inside = lists.join(heads, ["h", "block"]).filter("id != head").select("id", "head")
    across = heads.join(heads.select("h", (F.col("block") - 1).alias("block"), F.col("head").alias("id")), ["h", "block"])
    return connected_components(inside.unionByName(across.select("id", "head")).distinct())


def linked(sets: list[np.ndarray], side: np.ndarray, percent: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect the same sets as all links do, and each set's number of links.

    Sets are given by ascending size. Where ``side`` differs between some sets,
    only pairs from different sides count.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    unlike = [np.setxor1d(s, sets[0], assume_unique=True) for s in sets]
    apart = np.array([len(d) for d in unlike], np.int64)
    values, element = np.unique(np.concatenate(unlike), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), apart)
    order = np.argsort(element, kind="stable")
    holders = owner[order]  # by element, then by set
    first = np.searchsorted(element[order], np.arange(len(values) + 1))
    bounds = np.r_[0, np.cumsum(apart)]
    two_sides = bool((side != side[0]).any())
    group, links, degree = np.arange(len(sets)), [], np.zeros(len(sets), np.int64)
    for x in range(1, len(sets)):
        low = int(np.searchsorted(sizes, least_overlap(int(sizes[x]), percent)))
        if low >= x:
            continue
        own = element[bounds[x]:bounds[x + 1]]
        count = first[own + 1] - first[own]
        ends = np.cumsum(count)
        at = np.repeat(first[own] - (ends - count), count) + np.arange(int(count.sum()))
        both = np.bincount(holders[at], minlength=len(sets))[low:x]
        total = sizes[low:x] + sizes[x]
        distance = apart[low:x] + apart[x] - 2 * both
        near = 100 * (total - distance) >= percent * (total + distance)
        if two_sides:
            near &= side[low:x] != side[x]
        found = np.flatnonzero(near) + low
        degree[found] += 1
        degree[x] += len(found)
        groups, where = np.unique(group[found], return_index=True)
        for g, y in zip(groups.tolist(), found[where].tolist()):
            if g != group[x]:
                links.append((x, y))
                group[group == g] = group[x]
    return links, degree


def _links(words: int, percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        shown = []
        for _, group in rows.drop_duplicates(["component", "id"]).groupby("component"):
            sets = [np.frombuffer(s, np.uint64) for s in group["elements"]]
            order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
            ids = group["id"].to_numpy()[order]
            links, degree = linked([sets[i] for i in order], group["own"].to_numpy()[order], percent)
            shown += [(ids[x], ids[y], 0) for x, y in links]
            shown += [(i, i, d) for i, d in zip(ids, degree) if d]
        return pd.DataFrame(shown, columns=["a", "b", "links"])
    return run


def _elements(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(words)
        for batch in batches:
            sets = [shingle(t.as_py()).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("component"), pa.array(sets, pa.binary())],
                                             ["id", "component", "elements"])
    return run


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and n_links.

    ``component_id`` is the smallest doc_id that links reach from the document,
    or its own. ``n_links`` counts the other sets it links with; copies with the
    same set count once. Needs doc_id (long) and text; other columns are
    ignored. A null doc_id is never the smallest of a group.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    prints = staged(texts.mapInArrow(_prefixes(words, percent), "doc_id long, n long, need int, digest binary, prefix array<long>"),
                    "prefixes")
    sets = staged(prints.filter("n > 0").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("need").alias("need"), F.first("prefix").alias("prefix")), "sets")
    groups = staged(_candidates(_shared_elements(sets.filter("id is not null")), percent)
                    .join(sets.select(F.col("id").alias("node"), "n"), "node"), "candidates")
    groups = _split(groups, texts, words, percent)
    # A group with many elements is cut into parts, and each pair of parts is a task's work.
    sizes = groups.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_ELEMENTS).cast("int").alias("parts"))
    members = _texts_of(groups.select(F.col("node").alias("id"), "component"), texts).mapInArrow(
        _elements(words), "id long, component long, elements binary")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    work = members.join(sizes, "component").withColumn("own", part).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "id", "component", "elements", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        # Small groups share calls.
        F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(997))).otherwise(F.col("component")).alias("task"))
    found = staged(work.groupBy("task", "i", "j").applyInPandas(_links(words, percent), "a long, b long, links long"), "links")
    component = connected_components(found.filter("a != b").select("a", "b"))
    degrees = found.groupBy("a").agg(F.sum("links").alias("links"))
    known = sets.select("digest", "id").join(component, F.col("id") == F.col("node"), "left").join(
        degrees, F.col("id") == F.col("a"), "left").select(
        F.col("digest").alias("of"), F.coalesce("component", "id").alias("component"), F.coalesce("links", F.lit(0)).alias("links"))
    return prints.join(known, F.col("digest") == F.col("of"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"))


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near copies, that with the smallest doc_id, and all other rows."""
    kept = near_copies(docs, words, percent).filter("component_id <=> doc_id").select(F.col("doc_id").alias("__kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["__kept_id"]), "left_semi")
