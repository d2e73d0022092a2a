"""Removal of near-duplicate lines by an exact set-similarity join, in Spark SQL functions alone.

A line is the set of its words. A line goes when an earlier line, by doc_id and
then by place in the text, has a Jaccard similarity of 0.8 or more with it.
Equal sets are settled by grouping their hashes. For the others the words of
each set are put in order of rarity: two similar sets must share one of their
first words, so only lines that meet under such a word are compared, and of
those only pairs whose sizes, places of the shared word and bitmaps of words
still allow the similarity.

One earlier line is enough for a line to go. So each line is first compared with
the earliest line under its words, which settles most of a large group of near
copies, and only the lines left are compared with every other earlier one.

Words are compared by 64-bit hashes, equal sets by 128-bit hashes. Lines without
words stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.tables import staged

#: Jaccard similarity in percent at which a later line goes.
PERCENT = 80
SPACE = "[\\x20\\x09-\\x0D]+"
#: Slots in which words are counted for their order. Words that share a slot count as equally rare.
SLOTS = 1 << 17


def _hashes(text: str) -> Column:
    """The hashes of a line's distinct words."""
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, version (tells rows with the same doc_id apart), line (its place) and text of every line with words."""
    return docs.filter("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("line", "text")).filter(
        F.col("text").rlike("[^\\x20\\x09-\\x0D]"))


def line_keys(docs: DataFrame) -> DataFrame:
    """doc_id, version, line and the hashes a and b of its set of words, for every line with words."""
    words = _lines(docs).withColumn("words", F.sort_array(_hashes("text")))
    return words.select("doc_id", "version", "line", F.xxhash64("words").alias("a"), F.xxhash64(F.lit(1), "words").alias("b"))


def first_lines(keys: DataFrame) -> DataFrame:
    """The earliest line of each set of words, with an id that rises in the order of the lines."""
    firsts = keys.groupBy("a", "b").agg(F.min(F.struct("doc_id", "version", "line")).alias("first"))
    ordered = firsts.select("first.*", "a", "b").repartitionByRange("doc_id", "version", "line").sortWithinPartitions(
        "doc_id", "version", "line")
    return ordered.withColumn("id", F.monotonically_increasing_id())


def texts_of(firsts: DataFrame, docs: DataFrame) -> DataFrame:
    """id and text of the lines in ``firsts``.

    Whole documents meet the places of their lines, so each text is shuffled
    once. Rows that repeat a doc_id and its text count once.
    """
    row = ["doc_id", "version"]
    places = firsts.groupBy(*row).agg(F.collect_list(F.struct("line", "id")).alias("places"))
    texts = docs.filter("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("version"), "text")
    # A generator's output is computed once: the text is not split again for each of its lines.
    lines = texts.dropDuplicates(row).join(places.hint("merge"), row).select(
        F.inline(F.array(F.struct(F.split("text", "\n").alias("lines"), F.col("places")))))
    return lines.select(F.inline(F.transform("places", lambda p: F.struct(
        p["id"].alias("id"), F.get(F.col("lines"), p["line"]).alias("text")))))


def _slot(word: Column) -> Column:
    return F.pmod(word, F.lit(SLOTS)).cast("int")


def word_counts(sets: DataFrame) -> bytes:
    """For each slot, the logarithm of how often its words occur, as one byte below 128.

    At most one row per slot reaches the driver, whatever the size of the corpus.
    """
    words = sets.select(F.explode(_hashes("text")).alias("word"))
    counts = words.groupBy(_slot(F.col("word")).alias("slot")).agg(
        F.least(F.lit(127), F.round(3 * F.log2(F.count("*")))).cast("int").alias("n"))
    table = bytearray(SLOTS)
    for row in counts.collect():
        table[row.slot] = row.n
    return bytes(table)


def _bitmap(words: str, half: int) -> Column:
    """64 bits, each telling whether an odd number of the words in this half of all words falls on it."""
    def flip(bits: Column, word: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), word.bitwiseAND(63).cast("int"))
        return F.when(word.bitwiseAND(64) == 64 * half, bits.bitwiseXOR(bit)).otherwise(bits)
    return F.aggregate(words, F.lit(0).cast("long"), flip)


def _overlap(total: Column) -> Column:
    """Words that two similar sets share at least, given the sum of their sizes."""
    return F.ceil(total * PERCENT / (100 + PERCENT) - F.lit(1e-9)).cast("int")


def rare_words(sets: DataFrame, counts: bytes) -> DataFrame:
    """The rarest words of each set, one of which every similar set has among its own, with what the filters need.

    A word is its count followed by 56 bits of its hash, so that words sort by rarity.
    """
    table = F.lit(counts)

    def ranked(word: Column) -> Column:
        count = F.ascii(F.substring(table, _slot(word) + 1, F.lit(1)).cast("string")).cast("long")
        return F.shiftleft(count, 56).bitwiseOR(F.shiftrightunsigned(word, 8))

    # A generator's output is computed once per set. As plain columns, these would be computed again for each rare word.
    measured = sets.select("id", _hashes("text").alias("words")).select("id", F.inline(F.array(F.struct(
        F.size("words").alias("n"), _bitmap("words", 0).alias("low"), _bitmap("words", 1).alias("high"),
        F.sort_array(F.transform("words", ranked)).alias("words")))))
    spare = F.col("n") - F.ceil(F.col("n") * PERCENT / 100 - F.lit(1e-9)).cast("int")  # words that a similar set may lack
    return measured.filter("n >= 4").select(  # smaller sets match equal ones only
        "id", "n", "low", "high", F.posexplode(F.slice("words", F.lit(1), spare + 1)).alias("place", "word"))


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """id of the sets that are similar to an earlier one; ``pairs`` has an entry of a set and one of another as e."""
    n, m = F.col("n"), F.col("e.n")
    overlap = _overlap(n + m)
    differing = F.bit_count(F.col("low").bitwiseXOR(F.col("e.low"))) + F.bit_count(F.col("high").bitwiseXOR(F.col("e.high")))
    possible = staged(pairs.filter(
        (F.col("e.id") < F.col("id")) & (100 * F.least(n, m) >= PERCENT * F.greatest(n, m))
        & (F.least(n - F.col("place"), m - F.col("e.place")) >= overlap) & (differing <= n + m - 2 * overlap)
    ).select("id", F.col("e.id").alias("earlier")).distinct(), "pairs")
    texts = sets.select("id", "text")
    found = possible.join(texts, "id").join(texts.select(F.col("id").alias("earlier"), F.col("text").alias("other")), "earlier")
    both = found.select("id", _hashes("text").alias("a"), _hashes("other").alias("b")).select(
        "id", (F.size("a") + F.size("b")).alias("total"), F.size(F.array_intersect("a", "b")).alias("shared"))
    return both.filter(100 * F.col("shared") >= PERCENT * (F.col("total") - F.col("shared"))).select("id").distinct()


def late_sets(sets: DataFrame) -> DataFrame:
    """id of every set that is similar to one with a smaller id. Needs id and text, one row per set."""
    entries = staged(rare_words(sets, word_counts(sets)), "rare-words")
    entry = F.struct("id", "n", "low", "high", "place").alias("e")
    heads = entries.groupBy("word").agg(F.min(entry).alias("e"), F.count("*").alias("sets")).filter("sets > 1").drop("sets")
    settled = staged(_similar(entries.join(heads, "word"), sets), "settled")
    rest = entries.join(settled, "id", "left_anti")
    return settled.unionByName(_similar(rest.join(entries.select("word", entry), "word"), sets))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, version and line of every line that an earlier line makes superfluous."""
    place = ["doc_id", "version", "line"]
    keys = staged(line_keys(docs), "line-keys")
    firsts = staged(first_lines(keys), "first-lines")
    sets = staged(texts_of(firsts, docs), "sets")
    late = staged(late_sets(sets), "late").withColumn("late", F.lit(True))
    # Of a set's lines the first stays, or none where an earlier set is similar.
    verdicts = firsts.join(late, "id", "left").select("a", "b", "late", F.struct(*place).alias("first"))
    return keys.join(verdicts, ["a", "b"]).filter(F.col("late") | (F.struct(*place) != F.col("first"))).select(*place)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, the text without its repeated lines, and how many went.

    A null text stays null; a null doc_id keeps its text, because its lines have
    no place in the order. Rows that repeat a doc_id with other texts are put in
    a fixed order; rows that repeat both lose the same lines.
    """
    texts = docs.select("doc_id", "text")
    gone = repeated_lines(texts).groupBy("doc_id", "version").agg(F.collect_set("line").alias("gone"))
    marked = texts.withColumn("version", F.xxhash64("text")).join(gone, ["doc_id", "version"], "left").withColumn(
        "gone", F.coalesce("gone", F.array().cast("array<int>")))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("gone", i))
    return marked.select("doc_id", F.array_join(kept, "\n").alias("text"), F.size("gone").cast("long").alias("n_removed"))
