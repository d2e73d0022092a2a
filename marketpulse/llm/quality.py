"""Quality rules: a table of thresholds compiled into Spark expressions.

:data:`RULES` lists measures of a text with the range each may take. The rules
become one projection over measures that Spark computes from the text with its
own functions, so no Python runs and no row is shuffled.

White space is the space and the characters 9 to 13; a word is a run of other
characters. A null text has no words and fails, as every text under
:data:`LEAST_WORDS` words does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 20
#: Words that repeat in windows of this many words count as repeated.
WINDOW = 8
MOST_REPEATED_PERCENT = 30

#: Frequent function words of the languages the corpus is meant to hold.
STOP_WORDS = {
    "en": "the be to of and that have with a in is it for was on as this by are or an at from not",
    "fr": "le la les de des du et un une est pour dans que qui en au sur pas par plus ce il",
    "de": "der die das und von zu den mit ist ein eine im auf für nicht des dem sich auch es",
    "es": "el los las y que del se por con una para no su al lo como un de la en",
}


@dataclass(frozen=True)
class Rule:
    """A measure of a text and the range in which it passes."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("word_length", "word_chars / n_words", 2.5, 12.0),
    Rule("symbols", "n_symbols / n_words", most=0.1),
    Rule("exclamations", "n_exclamations / n_words", most=0.3),
    Rule("stop_words", "n_stop_words / n_words", least=0.03),
    Rule("repeated_lines", "n_dup_lines / n_lines", most=0.3),
)


def _array_of_words(text: Column) -> Column:
    bare = F.trim(text, F.lit(SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[\\x20\\x09-\\x0D]+"))


def _count_of(chars: str, text: Column) -> Column:
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row as the struct ``row`` with the measures of its text.

    Keeping the row apart lets its columns have any names. ``n_repeat_words``
    counts the words that lie in a window of eight words found twice or more in
    the text; windows are compared by 64-bit hashes.
    """
    stop = [form for words in STOP_WORDS.values() for w in words.split() for form in (w, w.capitalize(), w.upper())]
    words = docs.select(F.struct("*").alias("row"), F.coalesce(docs[text], F.lit("")).alias("text")).select(
        "row", "text", _array_of_words(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(SPACE)) != "").alias("lines"))
    counted = words.select(
        "row", F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", SPACE, "")).cast("long").alias("word_chars"),
        _count_of(SYMBOLS, F.col("text")).alias("n_symbols"),
        _count_of("!", F.col("text")).alias("n_exclamations"),
        F.size(F.filter("words", lambda w: w.isin(stop))).alias("n_stop_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = counted.select("*", F.when(
        F.size("hashes") >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.size("hashes") - WINDOW),
                    lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))
    ).otherwise(F.array().cast("array<long>")).alias("windows")).drop("hashes")
    # Only texts in which some window repeats pay for sorting the windows with their places.
    ordered = windows.select("*", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ).alias("ordered")).drop("windows")

    def same(x: Column, k: Column) -> Column:
        return F.coalesce(F.get("ordered", k)["h"] == x["h"], F.lit(False))

    places = ordered.select("*", F.sort_array(F.transform(
        F.filter("ordered", lambda x, k: same(x, k - 1) | same(x, k + 1)),
        lambda x: x["i"])).alias("places")).drop("ordered")
    covered = F.aggregate(
        "places", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda seen, i: F.struct((seen["n"] + F.least(F.lit(WINDOW), i - seen["last"])).alias("n"), i.alias("last")),
        lambda seen: seen["n"])
    measures = [c for c in places.columns if c not in ("row", "places")]
    # A generator's output is computed once for each row. The optimizer would move a filter on plain columns below
    # the projections and compute each measure again for every use of it.
    return places.select("row", F.inline(F.array(F.struct(
        *measures, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")))))


def judged(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """:func:`measured` with ``base_failed``, the names of the ``broken_rules`` and ``kept``."""
    broken = []
    for rule in rules:
        value = F.expr(rule.measure)
        fails = F.lit(False)
        if rule.least is not None:
            fails = fails | (value < rule.least)
        if rule.most is not None:
            fails = fails | (value > rule.most)
        broken.append(F.when(fails, F.lit(rule.name)))
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    rows = measured(docs, text).select("*", base.alias("base_failed"), F.when(
        F.col("n_words") > 0, F.array_compact(F.array(*broken))).otherwise(F.array().cast("array<string>")).alias("broken_rules"))
    return rows.select("*", (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept"))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes, with their own columns."""
    return judged(docs, text).filter("kept").select("row.*")


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document: its measures, whether the base limits fail, and the verdict."""
    return judged(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "broken_rules")
