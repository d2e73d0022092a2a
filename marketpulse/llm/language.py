"""Word-level language identification with a linear-chain conditional random field.

A text may switch between languages, so each word gets its own language. A word
is described by its first and last letters, its letter pairs and triples, and
itself (the lexicon); weights of these features and of the changes between
neighbouring words' languages are learned together. The forward-backward
algorithm then gives each word's probability of each language. Neighbouring
words with the same most probable language form a span, and a document's
language is the one whose spans weigh most.

Words are runs of letters in lower case. Chains have at most 64 words; a longer
text is several chains, all of which are labelled.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.encoding import text_slices
from marketpulse.session import ship_package

WORDS = re.compile(r"[^\W\d_]+")
#: Signs such as fractions and Roman numerals, which a regular expression takes for letters.
NUMBER_SIGNS = re.compile("[" + "".join(c for c in map(chr, range(0x10000)) if c.isnumeric() and not c.isalpha() and not c.isdecimal()) + "]")
CHAIN = 64
BUCKETS = 1 << 16
#: Labelled texts that the model is fitted on at most, unless there are more languages, and training chains made of them.
SAMPLE_DOCUMENTS = 2000
CHAINS = 4000
#: Words whose scores a task remembers.
MOST_WORDS = 400_000
#: The language of a text without letters.
UNKNOWN = "und"


def features(word: str) -> list[int]:
    """Hashed features of a word."""
    edged = f"^{word}$"
    names = [f"w{word}", *(f"p{word[:k]}" for k in (1, 2, 3)), *(f"s{word[-k:]}" for k in (1, 2, 3)),
             *(edged[i:i + 2] for i in range(len(edged) - 1)), *(edged[i:i + 3] for i in range(len(edged) - 2))]
    return [zlib.crc32(n.encode("utf-8", "surrogatepass")) % BUCKETS for n in names]


def words_of(text: str) -> list[str]:
    return WORDS.findall(lowered(text))


def lowered(text: str) -> str:
    """The text in lower case, number signs as blanks, with every character in its place; U+0130 alone would become two."""
    text = text.replace("\u0130", "i").lower()
    return text if text.isascii() else NUMBER_SIGNS.sub(" ", text)


def forward_backward(scores: np.ndarray, changes: np.ndarray, lengths: np.ndarray,
                     count_changes: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probabilities, and the expected number of each change of language.

    ``scores`` has the shape chains, words, languages; words behind a chain's
    length are ignored. Only fitting needs the changes; without
    ``count_changes`` they are zeros.
    """
    chains, size, count = scores.shape
    likely = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(changes)
    ahead, back = np.empty_like(likely), np.ones_like(likely)
    ahead[:, 0] = likely[:, 0] / likely[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, size):
        ahead[:, t] = (ahead[:, t - 1] @ step) * likely[:, t]
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    expected = np.zeros((count, count))
    for t in range(size - 2, -1, -1):
        after = likely[:, t + 1] * back[:, t + 1]
        inside = (t + 1 < lengths)[:, None]
        if count_changes:
            both = ahead[:, t, :, None] * step * after[:, None, :]
            expected += (both / both.sum(axis=(1, 2), keepdims=True) * inside[:, :, None]).sum(axis=0)
        following = after @ step.T
        back[:, t] = np.where(inside, following / following.sum(axis=1, keepdims=True), 1.0)
    shares = ahead * back
    return shares / shares.sum(axis=2, keepdims=True), expected


@dataclass
class LanguageModel:
    """Weights of the features by language, and of the changes between neighbours."""

    languages: list[str]
    weights: np.ndarray
    changes: np.ndarray


def fit(texts: list[str], languages: list[str], seed: int = 0) -> LanguageModel:
    """Fits a model on texts with one language each.

    Training chains join runs of words from several texts, so the model sees
    the changes of language that labels of whole texts don't show.
    """
    names = sorted(set(languages)) or [UNKNOWN]
    rng = np.random.default_rng(seed)
    runs = [(names.index(lang), words) for text, lang in zip(texts, languages) if (words := words_of(text))]
    weights, changes = np.zeros((BUCKETS, len(names))), np.zeros((len(names), len(names)))
    if not runs:
        return LanguageModel(names, weights, changes)
    known: dict[str, np.ndarray] = {}
    squares, change_squares = np.full(weights.shape, 1e-6), np.full(changes.shape, 1e-6)
    for _ in range(CHAINS // 64):
        words, labels = [], np.empty((64, CHAIN), np.int64)
        for c in range(64):
            at = 0
            while at < CHAIN:
                lang, own = runs[rng.integers(len(runs))]
                start = rng.integers(len(own))
                taken = own[start:start + min(CHAIN - at, int(rng.integers(4, CHAIN + 1)))]
                words += taken
                labels[c, at:at + len(taken)] = lang
                at += len(taken)
        rows = [known[w] if w in known else known.setdefault(w, np.array(features(w))) for w in words]
        flat, sizes = np.concatenate(rows), np.array([len(r) for r in rows])
        starts = np.cumsum(sizes) - sizes
        scores = np.add.reduceat(weights[flat], starts, axis=0).reshape(64, CHAIN, -1)
        shares, expected = forward_backward(scores, changes, np.full(64, CHAIN))
        wrong = shares.reshape(-1, len(names))
        wrong[np.arange(len(words)), labels.ravel()] -= 1
        slope = np.zeros_like(weights)
        np.add.at(slope, flat, np.repeat(wrong, sizes, axis=0))
        seen = np.zeros_like(changes)
        np.add.at(seen, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
        slope, change_slope = slope / 64, (expected - seen) / 64 + 0.01 * changes
        squares += slope ** 2
        change_squares += change_slope ** 2
        weights -= 0.2 * slope / np.sqrt(squares)
        changes -= 0.2 * change_slope / np.sqrt(change_squares)
    return LanguageModel(names, weights, changes)


def _places(counts: dict[str, int], documents: int) -> dict[str, int]:
    """Deals the places of a sample to languages: evenly, where they have the texts, and one at least."""
    places = {}
    for lang, count in sorted(counts.items(), key=lambda c: (c[1], c[0])):
        places[lang] = max(1, min(count, documents // (len(counts) - len(places))))
        documents -= places[lang]
    return places


def fit_on(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fits a model on about ``documents`` different texts at most, with some of every language in lang.

    Rows without text or lang are ignored, and so are texts without letters.
    Each language gives the texts with the lowest hashes, so the sample doesn't
    depend on the order of rows or on how often a text is repeated.
    """
    rows = labelled.filter("text is not null and lang is not null").filter(F.col("text").rlike(r"\p{L}")).select(
        "lang", "text", F.xxhash64("text").alias("h"))
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")).collect()}
    if not counts:
        return fit([], [])
    places = _places(counts, documents)
    # Counts are estimates, so half as many texts again are fetched, and all of a language with few.
    bounds = [(lang, min(2 ** 63 - 1, int(2 ** 64 * (1.5 * n + 50) / counts[lang]) - 2 ** 63)) for lang, n in places.items()]
    lowest = F.broadcast(labelled.sparkSession.createDataFrame(bounds, "lang string, most long"))
    found = rows.join(lowest, "lang").filter("h <= most").groupBy("lang", "h").agg(F.min("text").alias("text")).collect()
    texts, languages = [], []
    for r in sorted(found, key=lambda r: (r.lang, r.h)):
        if places[r.lang]:
            places[r.lang] -= 1
            texts.append(r.text)
            languages.append(r.lang)
    return fit(texts, languages)


@dataclass
class Spans:
    """Spans of several texts in a row: each one's text, characters, language, words, and sum of their probabilities."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    language: np.ndarray
    words: np.ndarray
    weight: np.ndarray


class Labeller:
    """Languages of the words of whole texts."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._clear()

    def _clear(self) -> None:
        self._rows: dict[str, int] = {}
        self._scores = np.zeros((0, len(self.model.languages)))

    def _probabilities(self, lists: list[list[str]], counts: np.ndarray) -> np.ndarray:
        """A row per word, all texts in a row."""
        if len(self._rows) > MOST_WORDS:
            self._clear()
        if new := list(set().union(*lists).difference(self._rows)):
            self._rows.update(zip(new, range(len(self._rows), len(self._rows) + len(new))))
            self._scores = np.concatenate([self._scores, [self.model.weights[features(w)].sum(axis=0) for w in new]])
        chains = -(-counts // CHAIN)
        owner = np.repeat(np.arange(len(lists)), chains)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(chains) - chains, chains)
        lengths = np.minimum(CHAIN, counts[owner] - number * CHAIN)
        inside = np.arange(CHAIN) < lengths[:, None]
        scores = np.zeros((len(owner), CHAIN, len(self.model.languages)))
        used = np.fromiter(map(self._rows.__getitem__, chain.from_iterable(lists)), np.int64, int(counts.sum()))
        scores[inside] = self._scores[used]
        return forward_backward(scores, self.model.changes, lengths, count_changes=False)[0][inside]

    def spans(self, texts: list[str]) -> Spans:
        """The spans of each text in order; none where a text has no letters."""
        texts = [lowered(t) for t in texts]
        lists = [WORDS.findall(t) for t in texts]
        counts = np.array([len(words) for words in lists], np.int64)
        if not counts.sum():
            return Spans(*[np.zeros(0, np.int64)] * 5, np.zeros(0))
        likely = self._probabilities(lists, counts)
        language, owner = likely.argmax(axis=1), np.repeat(np.arange(len(texts)), counts)
        first = np.flatnonzero(np.r_[True, (language[1:] != language[:-1]) | (owner[1:] != owner[:-1])])
        behind = np.r_[first[1:], len(owner)]
        start, end = np.empty(len(first), np.int64), np.empty(len(first), np.int64)
        bounds = np.searchsorted(owner[first], np.arange(len(texts) + 1))
        before = np.cumsum(counts) - counts
        for i in np.flatnonzero(counts).tolist():
            text, own = texts[i], slice(bounds[i], bounds[i + 1])
            if bounds[i + 1] - bounds[i] == 1:
                start[own], end[own] = WORDS.search(text).start(), text.rindex(lists[i][-1]) + len(lists[i][-1])
            else:
                places = np.array([m.span() for m in WORDS.finditer(text)])
                start[own], end[own] = places[first[own] - before[i], 0], places[behind[own] - before[i] - 1, 1]
        return Spans(owner[first], start, end, language[first], behind - first, np.add.reduceat(likely.max(axis=1), first))

    def weigh(self, spans: Spans, count: int) -> np.ndarray:
        """Each language's share of each of ``count`` texts, by its spans; zeros where a text has none."""
        result = np.zeros((count, len(self.model.languages)))
        np.add.at(result, (spans.text, spans.language), spans.weight)
        return result / np.maximum(np.bincount(spans.text, spans.words, count), 1)[:, None]

    def shares(self, texts: list[str]) -> np.ndarray:
        """A row per text with the share of each language."""
        return self.weigh(self.spans(texts), len(texts))


def _labelled(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller, names = Labeller(model), np.array(model.languages, object)
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for first, texts in text_slices(batch.column("text")):
                spans = labeller.spans(texts)
                shares = labeller.weigh(spans, len(texts))
                best = shares.max(axis=1)
                parts = pa.StructArray.from_arrays(
                    [pa.array(spans.start, pa.int32()), pa.array(spans.end, pa.int32()), pa.array(names[spans.language], pa.string()),
                     pa.array(np.clip(spans.weight / spans.words, 0, 1))], ["start", "end", "lang", "score"])
                bounds = np.searchsorted(spans.text, np.arange(len(texts) + 1)).astype(np.int32)
                own = table.slice(first, len(texts)).drop_columns("text")
                own = own.append_column("spans", pa.ListArray.from_arrays(pa.array(bounds), parts))
                own = own.append_column("lang_pred", pa.array(np.where(best > 0, names[shares.argmax(axis=1)], UNKNOWN), pa.string()))
                own = own.append_column("score", pa.array(np.clip(best, 0, 1)))
                yield from own.append_column("sure", pa.array(np.clip(shares.sum(axis=1), 0, 1))).to_batches()
    return run


LABELS = "spans array<struct<start:int,end:int,lang:string,score:double>>, lang_pred string, score double, sure double"


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, spans, lang_pred, score and sure.

    ``spans`` are the runs of words in one language: the characters from
    ``start`` up to ``end``, counted from 0, and the mean probability of the
    words. ``lang_pred`` is the language with most of the text (``und`` for a
    null text or one without letters), and ``score`` its share: the sum of its
    words' probabilities by the number of all words. ``sure`` is the mean
    probability of all words' own languages, however many languages they have.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_labelled(model), f"doc_id long, {LABELS}")


def in_a_language(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The rows whose words belong to the model's languages, one or several, with their own columns.

    ``least`` is the mean probability that the words' own languages need. A
    model that learned no language rejects only texts without letters.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), "text")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, {LABELS}"
    return rows.mapInArrow(_labelled(model), schema).filter((F.col("sure") > 0) & (F.col("sure") >= least)).select("row.*")
