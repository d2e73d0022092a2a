"""Language identification on made-up languages with their own letter habits."""

import random

import corpus_pipeline
import numpy as np
from marketpulse.llm import language
from pyspark.sql import functions as F

SYLLABLES = {"aa": ["tion", "the", "er", "ing", "wh"], "bb": ["eau", "que", "ai", "ment", "ou"], "cc": ["keit", "sch", "ung", "zu", "ge"]}


def text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


def test_held_out_texts_and_switches(spark, docs, no_docs):
    rng = random.Random(8)
    rows = [(text(rng, lang, rng.randrange(5, 60)), lang) for _ in range(80) for lang in SYLLABLES]
    model = language.fit_on(spark.createDataFrame(rows, "text string, lang string"), 200)
    fresh = [(i, text(rng, lang, 90), lang) for i, lang in enumerate(list(SYLLABLES) * 20)]
    got = language.identify(spark.createDataFrame(fresh, "doc_id long, text string, lang string"), model).collect()
    assert all(r.lang_pred == fresh[r.doc_id][2] and 0.9 < r.score <= 1 for r in got)
    mixed = language.Labeller(model).shares([text(rng, "aa", 50) + " " + text(rng, "bb", 50)])[0]
    assert abs(mixed[0] - 0.5) < 0.1 and abs(mixed[1] - 0.5) < 0.1
    odd = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert len(odd) == docs.select("doc_id").distinct().count()
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (0, 1, 2))
    kept = language.in_a_language(docs, model, 0)
    assert kept.columns == docs.columns and kept.filter("doc_id < 3").count() == 0
    assert language.identify(no_docs, model).count() == 0
    assert language.fit_on(no_docs).languages == ["und"]


def test_copies_and_rare_languages_in_the_sample(spark):
    rng = random.Random(10)
    copied = text(rng, "aa", 30)
    rows = [(copied, "aa")] * 3000 + [(text(rng, "aa", 30), "aa") for _ in range(3000)]
    rows += [(text(rng, "bb", 30), "bb") for _ in range(40)] + [(text(rng, "cc", 30), "cc") for _ in range(2)]
    model = language.fit_on(spark.createDataFrame(rows, "text string, lang string").repartition(4), 100)
    assert model.languages == ["aa", "bb", "cc"]
    fresh = [(i, text(rng, lang, 60), lang) for i, lang in enumerate(list(SYLLABLES) * 20)]
    got = language.identify(spark.createDataFrame(fresh, "doc_id long, text string, lang string"), model).collect()
    assert all(r.lang_pred == fresh[r.doc_id][2] for r in got)


def test_sample_has_different_texts(spark, monkeypatch):
    rows = [(f"text {'x' * (i % 300)}", "aa") for i in range(9000)] + [("other", "bb")] * 500
    monkeypatch.setattr(language, "fit", lambda texts, languages: list(zip(texts, languages)))
    sample = language.fit_on(spark.createDataFrame(rows, "text string, lang string"), 100)
    assert len(sample) == len(set(sample)) == 100 and ("other", "bb") in sample


def test_spans_of_mixed_texts(spark):
    rng = random.Random(11)
    rows = [(text(rng, lang, 40), lang) for _ in range(60) for lang in SYLLABLES]
    model = language.fit_on(spark.createDataFrame(rows, "text string, lang string"))
    parts = [text(rng, lang, 70) for lang in ("aa", "cc", "bb")]
    mixed = "\u0130 1. " + " -- ".join(parts) + "!?"
    texts = [(0, mixed), (1, f"({parts[1]}) 7"), (2, "12 + 3"), (3, None)]
    got = {r.doc_id: r for r in language.identify(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert [s.lang for s in got[0].spans] == ["aa", "cc", "bb"]
    assert [mixed[s.start:s.end] for s in got[0].spans] == ["\u0130 1. " + parts[0], *parts[1:]]
    assert [(s.start, s.end, s.lang) for s in got[1].spans] == [(1, 1 + len(parts[1]), "cc")]
    assert abs(got[1].score - got[1].spans[0].score) < 1e-9
    assert got[2].spans == got[3].spans == []


def test_evenly_mixed_texts_stay(spark):
    rng = random.Random(12)
    rows = [(text(rng, lang, 40), lang) for _ in range(60) for lang in SYLLABLES]
    model = language.fit_on(spark.createDataFrame(rows, "text string, lang string"))
    mixed = [(i, " ".join(text(rng, lang, 40) for lang in langs)) for i, langs in enumerate([("aa", "bb"), ("bb", "cc"), ("cc", "aa", "bb")])]
    unknown = (3, "сегодня хорошая погода мы идем гулять в парк а потом вернемся домой ужинать и читать книги")
    docs = spark.createDataFrame([*mixed, unknown], "doc_id long, text string")
    assert sorted(r.doc_id for r in language.in_a_language(docs, model).collect()) == [0, 1, 2]


def test_unlabelled_texts_stay(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.language_id(spark, unlabelled, "")
    letters = unlabelled.filter(F.col("text").rlike(r"\p{L}"))
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, letters.collect()))


def test_forward_backward_equals_summing_all_paths():
    rng = np.random.default_rng(9)
    scores, changes = rng.normal(size=(1, 4, 3)), rng.normal(size=(3, 3))
    total, want = 0.0, np.zeros((4, 3))
    for path in np.ndindex(3, 3, 3, 3):
        weight = np.exp(sum(scores[0, t, s] for t, s in enumerate(path)) + sum(changes[a, b] for a, b in zip(path, path[1:])))
        total += weight
        for t, s in enumerate(path):
            want[t, s] += weight
    padded = np.concatenate([scores, rng.normal(size=(1, 2, 3))], axis=1)
    for given in (scores, padded):
        got, _ = language.forward_backward(given, changes, np.array([4]))
        assert np.allclose(got[0, :4], want / total)


def test_number_signs_are_no_letters():
    assert language.words_of("\u00bd \u00b2 \u2460 \u2167 12 _ x\u00b2y \u00e9t\u00e9 \u4e00") == ["x", "y", "\u00e9t\u00e9", "\u4e00"]
