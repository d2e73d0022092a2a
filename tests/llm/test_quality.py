"""Quality measures against plain Python, and the rows that stay."""

import re
from collections import Counter

from marketpulse.llm import quality

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_measures(docs, no_docs):
    text_of = {r.doc_id: r.text for r in docs.collect()}
    rows = quality.quality_report(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        want = plain(text_of[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)
    assert quality.quality_report(no_docs).count() == 0


def test_clean_text_stays_and_junk_goes(spark):
    clean = "The cat and the dog went to a house by the river, and it was warm in there for them all day."
    made = [clean, clean.replace(" ", "### "), "lorem ipsum dolor sit amet " * 1 + "consectetur " * 20, None, clean.upper()]
    docs = spark.createDataFrame([(t, i, 0, True) for i, t in enumerate(made)], "text string, id long, n_words int, kept boolean")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.id for r in kept.collect()) == [0, 4]


def test_a_filter_on_the_verdict_computes_no_measure_twice(docs):
    """Measures repeated below a filter would make the plan many times as long, and the query never end."""
    def length(rows):
        return len(rows._jdf.queryExecution().optimizedPlan().toString())

    report = quality.quality_report(docs)
    assert length(report.where("kept")) < 1.2 * length(report)
    assert report.where("kept").count() == sum(r.kept for r in report.collect())
