"""Exact duplicates against grouping in plain Python."""

import hashlib
import re

import numpy as np
from marketpulse.llm import exact_dedup


def normal(text):
    return re.sub("[\x20\x09-\x0D]+", " ", text or "")


def test_copies_match_plain_grouping(docs):
    rows = docs.collect()
    groups = {}
    for r in rows:
        groups.setdefault(normal(r.text), []).append(r.doc_id)
    got = exact_dedup.copy_report(docs).collect()
    assert len(got) == len(rows)
    text_of = {r.doc_id: r.text for r in rows}
    for r in got:
        own = groups[normal(text_of[r.doc_id])]
        keep = min(i for i in own if i is not None)
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(own), r.doc_id == keep)
        assert r.text_sha256 == hashlib.sha256(normal(text_of[r.doc_id]).encode()).hexdigest()


def test_rows_that_stay_keep_their_columns(docs):
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns
    texts = [normal(r.text) for r in kept.collect()]
    assert sorted(texts) == sorted({normal(r.text) for r in docs.collect()})


def test_empty_table(no_docs):
    assert exact_dedup.copy_report(no_docs).count() == 0
    assert exact_dedup.without_copies(no_docs).count() == 0


def test_rice_codes_round_trip():
    rng = np.random.default_rng(1)
    for size, top in ((1, 1), (1, 10**6), (1000, 1200), (5000, 10**9)):
        values = np.sort(rng.choice(top, size, replace=False)) if top < 10**7 else np.unique(rng.integers(0, top, size))
        for shift in (0, 3, 12) if top < 10**7 else (17,):
            assert (exact_dedup.rice_decode(*exact_dedup.rice_encode(values, shift), len(values), shift) == values).all()


def test_suspects_found_by_chance_are_not_copies(spark):
    """With one place per hash range every document is a suspect; only equal texts stay together."""
    docs = spark.createDataFrame([(i, f"text {i % 40}") for i in range(200)], "doc_id long, text string")
    got = exact_dedup.copies(docs).collect()
    assert all(r.keep_id == r.doc_id % 40 and r.group_size == 5 for r in got)


def test_rows_without_a_number(spark):
    """A copy without a number goes where a numbered one stays; of several such rows one stays."""
    rows = [(1, "a b"), (None, "a  b"), (None, "c"), (None, "c"), (2, "d"), (2, "d")]
    kept = exact_dedup.without_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, kept.collect())) == ["Row(doc_id=1, text='a b')", "Row(doc_id=2, text='d')", "Row(doc_id=None, text='c')"]


def test_repeated_numbers_with_other_texts(spark):
    rows = [(1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, "c")]
    got = exact_dedup.copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == [(1, 1, 2), (1, 1, 2), (2, 1, 2), (2, 1, 2), (3, 3, 1)]
