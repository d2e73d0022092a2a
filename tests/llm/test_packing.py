"""Packing: whole documents, sequences without gaps, and close to the fewest possible."""

import math
import os
from collections import defaultdict

import numpy as np
import pytest
from marketpulse.llm import packing
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def tokenizer_json(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def check(docs, tokenizer_json, capacity):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    want = defaultdict(list)
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        want[r.doc_id].append(ids)
    got = packing.pack(docs, tokenizer_json, 2, capacity).collect()
    places, total = defaultdict(list), 0
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
        total += r.length
        assert any(r.length and ids[r.start:r.start + r.length].tobytes() == r.ids for ids in want[r.doc_id])
        assert r.length == capacity or r.piece == 0
    assert total == sum(len(ids) for own in want.values() for ids in own)
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    return len(places), math.ceil(total / capacity)


def test_pieces_fill_sequences(docs, tokenizer_json):
    check(docs, tokenizer_json, 1024)
    check(docs, tokenizer_json, 7)


def test_few_sequences(spark, tokenizer_json, monkeypatch):
    monkeypatch.setattr(packing, "MARGINS", (0, 2, 8))
    rows = [(i, "word " * (1 + i * 37 % 60)) for i in range(600)]
    used, least = check(spark.createDataFrame(rows, "doc_id long, text string").repartition(6), tokenizer_json, 64)
    assert used <= 1.05 * least + 1


def test_empty_table(no_docs, tokenizer_json):
    assert packing.pack(no_docs, tokenizer_json, 2).count() == 0
