"""Token files: codes that round-trip, and stores that give back every document."""

import os
import zlib

import numpy as np
import pytest
from marketpulse.llm import token_files
from tokenizers import Tokenizer


def test_code_lengths_are_complete_and_best():
    rng = np.random.default_rng(2)
    for counts in ([5], [1, 1], [0, 3, 0, 9, 1], (1e6 / np.arange(1, 3000) ** 1.2).astype(int), 2 ** np.arange(40)):
        counts = np.array(counts)
        lengths = token_files.code_lengths(counts)
        assert ((lengths > 0) == (counts > 0)).all() and lengths.max() <= token_files.LONGEST_CODE
        if (counts > 0).sum() > 1:
            assert sum(2.0 ** -int(x) for x in lengths if x) == 1
    # Without a limit in reach the cost is that of plain Huffman coding.
    import heapq
    counts = rng.integers(1, 50, 200)
    heap, cost = counts.tolist(), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    assert (token_files.code_lengths(counts) * counts).sum() == cost


def test_codes_round_trip():
    rng = np.random.default_rng(4)
    for size in (1, 63, 64, 65, 128, 5001):
        ids = np.minimum(rng.zipf(1.3, size), 30_000).astype(np.uint32)
        lengths = token_files.code_lengths(np.bincount(ids))
        bits, marks = token_files.encode_ids(ids, lengths, token_files.canonical_codes(lengths))
        assert (token_files.decode_ids(bits, marks, size, token_files.decoding_table(lengths)) == ids).all()


@pytest.fixture(scope="module")
def tokenizer_json(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_store_gives_back_every_document(spark, docs, tokenizer_json, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 50)
    token_files.write_tokens(token_files.token_ids(docs, tokenizer_json, 1), f"{scratch}/store")
    got = token_files.token_digests(token_files.read_tokens(spark, f"{scratch}/store")).collect()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    want = []
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((r.doc_id is not None, r.doc_id or 0, len(ids), zlib.crc32(ids.tobytes())))
    got.sort(key=lambda r: r.start)
    assert [(r.doc_id is not None, r.doc_id or 0, r.n_tokens, r.ids_crc32) for r in got] == sorted(want)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]


def test_empty_table(spark, no_docs, tokenizer_json, scratch):
    token_files.write_tokens(token_files.token_ids(no_docs, tokenizer_json, 1), f"{scratch}/store")
    assert token_files.read_tokens(spark, f"{scratch}/store").count() == 0
