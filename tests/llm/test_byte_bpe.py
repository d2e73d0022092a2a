"""Byte-level BPE against the tiktoken library, and back to the text."""

import hashlib
import os
import random

import pytest
import tiktoken
from marketpulse.llm import byte_bpe


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def ranks(request, tokenizer_dir):
    with open(os.path.join(tokenizer_dir, request.param), encoding="ascii") as f:
        return byte_bpe.read_ranks(f.read())


def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(ranks)}, special_tokens={})


def test_ids_and_texts(spark, texts, ranks):
    rng = random.Random(5)
    letters = "abcdeéèthinoqu 漢字🙂'!,\n"
    made = texts + ["".join(rng.choices(letters, k=60)) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    encoded = byte_bpe.encode(docs, ranks)
    own = library(ranks)
    for r in encoded.collect():
        text = made[r.doc_id] or ""
        assert r.ids == own.encode_ordinary(text)
        assert r.starts == own.decode_with_offsets(r.ids)[1]
        assert "".join(byte_bpe.text_stream(r.ids, ranks)) == text
    decoded = byte_bpe.decode(encoded, ranks)
    for r in byte_bpe.round_trip_digests(decoded).collect():
        text = made[r.doc_id] or ""
        ids = own.encode_ordinary(text)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_odd_tables(docs, no_docs, ranks):
    assert byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).count() == docs.count()
    assert byte_bpe.encode(no_docs, ranks).count() == 0
