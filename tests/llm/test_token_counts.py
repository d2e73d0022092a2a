"""Token counts against encoding every whole text."""

import os
import random

from marketpulse.llm import token_counts
from sentencepiece import SentencePieceProcessor


def model(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_counts_equal_whole_texts(spark, texts, tokenizer_dir, monkeypatch):
    monkeypatch.setattr(token_counts, "FREQUENT", 5)
    monkeypatch.setattr(token_counts, "MOST_HELD", 20)
    rng = random.Random(6)
    made = texts + ["".join(rng.choices("aei thnou \n\t▁  é漢🙂12.", k=50)) for _ in range(300)]
    processor = SentencePieceProcessor(model_proto=model(tokenizer_dir))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(made)], "doc_id long, text string, n string").repartition(4)
    got = token_counts.count_tokens(docs, model(tokenizer_dir)).collect()
    assert len(got) == len(made)
    for r in got:
        text = made[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(processor.encode(text))), repr(text)


def test_odd_tables(docs, no_docs, tokenizer_dir):
    assert token_counts.count_tokens(docs, model(tokenizer_dir)).count() == docs.count()
    assert token_counts.count_tokens(no_docs, model(tokenizer_dir)).count() == 0
