"""Ids by chunks equal the library's ids of whole texts."""

import os
import random
import tracemalloc

from marketpulse.llm.encoding import ChunkEncoder, library_encoder
from tokenizers import Tokenizer


def test_chunks_give_the_ids_of_whole_texts(texts, tokenizer_dir):
    rng = random.Random(3)
    parts = ["a", "The", "'s", "12", "é", "e\u0301", "Σ", "İ", "漢", "🙂", "!", "<|endoftext|>", " ", "  ", "\n", "\t", "\x1c", "\x1f",
             "\x85", "\u00a0", "\u3000", "\u200b", "\u0000", "...", "_"]
    made = [t or "" for t in texts] + ["".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(4000)]
    for name, spaced in (("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)):
        tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, name))
        ids, counts = library_encoder(tokenizer.to_str(), spaced).encode(made)
        at = 0
        for text, n in zip(made, counts):
            assert ids[at:at + n].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
            at += n


def test_words_in_other_case_are_looked_up_once():
    asked = []

    def encode_chunks(chunks):
        asked.extend(chunks)
        return [[len(c)] for c in chunks]

    ids, counts = ChunkEncoder(encode_chunks, spaced=False).encode(["Word word, WORD", "", "<|WORD|> word"])
    assert sorted(asked) == [",", "<|WORD|>", "word"]
    assert (ids.tolist(), counts.tolist()) == ([4, 4, 1, 4, 8, 4], [4, 0, 2])


def test_many_different_words_take_little_memory():
    encoder = ChunkEncoder(lambda chunks: [[1]] * len(chunks), spaced=True)
    tracemalloc.start()
    try:
        for first in range(0, 600_000, 20_000):
            encoder.encode([" ".join(f"word{i}" for i in range(first, first + 20_000))])
        held, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert held < 50_000_000
