"""Small tables of documents, and a tokenizer folder from TOKENIZER_DIR."""

from __future__ import annotations

import os

import pytest

SCHEMA = "text string, doc_id long, lang string, n_words long, piece string"

#: Made up for the tests: nulls, blanks, repeated lines, an odd separator and a long text.
TEXTS = [
    None, "", " ", "word", "two  words", "two words", "two\twords", " two words", "Ünï côdé 漢字 🙂 e\u0301",
    "a\x1cb \x85 c\u00a0d\n\n  e", "<|endoftext|> is text", "x" * 5000, "It's 12,345 o'clock\r\n\r\n   \t ",
    "same line\nsame line\n\nsame line", "the cat and the dog " * 400,
]


@pytest.fixture(scope="session")
def texts():
    return TEXTS


@pytest.fixture(scope="session")
def docs(spark):
    """One row per text, a repeated row, a row without a number, and columns whose names operators use."""
    rows = [(t, i, "en", i, "p") for i, t in enumerate(TEXTS)]
    rows += [rows[5], ("two words", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
