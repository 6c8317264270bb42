"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import os

import pytest

from marketlens.llm.storage import Scratch

# Made-up texts: null, empty, blank, tiny, repeated, other scripts, odd white space, one long word.
TEXTS = [
    None, "", "   \n\t \n", "one", "two words", "The Quick brown fox jumps over the lazy dog\nthe quick brown fox jumps over the lazy dog",
    "The Quick brown fox jumps over the lazy dog\nthe quick brown fox jumps over the lazy dog", "été à Köln – 東京 🙂  double  spaces nbsp \r\n end ",
    "x" * 30_000, "<|endoftext|> is plain text here\n\n\n  indented\n", " ".join(f"w{i % 97}" for i in range(6000)),
    "A shared line of text\nown line number one", "own line number two\n  a SHARED line of text  ", "a\nb\na\nb",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Each text once, ids out of order, a repeated row, and extra columns whose names operators use themselves."""
    rows = [((i * 5) % 14, text, "en" if i % 2 else None, "x", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lang string, ids string, count int")


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")


@pytest.fixture
def scratch(spark):
    return Scratch(spark, "llm-tests")


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
