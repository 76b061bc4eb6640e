"""Small document tables, made up for the tests, with the rows that operators must survive."""

from __future__ import annotations

import os

import pytest

# Made up: text, null and blank texts, a repeated row, a repeated id and a missing one.
ODD_DOCUMENTS = [
    (1, "One two three four five six seven eight nine ten eleven twelve."),
    (2, None),
    (3, ""),
    (4, " \t\n "),
    (5, "one two"),
    (5, "one two"),
    (6, "Größe über alles \U0001f389 \x01 naïve   spaces\n\n and  </s> marks"),
    (6, "another text of the same id"),
    (None, "a text without an id"),
    (7, "word " * 30_000),
    (8, "x" * 50_000),
]


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd rows with columns whose names operators use for their own results."""
    rows = [(i, text, "x", "y") for i, text in ODD_DOCUMENTS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string, block string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
