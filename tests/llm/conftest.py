import os

import pytest

from urbanflow.llm.common import read_table

# Texts made up for the tests: odd white space, other scripts, special strings, very long pieces.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "  two  spaces \n\n and\ttabs \r\n end ", "<|endoftext|> x<|endoftext|>", "naïve café 你好 \U0001f600\U0001f600",
    "x" * 5000, "ab" * 3000 + " tail", "it's we'll 1234 56,78 ... !!", " non breaking   line", "nul\0 byte \0", "end \n x", "a \x1c b \x85 c",
    "Same line again and again, long enough to count here.\n" * 50,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """One row per odd text, with a repeated row and columns whose names operators also use."""
    rows = [(i, text, "en" if i % 2 else None, None if i % 3 == 0 else f"s{i % 3}", i) for i, text in enumerate(ODD_TEXTS)]
    rows.append(rows[9])
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row long")


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.01"), "documents").cache()


@pytest.fixture(scope="session")
def texts(documents):
    return {r["doc_id"]: r["text"] or "" for r in documents.select("doc_id", "text").collect()}


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
