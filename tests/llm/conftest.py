import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    """Folder of tokenizer files (from TOKENIZER_DIR)."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls, empty and long texts, repeated rows and columns whose names clash. All are made up for the tests."""
    texts = ["", None, " \t\n", "one", "Hello, World!  Twice  spaced.", "<|endoftext|> in the text", "é" * 300, "a b " * 30_000,
             "No letters: 123 ... !!", "same text here " * 20, "same text here " * 20, "tab\tand\x0bfeed\x0c\r\nend \x1c x\x85y"]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 4 else None, i, 1.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int, score double, `key` string")
