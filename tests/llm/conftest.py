"""Small made-up documents for the corpus operators, odd rows included."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from llm_rows import frame, words

@pytest.fixture(scope="session")
def odd_rows():
    long_text = words(1, 30_000)
    return [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, " \t\n", None, "a"),
        (4, "Ab  c\nd", "en", "b"),
        (5, "ab c d", "en", "b"),
        (6, "Abcd", "en", None),
        (7, long_text, "de", "b"),
        (8, long_text + " end", "de", "c"),
        (9, "1 2 3 !!", None, "c"),
        (10, "É́ naïve <|endoftext|> don't  x\x85y 日本 😀", "fr", "c"),
        (11, "one two three four", "en", "c"),
        (11, "one two three four", "en", "c"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return frame(spark, odd_rows).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return frame(spark, [])


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
