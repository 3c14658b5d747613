"""Small made-up tables with odd rows, for all operators on text."""

from __future__ import annotations

import os
import random

import pytest

#: Documents made up for the tests: nulls, empty and blank texts, repeated rows, long texts, signs of many scripts.
TEXTS = [
    None, "", " ", "\n\t ", "a", "The cat sat on the mat.", "THE CAT sat on the mat.", "the cat sat on the mat.", "é É ß ǅ",
    "don't  stop\n\nnow!!! 12345 67,8", "漢字かな混じり文 한국어 😀👩‍👩‍👧", "<|endoftext|> <s> </s>", "x" * 3000, "ab " * 4000, "\x1c\x85\xa0　z",
]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    random.seed(11)
    words = ["".join(random.choice("etaoinshr") for _ in range(random.randint(1, 9))) for _ in range(300)]
    texts = TEXTS + [" ".join(random.choices(words, k=random.randint(1, 400))) for _ in range(60)]
    near = texts[-1].split()
    near[3] = "changed"
    texts += [texts[-1], " ".join(near), texts[-2].upper()]
    # Columns with names that the operators use themselves must not get in their way.
    return [(i * 3, t, "left", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, id string, fingerprint int")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("doc_id < 0")


@pytest.fixture(scope="session")
def texts(rows) -> dict[int, str]:
    return {r[0]: r[1] or "" for r in rows}


@pytest.fixture(scope="session")
def tokenizer_folder() -> str:
    return os.environ["TOKENIZER_DIR"]
