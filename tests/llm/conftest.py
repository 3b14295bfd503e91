from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

#: Invented rows: empty, blank, very long, repeated and non-Latin texts, and special strings.
ODD_TEXTS = [None, "", "   \n\t ", "It's we'll DON'T 'twas", "a" * 5000, "word " * 4000, "tie", "tie", "Ünï ©ode 中文 ١٢٣ é İΣ",
             "x<|endoftext|>y <|startoftext|>", "\x1c\x85   b", "🙂👍🏽 ok", "1 22 333", "tail "]


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts with columns whose names clash with those that operators use."""
    rng = random.Random(7)
    mixed = ["".join(rng.choice("ab 'stre\nÉ9.,!ll中 ") for _ in range(rng.randint(1, 40))) for _ in range(300)]
    rows = [(i, t, "x", 1, 2.0) for i, t in enumerate(ODD_TEXTS + mixed)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, length int, score double").repartition(4)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def documents(spark, small):
    return spark.read.parquet(f"{small}/documents.parquet")


def texts_of(frame) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in frame.select("doc_id", "text").collect()}
