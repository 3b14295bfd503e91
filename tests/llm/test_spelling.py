"""Word counts, near words and their forms against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from datedim.llm.spelling import count_words, near_words, spelling_variants
from pyspark.sql import functions as F
from tests.llm.conftest import texts_of


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def vocabulary() -> dict[str, int]:
    """Invented words over few letters, so that many are near each other, and a very long one."""
    rng = random.Random(5)
    words = {"".join(rng.choice("aabçz") for _ in range(rng.randint(1, 9))) for _ in range(500)}
    words |= {"é" * 3000, "é" * 3001, "é" * 1500 + "x" + "é" * 1499}
    return {w: rng.choice([2, 3, 20, 30, 200, 4000]) for w in words}


def frame_of(spark, words: dict[str, int]):
    return spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)


@pytest.mark.parametrize("symbols", [2, 12])
def test_near_words_are_all_pairs_one_letter_apart(spark, vocabulary, symbols):
    found = [(r["word"], r["near"]) for r in near_words(frame_of(spark, vocabulary), symbols).collect()]
    expected = {(a, b) for a in vocabulary for b in vocabulary if abs(len(a) - len(b)) < 2 and one_apart(a, b)}
    assert len(found) == len(set(found)) and set(found) == expected


def test_forms_and_roots(spark, vocabulary):
    near = {a: [b for b in vocabulary if abs(len(a) - len(b)) < 2 and one_apart(a, b)] for a in vocabulary}
    best = {a: min(others, key=lambda w: (-vocabulary[w], w)) for a, others in near.items() if others}
    form = {a: b for a, b in best.items() if vocabulary[b] >= 10 * vocabulary[a]}
    rows = spelling_variants(frame_of(spark, vocabulary)).collect()
    assert len(rows) == len(vocabulary)
    for row in rows:
        root = word = row["word"]
        while root in form:
            root = form[root]
        assert row.asDict() == {"word": word, "form": form.get(word), "root": root, "n": vocabulary[word],
                                "n_near": len(near[word]), "form_n": vocabulary.get(form.get(word))}
    assert any(r["form"] and r["form"] != r["root"] for r in rows)


def test_counts(odd_documents):
    expected = Counter()
    for text in texts_of(odd_documents).values():
        expected.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", text))
    found = {r["word"]: r["n"] for r in count_words(odd_documents, least_letters=2, least_count=2).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 2 and n >= 2}


def test_words_may_be_replaced_when_read(spark):
    texts = spark.createDataFrame([(1, "colour color"), (2, "colour")], "doc_id long, text string")
    found = count_words(texts, 1, 1, read=lambda key, word: word.replace("ou", "o") if key == 1 else word)
    assert {r["word"]: r["n"] for r in found.collect()} == {"color": 2, "colour": 1}


def test_empty_inputs(spark, no_documents):
    assert spelling_variants(count_words(no_documents)).count() == 0
    alone = spelling_variants(spark.createDataFrame([("alone", 3)], "word string, n int")).first()
    assert tuple(alone) == ("alone", None, "alone", 3, 0, None)


def test_forms_must_be_more_frequent(spark):
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([("word", 3)], "word string, n long").where(F.lit(True)), times=1)
