"""Vector search and exact duplicates against plain Python."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from datedim.llm.exact_dedup import find_exact_duplicates
from datedim.llm.topk_search import top_inner_products
from tests.llm.conftest import texts_of


def best_by_force(rows, asks, k):
    usable = {i: [math.floor(256 * float(x)) for x in v] for i, v in rows
              if v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in filter(asks, usable):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v, strict=True)), i) for i, v in usable.items()
                        if i != q and len(v) == len(usable[q]))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_search_of_embeddings(spark, small):
    vectors = spark.read.parquet(f"{small}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    found = top_inner_products(vectors, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == best_by_force(rows, lambda i: i % 50 == 0, 5)


@pytest.mark.parametrize("chunk", [7, 16_384])
def test_search_with_odd_vectors(spark, chunk, monkeypatch):
    monkeypatch.setattr("datedim.llm.topk_search.CHUNK", chunk)
    monkeypatch.setattr("datedim.llm.topk_search.QUERIES", chunk)
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-2, 3, 3).astype(float).tolist()) for i in range(200)]  # many equal scores
    rows += [(300, None), (301, []), (302, [1.0, None, 2.0]), (303, [math.nan, 1.0, 1.0]), (304, [math.inf, 0.0, 0.0]),
             (305, [1.0, 2.0]), (306, [3.0, -1.0]), (307, [1e12, 1e12, -1e12][:3])]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, id int")
    expected = best_by_force(rows[:-1], lambda i: i % 3 == 0, 5)
    found = top_inner_products(vectors.where("vec_id != 307"), F.col("vec_id") % 3 == 0)
    assert sorted(map(tuple, found.collect())) == expected
    assert top_inner_products(vectors.limit(0), F.lit(True)).collect() == []


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(spark, odd_documents, documents, keep):
    for frame in (odd_documents, documents):
        texts, groups = texts_of(frame), {}
        for i, t in texts.items():
            groups.setdefault(t, []).append(i)
        choose = min if keep == "smallest" else max
        expected = {i: (choose(groups[t]), len(groups[t]), i == choose(groups[t]), hashlib.sha256(t.encode()).hexdigest())
                    for i, t in texts.items()}
        found = {r.doc_id: tuple(r)[1:] for r in find_exact_duplicates(frame, keep=keep).collect()}
        assert found == expected


def test_texts_that_share_a_hash_stay_apart(spark, monkeypatch):
    md5 = F.md5
    monkeypatch.setattr("datedim.llm.exact_dedup.F.md5", lambda c: md5(F.substring(c, 1, 1)))
    rows = [(1, "ab"), (2, "ac"), (3, "ab"), (4, "b"), (5, "ac"), (6, "ad")]
    found = find_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == {
        1: (1, 2), 3: (1, 2), 2: (2, 2), 5: (2, 2), 4: (4, 1), 6: (6, 1)}


def test_no_exact_duplicates_without_documents(no_documents):
    assert find_exact_duplicates(no_documents).collect() == []
