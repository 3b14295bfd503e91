"""The pipeline's stages on test tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import texts_of
from tests.llm.test_near_duplicates import shingles_of


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    texts = texts_of(docs)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.schema == docs.schema
        assert kept.exceptAll(docs).count() == 0
        assert 0.5 * docs.count() < kept.count() <= docs.count()
        docs = kept.cache()
    left = texts_of(docs)
    assert all(any(c.isalpha() for c in t) for t in left.values())
    assert len(set(left.values())) == len(left)
    sets = [shingles_of(t, 5) for t in left.values()]
    assert not any(100 * len(a & b) >= 80 * len(a | b) for i, a in enumerate(sets) for b in sets[:i])
    dropped_copies = [i for i, t in texts.items() if i not in left and t in left.values()]
    assert all(min(k for k in left if left[k] == texts[i]) < i for i in dropped_copies)


def test_language_stage_without_labelled_documents(spark, documents):
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    kept = texts_of(corpus_pipeline.drop_without_language(spark, unlabelled, ""))
    assert kept == {i: t for i, t in texts_of(documents).items() if any(c.isalpha() for c in t)}


def test_language_stage_drops_what_no_language_fits(spark, documents):
    # Invented rows: letters in random order from a script that no labelled document uses, and a short English text.
    rng = random.Random(5)
    noise = ["".join(rng.choices("კლმნოპჟრსტ ", k=4_000)) for _ in range(50)]
    rows = [(10**9 + i, t) for i, t in enumerate([*noise, "The river and the other one."])]
    docs = documents.select("doc_id", "text", "lang").unionByName(
        spark.createDataFrame(rows, "doc_id long, text string"), allowMissingColumns=True)
    kept = texts_of(corpus_pipeline.drop_without_language(spark, docs, ""))
    assert {i for i in kept if i >= 10**9} == {10**9 + len(noise)}
    assert {i for i, t in texts_of(documents).items() if any(c.isalpha() for c in t)} <= set(kept)


def test_run(spark, small):
    places = corpus_pipeline.run(spark, small)
    assert {"doc_id", "piece", "sequence_id", "offset", "length"} <= set(places.columns)
    assert places.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
