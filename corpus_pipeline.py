"""Turn raw documents into packed training sequences.

``run(spark, root)`` applies STAGES to ``root/documents.parquet``, one after the other. Each
stage is written as Parquet and read again, so a failed run repeats no finished stage's work
inside the next one. All stages but the last return rows of ``documents`` as they were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from datedim.llm.exact_dedup import find_exact_duplicates
from datedim.llm.frames import cut_lineage, small_enough
from datedim.llm.jaccard_join import near_duplicates
from datedim.llm.jobs import tokenizer_content
from datedim.llm.language_id import identify_languages, learn_languages
from datedim.llm.packing import pack_documents
from datedim.llm.toxicity import learn_toxicity, score_toxicity
from datedim.sources.workspace import output_path, table_path


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``rejected``."""
    return docs.join(small_enough(cut_lineage(rejected.select("doc_id"))), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are toxic by a model learned from the table ``labels``."""
    model = learn_toxicity(docs, spark.read.parquet(table_path(root, "labels")))
    return _without(docs, score_toxicity(docs, model).where("predicted = 1"))


def drop_without_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters, and those in none of the languages that the column ``lang`` names.

    If no document has a ``lang``, all documents with letters stay.
    """
    return _without(docs, identify_languages(docs, learn_languages(docs)).where("in_none"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents with the same text, keep the one with the smallest id."""
    return _without(docs, find_exact_duplicates(docs).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents linked by sharing 80 percent of their runs of five words, keep the smallest id."""
    return _without(docs, near_duplicates(docs).where("component_id != doc_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document piece's token ids and its place in sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_content("word_bpe_49k.json"), 2048, 0)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_without_language),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in the folder ``root`` and return the last one's rows."""
    folder = output_path(spark, "corpus_pipeline", uuid.uuid4().hex)
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
