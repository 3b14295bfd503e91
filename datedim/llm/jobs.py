"""Jobs over an input folder: each applies one operator to its whole table.

Tokenizer files are taken from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datedim.llm.bpe_automaton import encode_and_decode
from datedim.llm.exact_dedup import find_exact_duplicates
from datedim.llm.frames import crc_part
from datedim.llm.html_extract import extract_main_text, learn_tag_costs
from datedim.llm.jaccard_join import near_duplicates
from datedim.llm.language_id import identify_languages, learn_languages
from datedim.llm.packing import pack_documents
from datedim.llm.simhash import simhash_duplicates
from datedim.llm.token_counts import count_tokens
from datedim.llm.token_files import read_token_files, write_token_files
from datedim.llm.topk_search import top_inner_products
from datedim.llm.toxicity import learn_toxicity, score_toxicity
from datedim.sources.workspace import output_path, table_path


def tokenizer_content(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    counts = count_tokens(_table(spark, root, "documents"), tokenizer_content("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector."""
    return top_inner_products(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files and report each document's place and checksum in them."""
    path = output_path(spark, "token_files", uuid.uuid4().hex)
    write_token_files(_table(spark, root, "documents"), path, tokenizer_content("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 percent of their runs of four words."""
    return near_duplicates(_table(spark, root, "documents"), percent=85, size=4)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document piece's place in training sequences of 2,048 tokens."""
    return pack_documents(_table(spark, root, "documents"), tokenizer_content("word_bpe_49k.json"), 2048, 0, ids=False)


def document_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return encode_and_decode(_table(spark, root, "documents"), tokenizer_content("word_bpe_49k.json"), digest=True)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with the same text, of which the latest stays."""
    return find_exact_duplicates(_table(spark, root, "documents"), keep="largest")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from two thirds of the documents."""
    documents = _table(spark, root, "documents")
    model = learn_languages(documents.where(crc_part("doc_id", 3) != 1))
    found = identify_languages(documents, model)
    return found.select("doc_id", (crc_part("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity and offending sentences, learned from three quarters of the labels."""
    documents = _table(spark, root, "documents")
    labels = _table(spark, root, "labels").where(crc_part("doc_id", 4) != 2).select("doc_id", "toxic")
    model = learn_toxicity(documents, labels)
    return score_toxicity(documents, model).select(
        "doc_id", (crc_part("doc_id", 4) == 2).alias("held_out"), "score", "predicted", "offending")


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each page's article text."""
    pages = _table(spark, root, "pages")
    texts = extract_main_text(pages, learn_tag_costs(pages))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def similar_fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints, made of runs of three words, are at most three bits apart."""
    found = simhash_duplicates(_table(spark, root, "documents"), size=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
