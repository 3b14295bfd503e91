"""Exact duplicates: a 128-bit hash finds them, the texts' bytes confirm them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datedim.llm.frames import cut_lineage, small_enough


def find_exact_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                          keep: str = "smallest") -> DataFrame:
    """One row per document: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Documents are duplicates when their texts are the same bytes; NULL counts as empty. Of
    each group the row with the smallest or largest ``key`` stays. Keys are taken to be
    unique. An empty table gives an empty result; other columns play no part.

    All documents are grouped by hash alone. Only texts whose hash occurs again are compared:
    grouping by the text itself combines copies before the exchange, so a text with many
    copies is sent once by each task. Different texts with the same 128-bit hash would form
    separate groups, which the documents then find by their SHA-256.
    """
    choose = {"smallest": F.min, "largest": F.max}[keep]
    rows = documents.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    hashed = rows.withColumn("_hash", F.unhex(F.md5("_text")))
    keys = cut_lineage(hashed.select("_key", "_hash", F.unhex(F.sha2("_text", 256)).alias("_sha")))
    repeated = keys.groupBy("_hash").agg(F.count("*").alias("_n")).where("_n > 1").select("_hash")
    compared = hashed.join(small_enough(repeated), "_hash", "left_semi") \
        .groupBy("_hash", "_text").agg(choose("_key").alias("_keep"), F.count("*").alias("_size")) \
        .select("_hash", F.unhex(F.sha2("_text", 256)).alias("_sha"), "_keep", "_size")
    return keys.join(compared, ["_hash", "_sha"], "left").select(
        F.col("_key").alias(key), F.coalesce("_keep", "_key").alias("keep_id"),
        F.coalesce("_size", F.lit(1).cast("long")).alias("group_size"),
        (F.coalesce("_keep", "_key") == F.col("_key")).alias("kept"), F.lower(F.hex("_sha")).alias("text_sha256"))
