"""Corpora as files of token ids, in document order, and reading them back.

A token file set is a Parquet folder. Each row is a segment: some whole documents next to
each other in order of their keys, with their keys, lengths and packed ids (see
``frame_of_reference``). ``shard`` and ``begin``, the shard's ids before it, give the order
of the segments.
Spark's committer writes the files, so a lost executor or a repeated task leaves no trace.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from datedim.llm.frame_of_reference import pack, unpack
from datedim.llm.frames import map_texts, text_rows
from datedim.llm.library_tokens import library_tokenizer
from datedim.llm.words import TokenizerFile
from datedim.llm.workers import begin_work, free_memory

#: Documents in a shard, and the most shards: their starts are known to every task.
SHARD_ROWS, MOST_SHARDS = 5_000, 20_000
#: A segment ends with the document that brings it to this many ids.
SEGMENT_IDS = 1 << 17
#: Parquet needn't compress packed ids again, and it ends a page when that is full instead of
#: after 100 segments: whole pages are held in memory, several times while they are compressed.
_PARQUET = {"compression": "none", "parquet.page.size.row.check.min": 1}

_SEGMENTS = "shard int, begin long, n_ids long, keys array<long>, lengths array<long>, ids binary"


def _shard_starts(documents: DataFrame, key: str) -> np.ndarray:
    """Keys that cut the documents into shards of about equal size."""
    shards = min(MOST_SHARDS, documents.count() // SHARD_ROWS + 1)
    cuts = [i / shards for i in range(1, shards)]
    found = documents.select(F.percentile_approx(key, cuts, 10 * shards)).first()[0] if cuts else None
    return np.unique(np.array(found or [], np.int64))


def write_token_files(documents: DataFrame, path: str, tokenizer_json: str, end_id: int | None = None,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text with the tokenizers library and write the ids, ordered by ``key``.

    ``end_id`` is added after each document. Special strings in texts become their ids, as is
    the library's default. NULL and empty texts have no ids but ``end_id``. Documents with
    the same key stand next to each other in any order. An empty table gives an empty file set.
    """
    shared = documents.sparkSession.sparkContext.broadcast((tokenizer_json, _shard_starts(documents, key)))
    file = TokenizerFile.parse(tokenizer_json)
    largest = max(*file.vocabulary.values(), *file.specials.values(), end_id or 0)
    unit = np.dtype("<u2" if largest < 1 << 16 else "<u4")  # as the ids travel to their shards

    def encode(keys: list, texts: list[str]) -> pa.RecordBatch:
        content, starts = shared.value
        ids, counts = library_tokenizer(content).encode(texts, end_id)
        ends = np.cumsum(counts) * unit.itemsize
        data = pa.Array.from_buffers(pa.large_binary(), len(keys), [
            None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64)), pa.py_buffer(ids.astype(unit))])
        shards = np.searchsorted(starts, np.array(keys, np.int64), "right")
        return pa.record_batch([pa.array(shards, pa.int32()), pa.array(keys, pa.int64()),
                                data.cast(pa.binary())], ["shard", "key", "ids"])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin_work(pack)
        shard, begin, keys, parts, size = None, 0, [], [], 0

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), unit)
            lengths = [len(p) // unit.itemsize for p in parts]
            return pa.record_batch(
                [pa.array([shard], pa.int32()), pa.array([begin], pa.int64()), pa.array([len(ids)], pa.int64()),
                 pa.array([keys], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([pack(ids)], pa.binary())], ["shard", "begin", "n_ids", "keys", "lengths", "ids"])

        for batch in batches:
            for at, key_, ids in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if keys and (at != shard or size >= SEGMENT_IDS):
                    yield segment()
                    begin, keys, parts, size = (begin + size if at == shard else 0), [], [], 0
                shard = at
                keys.append(key_)
                parts.append(ids)
                size += len(ids) // unit.itemsize
        if keys:
            yield segment()

    encoded = map_texts(text_rows(documents, key, text), encode, "shard int, key long, ids binary")
    encoded.repartition("shard").sortWithinPartitions("shard", "key").mapInArrow(segments, _SEGMENTS) \
        .write.options(**_PARQUET).parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document: ``key``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (binary: little-endian unsigned 32-bit integers)."""
    files = spark.read.schema(_SEGMENTS).parquet(path)
    # There are at most MOST_SHARDS totals: they fit one task, and each executor.
    totals = files.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    before = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin_work(unpack)
        for batch in batches:
            for start, keys, lengths, data in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                ids = unpack(data).astype("<u4", copy=False).tobytes()
                ends = np.cumsum(lengths, dtype=np.int64)
                begins = ends - lengths
                yield pa.record_batch(
                    [pa.array(keys, pa.int64()), pa.array(start + begins), pa.array(lengths, pa.int64()),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(begins, ends, strict=True)], pa.binary())],
                    ["key", "start", "n_tokens", "ids"])
            free_memory()

    return files.join(F.broadcast(before), "shard") \
        .select((F.col("before") + F.col("begin")).alias("start"), "keys", "lengths", "ids") \
        .mapInArrow(documents, "key long, start long, n_tokens long, ids binary").withColumnRenamed("key", key)
