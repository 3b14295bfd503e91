"""Running functions over batches of texts, and cutting lineage where a result is used again."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from datedim.llm.characters import batches_by_size
from datedim.llm.workers import begin_work, free_memory
from datedim.sources.workspace import output_root


def text_rows(documents: DataFrame, key: str = "doc_id", text: str = "text", **more: Column) -> DataFrame:
    """Only the key and the whole text, with NULL texts as empty ones."""
    return documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                            *(c.alias(name) for name, c in more.items()))


def map_texts(rows: DataFrame, work: Callable[[list, list[str]], pa.RecordBatch], schema: str,
              carry: str | None = None) -> DataFrame:
    """Apply ``work(keys, texts)`` to slices of ``text_rows`` that hold about a million characters.

    ``carry`` names a further column of ``rows`` that follows the results unchanged, where
    ``work`` gives one row for each text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin_work(work)
        for batch in batches:
            for begin, end in batches_by_size(pc.binary_length(batch.column("text")).to_pylist()):
                some = batch.slice(begin, end - begin)  # only these texts become Python strings
                result = work(some.column("key").to_pylist(), some.column("text").to_pylist())
                if carry:
                    result = result.append_column(carry, some.column(carry))
                yield result
            free_memory()

    if carry:
        schema += f", {carry} {dict(rows.dtypes)[carry]}"
    return rows.mapInArrow(run, schema)


def cut_lineage(frame: DataFrame) -> DataFrame:
    """The same rows, written to the session's checkpoint folder and read from there."""
    if not frame.sparkSession.sparkContext.getCheckpointDir():
        output_root(frame.sparkSession)
    return frame.checkpoint()


#: The most rows of a few narrow columns that are sent to every executor.
BROADCAST_ROWS = 1_000_000


def small_enough(frame: DataFrame) -> DataFrame:
    """Ask for a broadcast if ``frame``, a cheap one with a few narrow columns, has at most
    ``BROADCAST_ROWS`` rows. Otherwise Spark joins it by a shuffle."""
    few = frame.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return F.broadcast(frame) if few else frame


def crc_part(key: str, parts: int) -> Column:
    """The crc32 of the key's decimal digits, modulo ``parts``: a stable way to hold rows out."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by the hash of ``key``; all, if it has fewer.

    Rows without a label are left out. Labels are taken to be few.
    """
    sizes = rows.where(F.col(label).isNotNull()).groupBy(label).count()
    share = F.least(F.lit(1.0), F.lit(float(per_label)) / F.col("_size"))
    chosen = F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000
    return rows.join(F.broadcast(sizes.withColumnRenamed("count", "_size")), label).where(chosen).drop("_size")


def fit_in_one_task(sample: DataFrame, fit: Callable[[Iterator[pa.RecordBatch]], bytes]) -> bytes:
    """The model that ``fit`` makes of all rows of a sample of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin_work(fit)
        yield pa.record_batch([pa.array([fit(batches)], pa.binary())], ["model"])

    fitted = sample.repartition(1).mapInArrow(run, "model binary").first()
    return bytes(fitted[0]) if fitted else fit(iter(()))
