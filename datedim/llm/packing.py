"""Packing documents into as few fixed-length sequences as possible.

Only lengths matter for packing, and there are no more of them than a sequence has places.
So Spark counts the pieces of each length, the driver plans on those counts, however many
documents there are, and each piece finds its place by its number among those of its length.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from datedim.llm.frames import cut_lineage, map_texts, small_enough, text_rows
from datedim.llm.library_tokens import library_tokenizer

#: About this many pieces are numbered together.
_GROUP_ROWS = 5_000


@dataclass(frozen=True)
class Slots:
    """Places for ``count`` pieces of one length: ``each`` side by side in each sequence from ``sequence`` on."""

    length: int
    count: int
    sequence: int
    each: int
    offset: int


class _Gaps:
    """Open sequences by their free places: runs of equal ones, as (first sequence, number)."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._runs: dict[int, list[tuple[int, int]]] = {}
        self._sizes: list[int] = []

    def add(self, gap: int, sequence: int, number: int) -> None:
        if gap and number:
            if gap not in self._runs:
                bisect.insort(self._sizes, gap)
                self._runs[gap] = []
            self._runs[gap].append((sequence, number))

    def best(self, length: int) -> tuple[int, int, int] | None:
        """Take the run with the smallest gap that holds ``length``."""
        at = bisect.bisect_left(self._sizes, length)
        if at == len(self._sizes):
            return None
        gap = self._sizes[at]
        run = self._runs[gap].pop()
        if not self._runs[gap]:
            del self._runs[gap], self._sizes[at]
        return gap, *run


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Slots]:
    """Where pieces of each length go, given how many there are.

    Lengths above a third of the capacity fit a sequence at most twice: from the longest
    on, each is matched with the longest other that still fits. That leaves the fewest
    sequences for them. Shorter pieces then go, longest first, where they leave the
    smallest gap, and open sequences of their own when none has room.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    large = sorted(length for length in left if 3 * length > capacity)
    slots, gaps, used = [], _Gaps(capacity), 0
    while large:
        length = large[-1]
        at = bisect.bisect_right(large, capacity - length) - 1
        partner = large[at] if at >= 0 else None
        if partner is None or partner == length and left[length] == 1:
            if partner is not None and at > 0:
                partner = large[at - 1]
            else:
                partner = None
        if partner is None:
            number = left[length]
            slots.append(Slots(length, number, used, 1, 0))
            gaps.add(capacity - length, used, number)
            left[length] = 0
        elif partner == length:
            number = left[length] // 2
            slots.append(Slots(length, 2 * number, used, 2, 0))
            gaps.add(capacity - 2 * length, used, number)
            left[length] -= 2 * number
        else:
            number = min(left[length], left[partner])
            slots += [Slots(length, number, used, 1, 0), Slots(partner, number, used, 1, length)]
            gaps.add(capacity - length - partner, used, number)
            left[length] -= number
            left[partner] -= number
        used += number
        large = [x for x in large if left[x]]
    for length in sorted((x for x in left if left[x]), reverse=True):
        n = left[length]
        while n:
            gap, sequence, number = gaps.best(length) or (capacity, used, -(-n // (capacity // length)))
            if sequence == used:
                used += number
            each = gap // length
            full = min(number, n // each)
            slots.append(Slots(length, full * each, sequence, each, capacity - gap))
            gaps.add(gap - each * length, sequence, full)
            n -= full * each
            if full < number and n:  # the last pieces don't fill one sequence's gap
                slots.append(Slots(length, n, sequence + full, n, capacity - gap))
                gaps.add(gap - n * length, sequence + full, 1)
                full, n = full + 1, 0
            gaps.add(gap, sequence + full, number - full)
    return [s for s in slots if s.count]


def tokenized_pieces(documents: DataFrame, tokenizer_json: str, capacity: int, end_id: int,
                     key: str = "doc_id", text: str = "text", ids: bool = True) -> DataFrame:
    """Encode every whole text, add ``end_id``, and cut only what is longer than ``capacity``.

    Returns ``key``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) and, if asked for,
    ``ids`` (those bytes). NULL and empty texts consist of ``end_id``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def work(keys: list, texts: list[str]) -> pa.RecordBatch:
        values, counts = library_tokenizer(shared.value).encode(texts, end_id)
        pieces = -(-counts // capacity)
        owner = np.repeat(np.arange(len(keys)), pieces)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        length = np.minimum(counts[owner] - piece * capacity, capacity)
        ends = 4 * np.cumsum(length)
        data = memoryview(values.astype("<u4").tobytes())
        parts = [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
        columns = {"key": pa.array(np.array(keys, np.int64)[owner]), "piece": pa.array(piece, pa.int32()),
                   "start": pa.array(piece * capacity), "length": pa.array(length),
                   "ids_crc32": pa.array([zlib.crc32(p) for p in parts], pa.int64())}
        if ids:
            columns["ids"] = pa.array(map(bytes, parts), pa.binary())
        return pa.record_batch(columns)

    kinds = "key long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * ids
    return map_texts(text_rows(documents, key, text), work, kinds).withColumnRenamed("key", key)


def pack_pieces(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    The offsets of a sequence's pieces follow each other without gaps from 0. ``order``
    names columns that tell all rows apart; they only number the rows. An empty table
    stays empty. The rows are read several times, so pass stored ones.
    """
    spark = pieces.sparkSession
    counted = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    plan = plan_sequences({r["length"]: r["count"] for r in counted}, capacity)
    groups = sum(r["count"] for r in counted) // _GROUP_ROWS + 1
    by_length: dict[int, int] = {}
    firsts = []
    for s in plan:
        firsts.append(by_length.get(s.length, 0))
        by_length[s.length] = firsts[-1] + s.count
    table = np.array([(s.length, first, s.sequence, s.each, s.offset) for s, first in zip(plan, firsts, strict=True)],
                     np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(table[np.lexsort((table[:, 1], table[:, 0]))])

    numbered = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    sizes = numbered.groupBy("length", "_group").count()
    before = sizes.select("length", "_group", (F.sum("count").over(
        Window.partitionBy("length").orderBy("_group")) - F.col("count")).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order)) - 1
    numbered = numbered.withColumn("_inside", inside).join(before, ["length", "_group"]) \
        .withColumn("_number", F.col("_before") + F.col("_inside")).select(*pieces.columns, "_number")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = shared.value
        starts = slots[:, 0] << 44 | slots[:, 1]
        for batch in batches:
            length, number = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_number"))
            slot = slots[np.searchsorted(starts, length << 44 | number, "right") - 1]
            turn = number - slot[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(slot[:, 2] + turn // slot[:, 3]),
                 pa.array(slot[:, 4] + turn % slot[:, 3] * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = pieces.schema
    return numbered.mapInArrow(place, schema.fromJson(schema.jsonValue()).add("sequence_id", "long").add("offset", "long"))


def pack_documents(documents: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0,
                   key: str = "doc_id", text: str = "text", ids: bool = True) -> DataFrame:
    """``tokenized_pieces`` of all documents with their places, from ``pack_pieces``.

    Repeated rows with equal keys and texts are packed each. The ids stay where they were
    stored: only lengths are sorted, and each piece is sent its place.
    """
    pieces = cut_lineage(tokenized_pieces(documents, tokenizer_json, capacity, end_id, key, text, ids)
                         .withColumn("_row", F.monotonically_increasing_id()))
    places = cut_lineage(pack_pieces(pieces.select("_row", "length"), capacity, ["_row"]).drop("length"))
    return pieces.join(small_enough(places), "_row").drop("_row")
