"""Near-duplicate documents by the distance of their 64-bit similarity fingerprints.

Fingerprints that differ in at most three bits share at least five of their eight bytes, each
in its own position. An inverted index finds them: five shared bytes put three into one half
of the fingerprint, so a list for each three positions of a half brings all such pairs
together. In each list, shared positional bytes are counted for every pair, pairs below the
guaranteed five are dropped, and the rest is verified by its differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datedim.llm.components import connected_components
from datedim.llm.frames import cut_lineage, map_texts, text_rows

BYTES, MOST_BITS = 8, 3
LEAST_SHARED = BYTES - MOST_BITS
#: Spark's own seed for xxhash64.
SEED = 42
#: Lists with more fingerprints are split by two further bytes, which leaves at most 2**24 in each.
LONG_LIST = 1024


def _positions(chosen: tuple[int, ...]) -> int:
    """The bits of the bytes at these positions, as a signed 64-bit number."""
    bits = sum(0xFF << (8 * p) for p in chosen)
    return bits - (1 << 64) if bits >> 63 else bits


_HALVES = (tuple(range(BYTES // 2)), tuple(range(BYTES // 2, BYTES)))
_THREES = [three for half in _HALVES for three in combinations(half, 3)]


def shingle_hashes(text: str, size: int) -> np.ndarray:
    """XXH64 of each run of ``size`` words, joined by spaces, with repeats; of all words, if there are fewer."""
    words = text.encode("utf-8").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(size, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - size + 1)


def fingerprint(hashes: np.ndarray) -> int:
    """The 64 bits that are set in over half of ``hashes``; zero without any."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        some = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def linked(members: np.ndarray) -> Iterator[tuple[int, int]]:
    """Places of fingerprints with at most ``MOST_BITS`` differing bits: enough pairs to connect
    all that are connected within ``members``, and no more."""
    group = np.arange(len(members))
    for i in range(1, len(members)):
        differing = members[:i] ^ members[i]
        shared = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
        candidates = np.flatnonzero(shared >= LEAST_SHARED)
        near = candidates[np.bitwise_count(differing[candidates]) <= MOST_BITS]
        if len(near):
            groups, first = np.unique(group[near], return_index=True)
            yield from ((i, int(near[k])) for k in first)
            group[i] = groups[0]
            if len(groups) > 1:
                group[:i][np.isin(group[:i], groups)] = groups[0]


def _lists(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The index lists with more than one fingerprint: short ones, and the entries of long ones."""
    sizes = entries.groupBy("positions", "bytes").count().where("count > 1")
    sized = entries.join(sizes, ["positions", "bytes"])
    return sized.where(F.col("count") <= LONG_LIST).drop("count"), sized.where(F.col("count") > LONG_LIST).drop("count")


def _entries(fingerprints: DataFrame, positions: F.Column) -> DataFrame:
    return fingerprints.select("fingerprint", F.explode(positions).alias("positions")) \
        .withColumn("bytes", F.col("fingerprint").bitwiseAND(F.col("positions")))


def _links(lists: DataFrame) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for members in batch.column(0):
                values = members.values.to_numpy().view(np.uint64)
                for i, j in linked(values):
                    a.append(values[i])
                    b.append(values[j])
            yield pa.record_batch([pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)], ["a", "b"])

    return lists.groupBy("positions", "bytes").agg(F.collect_list("fingerprint").alias("members")) \
        .select("members").mapInArrow(compare, "a long, b long")


def link_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """``a, b``: links that connect all of the distinct ``fingerprint`` values that hang together."""
    threes = F.array(*(F.lit(_positions(three)) for three in _THREES))
    short, long = _lists(_entries(fingerprints, threes))
    two_more = F.array(*(F.lit(_positions(two)) for two in combinations(range(BYTES), 2)))
    # Two further bytes that the three don't hold: five in all, as many as a pair surely shares.
    split = _entries(long.select("fingerprint", F.explode(F.transform(
        F.filter(two_more, lambda two: two.bitwiseAND(F.col("positions")) == 0),
        lambda two: two.bitwiseOR(F.col("positions")))).alias("five")).distinct(), F.array("five"))
    return _links(short).union(_links(split))


def simhash_duplicates(documents: DataFrame, size: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (long) and ``component_id``.

    A fingerprint is made of all runs of ``size`` words, repeats included; white space
    separates words, and A-Z count as lower case. Documents link when at most three bits
    differ; ``component_id`` is the smallest key reachable by links. NULL texts and texts without words
    have the fingerprint zero and link like any other. Keys are taken to be unique; other
    columns play no part. An empty table gives an empty result.
    """

    def describe(keys: list, texts: list[str]) -> pa.RecordBatch:
        found = np.array([fingerprint(shingle_hashes(t, size)) for t in texts], np.uint64)
        return pa.record_batch([pa.array(keys, pa.int64()), pa.array(found.view(np.int64))], ["key", "fingerprint"])

    described = cut_lineage(map_texts(text_rows(documents, key, text), describe, "key long, fingerprint long"))
    first = cut_lineage(described.groupBy("fingerprint").agg(F.min("key").alias("first")))
    found = connected_components(link_fingerprints(first.select("fingerprint"))).toDF("fingerprint", "group")
    members = first.join(found, "fingerprint")
    lowest = members.groupBy("group").agg(F.min("first").alias("component"))
    grouped = members.join(lowest, "group").select("fingerprint", "component")
    components = first.join(grouped, "fingerprint", "left") \
        .select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    return described.join(components, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
