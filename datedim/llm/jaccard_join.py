"""Near duplicates by the Jaccard similarity of their word n-grams, joined on parity sketches.

A sketch has one bit for each possible hash, and every n-gram of a text flips its bit. Two
sketches differ in at most as many bits as their sets in n-grams, and similar sets of known
size differ in few. So the sketch is cut into more groups of words than there may be
differences (pigeonhole): at least two groups of three words have at most one that differs, and
the other two agree. These words are wide, so they hardly agree by chance, however many texts
there are. Texts that agree in fewer than two such pairs of words aren't similar. Short sketches
show most of the others, and the rest are compared n-gram by n-gram.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from datedim.llm.characters import SpanHasher, batches_by_size, code_points, gather_runs, mix
from datedim.llm.components import connected_components
from datedim.llm.frames import cut_lineage, map_texts, small_enough, text_rows
from datedim.llm.workers import begin_work, free_memory

#: White space that separates words, and the odd factors that tell an n-gram's places apart.
_BLANKS = np.isin(np.arange(128), [9, 10, 11, 12, 13, 32])
_FACTOR = 0x9E3779B97F4A7C15
#: About this many sketches, or whole sets, of a group of candidates are compared at a time.
_SKETCHES_TOGETHER, _SETS_TOGETHER = 512, 48
#: The pairs of a group's three words.
_PAIRS = ((0, 1), (0, 2), (1, 2))
#: In groups that share a signature, each text is checked against this many others; larger
#: groups stay together as a whole.
_NEIGHBOURS = 15

def shingle_sets(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams as sorted 64-bit keys, one text after the other, and their numbers.

    A-Z are lower-cased. A text with fewer than ``size`` words has them all as its only n-gram.
    """
    points, bounds = code_points(texts)
    points = np.where((points >= 65) & (points <= 90), points + np.uint32(32), points)
    inside = np.ones(len(points), bool)
    plain = points < 128
    inside[plain] = ~_BLANKS[points[plain]]
    first = np.zeros(len(points) + 1, bool)
    first[bounds] = True
    start, stop = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1] | first[1:-1]
    stop[:-1] &= ~inside[1:] | first[1:-1]
    begin, end = np.flatnonzero(start), np.flatnonzero(stop) + 1
    keys = np.append(SpanHasher(points).keys(begin, end), np.zeros(size, np.uint64))
    edges = np.searchsorted(begin, bounds)
    words = np.diff(edges)
    shingles = np.where(words > 0, np.maximum(1, words - size + 1), 0)
    at = gather_runs(edges[:-1], shingles)
    owner = np.repeat(np.arange(len(texts)), shingles)
    combined = np.zeros(len(at), np.uint64)
    for i in range(size):
        there = i < words[owner]
        combined = combined * np.uint64(_FACTOR) + np.where(there, keys[at + i], np.uint64(0))
    combined = mix(combined)
    order = np.lexsort((combined, owner))
    combined, owner = combined[order], owner[order]
    new = np.ones(len(combined), bool)
    new[1:] = (combined[1:] != combined[:-1]) | (owner[1:] != owner[:-1])
    return combined[new], np.bincount(owner[new], minlength=len(texts))


def _set_keys(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit key for each set; equal sets have equal keys, and empty ones 0."""
    total = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles + np.uint64(_FACTOR)), out=total[1:])
    ends = np.cumsum(sizes)
    return np.where(sizes > 0, mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)), np.uint64(0))


def short_sketches(shingles: np.ndarray, sizes: np.ndarray, percent: int) -> list[np.ndarray]:
    """A sketch for each set: a power of two of 64-bit words, with at least six bits for each
    n-gram in which a similar set of the same size may differ."""
    bits = np.maximum(64, 12 * sizes * (100 - percent) // (100 + percent))
    words = 1 << np.ceil(np.log2(bits / 64)).astype(np.int64)
    base = np.cumsum(words) - words
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = 64 * base[owner] + (shingles & (64 * words[owner] - 1).astype(np.uint64)).astype(np.int64)
    flips = np.bincount(place, minlength=64 * int(words.sum())).astype(np.uint8) & 1
    return np.split(np.packbits(flips, bitorder="little").view(np.int64), base[1:])


def _may_be_similar(percent: int) -> Column:
    """Whether the sketches ``a`` and ``b`` of sets of ``n_a`` and ``n_b`` n-grams differ in few enough bits."""
    half = lambda c: F.zip_with(F.slice(c, 1, (F.size(c) / 2).cast("int")),
                                F.slice(c, (F.size(c) / 2).cast("int") + 1, F.size(c)), lambda x, y: x.bitwiseXOR(y))
    fit = lambda c, other: F.when(F.size(c) > F.size(other), half(c)).otherwise(F.col(c))
    distance = F.aggregate(F.zip_with(fit("a", "b"), fit("b", "a"), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                           F.lit(0), lambda x, y: x + y)
    return distance * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)


@lru_cache(maxsize=4)
def _band_starts(percent: int, most: int) -> np.ndarray:
    """Set sizes at which bands begin, so that similar sets lie in the same or adjacent bands."""
    starts = [1]
    while len(starts) < 3 or starts[-3] <= most:
        starts.append(-(-starts[-1] * 100 // percent))
        starts[-1] += starts[-1] == starts[-2]
    return np.array(starts, np.int64)


def signatures(shingles: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two sets share at least two if they are similar but not equal; each one's set number."""
    starts = _band_starts(percent, 1 << int(sizes.max(initial=1)).bit_length())
    own = np.searchsorted(starts, sizes, "right") - 1
    keys, owners = [], []
    for band in (own, own + 1):
        # The larger of two similar sets lies in this band, and the two differ in at most this many n-grams.
        differences = 2 * (starts[band + 1] - 1) * (100 - percent) // (100 + percent)
        used = (sizes > 0) & (differences > 0) & (100 * sizes >= percent * starts[band])
        spare = (differences + 8) // 16
        groups = np.where(used, differences // 2 + 2 + spare, 0)
        base = 3 * (np.cumsum(groups) - groups)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        kept = used[owner]
        owner, part = owner[kept], shingles[kept]
        if not len(owner):
            continue
        word = base[owner] + ((part >> np.uint64(32)) * (3 * groups[owner]).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        begin = np.flatnonzero(np.diff(word, prepend=-1))
        # A word is so wide that hardly any two n-grams flip the same bit; the flipped bits' places are kept, combined by XOR.
        sketch = np.zeros(3 * int(groups.sum()), np.uint64)
        sketch[word[begin]] = np.bitwise_xor.reduceat(part, begin)
        bits = np.bincount(word, minlength=len(sketch)).reshape(-1, 3)
        sketch = sketch.reshape(-1, 3)
        of = np.repeat(np.arange(len(sizes)), groups)
        place = (band[of] << 32 | np.arange(len(of)) - base[of] // 3).astype(np.uint64)
        # Many sets agree in words with no or few bits. A set differs from similar ones by its own size's
        # measure, so it agrees with them in two more groups than are spare here, and a set with no more
        # groups of such words is found by the others.
        largest = np.minimum(100 * sizes // percent, starts[band + 1] - 1)
        spare = groups - 2 - (sizes + largest) * (100 - percent) // (100 + percent) // 2
        few = np.stack([bits[:, i] + bits[:, j] for i, j in _PAIRS])
        needed = np.full(len(sizes), 3)
        for most in (2, 1, 0):
            needed[np.bincount(of[(few <= most).any(axis=0)], minlength=len(sizes)) > spare] = most
        for (i, j), set_bits in zip(_PAIRS, few, strict=True):
            told = np.flatnonzero(set_bits >= needed[of])
            keys.append(mix(mix(mix(place[told] * np.uint64(4) + np.uint64(i + j)) + sketch[told, i]) + sketch[told, j]))
            owners.append(of[told])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners)


def _signature_rows(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Signatures and the keys of the texts that have them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin_work(signatures)
        for batch in batches:
            for begin, end in batches_by_size(pc.binary_length(batch.column("text")).to_pylist()):
                some = batch.slice(begin, end - begin)
                signed, owner = signatures(*shingle_sets(some.column("text").to_pylist(), size), percent)
                yield pa.record_batch([pa.array(signed.view(np.int64)), some.column("key").take(pa.array(owner))],
                                      ["signature", "key"])
            free_memory()

    return rows.mapInArrow(run, "signature long, key long")


def _alike(signed: DataFrame) -> DataFrame:
    """Pairs of texts that share two signatures, and ``together`` each text with the first of a larger group."""
    group = Window.partitionBy("signature")
    shared = signed.withColumn("size", F.count("*").over(group)).where("size > 1")
    ordered = group.orderBy("key")
    before = F.array(*(F.lag("key", i).over(ordered) for i in range(1, _NEIGHBOURS + 1)))
    large = F.col("size") > _NEIGHBOURS + 1
    others = F.when(large, F.array(F.min("key").over(group))).otherwise(before)
    pairs = shared.select(F.col("key").alias("key_a"), others.alias("others"), large.alias("together")) \
        .select("key_a", F.explode("others").alias("key_b"), "together")
    return pairs.where("key_a != key_b").groupBy("key_a", "key_b") \
        .agg(F.max("together").alias("together"), F.count("*").alias("shared")).where("together or shared > 1").drop("shared")


def similar_sets(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Sets, each with the later ones that reach the similarity."""
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.flatnonzero(np.bincount(column, minlength=len(values)) > 1)
    common = np.zeros((len(sets), len(sets)), np.int64)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for at in range(0, len(shared), 1 << 15):
        some = shared[at:at + (1 << 15)]
        a, b = np.searchsorted(column, [some[0], some[-1] + 1])
        place = np.searchsorted(some, column[a:b])
        hit = some[np.minimum(place, len(some) - 1)] == column[a:b]
        member = np.zeros((len(sets), len(some)), np.float32)
        member[owner[a:b][hit], place[hit]] = 1
        common += (member @ member.T).astype(np.int64)
    union = sizes[:, None] + sizes - common
    linked = np.triu(100 * common >= percent * union, 1)
    yield from ((i, np.flatnonzero(linked[i])) for i in np.flatnonzero(linked.any(axis=1)).tolist())


def similar_sketches(sketches: list[np.ndarray], sizes: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Sets, each with others whose short sketches differ in few enough bits for the sets to be similar."""
    lengths = np.array([len(s) for s in sketches])
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        bits = np.stack([sketches[i] for i in own]).view(np.uint64)
        shorter = np.flatnonzero(lengths == length // 2)
        others = [(own, bits, bits)]
        if length > 1 and len(shorter):
            halves = bits[:, :length // 2] ^ bits[:, length // 2:]
            others.append((shorter, halves, np.stack([sketches[i] for i in shorter]).view(np.uint64)))
        for other, a, b in others:
            for i, row in zip(own.tolist(), a, strict=True):
                distance = np.bitwise_count(row ^ b).sum(axis=1, dtype=np.int64)
                near = distance * (100 + percent) <= (sizes[i] + sizes[other]) * (100 - percent)
                if near.any():
                    yield i, other[near]


def _arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    lists = column.combine_chunks()
    return np.split(lists.flatten().to_numpy(), np.cumsum(pc.list_value_length(lists).to_numpy())[:-1])


def _links(table: pa.Table, percent: int) -> pa.Table:
    """Link the components whose texts are similar here to the smallest of them."""
    values, component = _arrays(table.column("values")), table.column("component").to_numpy()
    if "n_shingles" in table.column_names:
        similar = similar_sketches(values, table.column("n_shingles").to_numpy(), percent)
    else:
        similar = similar_sets(values, percent)
    lowest = component.copy()
    for i, others in similar:
        met = np.unique(np.append(lowest[others], lowest[i]))
        if len(met) > 1:
            lowest[np.isin(lowest, met)] = met[0]
    links = np.unique(np.stack([component, lowest])[:, component != lowest], axis=1)
    return pa.table({"a": links[0], "b": links[1]})


def _compare(placed: DataFrame, percent: int) -> DataFrame:
    """Compare the ``values`` of each row with those of its group's parts ``place.first`` to ``place.last``;
    ``node`` and ``component`` of the components that this links."""
    meeting = placed.select("*", "place.*", F.explode(F.sequence("place.first", "place.last")).alias("other")) \
        .withColumns({"i": F.least("part", "other"), "j": F.greatest("part", "other")}) \
        .drop("place", "part", "first", "last", "other")
    return connected_components(meeting.groupBy("group", "i", "j").applyInArrow(lambda t: _links(t, percent), "a long, b long"))


def _linked_groups(members: DataFrame, with_values: Callable[[DataFrame], DataFrame], percent: int, together: int) -> DataFrame:
    """``key`` and ``group``, the smallest key reachable, of the rows that have links in their ``group``.

    ``with_values`` adds the ``values`` to compare to rows of ``key`` and ``place``. Large groups are cut
    into parts. First, one part meets all others, which links most texts that are alike. Pairs
    within a component can't link anything new, so then only texts outside the group's largest
    component meet the whole group.
    """
    parts = lambda rows: (rows / together).cast("int") + 1
    part_of = lambda number: F.pmod(F.xxhash64("key"), number).cast("int")
    place = lambda component, part, first, last: F.struct(
        "group", component.alias("component"), part.alias("part"), first.alias("first"), last.alias("last")).alias("place")

    sizes = members.groupBy("group").agg(parts(F.count("*")).alias("parts"))
    part, last = part_of(F.col("parts")), F.col("parts") - 1
    first_meeting = members.join(sizes, "group").select("key", place(
        F.col("key"), part, F.when(part == 0, F.least(last, F.lit(1))).otherwise(0), F.when(part == 0, last).otherwise(0)))
    linked = cut_lineage(_compare(with_values(first_meeting), percent).toDF("key", "component"))

    members = members.join(linked, "key", "left").withColumn("component", F.coalesce("component", "key"))
    size, largest = F.sum("count"), F.max("count")
    unfinished = cut_lineage(
        members.groupBy("group", "component").count().groupBy("group")
        .agg(F.max_by("component", "count").alias("largest"), parts(largest).alias("inner"),
             parts(size - largest).alias("outer"), ((size >= together) & (size > largest)).alias("unfinished"))
        .where("unfinished"))
    if unfinished.isEmpty():
        return linked.toDF("key", "group")
    inside = F.col("component") == F.col("largest")
    part = F.when(inside, part_of(F.col("inner"))).otherwise(F.col("inner") + part_of(F.col("outer")))
    second_meeting = members.join(small_enough(unfinished), "group").select("key", place(
        F.col("component"), part, F.when(inside, F.col("inner")).otherwise(0), F.col("inner") + F.col("outer") - 1))
    more = _compare(with_values(second_meeting), percent).toDF("component", "group")
    return linked.join(more, "component", "full").select(F.coalesce("key", "component").alias("key"),
                                                         F.coalesce("group", "component").alias("group"))


def near_duplicates(documents: DataFrame, percent: int = 80, size: int = 5, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``.

    Words are separated by white space and compared with A-Z in lower case. Two documents
    link when the n-grams of ``size`` words that they share are at least ``percent`` of
    all n-grams they have; ``component_id`` is the smallest key reachable by links. A text
    with fewer words has all of them as one n-gram; NULL texts and texts without words link
    with nothing. 64-bit keys stand for n-grams. Keys are taken to be unique, and other
    columns play no part.

    Documents with equal sets count as one from the start. Candidates that hang together are
    compared in groups of bounded size, which give links that connect them, not all pairs.
    """
    rows = text_rows(documents, key, text)

    def describe(keys: list, texts: list[str]) -> pa.RecordBatch:
        shingles, sizes = shingle_sets(texts, size)
        return pa.record_batch([pa.array(keys, pa.int64()), pa.array(sizes), pa.array(_set_keys(shingles, sizes).view(np.int64)),
                                pa.array(short_sketches(shingles, sizes, percent), pa.list_(pa.int64()))],
                               ["key", "n_shingles", "set", "sketch"])

    described = cut_lineage(map_texts(rows, describe, "key long, n_shingles long, set long, sketch array<long>"))
    first = cut_lineage(described.where("n_shingles > 0").groupBy("set").agg(F.min("key").alias("first")))

    # Only the first text of each set is compared: its key is short, and copies send nothing.
    alike = _alike(_signature_rows(rows.join(small_enough(first.select(F.col("first").alias("key"))), "key", "left_semi"),
                                   size, percent))
    side = lambda name: described.select(F.col("key").alias(f"key_{name}"), F.col("sketch").alias(name),
                                         F.col("n_shingles").alias(f"n_{name}"))
    alike = alike.join(side("a"), "key_a").join(side("b"), "key_b").where(F.col("together") | _may_be_similar(percent))
    candidates = connected_components(alike.select("key_a", "key_b")).toDF("key", "group")
    # Similar sets differ in size by one band at most, so each meets those of its own band and the next.
    band = F.floor(F.log("n_shingles") / (math.log(100 / percent) + 1e-4))
    banded = candidates.join(described.select("key", "n_shingles"), "key").withColumn("band", F.explode(F.array(band, band + 1))) \
        .select("key", F.xxhash64("group", "band").alias("group"))
    sketches = described.select("key", "n_shingles", F.col("sketch").alias("values"))
    candidates = cut_lineage(_linked_groups(cut_lineage(banded), lambda placed: placed.join(sketches, "key"), percent, _SKETCHES_TOGETHER))

    def collect(keys: list, texts: list[str]) -> pa.RecordBatch:
        shingles, sizes = shingle_sets(texts, size)
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        return pa.record_batch([pa.array(keys, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(shingles.view(np.int64)))],
                               ["key", "values"])

    def with_sets(placed: DataFrame) -> DataFrame:
        return map_texts(rows.join(small_enough(cut_lineage(placed)), "key"), collect, "key long, values array<long>", "place")

    linked = _linked_groups(candidates, with_sets, percent, _SETS_TOGETHER).toDF("first", "component")
    components = first.join(linked, "first", "left").select("set", F.coalesce("component", "first").alias("component"))
    return described.join(components, "set", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component", "key").alias("component_id"))
