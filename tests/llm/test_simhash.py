"""Fingerprints and their links against plain versions that compare all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from datedim.llm import simhash
from datedim.llm.simhash import fingerprint, link_fingerprints, linked, shingle_hashes, simhash_duplicates
from pyspark.sql import functions as F
from tests.llm.conftest import texts_of


def plain_fingerprint(text: str, size: int) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text)
    for gap in "\t\n\v\f\r":
        words = words.replace(gap, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def lowest_reachable(nodes: dict[int, int], near) -> dict[int, int]:
    """Each key's smallest reachable key, by comparing all pairs until nothing changes."""
    lowest = {k: k for k in nodes}
    links = [(a, b) for a, b in combinations(nodes, 2) if near(nodes[a], nodes[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def close(a: int, b: int) -> bool:
    return (a ^ b).bit_count() <= 3


def test_groups_match_all_pairs(odd_documents):
    found = simhash_duplicates(odd_documents, size=3)
    rows = {r["doc_id"]: r for r in found.collect()}
    expected = {k: plain_fingerprint(t, 3) for k, t in texts_of(odd_documents).items()}
    assert {k: r["fingerprint"] % (1 << 64) for k, r in rows.items()} == expected
    assert {k: r["component_id"] for k, r in rows.items()} == lowest_reachable(expected, close)


def test_hashes_are_those_of_spark(spark):
    text = "Ünï One two\n three"
    frame = spark.createDataFrame([("Ünï one two",), ("one two three",)], "s string").select(F.xxhash64("s"))
    assert [h % (1 << 64) for (h,) in frame.collect()] == shingle_hashes(text, 3).tolist()


def test_texts_without_words(spark):
    rows = [(5, None), (3, ""), (9, " \n"), (1, "some words that stand for themselves")]
    found = {r[0]: tuple(r[1:]) for r in simhash_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[5] == found[3] == found[9] == (0, 3)
    assert found[1][1] == 1


def test_empty_table(no_documents):
    assert simhash_duplicates(no_documents).count() == 0


def parts_of(count: int, pairs) -> int:
    """How many parts ``pairs`` leave of ``count`` nodes."""
    part = list(range(count))
    for a, b in pairs:
        old, new = part[a], part[b]
        part = [new if p == old else p for p in part]
    return len(set(part))


def test_links_connect_without_all_pairs():
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    members = sorted({centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(400)})
    pairs = list(linked(np.array(members, np.uint64)))
    assert len(pairs) < len(members)
    assert parts_of(len(members), pairs) == len(set(lowest_reachable(dict(enumerate(members)), close).values()))


@pytest.mark.parametrize("long_list", [4, 1024])
def test_long_lists_are_split_without_losing_links(spark, monkeypatch, long_list):
    monkeypatch.setattr(simhash, "LONG_LIST", long_list)
    rng = random.Random(11)
    centres = [rng.getrandbits(64) for _ in range(4)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(50)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = link_fingerprints(spark.createDataFrame(signed, "fingerprint long")).collect()
    unsigned = [(a % (1 << 64), b % (1 << 64)) for a, b in links]
    assert all(close(a, b) for a, b in unsigned)
    nodes = dict(enumerate(values))
    place = {v: i for i, v in nodes.items()}
    assert parts_of(len(nodes), [(place[a], place[b]) for a, b in unsigned]) \
        == len(set(lowest_reachable(nodes, close).values()))


def test_fingerprint_needs_more_than_half():
    assert fingerprint(np.array([0b01, 0b11], np.uint64)) == 0b01
    assert fingerprint(np.zeros(0, np.uint64)) == 0
