"""Near duplicates and connected components against plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from datedim.llm import jaccard_join
from datedim.llm.components import connected_components
from datedim.llm.jaccard_join import near_duplicates, shingle_sets, signatures
from tests.llm.conftest import texts_of

WORD = re.compile("[^\x20\x09-\x0D]+")


def shingles_of(text, size):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def by_force(texts, percent, size):
    sets = {i: shingles_of(t, size) for i, t in texts.items()}
    filled = sorted(i for i in sets if sets[i])
    links = [(a, b) for k, a in enumerate(filled) for b in filled[k + 1:]
             if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    found = components_of(texts, links)
    return {i: (len(sets[i]), found[i]) for i in texts}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        at = rng.randrange(len(words))
        words[at:at + rng.randint(0, 1)] = [f"new{rng.randint(0, 999)}"]
    return " ".join(words)


@pytest.mark.parametrize(("percent", "size"), [(85, 4), (80, 5), (50, 2)])
def test_groups_on_texts_at_all_distances(spark, percent, size):
    rng = random.Random(percent)
    texts = [None, "", " \t", "One two", "one TWO", "one two three", "É é", "é É"]
    for length in (3, 6, 9, 14, 30, 80, 200):
        for _ in range(6):
            base = [f"w{rng.randint(0, 500)}" for _ in range(length)]
            texts += [edited(rng, base, rng.randint(0, 1 + length // 12)) for _ in range(6)]
    hot = [f"h{i}" for i in range(90)]
    texts += [edited(rng, hot, rng.randint(0, 4)) for _ in range(130)] + [" ".join(hot)] * 40
    frame = spark.createDataFrame([(i, t, 0, "s") for i, t in enumerate(texts)],
                                  "doc_id long, text string, `group` int, `set` string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame, percent, size).collect()}
    assert found == by_force({i: t or "" for i, t in enumerate(texts)}, percent, size)


def test_large_groups_need_few_links(spark, monkeypatch):
    rng = random.Random(3)
    text = [f"w{i}" for i in range(100)]
    texts = [edited(rng, text, rng.randint(0, 5)) for _ in range(450)]
    for _ in range(150):  # each version is like the one before, but not like much older ones
        text = edited(rng, text, 2).split()
        texts.append(" ".join(text))
    links = []

    def counted(edges):
        links.append(edges.count())
        return connected_components(edges)

    monkeypatch.setattr(jaccard_join, "connected_components", counted)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame).collect()}
    assert found == by_force(dict(enumerate(texts)), 80, 5)
    assert max(links[1:]) < 3 * len(texts)  # the first are candidates by their signatures


def test_groups_of_documents(documents, odd_documents, no_documents):
    for frame in (documents, odd_documents):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame, 85, 4).collect()}
        assert found == by_force(texts_of(frame), 85, 4)
    assert near_duplicates(no_documents).collect() == []


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_similar_sets_always_share_two_signatures(percent):
    rng = np.random.default_rng(percent)
    for size in [*range(2, 60), 150, 400, 1000]:
        whole = np.unique(rng.integers(0, 2**63, size, np.uint64))
        removed = size * (100 - percent) // 100
        pairs = [np.sort(whole[rng.permutation(size)[removed:]]), whole]
        gone = rng.permutation(size)[:removed]
        side = rng.random(removed) < 0.5  # differences on both sides: their union is the whole set
        pairs += [np.delete(whole, gone[side]), np.delete(whole, gone[~side])]
        for a, b in (pairs[:2], pairs[2:]):
            if np.array_equal(a, b):
                continue
            keys, owner = signatures(np.concatenate([a, b]), np.array([len(a), len(b)]), percent)
            assert np.intersect1d(keys[owner == 0], keys[owner == 1]).size > 1


def test_shingles_keep_long_texts_whole():
    shingles, sizes = shingle_sets(["a b " * 50_000 + "c d e f", "", "x"], 4)
    assert sizes.tolist() == [6, 0, 1] and len(shingles) == 7


def test_components(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)]
    edges += [(rng.randint(300, 500), rng.randint(300, 500)) for _ in range(120)] + [(900, 900)]
    rng.shuffle(edges)
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == components_of(nodes, [e for e in edges if e[0] != e[1]])
