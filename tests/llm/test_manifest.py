"""The manifest against a tree built in one go, and proofs that fail for altered rows."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from datedim.llm.manifest import digest_of, fold, folded_root, leaf_digest, merkle_manifest, numbered
from pyspark.sql import functions as F


def tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and each leaf's siblings from the bottom up."""
    proofs, places = [""] * len(leaves), list(range(len(leaves)))
    while len(leaves) > 1:
        for i, place in enumerate(places):
            begin = place // 8 * 8
            proofs[i] += "".join(leaves[begin:place] + leaves[place + 1:begin + 8])
            places[i] = place // 8
        leaves = [digest_of(leaves[i:i + 8]) for i in range(0, len(leaves), 8)]
    return leaves[0], proofs


@pytest.fixture(scope="module")
def leaves(spark):
    """Groups of one row, a few rows, exactly one band, and several bands."""
    sizes = {None: 1, "de": 9, "Z": 512, "é": 5000, "fr": 8}
    rows = [(1000 * n + i * 7 % 5003, lang) for n, (lang, size) in enumerate(sizes.items()) for i in range(size)]
    frame = spark.createDataFrame(rows, "doc_id long, lang string").repartition(5)
    return frame.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("lang"))).withColumn("root", F.lit("clash")).cache()


def test_matches_one_tree(leaves):
    groups = defaultdict(list)
    for row in leaves.collect():
        groups[row["lang"]].append((row["doc_id"], row["leaf"]))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for _, leaf in sorted(groups[g])]) for g in groups}
    root, above = tree([trees[g][0] for g in order])
    proofs = {(g, leaf): proof + up for g, up in zip(order, above, strict=True)
              for (_, leaf), proof in zip(sorted(groups[g]), trees[g][1], strict=True)}
    rows = merkle_manifest(leaves).collect()
    assert len(rows) == sum(map(len, groups.values()))
    for row in rows:
        assert (row["subroot"], row["root"]) == (trees[row["lang"]][0], root)
        assert row["proof"] == proofs[row["lang"], row["leaf"]]
        assert fold(row["leaf"], row["proof"], row["turns"]) == root


def test_altered_rows_fail(leaves):
    manifest = merkle_manifest(leaves.where("lang = 'de'"))
    altered = F.when(F.col("doc_id") % 2 == 0, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf"))
    checked = manifest.select((F.col("doc_id") % 2 == 1).alias("kept"),
                              (folded_root(altered, "proof", "turns") == F.col("root")).alias("verified")).collect()
    assert len(checked) == 9 and all(r["kept"] == r["verified"] for r in checked)


def test_leaf_tells_null_from_text(spark):
    frame = spark.createDataFrame([(1, None, "é-"), (1, "", "-")], "a int, b string, c string")
    found = [r[0] for r in frame.select(leaf_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert found == [sha256(t.encode()).hexdigest() for t in ("1:1-3:é-", "1:10:1:-")]


def test_repeated_rows_and_single_leaf(spark):
    rows = spark.createDataFrame([(1, "en", "ab"), (1, "en", "ab")], "doc_id long, lang string, leaf string")
    assert {r["root"] for r in merkle_manifest(rows).collect()} == {digest_of(["ab", "ab"])}
    only = merkle_manifest(rows.limit(1)).first()
    assert (only["subroot"], only["root"], only["proof"], only["turns"]) == ("ab", "ab", "", "")


def test_empty_table(leaves):
    assert merkle_manifest(leaves.limit(0)).count() == 0


def test_numbers_follow_the_order(spark):
    rows = spark.range(0, 3000, 1, 7).withColumn("at", F.xxhash64("id"))
    found = [r["number"] for r in numbered(rows, "at").orderBy("at").collect()]
    assert found == list(range(3000))
