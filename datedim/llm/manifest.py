"""A Merkle manifest of a dataset: a digest for each document, one for each group, one for all.

Documents are leaves. Eight neighbours make a node one level up, until a group has one node
left; groups, in order, make the tree above them in the same way. Trees are worked through in bands of
three levels, 512 neighbours at a time, so no task holds more, however large a group is.

Digests travel forward in time: a node's digest waits in a priority queue, ordered by the
label of the parent it is for, until that parent's turn. Between bands, Spark's sorted shuffle
is that queue. A reversed sweep then carries each node's proof down to its children.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from datedim.llm.frames import cut_lineage, small_enough

FAN_OUT = 8
BAND_LEVELS = 3
BAND = FAN_OUT ** BAND_LEVELS
#: Characters of a digest: SHA-256 in lower-case hexadecimal.
_HEX = 64


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values: each as its length in UTF-8 bytes, a colon and the value; ``-`` if NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def numbered(rows: DataFrame, *order: str, name: str = "number") -> DataFrame:
    """``rows`` with consecutive numbers from 0 in the given order; each task sorts only its own range."""
    kept = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                       .withColumn("_row", F.monotonically_increasing_id()))
    part, within = F.shiftright("_row", 33), F.col("_row").bitwiseAND((1 << 33) - 1)
    sizes = kept.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))  # one row for each range
    before = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_before"))
    return kept.withColumn("_part", part).join(F.broadcast(before), "_part") \
        .withColumn(name, F.col("_before") + within).drop("_part", "_row", "_before")


def levels_of(nodes: int) -> int:
    """Levels above ``nodes`` neighbours until one is left."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FAN_OUT), levels + 1
    return levels


def sweep_up(digests: list[str], levels: int) -> dict[tuple[int, int], list[str]]:
    """Children's digests of each node above the given neighbours, by the node's label (level, place).

    Nodes are worked off in the order of their labels, so all children come before their parent.
    """
    queue: list[tuple[int, int, int, str]] = []  # level and place of the parent, place of the child, its digest
    if levels:
        queue = [(1, i // FAN_OUT, i, digest) for i, digest in enumerate(digests)]  # sorted, thus a heap
    children: dict[tuple[int, int], list[str]] = {}
    while queue:
        level, place = queue[0][:2]
        received = []
        while queue and queue[0][:2] == (level, place):
            received.append(heappop(queue)[3])
        children[level, place] = received
        if level < levels:
            heappush(queue, (level + 1, place // FAN_OUT, place, digest_of(received)))
    return children


def digest_of(children: list[str]) -> str:
    return sha256("".join(children).encode("ascii")).hexdigest()


def sweep_down(children: dict[tuple[int, int], list[str]], levels: int, proof: str, turns: str) -> list[tuple[str, str]]:
    """(proof, turns) of each neighbour at the bottom, from those of the node ``levels`` above them.

    A proof holds the digests of all siblings, from the bottom up. For each level, turns hold
    two digits: the place among the children, and the number of children.
    """
    received = {(levels, 0): (proof, turns)}
    for level, place in sorted(children, reverse=True):
        above, turned = received.pop((level, place))
        digests = children[level, place]
        for i in range(len(digests)):
            siblings = "".join(digests[:i] + digests[i + 1:])
            received[level - 1, place * FAN_OUT + i] = siblings + above, f"{i}{len(digests)}{turned}"
    return [received[label] for label in sorted(received)]


def fold(leaf: str, proof: str, turns: str) -> str:
    """The root that a leaf and its proof lead to: that of the manifest, if neither was changed."""
    at = 0
    for i in range(0, len(turns), 2):
        place, of = int(turns[i]), int(turns[i + 1])
        split, end = at + place * _HEX, at + (of - 1) * _HEX
        leaf = digest_of([proof[at:split], leaf, proof[split:end]])
        at = end
    return leaf


def folded_root(leaf: Column | str, proof: Column | str, turns: Column | str) -> Column:
    """``fold`` for columns."""

    def fold_all(leaves: pd.Series, proofs: pd.Series, turned: pd.Series) -> pd.Series:
        return pd.Series([fold(*row) for row in zip(leaves, proofs, turned, strict=True)], dtype=object)

    return F.pandas_udf(fold_all, "string")(leaf, proof, turns)


def _band_levels(size: int) -> int:
    return min(BAND_LEVELS, levels_of(size))


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"place div {BAND}"))


def _up(nodes: DataFrame) -> DataFrame:
    """The nodes one band up. ``tree``, ``place`` and ``size``, the tree's nodes on this level, tell where one is."""

    def lift(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree, block, size = (table.column(c)[0].as_py() for c in ("tree", "block", "size"))
        levels, digests = _band_levels(size), table.column("digest").to_pylist()
        top = digest_of(sweep_up(digests, levels)[levels, 0]) if levels else digests[0]
        return pa.table({"tree": [tree], "place": [block], "size": [-(-size // BAND)], "digest": [top]})

    return _blocks(nodes.select("tree", "place", "size", "digest")).groupBy("tree", "block") \
        .applyInArrow(lift, "tree long, place long, size long, digest string")


def _down(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """``nodes`` with their ``proof`` and ``turns``, from those of the nodes one band up."""

    def lower(below: pa.Table, above: pa.Table) -> pa.Table:
        below = below.sort_by("place")
        levels = _band_levels(below.column("size")[0].as_py())
        found = sweep_down(sweep_up(below.column("digest").to_pylist(), levels), levels,
                           above.column("proof")[0].as_py(), above.column("turns")[0].as_py())
        return below.drop_columns("block").append_column("proof", pa.array([p for p, _ in found], pa.string())) \
            .append_column("turns", pa.array([t for _, t in found], pa.string()))

    above = tops.select("tree", F.col("place").alias("block"), "proof", "turns").groupBy("tree", "block")
    schema = T.StructType([*nodes.schema.fields, T.StructField("proof", T.StringType()), T.StructField("turns", T.StringType())])
    return _blocks(nodes).groupBy("tree", "block").cogroup(above).applyInArrow(lower, schema)


def _sweep(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes of each band from the bottom up, and each tree's single node at the top."""
    size, bands = nodes.agg(F.max("size")).first()[0] or 0, []
    while not bands or size > 1:
        bands.append(nodes)
        nodes, size = cut_lineage(_up(nodes)), -(-size // BAND)
    return bands, nodes


def merkle_manifest(leaves: DataFrame, group: str = "lang", key: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot``, ``root``, ``proof`` and ``turns``.

    ``leaf`` is each row's digest (see ``leaf_digest``). Rows of a group are ordered by ``key``, NULL first,
    and rows with the same key by their digest. Groups are ordered by their value, NULL first, text by its
    bytes. ``subroot`` is the digest of a row's group, ``root`` that of all. ``fold`` makes ``root`` again from
    the leaf, ``proof`` and ``turns``. Other columns are kept, unless they have one of these names; leave out
    texts, as all columns travel along. An empty table gives no rows.
    """
    rows = leaves.select(F.struct(*leaves.columns).alias("row"), F.col(group).alias("group"), F.col(key).alias("key"),
                         F.col(leaf).alias("digest"))
    ordered = numbered(cut_lineage(rows), "group", "key", "digest")  # ranges are sampled first: digests are made once
    groups = cut_lineage(ordered.groupBy("group").agg(F.min("number").alias("first"), F.count("*").alias("size")))
    groups = cut_lineage(numbered(groups, "first", name="tree"))
    placed = cut_lineage(ordered.alias("o").join(small_enough(groups).alias("g"), F.expr("o.group <=> g.group")).select(
        "g.tree", (F.col("o.number") - F.col("g.first")).alias("place"), "g.size", "o.digest", "o.row"))
    bands, subroots = _sweep(placed)
    upper_bands, top = _sweep(subroots.select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(groups.count()).cast("long").alias("size"), "digest"))
    found = top.select("tree", "place", F.lit("").alias("proof"), F.lit("").alias("turns"))
    for band in reversed(upper_bands):
        found = _down(band, found)
    found = found.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", "turns")
    for band in reversed(bands):
        found = _down(band, found)
    root = top.first()
    tops = small_enough(subroots.select("tree", F.col("digest").alias("subroot")))
    added = ("subroot", "root", "proof", "turns")
    return found.join(tops, "tree").withColumn("root", F.lit(root["digest"] if root else None).cast("string")) \
        .select(*(F.col("row")[c].alias(c) for c in leaves.columns if c not in added), *added)
