"""Connected components of large graphs by alternating star steps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datedim.llm.frames import cut_lineage


#: About this many edges are kept in a partition, so that small graphs don't make many small files.
_EDGES = 200_000


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the nodes that a partition's edges connect to the smallest of them only."""
    ends = [np.stack([column.to_numpy() for column in batch.columns]) for batch in batches]
    if not ends:
        return
    nodes, at = np.unique(np.concatenate(ends, axis=1), return_inverse=True)
    a, b = at.reshape(2, -1)
    lowest = np.arange(len(nodes))
    while len(a):
        np.minimum.at(lowest, np.maximum(a, b), np.minimum(a, b))
        while (lowest[lowest] != lowest).any():
            lowest = lowest[lowest]
        a, b = lowest[a], lowest[b]
        a, b = a[a != b], b[a != b]
    linked = np.flatnonzero(lowest != np.arange(len(nodes)))
    yield pa.record_batch([pa.array(nodes[linked]), pa.array(nodes[lowest[linked]])], ["u", "v"])


def _contracted(edges: DataFrame, number: int) -> DataFrame:
    """Fewer edges that connect the same nodes; ``number`` is about how many there are now."""
    return cut_lineage(edges.coalesce(number // _EDGES + 1).mapInArrow(_stars, edges.schema))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``edges``.

    ``edges`` has two columns of integers; direction, order and repeats don't matter, and
    edges from a node to itself are left out. Partitions first drop the edges that connect
    nothing new in them, so a dense graph's edges aren't joined. Then each step links a node's neighbours to its
    smallest neighbour, first the larger ones, then the smaller ones, until every node is
    linked to its component only. That takes about as many steps as the logarithm of the
    longest path, and no step gathers a node's neighbours in one place.
    """
    a, b = edges.columns
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = cut_lineage(edges.distinct())
    before, edges = None, _contracted(edges, edges.count())
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()) != before:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v > m").select("v", "m").union(lowest)
        before, edges = now, _contracted(small.toDF("u", "v").distinct(), now[0])
    return edges.union(edges.select("v", "v").distinct()).toDF("node", "component")
