"""Exact top-k search by inner product, pruned block by block.

Vectors are rounded to integers and treated like weighted documents: each component is a
term. Similar vectors stand next to each other in blocks, and a block keeps each term's
largest and smallest weight. Summed over a query's terms these bound every score in the
block. A query visits blocks from the highest bound down and stops when the next bound is
below its k-th best score, so nothing that belongs in the result is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block; vectors and queries that one task compares at a time.
BLOCK, CHUNK, QUERIES = 64, 16_384, 4_096
_NONE = np.iinfo(np.int64).min


class BlockIndex:
    """Integer vectors in blocks, with the bounds of each block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # Vectors whose strongest terms agree tend to score alike: they go into the same blocks.
        strongest = np.argsort(-np.abs(vectors), axis=1, kind="stable")[:, :3]
        signs = np.take_along_axis(vectors, strongest, axis=1) < 0
        codes = 2 * strongest + signs
        order = np.lexsort((ids, *codes.T[::-1]))
        ids, vectors = ids[order], vectors[order]
        filler = -len(ids) % BLOCK
        self.ids = np.append(ids, np.full(filler, _NONE)).reshape(-1, BLOCK)
        self.vectors = np.concatenate([vectors, np.repeat(vectors[-1:], filler, axis=0)]) \
            .reshape(-1, BLOCK, vectors.shape[1])
        self.high, self.low = self.vectors.max(axis=1), self.vectors.min(axis=1)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Each query's ``k`` best ids and scores; a missing one has the lowest id and score."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        visits = np.argsort(-bounds, axis=1, kind="stable")
        ids = np.full((len(queries), k), _NONE)
        scores = np.full((len(queries), k), _NONE)
        active = np.arange(len(queries))
        for turn in range(visits.shape[1]):
            block = visits[active, turn]
            going = bounds[active, block] >= scores[active, -1]
            active, block = active[going], block[going]
            if not len(active):
                break
            found = np.matmul(self.vectors[block], queries[active][:, :, None])[:, :, 0].astype(np.int64)
            found_ids = self.ids[block]
            found[(found_ids == query_ids[active][:, None]) | (found_ids == _NONE)] = _NONE
            all_ids = np.concatenate([ids[active], found_ids], axis=1)
            all_scores = np.concatenate([scores[active], found], axis=1)
            best = np.lexsort((all_ids, -np.maximum(all_scores, _NONE + 1)), axis=1)[:, :k]
            ids[active] = np.take_along_axis(all_ids, best, axis=1)
            scores[active] = np.take_along_axis(all_scores, best, axis=1)
        return ids, scores


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors; as floats, whose products are exact, where the sums stay below 2**53."""
    ids = table.column("id").to_numpy()
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, flat.reshape(len(ids), -1)


def _compare(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    columns = ["query_id", "vec_id", "score"]
    if not candidates.num_rows or not queries.num_rows:
        return pa.table({c: pa.array([], pa.int64()) for c in columns})
    (ids, vectors), (query_ids, asked) = _matrix(candidates), _matrix(queries)
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(asked).max(initial=0)) * max(1, vectors.shape[1])
    if largest < 2**53:
        vectors, asked = vectors.astype(np.float64), asked.astype(np.float64)
    found, scores = BlockIndex(ids, vectors).search(query_ids, asked, k)
    kept = scores > _NONE
    return pa.table({"query_id": np.repeat(query_ids, k)[kept.ravel()], "vec_id": found[kept], "score": scores[kept]})


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` other rows with the highest score.

    A component x counts as ``floor(scale * x)``; the score is the inner product of these
    integers, and of equal scores the smaller ``key`` comes first. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; fewer than ``k`` rows where there are fewer
    others. Vectors that are NULL, empty, or hold NULL or non-finite components take no part,
    and only vectors of the same length are compared. Keys are taken to be unique.

    Each group of queries meets each group of candidates in one task of bounded size.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.coalesce(usable, F.lit(False))) \
        .select(F.col(key).alias("id"), whole.alias("vector"), F.size(vector).alias("size"), is_query.alias("asks"))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    chunks, groups = total // CHUNK + 1, asking // QUERIES + 1
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("id", "vector", "size", spread(chunks).alias("chunk"), every(groups).alias("group"))
    queries = rows.where("asks").select("id", "vector", "size", spread(groups).alias("group"), every(chunks).alias("chunk"))
    cell = ["size", "chunk", "group"]
    found = candidates.groupBy(*cell).cogroup(queries.groupBy(*cell)).applyInArrow(
        lambda a, b: _compare(a, b, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
