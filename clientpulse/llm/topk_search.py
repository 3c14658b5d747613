"""Exact top-k search over vectors: bounds from segment statistics, coarse to fine, then exact scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Segments per vector at each resolution.
RESOLUTIONS = (4, 16)
QUERIES_PER_BLOCK, VECTORS_PER_BLOCK = 1024, 16_384


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Segment means and deviations, each times the root of the segment's length.

    The product of two rows is at least the inner product of the vectors: the part of the means is exact,
    and the rest of a segment is at most the product of the deviations. As the squared distance is
    |q|^2 + |v|^2 - 2 q.v, this is the same bound as the usual lower bound of the distance.
    """
    starts = np.unique(np.linspace(0, vectors.shape[1], segments, endpoint=False).astype(int))
    length = np.diff(starts, append=vectors.shape[1])
    total = np.add.reduceat(vectors, starts, axis=1)
    rest = np.add.reduceat(vectors**2, starts, axis=1) - total**2 / length
    return np.concatenate([total / np.sqrt(length), np.sqrt(np.maximum(rest, 0))], axis=1)


def _scores(vectors: np.ndarray, query: np.ndarray, small: bool) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond 64 bits become the nearest 64-bit number."""
    if small:
        return (vectors @ query).astype(np.int64)
    whole = [int(x) for x in query]
    exact = (sum(int(a) * b for a, b in zip(v, whole)) for v in vectors)
    return np.array([min(max(x, -(2**63)), 2**63 - 1) for x in exact], np.int64)


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple]:
    """(query id, id, score) of each query's k best vectors, ties to the smaller id."""
    if not len(ids) or not vectors.shape[1]:
        return [(q, i, 0) for q in query_ids.tolist() for i in sorted(ids[ids != q].tolist())[:k]]
    norms = np.sqrt((vectors**2).sum(axis=1))
    levels = [(_statistics(queries, n), _statistics(vectors, n)) for n in RESOLUTIONS]
    small = vectors.shape[1] * np.abs(vectors).max() * np.abs(queries).max(initial=0) < 2.0**53
    found = []
    for n, (query_id, query) in enumerate(zip(query_ids, queries)):
        slack = 1 + 1e-9 * norms * np.sqrt(query @ query)
        left, least = np.flatnonzero(ids != query_id), None
        for of_queries, of_vectors in levels:
            bound = of_vectors[left] @ of_queries[n] + slack[left]
            if len(left) > k:
                # The k most promising give a score that the k-th best is sure to reach.
                first = left[np.argpartition(-bound, k - 1)[:k]]
                reached = _scores(vectors[first], query, small).min()
                least = reached if least is None else max(least, reached)
                left = left[bound >= least]
        score = _scores(vectors[left], query, small)
        for i in np.lexsort([ids[left], ~score])[:k]:  # ~ turns the order round without overflow
            found.append((int(query_id), int(ids[left[i]]), int(score[i])))
    return found


def top_k_inner_product(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """`query_id`, `rank` (from 1), `id` and `score` of the k best rows for each row where `is_query` holds.

    A component x counts as floor(scale * x), so scores are whole numbers; ties go to the smaller id.
    Vectors that are null or hold a null or non-finite component take no part, nor do rows without
    an id. Only vectors of equal length are compared; a row is no result for its own id, and
    a repeated query id is one query.

    Queries and vectors are dealt into blocks of bounded size, each pair of blocks is searched
    in a task of its own, and only k rows per query leave it.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    asked = rows.where(is_query).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).dropDuplicates(["id"])
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    query_blocks = asked.count() // QUERIES_PER_BLOCK + 1
    vector_blocks = rows.count() // VECTORS_PER_BLOCK + 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        df = df.withColumn("size", F.size("vector")).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    asked = dealt(asked, "query_block", query_blocks, "vector_block", vector_blocks)
    rows = dealt(rows, "vector_block", vector_blocks, "query_block", query_blocks)

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        def numbers(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return table["id"].to_numpy(), np.floor(scale * flat.astype(np.float64)).reshape(len(table), -1 if len(table) and len(flat) else 0)

        found = []
        if len(queries) and len(candidates):
            found = best_in_block(*numbers(queries), *numbers(candidates), k)
        columns = [pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))]
        return pa.Table.from_arrays(columns, names=["query_id", "id", "score"])

    keys = ("size", "query_block", "vector_block")
    found = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
