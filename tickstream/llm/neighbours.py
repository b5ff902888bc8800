"""Nearest neighbours of vectors by cross-polytope hashing.

A hash table turns all vectors by the same pseudo-random rotation (random signs
and a fast Hadamard transform, three times) and puts each into the bucket of the
signed axis nearest to it.  A query looks into the buckets of its nearest axes
in every table.  All vectors found there are compared with it exactly.  Queries
that find too few are compared with all vectors.

Buckets are split into blocks of bounded size on both sides, so neither a bucket
that very many vectors share nor a large set of queries meets in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TABLES = 4
# The share of a table's buckets that a query looks into.  A quarter finds over
# 0.9 of the 20 nearest even among vectors without any clusters; vectors with
# close neighbours need far less.
PROBED = 0.25
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 4_000


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Pseudo-random rotation of row vectors, padded with zeros to a power of two."""
    n, dim = vectors.shape
    size = 1 << max(1, (dim - 1).bit_length())
    out = np.zeros((n, size))
    out[:, :dim] = vectors
    rng = np.random.default_rng(seed)
    for _ in range(3):
        out = out * rng.choice([-1.0, 1.0], size)
        step = 1
        while step < size:
            pairs = out.reshape(n, -1, 2, step)
            out = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2).reshape(n, size)
            step *= 2
        out /= np.sqrt(size)
    return out


def nearest_axes(vectors: np.ndarray, seed: int, n: int) -> np.ndarray:
    """The ``n`` nearest signed axes of each rotated vector, nearest first."""
    turned = rotate(vectors, seed)
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")[:, :n]


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products, each summed from the first component to the last.

    The fixed order gives equal vectors exactly equal scores, so ties are ties.
    """
    scores = np.zeros((len(queries), len(vectors)))
    for q, v in zip(queries.T, vectors.T):
        scores += np.multiply.outer(q, v)
    return scores


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(rows, -1)


def _buckets(vectors: DataFrame, tables: int, probed: float | None) -> DataFrame:
    """``id, vector, slot, bucket``: the nearest bucket in each table, or all probed ones."""

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch["vector"], batch.num_rows)
            x = x / np.abs(x).max(1, keepdims=True)
            for slot in range(tables):
                axes = 2 << max(1, (x.shape[1] - 1).bit_length())
                near = nearest_axes(x, slot, 1 if probed is None else max(1, round(axes * probed)))
                rows = pa.array(np.repeat(np.arange(len(x)), near.shape[1]))
                yield pa.record_batch(
                    [batch["id"].take(rows), batch["vector"].take(rows), pa.array(np.full(near.size, slot, "i4")), pa.array(near.ravel().astype("i4"))],
                    names=["id", "vector", "slot", "bucket"],
                )

    return vectors.mapInArrow(run, "id bigint, vector array<double>, slot int, bucket int")


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id, vector`` without rows that cannot be compared.

    Rows without id take no part, nor do vectors that are NULL, zero, hold NULL
    or non-finite components, or have another length than most.
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists(v, lambda x: x != 0))
    common = rows.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(v) == (common["n"] if common else 0))


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding", tables: int = TABLES, probed: float = PROBED
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors found with the largest inner product.

    Queries are the rows for which ``is_query`` (an expression on ``id``) holds;
    candidates are all rows but those with the query's own id.  Equal scores are
    ranked by id.  Vectors are hashed by their direction, so the search is meant
    for vectors of about equal length.  Repeated rows count once.  A query has
    fewer than ``k`` rows only if there are fewer candidates.
    """
    rows = usable(vectors, id_column, vector_column)
    queries = rows.where(is_query)
    first = _search(rows, queries, k, tables, probed).checkpoint()
    others = rows.select("id").distinct().count() - 1
    full = first.groupBy("query_id").agg(F.max("rank").alias("n"), F.countDistinct("vec_id").alias("ids")).where((F.col("n") >= k) | (F.col("ids") >= others))
    short = queries.join(full, F.col("id") == F.col("query_id"), "left_anti")
    if others < 1 or short.isEmpty():
        return first
    # All buckets of one table hold every vector once.
    return first.join(full, "query_id", "left_semi").unionByName(_search(rows, short, k, 1, 1.0))


def _search(rows: DataFrame, queries: DataFrame, k: int, tables: int, probed: float) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best vectors in the probed buckets."""
    query_blocks = 1 + queries.count() // BLOCK_QUERIES
    index = _buckets(rows, tables, None)
    # One row per table and signed axis.
    sizes = index.groupBy("slot", "bucket").agg((F.floor(F.count(F.lit(1)) / BLOCK_VECTORS) + 1).cast("int").alias("blocks")).checkpoint()
    numbers = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    part = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    left = _buckets(queries, tables, probed).join(F.broadcast(sizes), ["slot", "bucket"]).select("*", numbers(F.col("blocks")).alias("v_block"))
    left = left.withColumn("q_block", part(F.lit(query_blocks))).drop("blocks")
    right = index.join(F.broadcast(sizes), ["slot", "bucket"]).withColumn("v_block", part(F.col("blocks"))).drop("blocks")
    right = right.select("*", numbers(F.lit(query_blocks)).alias("q_block"))

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if asked.num_rows and held.num_rows:
            q_ids, v_ids = asked["id"].to_numpy(), held["id"].to_numpy()
            order = np.argsort(v_ids, kind="stable")
            v_ids, v = v_ids[order], _matrix(held["vector"], len(v_ids))[order]
            q = _matrix(asked["vector"], len(q_ids))
            for a in range(0, len(q), 128):
                scores = inner_products(q[a : a + 128], v)
                scores[q_ids[a : a + 128, None] == v_ids[None]] = -np.inf
                for i, row in enumerate(scores):
                    # All that reach the k-th best score, then by score and id.
                    least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    best = np.flatnonzero((row >= least) & (row > -np.inf))
                    best = best[np.argsort(-row[best], kind="stable")][:k]
                    out.append((np.full(len(best), q_ids[a + i]), v_ids[best], row[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    key = ["slot", "bucket", "v_block", "q_block"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, "query_id bigint, vec_id bigint, score double")
    # A vector found in several tables has one score there, so it takes one place.
    place = F.dense_rank().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score").distinct()
