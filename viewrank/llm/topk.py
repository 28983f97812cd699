"""Exact top-k search by inner product, a block of documents at a time.

Each component of a vector is a term. Vectors are put in an order where
neighbours are alike and cut into blocks, and a block keeps the largest and smallest value of every
term. For a query, their weighted sum bounds the score of all vectors in the
block. A query visits blocks from the highest bound down, scores each through
the block's forward index (its vectors side by side), and stops as soon as the
next bound is below its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
BLOCK = 256
# Vectors and queries that meet in one task.
SHARD_VECTORS = 32_768
SHARD_QUERIES = 8_192
LONG = np.iinfo(np.int64)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of whole numbers; vectors shorter than ``width`` end in zeros."""
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products as 64-bit integers; what they cannot hold becomes the largest or smallest of them."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, LONG.min, LONG.max).astype(np.int64)


def _alike(vectors: np.ndarray) -> np.ndarray:
    """An order whose blocks hold vectors that are alike.

    The vectors are halved again and again, between the small and the large
    values of the component that varies most. Only the last block may be short.
    """
    order, parts = [np.arange(0)], [np.arange(len(vectors))]
    while parts:
        part = parts.pop()
        if len(part) <= BLOCK:
            order.append(part)
            continue
        values = vectors[part]
        with np.errstate(over="ignore", invalid="ignore"):
            values = values[:, values.var(axis=0).argmax()]
        half = -(-len(part) // BLOCK) // 2 * BLOCK
        split = np.argpartition(values, half)
        parts += [part[split[half:]], part[split[:half]]]
    return np.concatenate(order)


def search_blocks(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of each query, ties to the smaller id: query number, vector id and score."""
    order = _alike(vectors)
    ids, vectors = ids[order], vectors[order]
    starts = np.arange(0, len(ids), BLOCK)
    largest, smallest = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    bounds = up @ largest.T + down @ smallest.T
    # The bound may round down where it is large; the next float up is safe.
    bounds = np.nextafter(bounds + np.abs(bounds) * 1e-12, np.inf)
    visits = np.argsort(-bounds, axis=1, kind="stable")

    scores = np.full((len(queries), k), LONG.min)
    found = np.full((len(queries), k), LONG.max)
    active = np.arange(len(queries))
    for turn in range(len(starts)):
        filled = found[active, -1] != LONG.max
        active = active[~filled | (bounds[active, visits[active, turn]] >= scores[active, -1])]
        if not len(active):
            break
        block = visits[active, turn]
        for b in np.unique(block).tolist():
            mine = active[block == b]
            here = slice(b * BLOCK, min((b + 1) * BLOCK, len(ids)))
            new = _products(queries[mine], vectors[here])
            key = np.broadcast_to(ids[here], new.shape)
            own = key == query_ids[mine][:, None]
            all_scores = np.hstack([scores[mine], np.where(own, LONG.min, new)])
            all_ids = np.hstack([found[mine], np.where(own, LONG.max, key)])
            best = np.lexsort((all_ids, ~all_scores), axis=1)[:, :k]  # ~x falls as x rises, without overflow
            scores[mine] = np.take_along_axis(all_scores, best, 1)
            found[mine] = np.take_along_axis(all_ids, best, 1)
    row, column = np.nonzero(found != LONG.max)
    return row, found[row, column], scores[row, column]


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, vector: str = "embedding") -> DataFrame:
    """For each row where ``is_query`` holds, the k other rows with the highest inner product.

    Components count as floor(1024 * x), so scores are whole numbers and exact.
    ``is_query`` is a condition on vec_id. Returns query_id, rank (from 1),
    vec_id and score; ties go to the smaller vec_id. With fewer than k other
    rows, all are returned.

    Rows without a vec_id, and vectors that are null or hold a null or a value
    that is not finite, take no part. Of rows that share a vec_id, the one with
    the smallest vector counts. Shorter vectors count as ending in zeros, and an
    empty table gives no rows. Columns other than vec_id and ``vector`` are not
    read.
    """
    value = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(vector).isNotNull() & F.col("vec_id").isNotNull() & finite).select("vec_id", value.alias("values"))
    one_each = usable.groupBy("vec_id").agg(F.min("values").alias("values"))
    sizes = usable.agg(F.count("*"), F.count(F.when(is_query, 1)), F.max(F.size("values"))).first()
    shards, sets, width = max(1, -(-sizes[0] // SHARD_VECTORS)), max(1, -(-sizes[1] // SHARD_QUERIES)), max(1, sizes[2] or 1)

    dealt = one_each.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    dealt = dealt.withColumn("set", F.explode(F.sequence(F.lit(0), F.lit(sets - 1))))
    asked = one_each.where(is_query).withColumn("set", F.pmod(F.xxhash64("vec_id"), F.lit(sets)).cast("int"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))

    def search(stored: pa.Table, wanted: pa.Table) -> pa.Table:
        if not stored.num_rows or not wanted.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        data, queries = (np.floor(_matrix(t.column("values"), width) * SCALE) for t in (stored, wanted))
        query_ids = wanted.column("vec_id").to_numpy()
        row, ids, scores = search_blocks(stored.column("vec_id").to_numpy(), data, query_ids, queries, k)
        return pa.table({"query_id": query_ids[row], "vec_id": ids, "score": scores})

    found = dealt.groupBy("shard", "set").cogroup(asked.groupBy("shard", "set")).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
