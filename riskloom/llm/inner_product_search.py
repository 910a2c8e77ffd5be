"""Exact top-k inner products by reading sorted lists only from their tops.

Every dimension has two lists of the vectors: by falling component for
queries whose own component is positive, by rising component for the others.
Lists are read in step.  What has been read of a vector, with the best or the
worst that its unread components can still be, bounds its score from above and
below.  Reading ends when all but a few vectors are out of reach of the k-th
lower bound; the exact scores of those few decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.store import stored
from riskloom.sources.tables import read_parquet

CELL = 4096  # about as many vectors, and as many queries, as one comparison holds
TOGETHER = 512  # queries that read the lists together
FIRST_DEPTH = 256  # positions that the first round reads; every round reads twice as many
HELD = 64  # vectors whose scores are worked out once all others are out of reach


def best(ids: np.ndarray, vectors: np.ndarray, names: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
    """Query, vector and score of the ``k`` highest inner products of each query with other ids, ties to smaller ids."""
    n, found = len(ids), []
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * vectors.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64  # floating point is exact for whole numbers up to there
    order = np.argsort(vectors, axis=0, kind="stable")
    rising = np.take_along_axis(vectors, order, axis=0)
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(n)[:, None], axis=0)
    position = np.concatenate([n - 1 - place, place], axis=1)  # of each vector in each list
    component, lists = np.concatenate([vectors, vectors], axis=1).astype(kind), np.concatenate([rising[::-1], rising], axis=1)
    weight = np.concatenate([np.maximum(queries, 0), np.minimum(queries, 0)], axis=1)
    for part in np.array_split(np.arange(len(names)), -(-len(names) // TOGETHER)):
        read = np.zeros((n, len(part)), kind)
        depth, step = 0, FIRST_DEPTH
        while len(part):
            end = min(n, depth + step)
            read += np.where((position >= depth) & (position < end), component, 0) @ weight[part].T.astype(kind)
            unread = (position >= end).astype(kind)
            high, low = (read + unread @ (weight[part] * lists[at]).T.astype(kind) for at in (end - 1, n - 1))
            own = ids[:, None] == names[part]
            low[own] = high[own] = np.iinfo(np.int64).min
            kth = np.partition(low, max(0, n - k), axis=0)[max(0, n - k)]
            able = (high >= kth) & ~own
            done = (able.sum(axis=0) <= max(k, HELD)) | (end == n)
            for i in np.flatnonzero(done):
                held = np.flatnonzero(able[:, i])
                scores = vectors[held] @ queries[part[i]]
                top = np.lexsort((ids[held], -scores))[:k]
                found.append([np.full(len(top), names[part[i]]), ids[held][top], scores[top]])
            part, read, depth, step = part[~done], read[:, ~done], end, 2 * step
    return [np.concatenate(c) for c in zip(*found)] if found else [ids[:0]] * 3


def largest_products(queries: DataFrame, vectors: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``, compared with all.

    Both have ``vec_id`` and ``embedding``; components count as ``floor(scale * x)``.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to smaller
    ids, and fewer rows where there are fewer vectors.

    A query is not compared with rows of its own id, nor with vectors of other
    length.  Rows without an id and vectors that are null or hold null or
    non-finite components take no part.  Queries that share an id count once, with the
    vector that sorts first.  Queries and vectors meet in cells of a grid, so no
    task or driver holds all of either; scores must fit 64 bits.
    """

    def whole(rows: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        numbers = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
        return rows.filter("vec_id is not null and embedding is not null").filter(finite).select(
            F.col("vec_id").cast("long"), numbers.alias("numbers"), F.size("embedding").alias("size"))

    asked = stored(whole(queries).groupBy("vec_id").agg(F.min("numbers").alias("numbers")).withColumn("size", F.size("numbers")))
    offered = whole(vectors)
    blocks, shards = (-(-rows.count() // CELL) or 1 for rows in (asked, offered))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        """Rows in ``parts`` groups, each of which meets every group of the other side."""
        group = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own)
        return rows.select("*", group, F.explode(F.expr(f"sequence(0L, {copies - 1}L)")).alias(other))

    def matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = rows["numbers"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        return rows["vec_id"].to_numpy(), values

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = best(*matrix(right), *matrix(left), k) if len(left) and len(right) else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    cell = ["size", "block", "shard"]
    met = dealt(asked, "block", blocks, "shard", shards).groupBy(cell).cogroup(
        dealt(offered, "shard", shards, "block", blocks).groupBy(cell)).applyInArrow(compare, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_of_every_fiftieth(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one."""
    vectors = read_parquet(spark, folder, "embeddings")
    return largest_products(vectors.filter("vec_id % 50 = 0"), vectors)
