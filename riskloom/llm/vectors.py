"""Near-duplicate embeddings: p-stable hashing in Euclidean space, exact cosine checks and grouping."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.graph import components
from riskloom.llm.spans import BASE, mix
from riskloom.llm.store import stored
from riskloom.sources.tables import read_parquet

TABLES, PROJECTIONS, WIDTH = 32, 14, 2.0  # at a cosine of 0.93 a pair meets in some table with 97 %, at 0.98 with 99.99 %
FEW = 16  # buckets up to this size are compared together
BLOCK = 1000  # vectors of one bucket that one comparison takes from either side


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal dimension, scaled to length 1."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat /= np.abs(flat).max(axis=1, keepdims=True)  # keeps squares of tiny and huge components finite
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def buckets(unit: np.ndarray) -> np.ndarray:
    """The bucket of each vector in each table: quantised random projections, hashed together."""
    rng = np.random.default_rng(unit.shape[1])
    normal = rng.standard_normal((unit.shape[1], TABLES * PROJECTIONS))
    cells = np.floor((unit @ normal + rng.uniform(0, WIDTH, TABLES * PROJECTIONS)) / WIDTH).astype(np.int64)
    cells = cells.view(np.uint64).reshape(len(unit), TABLES, PROJECTIONS)
    keys = np.tile(np.arange(1, TABLES + 1, dtype=np.uint64), (len(unit), 1))
    for i in range(PROJECTIONS):
        keys = mix(keys * np.uint64(BASE) + cells[:, :, i])
    return keys


def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket keys of every vector; the dimension is part of the key."""
    for batch in batches:
        sizes = batch.column(1).value_lengths().to_numpy()
        for size in np.unique(sizes):
            own = pa.array(np.flatnonzero(sizes == size))
            keys = buckets(matrix(batch.column(1).take(own))).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype=np.int32) * TABLES, pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(own), lists], names=["vec_id", "keys"])


def linked(cosine: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare the vectors of each bucket and pair of blocks.

    A pair counts in the first table that joins it only.  Yields the number of
    vectors each one links to (``b`` equals ``a``), and edges that connect them.
    """

    def compare(ids: np.ndarray, side: np.ndarray, copies: np.ndarray, unit: np.ndarray, table: int) -> list[np.ndarray]:
        keys = buckets(unit)
        left, right = (np.flatnonzero(side != 1), np.flatnonzero(side != 0))
        close = unit[left] @ unit[right].T >= cosine
        for earlier in range(table):
            close &= keys[left, earlier][:, None] != keys[right, earlier][None, :]
        within = side[left[0]] == 2
        if within:
            np.fill_diagonal(close, False)
        links = np.zeros(len(ids), np.int64)
        links[left] = close @ copies[right]
        if not within:
            links[right] = close.T @ copies[left]
        group = np.arange(len(ids))
        while True:  # the smallest member reachable, step by step
            least = group.copy()
            np.minimum.at(least, left, np.where(close, group[right][None, :], len(ids)).min(axis=1))
            np.minimum.at(least, right, np.where(close, group[left][:, None], len(ids)).min(axis=0))
            if (least == group).all():
                break
            group = least
        own, tied = np.flatnonzero(links), np.flatnonzero(group != np.arange(len(ids)))
        return [np.append(ids[own], ids[tied]), np.append(ids[own], ids[group[tied]]), np.append(links[own], 0 * tied)]

    def many(a, b, ids, low, high, block, copies, vectors, table) -> list[np.ndarray]:
        """Links within one large bucket, or between two of its blocks."""
        side = np.where(low == high, 2, (block == high).astype(int))
        if not ((side == 2).any() or 0 < side.sum() < b - a):
            return [ids[:0]] * 3
        return compare(ids, side, copies, matrix(vectors.slice(a, b - a)), int(table))

    def few(ids, copies, vectors, table, start, size) -> list[np.ndarray]:
        """Links within many small buckets at once."""
        row = np.repeat(start, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        after = np.repeat(start + size, size) - row - 1  # each row pairs with those that follow it in its bucket
        left = np.repeat(np.arange(len(row)), after)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(after) - after, after)
        if not len(row):
            return [ids[:0]] * 3
        same = vectors.value_lengths().to_numpy()[row]
        outs = []
        for dimension in np.unique(same):
            pairs = (same[left] == dimension) & (same[right] == dimension)
            x, y = left[pairs], right[pairs]
            place = np.cumsum(same == dimension) - 1
            unit = matrix(vectors.take(pa.array(row[same == dimension])))
            close = np.concatenate([np.einsum("ij,ij->i", unit[place[p]], unit[place[q]]) >= cosine
                                    for p, q in zip(*(np.array_split(v, len(x) // 65536 + 1) for v in (x, y)))])
            x, y = x[close], y[close]
            met = buckets(unit[place[x]]) == buckets(unit[place[y]]) if len(x) else np.empty((0, TABLES), bool)
            new = met.argmax(axis=1) == table[row[x]]
            x, y = row[x[new]], row[y[new]]
            outs.append([np.concatenate([ids[x], ids[y], ids[x]]), np.concatenate([ids[x], ids[y], ids[y]]),
                         np.concatenate([copies[y], copies[x], 0 * copies[x]])])
        return [np.concatenate(c) for c in zip(*outs)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held).combine_chunks().sort_by([(c, "ascending") for c in ("key", "low", "high", "vec_id")])
        key, low, high, block, ids, copies, table = (rows[c].to_numpy() for c in (
            "key", "low", "high", "block", "vec_id", "copies", "table"))
        new = np.append(True, (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1]))
        head = np.append(np.flatnonzero(new), len(key))
        vectors = rows["embedding"].combine_chunks()
        size, whole = np.diff(head), low[head[:-1]] == high[head[:-1]]
        small = np.flatnonzero((size > 1) & (size <= FEW) & whole)
        outs = (few(ids, copies, vectors, table, head[part], size[part]) for part in np.array_split(small, len(small) // 4096 + 1))
        large = np.flatnonzero((size > FEW) | (size > 1) & ~whole)
        outs = chain(outs, (many(a, b, *(c[a:b] for c in (ids, low, high, block, copies)), vectors, table[a])
                            for a, b in zip(head[large], head[large + 1])))
        for out in outs:
            if len(out[0]):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in out], names=["a", "b", "links"])

    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    Takes ``vec_id``, ``embedding`` and ``label``.  Returns one row per input row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest vec_id reachable) and ``kept`` (whether that is the row's own).

    Equal vectors form one class that counts with its size.  Large buckets are
    compared block by block; no pair of vectors becomes a row.  No pair below
    the cosine is linked; a pair just at it is missed in about 3 % of cases.
    Null, empty and zero vectors, ones with null or non-finite components, and
    rows without a label or id link with nothing, and nor do unequal dimensions.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = "vec_id is not null and label is not null and embedding is not null"
    usable = F.expr(usable) & finite & F.exists("embedding", lambda x: x != 0)
    classes = rows.filter(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    classes = stored(classes)
    keys = classes.select("vec_id", "embedding").mapInArrow(hashed, "vec_id long, keys array<long>")
    keys = keys.select("vec_id", F.posexplode("keys").alias("table", "bucket"))
    keys = stored(keys.join(classes.select("vec_id", "label"), "vec_id").select(
        "vec_id", "table", F.xxhash64("label", "bucket").alias("key")))
    shared = keys.groupBy("key").count().filter("count > 1").select("key", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    placed = keys.join(shared, "key").withColumn("block", F.expr("pmod(xxhash64(vec_id), blocks)"))
    placed = placed.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    placed = placed.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    found = stored(
        placed.join(classes.drop("label"), "vec_id").drop("blocks", "other").repartition("key", "low", "high")
        .mapInArrow(linked(cosine), "a long, b long, links long"))
    counts = found.filter("a = b").groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    groups = components(found.filter("a <> b").select("a", "b")).withColumnRenamed("node", "class")
    known = classes.withColumnRenamed("vec_id", "class").join(counts, "class", "left").join(groups, "class", "left")
    known = known.select("label", "embedding", F.expr("coalesce(links, 0) + copies - 1").alias("n_links"),
                         F.coalesce("component", "class").alias("component_id"))
    found = rows.join(known, ["label", "embedding"], "left")
    linkable = F.col("vec_id").isNotNull() & F.col("component_id").isNotNull()
    own = F.when(linkable, F.col("component_id")).otherwise(F.col("vec_id"))
    return found.select("vec_id", F.when(linkable, F.col("n_links")).otherwise(F.lit(0)).cast("long").alias("n_links"),
                        own.alias("component_id"), F.coalesce(own == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of 0.93 or more."""
    return near_duplicate_vectors(read_parquet(spark, folder, "embeddings"))
