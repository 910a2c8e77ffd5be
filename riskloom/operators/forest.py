"""Random forests of classification trees, grown level by level over distributed rows.

All trees grow at the same time.  For each level one Spark job counts rows and
positive rows by tree, node, drawn feature and bin; the best split of each node
follows from these counts.  Rows keep no state: they find their node again from
the splits so far, and what a tree draws of them follows from their content.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from math import ceil, factorial, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.boosting import BINS, CHUNK, PACKED, binned, draws, unpacked
from riskloom.sources.tables import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

PART_ROWS = 5_000_000  # the most rows in one partition
POSITIVE = float(1 << 26)  # a positive row counts this much more, so that one sum holds both counts


class Level(NamedTuple):
    """By tree and node: the feature and highest left bin of the split, and all and positive rows of both sides."""

    feature: np.ndarray
    bin: np.ndarray
    counts: np.ndarray


def times_drawn() -> np.ndarray:
    """How often a row is in a tree's sample with replacement, by the first 16 bits of its random number."""
    shares = np.cumsum([np.exp(-1) / factorial(k) for k in range(9)])
    return np.searchsorted(shares, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(float)


def best_splits(counts: np.ndarray, drawn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The splits that lower Gini impurity most, from all and positive rows by node, drawn feature and bin.

    A node without such a split sends all rows left.
    """
    left = counts.cumsum(axis=2)
    whole = left[:, :, -1:]
    right = whole - left

    def impurity(side: np.ndarray) -> np.ndarray:  # times the number of rows
        return 2 * side[..., 1] * (side[..., 0] - side[..., 1]) / np.maximum(side[..., 0], 1)

    gain = (impurity(whole) - impurity(left) - impurity(right)).reshape(len(counts), -1)
    nodes, best = np.arange(len(counts)), gain.argmax(axis=1)
    slot, cut = np.divmod(best, BINS)
    cut = np.where(gain[nodes, best] > 1e-9 * np.maximum(whole[:, 0, 0, 0], 1), cut, BINS - 1)
    return drawn[nodes, slot], cut, np.stack([left[nodes, slot, cut], right[nodes, slot, cut]], axis=1).reshape(-1, 2)


def grow(data: DataFrame, features: Sequence[str], label: str, trees: int, depth: int, seed: int) -> tuple[list[Level], list[np.ndarray]]:
    """The levels of all trees, and the edges of each feature's bins.

    Each node draws as many features as the root of their number.
    """
    packed, edges = binned(data, features, label)
    packed = cut_lineage(packed)
    n = packed.agg(F.sum("n")).first()[0] or 0
    if not n:
        raise ValueError("no rows to learn from")
    cores = data.sparkSession.sparkContext.defaultParallelism
    parts = 1 if n <= CHUNK else cores * -(-n // (cores * PART_ROWS))
    blocks, levels, width, often = cut_lineage(packed.select(PACKED).repartition(parts)), [], ceil(sqrt(len(features))), times_drawn()

    for level in range(depth):
        nodes = 2**level
        random = np.random.default_rng([seed, level]).random((trees, nodes, len(features)))
        drawn = np.argpartition(random, width - 1, axis=2)[:, :, :width] if width < len(features) else random.argsort(axis=2)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros((trees, 2, width, nodes * BINS), np.int64)

            def add(rows: list[tuple[bytes, ...]]) -> None:
                labels, _, key, _, bins = unpacked(rows)
                flat, value = bins.ravel(), 1 + POSITIVE * labels
                for tree in range(trees):
                    times = often[draws(key, seed, tree) >> np.uint32(16)]
                    use = np.flatnonzero(times)
                    first, node = use * len(features), np.zeros(len(use), np.int64)
                    for done in levels:
                        node = 2 * node + (flat[first + done.feature[tree][node]] > done.bin[tree][node])
                    weight, place = (times * value)[use], node * BINS
                    own = (flat[first + slot[node]] for slot in drawn[tree].T)
                    sums = np.stack([np.bincount(place + bins, weight, nodes * BINS) for bins in own])
                    positive = np.floor(sums / POSITIVE)
                    found[tree] += np.stack([sums - positive * POSITIVE, positive]).astype(np.int64)

            waiting, size = [], 0
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    waiting, size = [*waiting, row], size + len(row[0])
                    if size >= CHUNK:
                        add(waiting)
                        waiting, size = [], 0
            if waiting:
                add(waiting)
            for tree in range(trees):
                yield pa.RecordBatch.from_arrays([pa.array([tree], pa.int32()), pa.array([found[tree].astype(np.int32).tobytes()], pa.binary())],
                                                 names=["tree", "counts"])

        def split(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(c.as_py(), np.int32).astype(float) for c in table["counts"])
            best = best_splits(total.reshape(2, width, nodes, BINS).transpose(2, 1, 3, 0), drawn[key[0].as_py()])
            return pa.table({"tree": pa.array([key[0].as_py()], pa.int32()), "best": pa.array([cloudpickle.dumps(best)], pa.binary())})

        best = blocks.mapInArrow(count, "tree int, counts binary").groupBy("tree").applyInArrow(split, "tree int, best binary").collect()
        levels.append(Level(*map(np.stack, zip(*(cloudpickle.loads(r["best"]) for r in sorted(best))))))
    return levels, edges
