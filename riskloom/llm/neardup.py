"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification and grouping."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.graph import components, smallest_reachable
from riskloom.llm.spans import BASE, Sums, byte_codes, mix, not_space, texts, words
from riskloom.llm.store import stored
from riskloom.sources.tables import read_parquet

BANDS, ROWS = 24, 4  # at a similarity of 0.8, three pairs in a million share no band
SLOTS = 97  # the next prime, so that a stride visits every slot once
BLOCK = 500  # texts of one band that one comparison takes from either side
SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def shingles(column: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """First row of a run of rows, and for each row its sorted distinct shingles of ``size`` words.

    A text of fewer words is one shingle, one without words has none.
    """
    for first, _, raw, at in texts(column):
        start, end, rows = words(raw, at, not_space())
        sums = Sums(Sums(byte_codes(lower=True)[raw]).of(start, end))
        last = np.arange(len(start)) + size
        whole = sums.of(np.arange(max(0, len(start) - size + 1)), last[: max(0, len(start) - size + 1)])
        short = np.flatnonzero((np.diff(rows) < size) & (np.diff(rows) > 0))
        alone = dict(zip(short.tolist(), sums.of(rows[short], rows[short + 1])))
        yield first, [np.array([alone[r]]) if r in alone else np.unique(whole[a : max(a, b - size + 1)])
                      for r, (a, b) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist()))]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash: every element ranks the slots in an order of its own and offers slot number j a value in [j, j + 1).

    A slot keeps its smallest offer.  Once all slots of a set hold values below
    j + 1, later offers cannot win, so its elements stop.
    """
    slots = np.full(len(sets) * SLOTS, np.iinfo(np.uint64).max, np.uint64)
    size = np.array([len(s) for s in sets])
    own = np.repeat(np.arange(len(sets)), size)
    element = np.concatenate([*sets, np.empty(0, np.uint64)])
    order = mix(element + np.uint64(BASE))
    slot, stride = order % np.uint64(SLOTS), (order >> np.uint64(32)) % np.uint64(SLOTS - 1) + np.uint64(1)
    for j in range(SLOTS):
        offer = (np.uint64(j) << np.uint64(56)) | (mix(element + np.uint64(j * 0xC2B2AE3D27D4EB4F % 2**64)) >> np.uint64(8))
        np.minimum.at(slots, own * SLOTS + slot.astype(np.int64), offer)
        going = (slots.reshape(-1, SLOTS).max(axis=1) >> np.uint64(56) > j)[own]
        if not going.any():
            break
        own, element, stride = own[going], element[going], stride[going]
        slot = (slot[going] + stride) % np.uint64(SLOTS)
    return slots.reshape(-1, SLOTS)


def sign(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingles(batch.column(1), size):
                slots = signatures(sets)[:, : BANDS * ROWS].reshape(len(sets) * BANDS, ROWS)
                keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), len(sets))
                for i in range(ROWS):
                    keys = mix(keys * np.uint64(BASE) + slots[:, i])
                n = np.array([len(s) for s in sets])
                ends = np.append(0, np.cumsum(np.where(n > 0, BANDS, 0)))
                bands = pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(keys.view(np.int64)[np.repeat(n > 0, BANDS)]))
                totals = [np.array([f(s) for s in sets], np.uint64).view(np.int64) for f in (
                    lambda s: s.sum(dtype=np.uint64), lambda s: np.bitwise_xor.reduce(mix(s + np.uint64(1))))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array(n), *map(pa.array, totals), bands],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return run


def confirm(size: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the pairs whose whole sets are similar enough."""

    def sets(column: pa.Array) -> Iterator[np.ndarray]:
        for _, found in shingles(column, size):
            yield from found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(sets(batch.column(2)), sets(batch.column(3))):
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def common(sets: list[np.ndarray], most: int = 1 << 23) -> np.ndarray:
    """The number of shared elements of every two sets, by products of incidence matrices of up to ``most`` cells."""
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.cumsum(count > 1) - 1
    row, column = row[count[column] > 1], shared[column[count[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total, width = np.zeros((len(sets), len(sets)), np.float32), max(1, most // len(sets))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        there = np.zeros((len(sets), int(column[b - 1]) - first + 1), np.float32)
        there[row[a:b], column[a:b] - first] = 1
        total += there @ there.T
    return total.astype(np.int64)


def compare(size: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare all texts of one band, or of two of its blocks, and link each to the smallest it reaches there."""

    def linked(texts: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        ids, parts, sets = zip(*texts)
        tied = np.empty(0, int)
        if len(set(parts)) > 1:
            both, n = common(list(sets)), np.array([len(s) for s in sets])
            least = smallest_reachable(100 * both >= percent * (n[:, None] + n[None, :] - both))
            tied = np.flatnonzero(least != np.arange(len(ids)))
        ids = np.array(ids)
        return pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[least[tied]] if len(tied) else ids[tied])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch in batches:
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            ids, parts = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            for first, found in shingles(batch.column(5), size):
                for i, one in enumerate(found, first):
                    if keys[i] != key and held:
                        yield linked(held)
                        held = []
                    key = keys[i]
                    held.append((ids[i], parts[i], one))
        if held:
            yield linked(held)

    return run


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are similar by at least ``percent`` per cent (Jaccard).

    Words are what white space separates, with A-Z in lower case.  Returns one
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable over links) and ``kept`` (whether that is the row's own).

    Equal sets form one class and only its first document goes on.  Classes that
    share a band are first compared with the smallest of the band, which joins
    nearly all copies; bands that still hold several groups are then compared
    in full, block by block, and no pair of texts becomes a row.  A text without words, null included, links with nothing; a
    row without an id is its own group, with a null component.  The bands suit
    80 per cent or more.
    """
    signed = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(sign(size), SIGNED))
    sets = ["set_a", "set_b"]
    classes = signed.filter("n_shingles > 0 and doc_id is not null").groupBy(*sets).agg(F.min("doc_id").alias("class"))
    first = signed.join(classes.select("class"), F.col("doc_id") == F.col("class"), "left_semi")
    bands = first.select("doc_id", F.explode("bands").alias("band")).distinct()
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    bands = stored(bands.join(shared.drop("last"), "band"))
    text = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("body"))

    def links(pairs: DataFrame) -> DataFrame:
        other = pairs.distinct().join(text, F.col("b") == F.col("id")).select("a", "b", F.col("body").alias("other"))
        both = other.join(text, F.col("a") == F.col("id")).select("a", "b", "body", "other")
        return stored(both.mapInArrow(confirm(size, percent), "a long, b long"))

    found = links(bands.filter("first < doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    groups = components(found)
    part = F.coalesce("component", "doc_id").alias("part")
    placed = bands.join(groups, F.col("doc_id") == F.col("node"), "left").select("band", "doc_id", "first", part)
    split = placed.groupBy("band").agg(F.min("part").alias("least"), F.max("part").alias("most"), F.ceil(F.count("*") / BLOCK).alias("blocks"))
    apart = placed.join(split.filter("least < most"), "band").withColumn("block", F.expr("pmod(xxhash64(doc_id), blocks)"))
    apart = apart.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    apart = apart.select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc_id", "part")
    apart = apart.join(text, F.col("doc_id") == F.col("id")).drop("id").repartition("band", "low", "high")
    more = stored(apart.sortWithinPartitions("band", "low", "high").mapInArrow(compare(size, percent), "a long, b long"))
    groups = components(found.union(more)).withColumnRenamed("node", "class")
    known = classes.join(groups, "class", "left").select(*sets, F.coalesce("component", "class").alias("component_id"))
    rows = signed.drop("bands").join(known, sets, "left")
    own = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", "n_shingles", own.alias("component_id"),
                       F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(read_parquet(spark, folder, "documents"), size=2, percent=80)
