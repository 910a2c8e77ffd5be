"""Choosing text like a target by importance resampling over n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.spans import Sums, byte_codes, not_space, texts, words
from riskloom.llm.store import stored
from riskloom.sources.tables import read_parquet

BLOCK = 1 << 24  # bytes of text whose n-grams are looked up together
LEVEL = 18  # of compression; the texts are most of what is moved, and time is not short
EVENLY = 64  # all texts count as if they had this many n-grams, or length alone would decide


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block and batch with the compressed ids and texts, since texts make up most of what is moved."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", LEVEL))
    for batch in batches:
        block = batch.column(0).to_numpy()
        order = np.argsort(block, kind="stable")
        found, first = np.unique(block[order], return_index=True)
        parts = []
        for rows in np.split(order, first[1:]):
            sink = pa.BufferOutputStream()
            part = batch.select([1, 2]).take(pa.array(rows))
            with pa.ipc.new_stream(sink, part.schema, options=options) as out:
                out.write_batch(part)
            parts.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(parts, pa.binary())], names=["block", "packed"])


def unpack(table: pa.Table) -> list[pa.RecordBatch]:
    """The batches of ids and texts that :func:`pack` made."""
    return [batch for part in table["packed"] for batch in pa.ipc.open_stream(part.as_buffer())]


def grams_of(batches: list[pa.RecordBatch], parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words and word pairs in order, and for each occurrence its place among them and its row.

    The upper half of an n-gram's number is its part, the lower half its hash there.
    """
    grams, owners, before = [np.empty(0, np.uint64)], [np.empty(0, np.int32)], 0
    for batch in batches:
        for first, end, raw, at in texts(batch.column(1)):
            start, stop, rows = words(raw, at, not_space())
            row = np.repeat(np.arange(before + first, before + end, dtype=np.int32), np.diff(rows))
            sums = Sums(Sums(byte_codes(lower=True)[raw]).of(start, stop))
            one = np.arange(len(start))
            two = one[:-1][row[1:] == row[:-1]]
            grams += [sums.of(one, one + 1) % np.uint64(parts << 32), sums.of(two, two + 2) % np.uint64(parts << 32)]
            owners += [row, row[two]]
        before += len(batch)
    distinct, place = np.unique(np.concatenate(grams), return_inverse=True)
    return distinct, place, np.concatenate(owners)


def squeezed(values: np.ndarray) -> bytes:
    """Compressed numbers of 32 bits.

    All lowest bytes come first, and so on.  Each kind is compressed by itself,
    since the low bytes are random and the high ones mostly zero.
    """
    planes = [pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in values.astype(np.uint32).view(np.uint8).reshape(-1, 4).T]
    return np.array([len(p) for p in planes], np.uint32).tobytes() + b"".join(planes)


def spread(data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that :func:`squeezed` packed."""
    ends = 16 + np.append(0, np.cumsum(np.frombuffer(data, np.uint32, 4), dtype=np.int64))
    planes = [np.frombuffer(pa.decompress(data[a:b], n, "zstd", asbytes=True), np.uint8) for a, b in zip(ends, ends[1:])]
    return np.stack(planes, axis=1).view(np.uint32).ravel()


def listed(values: np.ndarray) -> bytes:
    """Compressed values of which few differ: each distinct one, commonest first, and every value's place there."""
    distinct, place, times = np.unique(values, return_inverse=True, return_counts=True)
    order = np.argsort(-times, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    return np.uint32(len(order)).tobytes() + distinct[order].tobytes() + squeezed(rank[place])


def unlisted(data: bytes, n: int, kind: type) -> np.ndarray:
    """The ``n`` values that :func:`listed` packed."""
    end = 4 + np.dtype(kind).itemsize * int(np.frombuffer(data, np.uint32, 1)[0])
    return np.frombuffer(data[4:end], kind)[spread(data[end:], n)]


def log_ratios(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id``, ``grams`` (words and word pairs) and ``total``, the sum of log((target count + 1) / (count + 1)) over them.

    Every distinct n-gram has its own counts, however many there are, so no
    process holds them all.  Texts form blocks; a block sends each of its distinct
    n-grams once to the part that counts it, and gets the ratios back in the same
    order.  The sums of ``every`` and ``wanted`` are the totals of the smoothed counts.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(64, size // BLOCK)

    def block(key: F.Column) -> F.Column:
        return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias("block")

    def ask(rows: pa.Table, marks: pa.Table) -> pa.Table:
        batches = unpack(rows)
        distinct, place, row = grams_of(batches, parts)
        marked = [np.asarray(pc.is_in(b.column(0), value_set=marks["doc_id"].combine_chunks(), skip_nulls=True)) for b in batches]
        every = np.bincount(place, minlength=len(distinct))
        wanted = np.bincount(place[np.concatenate([np.empty(0, bool), *marked])[row]], minlength=len(distinct))
        counts = every << 32 | wanted
        part, first = np.unique((distinct >> np.uint64(32)).astype(np.int32), return_index=True)
        spans = list(zip(first, np.append(first[1:], len(distinct))))
        own = rows["block"][0].as_py() if len(rows) else 0
        return pa.table({
            "part": part, "block": pa.array([own] * len(part), pa.int32()), "n": pa.array([b - a for a, b in spans], pa.int64()),
            "keys": pa.array([squeezed(np.diff(distinct[a:b].astype(np.uint32), prepend=np.uint32(0))) for a, b in spans], pa.binary()),
            "counts": pa.array([listed(counts[a:b]) for a, b in spans], pa.binary())})

    def answer(asked: pa.Table) -> pa.Table:
        sizes = asked["n"].to_pylist()
        keys = np.concatenate([np.cumsum(spread(k.as_py(), n), dtype=np.uint32) for k, n in zip(asked["keys"], sizes)])
        distinct, place = np.unique(keys, return_inverse=True)
        counts = np.concatenate([unlisted(c.as_py(), n, np.int64) for c, n in zip(asked["counts"], sizes)])
        every, wanted = (1 + np.bincount(place, own) for own in (counts >> 32, counts & 0xFFFFFFFF))
        ratio = np.log(wanted / every).astype(np.float32)[place]
        first = np.arange(len(sizes)) == 0  # the totals of a part go with one of its answers
        return pa.table({
            "block": asked["block"], "part": asked["part"], "n": asked["n"],
            "ratios": pa.array([listed(r) for r in np.split(ratio, np.cumsum(sizes)[:-1])], pa.binary()),
            "every": first * every.sum(), "wanted": first * wanted.sum()})

    def weigh(rows: pa.Table, answers: pa.Table) -> pa.Table:
        batches = unpack(rows)
        _, place, row = grams_of(batches, parts)
        answers = answers.sort_by("part")
        found = (unlisted(r.as_py(), n.as_py(), np.float32) for r, n in zip(answers["ratios"], answers["n"]))
        ratio = np.concatenate([np.empty(0), *found])
        ids = pa.chunked_array([b.column(0) for b in batches], pa.int64())
        first = np.arange(len(ids)) == 0
        return pa.table({
            "doc_id": ids, "grams": np.bincount(row, minlength=len(ids)), "total": np.bincount(row, ratio[place], minlength=len(ids)).astype(float),
            "every": first * float(np.sum(answers["every"])), "wanted": first * float(np.sum(answers["wanted"]))})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    # rows without an id are dealt by text, so that they do not make one block
    rows = rows.select(block(F.coalesce("doc_id", F.xxhash64("text"))), "doc_id", "text").mapInArrow(pack, "block int, packed binary")
    marks = target.select(F.col("doc_id").cast("long")).filter("doc_id is not null").distinct().select(block(F.col("doc_id")), "doc_id")
    asked = rows.groupBy("block").cogroup(marks.groupBy("block")).applyInArrow(
        ask, "part int, block int, n long, keys binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(answer, "block int, part int, n long, ratios binary, every double, wanted double")
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        weigh, "doc_id long, grams long, total double, every double, wanted double")


def largest_from(rows: DataFrame, column: str, k: int) -> int:
    """The ``k``-th largest value of a long column, found by counting in ever finer bins."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) // 4096 + 1
        inside = rows.filter(F.col(column).between(low, high))
        counts = inside.groupBy(((F.col(column) - low) / width).cast("long").alias("bin")).count().sort(F.desc("bin"))
        for place, n in counts.collect():  # at most 4,096 rows
            if n >= k:
                low, high = low + place * width, min(high, low + (place + 1) * width - 1)
                break
            k -= n
    return low


def resample(docs: DataFrame, target: DataFrame, share: float = 0.8, seed: int = 0) -> DataFrame:
    """Draw ``share`` of ``docs`` without replacement, favouring texts like those whose ``doc_id`` is in ``target``.

    Two bag-of-n-grams models, of the target and of all texts, give each text its
    log weight: the mean log ratio over its words and word pairs.  Adding Gumbel
    noise, drawn from the id and the seed, and keeping the largest sums is
    sampling in proportion to the weights.  Returns ``doc_id``, ``log_weight``,
    ``sum`` and ``kept`` for every row.  Texts without words weigh as if average;
    rows with equal ids are drawn together.
    """
    weighed = stored(log_ratios(docs, target))
    every, wanted = weighed.agg(F.sum("every"), F.sum("wanted")).first()
    mean = F.col("total") / F.col("grams") + math.log((every or 1) / (wanted or 1))
    even = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / 2**53
    weighed = weighed.select("doc_id", F.when(F.col("grams") > 0, EVENLY * mean).otherwise(0.0).alias("log_weight"))
    weighed = weighed.withColumn("sum", F.col("log_weight") - F.log(-F.log(even)))
    ranked = weighed.select(F.floor(F.col("sum") * 2**32).alias("rank"))
    k = round(share * ranked.count())
    least = largest_from(ranked, "rank", k) if k else 2**63 - 1
    return weighed.withColumn("kept", F.floor(F.col("sum") * 2**32) >= least)


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Four fifths of the documents, drawn to resemble those labelled as of good quality."""
    good = read_parquet(spark, folder, "labels").filter("quality = 1")
    return resample(read_parquet(spark, folder, "documents"), good)
