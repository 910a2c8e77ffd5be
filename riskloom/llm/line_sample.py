"""Drawing documents like a target by importance resampling, with every distinct line counted once.

Features are runs of one to three words, hashed into buckets.  Line breaks cut
texts into lines.  Pages of one site share most of their lines, so a line's
features are computed once and count as often as the line occurs.  Runs that
cross a line break are added from the words on both sides of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.store import stored
from riskloom.operators.stats import numbered
from riskloom.sources.tables import read_parquet

BUCKETS = 10_000
LONGEST = 3  # words of a run

#: Letters in lower case, digits and bytes of non-ASCII characters stay; all others become spaces.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def runs(words: list[bytes]) -> np.ndarray:
    """Buckets of all runs of consecutive words; a longer run continues the checksum of the shorter one."""
    spaced = [b" " + word for word in words]
    found = last = list(map(crc32, words))
    for size in range(1, LONGEST):
        last = list(map(crc32, spaced[size:], last))
        found = found + last
    return np.array(found, np.int64) % BUCKETS


def seams(lines: Iterable[tuple[list[bytes], list[bytes]]]) -> list[int]:
    """Buckets of the runs that cross line breaks, from the first and the last two words of each line."""
    found, before = [], []
    for head, tail in lines:
        for end in range(1, min(len(head), LONGEST - 1) + 1):  # runs that end in this line and start before it
            for start in range(1, min(len(before), LONGEST - end) + 1):
                found.append(crc32(b" ".join(before[-start:] + head[:end])) % BUCKETS)
        before = (before + tail)[1 - LONGEST :]
    return found


def ends(line: bytes) -> tuple[list[bytes], list[bytes]]:
    """The first two and the last two words of a line in plain letters; a shorter line gives all it has."""
    most = LONGEST - 1
    return line.split(None, most)[:most], line.rsplit(None, most)[-most:]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def totals(batches: Iterator[pa.RecordBatch], count) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            count(batch, total)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    def of_lines(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for line, times in zip(batch.column(0), batch.column(1).to_pylist()):
            np.add.at(total, runs(line.as_py().translate(PLAIN).split()), times)

    def of_seams(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for text in batch.column(0):
            np.add.at(total, np.array(seams(map(ends, text.as_py().translate(LINES).split(b"\n"))), int), 1)

    filled = texts.filter("text is not null").select("text")
    lines = filled.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").count()
    parts = [
        lines.select(F.col("line").cast("binary"), "count").mapInArrow(lambda b: totals(b, of_lines), "bucket long, n long"),
        filled.select(F.col("text").cast("binary")).mapInArrow(lambda b: totals(b, of_seams), "bucket long, n long"),
    ]
    found = np.zeros(BUCKETS, np.int64)
    for bucket, n in parts[0].union(parts[1]).groupBy("bucket").agg(F.sum("n")).collect():  # one row per bucket
        found[bucket] = n
    return found


#: As PLAIN, but line breaks stay.
LINES = PLAIN[:10] + b"\n" + PLAIN[11:]


def gains(every: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A feature's log ratio of target to corpus frequency in thousandths, by bucket; each count is one higher."""
    size = [float(counts.sum() + BUCKETS) for counts in (target, every)]
    return np.array([math.floor(1000 * math.log((t + 1.0) * size[1] / ((s + 1.0) * size[0])))
                     for t, s in zip(target.tolist(), every.tolist())], np.int64)


def weights(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of gains over the features of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[bytes, tuple] = {}  # each distinct line of the batch is weighed once
            rows = []
            for text in batch.column(1):
                lines = (text.as_py() or b"").translate(LINES).split(b"\n")
                for line in lines:
                    if line not in known:
                        words = line.split()
                        found = runs(words)
                        known[line] = (len(words), len(found), int(gain[found].sum()), ends(line))
                crossing = seams(known[line][3] for line in lines)
                n, features, weight = (sum(known[line][i] for line in lines) for i in range(3))
                rows.append((n, features + len(crossing), weight + int(gain[crossing].sum() if crossing else 0)))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def gumbel(doc_id: Column, seed: int) -> Column:
    """Noise in thousandths that depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(even)))


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` or more, favouring text like that of ``target``.

    Both tables have ``text``; ``docs`` also has ``doc_id``.  Returns ``doc_id``,
    ``n_features``, ``weight``, ``score`` and ``rank`` for every row: the weight is
    the log ratio of the two models of the text, the score adds Gumbel noise, so that the
    highest scores are a sample in proportion to the weights.  The drawn rows are
    ranked from 1, equal scores by smaller id; others have no rank.  Null and
    empty texts weigh 0.  Rows that share an id share its noise and are drawn each
    by itself; all rows without an id count as one id, after the others.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    # stored, since ranking reads the scores twice: for a sample and for itself
    scored = stored(weights(docs, gain)).withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed))
    scored = scored.withColumn("_short", F.col("n_words") < least_words)
    ranked = numbered(scored, ["_short", F.desc("score"), F.asc_nulls_last("doc_id")], name="rank")
    drawn = F.floor(F.count_if(~F.col("_short")) * percent / 100)
    k = ranked.agg(drawn).first()[0]
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= k, F.col("rank")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One document in twenty, drawn to resemble the benchmark's questions and answers."""
    return draw_like(read_parquet(spark, folder, "documents"), read_parquet(spark, folder, "benchmark"))
