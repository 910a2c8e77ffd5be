"""Finding benchmark questions and answers in documents with one Aho-Corasick automaton."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.repeats import covered
from riskloom.llm.spans import texts, words
from riskloom.sources.tables import read_parquet

FOUND = "doc_id long, n_words long, n_hit long, items array<string>, spans array<struct<start:int, end:int>>"


def plain(raw: np.ndarray, at: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts as `` word word ``: letters and digits in lower case, one space around each word.

    Also returns where each word starts there, start and end of each word in the original, and each row's first word.
    """
    is_word = np.zeros(256, bool)
    is_word[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
    start, end, rows = words(raw, at, is_word)
    place = np.append(0, np.cumsum(end - start + 1))
    line = np.full(place[-1] + 1, 32, np.uint8)
    letter = np.flatnonzero(covered(place[-1], place[:-1], place[1:] - 1))
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    line[letter + 1] = lower[raw[letter + np.repeat(start - place[:-1], end - start)]]
    return line.tobytes(), place, start, end, rows


def windows(items: list[tuple[str | None, str | None]], size: int) -> dict[str, list[str]]:
    """Every run of ``size`` item words, and the items that have it; a shorter item is one window."""
    found: dict[str, set[str]] = {}
    for name, text in items:
        raw = np.frombuffer((text or "").encode(), np.uint8)
        line, *_ = plain(raw, np.array([0, len(raw)]))
        parts = [w for w in line.decode("latin-1").split(" ") if w]
        for i in range(max(1, len(parts) - size + 1) if parts else 0):
            found.setdefault(f" {' '.join(parts[i : i + size])} ", set()).update([name] if name is not None else [])
    return {window: sorted(names) for window, names in found.items()}


def contamination(docs: DataFrame, items: DataFrame, size: int = 10, largest: int = 256 << 20) -> DataFrame:
    """Find all ``size``-word windows of benchmark ``items`` (``item_id``, ``text``) in whole documents.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower
    case.  Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside an occurrence), ``items`` (ids found, sorted as strings) and ``spans``
    (byte ranges of the hits in the original text).  Null texts have no words; an
    item without an id hits but is not listed.  Items of more than ``largest``
    characters in all raise an error, since every worker holds the automaton.
    """
    if (items.agg(F.sum(F.length("text"))).first()[0] or 0) > largest:
        raise ValueError("the benchmark is too large for one automaton; scan with parts of it")
    listed = [tuple(r) for r in items.select(F.col("item_id").cast("string"), "text").distinct().collect()]
    shared = docs.sparkSession.sparkContext.broadcast(windows(listed, size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = ahocorasick.Automaton()
        for window, names in shared.value.items():
            search.add_word(window, (window.count(" ") - 1, names))
        search.make_automaton()
        for batch in batches:
            for first, end, raw, at in texts(batch.column(1)):
                line, place, start, stop, rows = plain(raw, at)
                names: list[set[str]] = [set() for _ in range(end - first)]
                low, high = [], []
                for row, (a, b) in enumerate(zip(rows[:-1], rows[1:])):
                    if a < b and len(search):
                        for last, (n, own) in search.iter(line[place[a] : place[b] + 1].decode("latin-1")):
                            word = int(np.searchsorted(place, place[a] + last))
                            low.append(word - n)
                            high.append(word)
                            names[row].update(own)
                hit = covered(len(start), np.array(low, int), np.array(high, int))
                edge = hit.copy()
                edge[1:] &= ~hit[:-1]
                edge[rows[:-1][rows[:-1] < len(hit)]] = hit[rows[:-1][rows[:-1] < len(hit)]]
                close = hit.copy()
                close[:-1] &= ~(hit[1:] & ~edge[1:])
                opens, closes = np.flatnonzero(edge), np.flatnonzero(close)
                row = np.searchsorted(rows, opens, "right") - 1
                spans = pa.StructArray.from_arrays([pa.array((start[opens] - at[row]).astype(np.int32)),
                                                    pa.array((stop[closes] - at[row]).astype(np.int32))], ["start", "end"])
                total = np.append(0, np.cumsum(hit))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(np.diff(rows)), pa.array(np.diff(total[rows])),
                     pa.array([sorted(n) for n in names], pa.list_(pa.string())),
                     pa.ListArray.from_arrays(np.searchsorted(opens, rows).astype(np.int32), spans)],
                    names=["doc_id", "n_words", "n_hit", "items", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, FOUND)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain ten consecutive words of a benchmark item."""
    found = contamination(read_parquet(spark, folder, "documents"), read_parquet(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
