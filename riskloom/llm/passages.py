"""Removal of word passages that already occurred earlier in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.repeats import covered, repeated_ranges, spans_of
from riskloom.llm.spans import not_space, texts, words
from riskloom.sources.tables import read_parquet

NEW = "n_words long, n_removed long, kept binary"


def doubled(length: int) -> tuple[int, ...]:
    """Anchor lengths from a quarter of ``length`` up to it, each twice the one before."""
    return tuple(-(-length // part) for part in (4, 2, 1))


def cut(length: int, text: int):
    """Cut the words under each listed window out of column ``text``; the last column lists the windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, raw, at in texts(batch.column(text).cast(pa.binary())):
                begin, stop, rows = words(raw, at, not_space())
                start, n = spans_of(batch.column(batch.num_columns - 1), first, end, rows)
                gone = covered(len(begin), start, start + n - 1 + length)
                total = np.append(0, np.cumsum(gone))
                inner = gone[:-1] & gone[1:]  # white space goes only between two removed words of one text
                edges = rows[1:-1]
                inner[edges[(edges > 0) & (edges < len(gone))] - 1] = False
                stop[:-1][inner] = begin[1:][inner]
                hidden = covered(len(raw), begin[gone], stop[gone])
                left = raw[~hidden].tobytes()
                place = at - np.append(0, np.cumsum(hidden))[at]
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, end - first) for c in batch.columns[:-1]),
                     pa.array(np.diff(rows)), pa.array(np.diff(total[rows])),
                     pa.array([left[a:b] for a, b in zip(place[:-1], place[1:])], pa.binary())],
                    names=[*batch.schema.names[:-1], "n_words", "n_removed", "kept"])

    return run


def remove_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """Drop every word covered by a window of ``length`` words whose sequence also starts earlier.

    Earlier means a smaller doc_id, or an earlier place in the same document, so
    the first occurrence stays.  Windows are first
    grouped by an anchor of a quarter of their length; those that this leaves
    undecided get an anchor twice as long, and again, up to the whole window.

    Returns the columns of ``docs`` and ``n_words``, ``n_removed`` and ``kept``
    (the text without the removed passages, all else as it was), which replace
    columns of those names.  A null text has no words.  A row without an id is
    kept whole and compared with nothing; equal rows count as one document.
    """
    found = repeated_ranges(docs, "word", length, doubled(length), keep_first=True)
    found = found.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "ranges")
    rows = docs.drop("n_words", "n_removed", "kept", "ranges", "_id", "_version")
    match = (rows["doc_id"] == found["_id"]) & (F.hash(rows["text"]) == found["_version"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.join(found, match, "left").select(rows["*"], "ranges").mapInArrow(
        cut(length, rows.columns.index("text")), f"{schema}, {NEW}")


def joined_words(text: str) -> F.Column:
    """The words of a binary column joined by one space; read as Latin-1, so that every byte survives."""
    spaced = F.regexp_replace(F.decode(text, "ISO-8859-1"), r"[\x20\x09-\x0D]+", " ")
    return F.encode(F.trim(spaced), "ISO-8859-1")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 20 words that occurred earlier are removed."""
    docs = read_parquet(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(joined_words("kept"), 256).alias("kept_sha256"))
