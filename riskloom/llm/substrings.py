"""Removal of byte strings that occur more than once in a corpus (suffix-order deduplication)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.repeats import covered, repeated_ranges, spans_of, versioned
from riskloom.llm.spans import texts
from riskloom.sources.tables import read_parquet

CUT = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"


def cut(length: int):
    """Drop the bytes under each listed window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, raw, at in texts(batch.column(2)):
                start, n = spans_of(batch.column(3), first, end, at)
                gone = covered(len(raw), start, start + n - 1 + length)
                total = np.append(0, np.cumsum(gone))
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                edges = at[:-1][at[:-1] < len(raw)]
                opens[edges] = gone[edges]
                spans = np.append(0, np.cumsum(opens))
                kept = raw[~gone].tobytes()
                left = at - total[at]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first),
                     pa.array([kept[a:b] for a, b in zip(left[:-1], left[1:])], pa.binary()),
                     pa.array(np.diff(at)), pa.array(np.diff(total[at])), pa.array(np.diff(spans[at]))],
                    names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return run


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """Drop every byte covered by a ``length``-byte string that also starts anywhere else in ``docs``.

    Returns one row per input row: ``doc_id``, ``kept`` (the remaining bytes),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs).  All
    occurrences go, the first included; strings never cross documents and are
    judged on the input.  A null text is empty.  A row without an id is kept
    whole and compared with nothing; equal rows count as one document.  Other
    columns are ignored.
    """
    found = repeated_ranges(docs, "byte", length, (length // 2, length * 19 // 20, length), keep_first=False)
    return versioned(docs).join(found, ["doc_id", "version"], "left").mapInArrow(cut(length), CUT)


def repeated_substring_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once strings of 400 bytes that occur twice are removed."""
    cut_docs = remove_repeated_bytes(read_parquet(spark, folder, "documents"))
    return cut_docs.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
