"""Finding every window of a fixed length that repeats in a corpus, without sending or sorting every window.

A window is represented by its anchor, the gram with the smallest hash among
its shorter grams.  Neighbouring windows mostly share their anchor and form one
range; equal windows have equal anchors wherever they stand.  Each range is one
entry: the hash of its anchor, the hash of all it spans, and its position.

Entries are put in total order by sampled splitters and sorted within each
bucket.  Position is part of the order, so the copies of one passage, however
many, spread over buckets.  Entries that adjoin and span the same text repeat
as a whole.  Entries that share only their anchor, or stand at a bucket's edge,
go on to a longer gram, which cuts them into shorter ranges; the last gram is
the window itself.  The answer is exact up to collisions of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.spans import Sums, byte_codes, not_space, texts, words
from riskloom.llm.store import stored

POSITION = ["doc_id", "version", "start"]
ENTRY = "anchor long, whole long, doc_id long, version int, start int, n int"
FOUND = f"{ENTRY}, repeats boolean, open boolean"


def symbols(raw: np.ndarray, at: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the bytes or words of some texts, and where each text's codes begin."""
    codes = byte_codes()[raw]
    if unit == "byte":
        return codes, at
    start, end, rows = words(raw, at, not_space())
    return Sums(codes).of(start, end), rows


def covered(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """True at the places below ``size`` that some range [start, end) covers."""
    edges = np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(edges)[:size] > 0


def ranges(codes: np.ndarray, at: np.ndarray, length: int, gram: int, wanted: np.ndarray | None) -> list[np.ndarray]:
    """Anchor, whole hash, row, start and number of windows of each range of (wanted) windows with one anchor."""
    least = np.empty(0, np.uint64)
    if len(codes) >= length:
        sums = Sums(codes)
        start = np.arange(len(codes) - gram + 1)
        grams = sums.of(start, start + gram)
        bits = np.uint64(len(codes).bit_length())
        least = (grams >> bits << bits) | start.astype(np.uint64)  # the leftmost of equal grams wins
        width, span = length - gram + 1, 1
        while span < width:
            step = min(span, width - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(least)]
    own = np.arange(len(least)) + length <= at[row + 1]
    own = np.flatnonzero(own if wanted is None else own & wanted[: len(own)])
    if not len(own):
        return [np.empty(0, kind) for kind in (np.uint64, np.uint64, int, int, int)]
    anchor = (least[own] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(own), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (own[1:] != own[:-1] + 1)
    head = np.flatnonzero(new)
    n = np.diff(np.append(head, len(own)))
    first = own[head]
    return [grams[anchor[head]], sums.of(first, first + n - 1 + length), row[first], first, n]


def spans_of(column: pa.Array, first: int, end: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts, counted over the symbols of rows first to end, and sizes of the spans listed for those rows."""
    ends = np.asarray(column.offsets)
    part = slice(ends[first], ends[end])
    row = np.repeat(np.arange(end - first), np.diff(ends[first : end + 1]))
    start, n = (column.values.field(i).to_numpy(zero_copy_only=False)[part].astype(np.int64) for i in (0, 1))
    return start + at[row], n


def entries(unit: str, length: int, gram: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Entries of whole texts, or of the open ranges only where the batches list them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for first, end, raw, at in texts(batch.column(2)):
                codes, at = symbols(raw, at, unit)
                wanted = None
                if batch.num_columns > 3:
                    start, n = spans_of(batch.column(3), first, end, at)
                    wanted = covered(len(codes), start, start + n)
                anchor, whole, row, start, n = ranges(codes, at, length, gram, wanted)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (anchor.view(np.int64), whole.view(np.int64), ids[first:end][row],
                     versions[first:end][row], (start - at[row]).astype(np.int32), n.astype(np.int32))],
                    names=["anchor", "whole", *POSITION, "n"])

    return run


def compare(keep_first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sort one bucket of entries and compare neighbours; yields those that repeat and those left open."""

    def differs(*columns: np.ndarray) -> np.ndarray:
        new = np.ones(len(columns[0]), bool)
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        return new

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        table = [np.concatenate([b.column(i).to_numpy(zero_copy_only=False) for b in held]) for i in range(6)] if held else [[]]
        if not len(table[0]):
            return
        order = np.lexsort(table[4::-1])
        anchor, whole, doc, version, start, n = (c[order] for c in table)
        first = np.flatnonzero(differs(anchor, whole))
        run_of = np.cumsum(differs(anchor, whole)) - 1
        last = np.append(first[1:], len(order)) - 1
        place = np.cumsum(differs(anchor, whole, doc, version, start))
        repeats = place != place[first][run_of] if keep_first else (place[first] != place[last])[run_of]
        # a run is open if another run has its anchor, here or perhaps in the next bucket
        group = np.cumsum(differs(anchor[first]))
        more = np.bincount(group)[group] > 1
        more |= (group == 1) | (group == group[-1])
        is_open = np.zeros(len(order), bool)
        is_open[first[more]] = True
        out = np.flatnonzero(repeats | is_open)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c[out]) for c in (anchor, whole, doc, version, start, n, repeats, is_open)],
            names=["anchor", "whole", *POSITION, "n", "repeats", "open"])

    return run


def listed(ranges: DataFrame) -> DataFrame:
    """One row per document with the list of its ranges."""
    return ranges.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "n")).alias("ranges"))


def versioned(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text, so rows that share an id stay apart) and ``text`` as bytes."""
    return docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("version"), F.col("text").cast("binary").alias("text"))


def repeated_ranges(docs: DataFrame, unit: str, length: int, grams: tuple[int, ...], keep_first: bool) -> DataFrame:
    """``doc_id``, ``version`` and ``ranges``: starts of windows of ``length`` units that occur elsewhere.

    ``grams`` are the increasing anchor lengths; the last must be ``length``.
    With ``keep_first`` the occurrence with the smallest doc_id and start is not
    listed.  Rows without an id or text have no ranges.
    """
    texts = versioned(docs.filter("doc_id is not null and text is not null"))
    source, marks = texts, []
    for gram in grams:
        found = stored(
            source.mapInArrow(entries(unit, length, gram), ENTRY)
            .repartitionByRange("anchor", "whole", *POSITION)
            .mapInArrow(compare(keep_first), FOUND))
        marks.append(found.filter("repeats"))
        source = texts.join(listed(found.filter("open")), ["doc_id", "version"])
    # what is open now are single windows at the edges of buckets: one or two from each
    place, same = F.struct(*POSITION), Window.partitionBy("whole")
    edges = found.filter("open").withColumn("first", F.min(place).over(same)).withColumn("last", F.max(place).over(same))
    marks.append(edges.filter(place != F.col("first") if keep_first else F.col("first") != F.col("last")).drop("first", "last"))
    return listed(reduce(DataFrame.unionAll, marks))
