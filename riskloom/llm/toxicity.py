"""Toxicity by compression distance: which of two dictionaries compresses a window of text better?

An insult of five letters saves a compressor two or three bytes, too few to
tell.  So each letter is written as a four-byte code of its word up to there: a
word that the dictionary knows is one match, an unknown ending is all literals,
and a known stem counts as well.  The ordinary dictionary holds the commonest
words of ordinary texts; the toxic one adds the words whose stems toxic texts
use in many contexts and ordinary ones hardly ever.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.spans import BASE, Sums, byte_codes, mix, not_space, texts, words
from riskloom.sources.tables import read_parquet

WINDOW = 64  # letters
TOXIC_WORDS, ORDINARY_WORDS = 1000, 6000
CONTEXTS, ODDS = 6, 50  # a toxic stem follows that many words, and is that much commoner in toxic texts


class Model(NamedTuple):
    """Dictionary contents, and the slope and offset that turn a window's advantage into a probability."""

    toxic: bytes
    ordinary: bytes
    slope: float = 0.0
    offset: float = 0.0


def letter_codes(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A code per letter, of its word up to there, and one for the word's end.

    Also returns the word of each code, the hash of each word, and the first code of each row (one more than rows).
    """
    line = np.append(np.insert(raw, at[1:], 32), np.uint8(32))
    at = at + np.arange(len(at))
    table, space = byte_codes(lower=True), ~not_space()
    table[space] = table[32]
    start, end, rows = words(line, at, ~space)
    sums, size = Sums(table[line]), end - start + 1
    first = np.append(0, np.cumsum(size))
    word = np.repeat(np.arange(len(start)), size)
    place = np.arange(first[-1]) - first[word] + start[word]
    return (sums.of(start[word], place + 1) >> np.uint64(32)).astype(np.uint32), word, sums.of(start, end), first[rows]


def frequent(codes: np.ndarray, word: np.ndarray, named: np.ndarray, most: int) -> bytes:
    """The code strings of the commonest of the given words, the commonest last, where matches are cheapest."""
    head = np.flatnonzero(np.diff(word, prepend=-1))
    ends = np.append(head[1:], len(codes))
    _, first, count = np.unique(named[word[head]], return_index=True, return_counts=True)
    best = first[np.lexsort((first, count))[-most:]]
    return b"".join(codes[head[i] : ends[i]].tobytes() for i in best)


def train(toxic: list[bytes], ordinary: list[bytes]) -> Model:
    """Build both dictionaries from texts of either kind."""
    sides = []
    for side in (toxic, ordinary):
        parts, seen = [], 0
        for _, _, raw, at in texts(pa.array(side, pa.binary())):
            codes, word, named, _ = letter_codes(raw, at)
            parts.append((codes, word + seen, named))
            seen += len(named)
        codes, word, named = (np.concatenate(c) for c in zip(*parts)) if parts else (np.empty(0, k) for k in (np.uint32, int, np.uint64))
        before = np.append(np.uint64(0), named)[word] if len(word) else named
        contexts = np.unique(codes.astype(np.uint64) << np.uint64(32) | before >> np.uint64(32)) >> np.uint64(32)
        sides.append((codes, word, named, *np.unique(contexts.astype(np.uint32), return_counts=True)))
    (codes, word, named, stem, n), (*common, known, m) = sides
    place = np.searchsorted(known, stem).clip(max=max(0, len(known) - 1))
    m = np.where(known[place] == stem, m[place], 0) if len(known) else 0 * n
    total = max(1, sides[1][4].sum()) / max(1, n.sum())
    telling = stem[(n >= CONTEXTS) & ((n + 0.5) * total >= ODDS * (m + 0.5))]
    kept = np.isin(word, word[np.isin(codes, telling)])
    base = frequent(*common, ORDINARY_WORDS)
    return Model(base + frequent(codes[kept], word[kept], named, TOXIC_WORDS), base)


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=18, hash_log=18, chain_log=18, search_log=3, min_match=4, target_length=16,
        strategy=zstandard.STRATEGY_DFAST, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False, write_checksum=False, write_dict_id=False)
    if len(content) < 8:
        return zstandard.ZstdCompressor(compression_params=settings)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def advantage(model: Model) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """For each text, the most bytes that the toxic dictionary saves on one of its windows."""
    coders = [compressor(model.ordinary), compressor(model.toxic)]

    def score(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
        codes, _, _, rows = letter_codes(raw, at)
        most = np.zeros(len(at) - 1)
        count = -(-np.diff(rows) // WINDOW)
        if not count.sum():
            return most
        own = np.repeat(np.arange(len(most)), count)
        start = rows[own] + WINDOW * (np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count))
        size = np.minimum(WINDOW, rows[own + 1] - start)
        windows = zstandard.BufferWithSegments(codes.tobytes(), (np.stack([start, size], 1) * 4).astype(np.uint64).tobytes())
        plain, toxic = (np.fromiter(map(len, c.multi_compress_to_buffer(windows, threads=1)), float, len(own)) for c in coders)
        np.maximum.at(most, own, plain - toxic)
        return most

    return score


def scores(model: Model, column: pa.Array) -> np.ndarray:
    score = advantage(model)
    return np.concatenate([np.empty(0), *(score(raw, at) for _, _, raw, at in texts(column))])


def calibrated(model: Model, toxic: list[bytes], ordinary: list[bytes], share: float) -> Model:
    """Fit the probability of a toxic label to the advantage, for a corpus with that share of toxic texts."""
    x = scores(model, pa.array([*toxic, *ordinary], pa.binary()))
    y = np.append(np.ones(len(toxic)), np.zeros(len(ordinary)))
    weight = np.where(y == 1, share / max(1, len(toxic)), (1 - share) / max(1, len(ordinary))) * len(x)
    design, fit = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):  # Newton steps of a logistic regression with a light ridge
        p = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
        slope = design.T @ (weight * (p - y)) + 0.1 * fit
        fit -= np.linalg.solve(design.T * (weight * p * (1 - p)) @ design + 0.1 * np.eye(2), slope)
    return model._replace(slope=max(1e-3, float(fit[0])), offset=float(fit[1]))


def fit(docs: DataFrame, labels: DataFrame, sample: int = 1500, longest: int = 50_000) -> Model:
    """Train on at most ``sample`` toxic and twice as many ordinary texts of up to ``longest`` characters.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are ignored).
    Three quarters of the texts make the dictionaries, the rest set the threshold.
    """
    rows = labels.filter("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    n, share = rows.agg(F.count("*"), F.avg("toxic")).first()
    chosen = [rows.filter(f"toxic = {y}").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample * (2 - y)) for y in (0, 1)]
    chosen = F.broadcast(chosen[0].union(chosen[1]).dropDuplicates(["doc_id"]))
    short = docs.filter(F.length("text") <= longest).select("doc_id", F.col("text").cast("binary").alias("text"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted((r["doc_id"], r["toxic"], r["text"]) for batch in batches for r in batch.to_pylist())
        part = lambda y, quarter: [t for i, (_, z, t) in enumerate(found) if z == y and (i % 4 == 0) == quarter]
        model = calibrated(train(part(1, False), part(0, False)), part(1, True), part(0, True), share or 0.0)
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in model], names=Model._fields)

    # the sample is bounded, so one task fits the model and the driver gets two dictionaries
    row = short.join(chosen, "doc_id").repartition(1).mapInArrow(learn, "toxic binary, ordinary binary, slope double, offset double").first()
    return Model(bytes(row[0]), bytes(row[1]), *row[2:]) if row else Model(b"", b"", 1e-3, 0.0)


def toxicity(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier toxic) and ``predicted`` (1 from ``threshold`` on) to ``docs``.

    The whole text counts; null and empty texts get the lowest score.  Columns
    of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))  # two dictionaries of fixed numbers of words
    low = 1 / (1 + np.exp(-model.offset))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Model(*shared.value)
        score = advantage(known)
        for batch in batches:
            for first, end, raw, at in texts(batch.column(text).cast(pa.binary())):
                p = 1 / (1 + np.exp(-(known.slope * score(raw, at) + known.offset)))
                columns = [c.slice(first, end - first) for c in batch.columns]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(p)], names=[*batch.schema.names, "score"])

    rows = docs.drop("score", "predicted")
    text = rows.columns.index("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    scored = rows.mapInArrow(run, f"{schema}, score double")
    return scored.withColumn("score", F.coalesce("score", F.lit(float(low)))).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def held_out() -> F.Column:
    """The quarter of documents whose labels are for evaluation only."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, with labels learned from three quarters of the labelled ones."""
    docs = read_parquet(spark, folder, "documents").select("doc_id", "text")
    model = fit(docs, read_parquet(spark, folder, "labels").filter(~held_out()))
    return toxicity(docs, model).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")
