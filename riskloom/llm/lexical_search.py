"""Ranked search for words: best-position top-k over lists of documents sorted by what a word adds to their score.

A list per word names the documents that hold it, highest impact first.  A
search reads all lists of its words from the top.  Each document it meets is
looked up in the other lists at once, which gives its score and its position
there.  A list's best position is the end of the stretch from its top that has
been seen either way, so no document still unseen scores more than the impacts
at the best positions add up to.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.line_sample import PLAIN
from riskloom.llm.spans import Sums, byte_codes, texts, words
from riskloom.llm.store import stored
from riskloom.sources.tables import read_parquet

LENGTH_SHARE = 75  # hundredths by which a document's length, against the average, lowers its scores
FIRST_DEPTH = 16  # positions that the first round reads from each list; every round reads twice as many


def hashes(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, A-Z as a-z, and for each row the index of its first word (one more than rows)."""
    is_word = np.frombuffer(PLAIN, np.uint8) != 32
    start, end, rows = words(raw, at, is_word)
    return Sums(byte_codes(lower=True)[raw]).of(start, end), rows


def occurrences(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` (words of the text), and which words of the sorted ``vocabulary`` occur how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, raw, at in texts(batch.column(1)):
                found, rows = hashes(raw, at)
                term = np.searchsorted(vocabulary, found).clip(max=max(0, len(vocabulary) - 1))
                hit = np.flatnonzero(vocabulary[term] == found) if len(vocabulary) else term[:0]
                row = np.searchsorted(rows, hit, "right") - 1
                pair, times = np.unique(row * (len(vocabulary) + 1) + term[hit], return_counts=True)
                row, term = np.divmod(pair, len(vocabulary) + 1)
                place = np.searchsorted(row, np.arange(end - first + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(place, pa.array(v.astype(np.int32))) for v in (term, times)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(np.diff(rows)), *lists],
                                                 names=["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, n long, terms array<int>, times array<int>")


class Lists:
    """The impact lists of some documents: entries sorted by word and falling impact, and by word and document."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((-impact, term))
        self.doc, self.impact = doc[order], impact[order]
        self.start = np.searchsorted(term[order], np.arange(n_terms + 1))
        key = term[order] * n_docs + self.doc
        self.place = np.argsort(key)
        self.key, self.n_docs = key[self.place], n_docs

    def look_up(self, terms: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the entries for each word (row) and document (column), and which exist."""
        wanted = terms[:, None] * self.n_docs + docs
        at = np.searchsorted(self.key, wanted).clip(max=len(self.key) - 1)
        return self.place[at], self.key[at] == wanted

    def best(self, terms: np.ndarray, times: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores among which are the ``k`` highest that reach ``least``."""
        filled = self.start[terms + 1] > self.start[terms]
        terms, times = terms[filled], times[filled]
        first, end = self.start[terms], self.start[terms + 1]
        base = np.append(0, np.cumsum(end - first))  # each list's part of `seen`
        seen = np.zeros(base[-1] + 1, bool)  # ends with a position that is never seen
        known = np.zeros(self.n_docs, bool)
        docs, scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        position, depth, step = np.zeros(len(terms), np.int64), 0, FIRST_DEPTH
        while len(terms):
            met = np.concatenate([self.doc[a:b] for a, b in zip(first + depth, np.minimum(first + depth + step, end)) if a < b] or docs[:1])
            new = np.unique(met[~known[met]])
            known[new] = True
            place, there = self.look_up(terms, new)
            docs.append(new)
            scores.append((np.where(there, self.impact[place], 0) * times[:, None]).sum(axis=0))
            seen[(place - first[:, None] + base[:-1, None])[there]] = True
            for i, (a, b) in enumerate(zip(base[:-1], base[1:])):
                rest = seen[a + position[i] : b]
                position[i] += len(rest) if rest.all() else rest.argmin()
            depth, step = depth + step, 2 * step
            # impacts at the best positions; a list seen to its end adds nothing to unseen documents
            bound = int((self.impact[first + np.maximum(position, 1) - 1] * times)[position < end - first].sum())
            total = np.concatenate(scores)
            if len(total) >= k:
                least = max(least, int(np.partition(total, -k)[-k]))
            if bound < least or (position == end - first).all():
                break
        docs, scores = np.concatenate(docs), np.concatenate(scores)
        return docs[scores >= least], scores[scores >= least]


def search(docs: DataFrame, items: DataFrame, k: int = 10, largest: int = 64 << 20) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) that match each item (``item_id``, ``text``) best.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower
    case.  A word that an item repeats counts as often; rare words count more, and
    more occurrences in a shorter document as well.  Returns ``item_id``, ``rank``
    (from 1), ``doc_id`` and ``score``, equal scores by smaller id; only scores
    above 0 are listed.

    Rows with one ``item_id`` make one item, exact repeats once.  Documents without an
    id count in the statistics, but cannot be listed; rows that share one are
    listed each.  Every worker holds the items, so more than ``largest``
    characters raise an error; search for parts of them then, with equal results.
    """
    spark = docs.sparkSession
    if (items.agg(F.sum(F.length("text"))).first()[0] or 0) > largest:
        raise ValueError("the items are too long for one search; search for parts of them")
    named = items.select("item_id", F.col("text").cast("binary").alias("text")).distinct().groupBy("item_id").agg(
        F.collect_list("text").alias("texts")).collect()
    queries = []
    for row in named:
        raw = np.frombuffer(b" ".join(map(bytes, row["texts"])), np.uint8)
        queries.append(Counter(hashes(raw, np.array([0, len(raw)]))[0].tolist()))
    vocabulary = np.array(sorted(set().union(*queries)), np.uint64)
    found = stored(occurrences(docs, vocabulary))
    n_docs, n_words = found.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for term, n in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per item word
        held[term] = n
    rarity = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    wanted = [(np.searchsorted(vocabulary, np.array(list(q), np.uint64)), np.array(list(q.values()), np.int64)) for q in queries]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        best = [(none, none)] * len(wanted)  # ids and scores of each item's best documents so far
        for batch in batches:
            ids, n = (batch.column(i).to_numpy() for i in range(2))
            doc = np.repeat(np.arange(len(ids)), batch.column(2).value_lengths().to_numpy())
            term, times = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            if not len(term):
                continue
            size = 100 - LENGTH_SHARE + LENGTH_SHARE * n * n_docs // n_words
            impact = rarity[term] * (1_000_000_000 * times // (1000 * times + 8 * size[doc]))
            lists = Lists(term, doc, impact, len(vocabulary), len(ids))
            for i, (terms, often) in enumerate(wanted):
                least = int(best[i][1][-1]) if len(best[i][1]) == k else 1
                docs, scores = lists.best(terms, often, k, least)
                names, scores = np.append(best[i][0], ids[docs]), np.append(best[i][1], scores)
                order = np.lexsort((names, -scores))[:k]
                best[i] = names[order], scores[order]
        item = np.repeat(np.arange(len(best)), [len(b[0]) for b in best])
        if len(item):
            yield pa.RecordBatch.from_arrays([pa.array(item), *(pa.array(np.concatenate(c)) for c in zip(*best))],
                                             names=["item", "doc_id", "score"])

    ranked = found.filter("doc_id is not null and n > 0").mapInArrow(run, "item long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = ranked.withColumn("rank", rank).filter(F.col("rank") <= k)
    kind = items.schema["item_id"].dataType.simpleString()
    names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(named)], f"item long, item_id {kind}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_parquet(spark, folder, "documents"), read_parquet(spark, folder, "benchmark"))
