"""Contamination against brute force, mixes against their budgets, classifiers on held-out rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from riskloom.llm.decontamination import benchmark_contamination, contamination
from riskloom.llm.mixing import mix_sources, mixed_documents, source_mix
from riskloom.llm.quality_sample import resample, target_like_documents
from riskloom.llm.toxicity import Model, document_toxicity, fit, toxicity

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    return WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))


def test_contamination_against_brute_force(spark, sf001):
    windows = {}
    for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect():
        words = plain(r.text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(r.item_id))
    sizes = {len(w) for w in windows}
    texts = {r.doc_id: plain(r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = benchmark_contamination(spark, sf001).collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in rows:
        words, hit, items = texts[r.doc_id], set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                found = windows.get(tuple(words[i : i + n]))
                if found:
                    hit.update(range(i, i + n))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(words), len(hit), len(items), digest, bool(hit))


def test_hits_map_to_the_original_text(spark, documents):
    items = spark.createDataFrame([(1, "What is é\u00a0b?"), (2, "A b c d"), (3, None), (4, "..."), (None, "zz")], "item_id long, text string")
    texts = ["So: WHAT -- is é\u00a0B; a b", "a b c d a b c D!", "", None, "x zz", "what isé\u00a0b", "a b c"]
    got = {r.doc_id: r for r in contamination(documents(list(enumerate(texts))), items, 3).collect()}
    cut = lambda r: [texts[r.doc_id].encode()[s.start : s.end].decode() for s in r.spans]
    assert [got[i].n_hit for i in range(7)] == [3, 8, 0, 0, 1, 0, 3]
    assert cut(got[0]) == ["WHAT -- is é\u00a0B"] and cut(got[1]) == ["a b c d a b c D"] and cut(got[4]) == ["zz"]
    assert [got[i].items for i in (0, 1, 4)] == [["1"], ["2"], []]
    assert contamination(documents([]), items).count() == 0
    assert contamination(documents([(1, "a")]), items.limit(0)).first().n_hit == 0


def test_mix_meets_its_budgets(spark, sf001):
    rows = source_mix(spark, sf001).toPandas()
    texts = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert dict(zip(rows.doc_id, rows["size"])) == texts
    assert (rows.taken <= 2 * rows["size"]).all()
    by = rows.groupby(["target", "source_size"]).taken.sum()
    assert by.sum() == pytest.approx(1.5 * sum(texts.values()), abs=40)
    assert sorted(map(tuple, rows.values)) == sorted(map(tuple, source_mix(spark, sf001).toPandas().values))


def test_targets_share_what_small_sources_cannot_take(documents):
    sizes = {"a": 100, "b": 1000, "c": 1000, None: 10, "d": 1, "": 7}
    docs = documents([(i * 1000 + j, "w", s) for i, (s, n) in enumerate(sizes.items()) for j in range(n)] + [(9999, None, "a")])
    total, weight = 1.5 * sum(sizes.values()), dict(zip(["", "a", "b", "c", "d", None], [5, 2, 1, 5, 2, 1]))
    want, free = {}, dict(weight)
    while free:  # take sources that are above their limit out, and share again
        level = (total - sum(want.values())) / sum(free.values())
        full = {s for s in free if free[s] * level >= 2 * sizes[s]}
        want |= {s: 2 * sizes[s] if s in full else free[s] * level for s in (full or free)}
        free = {s: w for s, w in free.items() if s not in full} if full else {}
    rows = mix_sources(docs).toPandas().astype({"source": object})
    for source, part in rows.groupby("source", dropna=False):
        source = source if isinstance(source, str) else None
        assert part.target.iloc[0] == pytest.approx(want[source]) and part.taken.sum() == round(want[source])


def test_mixed_rows_repeat_and_are_cut(documents):
    docs = documents([(i, " ".join(["one", "two\n", "three"] * 10), "s") for i in range(10)] + [(11, "", "s"), (12, None, "t"), (13, "w " * 30000, "u")])
    rows = mixed_documents(docs.selectExpr("*", "1 as size", "2 as taken")).toPandas()
    words = rows.text.str.split().map(len)
    assert words[rows.source == "s"].sum() + words[rows.source == "u"].sum() == pytest.approx(1.5 * 30300, abs=2)
    assert set(rows.epoch) == {0, 1} and (rows["size"] == 1).all()
    assert mixed_documents(docs.limit(0)).count() == mix_sources(docs.limit(0)).count() == 0


def test_rows_with_missing_or_shared_ids_are_mixed_one_by_one(documents):
    texts = [" ".join(f"{i}.{j}" for j in range(5 + 7 * i)) for i in range(40)]
    docs = documents([(None if i % 2 else 5, t, "ab"[i // 20]) for i, t in enumerate(texts)])
    budgets = {r.source: round(r.target) for r in mix_sources(docs).collect()}
    rows = mixed_documents(docs).toPandas()
    assert rows.text.str.split().map(len).groupby(rows.source).sum().to_dict() == budgets
    assert (~rows.text.isin(texts)).sum() <= 2  # only the row at the end of each budget is cut


def test_toxicity_on_held_out_labels(spark, sf01):
    rows = document_toxicity(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").toPandas()
    held = rows[rows.held_out]
    assert rows.score.between(0, 1).all() and (rows.predicted == (rows.score >= 0.3)).all()
    assert held.predicted[held.toxic == 1].mean() > 0.5 and held.predicted[held.toxic == 0].mean() < 0.05


def test_toxicity_of_odd_rows(spark, documents):
    # made-up insults and texts
    docs = documents([(i, f"plan{i % 7} of day{i} {'zorg' if i % 3 == 0 else 'fine'} is word{i}") for i in range(300)])
    labels = docs.selectExpr("doc_id", "cast(doc_id % 3 = 0 as int) as toxic")
    model = fit(docs, labels)
    odd = documents([(1, None), (2, ""), (3, "such a zorg"), (4, "of day3 " * 20000 + "zorg")]).selectExpr("*", "'x' as score")
    got = {r.doc_id: r.predicted for r in toxicity(odd, model).collect()}
    assert got == {1: 0, 2: 0, 3: 1, 4: 1}
    assert toxicity(docs.limit(0), model).count() == 0
    assert {r.predicted for r in toxicity(docs, fit(docs, labels.limit(0))).collect()} <= {0, 1}
    assert isinstance(fit(docs.limit(0), labels), Model)


def test_resampling_prefers_the_target(spark, sf01):
    rows = target_like_documents(spark, sf01)
    n, kept = rows.count(), rows.filter("kept").count()
    assert kept == round(0.8 * n)
    good = rows.join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").toPandas().groupby("quality").kept.mean()
    assert good[1] > good[0] + 0.3


def test_every_ngram_has_its_own_weight(spark, sf001, corpus):
    good = spark.read.parquet(f"{sf001}/labels.parquet").filter("quality = 1")
    wanted, every, grams = Counter(), Counter(), {}
    ids = {r.doc_id for r in good.collect()}
    for r in corpus.collect():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (r.text or "").encode().lower())
        grams[r.doc_id] = [*words, *zip(words, words[1:])]
        every.update(grams[r.doc_id])
        wanted.update(grams[r.doc_id] if r.doc_id in ids else [])
    shift = np.log((every.total() + len(every)) / (wanted.total() + len(every)))
    rows = resample(corpus, good).collect()
    assert len(every) > 1 << 16 and len(rows) == len(grams)
    for r in rows:
        mean = np.mean([np.log((wanted[g] + 1) / (every[g] + 1)) + shift for g in grams[r.doc_id]] or [0])
        assert r.log_weight == pytest.approx(64 * mean, abs=1e-3)


def test_resampling_odd_rows(documents):
    docs = documents([(1, "a b"), (2, None), (3, ""), (4, "a b"), (4, "a b"), (None, "c")])
    rows = resample(docs, docs.filter("doc_id = 1"), 0.5).collect()
    assert len(rows) == 6 and 3 <= sum(r.kept for r in rows) <= 4 and np.isfinite([r.log_weight for r in rows]).all()
    assert resample(docs.limit(0), docs).count() == 0
