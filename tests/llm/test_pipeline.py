"""The corpus pipeline end to end on a small table."""

from __future__ import annotations

import re

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, sf001, corpus):
    docs, counts = corpus, [corpus.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, sf001).toPandas(), docs.schema) if name != "source_mix" else stage(spark, docs, sf001)
        assert docs.columns[:5] == corpus.columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > counts[4]
    assert counts[4] > counts[0] / 3
    assert docs.columns == [*corpus.columns, "epoch"]


def test_empty_and_odd_rows(spark, sf001, documents):
    odd = documents([(1, None), (2, ""), (None, "a b"), (3, "a b c"), (3, "a b c")]).withColumnRenamed("lang", "score")
    for docs in (odd.limit(0), odd):
        for _, stage in corpus_pipeline.STAGES:
            kept = stage(spark, docs, sf001)
            assert kept.columns[:5] == odd.columns
            kept.collect()


def test_run_reads_what_it_wrote(spark, sf001):
    rows = corpus_pipeline.run(spark, sf001)
    assert rows.count() > 0 and all(re.search("riskloom-", f) for f in rows.inputFiles())


def test_cut_documents_keep_their_layout(spark, sf001, documents):
    passage = " ".join(f"w{i}" for i in range(60))
    docs = documents([(1, passage), (2, f"def f():\n    return 1\n\n{passage}\n\n\tlast  line\n")])
    rows = {r.doc_id: r for r in corpus_pipeline.drop_repeated_passages(spark, docs, sf001).collect()}
    assert rows[1].text == passage
    assert rows[2].text == "def f():\n    return 1\n\n\n\n\tlast  line\n" and rows[2].n_chars == len(rows[2].text)


def test_leaks_are_found_without_ids(spark, sf001, documents):
    leak = max((r.text or "" for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()), key=len)
    docs = documents([(None, f"so {leak}"), (None, "no leak"), (7, leak), (7, "none here")])
    assert {r.text for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, sf001).collect()} == {"no leak", "none here"}
