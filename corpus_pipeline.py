"""Turning a table of documents into training text, stage by stage.

Each stage reads what the stage before it kept, as a written table, and returns
the columns of ``documents``; the last one adds ``epoch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import contamination
from riskloom.llm.mixing import mixed_documents
from riskloom.llm.neardup import near_duplicates
from riskloom.llm.passages import remove_repeated_passages
from riskloom.llm.store import stored
from riskloom.llm.toxicity import fit, toxicity
from riskloom.sources.tables import read_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the classifier, trained on ``labels``, does not call toxic."""
    model = fit(docs, read_parquet(spark, folder, "labels"))
    return toxicity(docs, model).filter("predicted = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word shingles."""
    groups = near_duplicates(docs).filter("kept").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(groups, F.col("doc_id").eqNullSafe(F.col("_id"))).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that occurred earlier; a document that is nothing else goes."""
    cut = remove_repeated_passages(docs, 50).filter("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    size = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("text", text).withColumn("n_chars", size).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents without ten consecutive words of a benchmark item; ids may be missing or shared."""
    key = F.xxhash64("text")
    found = contamination(docs.select(key.alias("doc_id"), "text"), read_parquet(spark, folder, "benchmark"))
    return docs.join(found.filter("n_hit > 0").select(F.col("doc_id").alias("_key")), key == F.col("_key"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and cut sources to their share of the mix."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over ``documents``."""
    docs = read_parquet(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
