"""Mixing sources to target weights by exact budgets of words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.store import stored
from riskloom.sources.tables import read_parquet

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 4096


def targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Each source's budget: ``share`` of all words by weight, but at most ``most`` times the source.

    What a source cannot take is shared among the others by weight.  Sources
    reach their limit in the order of limit per weight, so one pass in that order
    gives the final shares.  There is one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    rows = rows.withColumn("ratio", F.col("limit") / F.col("weight"))
    total = share * F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    rows = rows.withColumn("level", level).withColumn("full", F.col("ratio") <= F.col("level"))
    # the first source that is not full sets the level for all after it
    rows = rows.withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy()))
    return rows.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(
        F.col("level") * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                whole: bool = False) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Sources, ordered by name with null last, weigh ``weights`` in turn.  Every
    document gets a hash-random place within its source.  Running totals of words
    are summed per slice of places first, then within each slice, so no source is
    one task.  A source is taken whole as often as its budget allows, then up to
    the exact word that uses it up; reruns agree.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    and ``taken`` (words, repeats counted) for every row, and with ``whole`` the
    input row as ``row``.  Null texts have no words.  Rows that share an id, or have
    none, are taken each by itself.
    """
    row = [F.struct("*").alias("row")] if whole else []
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    sized = stored(docs.select("doc_id", "source", size, *row))
    sized = sized.withColumn("place", F.xxhash64("doc_id", "size"))
    sized = sized.withColumn("slice", F.pmod(F.shiftright("place", 52), F.lit(SLICES)))
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    ordered = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("offset", F.coalesce(F.sum("words").over(ordered), F.lit(0)))
    budgets = targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    slices = slices.select(F.col("source").alias("_source"), F.col("slice").alias("_slice"), "offset")
    budgets = budgets.withColumnRenamed("source", "_source")
    rows = sized.join(slices, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice"))).drop("_source")
    rows = rows.join(budgets, F.col("source").eqNullSafe(F.col("_source")))
    same = [F.xxhash64("row.text")] if whole else []  # texts of one id and size keep their order
    inside = Window.partitionBy("source", "slice").orderBy("place", "doc_id", *same).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rest = F.round(F.col("target")) - epochs * F.col("source_size") - before
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"),
                       *(["row"] if whole else []))


def first_words(text: F.Column, count: F.Column) -> F.Column:
    """A text up to the end of its ``count``-th word."""
    return F.regexp_substr(text, F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), count.cast("string"), F.lit("}+")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of the mix: each document once per epoch that takes it, cut where the source's budget ends.

    Keeps all columns of ``docs`` and adds ``epoch`` (from 0).  Takes the options
    of :func:`mix_sources`.
    """
    plan = mix_sources(docs.drop("epoch"), whole=True, **options).filter("taken > 0")
    rows = plan.select("row.*", F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    rows = rows.withColumn("epoch", F.explode(F.expr("sequence(0, cast(ceil(_taken / _size) as int) - 1)")))
    left = F.col("_taken") - F.col("epoch") * F.col("_size")
    text = F.when(left < F.col("_size"), first_words(F.col("text"), left)).otherwise(F.col("text"))
    return rows.withColumn("text", text).drop("_size", "_taken")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document for a mix of one and a half times all sources, weighted 5, 2 and 1 in turn."""
    return mix_sources(read_parquet(spark, folder, "documents")).drop("source")
