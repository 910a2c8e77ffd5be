"""Reproducible stratified splits, folds, class weights and feature scaling.

Assignment is by a seeded hash of each row's content, ranked within its class
by a distributed sort (:func:`riskloom.operators.stats.sequence_number`), so
the same seed and rows give the same split whatever the partitioning, and no
class is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.stats import sequence_number
from riskloom.schema import LABEL


def _hashed(df: DataFrame, seed: int) -> DataFrame:
    return df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]))


def stratified_split(
    df: DataFrame, label: str = LABEL, test: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``row_number`` (1..n, class by class) and ``split`` ('train' or 'test').

    The test side holds ``ceil(test x n)`` rows; every class but the first
    (smallest label) puts ``ceil(test x c)`` of its ``c`` rows in test and the
    first class takes the rest, so each class is within one row of its share.
    """
    cols = list(df.columns)
    hashed = _hashed(df, seed)
    ranked = sequence_number(hashed, ["_h", *cols], by=[label], name="_rank", uniform_hash=True)
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    total = F.sum("_c").over(Window.partitionBy())
    first = F.row_number().over(Window.orderBy(label)) == 1
    own = F.ceil(F.col("_c") * test)
    others = F.sum(own).over(Window.partitionBy()) - own
    before = F.sum("_c").over(Window.orderBy(label)) - F.col("_c")
    quota = sizes.select(
        label, F.when(first, F.ceil(total * test) - others).otherwise(own).alias("_quota"), before.alias("_before")
    )
    # One row per class: a table whose size is the number of classes.
    out = ranked.join(F.broadcast(quota), label, "inner")
    split = F.when(F.col("_rank") <= F.col("_quota"), "test").otherwise("train")
    number = (F.col("_before") + F.col("_rank")).alias("row_number")
    return out.select(*cols, number, split.alias("split"))


def stratified_folds(df: DataFrame, k: int = 5, label: str = LABEL, seed: int = 42) -> DataFrame:
    """Add ``fold`` (1..k): rows ranked by seeded hash within their class, dealt round-robin."""
    hashed = _hashed(df, seed)
    ranked = sequence_number(hashed, ["_h", *df.columns], by=[label], name="_rank", uniform_hash=True)
    return ranked.withColumn("fold", (((F.col("_rank") - 1) % k) + 1).cast("int")).drop("_h", "_rank")


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """negatives, positives and ``positive_weight`` = negatives / positives (NULL without positives)."""
    agg = train.agg(
        F.count_if(F.col(label) == 0).alias("negatives"),
        F.count_if(F.col(label) == 1).alias("positives"),
    )
    return agg.withColumn(
        "positive_weight", F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives"))
    )


def with_weight(train: DataFrame, weights: DataFrame, label: str = LABEL, name: str = "weight") -> DataFrame:
    """Positive rows weigh ``positive_weight``, negative rows 1 (a one-row join)."""
    w = weights.select(F.coalesce("positive_weight", F.lit(1.0)).alias("_pw"))
    return train.crossJoin(F.broadcast(w)).withColumn(
        name, F.when(F.col(label) == 1, F.col("_pw")).otherwise(F.lit(1.0))
    ).drop("_pw")


def standardize(df: DataFrame, features: Sequence[str], fit_on: str = "split = 'train'") -> DataFrame:
    """Add ``scaled``: z-scores per feature with mean and population std of the ``fit_on`` rows.

    A zero deviation leaves ``x - m``.  The statistics are one aggregated row,
    joined to every row.
    """
    fit = df.filter(fit_on)
    stats = fit.agg(
        *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(features)],
        *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(features)],
    )
    joined = df.crossJoin(F.broadcast(stats))
    scaled = []
    for i, c in enumerate(features):
        m, s = F.col(f"_m{i}"), F.col(f"_s{i}")
        scaled.append(F.when(s > 0, (F.col(c) - m) / s).otherwise(F.col(c) - m))
    keep = [c for c in df.columns]
    return joined.select(*keep, F.array(*scaled).alias("scaled"))
