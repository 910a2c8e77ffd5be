"""Classification metrics of model scores, overall and per group.

Inputs are long tables of (group columns, label, probability); every metric
is a grouped ``count_if`` aggregate, and AUC is the exact pair-counting AUC of
:func:`riskloom.operators.stats.roc_auc`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.ladders import band
from riskloom.operators.stats import auc_from_counts, counts_summary, roc_auc, score_counts, sequence_number

CUT = 0.5


def latest_scores(scores: DataFrame, require_actual: bool = True) -> DataFrame:
    """One score per (id, model_version): the latest ``scored_at`` among usable rows.

    Usable rows have a probability (and an observed outcome when
    ``require_actual``).  ``max_by`` aggregates partially on the map side, so a
    heavily re-scored account collapses before the shuffle.  Rows equal in
    (id, model_version, scored_at) are copies, so the pick is deterministic.
    """
    usable = F.col("probability").isNotNull() & ~F.isnan("probability")
    if require_actual:
        usable = usable & F.col("actual").isNotNull()
    return scores.filter(usable).groupBy("id", "model_version").agg(
        F.max("scored_at").alias("scored_at"),
        F.max_by("probability", "scored_at").alias("probability"),
        F.max_by("actual", "scored_at").alias("actual"),
    )


def with_prediction(df: DataFrame, score: str = "probability", cut: float = CUT) -> DataFrame:
    """``predicted`` is 1 when the score is above the cut, else 0."""
    return df.withColumn("predicted", F.when(F.col(score) > cut, 1).otherwise(0))


def _counts(label: str, pred: str) -> list[Column]:
    a, p = F.col(label), F.col(pred)
    return [
        F.count_if((a == 0) & (p == 0)).alias("tn"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 1) & (p == 1)).alias("tp"),
    ]


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 on a zero denominator."""
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def confusion_matrix(df: DataFrame, by: Sequence[str] = (), label: str = "actual", pred: str = "predicted") -> DataFrame:
    return df.groupBy(*by).agg(*_counts(label, pred))


def _from_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    tn, fp, fn, tp = F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0))
    return df.select(
        *by,
        _ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
    )


def binary_metrics(df: DataFrame, by: Sequence[str] = (), label: str = "actual", pred: str = "predicted") -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1; 0 on a zero denominator."""
    return _from_counts(confusion_matrix(df, by, label, pred), list(by))


def classification_report(
    df: DataFrame, by: Sequence[str] = (), label: str = "actual", pred: str = "predicted"
) -> DataFrame:
    """Per-class rows ('No Default', 'Default') plus accuracy, macro and weighted averages."""
    by = list(by)
    cm = confusion_matrix(df, by, label, pred)
    tn, fp, fn, tp = F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")
    total = tn + fp + fn + tp

    def f1(p: Column, r: Column) -> Column:
        return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    s0, s1 = tn + fp, tp + fn
    staged = cm.select(
        *by,
        p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
        _ratio(tp + tn, total).alias("acc"), total.alias("n"),
    )
    p0, r0, f0, s0 = F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")
    p1, r1, f1_, s1 = F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")
    n = F.col("n")

    def wavg(a: Column, b: Column) -> Column:
        return _ratio(a * s0 + b * s1, n)

    def row(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(
            F.lit(name).alias("label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1_score"),
            s.cast("bigint").alias("support"),
        )

    null = F.lit(None).cast("double")
    rows = F.array(
        row("No Default", p0, r0, f0, s0),
        row("Default", p1, r1, f1_, s1),
        row("accuracy", null, null, F.col("acc"), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1_) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1_), n),
    )
    return staged.select(*by, F.inline(rows))


def performance(df: DataFrame, by: Sequence[str], decimals: int | None = 4) -> DataFrame:
    """AUC, accuracy, F1, precision, recall, row count and default rate per group.

    Everything comes from one aggregate by (group, score); the AUC and the
    confusion counts are both derived from it.
    """
    by = list(by)
    counts = score_counts(df, "actual", "probability", by)
    auc = auc_from_counts(counts, by).select(*by, "auc", "rows", "positives")
    mets = _from_counts(counts_summary(counts, by), by)
    out = auc.join(mets, by)

    def r(c: Column) -> Column:
        return F.round(c, decimals) if decimals is not None else c

    return out.select(
        *by,
        r(F.col("auc")).alias("auc"),
        r(F.col("accuracy")).alias("accuracy"),
        r(F.col("f1")).alias("f1_score"),
        r(F.col("precision")).alias("precision"),
        r(F.col("recall")).alias("recall"),
        F.col("rows").alias("test_size"),
        r(F.col("positives") / F.col("rows")).alias("default_rate_test"),
    )


def score_gains(scores: DataFrame, by: str = "model_version", parts: int = 10) -> DataFrame:
    """Default rate, lift and share of defaults caught per score decile of each model; decile 1 is the riskiest.

    Rows rank by probability, ties by id.  Shares and lifts without a denominator are NULL.
    """
    ranked = sequence_number(scores.withColumn("_order", -F.col("probability")), ["_order", "id"], by=[by], name="_rank")
    sizes = scores.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    decile = F.expr(f"cast(({parts} * (_rank - 1)) div _n + 1 as int)")
    a = F.col("actual")
    table = ranked.join(sizes, by).groupBy(by, decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(a == 1).alias("defaults"),
        F.count_if(a == 0).alias("_good"),
        F.avg("probability").alias("avg_probability"),
    )
    whole = Window.partitionBy(by)
    so_far = whole.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)

    def share(count: str) -> Column:
        return F.try_divide(F.sum(count).over(so_far), F.sum(count).over(whole))

    rate = F.col("defaults") / F.col("accounts")
    return table.select(
        by, "decile", "accounts", "defaults", rate.alias("default_rate"), "avg_probability",
        F.try_divide(rate, F.sum("defaults").over(whole) / F.sum("accounts").over(whole)).alias("lift"),
        share("defaults").alias("defaults_caught"), share("_good").alias("good_caught"),
    ).orderBy(by, "decile")


def compare_versions(scores: DataFrame, edges: Sequence[float]) -> DataFrame:
    """Each pair of model versions over the accounts that both scored: AUCs, mean change, and risk labels raised or lowered.

    ``scores`` has one row per account and version; ``edges`` are the cut points of the labels.
    """
    def side(tag: str) -> DataFrame:
        return scores.select("id", *[F.col(c).alias(f"{name}_{tag}") for c, name in (
            ("model_version", "version"), ("probability", "p"), ("actual", "actual"))])

    both = side("a").join(side("b"), "id").filter("version_a < version_b")
    pair = ["version_a", "version_b"]
    level = lambda p: band(F.col(p), edges, list(range(len(edges))), "left", len(edges))
    changes = both.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.avg(F.col("p_b") - F.col("p_a")).alias("mean_change"),
        F.count_if(level("p_b") > level("p_a")).alias("raised"),
        F.count_if(level("p_b") < level("p_a")).alias("lowered"),
    )
    sides = F.inline(F.array(*[
        F.struct(F.lit(t).alias("side"), F.col(f"p_{t}").alias("probability"), F.col(f"actual_{t}").alias("actual")) for t in "ab"]))
    auc = roc_auc(both.select(*pair, sides), "actual", "probability", [*pair, "side"])
    auc = auc.groupBy(*pair).agg(*[F.max(F.when(F.col("side") == t, F.col("auc"))).alias(f"auc_{t}") for t in "ab"])
    return changes.join(auc, pair).select(
        *pair, "accounts", "auc_a", "auc_b", "mean_change", "raised", "lowered").orderBy(*pair)
