"""Exact order statistics and exact ROC AUC as shuffles and windows.

Both avoid holding a whole group in one buffer: values are first counted per
distinct value (a partial plus final aggregate, so a hot value collapses to
one row on the map side), and ranks come from running sums over the distinct
values, computed on a range-partitioned sort so that no group is one task.

For AUC the running sums are split into order-preserving score buckets: each
bucket is ranked by its own window task and the bucket offsets come from a
second, tiny window over per-bucket totals.  There are 256 buckets between a score
and its half, so a single model spreads over many tasks, however low its scores are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.sources.tables import cut_lineage

# Sub-buckets per power of two when slicing a numeric or time column.
MANTISSA_BUCKETS = 256


def order_bucket(value: Column) -> Column:
    """An order-preserving integer bucket of a number.

    Sign, binary exponent and the top mantissa bits: ``a < b`` implies
    ``bucket(a) <= bucket(b)``.  NULL sorts first and NaN last, as Spark orders
    them.  A pure function of the value, so every plan branch agrees.
    """
    v = value.cast("double")
    a = F.abs(v)
    e = F.floor(F.log2(a))
    sub = F.least(F.floor((a / F.pow(F.lit(2.0), e) - 1) * MANTISSA_BUCKETS), F.lit(MANTISSA_BUCKETS - 1))
    mag = (e + 1100) * MANTISSA_BUCKETS + sub + 1
    return (
        F.when(v.isNull(), F.lit(-(2**40)))
        .when(F.isnan(v), F.lit(2**40))
        .when(v > 0, mag)
        .when(v < 0, -mag)
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def _with_slice(df: DataFrame, first: str, n: int, uniform_hash: bool) -> DataFrame:
    """Add ``_slice``, a non-decreasing function of ``first``: rows in a lower slice sort first.

    A uniform 64-bit hash is cut into ``n`` equal ranges by arithmetic, a time
    column into hours, any other column into :func:`order_bucket` buckets.  The
    slice is always a pure function of the row, so every branch of a plan that re-reads the
    input agrees on it.
    """
    if uniform_hash:
        share = F.col(first).cast("double") / 18446744073709551616.0 + 0.5
        return df.withColumn("_slice", F.least(F.floor(share * n), F.lit(n - 1)).cast("bigint"))
    col = F.col(first)
    if isinstance(df.schema[first].dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        hour = F.floor(F.unix_seconds(col.cast("timestamp")) / 3600)
        return df.withColumn("_slice", F.coalesce(hour, F.lit(-(2**40))))
    return df.withColumn("_slice", order_bucket(col))


def running_total(
    df: DataFrame,
    order: Sequence[str],
    weight: str,
    by: Sequence[str] = (),
    name: str = "running_total",
    partitions: int | None = None,
    uniform_hash: bool = False,
) -> DataFrame:
    """Running sum of ``weight`` within each ``by`` group in ``order``, without a one-task window.

    Rows are cut into ordered slices by their first order column (so even a
    single large group spreads over many tasks); each slice sums locally and
    slice offsets come from per-slice totals, a small table of groups x slices.
    Rows equal in the first order column stay in one slice.
    """
    by = list(by)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = _with_slice(df, order[0], n, uniform_hash)
    totals = sliced.groupBy("_slice", *by).agg(F.sum(weight).alias("_slice_total"))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_slice", *by, F.coalesce(F.sum("_slice_total").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_slice", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = sliced.withColumn("_local", F.sum(weight).over(local))
    out = summed.join(offsets, on=["_slice", *by], how="inner")
    return out.withColumn(name, F.col("_offset") + F.col("_local")).drop("_slice", "_offset", "_local")


# Rank error, as one over this number, of the sketch that says where a quantile must lie.
SKETCH = 1000


def counted_near_quantiles(long_df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Counts per group of each value near a quantile, and of all values between two quantiles together.

    A sketch brackets each quantile within a few thousandths of the rows, so
    that only these values are told apart.  Rows have ``keys``, ``value``, ``_cnt`` and
    ``_between``; one that stands for the values between two brackets carries the
    bracket's end before them (none before the first bracket).
    """
    margin = 3 / SKETCH  # the sketch's error on either side, and room for the neighbour in rank
    low, high = F.min(value), F.max(value)
    few = F.count(value) < 10 * SKETCH  # ranks are coarser than the margin there, so one bracket holds all
    places = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-margin, margin)]
    limits = long_df.groupBy(*keys).agg(
        F.percentile_approx(value, places, SKETCH).alias("_at"), low.alias("_min"), high.alias("_max"), few.alias("_few"))

    def limit(i: int) -> Column:
        outer = F.when(F.col("_few"), F.col("_max" if i % 2 else "_min")).otherwise(F.col("_at")[i])
        return F.col("_min") if places[i] == 0 else F.col("_max") if places[i] == 1 else outer

    limits = limits.select(*keys, *[limit(i).alias(f"_limit{i}") for i in range(len(places))])
    v, ends = F.col(value), [F.col(f"_limit{i}") for i in range(len(places))]
    near = F.lit(False)
    for start, end in zip(ends[::2], ends[1::2]):
        near = near | v.between(start, end)
    before = F.coalesce(*[F.when(v > end, end) for end in ends[:0:-2]])  # the last bracket that ends below the value
    # one row per group, so this broadcast is bounded by the number of groups
    placed = long_df.filter(v.isNotNull()).join(F.broadcast(limits), list(keys))
    return placed.select(*keys, F.when(near, v).otherwise(before).alias(value), (~near).alias("_between")).groupBy(
        *keys, value, "_between").agg(F.count(F.lit(1)).alias("_cnt"))


def exact_quantiles(
    long_df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], interpolate: bool = True
) -> DataFrame:
    """Quantiles per group by linear interpolation at ``p x (n - 1)`` (NumPy's default).

    Without ``interpolate``, the value at or before that place, so every quantile
    occurs in the data; ``probs`` then have two decimals at most.

    ``long_df`` holds one value per row; NULLs are skipped, and NaN must be NULL.
    ``probs`` ascend.  Returns ``keys`` plus one column ``q{i}`` per probability.  Only
    values that a sketch places near a quantile are counted one by one
    (:func:`counted_near_quantiles`), so the shuffle moves a few hundredths of them;
    running counts then give exact ranks.
    """
    keys = list(keys)
    counts = cut_lineage(counted_near_quantiles(long_df, keys, value, probs))
    ranked = running_total(counts, [value, "_between"], "_cnt", keys, name="_cum")
    sizes = counts.groupBy(*keys).agg(F.sum("_cnt").alias("_n"))
    spans = ranked.join(sizes, keys).select(
        *keys,
        F.col(value).alias("_v"),
        "_between",
        (F.col("_cum") - F.col("_cnt")).alias("_first"),
        (F.col("_cum") - 1).alias("_last"),
        "_n",
    )
    aggs = []
    found = F.when(~F.col("_between"), F.col("_v")).otherwise(F.raise_error(F.lit("a quantile lies outside its bracket")))
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        if not interpolate:
            pos = F.floor(F.round(pos, 3))  # the product may fall just short of a whole number
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [
            F.max(F.when((F.col("_first") <= lo) & (lo <= F.col("_last")), found)).alias(f"_lo{i}"),
            F.max(F.when((F.col("_first") <= hi) & (hi <= F.col("_last")), found)).alias(f"_hi{i}"),
            F.max(pos - lo).alias(f"_fr{i}"),
        ]
    picked = spans.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    for i in range(len(probs)):
        lo_v, hi_v, fr = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_fr{i}")
        out.append((lo_v + (hi_v - lo_v) * fr).alias(f"q{i}"))
    return picked.select(*out)


def score_counts(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per (group, distinct score): the one aggregate all score metrics need.

    Rows with a NULL label or score are skipped.  Aggregates partially on the
    map side, so a hot score value collapses before the shuffle.
    """
    return (
        df.filter(F.col(label).isNotNull() & F.col(score).isNotNull())
        .groupBy(*by, F.col(score).alias("_s"))
        .agg(
            F.count_if(F.col(label) == 1).alias("_pos"),
            F.count_if(F.col(label) == 0).alias("_neg"),
        )
    )


def auc_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact AUC per group from :func:`score_counts` output."""
    by = list(by)
    per_score = counts.withColumn("_b", order_bucket(F.col("_s")))
    in_bucket = Window.partitionBy(*by, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("_neg_below_in_b", F.coalesce(F.sum("_neg").over(in_bucket), F.lit(0)))
    bucket_totals = per_score.groupBy(*by, "_b").agg(F.sum("_neg").alias("_bneg"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_totals.select(
        *by, "_b", F.coalesce(F.sum("_bneg").over(before), F.lit(0)).alias("_offset")
    )
    joined = ranked.join(offsets, on=[*by, "_b"], how="inner")
    credit = F.col("_pos") * (F.col("_offset") + F.col("_neg_below_in_b") + F.col("_neg") / 2.0)
    agg = joined.groupBy(*by).agg(
        F.sum(F.col("_pos") + F.col("_neg")).cast("bigint").alias("rows"),
        F.sum("_pos").cast("bigint").alias("positives"),
        F.sum("_neg").cast("bigint").alias("negatives"),
        F.sum(credit).alias("_credit"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_credit") / (F.col("positives").cast("double") * F.col("negatives")),
    )
    return agg.select(*by, "rows", "positives", "negatives", auc.alias("auc"))


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs ordered right, ties half.

    Rows with a NULL label or score are skipped.  Returns ``by`` plus ``rows``,
    ``positives``, ``negatives`` and ``auc`` (NULL for a one-class group).
    """
    return auc_from_counts(score_counts(df, label, score, by), by)


def counts_summary(counts: DataFrame, by: Sequence[str] = (), cut: float = 0.5) -> DataFrame:
    """Confusion counts at ``score > cut`` plus score sums per group, from :func:`score_counts` output."""
    above = F.col("_s") > cut
    pos, neg = F.col("_pos"), F.col("_neg")
    return counts.groupBy(*by).agg(
        F.sum(F.when(~above, neg).otherwise(0)).cast("bigint").alias("tn"),
        F.sum(F.when(above, neg).otherwise(0)).cast("bigint").alias("fp"),
        F.sum(F.when(~above, pos).otherwise(0)).cast("bigint").alias("fn"),
        F.sum(F.when(above, pos).otherwise(0)).cast("bigint").alias("tp"),
        F.sum(F.col("_s") * (pos + neg)).alias("_score_sum"),
    )


def sequence_number(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    name: str = "row_number",
    partitions: int | None = None,
    uniform_hash: bool = False,
) -> DataFrame:
    """Number rows 1..n within each ``by`` group in ``order``, without a one-task window.

    As :func:`running_total` with weight 1: ordered slices by the first order
    column, local row numbers per slice, and offsets from per-slice counts.
    ``order`` should make rows distinct, or rows equal in every order column
    must be interchangeable.  ``uniform_hash`` says the first order column is a
    64-bit hash, cut into ``partitions`` equal ranges.
    """
    by = list(by)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = _with_slice(df, order[0], n, uniform_hash)
    counts = sliced.groupBy("_slice", *by).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_slice", *by, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_slice", *by).orderBy(*order)
    numbered = sliced.withColumn("_local", F.row_number().over(local))
    out = numbered.join(offsets, on=["_slice", *by], how="inner")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_slice", "_offset", "_local"
    )


def numbered(df: DataFrame, order: Sequence[str | Column], name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in ``order``, spread evenly over tasks whatever their values are.

    Rows are dealt to ranges of ``order`` whose limits Spark samples from the
    data, so even rows that tie in the first column part at a later one.  Each
    range is sorted once and stored with its positions; the counts of the ranges
    before it, one per task, make them positions in the whole table.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_ranges = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    placed = cut_lineage(sorted_ranges.withColumn("_at", F.monotonically_increasing_id()))
    # the id holds the range in its upper bits and the position there in the lower 33
    counts = placed.groupBy(F.shiftright("_at", 33).alias("_range")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    found = placed.withColumn("_range", F.shiftright("_at", 33)).join(F.broadcast(offsets), "_range")
    position = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return found.withColumn(name, position).drop("_range", "_before", "_at")
