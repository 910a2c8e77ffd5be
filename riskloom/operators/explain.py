"""Exact tree Shapley attributions for MLlib gradient-boosted trees.

Path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018) computed leaf by leaf.
For one leaf with value ``v`` whose root path splits on the distinct features
``F`` (``d`` of them), the conditional expectation given a feature set ``S`` is

    g(S) = v * prod_{j in F} (o_j if j in S else z_j)

where ``z_j`` is the product of cover fractions of the path's splits on ``j``
and ``o_j`` is 1 when the row takes the path's side at all those splits.  The
Shapley value of ``i`` in this product game depends on the row only through
the 0/1 pattern ``o``, so per leaf a table ``C[pattern, i]`` (``2^d x d``) is
computed once.  Tables of neighbouring leaves are added up to one by the sides
of their splits, and every row just indexes it.  Summed over all leaves and trees
(with the tree weights) this is the exact path-dependent TreeSHAP.

MLlib's probability is ``1 / (1 + exp(-2 F))`` with ``F`` the weighted sum of
tree outputs, so attributions, base value and log-odds are all scaled by 2.

The trees are a table of at most ``trees x 2^(depth+1)`` nodes, a size fixed
by the hyperparameters, so they are read to the driver and shipped to tasks;
the rows themselves stay on executors in Arrow batches (``mapInArrow``).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.schema import MODEL_FEATURES

MAX_NODES = 2_000_000
GROUP_SPLITS = 8  # of leaves that share a table, so that the sides a row takes fit a byte

ATTRIBUTION_SCHEMA = (
    "row_number bigint, id bigint, feature string, feature_value double, "
    "attribution double, base_value double, log_odds double"
)


def tree_tables(spark: SparkSession, model_path: str, model: PipelineModel) -> dict:
    """Node arrays and tree weights of the pipeline's boosted-trees stage, read from its saved form."""
    idx, gbt = next((i, s) for i, s in enumerate(model.stages) if hasattr(s, "treeWeights"))
    stage_dir = f"{model_path}/model/stages/{idx}_{gbt.uid}"
    nodes = spark.read.parquet(f"{stage_dir}/data").select(
        "treeID",
        F.col("nodeData.id").alias("node"),
        F.col("nodeData.prediction").alias("value"),
        F.col("nodeData.impurityStats")[0].alias("cover"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"),
    )
    n_nodes = nodes.count()
    if n_nodes > MAX_NODES:
        raise ValueError(f"model has {n_nodes} nodes, above the {MAX_NODES} that are shipped to tasks")
    pdf = nodes.toPandas()
    weights = list(gbt.treeWeights)
    trees = []
    for t, grp in pdf.groupby("treeID"):
        grp = grp.sort_values("node")
        size = int(grp["node"].max()) + 1
        arr = {k: np.zeros(size) for k in ("value", "cover", "threshold")}
        arr.update({k: np.full(size, -1, dtype=np.int64) for k in ("left", "right", "feature")})
        ids = grp["node"].to_numpy()
        for k in ("value", "cover"):
            arr[k][ids] = grp[k].to_numpy(dtype=float)
        arr["threshold"][ids] = grp["threshold"].fillna(0.0).to_numpy(dtype=float)
        for k in ("left", "right", "feature"):
            arr[k][ids] = grp[k].to_numpy(dtype=np.int64)
        arr["weight"] = float(weights[int(t)])
        trees.append(arr)
    return {"trees": trees, "n_features": gbt.numFeatures}


def _shapley_weights(d: int) -> np.ndarray:
    return np.array([factorial(s) * factorial(d - s - 1) / factorial(d) for s in range(d)])


def _leaf_table(z: np.ndarray) -> np.ndarray:
    """C[pattern, k] of the product game for cover fractions ``z`` (length d)."""
    d = len(z)
    bits = ((np.arange(1 << d)[:, None] >> np.arange(d)) & 1).astype(float)
    poly = np.zeros((d, 1 << d, d))  # for each k: by pattern, coefficients over the sizes of sets without k
    poly[:, :, 0] = 1.0
    for j in range(d):
        grown = poly * z[j]
        grown[:, :, 1:] += bits[:, j, None] * poly[:, :, :-1]
        grown[j] = poly[j]
        poly = grown
    return (bits - z) * (poly @ _shapley_weights(d)).T


def _leaves(tree: dict) -> list[dict]:
    """Per leaf: value, distinct path features, their cover fractions, splits and the pattern table."""
    out = []
    stack = [(0, [])]
    while stack:
        node, path = stack.pop()
        left = tree["left"][node]
        if left < 0:
            feats: list[int] = []
            for f, _, _, _ in path:
                if f not in feats:
                    feats.append(f)
            z = np.ones(len(feats))
            for f, _, _, ratio in path:
                z[feats.index(f)] *= ratio
            splits = [(feats.index(f), f, thr, go_left) for f, thr, go_left, _ in path]
            out.append(
                {
                    "value": tree["value"][node],
                    "features": np.array(feats, dtype=np.int64),
                    "z": z,
                    "splits": splits,
                    "table": _leaf_table(z) if feats else np.zeros((1, 0)),
                }
            )
            continue
        right = tree["right"][node]
        cover = tree["cover"][node]
        f, thr = int(tree["feature"][node]), float(tree["threshold"][node])
        lr = tree["cover"][left] / cover if cover > 0 else 0.5
        rr = tree["cover"][right] / cover if cover > 0 else 0.5
        stack.append((left, path + [(f, thr, True, lr)]))
        stack.append((right, path + [(f, thr, False, rr)]))
    return out


def _groups(leaves: list[dict], scale: float) -> list[tuple]:
    """Neighbouring leaves with few splits between them, as one table for all.

    Which splits send a row left decides what all leaves of a group give it.  So a
    group has these splits, its features, and for each combination of sides the
    attribution of each feature and the group's part of the output.
    """
    parts: list[tuple[dict, list[dict]]] = []
    for leaf in leaves:
        own = dict.fromkeys((f, thr) for _, f, thr, _ in leaf["splits"])
        if not parts or len(parts[-1][0] | own) > GROUP_SPLITS:
            parts.append(({}, []))
        parts[-1][0].update(own)
        parts[-1][1].append(leaf)
    out = []
    for splits, members in parts:
        sides = dict(zip(splits, (np.arange(1 << len(splits)) >> np.arange(len(splits))[:, None]) & 1 == 1))
        phi, output = {}, np.zeros(1 << len(splits))
        for leaf in members:
            follow = np.ones((len(leaf["features"]), len(output)), bool)
            for pos, f, thr, go_left in leaf["splits"]:
                follow[pos] &= sides[f, thr] == go_left
            pattern = (1 << np.arange(len(follow))) @ follow if len(follow) else np.zeros(len(output), np.int64)
            for f, values in zip(leaf["features"].tolist(), leaf["table"].T):
                phi[f] = phi.get(f, 0) + scale * leaf["value"] * values[pattern]
            output += scale * leaf["value"] * follow.all(axis=0)
        out.append((list(splits), phi, output))
    return out


class TreeExplainer:
    """Shapley attributions of a boosted-trees ensemble in log-odds units."""

    def __init__(self, tables: dict, scale: float = 2.0):
        self.n_features = tables["n_features"]
        self.trees, self.base_value = [], 0.0
        for tree in tables["trees"]:
            leaves = _leaves(tree)
            self.trees.append(_groups(leaves, scale * tree["weight"]))
            self.base_value += scale * tree["weight"] * sum(leaf["value"] * float(np.prod(leaf["z"])) for leaf in leaves)

    def attributions(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phi of shape n x features, log-odds of shape n) for feature rows ``x``."""
        n = x.shape[0]
        columns = np.ascontiguousarray(x.T)
        phi = np.zeros((self.n_features, n))
        log_odds, found = np.zeros(n), np.empty(n)
        for groups in self.trees:
            left: dict[tuple[int, float], np.ndarray] = {}  # groups of a tree share splits
            for splits, tables, output in groups:
                sides = np.zeros(n, np.min_scalar_type(len(output) - 1))
                for f, thr in reversed(splits):
                    if (f, thr) not in left:
                        left[f, thr] = (columns[f] <= thr).view(np.uint8)
                    sides += sides
                    sides += left[f, thr]
                place = sides.astype(np.intp)
                # every place is within the table; "wrap" spares the check
                for f, values in tables.items():
                    phi[f] += values.take(place, out=found, mode="wrap")
                log_odds += output.take(place, out=found, mode="wrap")
        return phi.T, log_odds


_EXPLAINERS: dict[str, TreeExplainer] = {}  # per-task cache of built explainers


def shap_values(
    spark: SparkSession,
    model_path: str,
    model: PipelineModel,
    rows: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Long table of attributions: one row per input row and feature.

    ``rows`` needs ``row_number``, ``id`` and a ``features`` array in model
    order.  Each task builds the explainer once from the shipped tree tables.
    """
    # Ship this module's code with the task (it needs only NumPy and Arrow on
    # the workers), so explanation runs where the package is not installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    tables = tree_tables(spark, model_path, model)
    shipped = spark.sparkContext.broadcast(tables)
    names = list(features)
    key = f"{model_path}:{model.stages[-1].uid}"

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        explainer = _EXPLAINERS.get(key)
        if explainer is None:
            explainer = TreeExplainer(shipped.value)
            _EXPLAINERS[key] = explainer
        for batch in batches:
            n, m = batch.num_rows, len(names)
            if not n:
                continue
            x = batch["features"].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(n, m)
            phi, log_odds = explainer.attributions(x)
            row = pa.array(np.repeat(np.arange(n), m))
            yield pa.RecordBatch.from_pydict(
                {
                    "row_number": batch["row_number"].take(row),
                    "id": batch["id"].take(row),
                    "feature": pa.array(names, pa.string()).take(pa.array(np.tile(np.arange(m), n))),
                    "feature_value": x.reshape(-1),
                    "attribution": phi[:, :m].reshape(-1),
                    "base_value": np.full(n * m, explainer.base_value),
                    "log_odds": np.repeat(log_odds, m),
                }
            )

    return rows.select("row_number", "id", "features").mapInArrow(explain, ATTRIBUTION_SCHEMA)


def shap_importance(attr: DataFrame, k: int = 15) -> DataFrame:
    agg = attr.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
    top = agg.orderBy(F.desc("mean_abs_attribution"), "feature").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("mean_abs_attribution"), "feature"))
    return top.select(rank.cast("int").alias("rank"), "feature", "mean_abs_attribution").orderBy("rank")


def _largest(found: Column, k: int) -> Column:
    """The ``k`` largest attributions of a list, descending, ties by feature name."""
    ordered = F.array_sort(
        found,
        lambda a, b: F.when(a["attribution"] > b["attribution"], -1)
        .when(a["attribution"] < b["attribution"], 1)
        .when(a["feature"] < b["feature"], -1)
        .when(a["feature"] > b["feature"], 1)
        .otherwise(0),
    )
    return F.transform(
        F.slice(ordered, 1, k),
        lambda s: F.struct(
            s["feature"].alias("feature"), s["feature_value"].alias("value"), s["attribution"].alias("attribution")
        ),
    )


def reasons(attr: DataFrame, k: int = 5) -> DataFrame:
    """Per row: its log-odds as the base value, up to ``k`` largest positive attributions and the sum of all others."""
    rows = attr.groupBy("row_number").agg(
        F.any_value("base_value").alias("base_value"),
        F.any_value("log_odds").alias("log_odds"),
        F.sum("attribution").alias("_total"),
        F.collect_list(F.struct("attribution", "feature", "feature_value")).alias("_f"),
    )
    rows = rows.withColumn("reasons", _largest(F.filter("_f", lambda s: s["attribution"] > 0), k))
    listed = F.aggregate("reasons", F.lit(0.0), lambda total, s: total + s["attribution"])
    return rows.select("row_number", "base_value", "log_odds", "reasons", (F.col("_total") - listed).alias("other_attribution"))


def top_factors(attr: DataFrame, k: int = 5) -> DataFrame:
    """Per row: up to ``k`` largest strictly positive attributions, descending (ties by name).

    Each group is one row's attributions, at most one per feature.
    """
    pos = attr.filter(F.col("attribution") > 0)
    grouped = pos.groupBy("row_number").agg(
        F.collect_list(F.struct(F.col("attribution"), F.col("feature"), F.col("feature_value"))).alias("_f")
    )
    return grouped.select("row_number", _largest(F.col("_f"), k).alias("factors"))
