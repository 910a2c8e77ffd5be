"""Default-risk classifiers as MLlib models, their predictions, persistence and evaluation.

Models train on the 38 model features (see :data:`riskloom.schema.MODEL_FEATURES`)
assembled into one vector.  MLlib fits the logistic regression.  Trees are grown
from sums per bin (:mod:`riskloom.operators.boosting`, :mod:`riskloom.operators.forest`),
which reads the rows far less often, and become MLlib models too.  The training
table is checkpointed to the cluster's checkpoint folder first so the
iterative fits do not re-run its lineage and survive lost executors.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier, LogisticRegression, RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import forest as forests
from riskloom.operators.boosting import BINS, SHRINKAGE, Fit, fit_trees
from riskloom.operators.stats import roc_auc
from riskloom.schema import LABEL, MODEL_FEATURES
from riskloom.sources.tables import checkpoint_root, cut_lineage, path_exists

# Hyperparameters of the three baseline models and the weighted main model.
FOREST = {"numTrees": 100, "maxDepth": 10}
BOOSTING = {"maxIter": 100, "maxDepth": 5, "stepSize": 0.1}
WEIGHTED_BOOSTING = {
    "maxIter": 200,
    "maxDepth": 6,
    "stepSize": 0.1,
    "subsamplingRate": 0.8,
    "featureSubsetStrategy": "0.8",
}
LOGISTIC_MAX_ITER = 1000
SEED = 42


def stage(df: DataFrame) -> DataFrame:
    """Cut the lineage of a training table with a reliable checkpoint.

    Rows are dealt out evenly first, and adaptive execution sizes the
    partitions by their bytes, so a small table costs few tasks in each of the
    many jobs of an iterative fit.
    """
    return cut_lineage(df.hint("rebalance"))


def fit_all(jobs: Sequence, workers: int = 8) -> list:
    """Run independent fits concurrently from driver threads.

    Each fit is a chain of small Spark jobs, so fits of folds, grid points or
    model kinds overlap on the cluster instead of waiting for one another (the
    same approach as MLlib's ``CrossValidator(parallelism=...)``).
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(jobs)))) as pool:
        return list(pool.map(lambda job: job(), jobs))


def assembler(features: Sequence[str] = MODEL_FEATURES, output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="keep")


def forest(seed: int = SEED, **params) -> RandomForestClassifier:
    p = {**FOREST, **params}
    return RandomForestClassifier(
        labelCol=LABEL, featuresCol="features", featureSubsetStrategy="sqrt", seed=seed, **p
    )


def boosting(seed: int = SEED, weight: str | None = None, **params) -> GBTClassifier:
    kwargs = {"labelCol": LABEL, "featuresCol": "features", "seed": seed, **params}
    if weight:
        kwargs["weightCol"] = weight
    return GBTClassifier(**kwargs)


def weighted_boosting(seed: int = SEED, weight: str = "weight") -> GBTClassifier:
    return boosting(seed, weight, **WEIGHTED_BOOSTING)


def logistic(n_train: int) -> LogisticRegression:
    """L2 logistic regression with strength 1 per row-sum of losses (regParam = 1 / n)."""
    return LogisticRegression(
        labelCol=LABEL,
        featuresCol="features",
        maxIter=LOGISTIC_MAX_ITER,
        regParam=1.0 / max(n_train, 1),
        elasticNetParam=0.0,
        standardization=False,
    )


def boosting_fit(estimator: GBTClassifier, **settings) -> Fit:
    """The estimator's settings for :mod:`riskloom.operators.boosting`."""
    share = estimator.getFeatureSubsetStrategy()
    chosen = 1.0 if share in ("all", "auto") else float(share)
    return Fit(estimator.getMaxDepth(), estimator.getStepSize(), rows=estimator.getSubsamplingRate(), features=chosen,
               seed=estimator.getSeed() % 2**32, **settings)


def tree_nodes(feature: Sequence[np.ndarray], cut: Sequence[np.ndarray], edges: Sequence[np.ndarray]) -> list[list]:
    """Nodes of a tree in pre-order: level, place in it, left and right child, feature and threshold.

    ``feature`` and ``cut`` hold the splits by level.  Splits that send all rows left are left out.
    """
    found: list[list] = []

    def add(level: int, place: int) -> int:
        while level < len(cut) and cut[level][place] == BINS - 1:
            level, place = level + 1, 2 * place
        number = len(found)
        found.append(node := [level, place, -1, -1, -1, 0.0])
        if level < len(cut):
            f = int(feature[level][place])
            node[4:] = f, float(edges[f][cut[level][place]])
            node[2], node[3] = add(level + 1, 2 * place), add(level + 1, 2 * place + 1)
        return number

    add(0, 0)
    return found


def split_gain(kind: type, whole: np.ndarray, halves: np.ndarray) -> float:
    """What a split gains per unit of the first statistic: less loss for boosted trees, less impurity for a forest."""
    def loss(part: np.ndarray) -> float:
        return -part[1] ** 2 / (part[0] + SHRINKAGE) if kind is GBTClassificationModel else gini(part) * part.sum()

    size = whole[0] if kind is GBTClassificationModel else whole.sum()
    return float(loss(whole) - loss(halves[0]) - loss(halves[1])) / max(size, 1e-9)


def gini(counts: np.ndarray) -> float:
    return float(1 - ((counts / max(counts.sum(), 1)) ** 2).sum())


def as_model(estimator, kind: type, trees: Sequence[tuple], edges: Sequence[np.ndarray], weight: float):
    """Grown trees as an MLlib model of class ``kind``, by way of the form in which MLlib saves models.

    Each tree is its features, cuts and statistics of both sides by level, and its leaves' predictions, if it has any.
    """
    spark, boosted = SparkSession.builder.getOrCreate(), kind is GBTClassificationModel
    rows = []
    for t, (feature, cut, halves, leaves) in enumerate(trees):
        stats = [halves[0].sum(axis=0, keepdims=True), *halves]
        for i, (level, place, left, right, f, threshold) in enumerate(tree_nodes(feature, cut, edges)):
            own = stats[level][place]
            value = float(own[1] > own[0]) if leaves is None else float(leaves[place]) if left < 0 else 0.0
            gain = split_gain(kind, own, halves[level][2 * place:2 * place + 2]) if left >= 0 else -1.0
            rows.append((t, i, left, right, f, threshold, value, 0.0 if boosted else gini(own), gain, [*own.tolist(), 0.0][:3 if boosted else 2]))
    names = ["treeID", "id", "leftChild", "rightChild", "feature", "threshold", "prediction", "impurity", "gain", "impurityStats"]
    types = [pa.int32()] * 5 + [pa.float64()] * 4 + [pa.list_(pa.float64())]
    table = spark.createDataFrame(pa.table({n: pa.array(c, k) for n, k, c in zip(names, types, zip(*rows))}))
    threshold = F.when(F.col("leftChild") >= 0, F.array("threshold")).otherwise(F.array().cast("array<double>"))
    split = F.struct(F.col("feature").alias("featureIndex"), threshold.alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories"))
    count = F.aggregate("impurityStats", F.lit(0.0), lambda a, b: a + b) if not boosted else F.col("impurityStats")[0]
    nodes = table.select("treeID", F.struct("id", "prediction", "impurity", "impurityStats", count.cast("long").alias("rawCount"), "gain",
                                            "leftChild", "rightChild", split.alias("split")).alias("nodeData"))

    def record(name: str, uid: str, params: dict, **more) -> str:
        return json.dumps({"class": name, "timestamp": int(time.time() * 1000), "sparkVersion": spark.version, "uid": uid,
                           "paramMap": params, "defaultParamMap": {}, **more})

    params = {p.name: v for p, v in estimator.extractParamMap().items()}
    uid = f"{type(estimator).__name__}_{uuid.uuid4().hex[:12]}"
    package, sort = "org.apache.spark.ml", "regression.DecisionTreeRegressionModel" if boosted else "classification.DecisionTreeClassificationModel"
    whole = {"numFeatures": len(edges), "numTrees": len(trees)} | ({} if boosted else {"numClasses": 2})
    each = [(t, record(f"{package}.{sort}", f"{uid}_{t}", {"impurity": params["impurity"]}), weight) for t in range(len(trees))]
    path = f"{checkpoint_root(spark)}/trees/{uid}"
    nodes.coalesce(1).write.parquet(f"{path}/data")
    spark.createDataFrame(each, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    head = record(f"{package}.classification.{kind.__name__}", uid, params, **whole)
    spark.createDataFrame([(head,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    return kind.load(path)


def fit_pipeline(estimator, train: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> PipelineModel:
    """Fit on columns; boosted trees and forests of 0/1 labels are grown from sums per bin, all else by MLlib."""
    label = estimator.getLabelCol()
    if isinstance(estimator, GBTClassifier):
        weight = estimator.getWeightCol() if estimator.isSet("weightCol") else None
        fit = boosting_fit(estimator)
        trees, edges = fit_trees(train, features, label, fit, estimator.getMaxIter(), weight)
        # MLlib takes twice the sum of the trees as log-odds
        grown = [(t.feature, t.bin, [h[:, ::-1] for h in t.sides], t.leaves / 2) for t in trees]
        model = as_model(estimator, GBTClassificationModel, grown, edges, fit.learning_rate)
    elif isinstance(estimator, RandomForestClassifier):
        levels, edges = forests.grow(train, features, label, estimator.getNumTrees(), estimator.getMaxDepth(), estimator.getSeed() % 2**32)
        grown = [([v.feature[t] for v in levels], [v.bin[t] for v in levels],
                  [np.stack([v.counts[t][:, 0] - v.counts[t][:, 1], v.counts[t][:, 1]], axis=1) for v in levels], None)
                 for t in range(estimator.getNumTrees())]
        model = as_model(estimator, RandomForestClassificationModel, grown, edges, 1.0)
    else:
        return Pipeline(stages=[assembler(features), estimator]).fit(train)
    return PipelineModel([assembler(features), model])


def first_trees(model: PipelineModel, n: int) -> PipelineModel:
    """A boosted model after its first ``n`` rounds.

    Each round only adds a tree to those before it, so this is the model that a
    fit of ``n`` rounds with the same settings gives.
    """
    *before, boosted = model.stages
    jvm = SparkContext.getOrCreate()._jvm
    ml = jvm.org.apache.spark.ml
    trees = JavaWrapper._new_java_array(list(boosted._java_obj.trees())[:n], ml.regression.DecisionTreeRegressionModel)
    weights = JavaWrapper._new_java_array(boosted.treeWeights[:n], jvm.double)
    short = ml.classification.GBTClassificationModel(f"{boosted.uid}_{n}", trees, weights)
    return PipelineModel([*before, GBTClassificationModel(short)])


def fit_on_scaled(estimator, train: DataFrame) -> PipelineModel:
    """Fit on an ``array<double>`` column ``scaled`` turned into the feature vector."""
    return estimator.fit(train.withColumn("features", array_to_vector("scaled")))


def probability_of_default(model, df: DataFrame) -> DataFrame:
    """Add ``probability`` (class 1) and drop MLlib's working columns."""
    out = model.transform(df)
    out = out.withColumn("_p", vector_to_array("probability")[1])
    drop = [c for c in ("features", "rawPrediction", "probability", "prediction") if c in out.columns]
    return out.drop(*drop).withColumnRenamed("_p", "probability")


def decisions(scored: DataFrame, keep: Sequence[str] = ("id",), cut: float = 0.5) -> DataFrame:
    """id, actual, predicted and probability of rows that carry a ``probability``."""
    return scored.select(
        *keep,
        F.col(LABEL).alias("actual"),
        F.when(F.col("probability") > cut, 1).otherwise(0).alias("predicted"),
        "probability",
    )


def predictions(model, test: DataFrame, keep: Sequence[str] = ("id",), cut: float = 0.5) -> DataFrame:
    """id, actual, predicted and probability for each test row."""
    return decisions(probability_of_default(model, test), keep, cut)


def evaluate(preds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """AUC (exact), accuracy and F1 of class 1 per group of a predictions table."""
    by = list(by)
    auc = roc_auc(preds, "actual", "probability", by)
    a, p = F.col("actual"), F.col("predicted")
    counts = preds.groupBy(*by).agg(
        F.count_if((a == 1) & (p == 1)).alias("tp"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(a == p).alias("hits"),
    )
    f1 = F.when(
        2 * F.col("tp") + F.col("fp") + F.col("fn") > 0,
        2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn")),
    ).otherwise(F.lit(0.0))
    mets = counts.select(*by, (F.col("hits") / F.col("n")).alias("accuracy"), f1.alias("f1"))
    if by:
        return auc.select(*by, "auc").join(mets, by)
    return auc.select("auc").crossJoin(mets)


def fit_path(model: PipelineModel, folder: str) -> str:
    """The folder below ``folder`` that belongs to this fit alone."""
    return f"{folder}/{model.stages[-1].uid}"


def save_model(model: PipelineModel, folder: str, metadata: dict | None = None) -> str:
    """Save a fit in its own folder and make it the newest one below ``folder``; return its path.

    The metadata record is written last.  Readers go by these records, so they
    find the fit before or this one, always whole, while other jobs fit too.
    """
    path = fit_path(model, folder)
    model.write().overwrite().save(f"{path}/model")
    record = {**(metadata or {}), "model_uid": model.stages[-1].uid, "saved_at": time.time()}
    spark = SparkSession.builder.getOrCreate()  # driver threads have no active session
    spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/metadata")
    return path


def newest_model(spark: SparkSession, folder: str) -> str | None:
    """The path of the newest fit saved below ``folder``, or None."""
    records = f"{folder}/*/metadata"
    if not path_exists(spark, records, "json"):
        return None
    newest = spark.read.json(records).orderBy(F.desc("saved_at"), "model_uid").first()
    return f"{folder}/{newest['model_uid']}"


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/model")


def load_metadata(spark: SparkSession, path: str) -> DataFrame:
    """The metadata record as a one-row DataFrame, with defaults for missing fields."""
    raw = spark.read.json(f"{path}/metadata")
    cols = set(raw.columns)

    def field(name: str, default, cast: str):
        return (F.col(name) if name in cols else F.lit(None)).cast(cast).alias(name) if default is None else F.coalesce(
            (F.col(name) if name in cols else F.lit(None)).cast(cast), F.lit(default).cast(cast)
        ).alias(name)

    return raw.select(
        field("model_type", "unknown", "string"),
        field("training_samples", 0, "bigint"),
        field("auc_score", 0.0, "double"),
        field("n_features", len(MODEL_FEATURES), "int"),
        (F.col("feature_names") if "feature_names" in cols else F.lit(None).cast("array<string>")).alias("feature_names"),
    )
