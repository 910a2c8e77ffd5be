"""Model training, selection, export and explanation jobs.

Data: gold rows of the portfolio with a 0/1 label, as the 38 model features.
Split: stratified 80/20 by label with a seeded hash (seed 42).  The fitted
weighted boosting model is saved under the model store
(``{storage root}/models/{portfolio key}/weighted_boosting``), each fit in a
folder of its own with its scored test rows and a metadata record.  Scoring
jobs load the newest fit, and explanation jobs explain its test rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators import explain, ingest, layers, models, monitoring, sampling
from riskloom.operators.boosting import Fit, held_out_scores
from riskloom.operators.stats import roc_auc, sequence_number
from riskloom.plans.portfolio import accounts, raw_export
from riskloom.schema import LABEL, MODEL_FEATURES
from riskloom.sources.tables import run_timestamp, storage_root, write_log, write_table

PREDICTIONS_TABLE = "model_predictions"
WEIGHTED_PREDICTIONS_TABLE = "weighted_model_predictions"
RETRAINING_LOG = "model_retraining_log"
TEST_SHARE = 0.2
SEED = 42

# The boosting search grid: depth x learning rate x trees.
GRID_DEPTHS = [4, 6, 8]
GRID_RATES = [0.05, 0.1]
GRID_TREES = [100, 200]


def model_dir(spark: SparkSession, folder: str, name: str) -> str:
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/models/{key}/{name}"


def labelled_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return accounts(spark, folder).filter(F.col(LABEL).isin(0, 1))


def to_features(df: DataFrame, keep: list[str]) -> DataFrame:
    """Gold features of account rows, carrying ``keep`` columns through.

    They come straight from the codes: decoding them to words and back makes the
    generated code too long for Java to compile.
    """
    return layers.feature_frame(df, keep, fill_history=False)


def labelled_features(spark: SparkSession, folder: str) -> DataFrame:
    """id, label and the 38 features of gold rows labelled 0 or 1 (repeats kept)."""
    return to_features(labelled_accounts(spark, folder), ["id", LABEL])


def account_split(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.stratified_split(labelled_accounts(spark, folder), LABEL, TEST_SHARE, SEED)


def split_features(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled feature rows with ``row_number`` and ``split``, checkpointed for repeated fits."""
    # features cost far more than the bytes of a row suggest, so the rows are dealt out to all cores first
    split = account_split(spark, folder).repartition(spark.sparkContext.defaultParallelism * 4)
    return models.stage(to_features(split, ["row_number", "id", LABEL, "split"]))


# Sampling, weights and scaling ------------------------------------------------


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return account_split(spark, folder).select("row_number", "id", LABEL, "split")


def feature_standardization(spark: SparkSession, folder: str) -> DataFrame:
    scaled = sampling.standardize(split_features(spark, folder), MODEL_FEATURES)
    return scaled.select("row_number", "split", "scaled")


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    labelled = accounts(spark, folder).filter(F.col(LABEL).isin(0, 1))
    return sampling.class_weights(labelled)


def weight_of_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """How each model feature separates defaulting from paying accounts, for choosing and justifying features."""
    return monitoring.weight_of_evidence(labelled_features(spark, folder), MODEL_FEATURES, LABEL)


# Training --------------------------------------------------------------------


def _weighted_train(split: DataFrame) -> DataFrame:
    train = split.filter("split = 'train'")
    return sampling.with_weight(train, sampling.class_weights(train))


def _baseline_predictions(spark: SparkSession, folder: str, split: DataFrame) -> DataFrame:
    """Test-row predictions of logistic regression, random forest and boosting, fitted on the train side."""
    scaled = sampling.standardize(split, MODEL_FEATURES)
    train, test = split.filter("split = 'train'"), split.filter("split = 'test'")
    n_train = train.count()

    lr, rf, gb = models.fit_all(
        [
            lambda: models.fit_on_scaled(models.logistic(n_train), scaled.filter("split = 'train'")),
            lambda: models.fit_pipeline(models.forest(), train),
            lambda: models.fit_pipeline(models.boosting(**models.BOOSTING), train),
        ]
    )
    lr_test = scaled.filter("split = 'test'").withColumn("features", array_to_vector("scaled"))
    lr_pred = models.predictions(lr, lr_test)
    models.save_model(rf, model_dir(spark, folder, "random_forest"))
    rf_pred = models.predictions(rf, test)
    gb_pred = models.predictions(gb, test)
    gb_pred = write_table(gb_pred, PREDICTIONS_TABLE)

    return (
        lr_pred.withColumn("model", F.lit("logistic_regression"))
        .unionByName(rf_pred.withColumn("model", F.lit("random_forest")))
        .unionByName(gb_pred.withColumn("model", F.lit("gradient_boosting")))
    )


def baseline_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Fit logistic regression, random forest and boosting on train; compare on test."""
    scores = models.evaluate(_baseline_predictions(spark, folder, split_features(spark, folder)), ["model"])
    best = F.col("auc") == F.max("auc").over(Window.partitionBy())
    return scores.select("model", "auc", "accuracy", "f1", best.alias("is_best")).orderBy(F.desc("auc"), "model")


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The class-weighted boosting model beside the three baselines, all fitted and judged on the same rows."""
    split = split_features(spark, folder)
    baselines, weighted = models.fit_all([
        lambda: _baseline_predictions(spark, folder, split),
        lambda: models.fit_pipeline(models.weighted_boosting(), _weighted_train(split)),
    ])
    mine = models.predictions(weighted, split.filter("split = 'test'")).withColumn("model", F.lit("weighted_boosting"))
    preds = models.stage(baselines.unionByName(mine))
    scores = models.evaluate(preds, ["model"]).join(preds.groupBy("model").agg(F.count(F.lit(1)).alias("test_rows")), "model")
    best = F.row_number().over(Window.orderBy(F.desc("auc"), "model")) == 1  # four rows
    return scores.select("model", "auc", "accuracy", "f1", "test_rows", best.alias("is_best")).orderBy(F.desc("auc"), "model")


def fit_weighted(spark: SparkSession, folder: str) -> str:
    """Fit the class-weighted boosting model on the train side; save it with its scored test rows; return its path."""
    split = split_features(spark, folder)
    train = _weighted_train(split)
    model = models.fit_pipeline(models.weighted_boosting(), train)
    store = model_dir(spark, folder, "weighted_boosting")
    path = models.fit_path(model, store)
    models.probability_of_default(model, split.filter("split = 'test'")).write.parquet(f"{path}/test_rows")
    auc = roc_auc(models.decisions(scored_test_rows(spark, path)), "actual", "probability").first()["auc"]
    meta = {
        "model_type": "spark_ml_gbt_classifier",
        "training_samples": train.count(),
        "auc_score": round(float(auc), 4) if auc is not None else None,
        "n_features": len(MODEL_FEATURES),
        "feature_names": list(MODEL_FEATURES),
    }
    return models.save_model(model, store, meta)


def scored_test_rows(spark: SparkSession, path: str) -> DataFrame:
    """The held-out rows of a saved fit, with the probabilities it gave them."""
    return spark.read.parquet(f"{path}/test_rows")


def weighted_model_path(spark: SparkSession, folder: str) -> str:
    """Where the newest weighted model lies; fits one if there is none."""
    return models.newest_model(spark, model_dir(spark, folder, "weighted_boosting")) or fit_weighted(spark, folder)


def weighted_boosting_training(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the main model (refitting), write its test predictions and return them."""
    path = fit_weighted(spark, folder)
    return write_table(models.decisions(scored_test_rows(spark, path)), WEIGHTED_PREDICTIONS_TABLE)


def model_export(spark: SparkSession, folder: str, refit: bool = True) -> DataFrame:
    """Fit and save the serving model; check that it predicts the same when loaded again.

    With ``refit=False`` the newest saved model is checked instead.
    """
    path = fit_weighted(spark, folder) if refit else weighted_model_path(spark, folder)
    test = scored_test_rows(spark, path).withColumnRenamed("probability", "_fitted")
    again = models.probability_of_default(models.load_model(path), test)
    diff = again.agg(F.max(F.abs(F.col("probability") - F.col("_fitted"))).alias("d")).first()["d"]
    if diff is not None and diff > 1e-12:
        raise RuntimeError(f"reloaded model differs by {diff}")
    return models.load_metadata(spark, path)


def _test_aucs(scored: DataFrame) -> DataFrame:
    """AUC of each ``model`` on the portfolio's and on the new test rows, and on both together."""
    parts = roc_auc(scored, LABEL, "probability", ["model", "source"]).groupBy("model").pivot("source", ["portfolio", "new"])
    both = roc_auc(scored, LABEL, "probability", ["model"]).select("model", "auc")
    return parts.agg(F.first("auc")).join(both, "model").select(
        "model", F.col("portfolio").alias("auc_portfolio"), F.col("new").alias("auc_new"), "auc")


def choose_model(aucs: DataFrame) -> DataFrame:
    """Mark the candidate as chosen if its AUC is higher than the current model's, else the current one."""
    auc = {m: F.max(F.when(F.col("model") == m, F.col("auc"))).over(Window.partitionBy()) for m in ("current", "candidate")}  # two rows
    better = F.coalesce(auc["candidate"] > auc["current"], F.lit(False))
    return aucs.withColumn("is_chosen", (F.col("model") == "candidate") == better)


def model_retraining(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a model that also learned from newly received accounts should replace the saved one.

    Both are judged on rows that neither has seen: the saved model's test rows and a
    fifth of the new accounts.  The candidate is saved beside the serving model, which
    stays in place, and each decision is added to a log.
    """
    received = ingest.bronze_ingest(raw_export(spark, folder)).filter(F.col(LABEL).isin(0, 1))
    divided = sampling.stratified_split(received, LABEL, TEST_SHARE, SEED)
    cells = [LABEL, *MODEL_FEATURES]
    new = models.stage(to_features(divided, [LABEL, "split"]))
    known = split_features(spark, folder).filter("split = 'train'").select(cells)
    train = known.unionByName(new.filter("split = 'train'").select(cells))
    path, candidate = models.fit_all([
        lambda: weighted_model_path(spark, folder),  # fits a model only if none is saved
        lambda: models.fit_pipeline(models.weighted_boosting(), sampling.with_weight(train, sampling.class_weights(train))),
    ])

    test = scored_test_rows(spark, path).select(F.lit("portfolio").alias("source"), *cells).unionByName(
        new.filter("split = 'test'").select(F.lit("new").alias("source"), *cells))
    scored = [
        models.probability_of_default(model, test).select(F.lit(name).alias("model"), "source", LABEL, "probability")
        for name, model in (("current", models.load_model(path)), ("candidate", candidate))
    ]
    aucs = choose_model(_test_aucs(models.stage(scored[0].unionByName(scored[1]))))
    sizes = {"current": models.load_metadata(spark, path).first()["training_samples"], "candidate": train.count()}
    models.save_model(candidate, model_dir(spark, folder, "retrained_boosting"), {
        "model_type": "spark_ml_gbt_classifier", "training_samples": sizes["candidate"], "n_features": len(MODEL_FEATURES),
        "feature_names": list(MODEL_FEATURES)})
    rows = F.when(F.col("model") == "current", sizes["current"]).otherwise(sizes["candidate"]).cast("bigint")
    decision = aucs.select("model", rows.alias("training_rows"), "auc_portfolio", "auc_new", "auc", "is_chosen")
    return write_log(decision.withColumn("decided_at", run_timestamp()), RETRAINING_LOG, mode="append").drop("decided_at")


def cross_validated_auc(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Five stratified folds over all labelled rows; fit the weighted model on four, score the fifth."""
    data = models.stage(sampling.stratified_folds(labelled_features(spark, folder), k, LABEL, SEED))
    sizes = {r["fold"]: r for r in data.groupBy("fold").agg(
        F.count_if(F.col(LABEL) == 0).alias("negatives"), F.count_if(F.col(LABEL) == 1).alias("positives")).collect()}

    def weight(fold: int) -> float:
        others = [r for f, r in sizes.items() if f != fold]
        positives = sum(r["positives"] for r in others)
        return sum(r["negatives"] for r in others) / positives if positives else 1.0

    estimator = models.weighted_boosting()
    fits = [models.boosting_fit(estimator, fold=f, positive_weight=weight(f)) for f in range(1, k + 1)]
    scores = models.stage(held_out_scores(data, MODEL_FEATURES, LABEL, "fold", fits, [estimator.getMaxIter()]))
    out = roc_auc(scores, "actual", "probability", ["fit"]).select((F.col("fit") + 1).alias("fold"), "rows", "auc")
    whole = Window.partitionBy()
    return out.select(
        F.col("fold").cast("int").alias("fold"),
        "rows",
        "auc",
        F.avg("auc").over(whole).alias("mean_auc"),
        (2 * F.stddev_pop("auc").over(whole)).alias("auc_spread"),
    ).orderBy("fold")


def boosting_grid_search(
    spark: SparkSession,
    folder: str,
    folds: int = 3,
    depths: Sequence[int] = tuple(GRID_DEPTHS),
    rates: Sequence[float] = tuple(GRID_RATES),
    trees: Sequence[int] = tuple(GRID_TREES),
) -> DataFrame:
    """Three-fold cross-validated AUC of each boosting grid point on the training rows.

    Folds are stratified by label (seeded hash).  One fit with the most trees
    serves every tree count, as its first trees are the shorter fit.  All fits
    run at once (:mod:`riskloom.operators.boosting`); each held-out fold is scored
    with the exact AUC.
    """
    split = split_features(spark, folder)
    train = split.filter("split = 'train'").drop("split", "row_number")
    data = sampling.stratified_folds(train, folds, LABEL, SEED)
    fits = [Fit(d, r, f) for d in sorted(depths, reverse=True) for r in rates for f in range(1, folds + 1)]
    scores = models.stage(held_out_scores(data, MODEL_FEATURES, LABEL, "fold", fits, trees))
    names = F.broadcast(spark.createDataFrame([(i, f.max_depth, f.learning_rate, f.fold) for i, f in enumerate(fits)], "fit int, max_depth int, learning_rate double, fold int"))
    point = ["max_depth", "learning_rate", "trees"]
    grid = roc_auc(scores, "actual", "probability", ["fit", "trees"]).join(names, "fit").groupBy(*point).agg(F.avg("auc").alias("mean_auc"))
    order = Window.orderBy(F.desc("mean_auc"), *point)  # one row per grid point
    return grid.withColumn("is_best", F.row_number().over(order) == 1).orderBy(*point)


def forest_feature_importance(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """Top impurity importances of the baseline random forest (loaded if saved, else fitted)."""
    store = model_dir(spark, folder, "random_forest")
    path = models.newest_model(spark, store)
    if path:
        rf = models.load_model(path)
    else:
        split = split_features(spark, folder)
        rf = models.fit_pipeline(models.forest(), split.filter("split = 'train'"))
        models.save_model(rf, store)
    imp = rf.stages[-1].featureImportances.toArray()
    rows = [(f, float(v)) for f, v in zip(MODEL_FEATURES, imp)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    order = Window.orderBy(F.desc("importance"), "feature")
    ranked = df.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("rank", "feature", "importance").orderBy("rank")


# Explanation -------------------------------------------------------------------


def _test_rows(test: DataFrame) -> DataFrame:
    numbered = sequence_number(test.withColumnRenamed("row_number", "_split_row"), ["_split_row"], name="row_number")
    return numbered.select(
        "row_number", "id", LABEL, F.array(*[F.col(c) for c in MODEL_FEATURES]).alias("features"), *MODEL_FEATURES
    )


def shap_attributions(spark: SparkSession, folder: str) -> DataFrame:
    path = weighted_model_path(spark, folder)
    model = models.load_model(path)
    rows = models.stage(_test_rows(scored_test_rows(spark, path)))
    return explain.shap_values(spark, path, model, rows)


def shap_importance(spark: SparkSession, folder: str) -> DataFrame:
    return explain.shap_importance(shap_attributions(spark, folder))


def explain_top_factors(spark: SparkSession, folder: str) -> DataFrame:
    path = weighted_model_path(spark, folder)
    model = models.load_model(path)
    rows = models.stage(_test_rows(scored_test_rows(spark, path)))
    preds = models.predictions(model, rows.drop("features"), keep=("row_number", "id")).filter(F.col("predicted") == 1)
    attr = explain.shap_values(spark, path, model, rows.join(preds.select("row_number"), "row_number", "left_semi"))
    factors = explain.top_factors(attr)
    empty = F.array().cast("array<struct<feature:string,value:double,attribution:double>>")
    return (
        preds.join(factors, "row_number", "left")
        .select("row_number", "id", "probability", "actual", F.coalesce("factors", empty).alias("factors"))
        .orderBy("row_number")
    )


def model_info(spark: SparkSession, folder: str) -> DataFrame:
    """One row describing the saved serving model: kind, features, training rows, holdout AUC and uid.

    Missing metadata fields fall back to defaults (unknown kind, 0 rows, AUC 0.0).
    """
    path = weighted_model_path(spark, folder)
    meta = models.load_metadata(spark, path)
    return meta.select(
        "model_type",
        "n_features",
        "training_samples",
        "auc_score",
        F.lit(path.rsplit("/", 1)[-1]).alias("model_uid"),
    )
