"""Jobs that monitor deployed models and the incoming population.

Score metrics read ``account_scores`` (default probabilities that deployed
models gave to portfolio accounts); drift compares the portfolio's gold
features with the features of incoming applications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.features import gender, nan_to_null
from riskloom.operators import applications as apps_ops
from riskloom.operators import calibration, layers, metrics, monitoring, stats
from riskloom.operators.scoring import RISK_LABEL_EDGES
from riskloom.plans.portfolio import accounts, gold_of
from riskloom.schema import MODEL_FEATURES
from riskloom.sources.tables import cut_lineage, read_parquet, run_timestamp, write_log, write_table

PERFORMANCE_LOG = "model_performance_log"
DRIFT_LOG = "feature_drift_log"
MONTHLY_DRIFT_LOG = "monthly_drift_log"
CALIBRATION_TABLE = "score_calibration"
QUARANTINE_TABLE = "rejected_applications"


def account_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, folder, "account_scores")


def applications(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, folder, "applications")


def evaluated_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Latest usable score per (id, model_version), with the 0.5-cut prediction."""
    return metrics.with_prediction(metrics.latest_scores(account_scores(spark, folder)))


# Score metrics per deployed model --------------------------------------------


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return stats.roc_auc(evaluated_scores(spark, folder), "actual", "probability", ["model_version"]).orderBy("model_version")


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.binary_metrics(evaluated_scores(spark, folder), ["model_version"]).orderBy("model_version")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion_matrix(evaluated_scores(spark, folder), ["model_version"]).orderBy("model_version")


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.classification_report(evaluated_scores(spark, folder), ["model_version"])


def performance_log_rows(spark: SparkSession, folder: str, logged_at=None) -> DataFrame:
    perf = metrics.performance(evaluated_scores(spark, folder), ["model_version"])
    return perf.select(
        (logged_at if logged_at is not None else run_timestamp()).alias("logged_at"),
        F.col("model_version").alias("model_type"),
        "auc",
        "accuracy",
        "f1_score",
        "precision",
        "recall",
        "test_size",
        "default_rate_test",
        F.lit(len(MODEL_FEATURES)).alias("n_features"),
    )


def model_performance_log(spark: SparkSession, folder: str, mode: str = "overwrite") -> DataFrame:
    """One performance record per model version, written to the performance log."""
    return write_log(performance_log_rows(spark, folder), PERFORMANCE_LOG, mode=mode)


def prediction_stability(spark: SparkSession, folder: str) -> DataFrame:
    latest = metrics.latest_scores(account_scores(spark, folder), require_actual=False)
    return monitoring.prediction_stability(latest)


def _scored_with(spark: SparkSession, folder: str, value, name: str) -> DataFrame:
    attr = monitoring.unique_attribute(accounts(spark, folder), value, name)
    return evaluated_scores(spark, folder).join(attr, "id", "inner")


def performance_by_age(spark: SparkSession, folder: str) -> DataFrame:
    scored = _scored_with(spark, folder, F.col("age"), "age")
    return monitoring.segment_performance(scored, monitoring.age_segment(F.col("age")))


def performance_by_credit_segment(spark: SparkSession, folder: str) -> DataFrame:
    scored = _scored_with(spark, folder, nan_to_null("credit_limit"), "credit_limit")
    return monitoring.segment_performance(scored, monitoring.credit_segment(F.col("credit_limit")))


def fairness_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    scored = _scored_with(spark, folder, gender("sex"), "group")
    return monitoring.fairness(scored, "group")


def disparate_impact(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.disparate_impact(fairness_by_gender(spark, folder))


def score_gains(spark: SparkSession, folder: str) -> DataFrame:
    """What each score decile of a deployed model catches, for setting cut-offs."""
    return metrics.score_gains(evaluated_scores(spark, folder))


def challenger_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Deployed model versions against each other, on the accounts that both scored."""
    return metrics.compare_versions(evaluated_scores(spark, folder), RISK_LABEL_EDGES)


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Each deployed model's probabilities corrected to observed default rates, written for jobs that apply them."""
    latest = metrics.latest_scores(account_scores(spark, folder))
    return write_table(calibration.calibrate(latest), CALIBRATION_TABLE)


def balance_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """The balance that is expected to default next month, per risk label, for loss provisions."""
    return calibration.balance_at_risk(
        accounts(spark, folder), account_scores(spark, folder), score_calibration(spark, folder))


# Feature drift between the portfolio and incoming applications ------------------


def portfolio_features(spark: SparkSession, folder: str) -> DataFrame:
    return layers.gold_features(gold_of(spark, folder))


def application_features(spark: SparkSession, folder: str) -> DataFrame:
    valid, _ = apps_ops.split_valid(applications(spark, folder))
    return layers.feature_frame(valid)


def drift_rows(spark: SparkSession, folder: str, approx: int | None = None) -> DataFrame:
    return monitoring.feature_drift(
        portfolio_features(spark, folder), application_features(spark, folder), MODEL_FEATURES, approx
    )


def feature_drift(spark: SparkSession, folder: str, mode: str = "overwrite") -> DataFrame:
    """PSI and mean shift per model feature, written to the drift log."""
    return write_log(drift_rows(spark, folder), DRIFT_LOG, mode=mode).orderBy(
        F.array_position(F.array(*[F.lit(f) for f in MODEL_FEATURES]), F.col("feature"))
    )


def approx_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Drift with ``percentile_approx`` edges (bounded memory per feature)."""
    return drift_rows(spark, folder, approx=10000)


def drift_onset(spark: SparkSession, folder: str, mode: str = "overwrite") -> DataFrame:
    """Since when each feature of incoming applications has drifted; the monthly figures go to a log."""
    valid, _ = apps_ops.split_valid(applications(spark, folder).filter("timestamp is not null"))
    month = F.trunc(apps_ops.utc_day(F.col("timestamp")), "month")
    incoming = layers.feature_frame(valid.withColumn("month", month), keep=["month"])
    monthly = monitoring.monthly_drift(portfolio_features(spark, folder), incoming, MODEL_FEATURES)
    log = write_log(monthly.withColumn("logged_at", run_timestamp()), MONTHLY_DRIFT_LOG, mode=mode)
    return monitoring.drift_onset(log, MODEL_FEATURES)


def top_drift_features(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.top_drift(drift_rows(spark, folder), 10)


def drift_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.drift_summary(drift_rows(spark, folder))


def retrain_advice(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.retrain_advice(drift_rows(spark, folder))


# Applications ------------------------------------------------------------------


def application_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Valid flag and errors per distinct application; rejected ones go to quarantine."""
    # Deduplicate and validate once; the quarantine write and the result both read that copy.
    checked = cut_lineage(apps_ops.with_errors(apps_ops.distinct_applications(applications(spark, folder))))
    write_table(checked.filter(~F.col("valid")).drop("valid"), QUARANTINE_TABLE)
    return checked.select("application_id", "timestamp", "valid", "errors")


def model_features(spark: SparkSession, folder: str) -> DataFrame:
    return apps_ops.model_features(applications(spark, folder))
