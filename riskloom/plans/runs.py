"""Composite runs: the nightly model-health report and the daily credit-risk run."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import monitoring as mon
from riskloom.operators import quality as q
from riskloom.plans import modeling, monitoring, portfolio, quality, serving
from riskloom.sources.tables import run_timestamp, write_log


def model_monitoring(spark: SparkSession, folder: str, mode: str = "overwrite") -> DataFrame:
    """Per deployed model: performance, prediction stability, and the portfolio's drift verdict.

    Writes the performance log and the feature drift log; the drift summary and
    retraining advice are joined to every model row (one-row frames).
    """
    logged_at = run_timestamp()
    perf = write_log(monitoring.performance_log_rows(spark, folder, logged_at), monitoring.PERFORMANCE_LOG, mode=mode)
    drift = monitoring.feature_drift(spark, folder, mode=mode)
    stability = monitoring.prediction_stability(spark, folder).select(
        F.col("model_version").alias("model_type"),
        F.col("psi").alias("stability_psi"),
        F.col("status").alias("stability_status"),
    )
    summary = mon.drift_summary(drift)
    advice = mon.retrain_advice(drift)
    return (
        perf.join(stability, "model_type", "left")
        .crossJoin(summary)
        .crossJoin(advice)
        .select(
            "logged_at",
            "model_type",
            "auc",
            "accuracy",
            "f1_score",
            "test_size",
            "stability_psi",
            "stability_status",
            "stable_features",
            "monitor_features",
            "drift_features",
            "recommendation",
            "drifted_features",
        )
        .orderBy("model_type")
    )


def daily_credit_risk_run(spark: SparkSession, folder: str, enforce_gate: bool = False) -> DataFrame:
    """Run the daily tasks in dependency order and report each task's outcome.

    Order: bronze, silver and gold layers (both lineages), the scorecard,
    quality checks and gate, model training and export, model monitoring, then
    stream scoring of the application feed.  Each task's output is written
    before the next starts; the report has one row per task.
    """
    tasks = [
        ("bronze", portfolio.bronze_ingest),
        ("bronze_sql", portfolio.bronze_cleanup_sql),
        ("silver", portfolio.silver_layer),
        ("silver_sql", portfolio.silver_layer_sql),
        ("gold", portfolio.gold_layer),
        ("gold_sql", portfolio.gold_layer_sql),
        ("risk_scorecard", portfolio.risk_scorecard),
        ("quality_log", quality.quality_log),
        ("quality_gate", lambda s, f: quality.quality_gate(s, f, enforce=enforce_gate)),
        ("baseline_models", modeling.baseline_model_training),
        ("weighted_model", modeling.weighted_boosting_training),
        ("model_export", lambda s, f: modeling.model_export(s, f, refit=False)),
        ("model_monitoring", model_monitoring),
        ("stream_scoring", serving.stream_application_scoring),
    ]
    report = []
    for name, task in tasks:
        start = time.time()
        try:
            rows = task(spark, folder).count()
            report.append((name, "SUCCESS", rows, round(time.time() - start, 3), None))
        except q.QualityGateBlocked as err:
            report.append((name, "BLOCKED", None, round(time.time() - start, 3), str(err)))
            break
    return spark.createDataFrame(
        report, "task string, status string, output_rows bigint, seconds double, message string"
    )
