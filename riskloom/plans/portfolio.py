"""Jobs over the account portfolio: layers, rule scorecard and reports.

Each job takes a session and the folder holding the input tables
(``{folder}/credit_accounts.parquet`` and friends) and returns its result
DataFrame.  Jobs that the daily run persists write their table (replacing the
previous one) and return it read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.features import PANDAS, SQL
from riskloom.operators import ingest, layers, reports, scorecard
from riskloom.sources.tables import read_parquet, read_raw, save_catalog_table, write_table

# Names of the persisted layer tables.
BRONZE_TABLE = "bronze_accounts"
BRONZE_CLEAN_TABLE = "bronze_accounts_clean"
SILVER_TABLE = "silver_accounts"
SILVER_SQL_TABLE = "silver_accounts_sql"
GOLD_TABLE = "gold_account_features"
GOLD_SQL_TABLE = "gold_account_features_sql"
SCORES_TABLE = "risk_model_scores"

PORTFOLIO_TABLE = "accounts"
QUARANTINE_TABLE = "accounts_without_id"
REJECTED_CELLS_TABLE = "rejected_upload_cells"

# Schema of the layer tables that every session of the catalog can query.
CATALOG_SCHEMA = "lending"


def accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, folder, "credit_accounts")


def raw_export(spark: SparkSession, folder: str) -> DataFrame:
    """The export as a table (``account_upload.parquet``), or else as text (``account_upload.csv``)."""
    path = f"{folder.rstrip('/')}/account_upload"
    return read_raw(spark, table=f"{path}.parquet", csv_path=f"{path}.csv")


# Layers ---------------------------------------------------------------------


def silver_of(spark: SparkSession, folder: str, lineage: str = PANDAS) -> DataFrame:
    return layers.silver(accounts(spark, folder), lineage)


def gold_of(spark: SparkSession, folder: str, lineage: str = PANDAS) -> DataFrame:
    return layers.gold(silver_of(spark, folder, lineage), lineage)


def scores_of(spark: SparkSession, folder: str) -> DataFrame:
    return scorecard.score_portfolio(gold_of(spark, folder, SQL))


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export to the typed bronze table, written as ``bronze_accounts``."""
    return write_table(ingest.bronze_ingest(raw_export(spark, folder)), BRONZE_TABLE)


def bronze_cleanup_sql(spark: SparkSession, folder: str) -> DataFrame:
    """SQL-lineage cleanup of the raw export, written as ``bronze_accounts_clean``."""
    return write_table(ingest.bronze_clean_sql(raw_export(spark, folder)), BRONZE_CLEAN_TABLE)


def silver_layer(spark: SparkSession, folder: str) -> DataFrame:
    return write_table(silver_of(spark, folder, PANDAS), SILVER_TABLE)


def silver_layer_sql(spark: SparkSession, folder: str) -> DataFrame:
    return write_table(silver_of(spark, folder, SQL), SILVER_SQL_TABLE)


def gold_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full gold table; return id, label and the 16 features."""
    return layers.gold_view(write_table(gold_of(spark, folder, PANDAS), GOLD_TABLE))


def gold_layer_sql(spark: SparkSession, folder: str) -> DataFrame:
    return layers.gold_view(write_table(gold_of(spark, folder, SQL), GOLD_SQL_TABLE))


def risk_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return write_table(scores_of(spark, folder), SCORES_TABLE)


def portfolio_refresh(spark: SparkSession, folder: str, schema: str = CATALOG_SCHEMA) -> DataFrame:
    """Take in a new account export: bronze, silver and gold as catalog tables, each built from the one before.

    The tables replace those of the previous export.  Returns the gold table.
    """
    bronze = save_catalog_table(ingest.bronze_ingest(raw_export(spark, folder)), schema, BRONZE_TABLE)
    silver = save_catalog_table(layers.silver(bronze), schema, SILVER_TABLE)
    return save_catalog_table(layers.gold(silver), schema, GOLD_TABLE)


def portfolio_merge(spark: SparkSession, folder: str, schema: str = CATALOG_SCHEMA) -> DataFrame:
    """Bring a new account export into the portfolio table while others read it.

    The folder's accounts are loaded as the catalog table, which the merge then
    reads and replaces.  Rows of the export whose id cannot be read go to a
    quarantine table.  Returns the merged portfolio.
    """
    save_catalog_table(accounts(spark, folder), schema, PORTFOLIO_TABLE)
    return merge_export(spark, ingest.bronze_ingest(raw_export(spark, folder)), schema)


def merge_export(spark: SparkSession, received: DataFrame, schema: str = CATALOG_SCHEMA) -> DataFrame:
    """Merge parsed account rows into the portfolio table, and return its new version."""
    save_catalog_table(received.filter("id is null"), schema, QUARANTINE_TABLE)
    return save_catalog_table(ingest.merge_accounts(spark.table(f"{schema}.{PORTFOLIO_TABLE}"), received), schema, PORTFOLIO_TABLE)


# Scorecard reports -------------------------------------------------------


def portfolio_by_risk_category(spark: SparkSession, folder: str) -> DataFrame:
    return scorecard.portfolio_by_category(scores_of(spark, folder))


def scorecard_confusion(spark: SparkSession, folder: str) -> DataFrame:
    return scorecard.scorecard_confusion(scores_of(spark, folder))


def scorecard_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return scorecard.scorecard_metrics(scores_of(spark, folder))


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return scorecard.score_histogram(scores_of(spark, folder))


def high_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    return scorecard.high_risk_profile(scores_of(spark, folder))


# Profiles and segment reports -----------------------------------------------


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    return reports.table_shape(
        {
            "bronze": accounts(spark, folder),
            "silver": silver_of(spark, folder),
            "gold": gold_of(spark, folder),
        }
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.column_profile(accounts(spark, folder))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_column_profile(accounts(spark, folder))


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return reports.value_counts(accounts(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.null_counts(accounts(spark, folder))


def invalid_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.invalid_counts(accounts(spark, folder))


def bronze_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bronze_summary(accounts(spark, folder))


def silver_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.silver_report(silver_of(spark, folder, SQL))


def value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return reports.value_ranges(gold_of(spark, folder))


def default_by_months_delayed(spark: SparkSession, folder: str) -> DataFrame:
    return reports.default_by_months_delayed(silver_of(spark, folder, SQL))


def gold_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gold_summary(gold_of(spark, folder, SQL))


def default_by_risk_tier(spark: SparkSession, folder: str) -> DataFrame:
    return reports.default_by_risk_tier(gold_of(spark, folder, SQL))


def default_by_education(spark: SparkSession, folder: str) -> DataFrame:
    return reports.default_by_education(gold_of(spark, folder, SQL))


def default_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    return reports.default_by_age_group(gold_of(spark, folder, SQL))


def default_by_credit_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return reports.default_by_credit_bucket(gold_of(spark, folder, SQL))


def factor_recent_delay(spark: SparkSession, folder: str) -> DataFrame:
    return reports.factor_recent_delay(gold_of(spark, folder, SQL))


def factor_months_delayed(spark: SparkSession, folder: str) -> DataFrame:
    return reports.factor_months_delayed(gold_of(spark, folder, SQL))


def factor_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return reports.factor_utilization(gold_of(spark, folder, SQL))


def delinquency_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Roll rates: how often accounts move from one repayment status to another within a month."""
    return reports.delinquency_migration(accounts(spark, folder))


def delinquency_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts per repayment status over the next twelve months, at the portfolio's present roll rates."""
    return reports.delinquency_forecast(accounts(spark, folder))


def account_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that the portfolio holds more than once with contradicting data."""
    return reports.account_conflicts(accounts(spark, folder))


def upload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of the raw export that could not be read, written as a quarantine table for the sender."""
    return write_table(ingest.lost_cells(raw_export(spark, folder)), REJECTED_CELLS_TABLE)
