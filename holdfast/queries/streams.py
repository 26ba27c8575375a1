"""Queries that run each streaming job over all available input, then read back its output."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.queries.scoring import load_saved_models
from holdfast.sources.files import new_temp_path
from holdfast.sources.tables import read_table, read_table_stream
from holdfast.streaming import accounts, bronze, drift, quota, scores


def stream_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV deliveries into bronze as they arrive, and return the load result for each file."""
    root = new_temp_path(spark, "lake")
    bronze.load_deliveries(read_table_stream(spark, data_dir, "export_files"), root)
    return bronze.read_loaded_files(spark, root)


def stream_clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming bronze rows, including late files, and upsert them into a table with one row per client."""
    output_dir = new_temp_path(spark, "clean-accounts")
    accounts.upsert_clean_accounts(
        read_table_stream(spark, data_dir, "account_exports", spread=True), output_dir
    )
    return accounts.read_clean_accounts(spark, output_dir)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and score incoming churn and lifetime-value requests, with exactly one response per request."""
    output_dir = new_temp_path(spark, "answers")
    requests_df = read_table_stream(spark, data_dir, "score_requests", spread=True)
    scores.start_scoring_stream(
        requests_df, load_saved_models(spark, data_dir), output_dir
    )
    return scores.read_responses(spark, output_dir).drop("missing")


def stream_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor daily feature drift in prediction requests against the latest training extract."""
    output_dir = new_temp_path(spark, "daily-drift")
    requests_df = read_table_stream(spark, data_dir, "score_requests", spread=True)
    drift.monitor_drift(
        requests_df, read_table(spark, data_dir, "saved_extracts"), output_dir
    )
    return drift.read_daily_drift(spark, output_dir)


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each client's latest served score as scores arrive."""
    output_dir = new_temp_path(spark, "latest-scores")
    scores.upsert_latest_scores(
        read_table_stream(spark, data_dir, "served_scores"), output_dir
    )
    return scores.read_latest_scores(spark, output_dir)


def stream_call_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the one-minute sliding-window rate limit over the access log stream."""
    output_dir = new_temp_path(spark, "call-quota")
    quota.start_quota_stream(
        read_table_stream(spark, data_dir, "service_calls"), output_dir
    )
    quota.finalize_decisions(spark, output_dir)
    return quota.read_decisions(spark, output_dir)
