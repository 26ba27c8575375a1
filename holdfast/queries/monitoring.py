"""Queries that monitor data drift and prediction service load."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import drift
from holdfast.operators.reshape import unpivot_numeric_columns
from holdfast.plans import access, datasets, monitoring, requests
from holdfast.plans.monitoring import ACCOUNT_COLUMNS, EXTRACT_COLUMNS
from holdfast.queries.ingestion import gold_accounts
from holdfast.schema import KEY, REDUCED_FEATURES
from holdfast.session import run_concurrently
from holdfast.sources.extracts import (
    IS_TRAIN_FILE,
    ExtractFile,
    find_train_file,
    write_csv,
)
from holdfast.sources.files import new_temp_path
from holdfast.sources.storage import checkpoint_df
from holdfast.sources.tables import read_table


def _load_baseline_and_account_counts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    baseline = monitoring.get_latest_baseline(
        read_table(spark, data_dir, "saved_extracts"), ACCOUNT_COLUMNS
    )
    return baseline, monitoring.count_numeric_values(
        read_table(spark, data_dir, "accounts"), ACCOUNT_COLUMNS
    )


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test on each numeric account column against the latest training extract."""
    return drift.run_ks_tests(*_load_baseline_and_account_counts(spark, data_dir))


def psi_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric account column's population stability index (PSI) against the latest training extract."""
    return drift.compute_psi(*_load_baseline_and_account_counts(spark, data_dir)).drop(
        "n_current"
    )


def approx_ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate Kolmogorov-Smirnov statistics between the accounts and every saved training extract."""
    file_keys = ExtractFile._fields
    extracts = read_table(spark, data_dir, "saved_extracts").filter(IS_TRAIN_FILE)
    current = unpivot_numeric_columns(
        read_table(spark, data_dir, "accounts"), ACCOUNT_COLUMNS
    )
    return drift.compute_approx_ks(
        unpivot_numeric_columns(extracts, ACCOUNT_COLUMNS, file_keys),
        current,
        file_keys,
    )


def drift_between_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the oldest and the newest training extract as CSV files and compare them, largest drift first."""
    extracts = read_table(spark, data_dir, "saved_extracts")
    output_dir = new_temp_path(spark, "extracts")

    def export_extract(name: str) -> str:
        extract_df = find_train_file(extracts, newest=name == "newest").rows(extracts)
        write_csv(
            extract_df.selectExpr(KEY, *EXTRACT_COLUMNS), f"{output_dir}/{name}.csv"
        )
        return f"{output_dir}/{name}.csv"

    paths = run_concurrently(
        spark,
        {
            "oldest": lambda: export_extract("oldest"),
            "newest": lambda: export_extract("newest"),
        },
    )
    return monitoring.compare_csv_files(spark, paths["oldest"], paths["newest"])


def drift_request_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the JSON records of drift requests into a typed feature table, and report rejected requests."""
    requests_df = read_table(spark, data_dir, "drift_requests", spread=True)
    populations = checkpoint_df(
        requests.parse_drift_requests(requests_df, REDUCED_FEATURES)
    )
    requests.report_refusals(populations, new_temp_path(spark, "refusals"))
    return requests.explode_populations(populations, REDUCED_FEATURES)


def drift_request_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-feature drift from the latest training extract for each drift request."""
    requests_df = read_table(spark, data_dir, "drift_requests", spread=True)
    extracts = read_table(spark, data_dir, "saved_extracts")
    return monitoring.process_drift_requests(
        requests_df, extracts, new_temp_path(spark, "drift")
    ).drop("n_reference")


def save_extract_and_report_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the final churn model's extracts in a new model store, and report each request's drift from them."""
    root = new_temp_path(spark, "lake")
    datasets.write_training_extracts(
        gold_accounts(spark, data_dir), root, names=["churn_reduced"]
    )
    return monitoring.process_drift_requests_from_store(
        read_table(spark, data_dir, "drift_requests", spread=True), root
    )


def call_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the service's one-minute sliding-window rate limit to each call in the access log."""
    return access.compute_quota_decisions(read_table(spark, data_dir, "service_calls"))


def call_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each caller's peak calls per minute with its quota, including rejected calls."""
    return access.audit_call_rates(read_table(spark, data_dir, "service_calls"))
