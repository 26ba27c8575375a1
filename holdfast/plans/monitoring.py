"""Data drift monitoring between a model's training data and the data it later scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.numeric import finite_or_null, round_to_hundredths
from holdfast.functions.sql import literal, to_columns
from holdfast.operators import drift
from holdfast.operators.reshape import (
    unpivot_columns,
    unpivot_numeric_columns,
    remap_value_counts,
    value_counts,
)
from holdfast.plans import requests
from holdfast.schema import CHURN, MEASURES, REDUCED_FEATURES
from holdfast.session import run_concurrently
from holdfast.sources.extracts import ExtractFile, read_csv, find_train_file
from holdfast.sources.model_store import find_latest_train_extract
from holdfast.sources.storage import checkpoint_df, stored

# The columns shared by extracts and silver accounts, and all numeric extract columns, respectively.
ACCOUNT_COLUMNS = (CHURN, *MEASURES)
EXTRACT_COLUMNS = (CHURN, *REDUCED_FEATURES)

_CSV_NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def count_numeric_values(
    df: DataFrame, columns: Sequence[str], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute value counts for numeric columns in the format `operators.drift` expects."""
    return value_counts(
        unpivot_numeric_columns(df, columns, group_keys), [*group_keys, "column_name"]
    )


def get_latest_baseline(extracts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the value counts of the final churn model's latest training extract."""
    return count_numeric_values(find_train_file(extracts).rows(extracts), columns)


def _count_csv_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    numeric_df = unpivot_columns(df, columns).filter(
        f"value RLIKE {literal(_CSV_NUMBER_PATTERN)}"
    )
    return remap_value_counts(value_counts(numeric_df), finite_or_null("value"))


def compare_csv_files(
    spark: SparkSession,
    baseline_path: str,
    current_path: str,
    columns: Sequence[str] | None = None,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Report drift between two CSV files on `columns` (default: all shared columns), ignoring non-numeric values."""
    baseline, current = (
        read_csv(spark, path, multi_line=multi_line)
        for path in (baseline_path, current_path)
    )
    shared_columns = [name for name in baseline.columns if name in current.columns]
    if missing_columns := [
        name for name in columns or () if name not in shared_columns
    ]:
        raise ValueError(f"columns that are not in both files: {missing_columns}")
    if not shared_columns:
        raise ValueError("the files have no column in common")
    return drift.build_drift_report(
        _count_csv_values(baseline, columns or shared_columns),
        _count_csv_values(current, columns or shared_columns),
    )


def process_drift_requests(
    requests_df: DataFrame, extracts: DataFrame, output_dir: str
) -> DataFrame:
    """Compare each request's population with the latest training extract in a table and return the unrounded report.

    Writes `report`, `refusals` and `responses` (one row per request, rounded to two decimals) under `output_dir`.
    """
    baseline_file = find_train_file(extracts)
    return _write_drift_responses(
        requests_df,
        baseline_file,
        count_numeric_values(baseline_file.rows(extracts), EXTRACT_COLUMNS),
        output_dir,
    )


def process_drift_requests_from_store(requests_df: DataFrame, root: str) -> DataFrame:
    """Like `process_drift_requests`, but read the latest extract under `root` and write to `root`/reports/drift."""
    baseline_file = find_latest_train_extract(requests_df.sparkSession, root)
    extract_df = read_csv(
        requests_df.sparkSession, f"{root}/models/{baseline_file}", multi_line=True
    )
    baseline = _count_csv_values(
        extract_df, [name for name in EXTRACT_COLUMNS if name in extract_df.columns]
    )
    return _write_drift_responses(
        requests_df, baseline_file, baseline, f"{root}/reports/drift"
    )


def _write_drift_responses(
    requests_df: DataFrame,
    baseline_file: ExtractFile,
    baseline: DataFrame,
    output_dir: str,
) -> DataFrame:
    spark = requests_df.sparkSession
    populations = checkpoint_df(
        requests.parse_drift_requests(requests_df, EXTRACT_COLUMNS)
    )

    def write_report() -> DataFrame:
        current = count_numeric_values(
            requests.explode_populations(populations, EXTRACT_COLUMNS),
            EXTRACT_COLUMNS,
            ["request_id"],
        )
        return stored(
            drift.build_drift_report(baseline, current, ["request_id"]),
            f"{output_dir}/report",
        )

    jobs = {
        "report": write_report,
        "refusals": lambda: requests.report_refusals(
            populations, f"{output_dir}/refusals"
        ),
    }
    report = run_concurrently(spark, jobs)["report"]
    rounded_metrics_sql = ", ".join(
        f"{round_to_hundredths(name)} AS {name}" for name in ("ks", "p_value", "psi")
    )
    agg_exprs = to_columns(
        columns=f"sort_array(collect_list(struct(rank, column_name, {rounded_metrics_sql}, verdict, significant)))"
    )
    responses = populations.selectExpr(
        "request_id",
        "refusal",
        f"{literal(str(baseline_file))} AS baseline_file",
        "array_size(records) AS records",
    ).join(report.groupBy("request_id").agg(*agg_exprs), "request_id", "left")
    responses.write.parquet(f"{output_dir}/responses", mode="overwrite")
    return report
