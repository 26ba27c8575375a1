"""Report daily feature drift between incoming prediction requests and the training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.functions.sql import to_columns
from holdfast.operators import drift
from holdfast.operators.quantiles import with_cumulative_counts
from holdfast.plans.monitoring import get_latest_baseline, count_numeric_values
from holdfast.plans.requests import build_feature_exprs, parse_prediction_requests
from holdfast.schema import REDUCED_FEATURES, to_ddl
from holdfast.session import run_concurrently
from holdfast.sources.files import glob_entries
from holdfast.sources.storage import create_local_df, stored
from holdfast.streaming.runner import run_micro_batches
from holdfast.streaming.sinks import (
    DailyLog,
    collect_distinct_days,
    build_event_time_exprs,
    overwrite_partitions,
)

_REPORT_TYPES = {
    "day": "date",
    "column_name": "string",
    "n_current": "bigint",
    "psi": "double",
    "verdict": "string",
}


def monitor_drift(
    requests_df: DataFrame,
    extracts_df: DataFrame,
    folder: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the drift report under `folder`, recomputing each day that receives new rows.

    Each batch appends only its request ids and a few counts per day and column, so recomputing a day
    does not rescan its requests. The counts are tied to one baseline: the latest training extract at
    the time `folder` was first used. Use a new directory to switch to a newer baseline.
    """
    spark = requests_df.sparkSession
    group_cols = ["day"]
    request_log = DailyLog(f"{folder}/requests", "request_id bigint")
    counts_log = DailyLog(
        f"{folder}/counts", "column_name string, value double, n bigint, exact boolean"
    )
    if not glob_entries(spark, f"{folder}/baseline/_SUCCESS"):
        baseline_df = with_cumulative_counts(
            get_latest_baseline(extracts_df, REDUCED_FEATURES), ["column_name"]
        )
        drift.build_psi_profile(baseline_df).write.parquet(
            f"{folder}/baseline", mode="overwrite"
        )
    profile_df = spark.read.parquet(f"{folder}/baseline")

    def update_report(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_prediction_requests(batch_df, REDUCED_FEATURES).filter(
            "has_data"
        )
        parsed_df = parsed_df.selectExpr(
            "request_id", "day", "minute", *build_feature_exprs(REDUCED_FEATURES)
        ).distinct()
        seen_ids_df = request_log.earlier_keys("request_id", batch_df, batch_id)
        new_df = stored(
            parsed_df.join(seen_ids_df, "request_id", "left_anti"), f"{folder}/incoming"
        )
        counts_df = drift.compute_psi_counts(
            count_numeric_values(new_df, REDUCED_FEATURES, group_cols),
            profile_df,
            group_cols,
        )
        jobs = {
            "days": lambda: collect_distinct_days(new_df),
            "ids": lambda: request_log.append(
                new_df.select("request_id", "day", "minute"), batch_id
            ),
            "counts": lambda: counts_log.append(counts_df.repartition("day"), batch_id),
        }
        days = run_concurrently(spark, jobs)["days"]
        totals_df = (
            counts_log.read(spark, days)
            .groupBy("day", "column_name", "value", "exact")
            .agg(*to_columns(n="sum(n)"))
        )
        report_df = drift.compute_psi_from_counts(
            totals_df, profile_df, group_cols
        ).drop("bins")
        overwrite_partitions(report_df.repartition("day"), f"{folder}/report", "day")

    return run_micro_batches(
        requests_df.selectExpr(
            "request_id", *build_event_time_exprs("received_at"), "body"
        ),
        update_report,
        folder,
        every,
    )


def read_daily_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current drift report: `n_current`, `psi` and `verdict` per day and feature."""
    if not glob_entries(spark, f"{folder}/report"):
        return create_local_df(spark, [], to_ddl(_REPORT_TYPES))
    return (
        spark.read.schema(to_ddl(_REPORT_TYPES))
        .parquet(f"{folder}/report")
        .select(*_REPORT_TYPES)
    )
