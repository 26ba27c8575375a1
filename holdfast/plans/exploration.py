"""Build the datasets for all exploratory charts of the raw export in a single run."""

import uuid
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans import churn_rates, cleaning, cohorts, distributions
from holdfast.session import run_concurrently
from holdfast.sources.files import read_text, write_text
from holdfast.sources.storage import (
    checkpoint_df,
    create_local_df,
    scratch,
    write_reports,
)

_VALUE_COUNT_REPORTS = (
    distributions.box_stats,
    distributions.category_counts,
    distributions.integer_value_counts,
    distributions.numeric_histograms,
)
_COHORT_REPORTS = (
    cohorts.grouped_box_stats,
    cohorts.signups_per_month,
    cohorts.adoption_rate_counts,
    cohorts.cohort_averages,
    cohorts.csat_mix_by_year,
    churn_rates.churn_rate_by_band,
    churn_rates.churn_by_signup_cohort,
    churn_rates.rolling_tenure_churn,
    churn_rates.churn_rate_trends,
    churn_rates.churn_by_feature_usage,
)


def get_current_report_path(spark: SparkSession, report_dir: str) -> str:
    """Return the directory of the latest complete report, where each dataset is stored under its name."""
    return f"{report_dir}/{read_text(spark, f'{report_dir}/CURRENT')}"


def write_exploration_report(exports_df: DataFrame, report_dir: str) -> DataFrame:
    """Publish a new version of the fourteen report datasets under `report_dir` and return each one's `row_count`.

    Each version is written to a new directory, and the `CURRENT` pointer file is updated only on completion,
    so readers never see stale datasets or partial output from a failed run. The raw export is scanned twice:
    once to count values and once to parse the columns used by the multivariate charts.
    """
    spark = exports_df.sparkSession
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    value_count_columns = [
        *distributions.COUNTED_CATEGORIES,
        *distributions.BOXED_NUMBERS,
    ]
    with scratch(spark, "readings") as stage:
        input_builders = {
            _VALUE_COUNT_REPORTS: lambda: checkpoint_df(
                cleaning.count_raw_values(exports_df, value_count_columns)
            ),
            _COHORT_REPORTS: lambda: stage(cohorts.readings(exports_df)),
        }
        inputs = run_concurrently(spark, input_builders)
        reports = {
            report_fn.__name__: partial(report_fn, input_df)
            for report_fns, input_df in inputs.items()
            for report_fn in report_fns
        }
        row_counts = write_reports(spark, f"{report_dir}/{version}", reports)
    write_text(spark, f"{report_dir}/CURRENT", version)
    return create_local_df(
        spark, row_counts.items(), "dataset string, row_count bigint"
    )
