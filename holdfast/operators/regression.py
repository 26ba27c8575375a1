"""Regression metrics computed from `actual` and `predicted` columns."""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import literal, to_columns
from holdfast.operators.quantiles import with_cumulative_counts, compute_quartiles
from holdfast.operators.reshape import value_counts

LOWER_IS_BETTER = ("mae", "rmse", "mape")
OBJECTIVES = ("r2", *LOWER_IS_BETTER)

# A mean-to-median ratio at or above this threshold indicates a target dominated by a few large values.
SKEW_RATIO_THRESHOLD = 2


def compute_regression_metrics(
    predictions_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Compute `n`, `r2`, `mae`, `rmse` and `mape` per group.

    `r2` is null for a constant target, and an actual value of 0 can make `mape` very large.
    """
    residual_expr = "(actual - predicted)"
    return predictions_df.groupBy(*group_by).agg(
        *to_columns(
            n="count(*)",
            r2=f"if(min(actual) < max(actual), 1 - try_divide(avg({residual_expr} * {residual_expr}), var_pop(actual)), NULL)",
            mae=f"avg(abs({residual_expr}))",
            rmse=f"sqrt(avg({residual_expr} * {residual_expr}))",
            mape=f"100 * avg(abs({residual_expr}) / greatest(abs(actual), {literal(sys.float_info.epsilon)}))",
        )
    )


def summarize_target(df: DataFrame, target: str, group_by: Sequence[str]) -> DataFrame:
    """Compute the range, mean, exact quartiles and a skew flag for each group's non-null target values."""
    values_df = df.selectExpr(*group_by, f"double({target}) AS value").filter(
        "value IS NOT NULL"
    )
    distribution_df = with_cumulative_counts(
        value_counts(values_df, group_by), group_by
    )
    extra_aggs = {
        "min_value": "min(value)",
        "max_value": "max(value)",
        "mean": "sum(value * n) / sum(n)",
    }
    return compute_quartiles(distribution_df, group_by, **extra_aggs).selectExpr(
        *group_by,
        *("n", "min_value", "q1", "median", "mean", "q3", "max_value"),
        "try_divide(mean, median) AS mean_to_median",
        f"coalesce(try_divide(mean, median) >= {SKEW_RATIO_THRESHOLD}, true) AS skewed",
    )
