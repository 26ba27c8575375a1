"""Exact, linearly interpolated quantiles from value counts.

Spark's `percentile` collects all distinct values of a group in a single task. These operators instead use
distributed cumulative counts to find the two values to interpolate between for each quantile.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from holdfast.functions.numeric import evaluate_as_decimal
from holdfast.functions.sql import to_select_exprs, to_columns
from holdfast.operators.ordering import with_running_totals

_QUARTILE_INDEXES = {"q1": 1, "median": 2, "q3": 3}


def with_cumulative_counts(counts_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Add the inclusive cumulative count (`running_n`) and group total (`total_n`) to value counts."""
    return with_running_totals(counts_df, group_by, ["value"], ["n"])


def compute_quartiles(
    distribution_df: DataFrame, group_by: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute `n`, `q1`, `median`, `q3` and any `extra_aggs` per group from `with_cumulative_counts` output."""
    bound_aggs, quartile_exprs = {}, {}
    for name, quartile_index in _QUARTILE_INDEXES.items():
        scaled_position = f"(total_n - 1) * {quartile_index}"
        bound_aggs[f"{name}_low"] = (
            f"min(if(running_n > {scaled_position} div 4, value, NULL))"
        )
        bound_aggs[f"{name}_high"] = (
            f"min(if(running_n > ({scaled_position} + 3) div 4, value, NULL))"
        )
        weight_expr = f"CAST({scaled_position} % 4 / 4 AS decimal(3,2))"
        quartile_exprs[name] = evaluate_as_decimal(
            "{low} + ({high} - {low}) * " + weight_expr,
            low=f"{name}_low",
            high=f"{name}_high",
        )
    bounds_df = distribution_df.groupBy(*group_by).agg(
        *to_columns(total_n="max(total_n)", **bound_aggs, **extra_aggs)
    )
    return bounds_df.selectExpr(
        *group_by, "total_n AS n", *to_select_exprs(quartile_exprs), *extra_aggs
    )


def compute_quantile_edges(
    distribution_df: DataFrame, group_by: Sequence[str], bin_counts: Iterable[int]
) -> DataFrame:
    """Compute each group's distinct k/`parts` quantiles, for k from 0 to `parts` and each `parts` in `bin_counts`.

    Each row has the bin `edge`, the number of values at or below it (`at_most`) and the group's `total_n`.
    """
    fractions = ", ".join(
        f"({num_bins}, {k})" for num_bins in bin_counts for k in range(num_bins + 1)
    )
    scaled_position = "(total_n - 1) * k"
    bounds_df = distribution_df.selectExpr(
        "*", f"inline(array({fractions})) AS (parts, k)"
    ).filter(
        f"running_n > {scaled_position} div parts AND running_n - n <= ({scaled_position} + parts - 1) div parts"
    )
    edge_expr = (
        f"min(value) + (max(value) - min(value)) * ({scaled_position} % parts) / parts"
    )
    return (
        bounds_df.repartition(*group_by, "parts")
        .groupBy(*group_by, "total_n", "parts", "k")
        .agg(*to_columns(edge=edge_expr, at_most="min(running_n)"))
        .groupBy(*group_by, "total_n", "parts", "edge")
        .agg(*to_columns(at_most="max(at_most)"))
    )
