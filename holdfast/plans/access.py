"""Apply the prediction service's rate limits to its access log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions.sql import to_columns
from holdfast.operators import quota

BUDGET_KEYS = ("caller", "budget")
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


@dataclass(frozen=True)
class QuotaPolicy:
    """Maximum calls per caller per window. Prediction endpoints have a separate budget."""

    default_limit: int = 60
    predict_limit: int = 400
    window_s: int = 60


SERVICE_POLICY = QuotaPolicy()


def epoch_micros_expr(timestamp: str) -> str:
    """Return SQL that converts a naive UTC timestamp to epoch microseconds, regardless of the session time zone."""
    return f"bigint(CAST({timestamp} - {_EPOCH} AS decimal(18,6)) * {quota.MICROS_PER_SECOND})"


def assign_call_budgets(
    log_df: DataFrame, policy: QuotaPolicy, *extra_exprs: str
) -> DataFrame:
    """Assign each call to a budget and deduplicate, returning the schema that `operators.quota` expects."""
    is_prediction = "startswith(endpoint, '/predict')"
    return log_df.selectExpr(
        "call_id",
        "coalesce(caller, 'unknown') AS caller",
        f"if({is_prediction}, 'predict', 'default') AS budget",
        f"if({is_prediction}, {policy.predict_limit}, {policy.default_limit}) AS quota",
        f"{epoch_micros_expr('called_at')} AS instant",
        *extra_exprs,
    ).distinct()


def compute_quota_decisions(
    log_df: DataFrame, policy: QuotaPolicy = SERVICE_POLICY
) -> DataFrame:
    """Return whether each call is accepted, with its remaining quota or retry delay. Rejected calls use no quota."""
    decisions_df = quota.apply_rate_limit(
        assign_call_budgets(log_df, policy), BUDGET_KEYS, policy.window_s
    )
    return decisions_df.select(
        "call_id", *BUDGET_KEYS, "accepted", "remaining", "retry_after_s"
    )


def audit_call_rates(
    log_df: DataFrame, policy: QuotaPolicy = SERVICE_POLICY
) -> DataFrame:
    """Report peak sliding-window demand per caller and budget, including rejected calls."""
    peak_time_expr = "min_by(instant, struct(-demand, instant))"
    return (
        quota.compute_window_demand(
            assign_call_budgets(log_df, policy), BUDGET_KEYS, policy.window_s
        )
        .groupBy(*BUDGET_KEYS)
        .agg(
            *to_columns(
                calls="sum(n)",
                peak_demand="max(demand)",
                peak_at=f"{_EPOCH} + INTERVAL 1 MICROSECOND * {peak_time_expr}",
                calls_over_limit="sum(if(demand > quota, n, 0))",
            )
        )
    )
