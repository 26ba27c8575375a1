"""Worklists for account managers, with accounts ranked by their latest scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numeric import finite_or_null
from holdfast.functions.sql import to_columns
from holdfast.operators.dedup import last_per_key
from holdfast.operators.ordering import with_position
from holdfast.schema import CHURN, KEY, LIFETIME_VALUE, REVENUE

PAGE_SIZE = 20
SCORE_ORDER = ("scored_at", "score_id")
SCORE_COLUMNS = ("probability", "alert", "lifetime_value_eur")
DISPLAY_COLUMNS = (KEY, "anciennete_mois", "sieges_souscrits", REVENUE, *SCORE_COLUMNS)

# Pages that end within this many rows use a top-k query to avoid a global sort.
_TOP_K_ROWS = 10_000


def filter_client_scores(served: DataFrame) -> DataFrame:
    """Return the served scores that have a client ID, replacing non-finite values with null."""
    return served.filter(f"{KEY} IS NOT NULL").selectExpr(
        KEY,
        "score_id",
        "scored_at",
        f"{finite_or_null('probability')} AS probability",
        "alert",
        f"{finite_or_null('lifetime_value_eur')} AS lifetime_value_eur",
    )


def latest_scores(served: DataFrame) -> DataFrame:
    """Return the latest score for each client."""
    return last_per_key(filter_client_scores(served), KEY, SCORE_ORDER)


def _first(df: DataFrame, sort_keys: list[Column | str], count: int) -> DataFrame:
    return (
        df.orderBy(*sort_keys)
        .limit(count)
        .withColumn("position", F.row_number().over(Window.orderBy(*sort_keys)))
    )


def build_worklist(
    accounts: DataFrame,
    served: DataFrame,
    *,
    sort_by: str = "probability",
    descending: bool = True,
    page: int | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return all accounts, or one page of them, with `position` and `page`. Nulls sort last in either direction."""
    if sort_by not in DISPLAY_COLUMNS:
        raise ValueError(f"cannot sort by {sort_by!r}; choose one of {DISPLAY_COLUMNS}")
    if page is not None and page < 1:
        raise ValueError("pages are numbered from 1")
    joined_df = accounts.join(latest_scores(served), KEY, "left").select(
        *DISPLAY_COLUMNS
    )
    sort_keys = [
        F.desc_nulls_last(sort_by) if descending else F.asc_nulls_last(sort_by),
        KEY,
    ]
    use_top_k = page is not None and page * page_size <= _TOP_K_ROWS
    ranked_df = (
        _first(joined_df, sort_keys, page * page_size)
        if use_top_k
        else with_position(joined_df, sort_keys)
    )
    pagination_exprs = (
        "bigint(position) AS position",
        f"(position - 1) div {page_size} + 1 AS page",
    )
    paginated_df = ranked_df.selectExpr(*DISPLAY_COLUMNS, *pagination_exprs)
    return paginated_df if page is None else paginated_df.filter(f"page = {page}")


def prioritize_alerts(
    accounts: DataFrame, served: DataFrame, count: int = 100
) -> DataFrame:
    """Return the top accounts by predicted lifetime value among those whose latest score is an alert."""
    alerted_accounts = accounts.join(latest_scores(served).filter("alert"), KEY)
    display_df = alerted_accounts.select(
        KEY, "pays", "plan", "probability", "lifetime_value_eur"
    )
    return _first(
        display_df, [F.desc_nulls_last("lifetime_value_eur"), KEY], count
    ).select("position", *display_df.columns)


def evaluate_score_quality(accounts: DataFrame, served: DataFrame) -> DataFrame:
    """Compute the recall, false positive rate and lifetime-value error of the latest scores for each plan.

    An account that was never scored counts as not flagged, since its manager saw no alert.
    """
    mae_expr = f"avg(abs(lifetime_value_eur - {LIFETIME_VALUE}))"
    mean_actual_expr = (
        f"avg(double({LIFETIME_VALUE})) FILTER (WHERE lifetime_value_eur IS NOT NULL)"
    )
    agg_exprs = to_columns(
        account_count="count(*)",
        scored="count(score_id)",
        churners=f"count_if({CHURN} = 1)",
        detected_share=f"try_divide(count_if({CHURN} = 1 AND alert), count_if({CHURN} = 1))",
        false_alert_share=f"try_divide(count_if({CHURN} = 0 AND alert), count_if({CHURN} = 0))",
        value_gap_eur=mae_expr,
        value_gap_pct=f"try_divide(100 * {mae_expr}, {mean_actual_expr})",
    )
    return (
        accounts.join(latest_scores(served), KEY, "left")
        .groupBy("plan")
        .agg(*agg_exprs)
    )
