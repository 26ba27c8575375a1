"""Binary classification metrics for DataFrames with an `actual` label (0 or 1) and a `predicted` score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.numeric import clip, safe_divide
from holdfast.functions.sql import to_select_exprs, literal, to_columns
from holdfast.operators.ordering import with_running_totals
from holdfast.sources.storage import checkpoint_df

THRESHOLDS_PCT = range(10, 95, 5)
MIN_PRECISION = 0.60

# SQL expressions over the confusion matrix counts tp, fp, fn and tn. Division by zero returns 0.
RATES = {
    "accuracy": safe_divide("tp + tn", "tp + fp + fn + tn", 0),
    "recall": safe_divide("tp", "tp + fn", 0),
    "false_positive_rate": safe_divide("fp", "fp + tn", 0),
    "precision": safe_divide("tp", "tp + fp", 0),
}
OBJECTIVES = {
    "f1": safe_divide("2 * tp", "2 * tp + fn + fp", 0),
    "f2": safe_divide("5 * tp", "5 * tp + 4 * fn + fp", 0),
    "constrained_recall": f"if({RATES['precision']} >= {literal(MIN_PRECISION)}, {RATES['recall']}, 0D)",
}

_CLASS_COUNTS = {"hits": "count_if(actual = 1)", "misses": "count_if(actual = 0)"}
_AUC_METRICS = {
    "roc_auc": "try_divide(sum(misses * (tp - hits / 2)), double(positives) * negatives)",
    "average_precision": "if(negatives > 0, try_divide(sum(hits * (tp / (tp + fp))), positives), NULL)",
}


def confusion(
    predictions_df: DataFrame, by: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Compute the confusion matrix, `RATES` and `OBJECTIVES` per group. Scores >= `threshold` count as positive."""
    predicted_positive = f"predicted >= {literal(threshold)}"
    counts = to_columns(
        tp=f"count_if({predicted_positive} AND actual = 1)",
        fp=f"count_if({predicted_positive} AND actual = 0)",
        fn=f"count_if(NOT {predicted_positive} AND actual = 1)",
        tn=f"count_if(NOT {predicted_positive} AND actual = 0)",
    )
    return (
        predictions_df.groupBy(*by)
        .agg(*counts)
        .selectExpr("*", *to_select_exprs(RATES | OBJECTIVES))
    )


def sweep_thresholds(
    predictions_df: DataFrame,
    by: Sequence[str],
    thresholds_pct: Sequence[int] = THRESHOLDS_PCT,
) -> DataFrame:
    """Compute the `confusion` metrics at each threshold.

    Rows are pre-aggregated by the number of thresholds they meet, so only the counts are exploded per threshold.
    """
    thresholds_pct = sorted(thresholds_pct)
    thresholds_met = " + ".join(
        f"int(predicted >= {literal(percent / 100)})" for percent in thresholds_pct
    )
    counts = to_columns(
        tp="sum(if(reached > index, hits, 0))",
        fp="sum(if(reached > index, misses, 0))",
        fn="sum(if(reached > index, 0, hits))",
        tn="sum(if(reached > index, 0, misses))",
    )
    return (
        predictions_df.groupBy(*by, *to_columns(reached=thresholds_met))
        .agg(*to_columns(**_CLASS_COUNTS))
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(str, thresholds_pct))})) AS (index, threshold_pct)",
        )
        .groupBy(*by, "threshold_pct")
        .agg(*counts)
        .selectExpr("*", *to_select_exprs(RATES | OBJECTIVES))
    )


def threshold_curve(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return cumulative `tp` and `fp` at each distinct `score` threshold, numbered by `step` from the highest score."""
    counts_df = predictions_df.groupBy(*by, *to_columns(score="predicted")).agg(
        *to_columns(**_CLASS_COUNTS, one="1L")
    )
    return with_running_totals(
        counts_df, by, ["-score"], ["hits", "misses", "one"]
    ).selectExpr(
        *by,
        "running_one AS step",
        "score",
        "hits",
        "misses",
        "running_hits AS tp",
        "running_misses AS fp",
        "total_hits AS positives",
        "total_misses AS negatives",
    )


def ranking(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact ROC AUC (ties count as half) and uninterpolated average precision; null if a class is absent."""
    return (
        threshold_curve(predictions_df, by)
        .groupBy(*by, "positives", "negatives")
        .agg(*to_columns(**_AUC_METRICS))
    )


def approximate_ranking_metrics(
    predictions_df: DataFrame,
    by: Sequence[str],
    auc_tolerance: float = 0.005,
    precision_tolerance: float = 0.01,
) -> DataFrame:
    """Approximate `ranking` within the given tolerances, using one scan that shuffles only a log-odds histogram.

    The histogram also provides error bounds. Groups whose scores are too tightly clustered fall back to exact metrics.
    """
    probability = clip("predicted", 1e-9, 1 - 1e-9)
    partition_clause = f"PARTITION BY {', '.join(by)}"
    upper_bound = "tp / (tp + fp - misses)"
    lower_bound = "(tp - hits + 1) / (tp - hits + 1 + fp)"
    within_tolerance = f"""sum(if(tied, 0D, double(hits) * misses / 2)) <= {literal(auc_tolerance)} * positives * negatives
        AND sum(if(tied OR hits = 0, 0D, hits * ({upper_bound} - {lower_bound}))) <= {literal(precision_tolerance)} * positives"""
    estimates_df = checkpoint_df(
        predictions_df.groupBy(
            *by,
            *to_columns(bin=f"floor(512 * ln({probability} / (1 - {probability})))"),
        )
        .agg(*to_columns(**_CLASS_COUNTS, tied="min(predicted) = max(predicted)"))
        .selectExpr(
            "*",
            f"sum(hits) OVER ({partition_clause} ORDER BY bin DESC) AS tp",
            f"sum(misses) OVER ({partition_clause} ORDER BY bin DESC) AS fp",
            f"sum(hits) OVER ({partition_clause}) AS positives",
            f"sum(misses) OVER ({partition_clause}) AS negatives",
        )
        .groupBy(*by, "positives", "negatives")
        .agg(*to_columns(**_AUC_METRICS, certain=within_tolerance))
    )
    accepted_df = estimates_df.filter("certain").drop("certain")
    fallback_df = estimates_df.filter("NOT certain")
    if fallback_df.isEmpty():
        return accepted_df
    return accepted_df.unionByName(
        ranking(predictions_df.join(fallback_df, list(by), "left_semi"), by)
    )
