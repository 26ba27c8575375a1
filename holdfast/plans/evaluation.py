"""Evaluate models on their predictions for holdout accounts."""

from pyspark.sql import DataFrame

from holdfast.functions.numeric import finite_or_null, safe_divide
from holdfast.functions.sql import to_columns
from holdfast.operators import classification, regression

MODEL_SPLIT_KEYS = ("model", "jeu")


def filter_valid_churn_predictions(holdout_df: DataFrame) -> DataFrame:
    """Return churn predictions with a finite score and a label of 0 or 1."""
    return holdout_df.filter(
        f"task = 'churn' AND actual IN (0, 1) AND {finite_or_null('predicted')} IS NOT NULL"
    )


def filter_valid_value_predictions(holdout_df: DataFrame) -> DataFrame:
    """Return lifetime-value predictions with finite actual and predicted values."""
    return holdout_df.filter(
        f"task = 'clv' AND {finite_or_null('actual')} IS NOT NULL AND {finite_or_null('predicted')} IS NOT NULL"
    )


def compute_pr_roc_curves(predictions_df: DataFrame) -> DataFrame:
    """Compute precision-recall and ROC curves per model and split, with one point per distinct score."""
    return classification.threshold_curve(predictions_df, MODEL_SPLIT_KEYS).selectExpr(
        *MODEL_SPLIT_KEYS,
        *("step", "score", "tp", "fp"),
        "tp / (tp + fp) AS precision",
        f"{safe_divide('tp', 'positives', 0)} AS recall",
        f"{safe_divide('fp', 'negatives', 0)} AS false_positive_rate",
    )


def select_best_thresholds(predictions_df: DataFrame) -> DataFrame:
    """Select the best VAL threshold per model and objective, with its TEST metrics. Ties go to the lowest threshold."""
    sweep_df = classification.sweep_thresholds(
        predictions_df.filter("jeu IN ('VAL', 'TEST')"), MODEL_SPLIT_KEYS
    )
    metric_aggs = to_columns(
        val_score="max(if(jeu = 'VAL', score, NULL))",
        **{
            f"test_{name}": f"max(if(jeu = 'TEST', {name}, NULL))"
            for name in ("score", "precision", "recall")
        },
    )
    rank_expr = "row_number() OVER (PARTITION BY model, objective ORDER BY round(val_score, 12) DESC, threshold_pct)"
    id_columns = [*MODEL_SPLIT_KEYS, "threshold_pct", "precision", "recall"]
    return (
        sweep_df.unpivot(
            id_columns, list(classification.OBJECTIVES), "objective", "score"
        )
        .groupBy("model", "objective", "threshold_pct")
        .agg(*metric_aggs)
        .filter("val_score IS NOT NULL")
        .selectExpr("*", f"{rank_expr} AS place")
        .filter("place = 1")
        .drop("place")
    )


def compute_metrics_by_country(predictions_df: DataFrame) -> DataFrame:
    """Compute each churn model's TEST metrics per country, along with its overall recall."""
    group_keys = ["model", "pays"]
    test_df = predictions_df.filter("jeu = 'TEST'").fillna("unknown", ["pays"])
    model_window = "OVER (PARTITION BY model)"
    return (
        classification.confusion(test_df, group_keys)
        .join(classification.ranking(test_df, group_keys), group_keys)
        .selectExpr(
            *group_keys,
            "positives + negatives AS n",
            "positives / (positives + negatives) AS churn_rate",
            *("recall", "precision", "false_positive_rate", "roc_auc"),
            f"{safe_divide(f'sum(tp) {model_window}', f'sum(positives) {model_window}', 0)} AS overall_recall",
        )
    )


def compute_value_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute regression metrics per lifetime-value model and split, plus MAE-to-median and RMSE-to-MAE ratios."""
    target_stats_df = regression.summarize_target(
        predictions_df, "actual", MODEL_SPLIT_KEYS
    )
    return (
        regression.compute_regression_metrics(predictions_df, MODEL_SPLIT_KEYS)
        .join(
            target_stats_df.selectExpr(*MODEL_SPLIT_KEYS, "median AS median_actual"),
            list(MODEL_SPLIT_KEYS),
        )
        .selectExpr(
            "*",
            "try_divide(mae, median_actual) AS mae_to_median",
            "try_divide(rmse, mae) AS rmse_to_mae",
        )
    )
