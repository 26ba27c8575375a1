"""Queries for model holdout metrics and hyperparameter search results."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import classification
from holdfast.plans import evaluation, experiments
from holdfast.plans.evaluation import MODEL_SPLIT_KEYS
from holdfast.sources.tables import read_table


def _read_churn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_churn_predictions(
        read_table(spark, data_dir, "holdout_predictions")
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each churn model's confusion matrix and derived rates at a threshold of 0.5."""
    return classification.confusion(
        _read_churn_predictions(spark, data_dir), MODEL_SPLIT_KEYS
    ).drop(*classification.OBJECTIVES)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each churn model's exact ROC AUC and average precision."""
    return classification.ranking(
        _read_churn_predictions(spark, data_dir), MODEL_SPLIT_KEYS
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply approximate ROC AUC (within 0.005) and average precision (within 0.01) for very large holdout sets."""
    return classification.approximate_ranking_metrics(
        _read_churn_predictions(spark, data_dir), MODEL_SPLIT_KEYS
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each churn model's full precision-recall and ROC curves, with one point per distinct score."""
    return evaluation.compute_pr_roc_curves(_read_churn_predictions(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 17 alert thresholds for each churn model against the three tuning objectives."""
    columns = [
        *MODEL_SPLIT_KEYS,
        "threshold_pct",
        "tp",
        "fp",
        "fn",
        "tn",
        "precision",
        "recall",
    ]
    sweep_df = classification.sweep_thresholds(
        _read_churn_predictions(spark, data_dir), MODEL_SPLIT_KEYS
    )
    return sweep_df.select(*columns, *classification.OBJECTIVES)


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each churn model's best threshold on VAL for each objective, and evaluate it once on TEST."""
    return evaluation.select_best_thresholds(_read_churn_predictions(spark, data_dir))


def churn_metrics_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn metrics by country to check whether models trained mostly on one country generalize."""
    return evaluation.compute_metrics_by_country(
        _read_churn_predictions(spark, data_dir)
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lifetime-value model's errors and compare them with the typical account value."""
    return evaluation.compute_value_metrics(
        evaluation.filter_valid_value_predictions(
            read_table(spark, data_dir, "holdout_predictions")
        )
    )


def trial_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which trials of each hyperparameter search improved on all earlier trials."""
    return experiments.trial_progress(read_table(spark, data_dir, "tracking_runs"))


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best trials of each search with their hyperparameters."""
    return experiments.best_trials(read_table(spark, data_dir, "tracking_runs"))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test metrics of each experiment's latest selected model."""
    return experiments.model_comparison(read_table(spark, data_dir, "tracking_runs"))
