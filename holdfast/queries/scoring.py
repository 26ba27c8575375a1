"""Scoring and explanation queries for the saved models, and worklists for account managers."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.trees import TreeModel
from holdfast.plans import explain, requests, scoring, worklist
from holdfast.plans.serving import SERVED_MODEL
from holdfast.queries.ingestion import gold_accounts, read_clean_catalog
from holdfast.schema import KEY
from holdfast.sources.extracts import IS_TEST_FILE
from holdfast.sources.tables import read_table
from holdfast.sources.tree_tables import (
    CHURN_TASK,
    VALUE_TASK,
    ModelId,
    load_models,
    get_required_model,
)


def load_saved_models(
    spark: SparkSession, data_dir: str, task: str | None = None
) -> dict[ModelId, TreeModel]:
    """Load the models in `saved_trees`, optionally filtered by task."""
    trees_df = read_table(spark, data_dir, "saved_trees")
    return load_models(trees_df.filter(trees_df["task"] == task) if task else trees_df)


def _load_served_model(spark: SparkSession, data_dir: str, task: str) -> TreeModel:
    trees_df = read_table(spark, data_dir, "saved_trees").filter(
        f"task = '{task}' AND model = '{SERVED_MODEL}'"
    )
    return get_required_model(load_models(trees_df), task, SERVED_MODEL)


def _score_requests(
    spark: SparkSession, data_dir: str, task: str, *result_columns: str
) -> DataFrame:
    requests_df = read_table(spark, data_dir, "score_requests", spread=True).filter(
        f"endpoint = '{scoring.ENDPOINTS[task]}'"
    )
    responses_df = scoring.answers(
        requests_df, load_saved_models(spark, data_dir, task)
    )
    return responses_df.select(
        "request_id", "status", "missing", *result_columns
    ).distinct()


def score_churn_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and score churn requests, returning one probability and alert decision per request."""
    return _score_requests(
        spark, data_dir, CHURN_TASK, "probability", "threshold", "alert"
    )


def score_value_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and score lifetime-value requests, returning one response per request."""
    return _score_requests(spark, data_dir, VALUE_TASK, "lifetime_value_eur")


def score_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all accounts with the saved churn and lifetime-value models."""
    churn_model, value_model = (
        _load_served_model(spark, data_dir, task) for task in (CHURN_TASK, VALUE_TASK)
    )
    return scoring.with_scores(
        gold_accounts(spark, data_dir), churn_model, value_model
    ).select(KEY, *worklist.SCORE_COLUMNS)


def recompute_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make manually edited feature rows consistent: clamp inputs, decode the plan and recompute derived features."""
    requests_df = read_table(spark, data_dir, "score_requests", spread=True)
    return requests.recompute_features(requests_df, read_clean_catalog(spark, data_dir))


def tree_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the saved churn model's prediction for each row of the test extracts with exact Shapley values."""
    model = _load_served_model(spark, data_dir, CHURN_TASK)
    test_df = read_table(spark, data_dir, "saved_extracts").filter(IS_TEST_FILE)
    return explain.tree_contributions(test_df, "row_id", model)


def global_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of each saved model by mean absolute Shapley contribution over the TEST accounts."""
    test_df = gold_accounts(spark, data_dir).filter("jeu = 'TEST'")
    return explain.global_contributions(test_df, load_saved_models(spark, data_dir))


def account_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and paginate all accounts by their latest churn score, with unscored accounts last."""
    return worklist.build_worklist(
        read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "served_scores"),
    )


def alert_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-value accounts with a churn alert, to be contacted first."""
    accounts_df = read_table(spark, data_dir, "accounts")
    scores_df = read_table(spark, data_dir, "served_scores")
    return worklist.prioritize_alerts(accounts_df, scores_df)


def alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three risk-increasing features for each account flagged by the saved churn model."""
    model = _load_served_model(spark, data_dir, CHURN_TASK)
    return explain.alert_reasons(gold_accounts(spark, data_dir), model)


def served_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn recall and lifetime-value error of the served scores for each plan."""
    return worklist.evaluate_score_quality(
        read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "served_scores"),
    )
