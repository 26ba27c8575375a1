"""Queries that train, tune and explain new models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.linear import fit_least_squares, fit_logistic
from holdfast.plans import (
    comparison,
    datasets,
    explain,
    segments,
    serving,
    study,
    training,
    tuning,
)
from holdfast.plans.gold import with_indicators
from holdfast.queries.ingestion import read_delivered_records, gold_accounts
from holdfast.schema import (
    CHURN,
    KEY,
    LIFETIME_VALUE,
    LINEAR_VALUE_FEATURES,
    REDUCED_FEATURES,
)
from holdfast.sources.files import new_temp_path
from holdfast.sources.storage import create_local_df, stored
from holdfast.sources.tables import read_table

log = logging.getLogger(__name__)


def _prepare_gold_and_root(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    return gold_accounts(spark, data_dir), new_temp_path(spark, "lake")


def _log_feature_ranking(ranking_df: DataFrame) -> None:
    for row in ranking_df.orderBy("rank").collect():
        log.info(
            "%2d. %s contributes %.4f on average",
            row.rank,
            row.feature,
            row.mean_abs_contribution,
        )


def training_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each model's exact input rows and columns as train, validation and test CSV extracts."""
    return datasets.write_training_extracts(*_prepare_gold_and_root(spark, data_dir))


def train_churn_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the baseline churn model, and return its TEST predictions."""
    return training.train_churn_logistic(
        *_prepare_gold_and_root(spark, data_dir)
    ).predictions


def train_churn_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save boosted trees for churn on all features, and return their TEST predictions."""
    return training.train_churn_boosted(
        *_prepare_gold_and_root(spark, data_dir)
    ).predictions


def train_churn_reduced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the final churn model on 24 features, and return its TEST predictions."""
    return training.train_churn_reduced(
        *_prepare_gold_and_root(spark, data_dir)
    ).predictions


def train_churn_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a class-balanced random forest for churn, and return its TEST predictions."""
    return training.train_churn_forest(
        *_prepare_gold_and_root(spark, data_dir)
    ).predictions


def train_value_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the baseline lifetime-value model, and return its TEST predictions."""
    accounts_df = with_indicators(read_table(spark, data_dir, "accounts"))
    return training.train_value_linear(
        accounts_df, new_temp_path(spark, "lake")
    ).predictions


def train_value_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the final lifetime-value model, and return its TEST predictions."""
    return training.train_value_boosted(
        *_prepare_gold_and_root(spark, data_dir)
    ).predictions


def tune_churn_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune boosted-tree hyperparameters and the alert threshold to maximize F2 on VAL. Return one row per trial."""
    return tuning.tune_churn_boosted(*_prepare_gold_and_root(spark, data_dir)).trials


def tune_churn_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune random-forest hyperparameters and the alert threshold to maximize F2 on VAL. Return one row per trial."""
    return tuning.tune_churn_forest(*_prepare_gold_and_root(spark, data_dir)).trials


def tune_value_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune boosted-tree hyperparameters to minimize lifetime-value error on VAL. Return one row per trial."""
    return tuning.tune_value_boosted(*_prepare_gold_and_root(spark, data_dir)).trials


def train_and_score_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both served models with fixed hyperparameters, then score every account for churn and lifetime value."""
    return serving.train_and_score(gold_accounts(spark, data_dir))


def train_and_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both served models with fixed hyperparameters, then validate and score every request."""
    requests_df = read_table(spark, data_dir, "score_requests", spread=True)
    return serving.train_and_answer(gold_accounts(spark, data_dir), requests_df)


def train_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all six models with their selected hyperparameters and compare them on TEST, without saving them."""
    return comparison.compare_models(gold_accounts(spark, data_dir))


def train_segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn for each TEST account with its country model, its tenure-level model and the global model."""
    output_dir = new_temp_path(spark, "segments")
    predictions_df = stored(
        segments.predict_by_segment(gold_accounts(spark, data_dir)),
        f"{output_dir}/predictions",
    )
    stored(segments.build_segment_report(predictions_df), f"{output_dir}/report")
    log.info(
        "the segments' own models are compared with the global one in %s/report",
        output_dir,
    )
    return predictions_df


def forest_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the selected forest, and return feature contributions to each TEST account's probability."""
    training_result = training.train_churn_forest(
        *_prepare_gold_and_root(spark, data_dir)
    )
    _log_feature_ranking(explain.store_contributions(training_result))
    return spark.read.parquet(training_result.slot.path("_contributions"))


def churn_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline churn model to convergence and rank its coefficients."""
    model = fit_logistic(
        datasets.prepare_dataset(
            gold_accounts(spark, data_dir), CHURN, sets=["TRAIN"]
        ).training
    )
    return training.build_coefficient_table(spark, model).drop("mean", "scale")


def value_linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaling statistics and standardized coefficients of the linear lifetime-value model."""
    accounts_df = with_indicators(read_table(spark, data_dir, "accounts"))
    model = fit_least_squares(
        datasets.prepare_dataset(
            accounts_df, LIFETIME_VALUE, LINEAR_VALUE_FEATURES, ["TRAIN"]
        ).training
    )
    return training.build_coefficient_table(spark, model).drop("direction")


def churn_feature_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final churn model and rank its features by their share of split gain."""
    dataset = datasets.prepare_dataset(
        gold_accounts(spark, data_dir), CHURN, REDUCED_FEATURES, ["TRAIN"]
    )
    gain_shares = training.rank_feature_weights(
        training.fit_boosted_model(dataset, training.REDUCED_BOOSTING).weights
    )
    rows = [
        (feature, share, rank)
        for rank, (feature, share) in enumerate(gain_shares, start=1)
    ]
    return create_local_df(spark, rows, "feature string, gain_share double, rank int")


def linear_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature contributions to the baseline churn model's prediction for each TEST account."""
    dataset = datasets.prepare_dataset(
        gold_accounts(spark, data_dir), CHURN, sets=["TRAIN", "TEST"]
    )
    contributions_df = explain.linear_contributions(
        dataset.part("TEST"), KEY, fit_logistic(dataset.training)
    )
    _log_feature_ranking(explain.feature_ranking(contributions_df))
    return contributions_df


def retention_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study end to end from the delivered CSV files, and compare its six models on TEST."""
    return study.run_study(
        read_delivered_records(spark, data_dir), new_temp_path(spark, "study")
    )
