"""Data profiling and correlation queries for the accounts table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import correlation, regression
from holdfast.operators.outliers import approximate_outliers
from holdfast.operators.reshape import unpivot_numeric_columns
from holdfast.plans import correlations, gold, quality
from holdfast.queries.ingestion import gold_accounts
from holdfast.schema import (
    FEATURES,
    GOLD_NUMERIC_COLUMNS,
    LIFETIME_VALUE,
    NUMERIC_COLUMNS,
    SPLIT_ROLES,
)
from holdfast.sources.files import new_temp_path
from holdfast.sources.storage import checkpoint_df
from holdfast.sources.tables import read_table

log = logging.getLogger(__name__)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each account column and overall, most missing first."""
    return quality.null_profile(read_table(spark, data_dir, "accounts"))


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outliers in every numeric account column using exact quartiles."""
    return quality.outliers(read_table(spark, data_dir, "accounts"))


def approx_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outliers using approximate quartiles, for tables too large for exact ones."""
    return approximate_outliers(
        unpivot_numeric_columns(
            read_table(spark, data_dir, "accounts"), NUMERIC_COLUMNS
        )
    )


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the class imbalance of the churn label."""
    return quality.target_distribution(read_table(spark, data_dir, "accounts"))


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, churn rate and class weights of each split, and warn if any split is missing."""
    balance_df = checkpoint_df(
        quality.split_balance(read_table(spark, data_dir, "accounts"))
    )
    present_splits = {
        row.jeu
        for row in balance_df.filter(balance_df["jeu"].isin(*SPLIT_ROLES)).collect()
    }
    if missing_splits := [
        split for split in SPLIT_ROLES if split not in present_splits
    ]:
        log.warning("no account is in %s", ", ".join(missing_splits))
    return balance_df


def encoded_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts per value of each one-hot encoded column, including unused codes and values with no indicator."""
    return gold.count_encoded_categories(read_table(spark, data_dir, "accounts"))


def derived_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts for which each derived gold column can be computed."""
    return gold.compute_derived_coverage(gold_accounts(spark, data_dir))


def value_target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of lifetime value in each split and flag strong skew."""
    return regression.summarize_target(
        read_table(spark, data_dir, "accounts"), LIFETIME_VALUE, ["jeu"]
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the numeric account columns and flag notable correlations."""
    return correlations.with_notable(
        correlation.correlations(
            read_table(spark, data_dir, "accounts"), NUMERIC_COLUMNS
        )
    )


def correlation_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the correlation reports, and return the ten gold columns most correlated with each target."""
    return correlations.write_correlation_report(
        gold_accounts(spark, data_dir), new_temp_path(spark, "correlations")
    )


def redundant_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated pairs of gold columns."""
    return correlations.redundant_pairs(
        correlation.correlations(gold_accounts(spark, data_dir), GOLD_NUMERIC_COLUMNS)
    )


def select_value_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features for the linear value model: the ten most correlated with the target, minus redundant ones."""
    return correlations.select_features(
        gold_accounts(spark, data_dir), FEATURES, LIFETIME_VALUE
    )
