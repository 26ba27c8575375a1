"""Batch inference for any model type on a DataFrame that contains the model's feature columns."""

from pyspark.sql import DataFrame

from holdfast.models.linear import LinearModel
from holdfast.models.stored_forest import StoredForest
from holdfast.models.trees import TreeModel
from holdfast.schema import KEY

Model = LinearModel | TreeModel | StoredForest


def with_prediction(accounts: DataFrame, model: Model, output_col: str) -> DataFrame:
    """Add each account's predicted probability or value as `output_col`. Only a `StoredForest` requires a shuffle."""
    if isinstance(model, StoredForest):
        return model.with_means(accounts, KEY, TreeModel.predict).selectExpr(
            "* EXCEPT (means)", f"means[0] AS {output_col}"
        )
    return accounts.withColumn(output_col, model.prediction())
