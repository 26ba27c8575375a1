"""Training data and class weights for model fitting."""

from typing import NamedTuple

from pyspark.sql import DataFrame


def balanced_weights(positive_rate: float) -> tuple[float, float]:
    """Return weights for labels 0 and 1 that give each class half of the total weight."""
    if not 0 < positive_rate < 1:
        raise ValueError("the training rows hold a single class")
    return 0.5 / (1 - positive_rate), 0.5 / positive_rate


class TrainingRows(NamedTuple):
    """A training DataFrame without nulls, with its column names, row `count` and label `mean`."""

    rows: DataFrame
    key: str
    label: str
    features: tuple[str, ...]
    count: int
    mean: float

    def class_weights(self) -> tuple[float, float]:
        """Return the `balanced_weights` for this training set."""
        return balanced_weights(self.mean)
