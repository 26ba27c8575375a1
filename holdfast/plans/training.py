"""Train a model on TRAIN, evaluate it once on TEST, and save it with its dataset extracts.

Every entry point takes the model store's `root`. If it is None, the model is trained and evaluated but not saved.
Churn models that use all features also accept a `Dataset` in place of `gold`, so they can share one.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.numeric import LOWERS, RAISES, clip, effect_direction
from holdfast.functions.sql import literal
from holdfast.models.boosting import Boosting, fit_boosted
from holdfast.models.forest import Forest, fit_forests
from holdfast.models.linear import (
    MAX_ITERATIONS,
    LinearModel,
    fit_least_squares,
    fit_logistic,
)
from holdfast.models.predicting import Model, with_prediction
from holdfast.operators import classification, regression
from holdfast.plans.datasets import TASKS, Dataset, prepare_dataset
from holdfast.schema import (
    CHURN,
    FEATURES,
    KEY,
    LIFETIME_VALUE,
    LINEAR_VALUE_FEATURES,
    WEAK_CATEGORIES,
    features_without,
)
from holdfast.session import run_concurrently
from holdfast.sources.ledger import Run, rounded
from holdfast.sources.model_store import (
    ModelSlot,
    save_model,
    write_extracts,
    write_metadata,
)
from holdfast.sources.storage import create_local_df, stage_as_table, stored

log = logging.getLogger(__name__)

# Hyperparameters and thresholds selected by earlier tuning runs. A false negative (missed churner) costs
# more than a false positive, so the thresholds are below 0.5.
DEFAULT_BOOSTING = Boosting()
REDUCED_BOOSTING = Boosting(
    450, 3, 0.03, 0.63, 0.87, min_leaf_weight=6, min_split_gain=2.78, l1=0.15, l2=0.0
)
REDUCED_THRESHOLD = 0.25
SELECTED_FOREST = Forest()
FOREST_THRESHOLD = 0.40


@dataclass(frozen=True)
class FitResult:
    """A fitted model with its hyperparameters and feature `weights` (coefficients or normalized gain importances)."""

    model: Model
    settings: Mapping[str, object]
    weights: Mapping[str, float]

    def top_features(self, count: int = 10) -> list[dict[str, object]]:
        """Return the top features by absolute weight, including the effect direction for linear models."""
        top = [
            {"feature": name, "weight": weight}
            for name, weight in rank_feature_weights(self.weights)[:count]
        ]
        if isinstance(self.model, LinearModel):
            return [
                entry | {"direction": RAISES if entry["weight"] > 0 else LOWERS}
                for entry in top
            ]
        return top


@dataclass(frozen=True)
class TrainingResult:
    """A trained model with its TEST `predictions`, unrounded `metrics`, and model store `slot` if it was saved."""

    fit: FitResult
    dataset: Dataset
    slot: ModelSlot | None
    threshold: float | None
    predictions: DataFrame
    metrics: Mapping[str, float | None]

    @property
    def experiment(self) -> str:
        """The saved model's experiment name in the tracking ledger."""
        return (
            f"{'churn' if self.dataset.target == CHURN else 'value'}-{self.slot.name}"
        )

    @property
    def run(self) -> Run:
        """The model's run record for the tracking ledger."""
        return Run(
            None, {**self.fit.settings, "threshold": self.threshold}, self.metrics
        )


def rank_feature_weights(weights: Mapping[str, float]) -> list[tuple[str, float]]:
    """Sort features by descending absolute weight, breaking ties by name."""
    return sorted(weights.items(), key=lambda item: (-abs(item[1]), item[0]))


def build_coefficient_table(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return each feature's standardization parameters, coefficient, `rank` by magnitude and `direction`."""
    rows = [
        (
            name,
            model.means[name],
            model.scales[name],
            coefficient,
            model.intercept,
            rank,
        )
        for rank, (name, coefficient) in enumerate(
            rank_feature_weights(model.coefficients), start=1
        )
    ]
    schema = "feature string, mean double, scale double, coefficient double, intercept double, rank int"
    return create_local_df(spark, rows, schema).selectExpr(
        "*", f"{effect_direction('coefficient')} AS direction"
    )


def _predict_test_set(
    dataset: Dataset, model: Model, threshold: float | None
) -> DataFrame:
    predictions = with_prediction(dataset.part("TEST"), model, "predicted")
    if dataset.target != CHURN:
        return predictions.selectExpr(
            KEY, f"double({dataset.target}) AS actual", "predicted"
        )
    probabilities = predictions.selectExpr(
        KEY, CHURN, f"{clip('predicted', 0.0, 1.0)} AS probability"
    )
    return probabilities.selectExpr(
        "*", f"probability >= {literal(threshold)} AS alert"
    )


def _compute_test_metrics(
    predictions: DataFrame, target: str, threshold: float | None
) -> dict[str, float | None]:
    group_keys = ["jeu"]
    test_df = predictions.withColumnsRenamed(
        {CHURN: "actual", "probability": "predicted"}
    )
    test_df = test_df.withColumn("jeu", F.lit("TEST"))
    if target == CHURN:
        metric_jobs = {
            "confusion": lambda: classification.confusion(
                test_df, group_keys, threshold
            ).first(),
            "ranking": lambda: classification.ranking(test_df, group_keys).first(),
        }
    else:
        metric_jobs = {
            "errors": lambda: regression.compute_regression_metrics(
                test_df, group_keys
            ).first(),
            "target": lambda: regression.summarize_target(
                test_df, "actual", group_keys
            ).first(),
        }
    rows = run_concurrently(predictions.sparkSession, metric_jobs).values()
    return {
        name: value
        for row in rows
        for name, value in row.asDict().items()
        if name not in group_keys
    }


def get_model_slot(
    root: str | None, target: str, level: str, name: str
) -> ModelSlot | None:
    """Return today's slot for a model in the store under `root`, or None if no root is given."""
    return ModelSlot(root, TASKS[target], level, name) if root else None


def evaluate_and_save(
    dataset: Dataset,
    fit: FitResult,
    slot: ModelSlot | None,
    threshold: float | None = None,
) -> TrainingResult:
    """Evaluate a model on TEST and, if `slot` is given, save it with its predictions, extracts and a JSON report."""
    spark = dataset.rows.sparkSession

    def evaluate() -> tuple[DataFrame, dict]:
        scored_df = _predict_test_set(dataset, fit.model, threshold)
        predictions = (
            stored(scored_df, slot.path("_predictions"))
            if slot
            else stage_as_table(scored_df, "predictions")
        )
        return predictions, _compute_test_metrics(
            predictions, dataset.target, threshold
        )

    if slot is None:
        return TrainingResult(fit, dataset, None, threshold, *evaluate())
    jobs = {
        "test": evaluate,
        "model": lambda: save_model(spark, slot, fit.model),
        "extracts": lambda: write_extracts(dataset.rows, slot),
    }
    results = run_concurrently(spark, jobs)
    predictions, metrics = results["test"]
    report = {
        "target": dataset.target,
        "threshold": threshold,
        "settings": fit.settings,
        "features": dataset.features,
        "sizes": dataset.sizes,
        "test_metrics": rounded(metrics),
        "feature_weights": fit.weights,
        "top_features": fit.top_features(),
        "datasets": results["extracts"],
    }
    write_metadata(spark, slot, report | results["model"])
    log.info("%s on TEST: %s", slot.name, report["test_metrics"])
    log.info("%s leans most on: %s", slot.name, report["top_features"])
    return TrainingResult(fit, dataset, slot, threshold, predictions, metrics)


def fit_boosted_model(dataset: Dataset, settings: Boosting) -> FitResult:
    """Fit gradient-boosted trees: a classifier for churn, otherwise a regressor."""
    [boosted] = fit_boosted(
        dataset.training, [settings], classify=dataset.target == CHURN
    )
    return FitResult(boosted.model, asdict(settings), boosted.gain_shares)


def train_churn_logistic(
    gold: DataFrame | Dataset, root: str | None, *, threshold: float = 0.5
) -> TrainingResult:
    """Train the baseline churn model: a class-balanced logistic regression on all features."""
    slot = get_model_slot(root, CHURN, "baseline", "logistic")
    dataset = prepare_dataset(gold, CHURN, slot=slot)
    model = fit_logistic(dataset.training)
    fit = FitResult(
        model,
        {"l2": 1.0, "class_weights": "balanced", "max_iterations": MAX_ITERATIONS},
        model.coefficients,
    )
    return evaluate_and_save(dataset, fit, slot, threshold)


def train_churn_boosted(
    gold: DataFrame | Dataset,
    root: str | None,
    *,
    threshold: float = 0.5,
    settings: Boosting = DEFAULT_BOOSTING,
) -> TrainingResult:
    """Train a gradient-boosted churn model on all features."""
    slot = get_model_slot(root, CHURN, "final", "boosted")
    dataset = prepare_dataset(gold, CHURN, slot=slot)
    return evaluate_and_save(
        dataset, fit_boosted_model(dataset, settings), slot, threshold
    )


def train_churn_reduced(
    gold: DataFrame,
    root: str | None,
    *,
    threshold: float = REDUCED_THRESHOLD,
    settings: Boosting = REDUCED_BOOSTING,
    dropped: Sequence[str] = WEAK_CATEGORIES,
) -> TrainingResult:
    """Train the final churn model: boosted trees without the indicators of the `dropped` categorical columns."""
    slot = get_model_slot(root, CHURN, "final", "reduced")
    dataset = prepare_dataset(gold, CHURN, features_without(dropped), slot=slot)
    return evaluate_and_save(
        dataset, fit_boosted_model(dataset, settings), slot, threshold
    )


def train_churn_forest(
    gold: DataFrame | Dataset,
    root: str | None,
    *,
    threshold: float = FOREST_THRESHOLD,
    settings: Forest = SELECTED_FOREST,
) -> TrainingResult:
    """Train a class-balanced random forest churn model on all features."""
    slot = get_model_slot(root, CHURN, "final", "forest")
    dataset = prepare_dataset(gold, CHURN, slot=slot)
    [forest] = fit_forests(dataset.training, [settings])
    return evaluate_and_save(
        dataset,
        FitResult(forest, asdict(settings), forest.gain_shares()),
        slot,
        threshold,
    )


def train_value_linear(
    gold: DataFrame,
    root: str | None,
    *,
    features: Sequence[str] = LINEAR_VALUE_FEATURES,
) -> TrainingResult:
    """Train the baseline lifetime-value model: least squares on standardized features."""
    slot = get_model_slot(root, LIFETIME_VALUE, "baseline", "linear")
    dataset = prepare_dataset(gold, LIFETIME_VALUE, features, slot=slot)
    model = fit_least_squares(dataset.training)
    return evaluate_and_save(
        dataset, FitResult(model, {"standardized": True}, model.coefficients), slot
    )


def train_value_boosted(
    gold: DataFrame,
    root: str | None,
    *,
    features: Sequence[str] = FEATURES,
    settings: Boosting = DEFAULT_BOOSTING,
) -> TrainingResult:
    """Train the final lifetime-value model: boosted regression trees."""
    slot = get_model_slot(root, LIFETIME_VALUE, "final", "boosted")
    dataset = prepare_dataset(gold, LIFETIME_VALUE, features, slot=slot)
    return evaluate_and_save(dataset, fit_boosted_model(dataset, settings), slot)
