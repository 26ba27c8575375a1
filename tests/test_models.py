"""Tests for model training algorithms against their mathematical definitions."""

import numpy as np
import pandas as pd
import pytest
from holdfast.models.linear import fit_least_squares, fit_logistic
from holdfast.models.rows import TrainingRows
from holdfast.models.trees import Tree, TreeModel

FEATURE_NAMES = ("a", "b", "c", "flat")


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(1)
    a = rng.integers(-10, 10, 900)
    b = rng.integers(0, 25, 900)
    c = rng.integers(0, 2, 900)
    amount = a * c + np.abs(b - 12) + rng.normal(size=900)
    features = {"a": a, "b": b, "c": c, "flat": 7}
    return pd.DataFrame(
        {"id": range(900), **features, "amount": amount, "label": (amount > 9) * 1}
    )


def training(spark, table, label, names=FEATURE_NAMES):
    return TrainingRows(
        spark.createDataFrame(table),
        "id",
        label,
        names,
        len(table),
        float(table[label].mean()),
    )


def to_feature_matrix(table, names=FEATURE_NAMES):
    return table[list(names)].to_numpy(float).T.copy()


def unpack_trees(forest):
    return [
        Tree.unpacked(row.nodes) for row in forest.trees.orderBy("tree_id").collect()
    ]


def predict_with_forest(spark, forest, table):
    predictions_df = forest.with_means(
        spark.createDataFrame(table), "id", TreeModel.predict
    ).orderBy("id")
    return [row.means[0] for row in predictions_df.collect()]


def fit_predict_exact_tree(features, residuals, weights, depth, settings):
    """Fit an exact greedy tree, evaluating every threshold of every feature, and return its predictions."""

    def compute_leaf_value(mask):
        residual_sum = residuals[mask].sum()
        return (
            np.sign(residual_sum)
            * max(abs(residual_sum) - settings.l1, 0)
            / (weights[mask].sum() + settings.l2)
        )

    def score_node(mask):
        return compute_leaf_value(mask) ** 2 * (weights[mask].sum() + settings.l2)

    all_rows = np.ones(len(weights), bool)
    splits = (
        [
            feature < threshold
            for feature in features
            for threshold in np.unique(feature)[1:]
        ]
        if depth
        else []
    )
    valid_splits = [
        mask
        for mask in splits
        if min(weights[mask].sum(), weights[~mask].sum()) >= settings.min_leaf_weight
    ]
    left_mask = max(
        valid_splits,
        key=lambda mask: score_node(mask) + score_node(~mask),
        default=None,
    )
    predictions = np.full(len(weights), compute_leaf_value(all_rows))
    if (
        left_mask is not None
        and score_node(left_mask) + score_node(~left_mask) - score_node(all_rows)
        > settings.min_split_gain
    ):
        for mask in left_mask, ~left_mask:
            predictions[mask] = fit_predict_exact_tree(
                features[:, mask], residuals[mask], weights[mask], depth - 1, settings
            )
    return predictions


def test_logistic_fit_converges_to_optimum(spark, table):
    train_pdf = table.assign(large=table["b"] * 1e4, not_c=1 - table["c"])
    names = (*FEATURE_NAMES, "large", "not_c")
    model = fit_logistic(training(spark, train_pdf, "label", names))
    features = to_feature_matrix(train_pdf, names)
    labels = train_pdf["label"].to_numpy()
    coefficients = np.array(list(model.coefficients.values()))
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    errors = weights * (
        1 / (1 + np.exp(-coefficients @ features - model.intercept)) - labels
    )
    np.testing.assert_allclose(
        [*(features @ errors + coefficients) / features.max(axis=1), errors.sum()],
        0,
        atol=1e-6,
    )
    with pytest.raises(ValueError, match="single class"):
        fit_logistic(training(spark, table.assign(label=1), "label"))


def test_least_squares_returns_minimum_norm_solution(spark, table):
    train_pdf = table.assign(not_c=1 - table["c"], flat=0.1)
    names = (*FEATURE_NAMES, "not_c")
    model = fit_least_squares(training(spark, train_pdf, "amount", names))
    nonconstant_pdf = train_pdf[["a", "b", "c", "not_c"]]
    standardized_pdf = (nonconstant_pdf - nonconstant_pdf.mean()) / nonconstant_pdf.std(
        ddof=0
    )
    expected = np.linalg.lstsq(
        standardized_pdf, train_pdf["amount"] - train_pdf["amount"].mean()
    )[0]
    assert [model.coefficients[name] for name in nonconstant_pdf] == pytest.approx(
        expected
    )
    assert (model.coefficients["flat"], model.scales["flat"]) == (0, 1)
    assert model.intercept == pytest.approx(train_pdf["amount"].mean())
