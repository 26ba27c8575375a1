"""Tests for model training, persistence and explainability, evaluated on held-out accounts."""

import json
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from holdfast.models.predicting import with_prediction
from holdfast.plans import datasets, segments, training
from holdfast.queries import training as queries
from holdfast.schema import (
    CHURN,
    FEATURES,
    KEY,
    LIFETIME_VALUE,
    LINEAR_VALUE_FEATURES,
    REDUCED_FEATURES,
    SPLIT_ROLES,
)
from holdfast.sources import model_store
from holdfast.sources.extracts import read_csv
from tests.brute_force import roc_auc
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def accounts(gold):
    return (
        gold.toPandas()
        .set_index(KEY)
        .astype(dict.fromkeys([*FEATURES, LIFETIME_VALUE], float))
    )


def get_complete_split_rows(accounts, split, target, features=FEATURES):
    return accounts[accounts["jeu"] == split].dropna(subset=[target, *features])


def assert_saved_model_matches(spark, trained, accounts):
    metadata = model_store.read_metadata(spark, trained.slot)
    for split, role in SPLIT_ROLES.items():
        expected_count = len(
            get_complete_split_rows(
                accounts, split, trained.dataset.target, trained.dataset.features
            )
        )
        assert (
            metadata["sizes"][split]
            == metadata["datasets"][role]["rows"]
            == expected_count
        )
    assert all(value == round(value, 2) for value in metadata["test_metrics"].values())
    models = trained.fit.model, model_store.load_model(spark, trained.slot)
    assert_same_rows(
        *(
            with_prediction(trained.dataset.part("VAL"), model, "p").select(KEY, "p")
            for model in models
        )
    )


@pytest.mark.parametrize(
    ("train", "threshold", "features"),
    [
        (training.train_churn_logistic, 0.5, FEATURES),
        (training.train_churn_boosted, 0.5, FEATURES),
        (training.train_churn_reduced, 0.25, REDUCED_FEATURES),
        (training.train_churn_forest, 0.4, FEATURES),
    ],
)
def test_churn_models_meet_minimum_auc_on_test_split(
    spark, gold, accounts, root, train, threshold, features
):
    trained = train(gold, root)
    predictions_pdf = trained.predictions.toPandas()
    assert sorted(predictions_pdf[KEY]) == sorted(
        get_complete_split_rows(accounts, "TEST", CHURN, features).index
    )
    assert predictions_pdf["probability"].between(0, 1).all()
    assert (
        predictions_pdf["alert"] == (predictions_pdf["probability"] >= threshold)
    ).all()
    assert trained.metrics["roc_auc"] == pytest.approx(
        roc_auc(predictions_pdf[CHURN], predictions_pdf["probability"])
    )
    assert trained.metrics["roc_auc"] >= 0.72
    assert trained.dataset.features == features
    assert_saved_model_matches(spark, trained, accounts)


def test_boosted_value_model_halves_mean_baseline_mae(spark, gold, accounts, root):
    trained = training.train_value_boosted(gold, root)
    predictions_pdf = trained.predictions.toPandas()
    assert trained.metrics["mae"] == pytest.approx(
        (predictions_pdf["actual"] - predictions_pdf["predicted"]).abs().mean()
    )
    assert (
        trained.metrics["mae"]
        <= (predictions_pdf["actual"] - trained.dataset.means["TRAIN"]).abs().mean() / 2
    )
    assert_saved_model_matches(spark, trained, accounts)


def test_linear_value_model_matches_least_squares(spark, gold, accounts, root):
    with_intercept_pdf = accounts.assign(one=1)
    train_pdf, test_pdf = (
        get_complete_split_rows(
            with_intercept_pdf, split, LIFETIME_VALUE, LINEAR_VALUE_FEATURES
        )
        for split in ("TRAIN", "TEST")
    )
    input_cols = [*LINEAR_VALUE_FEATURES, "one"]
    expected = (
        test_pdf[input_cols]
        @ np.linalg.lstsq(train_pdf[input_cols], train_pdf[LIFETIME_VALUE])[0]
    )
    trained = training.train_value_linear(gold, root)
    assert dict(
        trained.predictions.select(KEY, "predicted").collect()
    ) == pytest.approx(expected.to_dict())
    assert_saved_model_matches(spark, trained, accounts)


def test_linear_value_coefficients_use_standardized_features(spark, medium, accounts):
    coefficients_pdf = (
        queries.value_linear_coefficients(spark, medium).toPandas().set_index("feature")
    )
    train_pdf = get_complete_split_rows(
        accounts, "TRAIN", LIFETIME_VALUE, LINEAR_VALUE_FEATURES
    )
    features_pdf = train_pdf[coefficients_pdf.index]
    target = train_pdf[LIFETIME_VALUE]
    means = features_pdf.mean()
    scales = features_pdf.std(ddof=0)
    slopes = np.linalg.lstsq((features_pdf - means) / scales, target - target.mean())[0]
    np.testing.assert_allclose(
        coefficients_pdf[["mean", "scale", "coefficient"]].T, [means, scales, slopes]
    )
    np.testing.assert_allclose(coefficients_pdf["intercept"], target.mean())


def test_top_gain_feature_correlates_with_churn(spark, medium, accounts):
    gains_pdf = queries.churn_feature_gains(spark, medium).toPandas()
    assert sorted(gains_pdf["feature"]) == sorted(REDUCED_FEATURES)
    assert gains_pdf["gain_share"].sum() == pytest.approx(1)
    top_correlations = (
        accounts[list(REDUCED_FEATURES)].corrwith(accounts[CHURN]).abs().nlargest(8)
    )
    assert gains_pdf["feature"][0] in top_correlations.index


def test_linear_contributions_sum_to_log_odds(spark, medium, accounts):
    coefficients_pdf = (
        queries.churn_logistic_coefficients(spark, medium)
        .toPandas()
        .sort_values("rank")
    )
    assert coefficients_pdf["coefficient"].abs().is_monotonic_decreasing
    test_pdf = get_complete_split_rows(accounts, "TEST", CHURN)
    log_odds = (
        test_pdf[coefficients_pdf["feature"]]
        @ coefficients_pdf["coefficient"].to_numpy()
        + coefficients_pdf["intercept"][0]
    )
    contributions_pdf = queries.linear_contributions(spark, medium).toPandas()
    assert len(contributions_pdf) == len(test_pdf) * len(FEATURES)
    reconstructed_log_odds = (
        contributions_pdf.groupby(KEY)["contribution"].sum()
        + contributions_pdf["base_value"][0]
    )
    assert reconstructed_log_odds.to_dict() == pytest.approx(log_odds.to_dict())
    assert contributions_pdf.groupby("feature")["contribution"].sum().abs().max() < 1e-8


def test_extracts_overwrite_only_the_target_date(spark, gold, accounts, root):
    datasets.write_training_extracts(gold, root, date(2025, 1, 1))
    datasets.write_training_extracts(gold, root, date(2025, 1, 2))
    extract_summaries = datasets.write_training_extracts(
        gold.where("pays = 'FR'"), root, date(2025, 1, 2)
    ).collect()
    assert len(extract_summaries) == 12
    split_by_role = {role: split for split, role in SPLIT_ROLES.items()}
    for name, role, row_count, column_count, header in extract_summaries:
        target, _, features = datasets.FEATURE_SETS[name]
        assert row_count == len(
            get_complete_split_rows(
                accounts[accounts["pays"] == "FR"],
                split_by_role[role],
                target,
                features,
            )
        )
        assert (column_count, header) == (
            len(features) + 2,
            ",".join([KEY, target, *features]),
        )
    with pytest.raises(LookupError, match="no model"):
        model_store.find_latest_slot(spark, root, "classification", "final")
    latest_extract = model_store.find_latest_train_extract(spark, root)
    assert (latest_extract.file_name, latest_extract.saved_on) == (
        "churn_reduced_train.csv",
        date(2025, 1, 2),
    )
    previous_day_df = read_csv(
        spark, f"{root}/models/{latest_extract._replace(saved_on=date(2025, 1, 1))}"
    )
    assert previous_day_df.count() == len(
        get_complete_split_rows(accounts, "TRAIN", CHURN, REDUCED_FEATURES)
    )


def test_forest_contributions_sum_to_probability(spark, medium, accounts):
    contributions_pdf = queries.forest_contributions(spark, medium).toPandas()
    assert len(contributions_pdf) == len(
        get_complete_split_rows(accounts, "TEST", CHURN)
    ) * len(FEATURES)
    [base_value] = contributions_pdf["base_value"].unique()
    assert base_value == pytest.approx(0.5, abs=0.02)
    by_account = contributions_pdf.groupby(KEY)
    np.testing.assert_allclose(
        by_account["contribution"].sum() + base_value, by_account["probability"].first()
    )
    correlations = {
        feature: feature_pdf["value"].corr(feature_pdf["contribution"])
        for feature, feature_pdf in contributions_pdf.groupby("feature")
    }
    assert (
        correlations["tickets_support_90j"] > 0.5
        and max(correlations["csat"], correlations["anciennete_mois"]) < -0.5
    )


def test_segment_models_train_per_segment_with_global_fallback(
    gold, accounts, monkeypatch
):
    monkeypatch.setattr(segments, "MODELS_AT_ONCE", 5)
    input_df = gold.where("NOT (pays <=> 'BE' AND jeu = 'TRAIN' AND churn = 1)")
    predictions_df = segments.predict_by_segment(input_df)
    predictions_pdf = predictions_df.toPandas()
    assert len(predictions_pdf) == 2 * len(
        get_complete_split_rows(accounts, "TEST", CHURN)
    )
    fallback_pdf = predictions_pdf[~predictions_pdf["own_model"]]
    assert set(fallback_pdf["segment"].dropna()) == {"BE"}
    assert (fallback_pdf["probability"] == fallback_pdf["global_probability"]).all()
    reference_model = training.train_churn_logistic(input_df.where("pays = 'CH'"), None)
    segment_probabilities = (
        predictions_pdf[predictions_pdf["segment"] == "CH"]
        .set_index(KEY)["probability"]
        .to_dict()
    )
    assert segment_probabilities == pytest.approx(
        dict(reference_model.predictions.select(KEY, "probability").collect())
    )
    report_row = (
        segments.build_segment_report(predictions_df)
        .where("segment = 'CH' AND model = 'own'")
        .first()
    )
    assert report_row.roc_auc == pytest.approx(reference_model.metrics["roc_auc"])
