"""Tests for report queries, using small tables with hand-calculated expected results."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from holdfast.queries import evaluation, profiles, scoring
from tests.support import create_arrow_table, assert_same_rows


@pytest.fixture
def folder(tmp_path):
    """Return a function that writes each ``table_name=rows`` argument to Parquet and returns the directory."""

    def write_tables(**tables):
        for table_name, rows in tables.items():
            pq.write_table(
                create_arrow_table(table_name, rows), tmp_path / f"{table_name}.parquet"
            )
        return str(tmp_path)

    return write_tables


def assert_rows_match_tuples(actual_df, *expected):
    assert_same_rows(
        actual_df, [dict(zip(actual_df.columns, row, strict=True)) for row in expected]
    )


def records(column_names, *rows):
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


@pytest.fixture
def holdout(folder):
    """Write holdout predictions. VAL has two rows per class, one of each scored exactly 0.5, and two invalid rows."""
    rows = records(
        "jeu pays actual predicted",
        *[
            ("VAL", "FR", *label_and_score)
            for label_and_score in [
                (1, 0.9),
                (1, 0.5),
                (0, 0.5),
                (0, 0.1),
                (2, 0.9),
                (1, None),
            ]
        ],
        *[("TEST", "FR", 1, 0.6), ("TEST", "FR", 0, 0.6), ("TEST", None, 1, 0.12)],
    )
    return folder(
        holdout_predictions=[row | {"model": "m", "task": "churn"} for row in rows]
    )


def test_score_equal_to_threshold_triggers_alert(spark, holdout):
    assert_rows_match_tuples(
        evaluation.confusion_metrics(spark, holdout),
        ("m", "VAL", 2, 1, 0, 1, 0.75, 1.0, 0.5, 2 / 3),
        ("m", "TEST", 1, 1, 1, 0, 1 / 3, 0.5, 1.0, 0.5),
    )
    assert_rows_match_tuples(
        evaluation.threshold_sweep(spark, holdout).filter(
            "jeu = 'VAL' AND threshold_pct IN (10, 50, 90)"
        ),
        ("m", "VAL", 10, 2, 2, 0, 0, 0.5, 1.0, 4 / 6, 10 / 12, 0.0),
        ("m", "VAL", 50, 2, 1, 0, 1, 2 / 3, 1.0, 4 / 5, 10 / 11, 1.0),
        ("m", "VAL", 90, 1, 0, 1, 2, 1.0, 0.5, 2 / 3, 5 / 9, 0.5),
    )


def test_best_thresholds_break_ties_by_lowest_threshold(spark, holdout):
    scores_by_objective = {
        "f1": (4 / 5, 0.5),
        "f2": (10 / 11, 0.5),
        "constrained_recall": (1.0, 0.0),
    }
    expected = [
        ("m", objective, 15, *scores, 0.5, 0.5)
        for objective, scores in scores_by_objective.items()
    ]
    assert_rows_match_tuples(evaluation.best_thresholds(spark, holdout), *expected)


def test_tied_scores_produce_single_precision_recall_point(spark, holdout):
    assert_rows_match_tuples(
        evaluation.precision_recall_curve(spark, holdout).filter("jeu = 'VAL'"),
        ("m", "VAL", 1, 0.9, 1, 0, 1.0, 0.5, 0.0),
        ("m", "VAL", 2, 0.5, 2, 1, 2 / 3, 1.0, 0.5),
        ("m", "VAL", 3, 0.1, 2, 2, 0.5, 1.0, 1.0),
    )


def test_auc_is_null_for_single_class_country(spark, holdout):
    assert_rows_match_tuples(
        evaluation.churn_metrics_by_country(spark, holdout),
        ("m", "FR", 2, 0.5, 1.0, 0.5, 1.0, 0.5, 0.5),
        ("m", "unknown", 1, 1.0, 0.0, 0.0, 0.0, None, 0.5),
    )


def test_null_profile_treats_empty_string_as_non_null_and_breaks_ties_by_column_order(
    spark, folder
):
    profile_df = profiles.null_profile(
        spark, folder(accounts=records("client_id pays", ("a", ""), ("b", None)))
    )
    assert_rows_match_tuples(
        profile_df.filter("rank IN (0, 1, 28, 29)"),
        ("ALL", 55, 58, 55 / 58, 0),
        ("date_souscription", 2, 2, 1.0, 1),
        ("pays", 1, 2, 0.5, 28),
        ("client_id", 0, 2, 0.0, 29),
    )


def test_trial_progress_uses_last_logged_metric_and_requires_strict_improvement(
    spark, folder
):
    mae_by_trial = {0: [], 1: [1.0, 5.0], 2: [5.0], None: [2.0], 3: [4.0]}
    search_fields = {"search_id": 1, "etape": "tuning", "objectif": "mae"}
    runs = [
        search_fields
        | {
            "run_id": run_id,
            "trial": trial,
            "metrics": [("mae", value) for value in values],
        }
        for run_id, (trial, values) in enumerate(mae_by_trial.items())
    ]
    progress_df = evaluation.trial_progress(spark, folder(tracking_runs=runs)).select(
        "trial", "best_so_far", "improves"
    )
    assert_rows_match_tuples(
        progress_df,
        (0, None, False),
        (1, 5.0, True),
        (2, 5.0, False),
        (3, 4.0, True),
        (None, 2.0, True),
    )


def test_scoring_reports_use_latest_score_per_known_account(spark, folder):
    earlier_ts = datetime(2025, 9, 1)
    later_ts = datetime(2025, 9, 2)
    score_rows = records(
        "score_id client_id scored_at alert lifetime_value_eur",
        (9, "a", earlier_ts, True, 900.0),
        (1, "a", later_ts, False, 130.0),
        (2, "b", later_ts, False, 1.0),
        (3, "b", later_ts, True, None),
        (4, "c", later_ts, True, 290.0),
        (5, "unknown", later_ts, True, 999.0),
    )
    account_rows = (
        ("a", "PRO", 1, 100),
        ("b", "PRO", 1, 50),
        ("c", "PRO", 0, 300),
        ("d", "PRO", 1, 70),
    )
    data_dir = folder(
        accounts=records("client_id plan churn valeur_vie_client_eur", *account_rows),
        served_scores=score_rows,
    )
    assert_rows_match_tuples(
        scoring.alert_priorities(spark, data_dir).select("position", "client_id"),
        (1, "c"),
        (2, "b"),
    )
    assert_rows_match_tuples(
        scoring.served_score_quality(spark, data_dir),
        ("PRO", 4, 3, 3, 1 / 3, 1.0, 20.0, 10.0),
    )
