"""Tests for stored reports, feature selection, the worklist and the physical plans of selected queries."""

from pathlib import Path

import pytest

from holdfast.plans import worklist
from holdfast.queries import evaluation, profiles
from holdfast.schema import FEATURES, LIFETIME_VALUE
from holdfast.sources.tables import read_table
from tests.brute_force import column
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_reference_sql,
    read_table_rows,
)


def test_value_feature_selection_matches_correlation_matrix(spark, medium, gold):
    correlations = (
        gold.select(*FEATURES, LIFETIME_VALUE).toPandas().astype(float).corr()
    )
    actual = profiles.select_value_features(spark, medium).collect()
    assert [row.feature for row in actual] == list(
        correlations[LIFETIME_VALUE].abs().nlargest(11).index[1:]
    )
    for index, row in enumerate(actual):
        selected_features = [
            previous.feature for previous in actual[:index] if previous.selected
        ]
        correlated_features = [
            feature
            for feature in selected_features
            if abs(correlations[row.feature][feature]) >= 0.8
        ]
        assert (row.selected, row.redundant_with) == (
            not correlated_features,
            next(iter(correlated_features), None),
        )


def test_approximate_reports_match_exact_results_within_tolerance(spark, medium):
    assert_same_rows(
        evaluation.approx_ranking_metrics(spark, medium),
        run_reference_sql(medium, "ranking_metrics"),
        0.005,
    )
    accounts = read_table_rows(medium, "accounts")
    for row in profiles.approx_outlier_report(spark, medium).collect():
        values = sorted(column(accounts, row.column_name))
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, actual in (0.25, row.q1), (0.5, row.median), (0.75, row.q3):
            assert (
                values[int((quantile - 0.001) * row.n)]
                <= actual
                <= values[int((quantile + 0.001) * row.n)]
            )


def test_worklist_sorting_and_pagination(spark, small):
    tables = read_table(spark, small, "accounts"), read_table(
        spark, small, "served_scores"
    )
    sort_options = {"sort_by": "lifetime_value_eur", "descending": False}
    all_rows = (
        worklist.build_worklist(*tables, **sort_options).orderBy("position").collect()
    )
    values = [row.lifetime_value_eur for row in all_rows]
    assert values == sorted(values, key=lambda value: (value is None, value))
    assert values[-1] is None
    assert (
        worklist.build_worklist(*tables, **sort_options, page=3)
        .orderBy("position")
        .collect()
        == all_rows[40:60]
    )
    assert worklist.build_worklist(*tables, page=10**6).collect() == []
    with pytest.raises(ValueError, match="cannot sort"):
        worklist.build_worklist(*tables, sort_by="churn")


def test_best_trials_applies_window_group_limit_before_shuffle(spark, small):
    assert "row_number(), 5, Partial" in get_physical_plan(
        evaluation.best_trials(spark, small)
    )
