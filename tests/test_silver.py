"""Tests for cleaning, dataset splitting, imputation and the end-to-end pipeline. The invalid rows are synthetic."""

import re
import statistics
from collections import Counter

import pytest
from holdfast.plans import cleaning
from holdfast.schema import KEY
from holdfast.sources.tables import read_table
from tests.support import create_bronze_accounts


def get_expected_split_sizes(row_count: int) -> Counter:
    val_size = min(round(0.2 * row_count), row_count - round(0.6 * row_count))
    test_size = min(
        round(0.2 * row_count), row_count - round(0.6 * row_count) - val_size
    )
    return Counter(TRAIN=row_count - val_size - test_size, VAL=val_size, TEST=test_size)


def test_validation_reports_first_failed_rule(spark):
    cases = [
        ({}, None),
        (
            {
                KEY: " CLI-7\n",
                "csat": " ",
                "churn": "1,0",
                "anciennete_mois": "36 mois",
            },
            None,
        ),
        ({KEY: None}, KEY),
        ({KEY: "cli-7", "csat": "9"}, KEY),
        ({"anciennete_mois": "36.4"}, "anciennete_mois"),
        ({"utilisateurs_actifs": "9"}, None),
        ({"utilisateurs_actifs": "9", "sieges_souscrits": "5"}, "utilisateurs_actifs"),
        (
            {"utilisateurs_actifs": "0", "sieges_souscrits": "n/a"},
            "utilisateurs_actifs",
        ),
        ({"sieges_souscrits": "n/a"}, None),
        ({"csat": "n/a", "churn": "2"}, "csat"),
        ({"churn": "0.5"}, "churn"),
    ]
    validated_df = cleaning.with_failed_rule(
        create_bronze_accounts(spark, [{KEY: "CLI-1"} | row for row, _ in cases])
    )
    assert [row.failed_rule for row in validated_df.orderBy("row_id").collect()] == [
        rule for _, rule in cases
    ]


def test_reports_return_zero_counts_for_empty_input(spark):
    empty_df = create_bronze_accounts(spark, [])
    funnel_steps = cleaning.build_rule_funnel(
        cleaning.with_failed_rule(cleaning.deduplicate_exports(empty_df))
    ).collect()
    assert [row[2:] for row in funnel_steps] == [(0, 0, 0, 100.0)] * 8
    coverage = cleaning.compute_conversion_coverage(
        cleaning.count_raw_values(empty_df, ["csat"])
    ).collect()
    assert [row[1:] for row in coverage] == [(0, 0, 100.0, True, 0)] * 25
