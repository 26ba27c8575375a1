"""Tests for request handling, saved models and model explanations. The malformed request bodies are synthetic."""

import json
import math

import numpy as np
import pytest
from holdfast.plans import requests
from holdfast.queries import ingestion, monitoring
from holdfast.queries import scoring as queries
from holdfast.schema import KEY, REDUCED_FEATURES
from holdfast.sources.tables import read_table
from tests import brute_force
from tests.support import (
    as_dicts,
    assert_same_rows,
    create_dataframe,
    only,
    read_table_rows,
    unique,
)


def leaf(value, cover):
    return {"feature": None, "leaf": value, "cover": cover}


def split(feature, threshold, left, right, cover):
    children = {"left_child": left, "right_child": right, "missing_left": left < right}
    return {"feature": feature, "threshold": threshold, **children, "cover": cover}


NODES = [
    split("b", 1.0, 1, 2, 10),
    leaf(-1.0, 4),
    split("a", 2.5, 4, 3, 6),
    leaf(2.0, 1),
    leaf(-0.41, 5),
]
TREES = [
    {"tree_id": tree_id, "task": task, "model": model, "nodes": nodes}
    for tree_id, (task, model, nodes) in enumerate(
        [
            ("churn", "m", NODES),
            ("churn", "5", [leaf(0.0, 10)]),
            ("clv", "m", [leaf(10.125, 10)]),
        ]
    )
]
# Trailing text that could be mistaken for part of a JSON wrapper the parser adds around the request body.
JSON_SUFFIXES = [
    "}",
    ',"x":1',
    ',"complete":true} garbage',
    ',{"last":true}]} garbage',
    ",{}",
    '],"items":[{}',
    ' "',
]


@pytest.fixture(scope="module")
def saved(medium):
    return brute_force.group_trees_by_model(read_table_rows(medium, "saved_trees"))


@pytest.mark.parametrize(
    ("query", "endpoint"),
    [
        (queries.score_churn_requests, "/predict-churn"),
        (queries.score_value_requests, "/predict-clv"),
    ],
)
def test_requests_are_deduplicated_and_scored(spark, medium, saved, query, endpoint):
    request_rows = [
        row
        for row in unique(read_table_rows(medium, "score_requests"), "request_id")
        if row["endpoint"] == endpoint
    ]
    actual_df = query(spark, medium)
    assert_same_rows(
        actual_df,
        only(
            [brute_force.score_request(row, saved) for row in request_rows],
            actual_df.columns,
        ),
    )


def test_drift_request_records_are_flattened(spark, medium):
    expected = [
        {"request_id": request["request_id"], "position": position}
        | {key: record.get(key) for key in REDUCED_FEATURES}
        for request in read_table_rows(medium, "drift_requests")
        for position, record in enumerate(
            brute_force.parse_posted_records(request["body"]), start=1
        )
    ]
    assert_same_rows(monitoring.drift_request_rows(spark, medium), expected)


def test_malformed_drift_requests_are_rejected(spark):
    expected = {
        '{"data": [{"csat": "4"}, {}], "note": 1}': None,
        '{"data": [{"csat": {"a": 1, "a": 2}}]}': None,
        '{"data": []}': "no_records",
        **{
            '{"data": [{"csat": 1}]}' + suffix: "not_a_json_object"
            for suffix in JSON_SUFFIXES
        },
        **dict.fromkeys(
            [None, "", '{"data": [{"csat": 4}', '[{"csat": 4}]'], "not_a_json_object"
        ),
        **dict.fromkeys(
            ["{}", '{"data": {"csat": 4}}', '{"data": [{}, null]}'],
            "not_a_list_of_records",
        ),
        **dict.fromkeys(
            ['{"data": [4, {"csat": 4}]}', '{"data": [{}, [], {}]}'],
            "not_a_list_of_records",
        ),
    }
    requests_df = create_dataframe(
        spark,
        "drift_requests",
        [{"request_id": n, "body": body} for n, body in enumerate(expected)],
    )
    parsed_requests = (
        requests.parse_drift_requests(requests_df, ["csat"])
        .orderBy("request_id")
        .collect()
    )
    assert {
        body: row.refusal for body, row in zip(expected, parsed_requests, strict=True)
    } == expected


def test_derived_features_are_recomputed_from_edited_inputs(spark, small):
    base_payload = {
        "anciennete_mois": 0,
        "sieges_souscrits": "8",
        "utilisateurs_actifs": 12,
        "fonctionnalites_utilisees": 4,
        "derniere_connexion_jours": 45,
        "inactif_30j": 0,
        **{"plan_str": 0, "plan_pro": False, "plan_bus": True, "plan_ent": 1},
    }
    overrides = [
        {},
        {},
        {"sieges_souscrits": 0, "anciennete_mois": 99, "plan_str": 1},
        {"plan_ent": None},
    ]
    request_rows = [
        {"request_id": max(n, 1), "body": json.dumps({"data": base_payload | override})}
        for n, override in enumerate(overrides)
    ]
    request_rows += [
        {"request_id": 9, "body": request_rows[0]["body"] + suffix}
        for suffix in JSON_SUFFIXES
    ]
    recomputed_df = requests.recompute_features(
        create_dataframe(spark, "score_requests", request_rows),
        ingestion.read_clean_catalog(spark, small),
    )
    assert sorted(recomputed_df.collect()) == [
        (1, "BUS", 1, 8, 100, 312, 1.5, 0.12, 1, "RECENT"),
        (2, "STR", 36, 0, None, 0, 0.04, 0.4, 1, "ANCIEN"),
    ]


def test_account_scores_match_reference_tree_predictions(spark, small, saved):
    expected = []
    for row in as_dicts(ingestion.gold_accounts(spark, small)):
        probability = 1 / (
            1 + math.exp(-brute_force.predict_raw(saved["churn", "boosted"], row))
        )
        lifetime_value = brute_force.predict_raw(saved["clv", "boosted"], row)
        scores = {
            "probability": round(probability, 2),
            "alert": probability >= 0.4,
            "lifetime_value_eur": round(lifetime_value, 2),
        }
        expected.append({KEY: row[KEY], **scores})
    assert_same_rows(queries.score_accounts(spark, small), expected)


def test_contributions_are_shapley_values(spark, small, saved):
    trees = saved["churn", "boosted"]
    actual = as_dicts(queries.tree_contributions(spark, small))
    rows = [
        row
        for row in read_table_rows(small, "saved_extracts")
        if row["file_name"].endswith("_test.csv")
    ]
    assert len(actual) == len(rows) * len(brute_force.get_tree_features(trees))
    for index, row in enumerate(sorted(rows, key=lambda row: None not in row.values())):
        contributions = {
            record["feature"]: record["contribution"]
            for record in actual
            if record["row_id"] == row["row_id"]
        }
        assert sum(contributions.values()) + actual[0]["base_value"] == pytest.approx(
            brute_force.predict_raw(trees, row)
        )
        if index < 10:
            assert contributions == pytest.approx(
                brute_force.compute_shapley_values(trees, row), abs=1e-12
            )


def test_features_are_ranked_by_mean_absolute_contribution(spark, small, saved):
    accounts_df = ingestion.gold_accounts(spark, small).filter("jeu = 'TEST'")
    shapley_values = [
        brute_force.compute_shapley_values(saved["churn", "compact"], row)
        for row in as_dicts(accounts_df)
    ]
    means = {
        name: float(np.mean([abs(row[name]) for row in shapley_values]))
        for name in shapley_values[0]
    }
    total = sum(means.values())
    expected = [
        {
            "feature": name,
            "mean_abs_contribution": means[name],
            "share": means[name] / total,
            "rank": rank,
        }
        for rank, name in enumerate(
            sorted(means, key=lambda name: (-means[name], name)), start=1
        )
    ]
    actual = as_dicts(queries.global_contributions(spark, small))
    assert len(actual) == sum(
        len(brute_force.get_tree_features(trees)) for trees in saved.values()
    )
    assert_same_rows(
        only([row for row in actual if row["model"] == "compact"], expected[0]),
        expected,
    )


def test_alert_reasons_are_top_positive_contributions(spark, small, saved):
    trees, expected = saved["churn", "boosted"], []
    for row in as_dicts(ingestion.gold_accounts(spark, small)):
        if 1 / (1 + math.exp(-brute_force.predict_raw(trees, row))) >= 0.4:
            top_contributions = sorted(
                brute_force.compute_shapley_values(trees, row).items(),
                key=lambda item: -item[1],
            )[:3]
            expected += [
                {
                    KEY: row[KEY],
                    "rank": rank,
                    "feature": name,
                    "contribution": contribution,
                }
                | {"value": None if row[name] is None else float(row[name])}
                for rank, (name, contribution) in enumerate(top_contributions, start=1)
                if contribution > 0
            ]
    assert_same_rows(queries.alert_reasons(spark, small), expected)
