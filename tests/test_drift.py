"""Tests for drift metrics against brute-force reference implementations."""

import numpy as np
import pytest

from holdfast.operators import drift
from holdfast.plans import monitoring
from holdfast.plans.monitoring import ACCOUNT_COLUMNS, EXTRACT_COLUMNS
from holdfast.queries import monitoring as queries
from holdfast.sources.extracts import find_train_file
from holdfast.sources.storage import create_local_df
from holdfast.sources.tables import read_table
from tests import brute_force
from tests.brute_force import column
from tests.support import as_dicts, assert_same_rows, only, read_table_rows


@pytest.fixture(scope="module")
def extracts(medium):
    return read_table_rows(medium, "saved_extracts")


def test_drift_report_matches_reference_for_all_binning_strategies(spark):
    rng = np.random.default_rng(1)
    baseline_values = {
        "constant": [3.0] * 80,
        "two_values": [0.0] * 70 + [9.0] * 10,
        "twelve": np.arange(80) % 12,
        "mostly_tied": [5.0] * 65 + list(range(15)),
        "smooth": rng.normal(5, 3, 80),
        "short": [1.5, 7.25, 4.0, np.nan, np.inf] + [None] * 75,
        "absent": [None] * 80,
    }
    current_values = [
        [3.0],
        range(12),
        range(13),
        rng.normal(5, 3, 9),
        rng.normal(6, 3, 37),
    ]
    current_values.append(rng.integers(0, 20, 300))
    columns = list(baseline_values)
    baseline = [dict(zip(columns, row)) for row in zip(*baseline_values.values())]
    samples = [
        [dict.fromkeys(columns, float(value)) for value in values]
        for values in current_values
    ] + [baseline]

    schema = ", ".join(f"{name} double" for name in columns)
    sample_rows = [(n, *row.values()) for n, rows in enumerate(samples) for row in rows]
    baseline_counts_df = monitoring.count_numeric_values(
        create_local_df(spark, [row.values() for row in baseline], schema), columns
    )
    current_counts_df = monitoring.count_numeric_values(
        create_local_df(spark, sample_rows, f"sample int, {schema}"),
        columns,
        ["sample"],
    )
    actual = as_dicts(
        drift.build_drift_report(baseline_counts_df, current_counts_df, ["sample"])
    )
    expected_reports = [
        brute_force.drift_report(baseline, rows, columns) for rows in samples
    ]
    assert_same_rows(
        actual,
        [
            row | {"sample": n}
            for n, report in enumerate(expected_reports)
            for row in report
        ],
    )
    self_comparison = [row for row in actual if row["sample"] == len(current_values)]
    assert {(row["ks"], row["psi"], row["p_value"]) for row in self_comparison} == {
        (0, 0, 1)
    }


def test_account_psi_matches_reference(spark, medium, extracts):
    baseline = brute_force.select_train_extract(extracts)
    accounts = read_table_rows(medium, "accounts")
    expected = [
        {"column_name": name}
        | brute_force.compute_psi(column(baseline, name), column(accounts, name))
        for name in ACCOUNT_COLUMNS
    ]
    assert_same_rows(queries.psi_drift(spark, medium), expected)


def test_drift_between_oldest_and_newest_extract(spark, medium, extracts):
    oldest, newest = (
        brute_force.select_train_extract(extracts, selector) for selector in (min, max)
    )
    expected = brute_force.drift_report(oldest, newest, EXTRACT_COLUMNS)
    assert_same_rows(queries.drift_between_files(spark, medium), expected)


def test_csv_files_are_compared_on_shared_numeric_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "id,load.avg,only_here,size\nx,1e2,1,1\ny,n/a,2,2\nz, 3.5 ,3,\n"
    )
    (tmp_path / "b.csv").write_text("size,id,load.avg\n1,x,100\n2,y,3.5\n")
    paths = str(tmp_path / "a.csv"), str(tmp_path / "b.csv")
    report_df = monitoring.compare_csv_files(spark, *paths).select(
        "column_name", "n_reference", "ks", "psi", "rank"
    )
    assert sorted(report_df.collect()) == [
        ("load.avg", 2, 0, 0, 1),
        ("size", 2, 0, 0, 2),
    ]
    with pytest.raises(ValueError, match="only_here"):
        monitoring.compare_csv_files(spark, *paths, ["only_here"])


def test_drift_requests_produce_reports_and_responses(spark, medium, extracts, root):
    baseline = brute_force.select_train_extract(extracts)
    drift_requests = read_table_rows(medium, "drift_requests")
    records_by_request = {
        request["request_id"]: brute_force.parse_posted_records(request["body"])
        for request in drift_requests
    }
    expected = [
        row | {"request_id": request_id}
        for request_id, current in records_by_request.items()
        for row in brute_force.drift_report(baseline, current, EXTRACT_COLUMNS)
    ]
    tables = read_table(spark, medium, "drift_requests"), read_table(
        spark, medium, "saved_extracts"
    )
    actual_df = monitoring.process_drift_requests(*tables, root)
    assert_same_rows(actual_df, only(expected, actual_df.columns))
    responses = spark.read.parquet(f"{root}/responses").collect()
    assert {row.request_id: row.records or 0 for row in responses} == {
        key: len(rows) for key, rows in records_by_request.items()
    }
    assert all(bool(row.refusal) != bool(row.records) for row in responses)
    assert all(
        row.baseline_file.endswith(baseline[0]["file_name"]) for row in responses
    )
    assert all(
        metrics.psi == round(metrics.psi, 2)
        for row in responses
        for metrics in row.columns or []
    )


def test_approximate_ks_statistic_is_within_tolerance(spark, medium, extracts):
    accounts = read_table_rows(medium, "accounts")
    actual = queries.approx_ks_drift(spark, medium).collect()
    train_rows = [row for row in extracts if row["file_name"].endswith("_train.csv")]
    train_files = {
        (row["folder"], row["saved_on"], row["file_name"]) for row in train_rows
    }
    assert len(actual) == len(train_files) * len(ACCOUNT_COLUMNS)
    for row in actual:
        file_rows = [
            record
            for record in extracts
            if (record["folder"], record["saved_on"], record["file_name"]) == row[:3]
        ]
        baseline = column(file_rows, row.column_name)
        current = column(accounts, row.column_name)
        assert (row.n_reference, row.n_current) == (len(baseline), len(current))
        assert row.ks == pytest.approx(brute_force.ks(baseline, current), abs=0.005)


def test_find_train_file_raises_without_training_extract(spark, small):
    with pytest.raises(LookupError):
        find_train_file(
            read_table(spark, small, "saved_extracts").filter(
                "NOT endswith(file_name, '_train.csv')"
            )
        )
