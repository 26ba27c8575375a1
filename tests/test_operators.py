"""Tests for general-purpose operators against NumPy, using skewed and degenerate groups."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from holdfast.operators import classification, ordering, regression
from holdfast.operators.joins import broadcast_if_small
from holdfast.operators.quantiles import with_cumulative_counts, compute_quartiles
from holdfast.operators.reshape import value_counts
from holdfast.sources.storage import create_local_df
from tests.support import as_dicts, assert_same_rows, get_physical_plan

GROUP_COLUMNS = ["column_name"]


def create_long_dataframe(spark, groups):
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    return create_local_df(spark, rows, "column_name string, value double")


def index_by_column_name(df):
    return {row["column_name"]: row for row in as_dicts(df)}


@pytest.fixture
def skewed():
    rng = np.random.default_rng(1)
    groups = rng.choice(list("abcde"), 3000, p=[0.02, 0.7, 0.001, 0.179, 0.1])
    return pd.DataFrame(
        {"g": groups, "at": np.arange(3000), "x": rng.integers(-50, 500, 3000)}
    )


@pytest.mark.parametrize("slice_rows", [ordering.SLICE_ROWS, 400, 7])
def test_running_aggregates_span_slice_boundaries(
    spark, skewed, monkeypatch, slice_rows
):
    monkeypatch.setattr(ordering, "SLICE_ROWS", slice_rows)
    df = spark.createDataFrame(skewed.sample(frac=1, random_state=1))
    groups = skewed.groupby("g")["x"]
    totals_pdf = (
        ordering.with_running_totals(df, ["g"], ["at"], ["x"]).orderBy("at").toPandas()
    )
    assert totals_pdf["running_x"].tolist() == groups.cumsum().tolist()
    assert totals_pdf["total_x"].tolist() == groups.transform("sum").tolist()
    maxima_pdf = (
        ordering.with_preceding_max(df, ["g"], ["at"], "x").orderBy("at").toPandas()
    )
    np.testing.assert_array_equal(
        maxima_pdf["earlier_maximum"], groups.transform(lambda x: x.cummax().shift())
    )


def test_running_totals_shuffle_once_and_split_skewed_group_across_partitions(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 50)
    totals_df = ordering.with_running_totals(
        spark.createDataFrame(skewed), ["g"], ["-at"], ["x"]
    )
    # The physical plan lists the main input before the broadcast summaries, so this counts only its exchanges.
    assert (
        get_physical_plan(totals_df).partition("BroadcastExchange")[0].count("Exchange")
        == 1
    )
    assert (
        max(
            totals_df.withColumn("task", F.spark_partition_id())
            .toPandas()["task"]
            .value_counts()
        )
        < 1000
    )


def test_positions_have_no_gaps(spark, skewed):
    ranked_pdf = (
        ordering.with_position(spark.createDataFrame(skewed), [F.desc("g"), "at"])
        .orderBy("position")
        .toPandas()
    )
    assert ranked_pdf["position"].tolist() == list(range(1, 3001))
    assert (
        ranked_pdf["at"].tolist()
        == skewed.sort_values(["g", "at"], ascending=[False, True])["at"].tolist()
    )


def test_quartiles_use_linear_interpolation(spark):
    rng = np.random.default_rng(2)
    groups = {f"n{size}": rng.normal(size=size) for size in (1, 2, 3, 4, 5, 1002)} | {
        "ties": [1] * 90 + [2] * 30
    }
    actual = index_by_column_name(
        compute_quartiles(
            with_cumulative_counts(
                value_counts(create_long_dataframe(spark, groups)), GROUP_COLUMNS
            ),
            GROUP_COLUMNS,
        )
    )
    for name, values in groups.items():
        assert [actual[name][q] for q in ("q1", "median", "q3")] == pytest.approx(
            np.quantile(values, [0.25, 0.5, 0.75])
        )


def test_approximate_ranking_falls_back_for_tightly_clustered_scores(spark):
    rng = np.random.default_rng(5)
    labels = (rng.random(8000) < 0.2).astype(float)
    signal = labels + rng.normal(size=len(labels))
    scores = {
        "spread": 1 / (1 + np.exp(-signal)),
        "bunched": 0.5 + signal * 1e-7,
        "unbounded": 100 + signal,
    }
    model_pdfs = [
        pd.DataFrame({"model": name, "actual": labels, "predicted": values})
        for name, values in scores.items()
    ]
    model_pdfs.append(
        pd.DataFrame({"model": "one class", "actual": 1.0, "predicted": [0.2, 0.7]})
    )
    predictions_df = spark.createDataFrame(pd.concat(model_pdfs))
    exact_df = classification.ranking(predictions_df, ["model"])
    assert_same_rows(
        classification.approximate_ranking_metrics(predictions_df, ["model"]),
        exact_df,
        tolerance=0.005,
    )
    assert exact_df.where("model = 'one class'").first()[1:] == (2, 0, None, None)


def test_regression_metrics_handle_constant_zero_target(spark):
    rows = [("a", 0.0, 1.0), ("a", 0.0, -1.0)]
    predictions_df = create_local_df(
        spark, rows, "model string, actual double, predicted double"
    )
    assert regression.compute_regression_metrics(predictions_df, ["model"]).first() == (
        "a",
        2,
        None,
        1.0,
        1.0,
        100 * 2.0**52,
    )


def test_broadcast_if_small_respects_size_limit(spark):
    large_df = spark.range(10**9)
    small_df = spark.range(10**7).where("id < 100")
    assert "Broadcast" in get_physical_plan(
        large_df.join(broadcast_if_small(small_df), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        large_df.join(broadcast_if_small(small_df, limit_bytes=100), "id")
    )
