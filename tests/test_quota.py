"""Tests for rate limiting against a sequential reference implementation."""

from datetime import datetime, timedelta

import pytest

from holdfast.operators import quota
from holdfast.plans import access
from holdfast.queries.monitoring import call_quota
from tests import brute_force
from tests.samples import STRICT_QUOTA_POLICY, generate_call_log
from tests.support import assert_same_rows, create_dataframe, read_table_rows


def test_call_quota_matches_reference(spark, medium):
    assert_same_rows(
        call_quota(spark, medium),
        brute_force.compute_quota_decisions(read_table_rows(medium, "service_calls")),
    )


@pytest.mark.parametrize(
    "task_rows", [15, quota.ROWS_PER_TASK], ids=["many lanes", "one lane"]
)
def test_rate_limit_matches_reference_under_sustained_overload(spark, task_rows):
    calls = generate_call_log(1, 1500)
    burst_calls = [call for call in calls[::150] for _ in range(40)]
    calls += [
        call | {"call_id": -index} for index, call in enumerate(burst_calls, start=1)
    ]
    expected = brute_force.compute_quota_decisions(
        calls, STRICT_QUOTA_POLICY.default_limit, STRICT_QUOTA_POLICY.predict_limit
    )
    actual_df = quota.apply_rate_limit(
        access.assign_call_budgets(
            create_dataframe(spark, "service_calls", calls), STRICT_QUOTA_POLICY
        ),
        access.BUDGET_KEYS,
        60,
        task_rows,
    )
    assert_same_rows(actual_df.select(*expected[0]), expected)


def test_job_count_does_not_grow_with_overload_duration(spark):
    def count_spark_jobs(minutes):
        calls_df = spark.range(minutes * 10).selectExpr(
            "id call_id", "0 key", "3 quota", "id * 6000000 instant"
        )
        spark.sparkContext.setJobGroup(f"quota-{minutes}", "")
        assert (
            quota.apply_rate_limit(calls_df, ["key"], 60, task_rows=15)
            .filter("accepted")
            .count()
            == 3 * minutes
        )
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"quota-{minutes}")
        )

    # Adaptive query execution may convert a few more joins to broadcast joins.
    assert count_spark_jobs(2000) <= count_spark_jobs(3) + 3


def test_call_rate_audit_counts_tied_timestamps_and_excludes_window_start(spark):
    start = datetime(2025, 3, 9, 2, 30, 30, 123456)
    calls = [
        {
            "call_id": index,
            "endpoint": "/",
            "called_at": start + timedelta(seconds=seconds),
        }
        for index, seconds in enumerate([0, 0, 30, 60, 60, 60, 90])
    ]
    peak_at = start + timedelta(seconds=60)
    audit_df = access.audit_call_rates(
        create_dataframe(spark, "service_calls", calls), STRICT_QUOTA_POLICY
    )
    assert audit_df.collect() == [("unknown", "default", 7, 4, peak_at, 4)]
