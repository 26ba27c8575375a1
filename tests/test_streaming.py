"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from holdfast.operators.dedup import last_per_key
from holdfast.queries import streams
from holdfast.queries.scoring import load_saved_models
from holdfast.schema import REDUCED_FEATURES
from holdfast.sources.storage import create_local_df
from holdfast.sources.tables import read_table, read_table_stream
from holdfast.streaming import drift, quota, scores
from holdfast.streaming.sinks import DailyLog, KeyedTable, build_event_time_exprs
from tests import brute_force
from tests.samples import STRICT_QUOTA_POLICY, generate_call_log
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    only,
    get_physical_plan,
    run_reference_sql,
    read_table_rows,
    unique,
)


def delete_last_commit(stream_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch is written, so the next run replays it."""
    [commits_dir] = Path(stream_dir).rglob("commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in f"{last_batch_id}", f".{last_batch_id}.crc":
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, tmp_path, root):
    """Return a helper that writes rows in batches, running the job and forcing a replay after each one."""

    def run_with_replays(table_name, rows, job, parts=3):
        table_dir = tmp_path / f"{table_name}.parquet"
        table_dir.mkdir()
        for part in range(parts):
            batch_rows = rows[
                len(rows) * part // parts : len(rows) * (part + 1) // parts
            ]
            pq.write_table(
                create_arrow_table(table_name, batch_rows),
                table_dir / f"{part}.parquet",
            )
            job(read_table_stream(spark, str(tmp_path), table_name, files_per_batch=1))
            delete_last_commit(root)
            job(read_table_stream(spark, str(tmp_path), table_name, files_per_batch=1))

    return run_with_replays


def shuffle_with_duplicates(rows):
    """Return the rows in random order with every tenth row duplicated."""
    rows = rows + rows[::10]
    return random.Random(1).sample(rows, len(rows))


def get_expected_file_outcomes(files):
    return [
        {
            "file_name": file["file_name"],
            "feed": file["feed"],
            "loaded": rows is not None,
        }
        | {"rows_stored": len(rows or []), "last_line": len(rows) + 1 if rows else None}
        for file, rows in zip(files, map(brute_force.bronze_rows, files))
    ]


def get_expected_call_outcomes(calls, *limits):
    late_ids = {
        call["call_id"]
        for call in calls
        if call["logged_at"] - call["called_at"] > timedelta(minutes=10)
    }
    groups = (
        [call for call in calls if (call["call_id"] in late_ids) == is_late]
        for is_late in (False, True)
    )
    on_time_decisions, late_decisions = (
        brute_force.compute_quota_decisions(group, *limits) for group in groups
    )
    outcomes = [
        row | {"outcome": "accepted" if row["accepted"] else "refused"}
        for row in on_time_decisions
    ]
    outcomes += [row | {"outcome": "late", "remaining": None} for row in late_decisions]
    return only(outcomes, ["call_id", "caller", "budget", "outcome", "remaining"])


def test_latest_scores_ignore_arrival_order(spark, small, deliver, root):
    rows = shuffle_with_duplicates(read_table_rows(small, "served_scores"))
    deliver(
        "served_scores", rows, lambda stream: scores.upsert_latest_scores(stream, root)
    )
    assert_same_rows(
        scores.read_latest_scores(spark, root),
        run_reference_sql(small, "stream_latest_scores"),
    )


def latest_version(rows):
    return last_per_key(rows, "key", ["version"])


def test_small_upsert_avoids_full_keyed_table_rewrite(spark, root):
    table = KeyedTable(root, "key bigint, version int", "key", latest_version)
    table.upsert(spark.range(32_000).selectExpr("id AS key", "0 AS version"), 0)
    table.upsert(spark.range(10).selectExpr("id AS key", "1 AS version"), 1)
    assert spark.read.parquet(f"{root}/part-1").count() < 1200
    assert table.read(spark).selectExpr("count(*)", "sum(version)").first() == (
        32_000,
        10,
    )


def test_small_batch_key_lookup_pushes_down_minute_filter(spark, root):
    log = DailyLog(root, "id bigint")
    event_time_expr = "TIMESTAMP_NTZ '2025-03-09 00:00:00' + INTERVAL 1 SECOND * id"
    events_df = spark.range(100_000).selectExpr(
        "id", *build_event_time_exprs(event_time_expr)
    )
    log.append(events_df, 0)
    keys_df = log.earlier_keys("id", events_df.filter("id IN (9000, 90000)"), 1)
    assert sorted(row.id for row in keys_df.collect()) == [
        *range(9000, 9060),
        *range(90_000, 90_060),
    ]
    assert "EqualTo(minute,150)" in get_physical_plan(keys_df)


def test_keyed_table_stays_consistent_across_compactions_and_replays(spark, root):
    table = KeyedTable(root, "key int, version int", "key", latest_version, buckets=2)
    assert table.read(spark).collect() == []
    expected = {}
    for batch_id in 0, 1, 2, 2, 3, 4, 4, 5:
        changes = {-1: batch_id, batch_id: batch_id}
        table.upsert(create_local_df(spark, changes.items(), table.schema), batch_id)
        expected |= changes
        assert sorted(table.read(spark).collect()) == sorted(expected.items())


def test_scoring_stream_writes_one_response_per_request(spark, small, deliver, root):
    request_rows, models = read_table_rows(small, "score_requests"), load_saved_models(
        spark, small
    )
    # Add synthetic malformed bodies: trailing text after the JSON, and a nested object with a duplicate key.
    body = next(row["body"] for row in request_rows if '"csat"' in (row["body"] or ""))
    malformed_bodies = [
        body + ',"x":1',
        body + ',"complete":true} garbage',
        body.replace('"csat"', '"csat":{"a":1,"a":2},"old"'),
    ]
    request_rows += [
        request_rows[0] | {"request_id": -index, "body": text}
        for index, text in enumerate(malformed_bodies, start=1)
    ]
    deliver(
        "score_requests",
        shuffle_with_duplicates(request_rows),
        lambda stream: scores.start_scoring_stream(stream, models, root),
    )
    trees_by_model = brute_force.group_trees_by_model(
        read_table_rows(small, "saved_trees")
    )
    actual_df = scores.read_responses(spark, root)
    expected = [
        brute_force.score_request(row, trees_by_model)
        for row in unique(request_rows, "request_id")
    ]
    assert_same_rows(actual_df, only(expected, actual_df.columns))


def test_late_requests_update_daily_drift(spark, medium, deliver, root):
    request_rows = read_table_rows(medium, "score_requests")
    extracts_df = read_table(spark, medium, "saved_extracts")
    deliver(
        "score_requests",
        shuffle_with_duplicates(request_rows),
        lambda stream: drift.monitor_drift(stream, extracts_df, root),
        parts=2,
    )
    baseline = brute_force.select_train_extract(
        read_table_rows(medium, "saved_extracts")
    )
    records_by_day = {}
    for request in unique(request_rows, "request_id"):
        if isinstance(
            data := brute_force.parse_json_object(request["body"]).get("data"), dict
        ):
            records_by_day.setdefault(request["received_at"].date(), []).append(
                brute_force.parse_numeric_record(data)
            )
    expected = [
        {"day": day, "column_name": name, "n_current": len(current)}
        | brute_force.compute_psi(brute_force.column(baseline, name), current)
        for day, records in records_by_day.items()
        for name in REDUCED_FEATURES
        if (current := brute_force.column(records, name))
    ]
    actual_df = drift.read_daily_drift(spark, root)
    assert_same_rows(actual_df, only(expected, actual_df.columns))


def test_quota_state_persists_across_batches(spark, deliver, tmp_path, root):
    calls = sorted(generate_call_log(2, 1200), key=lambda call: call["logged_at"])
    calls_with_late_duplicates = calls + calls[::50]
    deliver(
        "service_calls",
        calls_with_late_duplicates,
        lambda stream: quota.start_quota_stream(
            stream, root, policy=STRICT_QUOTA_POLICY
        ),
        parts=4,
    )
    expected = get_expected_call_outcomes(
        calls, STRICT_QUOTA_POLICY.default_limit, STRICT_QUOTA_POLICY.predict_limit
    )
    assert 0 < quota.read_decisions(spark, root).count() < len(expected)
    for _ in range(2):
        quota.finalize_decisions(spark, root)
        delete_last_commit(root)
        quota.start_quota_stream(
            read_table_stream(spark, str(tmp_path), "service_calls"),
            root,
            policy=STRICT_QUOTA_POLICY,
        )
        assert_same_rows(
            spark.read.parquet(f"{root}/decisions").select(*expected[0]), expected
        )


def test_quota_stream_emits_decision_for_every_call(spark, small):
    assert_same_rows(
        streams.stream_call_quota(spark, small),
        get_expected_call_outcomes(read_table_rows(small, "service_calls")),
    )
