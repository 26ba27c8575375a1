"""Apply rate limits to a streaming access log that arrives in log-time order.

A call is late if it is logged more than `max_delay_s` after it was made. The latest log time minus
that delay therefore acts as a watermark: no on-time call before it can still arrive, so decisions for
those calls are final. Each batch carries over its pending calls and the accepted calls of the last
window, which are the only state the rate limiter needs. Both are passed to the batch operator as
ordinary rows, so a high-volume caller is distributed across tasks just as in batch mode.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.operators import quota
from holdfast.plans.access import (
    BUDGET_KEYS,
    SERVICE_POLICY,
    QuotaPolicy,
    assign_call_budgets,
    epoch_micros_expr,
)
from holdfast.schema import to_ddl
from holdfast.sources.files import glob_entries, write_text
from holdfast.sources.storage import stored
from holdfast.streaming.runner import run_micro_batches
from holdfast.streaming.sinks import (
    DailyLog,
    build_event_time_exprs,
    get_last_committed_batch,
    commit_batch,
)

MAX_DELAY_S = 600

_DECISION_TYPES = {
    "call_id": "bigint",
    "caller": "string",
    "budget": "string",
    "outcome": "string",
    "remaining": "int",
}
_CALL_COLUMNS = (
    "call_id",
    *BUDGET_KEYS,
    "quota",
    "instant",
    "horizon",
    "day",
    "minute",
)


def _get_decision_log(folder: str) -> DailyLog:
    return DailyLog(f"{folder}/decisions", to_ddl(_DECISION_TYPES))


def _verdicts_path(folder: str, batch_id: int) -> str:
    # Alternate between two directories so that a replay can still read the previous batch's output.
    return f"{folder}/verdicts-{batch_id % 2}"


def _merge_carryover_calls(calls_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Union new and carried-over calls. An out-of-order call behind the previous watermark becomes late."""
    carryover_df = previous_df.filter("carried").selectExpr(
        *_CALL_COLUMNS, "settled AS written"
    )
    return (
        calls_df.join(carryover_df, "call_id", "left_anti")
        .withColumn("reached", previous_df.selectExpr("max(horizon)").scalar())
        .selectExpr(
            "* EXCEPT (horizon, reached)", "greatest(horizon, reached) AS horizon"
        )
        .unionByName(carryover_df)
    )


def _compute_verdicts(calls_df: DataFrame, window_s: int) -> DataFrame:
    """Compute outcomes as if the log ended here, flagging final (`settled`) and carryover (`carried`) rows."""
    late_df = calls_df.filter("instant < horizon").selectExpr("*", "'late' AS outcome")
    accepted_in_window = f"outcome = 'accepted' AND instant > reached - {window_s * quota.MICROS_PER_SECOND}L"
    return (
        quota.apply_rate_limit(
            calls_df.filter("instant >= horizon"), BUDGET_KEYS, window_s
        )
        .selectExpr(
            *calls_df.columns,
            "if(accepted, 'accepted', 'refused') AS outcome",
            "remaining",
        )
        .unionByName(late_df, allowMissingColumns=True)
        .withColumn("reached", calls_df.selectExpr("max(horizon)").scalar())
        .selectExpr("*", "greatest(instant, horizon) < reached AS settled")
        .selectExpr("*", f"NOT settled OR ({accepted_in_window}) AS carried")
    )


def _append_decisions(folder: str, decisions_df: DataFrame, batch_id: int) -> None:
    _get_decision_log(folder).append(
        decisions_df.filter("NOT written").select(*_DECISION_TYPES, "day", "minute"),
        batch_id,
    )


def _process_batch(
    folder: str, policy: QuotaPolicy, batch: DataFrame, batch_id: int
) -> None:
    spark = batch.sparkSession
    decision_log = _get_decision_log(folder)
    if glob_entries(spark, f"{folder}/_closed"):
        if batch_id == get_last_committed_batch(spark, folder):
            # Spark replays a batch if its checkpoint commit is lost. This one was fully written before the log closed.
            return
        raise RuntimeError(
            f"the log under {folder} was closed, so it takes no more calls"
        )
    calls_df = assign_call_budgets(
        batch, policy, "horizon", "day", "minute", "false AS written"
    )
    calls_df = calls_df.join(
        decision_log.earlier_keys("call_id", batch, batch_id), "call_id", "left_anti"
    )
    if batch_id > 0:
        calls_df = _merge_carryover_calls(
            calls_df, spark.read.parquet(_verdicts_path(folder, batch_id - 1))
        )
    decisions_df = stored(
        _compute_verdicts(stored(calls_df, f"{folder}/incoming"), policy.window_s),
        _verdicts_path(folder, batch_id),
    )
    _append_decisions(folder, decisions_df.filter("settled"), batch_id)
    commit_batch(spark, folder, batch_id)


def start_quota_stream(
    access_log_df: DataFrame,
    folder: str,
    *,
    policy: QuotaPolicy = SERVICE_POLICY,
    max_delay_s: int = MAX_DELAY_S,
    every: str | None = None,
) -> StreamingQuery:
    """Write each call's outcome (`accepted`, `refused` or `late`) to the table under `folder` exactly once."""
    # `horizon` is a per-row watermark: the earliest on-time event time for any call logged at the same time or later.
    watermark_expr = (
        f"{epoch_micros_expr('logged_at')} - {max_delay_s * quota.MICROS_PER_SECOND}L"
    )
    calls_df = access_log_df.selectExpr(
        "*", f"{watermark_expr} AS horizon", *build_event_time_exprs("called_at")
    )
    return run_micro_batches(
        calls_df, partial(_process_batch, folder, policy), folder, every
    )


def finalize_decisions(spark: SparkSession, folder: str) -> None:
    """Mark a stopped stream's log as closed and flush its pending decisions. This operation is idempotent."""
    write_text(spark, f"{folder}/_closed", "")
    if (batch_id := get_last_committed_batch(spark, folder)) is not None:
        _append_decisions(
            folder, spark.read.parquet(_verdicts_path(folder, batch_id)), batch_id
        )


def read_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored decisions, which are final. After `finalize_decisions` they cover every call."""
    return _get_decision_log(folder).read(spark).select(*_DECISION_TYPES)
