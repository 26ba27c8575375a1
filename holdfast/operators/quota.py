"""Sliding-window rate limiting over a call log.

Input rows have `call_id`, `instant` (a timestamp in microseconds), `quota` and the `group_by` columns that
identify calls sharing a quota. Time is bucketed into slots one window long, so a call's window overlaps only
its own slot and the previous one. Calls are partitioned by slot, never by caller alone, and skewed slots are salted.

Acceptance is sequential because it depends on which earlier calls were accepted. That only matters where
two adjacent slots together exceed the quota, so only runs of such slots (identified by `stretch`) are replayed.
Their per-timestamp counts are collected into sorted arrays in parallel, then processed in one streaming pass.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import to_columns
from holdfast.sources.storage import checkpoint_df

MICROS_PER_SECOND = 1_000_000
ROWS_PER_TASK = 2_000_000

# Sort order for events with the same timestamp: quota is released, calls request it, accepted calls consume it,
# and calls ranked too late within the timestamp to be accepted come last.
_RELEASE, _CALL, _TAKE, _HOPELESS_CALL = range(4)


def _time_slot_expr(window_us: int) -> str:
    return f"(instant - pmod(instant, {window_us})) div {window_us} AS slot"


def _count_calls_per_instant(
    calls_df: DataFrame, group_by: Sequence[str], window_us: int
) -> DataFrame:
    return (
        calls_df.groupBy(*group_by, "quota", "instant")
        .agg(*to_columns(n="count(*)"))
        .selectExpr("*", _time_slot_expr(window_us))
    )


def _build_window_events(
    counts_df: DataFrame, group_by: Sequence[str], window_us: int
) -> DataFrame:
    """Expand each per-timestamp count into a window entry event and an exit event one slot later."""
    stack_expr = f"stack(2, slot, instant, {_TAKE}, n, slot + 1, instant + {window_us}, {_RELEASE}, -n)"
    return counts_df.selectExpr(
        *group_by, "quota", f"{stack_expr} AS (slot, instant, kind, change)"
    )


def compute_window_demand(
    calls_df: DataFrame, group_by: Sequence[str], window_s: int
) -> DataFrame:
    """Count the calls at each timestamp (`n`) and in its trailing window (`demand`), including rejected calls."""
    window_us = window_s * MICROS_PER_SECOND
    slot_partition = f"PARTITION BY {', '.join(group_by)}, slot"
    demand_expr = f"sum(change) OVER ({slot_partition} ORDER BY instant) - sum(least(change, 0)) OVER ({slot_partition})"
    events_df = _build_window_events(
        _count_calls_per_instant(calls_df, group_by, window_us), group_by, window_us
    )
    return events_df.selectExpr(
        *group_by, "quota", "instant", "change AS n", f"{demand_expr} AS demand"
    ).filter("n > 0")


def _simulate_rate_limit(
    timestamps: np.ndarray, counts: np.ndarray, quota: int, window_us: int
) -> np.ndarray:
    """Return the timestamp of each accepted call. Each iteration assigns every quota unit to its next eligible call."""
    call_offsets = np.append(0, counts.cumsum())
    quota_units = np.arange(quota)
    call_indices = quota_units
    timestamp_indices = [quota_units[:0]]
    while len(call_indices := call_indices[call_indices < call_offsets[-1]]):
        timestamp_indices.append(
            np.searchsorted(call_offsets, call_indices, side="right") - 1
        )
        first_eligible = call_offsets[
            np.searchsorted(timestamps, timestamps[timestamp_indices[-1]] + window_us)
        ]
        queue_positions = quota_units[: len(call_indices)]
        call_indices = (
            np.maximum.accumulate(
                np.maximum(first_eligible - queue_positions, call_indices[-1] + 1)
            )
            + queue_positions
        )
    return timestamps[np.concatenate(timestamp_indices)]


def _rate_limit_batches(
    batches: Iterable[pa.RecordBatch], window_us: int
) -> Iterator[pa.RecordBatch]:
    """Convert arrays of call counts, sorted by `stretch` and time, to the timestamps of accepted calls.

    The only state is the last `quota` accepted calls. They are within the limit, so replaying them restores it.
    """
    current_run_id, recent_accepted = None, None
    for batch in batches:
        accepted_per_row = []
        for run_id, quota, timestamp_counts in zip(
            batch["stretch"].to_pylist(), batch["quota"].to_pylist(), batch["ticks"]
        ):
            if run_id != current_run_id:
                current_run_id = run_id
                recent_accepted = np.empty(0, np.int64)
            timestamps, counts = (
                column.to_numpy() for column in timestamp_counts.values.flatten()
            )
            accepted = _simulate_rate_limit(
                np.append(recent_accepted, timestamps),
                np.append(np.ones_like(recent_accepted), counts),
                quota,
                window_us,
            )
            accepted_per_row.append(accepted[len(recent_accepted) :])
            recent_accepted = accepted[-quota:]
        yield batch.select(["stretch", "quota"]).append_column(
            "accepted", pa.array(accepted_per_row, pa.list_(pa.int64()))
        )


def _find_congested_slots(
    counts_df: DataFrame, group_by: Sequence[str], task_rows: int
) -> DataFrame:
    """Return slots where calls may be rejected, with a consecutive-run ID (`stretch`) and salt count (`lanes`)."""
    group_window = f"PARTITION BY {', '.join(group_by)} ORDER BY slot"
    # These window partitions have one row per slot, so their size is bounded by the log's time range.
    run_id_expr = f"struct({', '.join(group_by)}, slot - row_number() OVER ({group_window}) AS number)"
    return (
        counts_df.groupBy(*group_by, "quota", "slot")
        .agg(*to_columns(calls="sum(n)"))
        .selectExpr("*", f"sum(calls) OVER ({group_window} RANGE 1 PRECEDING) AS near")
        .filter("near > quota")
        .selectExpr(
            *group_by,
            "slot",
            f"{run_id_expr} AS stretch",
            f"ceil(calls / {task_rows}) AS lanes",
        )
    )


def _count_accepted_calls(
    counts_df: DataFrame,
    congested_df: DataFrame,
    group_by: Sequence[str],
    window_us: int,
) -> DataFrame:
    """Count the accepted calls at each timestamp."""
    join_keys = [*group_by, "slot"]
    # Replay each run from the preceding slot, whose calls are all accepted and may still count against the quota.
    preceding_slots_df = congested_df.groupBy(*group_by, "stretch").agg(
        *to_columns(slot="min(slot) - 1", lanes="1L")
    )
    replay_slots_df = congested_df.unionByName(preceding_slots_df)
    # Split skewed slots into one-second chunks, which caps each array at one million timestamps.
    chunks_df = (
        counts_df.join(replay_slots_df, join_keys)
        .groupBy(
            "stretch",
            "quota",
            "slot",
            *to_columns(piece=f"if(lanes > 1, instant div {MICROS_PER_SECOND}, 0)"),
        )
        .agg(*to_columns(ticks="sort_array(collect_list(struct(instant, n)))"))
        .repartition("stretch")
        .sortWithinPartitions("stretch", "slot", "piece")
    )
    schema = (
        f"{chunks_df.select('stretch', 'quota').schema.toDDL()}, accepted array<bigint>"
    )
    replayed_df = chunks_df.mapInArrow(
        lambda batches: _rate_limit_batches(batches, window_us), schema
    )
    accepted_df = _count_calls_per_instant(
        replayed_df.selectExpr("stretch.*", "quota", "explode(accepted) AS instant"),
        group_by,
        window_us,
    )
    return counts_df.join(replay_slots_df, join_keys, "left_anti").unionByName(
        accepted_df
    )


def _salt_skewed_slots(
    events_df: DataFrame,
    counts_df: DataFrame,
    congested_df: DataFrame,
    group_by: Sequence[str],
    task_rows: int,
) -> DataFrame:
    """Salt the calls in skewed slots and replicate each slot's quota changes to every salt bucket (`lane`).

    A slot has at most 2 * `quota` changes. Calls with the same timestamp share a bucket, except those at a
    skewed timestamp that are certain to be rejected. Each broadcast table has at most one row per `task_rows` calls.
    """
    slot_keys = [*group_by, "slot"]
    timestamp_keys = [*group_by, "instant"]
    skewed_slots_df = congested_df.filter("lanes > 1").select(*slot_keys, "lanes")
    skewed_timestamps_df = counts_df.filter(f"n > {task_rows}")
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(timestamp_keys)} ORDER BY call_id)"
    )
    cutoffs_df = (
        events_df.filter(f"kind = {_CALL}")
        .join(F.broadcast(skewed_timestamps_df), timestamp_keys, "left_semi")
        .selectExpr(*timestamp_keys, "call_id", f"{rank_expr} AS place")
        .filter(f"place <= {counts_df.selectExpr('max(quota)').first()[0]}")
        .groupBy(*timestamp_keys)
        .agg(*to_columns(last_hope="max(call_id)"))
    )
    salt_expr = (
        f"pmod(xxhash64(instant, if(kind = {_HOPELESS_CALL}, call_id, NULL)), lanes)"
    )
    return (
        events_df.join(F.broadcast(cutoffs_df), timestamp_keys, "left")
        .withColumn("kind", F.expr(f"if(call_id > last_hope, {_HOPELESS_CALL}, kind)"))
        .join(F.broadcast(skewed_slots_df), slot_keys, "left")
        .selectExpr(
            "*",
            f"explode_outer(if(call_id IS NULL, sequence(0, lanes - 1), array({salt_expr}))) AS lane",
        )
    )


def apply_rate_limit(
    calls_df: DataFrame,
    group_by: Sequence[str],
    window_s: int,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add `accepted`, `remaining` and `retry_after_s` to deduplicated calls, processed in (`instant`, `call_id`) order.

    A call is accepted if fewer than `quota` calls were accepted less than `window_s` seconds before it.
    """
    window_us = window_s * MICROS_PER_SECOND
    calls_df = checkpoint_df(calls_df)
    counts_df = checkpoint_df(_count_calls_per_instant(calls_df, group_by, window_us))
    congested_df = checkpoint_df(_find_congested_slots(counts_df, group_by, task_rows))
    quota_events_df = _build_window_events(
        _count_accepted_calls(counts_df, congested_df, group_by, window_us),
        group_by,
        window_us,
    )
    call_events_df = calls_df.selectExpr(
        "*", _time_slot_expr(window_us), f"{_CALL} AS kind", "0L AS change"
    )
    events_df = call_events_df.unionByName(quota_events_df, allowMissingColumns=True)
    partition_keys = [*group_by, "slot"]
    if not congested_df.filter("lanes > 1").isEmpty():
        events_df = _salt_skewed_slots(
            events_df, counts_df, congested_df, group_by, task_rows
        )
        partition_keys = [*partition_keys, "lane"]

    partition_clause = f"PARTITION BY {', '.join(partition_keys)}"
    forward_window = (
        f"{partition_clause} ORDER BY instant, kind, call_id ROWS UNBOUNDED PRECEDING"
    )
    backward_window = (
        f"{partition_clause} ORDER BY instant DESC, kind DESC ROWS UNBOUNDED PRECEDING"
    )
    used_quota_expr = f"sum(change) OVER ({forward_window}) - sum(least(change, 0)) OVER ({partition_clause})"
    queue_position_expr = f"row_number() OVER ({forward_window}) - rank() OVER ({partition_clause} ORDER BY instant, kind)"
    next_release_expr = f"""coalesce(min(if(kind = {_RELEASE}, instant, NULL)) OVER ({backward_window}),
                                min(if(kind = {_TAKE}, instant + {window_us}, NULL)) OVER ({partition_clause}))"""
    return (
        events_df.selectExpr(
            "*",
            f"quota - ({used_quota_expr}) - ({queue_position_expr}) AS free",
            f"{next_release_expr} - instant AS wait",
        )
        .filter("call_id IS NOT NULL")
        .selectExpr(
            *calls_df.columns,
            "free > 0 AS accepted",
            "if(free > 0, int(free - 1), NULL) AS remaining",
            f"if(free > 0, NULL, int(greatest(1, rint(wait / {MICROS_PER_SECOND})))) AS retry_after_s",
        )
    )
