"""Build padded batches from length buckets whose boundaries minimise padding.

Sequences are split at a maximum length, which bounds the size of the length histogram, and dynamic programming
over that histogram finds the optimal boundaries. A distributed sort numbers the sequences within each bucket,
and consecutive sequences are batched together. A bucket does not need to fit in a single task.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from holdfast.functions.sql import case_when, literal_list, to_columns
from holdfast.llm.batches import sizes_to_offsets
from holdfast.llm.corpus import DOC_ID
from holdfast.operators.ordering import with_position
from holdfast.sources.storage import scratch


@dataclass(frozen=True)
class BatchShape:
    """Limits on sequence length, number of buckets and tokens per batch (including padding)."""

    max_length: int = 2048
    buckets: int = 16
    token_budget: int = 65_536

    def __post_init__(self):
        if not (1 <= self.max_length <= self.token_budget and self.buckets >= 1):
            raise ValueError(
                "there must be a bucket, and the token budget must hold the longest sequence"
            )


def find_optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, max_buckets: int
) -> list[int]:
    """Return up to `max_buckets` padded lengths that minimise padding, given a histogram sorted by ascending length."""
    max_buckets = min(max_buckets, len(lengths))
    cumulative_counts = sizes_to_offsets(counts)
    # min_tokens[b, j] is the minimum padded size of the first j lengths using at most b buckets.
    min_tokens = np.full(
        (max_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2
    )
    min_tokens[:, 0] = 0
    last_bucket_start = np.zeros(min_tokens.shape, np.int64)
    for stop, length in enumerate(lengths, 1):
        costs = min_tokens[:-1, :stop] + length * (
            cumulative_counts[stop] - cumulative_counts[:stop]
        )
        min_tokens[1:, stop], last_bucket_start[1:, stop] = costs.min(
            axis=1
        ), costs.argmin(axis=1)
    boundaries, stop = [], len(lengths)
    while stop:
        boundaries.append(int(lengths[stop - 1]))
        stop = last_bucket_start[max_buckets - len(boundaries) + 1, stop]
    return boundaries[::-1]


def _split_into_segments(sequences: DataFrame, max_length: int) -> DataFrame:
    offsets_expr = f"posexplode(IF(size > 0, sequence(0L, size - 1, {max_length}L), array())) AS (segment, first_token)"
    segments = sequences.selectExpr("*", offsets_expr)
    return segments.selectExpr(
        "* EXCEPT (size)", f"least(size - first_token, {max_length}) AS n_tokens"
    )


def _assign_batches(segments: DataFrame, shape: BatchShape) -> DataFrame:
    with scratch(segments.sparkSession, "segments") as stage:
        # A unique row id lets the sort spread duplicate rows across tasks.
        with_row_ids = stage(
            segments.selectExpr("*", "monotonically_increasing_id() AS row")
        )
        histogram = (
            with_row_ids.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
        )
        lengths = histogram["n_tokens"].to_numpy()
        counts = histogram["count"].to_numpy()
        boundaries = find_optimal_boundaries(lengths, counts, shape.buckets) or [
            shape.max_length
        ]
        bucket_expr = case_when(
            (f"n_tokens <= {boundary}", str(index))
            for index, boundary in enumerate(boundaries)
        )
        bucketed = with_row_ids.selectExpr("*", f"{bucket_expr} AS bucket")
        ordered = with_position(
            bucketed, ["bucket", "doc_id", "segment", "n_tokens", "row"]
        )

    row_offsets = sizes_to_offsets(counts)[
        np.searchsorted(lengths, [0, *boundaries], side="right")
    ]
    batch_sizes = shape.token_budget // np.array(boundaries)
    batch_offsets = sizes_to_offsets(-(-np.diff(row_offsets) // batch_sizes))

    def lookup_by_bucket(values) -> str:
        return f"array({literal_list(map(int, values))})[bucket]"

    index_in_bucket = f"(position - 1 - {lookup_by_bucket(row_offsets)})"
    batch_columns = to_columns(
        padded_length=lookup_by_bucket(boundaries),
        batch_id=f"{lookup_by_bucket(batch_offsets)} + {index_in_bucket} DIV {lookup_by_bucket(batch_sizes)}",
        slot=f"int({index_in_bucket} % {lookup_by_bucket(batch_sizes)})",
    )
    return ordered.select(*segments.columns, "bucket", *batch_columns)


def plan_batches(
    token_counts: DataFrame, shape: BatchShape = BatchShape()
) -> DataFrame:
    """Assign every document's tokens to batch slots, given `doc_id` and `n_tokens` columns.

    Long documents are split into segments of `max_length` tokens plus a remainder; nothing is truncated. Returns
    one row per segment with `doc_id`, `segment`, `first_token`, `n_tokens`, `bucket`, `padded_length`, `batch_id`
    and `slot`. All indices are zero-based. Batches are filled in id order, and only the last batch in a bucket
    can have empty slots. Duplicate rows and rows with a null id are assigned normally. Null or non-positive
    lengths produce no rows. Ties are broken in favour of lower boundaries. Other columns are ignored.
    """
    return _assign_batches(
        _split_into_segments(
            token_counts.select(*to_columns(doc_id=DOC_ID, size="bigint(n_tokens)")),
            shape.max_length,
        ),
        shape,
    )


def pack_batches(
    tokens: DataFrame, pad_id: int, shape: BatchShape = BatchShape()
) -> DataFrame:
    """Build the padded batches described by `plan_batches` from documents with `doc_id` and `token_ids`.

    Each row has a `batch_id` and arrays of `doc_ids`, unpadded `lengths` and padded `input_ids`, ordered by slot.
    """
    sequences = tokens.select(
        *to_columns(doc_id=DOC_ID, size="bigint(size(token_ids))", ids="token_ids")
    )
    slice_expr = "slice(ids, int(first_token) + 1, int(n_tokens)) AS ids"
    assigned = _assign_batches(
        _split_into_segments(sequences, shape.max_length).selectExpr(
            "* EXCEPT (ids)", slice_expr
        ),
        shape,
    )
    padded_ids = f"concat(ids, array_repeat({pad_id}, int(padded_length - n_tokens)))"
    slots = (
        f"sort_array(collect_list(struct(slot, doc_id, n_tokens, {padded_ids} AS ids)))"
    )
    batches = assigned.groupBy("batch_id").agg(*to_columns(slots=slots))
    return batches.select(
        "batch_id",
        *to_columns(
            doc_ids="slots.doc_id", lengths="slots.n_tokens", input_ids="slots.ids"
        ),
    )
