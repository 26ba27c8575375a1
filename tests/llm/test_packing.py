"""Tests that bucket boundaries match an exhaustive search and that batches respect their size limits."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.packing import (
    BatchShape,
    find_optimal_boundaries,
    pack_batches,
    plan_batches,
)
from holdfast.llm.queries import batch_plan, load_training_tokenizer
from holdfast.llm.tokenising import tokenise
from holdfast.sources.storage import create_local_df
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint"


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_boundaries_minimise_padding(histogram, max_buckets):
    lengths = sorted(histogram)

    def compute_padded_size(boundaries):
        return sum(
            count * min(b for b in boundaries if b >= length)
            for length, count in histogram.items()
        )

    actual = find_optimal_boundaries(
        np.array(lengths),
        np.array([histogram[length] for length in lengths]),
        max_buckets,
    )
    candidates = (
        [*lower, lengths[-1]]
        for size in range(max_buckets)
        for lower in combinations(lengths[:-1], size)
    )
    assert len(actual) <= max_buckets and compute_padded_size(actual) == min(
        map(compute_padded_size, candidates)
    )


def test_tie_break_prefers_lower_boundary():
    assert find_optimal_boundaries(np.array([1, 2, 3]), np.array([1, 1, 1]), 2) == [
        1,
        3,
    ]


def test_plan_covers_all_tokens_with_at_most_one_partial_batch_per_bucket(spark):
    rng = random.Random(0)
    rows = [(doc_id, rng.randint(1, 90)) for doc_id in range(400)]
    rows += [(7, 5)] * 300 + [
        (None, 12),
        (1000, 5000),
        (1001, None),
        (1002, 0),
        (1003, -4),
    ]
    plan = plan_batches(
        with_conflicting_columns(create_local_df(spark, rows, LENGTHS_SCHEMA)),
        BatchShape(64, 4, 256),
    ).collect()
    assert to_multiset(row[:4] for row in plan) == to_multiset(
        (doc_id, offset // 64, offset, min(64, size - offset))
        for doc_id, size in rows
        for offset in range(0, size or 0, 64)
    )
    boundaries = sorted({row.padded_length for row in plan})
    assert len(boundaries) == 4
    slots_by_batch = defaultdict(list)
    for row in plan:
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == min(b for b in boundaries if b >= row.n_tokens)
        )
        slots_by_batch[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in slots_by_batch) == [
        *range(len(slots_by_batch))
    ]
    assert all(
        sorted(slots) == [*range(len(slots))] and len(slots) * size <= 256
        for (_, size), slots in slots_by_batch.items()
    )
    assert (
        max(
            Counter(
                size
                for (_, size), slots in slots_by_batch.items()
                if len(slots) < 256 // size
            ).values()
        )
        == 1
    )


def test_padded_batches_preserve_token_ids_of_edge_case_rows(spark):
    tokens_df = tokenise(
        documents(spark, make_edge_case_rows()), load_training_tokenizer(spark)
    )
    actual = []
    for batch in pack_batches(tokens_df, -1, BatchShape(500, 3, 4000)).collect():
        assert len({len(ids) for ids in batch.input_ids}) == 1
        for doc_id, length, ids in zip(
            batch.doc_ids, batch.lengths, batch.input_ids, strict=True
        ):
            assert set(ids[length:]) <= {-1}
            actual.append((doc_id, ids[:length]))
    token_rows = tokens_df.collect()
    assert to_multiset(actual) == to_multiset(
        (id_, ids[start : start + 500])
        for id_, ids in token_rows
        for start in range(0, len(ids), 500)
    )


def test_empty_input_returns_empty_plan(spark):
    assert plan_batches(create_local_df(spark, [], LENGTHS_SCHEMA)).count() == 0


def test_padding_overhead_is_low_on_sample_documents(spark, medium):
    plan_df = batch_plan(spark, medium)
    doc_count, fill_ratio = plan_df.selectExpr(
        "count(DISTINCT doc_id)", "sum(n_tokens) / sum(padded_length)"
    ).first()
    assert (
        doc_count == spark.read.parquet(f"{medium}/documents.parquet").count()
        and fill_ratio > 0.9
    )
