"""Tests for tiled top-k search against a brute-force pairwise comparison."""

import math
import random

import pytest

from holdfast.llm.queries import nearest_embeddings
from holdfast.llm.statements import NEAREST_EMBEDDINGS
from holdfast.llm.top_k import LONG_MAX, exact_top_k
from holdfast.sources.storage import create_local_df
from tests.llm.corpora import to_multiset, with_conflicting_columns
from tests.support import assert_same_rows, duck, read_table_rows


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, candidate)), id_)
            for id_, candidate in candidates
            if id_ != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def create_vectors_df(spark, rows, element_type="bigint"):
    return with_conflicting_columns(
        create_local_df(spark, rows, f"vec_id bigint, vector array<{element_type}>")
    )


@pytest.mark.parametrize("largest", [1, 1 << 29], ids=["ties", "beyond doubles"])
def test_matches_brute_force_across_tiles_and_merge_levels(spark, largest):
    rng = random.Random(largest)
    rows = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(4)])
        for vec_id in range(-50, 250)
    ]
    actual_df = exact_top_k(
        create_vectors_df(spark, rows[::7]),
        create_vectors_df(spark, rows),
        5,
        block_rows=16,
        shard_rows=20,
        fan_in=3,
    )
    assert to_multiset(actual_df) == to_multiset(brute_force_top_k(rows[::7], rows, 5))


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, []), (4, [1.0, 2.0, 5.0])]
    ignored_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
        (2, [3.0]),
        (2, [4.0]),
    ]
    df = create_vectors_df(spark, valid_rows + ignored_rows, "float")
    assert to_multiset(exact_top_k(df, df, 5)) == to_multiset(
        brute_force_top_k(valid_rows, valid_rows, 5)
    )


def test_clamps_scores_on_overflow(spark):
    df = create_vectors_df(spark, [(1, [1 << 62]), (2, [8]), (3, [-8]), (4, [1])])
    actual_df = exact_top_k(df.filter("vec_id = 1"), df, 5)
    assert to_multiset(actual_df) == to_multiset(
        [(1, 1, 2, LONG_MAX), (1, 2, 4, 1 << 62), (1, 3, 3, -LONG_MAX)]
    )


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    assert [
        exact_top_k(*inputs, 5).count()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]


def test_matches_brute_force_and_reference_sql_on_sample_embeddings(spark, small):
    rows = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in read_table_rows(small, "embeddings")
    ]
    assert to_multiset(nearest_embeddings(spark, small)) == to_multiset(
        brute_force_top_k([row for row in rows if row[0] % 50 == 0], rows, 5)
    )
    assert_same_rows(
        nearest_embeddings(spark, small),
        duck(small).sql(NEAREST_EMBEDDINGS).to_arrow_table(),
    )
