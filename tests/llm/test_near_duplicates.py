"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from holdfast.llm.components import EDGES_SCHEMA, connected_components
from holdfast.llm.minhash import SimilarityConfig
from holdfast.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    compute_intersection_sizes,
)
from holdfast.llm.queries import duplicate_groups
from holdfast.sources.storage import create_local_df, scratch
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_near_duplicate,
    split_lowercase_words,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import read_table_rows


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_near_duplicates(rows, shingle_size):
    doc_words = [split_lowercase_words(row[1]) for row in rows]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in doc_words
    ]
    pairs = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(range(len(rows)), 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and 100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    for index, group in find_connected_components(range(len(rows)), edges).items():
        min_doc_id = min(
            (rows[member][0] for member in group if rows[member][0] is not None),
            default=None,
        )
        yield rows[index][0], len(shingles[index]), min_doc_id, rows[index][
            0
        ] == min_doc_id


def make_overlapping_texts():
    """Generate a large cluster with outliers, a chain of near duplicates, exact duplicates and texts sharing a passage."""
    original = generate_text(1, 100)
    passage = generate_text(2, 60)
    texts = [make_near_duplicate(original, seed, seed % 10) for seed in range(150)]
    texts += [
        f"{passage} {generate_text(seed, 4 + seed % 14)}" for seed in range(200, 320)
    ]
    texts += [
        generate_text(3, 50).upper(),
        *[generate_text(3, 50)] * 40,
        generate_text(4, 100),
    ]
    for seed in range(400, 430):
        texts.append(make_near_duplicate(texts[-1], seed, 4))
    return random.Random(0).sample(texts, len(texts))


@pytest.mark.parametrize(
    "sizes",
    [{}, {"tile_documents": 16, "edges_per_task": 60}],
    ids=["default", "small tiles"],
)
def test_finds_all_matches_with_skewed_posting_lists(spark, sizes):
    rows = make_document_rows(make_overlapping_texts())
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, rows), SimilarityConfig(2), **sizes)
    ) == to_multiset(brute_force_near_duplicates(rows, 2))


def test_groups_edge_case_rows_short_texts_and_pairs_at_threshold(spark):
    at_threshold = [
        generate_text(seed, size) for seed in range(10, 40) for size in (44, 54)
    ]
    below_threshold = [
        generate_text(seed, size) for seed in range(40, 70) for size in (44, 55)
    ]
    texts = [
        "a b",
        "A  b",
        "a b c",
        "É",
        "é",
        "one",
        generate_text(2, 40),
        make_near_duplicate(generate_text(1, 60_000), 0, 9),
        *at_threshold,
        *below_threshold,
    ]
    rows = make_edge_case_rows() + [
        (doc_id + 10, *rest) for doc_id, *rest in make_document_rows(texts)
    ]
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, rows))
    ) == to_multiset(brute_force_near_duplicates(rows, 5))


def test_deduplication_keeps_one_full_row_per_group(spark):
    df = documents(
        spark, [*make_edge_case_rows(), (8, generate_text(2, 41), "c"), (9, "ONE", "c")]
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected = {*make_edge_case_rows(), (8, generate_text(2, 41), "c")} - {
        (None, generate_text(2, 40), "a")
    }
    assert to_multiset(
        deduplicated_df.select("doc_id", "text", "source")
    ) == to_multiset(expected)


def test_intersection_sizes_of_sets_too_large_for_one_pass():
    hash_sets = [np.arange(0, 900_000, step, dtype=np.uint64) for step in (2, 3, 5)]
    assert compute_intersection_sizes(hash_sets)[np.triu_indices(3, 1)].tolist() == [
        150_000,
        90_000,
        60_000,
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_connected_components_of_graph_too_large_for_one_task(spark):
    rng = random.Random(0)
    edges = [(node + 1, node) for node in range(12)] + [
        (999, node) for node in range(100, 200)
    ]
    edges += [sorted(rng.sample(range(300, 600), 2), reverse=True) for _ in range(200)]
    components = find_connected_components(range(1000), edges)
    with scratch(spark, "graph") as stage:
        actual = to_multiset(
            connected_components(
                create_local_df(spark, edges, EDGES_SCHEMA), stage, 20
            ).select("node", "root")
        )
    assert actual == to_multiset(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_groups_match_brute_force_on_sample_documents(spark, medium):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(medium, "documents")
    ]
    assert to_multiset(duplicate_groups(spark, medium)) == to_multiset(
        brute_force_near_duplicates(rows, 2)
    )
