"""Tests for quality rule counts against a reference implementation, and host filtering against hand-computed cases."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from holdfast.llm.quality import (
    STRONGEST_PRIOR,
    drop_low_quality,
    fit_prior,
    evaluate_quality,
)
from holdfast.llm.queries import quality_verdicts
from holdfast.llm.statements import QUALITY_VERDICTS
from holdfast.sources.storage import create_local_df
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, duck, read_table_rows

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "é#\r\n"], [9, 2, 2, 1], k=size))
        for size in range(90)
    ]
    rows = make_edge_case_rows() + make_document_rows(
        [*random_texts, "x " * 8, "x " * 9, "x " * 50_000]
    )
    assert to_multiset(
        evaluate_quality(documents(spark, rows)).select(*COUNT_COLUMNS)
    ) == to_multiset(compute_expected_counts(*row[:2]) for row in rows)


def test_counts_match_reference_on_sample_documents(spark, small):
    expected = to_multiset(
        compute_expected_counts(row["doc_id"], row["text"])
        for row in read_table_rows(small, "documents")
    )
    assert (
        to_multiset(quality_verdicts(spark, small).select(*COUNT_COLUMNS)) == expected
    )


def test_verdicts_match_reference_sql_on_sample_documents(spark, medium):
    assert_same_rows(
        quality_verdicts(spark, medium),
        duck(medium).sql(QUALITY_VERDICTS).to_arrow_table(),
    )


def test_value_at_threshold_passes(spark):
    repeated = generate_text(1, 15)
    texts = [
        generate_text(2, 19),
        generate_text(2, 20),
        f"{repeated} {generate_text(3, 70)} {repeated}",
        f"{repeated} {generate_text(3, 69)} {repeated}",
    ]
    quality_df = evaluate_quality(documents(spark, make_document_rows(texts, None)))
    assert dict(quality_df.select("doc_id", "kept").collect()) == {
        0: False,
        1: True,
        2: True,
        3: False,
    }


def test_rejects_high_failure_rate_host_only_with_enough_documents(spark):
    source_counts = {
        f"https://www.good{i}.example/page": (2 + i % 4, 30) for i in range(30)
    }
    source_counts |= {
        "http://Spam.example/a": (18, 20),
        "spam.example": (9, 10),
        "unlucky.example": (2, 3),
    }
    rows = [
        (doc_id, "short" if doc_id < failures else generate_text(doc_id, 30), source)
        for source, (failures, total) in source_counts.items()
        for doc_id in range(total)
    ]
    passing_rows = (
        evaluate_quality(documents(spark, rows)).filter("NOT failed").collect()
    )
    assert {row.host for row in passing_rows if not row.kept} == {"spam.example"}
    assert not any(row.kept for row in passing_rows if row.host == "spam.example")
    assert (
        0.15
        < next(
            row.host_failure_rate
            for row in passing_rows
            if row.host == "unlucky.example"
        )
        < 0.5
    )


def test_fit_prior_recovers_known_beta_distribution(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 20_000)
    host_counts = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
    )
    assert fit_prior(
        create_local_df(spark, host_counts, "documents long, failures long")
    ) == pytest.approx((0.2, 10), rel=0.05)
    assert fit_prior(
        create_local_df(spark, [(10, 2)] * 5, "documents long, failures long")
    ) == (0.2, STRONGEST_PRIOR)


def test_filter_preserves_columns_and_distinguishes_texts_with_same_id(spark):
    rows = [
        *make_edge_case_rows(),
        (5, "too short", "b"),
        *((9, generate_text(seed, 30), "a") for seed in range(20)),
    ]
    df = documents(spark, rows)
    filtered_df = drop_low_quality(df)
    assert filtered_df.columns == df.columns
    assert to_multiset(filtered_df.select("doc_id", "text", "source")) == to_multiset(
        row for row in rows if len(split_words(row[1])) >= 20
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(documents(spark, [])).count()
        == drop_low_quality(documents(spark, [])).count()
        == 0
    )
