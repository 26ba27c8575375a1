"""Tests for encoding texts as suffix tree symbols."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from holdfast.llm import words
from holdfast.llm.batches import distinct_hashes
from holdfast.llm.context_tree import END, extract_symbols
from tests.llm.corpora import split_lowercase_words


def test_words_map_one_to_one_to_symbols():
    # Synthetic input: control characters, and words that differ by a single byte or only in length.
    similar_words = [
        "x" * i + "y" + "x" * (size - i) for size in range(42) for i in range(size + 1)
    ]
    texts = [
        "a",
        "b",
        "",
        None,
        "Ab\taB\x0b\x0c\r\nÉ é\xa0é\x1c ",
        "\0 \0\0 a\0 \0a",
        " ".join(similar_words),
        *similar_words,
    ]
    pairs = []
    for batch in pa.array(texts)[:7], pa.array(texts)[7:], pa.array([""]):
        symbols, expected_words = extract_symbols(batch), [
            [*split_lowercase_words(text), None] for text in batch.to_pylist()
        ]
        assert (
            np.diff(symbols.offsets).tolist() == list(map(len, expected_words))
            and symbols.vocabulary[0] == END
        )
        pairs += zip(
            (word for doc_words in expected_words for word in doc_words),
            symbols.vocabulary[symbols.places],
            strict=True,
        )
    assert (
        len(set(pairs))
        == len({word for word, _ in pairs})
        == len({symbol for _, symbol in pairs})
    )


def test_short_words_are_not_hashed_individually(monkeypatch):
    monkeypatch.setattr(
        words.xxhash,
        "xxh3_64_intdigest",
        digest_spy := Mock(wraps=words.xxhash.xxh3_64_intdigest),
    )
    assert (
        len(
            extract_symbols(
                pa.array([f"word{i} {'z' * 32}" for i in range(100)])
            ).vocabulary
        )
        == 102
    )
    assert not digest_spy.called


def test_hashes_with_same_leading_bits_do_not_collide():
    hashes = np.array([2**64 - 1, 5, 2**64 - 2, 4, 5, 0, 2**64 - 1, 4], np.uint64)
    np.testing.assert_equal(
        distinct_hashes(hashes), tuple(np.unique(hashes, return_inverse=True))
    )
