"""Test that chunked BPE encoding matches tiktoken on unchunked text and round-trips through decoding."""

import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.chunked_bpe import (
    PRE_TOKEN_PATTERN,
    decode_token_ids,
    encode,
    scan_chunk,
    broadcast_ranks,
    merge_chunk_scans,
)
from holdfast.llm.queries import bpe_round_trip
from holdfast.llm.tokenising import get_vocabulary_path
from holdfast.sources.storage import create_local_df
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_document_rows,
    make_edge_case_rows,
)
from tests.support import read_table_rows

EDGE_CASE_TEXTS = [
    "we'll've  they're\n\n\nX " * 40,
    "a" * 999 + " b",
    " " * 999 + "a",
    "🙂é漢" * 300,
    "1" * 500 + "'s" * 99,
]


@pytest.fixture(scope="module")
def ranks(spark):
    return broadcast_ranks(spark, get_vocabulary_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def whole(ranks):
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=PRE_TOKEN_PATTERN.pattern,
        mergeable_ranks=ranks.value,
        special_tokens={},
    )
    return encoding.encode_ordinary


@settings(max_examples=2000, deadline=None, database=None)
@given(st.text("'lsre \n\xa01.é", max_size=40), st.integers(1, 9), st.integers(0, 9))
def test_merged_chunk_scans_match_full_text_scan(text, chunk_size, overlap):
    scans = [
        scan_chunk(text[start : start + chunk_size + overlap])
        for start in range(0, len(text), chunk_size)
    ]
    assert (
        merge_chunk_scans(text, scans, chunk_size).tolist()
        == np.cumsum(scan_chunk(text)).tolist()
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"chunk_chars": 37, "overlap_chars": 9}],
    ids=["default", "tiny chunks"],
)
def test_edge_cases_match_tiktoken_and_round_trip(spark, ranks, whole, sizes):
    rows = make_edge_case_rows() + make_document_rows(EDGE_CASE_TEXTS)
    result_df = encode(documents(spark, rows), ranks, **sizes).select(
        "*", decode_token_ids("token_ids", ranks)
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, whole(text or ""), (text or "").encode()) for doc_id, text, _ in rows
    )


def test_pre_token_longer_than_chunk_round_trips(spark, ranks):
    text = " " * 1_200_000 + "a"
    result_df = encode(documents(spark, make_document_rows([text])), ranks).select(
        decode_token_ids("token_ids", ranks)
    )
    assert result_df.first()[0] == text.encode()


def test_decode_returns_raw_bytes(spark, ranks):
    ids_df = create_local_df(
        spark, [([ranks.value[b"\xc3"]],), (None,), ([],)], "ids array<int>"
    )
    assert to_multiset(ids_df.select(decode_token_ids("ids", ranks))) == to_multiset(
        [(b"\xc3",), (b"",), (b"",)]
    )


def test_encode_handles_empty_input(spark, ranks):
    assert encode(documents(spark, []), ranks).count() == 0


def test_round_trip_query_matches_tiktoken_on_sample_data(spark, medium, whole):
    def build_expected_row(row):
        ids = np.array(whole(row["text"]), "<u4")
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())),
        )

    assert to_multiset(bpe_round_trip(spark, medium)) == to_multiset(
        map(build_expected_row, read_table_rows(medium, "documents"))
    )
