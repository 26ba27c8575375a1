"""Tests that cached tokenisation matches the library's full-text encoding and that the token store round-trips."""

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from holdfast.llm import tokenising
from holdfast.llm.queries import END_ID, stored_tokens, load_training_tokenizer
from holdfast.llm.token_store import read_token_store, write_token_store
from holdfast.llm.tokenising import (
    PieceCache,
    BroadcastTokenizer,
    tokenise,
    get_vocabulary_path,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_document_rows,
    make_edge_case_rows,
)
from tests.support import read_table_rows


def compute_expected_token_ids(
    rows, vocabulary_name="byte_bpe_50k.json", end_id=END_ID
):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(vocabulary_name))
    tokenizer.encode_special_tokens = True
    return [
        (
            row[0],
            [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, end_id],
        )
        for row in rows
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_tokenisation_matches_full_text_encoding(spark, name):
    rng = random.Random(0)
    rows = make_document_rows(
        "".join(rng.choices("aZls'  \n\t\xa0 \x1f.,1éíà×Ж🙂@[", k=30))
        for _ in range(3000)
    )
    actual_df = tokenise(
        documents(spark, rows),
        BroadcastTokenizer(spark, get_vocabulary_path(name), END_ID),
    )
    assert to_multiset(actual_df) == to_multiset(compute_expected_token_ids(rows, name))


def test_cache_is_cleared_when_full(monkeypatch):
    cache_misses = []
    cache = PieceCache(lambda piece: cache_misses.append(piece) or [*piece.encode()])
    encode_args = (
        np.frombuffer(b"abab", np.uint8),
        np.array([0, 2, 4]),
        np.array([0, 4]),
    )
    assert (
        cache.encode(*encode_args).to_pylist()
        == cache.encode(*encode_args).to_pylist()
        == [[*b"abab"]]
    )
    assert cache_misses == ["ab"]
    monkeypatch.setattr(tokenising, "CACHE_BYTES", 1)
    assert cache.encode(*encode_args).to_pylist() == [[*b"abab"]]
    assert cache_misses == ["ab", "ab"]


@pytest.mark.parametrize("end_id", [END_ID, 70_000], ids=["two bytes", "four bytes"])
def test_round_trips_edge_case_rows(spark, tmp_path, end_id):
    store_path = str(tmp_path / "a store")
    tokenizer = BroadcastTokenizer(
        spark, get_vocabulary_path("byte_bpe_50k.json"), end_id
    )
    write_token_store(documents(spark, make_edge_case_rows()), tokenizer, store_path)
    # Simulate a partial shard file left by a task that failed mid-write.
    Path(store_path, "shards", "00000000-lost.tok").write_bytes(b"HFTOK")
    stored_rows = read_token_store(spark, store_path).orderBy("start").collect()
    assert to_multiset(
        (row.doc_id, row.token_ids) for row in stored_rows
    ) == to_multiset(compute_expected_token_ids(make_edge_case_rows(), end_id=end_id))
    assert [row.doc_id for row in stored_rows] == [
        -6,
        1,
        2,
        3,
        4,
        4,
        5,
        5,
        5,
        7,
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.token_ids) for row in stored_rows[:-1]),
    ]
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), tokenizer, store_path)


def test_empty_store_returns_no_rows(spark, root):
    write_token_store(documents(spark, []), load_training_tokenizer(spark), root)
    assert read_token_store(spark, root).count() == 0


def test_dictionary_improves_short_document_compression_and_is_verified(
    spark, medium, root
):
    write_token_store(
        spark.read.parquet(f"{medium}/documents.parquet"),
        load_training_tokenizer(spark),
        root,
    )
    short_doc_filter = "n_tokens < 300"
    token_arrays = [
        np.array(row.token_ids, "<u2")
        for row in read_token_store(spark, root, short_doc_filter).collect()
    ]
    index_stats = (
        spark.read.parquet(f"{root}/index")
        .filter(short_doc_filter)
        .selectExpr("count(*)", "sum(length)")
        .first()
    )
    assert index_stats[0] == len(token_arrays) and index_stats[1] < 0.95 * sum(
        len(zstandard.compress(ids.tobytes())) for ids in token_arrays
    )

    # Deliberately corrupt the dictionary hash in one shard's header.
    shard = min(Path(root, "shards").iterdir())
    shard.write_bytes(shard.read_bytes()[:9] + bytes(32) + shard.read_bytes()[41:])
    with pytest.raises(PythonException, match="not written with this dictionary"):
        read_token_store(spark, root).collect()


def test_stored_tokens_match_reference_on_sample_documents(spark, small):
    rows = compute_expected_token_ids(
        sorted(
            (row["doc_id"], row["text"]) for row in read_table_rows(small, "documents")
        )
    )
    starts = accumulate((len(ids) for _, ids in rows), initial=0)
    expected = [
        (id_, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (id_, ids), start in zip(rows, starts)
    ]
    assert to_multiset(stored_tokens(spark, small)) == to_multiset(expected)
