"""Query entry points that take (spark, data_dir) and run a corpus operator on the full tables in that directory."""

import logging
import zlib
from collections.abc import Callable
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from holdfast.llm import chunked_bpe
from holdfast.llm.batches import flatten_lists
from holdfast.llm.main_text import extract_main_text
from holdfast.llm.minhash import SimilarityConfig
from holdfast.llm.near_duplicates import find_near_duplicate_groups
from holdfast.llm.packing import plan_batches
from holdfast.llm.pseudonyms import pseudonymise_texts
from holdfast.llm.quality import evaluate_quality
from holdfast.llm.suffix_tree import fit_suffix_tree, score_texts
from holdfast.llm.token_store import read_token_store, write_token_store
from holdfast.llm.tokenising import (
    IdColumns,
    BroadcastTokenizer,
    count_tokens,
    get_vocabulary_path,
)
from holdfast.llm.top_k import exact_top_k
from holdfast.llm.toxicity import fit_toxicity, score_toxicity
from holdfast.sources.files import new_temp_path

log = logging.getLogger(__name__)

END_ID = 2
KEY_SETTING = "spark.holdfast.pseudonyms.secret"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_training_tokenizer(spark: SparkSession) -> BroadcastTokenizer:
    """Load the tokenizer used to store and pack the corpus."""
    return BroadcastTokenizer(spark, get_vocabulary_path("byte_bpe_50k.json"), END_ID)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymisation key, falling back to a public key that is only suitable for testing."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", KEY_SETTING
        )
    return key or "trial"


def _in_fold(num_folds: int, fold: int) -> str:
    return f"crc32(string(doc_id)) % {num_folds} <=> {fold}"


def _as_uint32s(token_ids: pa.ListArray) -> list[np.ndarray]:
    ids, offsets = flatten_lists(token_ids)
    return np.split(ids.astype("<u4"), offsets[1:-1])


def _compute_checksums(token_ids: pa.ListArray) -> dict[str, pa.Array]:
    serialised = _as_uint32s(token_ids)
    return {
        "n_tokens": pa.array(map(len, serialised)),
        "ids_crc32": pa.array(map(zlib.crc32, serialised)),
    }


def _compute_digests(
    decode: Callable[[pa.ListArray], pa.Array], token_ids: pa.ListArray
) -> dict[str, pa.Array]:
    serialised = _as_uint32s(token_ids)
    return {
        "n_tokens": pa.array(map(len, serialised)),
        "ids_sha256": pa.array(sha256(ids).hexdigest() for ids in serialised),
        "decoded_sha256": pa.array(
            sha256(content).hexdigest() for content in decode(token_ids).to_pylist()
        ),
    }


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a classifier trained with one fifth of the labels held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = fit_toxicity(
        documents,
        read_corpus_table(spark, data_dir, "labels").filter(f"NOT ({held_out})"),
    )
    return score_toxicity(documents, model).selectExpr(
        "doc_id", f"{held_out} AS held_out", "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by inner product, quantising components to 1/256."""
    quantise_expr = "transform(embedding, x -> IF(abs(double(x)) < double('inf'), floor(256 * double(x)), NULL)) AS vector"
    vectors = read_corpus_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", quantise_expr
    )
    return exact_top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, and read back each document's location, length and checksum."""
    store_path = new_temp_path(spark, "token-store")
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        load_training_tokenizer(spark),
        store_path,
    )
    return read_token_store(
        spark,
        store_path,
        columns=IdColumns("n_tokens bigint, ids_crc32 bigint", _compute_checksums),
    )


def batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a bucket, batch and slot to each token segment of every document."""
    return plan_batches(
        count_tokens(
            read_corpus_table(spark, data_dir, "documents"),
            load_training_tokenizer(spark),
        )
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=2),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its host's smoothed failure rate and its `kept` flag."""
    leading_columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    results = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    return results.select(
        *leading_columns, "failed", "host", "host_failure_rate", "host_rejected"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document's text with pseudonyms."""
    return pseudonymise_texts(
        read_corpus_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a suffix tree fitted with one seventh of the documents held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(7, 2)
    scores = score_texts(
        documents, fit_suffix_tree(documents.filter(f"NOT ({held_out})"))
    )
    return scores.selectExpr("doc_id", f"{held_out} AS held_out", "* EXCEPT (doc_id)")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and hash both the token ids and the decoded bytes."""
    ranks = chunked_bpe.broadcast_ranks(
        spark, get_vocabulary_path("byte_bpe_multi_50k.tiktoken")
    )
    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    digest_columns = IdColumns(
        schema, partial(_compute_digests, chunked_bpe.make_decoder(ranks))
    )
    return chunked_bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), ranks, columns=digest_columns
    )
