"""Byte-level BPE encoding over overlapping chunks, and the corresponding decoder.

Pre-tokenisation dominates the cost of encoding, so each text is split into overlapping chunks that are
scanned in parallel. A scan that starts inside a pre-token is initially misaligned, but the pattern has no
lookbehind, so two scans agree from their first shared boundary onwards. The scans are merged at that
boundary, and BPE merges are then applied to each pre-token independently.
"""

import base64
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.sql import let, to_columns
from holdfast.llm.batches import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    flatten_bytes,
    split_by_size,
    slice_text_batches,
)
from holdfast.llm.corpus import texts
from holdfast.llm.tokenising import TOKEN_IDS, IdColumns, PieceCache

# The pre-tokenisation pattern that corresponds to the rank files.
PRE_TOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Number of trailing pre-tokens in a chunk that could match differently given the text that follows.
UNSTABLE_PRE_TOKENS = 2
TOKENS_PER_BATCH = 1 << 20

Ranks = Broadcast[dict[bytes, int]]


def broadcast_ranks(spark: SparkSession, path: str) -> Ranks:
    """Load and broadcast a `.tiktoken` file, which has one base64 token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return spark.sparkContext.broadcast(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def scan_chunk(chunk: str) -> np.ndarray:
    """Return the length in characters of each pre-token in a chunk."""
    return np.fromiter(map(len, PRE_TOKEN_PATTERN.findall(chunk)), np.int32)


def merge_chunk_scans(
    text: str, scans: Sequence[np.ndarray], chunk_chars: int
) -> np.ndarray:
    """Merge per-chunk scans into the pre-token end offsets of the full text.

    If two scans share no boundary in their overlap, rescan from the last confirmed boundary until they align.
    """
    end_offsets, position = [np.empty(0, np.int64)], 0
    for chunk_index, lengths in enumerate(scans):
        stable_lengths = (
            lengths if chunk_index == len(scans) - 1 else lengths[:-UNSTABLE_PRE_TOKENS]
        )
        boundaries = chunk_index * chunk_chars + sizes_to_offsets(stable_lengths)
        while position < boundaries[-1]:
            index = boundaries.searchsorted(position)
            is_aligned = boundaries[index] == position
            end_offsets.append(
                boundaries[index + 1 :]
                if is_aligned
                else np.array([PRE_TOKEN_PATTERN.match(text, position).end()])
            )
            position = int(end_offsets[-1][-1])
    return np.concatenate(end_offsets)


def _scan_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        scans = [scan_chunk(chunk) for chunk in batch["text"].to_pylist()]
        yield batch.append_column(
            "scan",
            to_list_array(np.concatenate(scans), sizes_to_offsets([*map(len, scans)])),
        )


def _scan_long_texts(
    documents: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Distribute the chunks of long texts across the cluster, scan them, and reassemble each text with its `scans`."""
    chunks_expr = let(
        f"transform(parts, (part, i) -> concat_ws('', part, left(get(parts, i + 1), {overlap_chars})))",
        parts=f"regexp_extract_all(text, '(?s).{{1,{chunk_chars}}}+', 0)",
    )
    chunks_df = (
        documents.selectExpr("doc_id", "text", "xxhash64(text) AS content")
        .selectExpr("doc_id", "content", f"posexplode({chunks_expr}) AS (number, text)")
        .groupBy("doc_id", "content", "number", "text")
        .agg(*to_columns(copies="count(*)"))
    )
    sorted_chunks_expr = f"sort_array(collect_list(struct(number, left(text, {chunk_chars}) AS text, scan)))"
    return (
        chunks_df.mapInArrow(
            _scan_chunks, f"{chunks_df.schema.toDDL()}, scan array<int>"
        )
        .groupBy("doc_id", "content", "copies")
        .agg(*to_columns(chunks=sorted_chunks_expr))
        .selectExpr(
            "doc_id",
            "copies",
            "concat_ws('', chunks.text) AS text",
            "chunks.scan AS scans",
        )
    )


def _encode_scanned(
    batches: Iterable[pa.RecordBatch],
    ranks: Ranks,
    chunk_chars: int,
    columns: IdColumns,
) -> Iterator[pa.RecordBatch]:
    """Merge the chunk scans and encode each text, replacing `text` and `scans` with the token ID columns."""
    cache = None
    for batch in slice_text_batches(batches):
        if cache is None:
            encoder = tiktoken.Encoding(
                "pieces",
                pat_str="(?s).+",
                mergeable_ranks=ranks.value,
                special_tokens={},
            )
            cache = PieceCache(encoder.encode_ordinary)
        boundaries, char_offset = [[0]], 0
        for text, scans in zip(batch["text"].to_pylist(), batch["scans"]):
            boundaries.append(
                char_offset
                + merge_chunk_scans(
                    text, [scan.values.to_numpy() for scan in scans.values], chunk_chars
                )
            )
            char_offset += len(text)
        text_bytes, offsets = flatten_bytes(batch["text"])
        character_starts = np.append(
            np.flatnonzero(text_bytes & 0xC0 != 0x80), len(text_bytes)
        )
        token_ids = cache.encode(
            text_bytes, character_starts[np.concatenate(boundaries)], offsets
        )
        passthrough_columns = {
            name: batch[name]
            for name in batch.column_names
            if name not in ("text", "scan", "scans")
        }
        yield pa.record_batch(passthrough_columns | columns.of(token_ids))


def encode(
    documents: DataFrame,
    ranks: Ranks,
    *,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
    columns: IdColumns = TOKEN_IDS,
) -> DataFrame:
    """Return `doc_id` and token IDs for each row of `documents`, including duplicates. No special tokens are used.

    The result matches a single scan of the full text, regardless of chunk size. Null or empty text yields no tokens,
    and a null `doc_id` is passed through. Texts that fit in one chunk are encoded without a shuffle.
    """

    def encode_short_texts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scanned_batches = (
            batch.append_column(
                "scans", to_list_array(batch["scan"], np.arange(len(batch) + 1))
            )
            for batch in _scan_chunks(batches)
        )
        return _encode_scanned(scanned_batches, ranks, chunk_chars, columns)

    def encode_long_texts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _encode_scanned(batches, ranks, chunk_chars, columns)

    texts_df = texts(documents)
    is_long = f"octet_length(text) > {chunk_chars}"
    short_df = texts_df.filter(f"NOT {is_long}").mapInArrow(
        encode_short_texts, f"doc_id bigint, {columns.schema}"
    )
    scanned_df = _scan_long_texts(texts_df.filter(is_long), chunk_chars, overlap_chars)
    long_df = scanned_df.mapInArrow(
        encode_long_texts, f"doc_id bigint, copies bigint, {columns.schema}"
    )
    return short_df.unionByName(
        long_df.selectExpr("*", "explode(sequence(1, copies))").select(short_df.columns)
    )


def make_decoder(ranks: Ranks) -> Callable[[pa.ListArray], pa.Array]:
    """Build a function that decodes a batch of token ID lists to concatenated bytes, which may not be valid UTF-8.

    A null list decodes to empty bytes. A null or out-of-vocabulary token ID raises an error.
    """
    tokens_by_rank = {rank: token for token, rank in ranks.value.items()}
    vocabulary = pa.array(
        map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
    )

    def decode(token_ids: pa.Array) -> pa.Array:
        decoded_arrays = [pa.array([], pa.binary())]
        sizes = token_ids.value_lengths().fill_null(0).to_numpy()
        for start, stop in split_by_size(sizes, TOKENS_PER_BATCH):
            tokens = vocabulary.take(token_ids[start:stop].flatten())
            if tokens.null_count:
                raise ValueError("an id is not in the vocabulary")
            token_bytes, offsets = flatten_bytes(tokens)
            decoded_arrays.append(
                to_binary_array(
                    token_bytes, offsets[sizes_to_offsets(sizes[start:stop])]
                ).cast(pa.binary())
            )
        return pa.concat_arrays(decoded_arrays)

    return decode


def decode_token_ids(token_ids: Column | str, ranks: Ranks) -> Column:
    """Decode a column of token ID lists to bytes using `make_decoder`."""
    return F.arrow_udf(make_decoder(ranks), "binary")(token_ids)
