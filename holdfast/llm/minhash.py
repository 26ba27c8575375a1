"""MinHash signatures over word shingles, with prefix filtering on each signature's rarest tokens.

A token is one (coordinate, value) pair of a signature. Two signatures that collide in at least `matches`
of their `coordinates` share a token among the first `coordinates - matches + 1`, under any global token
ordering. Tokens are sorted by ascending frequency, so most prefixes contain only tokens unique to one document.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from holdfast.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_lists,
    sizes_to_offsets,
    flatten_bytes,
    find_run_starts,
    slice_text_batches,
)
from holdfast.llm.words import extend_hash, hash_words

BLOCK_DOCUMENTS = 4096
TOKENS_PER_SHARD = 500_000
SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if their shingle sets have a Jaccard similarity of at least `min_percent`.

    `miss_chance` bounds the probability that a pair exactly at the threshold has too few collisions to be verified.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 128
    miss_chance: float = 1e-5

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or self.matches < 1
        ):
            raise ValueError(
                "shingles need a word, and the similarity must be one that the signature can show"
            )

    @property
    def matches(self) -> int:
        """The highest collision threshold that satisfies `miss_chance`, based on the binomial distribution."""
        n, p = self.coordinates, self.min_percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_chance for probability in cdf)


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. Fewer than `shingle_words` words form one shingle."""
    batches = slice_text_batches([pa.record_batch({"text": texts})])
    return [
        shingles
        for batch in batches
        for shingles in _shingle_slice(batch["text"], shingle_words)
    ]


def _shingle_slice(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    word_hashes, offsets = hash_words(texts)
    ngram_hashes = [word_hashes]
    for width in range(1, shingle_words):
        ngram_hashes.append(extend_hash(ngram_hashes[-1][:-1], word_hashes[width:]))
    for start, stop in pairwise(offsets.tolist()):
        width = max(min(shingle_words, stop - start), 1)
        shingles = np.sort(ngram_hashes[width - 1][start : stop - width + 1])
        yield shingles[find_run_starts(shingles)]


def _compute_signatures(shingle_sets: list[np.ndarray], num_hashes: int) -> np.ndarray:
    """Compute the MinHash signature matrix, with one row of tokens per shingle set."""
    seeds = np.arange(1, num_hashes + 1, dtype=np.uint64)
    multipliers = extend_hash(seeds, seeds)[:, None] | np.uint64(1)
    min_hashes = np.full((len(shingle_sets), num_hashes), np.iinfo(np.uint64).max)
    for row, shingles in zip(min_hashes, shingle_sets):
        for start in range(0, len(shingles), SHINGLES_PER_BATCH):
            np.minimum(
                row,
                (multipliers * shingles[start : start + SHINGLES_PER_BATCH]).min(
                    axis=1
                ),
                out=row,
            )
    return extend_hash(min_hashes, seeds).view(np.int64)


def _rows_to_binary_array(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    ).cast(pa.binary())


def with_signatures(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace `text` with `n_shingles`, a 128-bit `digest` of the shingle set, and its MinHash `signature`."""

    def add_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = compute_shingle_sets(batch["text"], config.shingle_words)
            yield (
                batch.drop_columns(["text"])
                .append_column(
                    "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
                )
                .append_column(
                    "digest",
                    pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
                )
                .append_column(
                    "signature",
                    _rows_to_binary_array(
                        _compute_signatures(shingle_sets, config.coordinates)
                    ),
                )
            )

    passthrough_schema = documents.drop("text").schema.toDDL()
    return documents.mapInArrow(
        add_signatures,
        f"{passthrough_schema}, n_shingles bigint, digest binary, signature binary",
    )


def _build_token_count_columns(
    tokens: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.ListArray]:
    return {
        "tokens": to_list_array(tokens, offsets),
        "counts": to_list_array(counts, offsets),
    }


def _find_shared_tokens(blocks_df: DataFrame, num_shards: int) -> DataFrame:
    """Return each block's tokens that occur more than once in the corpus, with their frequencies.

    Counts are pre-aggregated per block, so even a token in a million documents adds little skew to its shard.
    """

    def count_block_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in pairwise(
                [*find_run_starts(batch["block"].to_numpy()), len(batch)]
            ):
                signature_bytes, _ = flatten_bytes(batch["signature"][start:stop])
                tokens, counts = np.unique(
                    signature_bytes.view(np.int64), return_counts=True
                )
                shard_ids = ((tokens >> 32) + (1 << 31)) * num_shards >> 32
                offsets = np.append(find_run_starts(shard_ids), len(tokens))
                key_columns = {
                    "block": pa.repeat(batch["block"][start], len(offsets) - 1),
                    "shard": shard_ids[offsets[:-1]],
                }
                yield pa.record_batch(
                    key_columns | _build_token_count_columns(tokens, counts, offsets)
                )

    def merge_shard_counts(partial_counts: pa.Table) -> pa.Table:
        (tokens, offsets), (counts, _) = flatten_lists(
            partial_counts["tokens"]
        ), flatten_lists(partial_counts["counts"])
        _, token_indices = np.unique(tokens, return_inverse=True)
        counts = np.bincount(token_indices, counts).astype(np.int64)[token_indices]
        is_shared = counts > 1
        key_columns = {
            "block": partial_counts["block"],
            "shard": partial_counts["shard"],
        }
        return pa.table(
            key_columns
            | _build_token_count_columns(
                tokens[is_shared],
                counts[is_shared],
                sizes_to_offsets(is_shared)[offsets],
            )
        )

    schema = "block bigint, shard bigint, tokens array<bigint>, counts array<bigint>"
    return (
        blocks_df.select("block", "signature")
        .mapInArrow(count_block_tokens, schema)
        .groupBy("shard")
        .applyInArrow(merge_shard_counts, schema)
    )


def compute_prefixes(signatures_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the `prefix` tokens each document shares with another, given materialised signatures indexed by `node`.

    Tokens are ordered by (frequency, token); documents with no shared prefix tokens are dropped. `sketch` holds one
    byte per signature token. Counting equal bytes can overestimate collisions, but never misses one.
    """
    prefix_length = config.coordinates - config.matches + 1

    def extract_prefixes(block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        if not len(shared_counts):
            return pa.table({})
        tokens = (
            flatten_bytes(block["signature"].combine_chunks())[0]
            .view(np.int64)
            .reshape(len(block), -1)
        )
        shared_tokens, counts = (
            flatten_lists(shared_counts[name])[0] for name in ("tokens", "counts")
        )
        token_indices = (
            pc.index_in(tokens.ravel(), pa.array(shared_tokens))
            .fill_null(-1)
            .to_numpy()
        )
        frequencies = np.append(counts, 1)[token_indices].reshape(tokens.shape)
        prefix_indices = np.lexsort((tokens, frequencies))[:, :prefix_length]
        prefix, frequencies = (
            np.take_along_axis(matrix, prefix_indices, axis=1)
            for matrix in (tokens, frequencies)
        )
        is_shared = frequencies > 1
        postings = pa.StructArray.from_arrays(
            [frequencies[is_shared], prefix[is_shared]], ["frequency", "token"]
        )
        return (
            block.select(["node", "digest"])
            .append_column(
                "prefix",
                to_list_array(postings, sizes_to_offsets(is_shared.sum(axis=1))),
            )
            .append_column("sketch", _rows_to_binary_array(tokens.astype(np.uint8)))
            .filter(is_shared.any(axis=1))
        )

    non_empty_df = signatures_df.filter("n_shingles > 0")
    blocks_df = non_empty_df.selectExpr(
        "node", "digest", "signature", f"node DIV {BLOCK_DOCUMENTS} AS block"
    )
    parallelism = blocks_df.sparkSession.sparkContext.defaultParallelism
    shared_tokens_df = _find_shared_tokens(
        blocks_df,
        max(parallelism, blocks_df.count() * config.coordinates // TOKENS_PER_SHARD),
    )
    schema = "node bigint, digest binary, prefix array<struct<frequency: bigint, token: bigint>>, sketch binary"
    return (
        blocks_df.groupBy("block")
        .cogroup(shared_tokens_df.groupBy("block"))
        .applyInArrow(extract_prefixes, schema)
    )
