"""Exact maximum inner product search using tiled matrix multiplication.

Queries are hash-partitioned into blocks and candidates into shards. Each task multiplies a block by a shard and
keeps the top results per query; these partial results are then merged by tree aggregation. Score matrices are
never shuffled and nothing is broadcast, so neither side has to fit in memory.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import IntegralType

from holdfast.functions.sql import to_columns
from holdfast.llm.batches import to_list_array, flatten_lists

SCORES_PER_BATCH = 1 << 21
LONG_MAX = 2**63 - 1


def _filter_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    all_finite = "forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    typed = vectors.select(
        *to_columns(
            vec_id="bigint(vec_id)", vector=f"CAST(vector AS array<{element_type}>)"
        )
    )
    return typed.filter(f"vec_id IS NOT NULL AND {all_finite}")


def _group_by_tile(
    vectors: DataFrame,
    bucket_col: str,
    n_buckets: int,
    replica_col: str,
    n_replicas: int,
) -> GroupedData:
    """Deduplicate vectors by id, hash them into buckets and replicate them for every bucket of the other side."""
    deduplicated = vectors.groupBy("vec_id").agg(*to_columns(vector="min(vector)"))
    tile_keys = {
        bucket_col: f"int(pmod(xxhash64(vec_id), {n_buckets}))",
        replica_col: f"explode(sequence(0, {n_replicas - 1}))",
    }
    return deduplicated.select("*", *to_columns(**tile_keys)).groupBy("block", "shard")


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    components, offsets = flatten_lists(vectors)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), sizes.max()), components.dtype)
    matrix[np.arange(sizes.max()) < sizes[:, None]] = components
    return matrix


def _select_compute_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return the fastest dtype that computes integer inner products without rounding or overflow."""
    if queries.dtype.kind == "f":
        return np.float64
    max_magnitudes = (
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in (queries, candidates)
    )
    bound = math.prod(max_magnitudes) * queries.shape[1]
    return np.float64 if bound < 2**53 else np.int64 if bound <= LONG_MAX else object


def _top_k_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's `k` highest scores, unranked. Ties go to the lower index."""
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    above, tied = scores > cutoff, scores == cutoff
    selected = above | (
        tied
        & (tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True))
    )
    return np.nonzero(selected)[1].reshape(-1, k)


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.ListArray:
    """Return the top `k` candidates in a shard for each query in a block."""
    shard, k = shard.sort_by("vec_id"), min(k, len(shard))
    queries = _to_matrix(block["vector"])
    candidates = _to_matrix(shard["vector"])
    n_dims = min(queries.shape[1], candidates.shape[1])
    compute_dtype = _select_compute_dtype(queries, candidates)
    transposed = candidates[:, :n_dims].astype(compute_dtype).T
    top_indices, scores = [], []
    for query_batch in np.array_split(
        queries[:, :n_dims], math.ceil(len(block) * len(shard) / SCORES_PER_BATCH)
    ):
        products = query_batch.astype(compute_dtype) @ transposed
        if compute_dtype is object:
            products = products.clip(-LONG_MAX, LONG_MAX).astype(np.int64)
        elif queries.dtype.kind == "f":
            products = np.nan_to_num(products, copy=False, nan=-np.inf)
        top_indices.append(_top_k_columns(products, k))
        scores.append(
            np.take_along_axis(products, top_indices[-1], axis=1).astype(queries.dtype)
        )
    ids = shard["vec_id"].to_numpy()[np.concatenate(top_indices).ravel()]
    matches = pa.StructArray.from_arrays(
        [-np.concatenate(scores).ravel(), ids], ["negated_score", "vec_id"]
    )
    return to_list_array(matches, np.arange(len(block) + 1) * k)


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    block_rows: int = 16_384,
    shard_rows: int = 16_384,
    fan_in: int = 64,
) -> DataFrame:
    """Return up to `k` candidates per query by highest inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an array column `vector`; other columns are ignored. A query never matches its own
    id, and ties go to the smaller id. Integer vectors give exact long scores, clamped to ±(2^63 - 1) on
    overflow; other vectors give doubles. The shorter of two vectors is zero-padded. Rows with a null id, a null
    vector, or a null or non-finite component are dropped. Rows are deduplicated by id, keeping the smallest
    vector in sort order. The result is empty if either input is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    input_types = (
        df.schema["vector"].dataType.elementType for df in (queries, candidates)
    )
    element_type = (
        "bigint"
        if all(isinstance(input_type, IntegralType) for input_type in input_types)
        else "double"
    )
    queries, candidates = _filter_valid_vectors(
        queries, element_type
    ), _filter_valid_vectors(candidates, element_type)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    n_shards = math.ceil(max(parallelism / n_blocks, candidates.count() / shard_rows))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return pa.table({})
        # Fetch one extra candidate, because self-matches are filtered out later.
        top_matches = _search_tile(block, shard, k + 1)
        return pa.table(
            {"query_id": block["vec_id"], "shard": block["shard"], "best": top_matches}
        )

    query_groups = _group_by_tile(queries, "block", n_blocks, "shard", n_shards)
    candidate_groups = _group_by_tile(candidates, "shard", n_shards, "block", n_blocks)
    schema = f"query_id bigint, shard int, best array<struct<negated_score: {element_type}, vec_id: bigint>>"
    matches = query_groups.cogroup(candidate_groups).applyInArrow(search, schema)
    merge_expr = f"slice(sort_array(filter(flatten(collect_list(best)), found -> found.vec_id != query_id)), 1, {k})"
    while True:
        matches = matches.groupBy(
            "query_id", *to_columns(shard=f"shard DIV {fan_in}")
        ).agg(*to_columns(best=merge_expr))
        n_shards = math.ceil(n_shards / fan_in)
        if n_shards == 1:
            break
    ranked = matches.selectExpr("query_id", "posexplode(best) AS (place, found)")
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "found.vec_id", "-found.negated_score AS score"
    )
