"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

Documents with identical shingle sets are collapsed into one node. Each node is indexed by its prefix tokens,
and signature collisions are counted for documents that share a posting list. Candidate pairs with enough
collisions are verified against their full shingle sets.

A posting list can be as large as a duplicate group, so lists are processed in tiles of bounded size, and
pairwise comparisons stay local to each task. The first pass links each document only to its best candidate,
which connects a group of n duplicates in n comparisons. The second pass covers all remaining pairs in each
list, skipping pairs that are already connected or are handled by an earlier list.

Per-list and per-group aggregates are materialised before being joined back to their members, because Spark
can split a skewed join between two tables, but not a join with an aggregate.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from holdfast.functions.sql import to_columns
from holdfast.llm.batches import (
    SLICE_BYTES,
    flatten_lists,
    sizes_to_offsets,
    offsets_to_row_indices,
    flatten_bytes,
    split_by_size,
    rebatch_by_key,
)
from holdfast.llm.components import (
    EDGES_SCHEMA,
    EDGES_PER_TASK,
    connected_components,
    replace_with_roots,
    find_local_components,
)
from holdfast.llm.corpus import to_keyed_rows, row_key, texts
from holdfast.llm.minhash import (
    SimilarityConfig,
    compute_prefixes,
    compute_shingle_sets,
    with_signatures,
)
from holdfast.operators.joins import broadcast_if_small
from holdfast.sources.storage import Stage, scratch, stage_as_table

TILE_DOCUMENTS = 256
ELEMENTS_AT_ONCE, COLUMNS_AT_ONCE = 500_000, 4096
KEY = row_key()


def compute_intersection_sizes(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the pairwise intersection sizes for a small number of hash sets. The diagonal is not meaningful."""
    num_batches = 1 + sum(map(len, hash_sets)) // ELEMENTS_AT_ONCE
    if num_batches == 1:
        return _compute_batch_intersections(hash_sets)
    return sum(
        _compute_batch_intersections(
            [hashes[hashes % num_batches == i] for hashes in hash_sets]
        )
        for i in range(num_batches)
    )


def _compute_batch_intersections(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    row_indices = offsets_to_row_indices(sizes_to_offsets([*map(len, hash_sets)]))
    _, inverse, counts = np.unique(
        np.concatenate(hash_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[inverse] > 1
    row_indices = row_indices[is_shared]
    col_indices = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
    sizes = np.zeros((len(hash_sets), len(hash_sets)), np.int64)
    num_columns = np.count_nonzero(counts > 1)
    for start in range(0, num_columns, COLUMNS_AT_ONCE):
        membership = np.zeros(
            (len(hash_sets), min(COLUMNS_AT_ONCE, num_columns - start)), np.float32
        )
        in_block = (col_indices >= start) & (col_indices < start + COLUMNS_AT_ONCE)
        membership[row_indices[in_block], col_indices[in_block] - start] = 1
        sizes += (membership @ membership.T).astype(np.int64)
    return sizes


def _count_collisions(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, None] == right[None]).sum(axis=2, dtype=np.int16)


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", "node")


def _build_posting_lists(
    prefixes: DataFrame, tile_documents: int, stage: Stage
) -> DataFrame:
    """Return a (`posting`, `node`) row for each member of every posting list with more than one node.

    Near duplicates share most of their prefix posting lists. Lists with the same first and last document are
    likely to overlap heavily, so they are merged under their earliest posting. Lists longer than a tile usually
    come from one large duplicate group, so they are merged on the first document alone.
    """
    postings = prefixes.selectExpr("node", "explode(prefix) AS posting")
    endpoint_aggs = to_columns(
        first="min(node)", last=f"IF(count(*) > {tile_documents}, NULL, max(node))"
    )
    list_endpoints = (
        postings.groupBy("posting")
        .agg(*endpoint_aggs)
        .filter("first IS DISTINCT FROM last")
    )
    posting_mapping = stage(
        list_endpoints.selectExpr(
            "posting", "min(posting) OVER (PARTITION BY first, last) AS earliest"
        )
    )
    return stage(
        postings.join(posting_mapping, "posting")
        .selectExpr("earliest AS posting", "node")
        .distinct()
    )


def _build_tiles(assignments: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a `tile` key for each posting list's (`low`, `high`) chunk pair, and join in the document data."""
    return assignments.selectExpr(
        "*", "unhex(md5(concat_ws(' ', posting.token, low, high))) AS tile"
    ).join(prefixes, "node")


def _assign_best_candidate_pairs(
    prefixes: DataFrame,
    postings: DataFrame,
    config: SimilarityConfig,
    tile_documents: int,
    stage: Stage,
) -> DataFrame:
    """Assign each document to a `tile` with its best candidate: the earlier document with the most collisions."""
    min_collisions = config.matches

    def select_best_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_key(batches, "tile"):
            sketches = flatten_bytes(batch["sketch"])[0].reshape(len(batch), -1)
            best_indices, max_collisions = np.zeros((2, len(batch)), np.int64)
            for start, stop in pairwise(offsets):
                counts = np.tril(
                    _count_collisions(sketches[start:stop], sketches[start:stop]), -1
                )
                best_indices[start:stop], max_collisions[start:stop] = (
                    start + counts.argmax(axis=1),
                    counts.max(axis=1),
                )
            pairs = batch.select(["tile", "node"]).append_column(
                "partner", batch["node"].take(best_indices)
            )
            yield pairs.append_column("collisions", pa.array(max_collisions)).filter(
                max_collisions >= min_collisions
            )

    list_aggs = to_columns(
        chunks=f"ceil(count(*) / {tile_documents})", first="min(node)"
    )
    list_stats = stage(postings.groupBy("posting").agg(*list_aggs))
    # Replicate each list's first document to all of its tiles so that the tiles can connect through it.
    chunk_expr = "explode(IF(node = first, sequence(0, chunks - 1), array(pmod(xxhash64(node, posting), chunks))))"
    assignments = postings.join(list_stats, "posting").select(
        "posting", "node", *to_columns(low=chunk_expr, high="0")
    )
    tiles = _partition_by_tile(
        _build_tiles(assignments, prefixes).select("tile", "node", "sketch")
    )
    pairs = tiles.mapInArrow(
        select_best_candidates,
        "tile binary, node bigint, partner bigint, collisions bigint",
    )
    best_pairs = pairs.groupBy("node").agg(
        *to_columns(best="max(struct(collisions, tile, partner))")
    )
    return best_pairs.selectExpr(
        "best.tile", "explode(array(node, best.partner)) AS node"
    ).distinct()


def _assign_unresolved_tiles(
    postings: DataFrame, tile_documents: int, stage: Stage
) -> DataFrame:
    """Assign tiles that cover every pair in a posting list, except pairs within a long list's largest component."""
    list_aggs = to_columns(size="sum(count)", largest="max(struct(count, component))")
    list_stats = (
        postings.groupBy("posting", "component")
        .count()
        .groupBy("posting")
        .agg(*list_aggs)
    )
    # Mixed chunks are numbered first, followed by uniform chunks, which contain only the largest component.
    uniform_size = f"IF(size > {tile_documents}, largest.count, 0)"
    chunk_counts = to_columns(
        mixed=f"ceil((size - {uniform_size}) / {tile_documents})",
        uniform=f"ceil({uniform_size} / {tile_documents})",
    )
    chunk_expr = """IF(uniform > 0 AND component = largest.component,
        mixed + pmod(xxhash64(node), uniform), pmod(xxhash64(node), mixed)) AS own"""
    tile_columns = to_columns(
        low="least(own, other)", high="greatest(own, other)", side="int(own > other)"
    )
    return (
        postings.join(
            stage(
                list_stats.filter("largest.count < size").select(
                    "posting", "largest", *chunk_counts
                )
            ),
            "posting",
        )
        .selectExpr("*", chunk_expr)
        .selectExpr(
            "*",
            "explode(sequence(0, mixed + IF(own < mixed, uniform, 0) - 1)) AS other",
        )
        .select("posting", "node", "component", *tile_columns)
    )


def _assign_remaining_pairs(
    prefixes: DataFrame,
    postings: DataFrame,
    config: SimilarityConfig,
    tile_documents: int,
    stage: Stage,
) -> DataFrame:
    """Assign a `tile` to both documents of each pair that has enough collisions and does not yet share a `component`."""
    min_collisions = config.matches

    def filter_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_key(batches, "tile"):
            sketches = flatten_bytes(batch["sketch"])[0].reshape(len(batch), -1)
            sides, components = batch["side"].to_numpy(), batch["component"].to_numpy()
            earlier_tokens, token_offsets = flatten_lists(batch["earlier"])
            is_candidate = np.zeros(len(batch), bool)
            for start, stop in pairwise(offsets):
                left, right = (
                    start + np.flatnonzero(sides[start:stop] == side) for side in (0, 1)
                )
                right = right if len(right) else left
                pair_mask = (
                    _count_collisions(sketches[left], sketches[right]) >= min_collisions
                )
                pair_mask &= components[left, None] != components[right]
                if pair_mask.any():
                    earlier_overlap = compute_intersection_sizes(
                        [
                            earlier_tokens[a:b]
                            for a, b in pairwise(token_offsets[start : stop + 1])
                        ]
                    )
                    pair_mask &= (
                        earlier_overlap[np.ix_(left - start, right - start)] == 0
                    )
                    is_candidate[left[pair_mask.any(axis=1)]] = is_candidate[
                        right[pair_mask.any(axis=0)]
                    ] = True
            yield batch.select(["tile", "node"]).filter(is_candidate)

    earlier_tokens_expr = "filter(prefix, own -> own < posting).token AS earlier"
    tiles = _build_tiles(
        _assign_unresolved_tiles(postings, tile_documents, stage), prefixes
    )
    partitioned = _partition_by_tile(
        tiles.selectExpr(
            "tile", "node", "side", "component", "sketch", earlier_tokens_expr
        )
    )
    return partitioned.mapInArrow(filter_candidates, "tile binary, node bigint")


def _verify_candidates(
    assignments: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges connecting the documents in each tile whose exact Jaccard similarity meets the threshold."""

    def find_similar_pairs(
        nodes: np.ndarray, shingle_sets: Sequence[np.ndarray]
    ) -> np.ndarray:
        intersections = compute_intersection_sizes(shingle_sets)
        sizes = np.array([*map(len, shingle_sets)])
        return nodes[
            np.argwhere(
                np.tril(
                    100 * intersections
                    >= config.min_percent * (sizes[:, None] + sizes - intersections),
                    -1,
                )
            )
        ]

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_key(batches, "tile"):
            tile_bytes = np.add.reduceat(
                pc.binary_length(batch["text"]).to_numpy(), offsets[:-1]
            )
            for start, stop in split_by_size(tile_bytes, SLICE_BYTES):
                batch_slice = batch[offsets[start] : offsets[stop]]
                nodes, shingle_sets = batch_slice[
                    "node"
                ].to_numpy(), compute_shingle_sets(
                    batch_slice["text"], config.shingle_words
                )
                tile_bounds = pairwise(offsets[start : stop + 1] - offsets[start])
                yield find_local_components(
                    *np.concatenate(
                        [
                            find_similar_pairs(nodes[a:b], shingle_sets[a:b])
                            for a, b in tile_bounds
                        ]
                    ).T
                )

    return _partition_by_tile(assignments.join(node_texts, "node")).mapInArrow(
        verify_partition, EDGES_SCHEMA
    )


def _assign_components(
    documents: DataFrame,
    config: SimilarityConfig,
    tile_documents: int,
    edges_per_task: int,
) -> DataFrame:
    """Return each row's `key`, `n_shingles` and `component_id`, with `stays` flagging the one row to keep per group."""
    spark = documents.sparkSession
    keyed_texts = texts(documents, key=KEY).drop("doc_id")
    with scratch(spark, "near-duplicates") as stage:
        with scratch(spark, "signatures") as stage_signatures:
            signatures = stage_signatures(
                with_signatures(keyed_texts, config).selectExpr(
                    "*", "monotonically_increasing_id() AS node"
                )
            )
            members = stage(signatures.drop("signature"))
            dedup_aggs = to_columns(
                node="min(node)", prefix="first(prefix)", sketch="first(sketch)"
            )
            prefixes = stage(
                compute_prefixes(signatures, config).groupBy("digest").agg(*dedup_aggs)
            )
        postings = _build_posting_lists(prefixes, tile_documents, stage)
        candidate_keys = broadcast_if_small(
            members.join(postings, "node", "semi").select("key", "node")
        )
        node_texts = stage(
            keyed_texts.join(candidate_keys, "key")
            .groupBy("node")
            .agg(*to_columns(text="first(text)"))
        )

        best_candidates = _assign_best_candidate_pairs(
            prefixes, postings, config, tile_documents, stage
        )
        roots = connected_components(
            _verify_candidates(best_candidates, node_texts, config),
            stage,
            edges_per_task,
        )
        labelled_postings = stage(
            replace_with_roots(
                postings.selectExpr("*", "node AS component"), "component", roots
            )
        )
        remaining_candidates = _assign_remaining_pairs(
            prefixes, labelled_postings, config, tile_documents, stage
        )
        edges = roots.unionByName(
            _verify_candidates(remaining_candidates, node_texts, config)
        )
        roots = connected_components(edges, stage, edges_per_task)

        # Group by component root, falling back to the shingle set digest. A document with no words uses its own node id.
        digest_roots = replace_with_roots(
            prefixes.selectExpr("digest", "node AS root"), "root", roots
        )
        group_key = "struct(IF(n_shingles = 0, node, root), IF(root IS NULL, digest, NULL)) AS group"
        grouped = stage(
            members.join(digest_roots, "digest", "left").selectExpr(
                "key", "node", "n_shingles", group_key
            )
        )
        representatives = stage(
            grouped.groupBy("group").agg(
                *to_columns(first="min(struct(key.doc_id IS NULL, key, node))")
            )
        )
        output_columns = to_columns(
            component_id="first.key.doc_id", stays="node = first.node"
        )
        return stage_as_table(
            grouped.join(representatives, "group").select(
                "key", "n_shingles", *output_columns
            ),
            "duplicate-groups",
        )


def find_near_duplicate_groups(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    tile_documents: int = TILE_DOCUMENTS,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `documents`.

    `component_id` is the smallest id in the row's connected component of similar texts, and `kept` is true when
    it equals the row's id. The similarity threshold is inclusive. Null texts and texts with no words never match.
    Every row is treated as a document, including duplicate rows and rows that share an id. Rows with a null id
    are matched normally, but `component_id` is null only if no member has an id. Other columns are ignored.
    `tile_documents` and `edges_per_task` are tuning parameters and do not affect the result.
    """
    groups = _assign_components(documents, config, tile_documents, edges_per_task)
    return groups.selectExpr(
        "key.doc_id",
        "n_shingles",
        "component_id",
        "key.doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id from each `find_near_duplicate_groups` group, preserving all columns."""
    groups = _assign_components(documents, config, TILE_DOCUMENTS, EDGES_PER_TASK)
    flags_by_key = groups.groupBy("key").agg(
        *to_columns(all_stay="bool_and(stays)", one_stays="bool_or(stays)")
    )
    duplicate_keys = flags_by_key.filter("NOT all_stay")
    keyed_rows = to_keyed_rows(documents, KEY)
    unaffected_rows = keyed_rows.join(
        broadcast_if_small(duplicate_keys.select("key")), "key", "anti"
    )
    duplicate_rows = keyed_rows.join(
        broadcast_if_small(duplicate_keys.filter("one_stays").select("key")),
        "key",
        "semi",
    )
    return unaffected_rows.unionByName(duplicate_rows.dropDuplicates(["key"])).select(
        "row.*"
    )
