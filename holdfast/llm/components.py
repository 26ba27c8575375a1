"""Connected components of a graph with bigint node IDs.

Each iteration links every node to its smallest neighbour and contracts the resulting trees, using only partial
aggregates and joins that Spark can split on skew. This repeats until the graph fits in a single bounded task.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.functions.sql import to_columns
from holdfast.sources.storage import Stage

EDGES_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 1_000_000


def find_local_components(
    src_nodes: np.ndarray, dst_nodes: np.ndarray
) -> pa.RecordBatch:
    """Find components in memory, mapping each non-root `node` to its `root`, the smallest node in its component."""
    nodes, node_indices = np.unique(
        np.concatenate([src_nodes, dst_nodes]), return_inverse=True
    )
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _find_partition_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield find_local_components(edges["node"].to_numpy(), edges["root"].to_numpy())


def replace_with_roots(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root, leaving unmatched nodes unchanged."""
    joined_df = df.join(
        roots_df.selectExpr(f"node AS {column}", "root AS its_root"), column, "left"
    )
    return joined_df.selectExpr(
        f"* EXCEPT ({column}, its_root)", f"coalesce(its_root, {column}) AS {column}"
    )


def _compress_paths(parents_df: DataFrame, stage: Stage) -> DataFrame:
    """Link each node of a forest directly to its root by pointer jumping, halving the depth with every join."""
    while True:
        grandparents_df = stage(
            replace_with_roots(
                parents_df.selectExpr("node", "root", "root AS parent"),
                "root",
                parents_df,
            )
        )
        parents_df = grandparents_df.select("node", "root")
        if grandparents_df.filter("root != parent").isEmpty():
            return parents_df


def connected_components(
    edges_df: DataFrame, stage: Stage, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root node to the smallest node in its component. Input edges must satisfy `root` < `node`."""
    edges_df = stage(edges_df)
    if edges_df.count() <= edges_per_task:
        return stage(
            edges_df.coalesce(1).mapInArrow(_find_partition_components, EDGES_SCHEMA)
        )
    forest_df = _compress_paths(
        stage(edges_df.groupBy("node").agg(*to_columns(root="min(root)"))), stage
    )
    cross_edges_df = replace_with_roots(
        replace_with_roots(edges_df, "node", forest_df), "root", forest_df
    ).filter("node != root")
    contracted_df = cross_edges_df.select(
        *to_columns(node="greatest(node, root)", root="least(node, root)")
    ).distinct()
    roots_df = connected_components(contracted_df, stage, edges_per_task)
    return stage(replace_with_roots(forest_df, "root", roots_df).unionByName(roots_df))
