"""Forests stored as DataFrames with one row per tree.

A forest grows with its training data, so it is never collected to one machine. For inference, row blocks
are cogrouped with tree batches in tasks of bounded size, and the partial sums are then aggregated per row.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from holdfast.functions.sql import lookup, to_columns
from holdfast.models.splits import gain_shares
from holdfast.models.trees import Tree, TreeModel
from holdfast.operators.arrays import to_matrix, to_vectors, vector

TREE_SCHEMA = (
    "forest int, tree_id int, node_count bigint, gains array<double>, nodes binary"
)
BATCH_NODES, BLOCK_ROWS = 2_000_000, 250_000
# Larger batches let more rows share tree traversals when computing explanations.
_ROWS_PER_BATCH = 90_000

# Maps trees and a (feature, row) matrix to a (measure, row) matrix that is additive across trees.
Measure = Callable[[TreeModel, np.ndarray], np.ndarray]


def mean_over_trees(
    df: DataFrame,
    key: str,
    trees_df: DataFrame,
    features: Sequence[str],
    measure: Measure,
) -> DataFrame:
    """Average a measure over each forest's trees, returning `means` per unique row `key` and `forest`."""
    forest_sizes = (
        trees_df.groupBy("forest")
        .agg(*to_columns(trees="count(*)", nodes="sum(node_count)"))
        .collect()
    )
    num_blocks = max(1, math.ceil(df.count() / BLOCK_ROWS))
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_batches = math.ceil(
        max(
            sum(size.nodes for size in forest_sizes) / BATCH_NODES,
            num_cores / num_blocks,
        )
    )

    def compute_partial_sums(row_block: pa.Table, tree_batch: pa.Table) -> pa.Table:
        results = []
        for forest in tree_batch["forest"].unique():
            forest_trees = tree_batch.filter(
                pc.equal(tree_batch["forest"], forest)
            ).sort_by("tree_id")
            model = TreeModel(
                tuple(features),
                tuple(map(Tree.unpacked, forest_trees["nodes"].to_pylist())),
                False,
            )
            for chunk in row_block.combine_chunks().to_batches(_ROWS_PER_BATCH):
                sums = to_vectors(
                    np.atleast_2d(
                        measure(model, to_matrix(chunk["inputs"], len(features)))
                    )
                )
                key_cols = {
                    "key": chunk["key"],
                    "forest": pa.repeat(forest, len(chunk)),
                    "batch": chunk["batch"],
                }
                results.append(pa.table(key_cols | {"sums": sums}))
        return pa.concat_tables(results) if results else pa.table({})

    row_keys = to_columns(
        block=f"int(pmod(xxhash64({key}), {num_blocks}))",
        batch=f"explode(sequence(0, {num_batches - 1}))",
    )
    tree_keys = to_columns(
        block=f"explode(sequence(0, {num_blocks - 1}))",
        batch=f"pmod(tree_id + 997 * forest, {num_batches})",
    )
    inputs = df.select(
        *to_columns(key=key, inputs=vector(features)), *row_keys
    ).groupBy("block", "batch")
    cogrouped = inputs.cogroup(
        trees_df.select("forest", "tree_id", "nodes", *tree_keys).groupBy(
            "block", "batch"
        )
    )
    schema = f"key {df.schema[key].dataType.simpleString()}, forest int, batch int, sums array<double>"
    # Sum in a fixed order so that identical rows get bitwise-identical results.
    sum_expr = "aggregate(slice(parts, 2, size(parts)), parts[0], (a, b) -> zip_with(a, b, (x, y) -> x + y))"
    tree_count = lookup("forest", {size.forest: size.trees for size in forest_sizes})
    return (
        cogrouped.applyInArrow(compute_partial_sums, schema)
        .groupBy("key", "forest")
        .agg(*to_columns(parts="sort_array(collect_list(struct(batch, sums))).sums"))
        .selectExpr(
            f"key AS {key}",
            "forest",
            f"explode(array(transform({sum_expr}, sum -> sum / {tree_count}))) AS means",
        )
    )


@dataclass(frozen=True)
class StoredForest:
    """A single forest in a `TREE_SCHEMA` DataFrame. Its prediction is the mean of its trees' probabilities."""

    features: tuple[str, ...]
    table: DataFrame
    number: int

    @property
    def trees(self) -> DataFrame:
        """The rows of `table` that belong to this forest."""
        return self.table.filter(f"forest = {self.number}")

    def gain_shares(self) -> dict[str, float]:
        """Return each feature's importance as its share of the total split gain."""
        sum_exprs = (f"sum(gains[{index}])" for index in range(len(self.features)))
        return gain_shares(
            self.features, np.array(self.trees.selectExpr(*sum_exprs).first())
        )

    def with_means(self, df: DataFrame, key: str, measure: Measure) -> DataFrame:
        """Add a `means` column with the measure averaged over the trees. `key` must be unique per row."""
        return df.join(
            mean_over_trees(df, key, self.trees, self.features, measure).drop("forest"),
            key,
        )
