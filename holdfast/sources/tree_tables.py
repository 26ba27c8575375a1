"""Tree model serialization, with one row per tree: `tree_id`, `task`, `model` and an array of `nodes`."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from holdfast.models.trees import LEAF, Tree, TreeModel
from holdfast.sources.tables import SCHEMAS

CHURN_TASK, VALUE_TASK = "churn", "clv"

# Each Spark task holds its scoring models in memory, at about 40 bytes per node.
MAX_NODES = 30_000_000


class ModelId(NamedTuple):
    """Composite key of a saved model."""

    task: str
    model: str


def _build_tree(nodes: pa.StructArray, features: pa.Array) -> Tree:
    def read_field(name: str, fill_value: float | bool) -> np.ndarray:
        return nodes.field(name).fill_null(fill_value).to_numpy(zero_copy_only=False)

    feature = pc.index_in(nodes.field("feature"), features).fill_null(LEAF).to_numpy()
    node_indices = np.arange(len(nodes), dtype=np.int32)
    left, right = (
        np.where(feature == LEAF, node_indices, read_field(side, 0))
        for side in ("left_child", "right_child")
    )
    threshold, leaf, cover = (
        read_field(name, 0.0) for name in ("threshold", "leaf", "cover")
    )
    return Tree(
        feature, threshold, left, right, read_field("missing_left", False), leaf, cover
    )


def load_models(
    trees_df: DataFrame, max_nodes: int = MAX_NODES, inputs: Sequence[str] = ()
) -> dict[ModelId, TreeModel]:
    """Load the models in a tree table after checking their total node count against `max_nodes`.

    A model's features are `inputs` if provided, otherwise the features it splits on, sorted by name.
    """
    if (
        node_count := trees_df.selectExpr("coalesce(sum(size(nodes)), 0)").first()[0]
    ) > max_nodes:
        raise ValueError(
            f"the models have {node_count} nodes, over the limit of {max_nodes}; load fewer at a time"
        )
    table = trees_df.toArrow().sort_by("tree_id")
    trees_by_model = defaultdict(list)
    for task, model, tree in zip(
        table["task"].to_pylist(), table["model"].to_pylist(), table["nodes"]
    ):
        trees_by_model[ModelId(task, model)].append(tree.values)
    models = {}
    for model_id, trees in trees_by_model.items():
        split_features = (
            pa.chunked_array(tree.field("feature") for tree in trees)
            .unique()
            .drop_null()
            .sort()
        )
        features = pa.array(inputs) if inputs else split_features
        model_trees = tuple(_build_tree(tree, features) for tree in trees)
        models[model_id] = TreeModel(
            tuple(features.to_pylist()), model_trees, model_id.task == CHURN_TASK
        )
    return models


def get_required_model(
    models: dict[ModelId, TreeModel], task: str, name: str
) -> TreeModel:
    """Return the requested model, or raise a `LookupError` listing the available models."""
    if (task, name) not in models:
        raise LookupError(
            f"there is no {task} model named {name!r}, only {sorted(map(tuple, models))}"
        )
    return models[ModelId(task, name)]


def build_tree_table(
    spark: SparkSession, model_id: ModelId, model: TreeModel
) -> DataFrame:
    """Serialize a model to the table format read by `load_models`."""
    flat_nodes = Tree(*map(np.concatenate, zip(*model.trees)))
    is_leaf = flat_nodes.feature == LEAF
    fields = {
        "feature": pa.array(model.features, pa.string()).take(
            pa.array(flat_nodes.feature, mask=is_leaf)
        ),
        "threshold": pa.array(flat_nodes.threshold, mask=is_leaf),
        "left_child": pa.array(flat_nodes.left, mask=is_leaf),
        "right_child": pa.array(flat_nodes.right, mask=is_leaf),
        "missing_left": pa.array(flat_nodes.missing_left, mask=is_leaf),
        "leaf": pa.array(flat_nodes.leaf, mask=~is_leaf),
        "cover": pa.array(flat_nodes.cover),
    }
    tree_count = len(model.trees)
    offsets = np.cumsum(
        [0, *(len(tree.feature) for tree in model.trees)], dtype=np.int32
    )
    nodes = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
    id_columns = {
        column: [value] * tree_count for column, value in model_id._asdict().items()
    }
    columns = {"tree_id": np.arange(tree_count), **id_columns, "nodes": nodes}
    return spark.createDataFrame(pa.table(columns), SCHEMAS["saved_trees"])
