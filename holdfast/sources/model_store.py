"""Persistence for models, their metadata and extracts under `<root>/models/<task>/<level>/<date>/`."""

import json
import platform
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame, Observation, SparkSession

from holdfast import __version__
from holdfast.functions.sql import to_columns
from holdfast.models.linear import LinearModel
from holdfast.models.predicting import Model
from holdfast.models.stored_forest import TREE_SCHEMA, StoredForest
from holdfast.models.trees import TreeModel
from holdfast.schema import SPLIT_ROLES
from holdfast.session import run_concurrently
from holdfast.sources.extracts import FINAL_CHURN_MODELS, ExtractFile, write_csv
from holdfast.sources.files import glob_entries, read_text, write_text
from holdfast.sources.tree_tables import ModelId, load_models, build_tree_table


def today() -> date:
    """Return the current UTC date, under which new models are saved."""
    return datetime.now(UTC).date()


@dataclass(frozen=True)
class ModelSlot:
    """Storage location of a model for a given date. Saving again overwrites only that model's files."""

    root: str
    task: str
    level: str
    name: str
    day: date = field(default_factory=today)

    def path(self, suffix: str) -> str:
        """Return the path of the model artifact with the given suffix."""
        return f"{self.root}/models/{self.task}/{self.level}/{self.day}/{self.name}{suffix}"

    @property
    def working_rows(self) -> str:
        """Staging path for the data of the model's latest run, regardless of date."""
        return f"{self.root}/working/{self.task}-{self.level}-{self.name}"


def write_extracts(df: DataFrame, slot: ModelSlot) -> dict[str, dict]:
    """Write each split (`jeu`) as CSV and return the extract metadata keyed by split role."""
    spark = df.sparkSession

    def write_split(split: str) -> dict:
        path = slot.path(f"_{SPLIT_ROLES[split]}.csv")
        observation = Observation()
        split_df = df.filter(f"jeu = '{split}'").drop("jeu")
        write_csv(split_df.observe(observation, *to_columns(rows="count(*)")), path)
        return {
            "file": path.rpartition("/")[2],
            **observation.get,
            "columns": len(split_df.columns),
            "header": split_df.columns,
        }

    return run_concurrently(
        spark,
        {role: partial(write_split, split) for split, role in SPLIT_ROLES.items()},
    )


def write_metadata(
    spark: SparkSession, slot: ModelSlot, metadata: Mapping[str, object]
) -> None:
    """Write the slot's JSON metadata. It is written last, so it also serves as the completion marker."""
    versions = {
        "holdfast": __version__,
        "python": platform.python_version(),
        "spark": spark.version,
    }
    header = {
        "model": slot.name,
        "saved_at": datetime.now(UTC).isoformat(timespec="seconds"),
        "versions": versions,
    }
    write_text(spark, slot.path(".json"), json.dumps({**header, **metadata}, indent=2))


def read_metadata(spark: SparkSession, slot: ModelSlot) -> dict:
    """Read the slot's JSON metadata."""
    return json.loads(read_text(spark, slot.path(".json")))


def save_model(spark: SparkSession, slot: ModelSlot, model: Model) -> dict[str, object]:
    """Save a model's trees, if any, and return the metadata entries required by `load_model`."""
    if isinstance(model, LinearModel):
        return {"linear": asdict(model)}
    if isinstance(model, StoredForest):
        model.trees.write.parquet(slot.path("_trees"), mode="overwrite")
        return {"forest": model.number}
    build_tree_table(spark, ModelId(slot.task, slot.name), model).write.parquet(
        slot.path("_trees"), mode="overwrite"
    )
    return {"log_odds": model.log_odds}


def load_model(spark: SparkSession, slot: ModelSlot) -> Model:
    """Load a saved model. Its predictions are identical to those at training time."""
    metadata = read_metadata(spark, slot)
    if "linear" in metadata:
        return LinearModel(**metadata["linear"])
    features = tuple(metadata["features"])
    if "forest" in metadata:
        return StoredForest(
            features,
            spark.read.schema(TREE_SCHEMA).parquet(slot.path("_trees")),
            metadata["forest"],
        )
    [model] = load_models(
        spark.read.parquet(slot.path("_trees")), inputs=features
    ).values()
    return TreeModel(features, model.trees, metadata["log_odds"])


def _list_newest_first(spark: SparkSession, pattern: str) -> list[tuple[date, str]]:
    """List (day, name) pairs for paths matching `<folder>/<day>/<name>`, sorted by day descending, then by name."""
    matches = sorted(
        entry.path.removesuffix("/_SUCCESS").split("/")[-2:]
        for entry in glob_entries(spark, pattern)
    )
    return sorted(
        ((date.fromisoformat(day), name) for day, name in matches),
        key=itemgetter(0),
        reverse=True,
    )


def find_latest_slot(
    spark: SparkSession, root: str, task: str, level: str, name: str = "*"
) -> ModelSlot:
    """Return the slot of the latest complete model, breaking ties by name. Slots with only extracts are skipped."""
    for day, file_name in _list_newest_first(
        spark, f"{root}/models/{task}/{level}/*/{name}.json"
    ):
        slot = ModelSlot(root, task, level, file_name.removesuffix(".json"), day)
        if read_metadata(spark, slot).keys() & {"linear", "forest", "log_odds"}:
            return slot
    raise LookupError(f"no model is saved in {root}/models/{task}/{level}")


def find_latest_train_extract(
    spark: SparkSession, root: str, folder: str = FINAL_CHURN_MODELS
) -> ExtractFile:
    """Return the latest complete training extract, breaking ties by name. Its path is `<root>/models/<file>`."""
    matches = _list_newest_first(
        spark, f"{root}/models/{folder}/*/*_train.csv/_SUCCESS"
    )
    if not matches:
        raise LookupError(f"no training extract is saved in {root}/models/{folder}")
    return ExtractFile(folder, *matches[0])
