"""Prepare the train, validation and test datasets that models consume."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from holdfast.functions.sql import literal_list, to_columns
from holdfast.models.rows import TrainingRows
from holdfast.schema import (
    CHURN,
    FEATURES,
    KEY,
    LIFETIME_VALUE,
    LINEAR_VALUE_FEATURES,
    REDUCED_FEATURES,
    SPLIT_ROLES,
)
from holdfast.session import run_concurrently
from holdfast.sources.files import new_temp_path, working_folder
from holdfast.sources.model_store import (
    ModelSlot,
    today,
    write_extracts,
    write_metadata,
)
from holdfast.sources.storage import create_local_df, stored

SPLITS = tuple(SPLIT_ROLES)
TASKS = {CHURN: "classification", LIFETIME_VALUE: "regression"}

# The target, model level and features for each set of training extracts.
FEATURE_SETS = {
    "churn_full": (CHURN, "baseline", FEATURES),
    "churn_reduced": (CHURN, "final", REDUCED_FEATURES),
    "value_full": (LIFETIME_VALUE, "final", FEATURES),
    "value_linear": (LIFETIME_VALUE, "baseline", LINEAR_VALUE_FEATURES),
}


@dataclass(frozen=True)
class Dataset:
    """Rows with non-null `client_id`, target, features and split (`jeu`), plus each split's size and target mean."""

    rows: DataFrame
    target: str
    features: tuple[str, ...]
    sizes: dict[str, int]
    means: dict[str, float]

    def part(self, split: str) -> DataFrame:
        """Return the rows of the given split."""
        return self.rows.filter(f"jeu = '{split}'")

    @property
    def training(self) -> TrainingRows:
        """The TRAIN split and its metadata, which is the only data exposed to model fitting."""
        row_count = self.sizes["TRAIN"]
        target_mean = self.means["TRAIN"]
        return TrainingRows(
            self.part("TRAIN"), KEY, self.target, self.features, row_count, target_mean
        )


def validate_features(features: Sequence[str]) -> tuple[str, ...]:
    """Reject an empty feature list, duplicates, and features that are unknown or excluded for target leakage."""
    if invalid_features := [name for name in features if name not in FEATURES]:
        raise ValueError(f"unknown or excluded features: {invalid_features}")
    if not features or len(set(features)) < len(features):
        raise ValueError("give at least one feature, and each only once")
    return tuple(features)


def _filter_complete_rows(
    gold_df: DataFrame,
    target: str,
    features: Sequence[str],
    carried: Sequence[str] = (),
) -> DataFrame:
    selected_df = gold_df.selectExpr(
        KEY, target, *validate_features(features), *carried, "jeu"
    )
    required_columns = (
        field.name
        for field in selected_df.schema
        if field.nullable and field.name not in carried
    )
    return selected_df.filter(
        " AND ".join(["true", *(f"{name} IS NOT NULL" for name in required_columns)])
    )


def _materialize_dataset(
    df: DataFrame, target: str, features: Sequence[str], sets: Sequence[str], path: str
) -> Dataset:
    """Materialize the rows as a table partitioned by split, so that reading one split prunes the others."""
    table_df = stored(df.filter(f"jeu IN ({literal_list(sets)})"), path, "jeu")
    split_stats = (
        table_df.groupBy("jeu")
        .agg(*to_columns(size="count(*)", mean=f"avg(double({target}))"))
        .collect()
    )
    sizes = {row.jeu: row.size for row in split_stats}
    means = {row.jeu: row.mean for row in split_stats}
    if empty_splits := [split for split in sets if split not in sizes]:
        raise ValueError(f"no usable rows in {', '.join(empty_splits)}")
    return Dataset(table_df, target, tuple(features), sizes, means)


def prepare_dataset(
    source: DataFrame | Dataset,
    target: str,
    features: Sequence[str] = FEATURES,
    sets: Sequence[str] = SPLITS,
    slot: ModelSlot | None = None,
    carried: Sequence[str] = (),
) -> Dataset:
    """Materialize the accounts with a valid target and no null features for the splits in `sets`.

    Raises `ValueError` if a split is empty. With a model `slot`, the rows overwrite those of its previous run.
    The `carried` columns are passed through without being used as features, and may be null.
    `source` is either the gold accounts or a `Dataset` shared by models with the same target and features.
    """
    if isinstance(source, Dataset):
        is_compatible = (source.target, source.features, set(source.sizes)) == (
            target,
            tuple(features),
            set(sets),
        )
        if not is_compatible or not set(carried) <= set(source.rows.columns):
            raise ValueError(
                "the dataset was prepared for another target, or other columns or sets"
            )
        return source
    labelled_df = source.filter(f"{CHURN} IN (0, 1)") if target == CHURN else source
    path = slot.working_rows if slot else new_temp_path(source.sparkSession, "dataset")
    return _materialize_dataset(
        _filter_complete_rows(labelled_df, target, features, carried),
        target,
        features,
        sets,
        path,
    )


def write_training_extracts(
    gold_df: DataFrame,
    root: str,
    run_date: date | None = None,
    names: Iterable[str] = tuple(FEATURE_SETS),
) -> DataFrame:
    """Write train, validation and test CSV extracts for the named `FEATURE_SETS` and return a summary of each."""
    spark = gold_df.sparkSession

    def write_feature_set(accounts_df: DataFrame, name: str) -> dict[str, dict]:
        target, level, features = FEATURE_SETS[name]
        slot = ModelSlot(root, TASKS[target], level, name, run_date or today())
        extracts = write_extracts(
            _filter_complete_rows(accounts_df, target, features), slot
        )
        write_metadata(
            spark, slot, {"target": target, "features": features, "datasets": extracts}
        )
        return extracts

    with working_folder(spark, "extracts") as temp_dir:
        dataset = _materialize_dataset(
            gold_df.selectExpr(KEY, *TASKS, *FEATURES, "jeu"),
            CHURN,
            FEATURES,
            SPLITS,
            f"{temp_dir}/accounts",
        )
        extracts_by_feature_set = run_concurrently(
            spark,
            {name: partial(write_feature_set, dataset.rows, name) for name in names},
        )
    summary_rows = [
        (name, role, extract["rows"], extract["columns"], ",".join(extract["header"]))
        for name, extracts in extracts_by_feature_set.items()
        for role, extract in extracts.items()
    ]
    schema = "feature_set string, role string, row_count bigint, column_count int, header string"
    return create_local_df(spark, summary_rows, schema)
