"""Per-segment churn models, used to find account segments where they outperform the global model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numeric import sigmoid
from holdfast.functions.sql import literal, to_columns
from holdfast.models.linear import fit_logistic, solve_logistic
from holdfast.models.rows import balanced_weights
from holdfast.operators import classification
from holdfast.operators.arrays import vector
from holdfast.operators.joins import broadcast_if_small
from holdfast.operators.ordering import with_position
from holdfast.plans.datasets import prepare_dataset
from holdfast.schema import CHURN, FEATURES, KEY
from holdfast.session import run_concurrently
from holdfast.sources.files import new_temp_path
from holdfast.sources.storage import checkpoint_df, create_local_df

SEGMENTATION_COLUMNS = ("pays", "niveau_anciennete")
SEGMENT_KEYS = ["column_name", "segment"]

# Models per batch. A batch shares its passes over the data and holds all its Hessians in memory, at 34 kB each.
MODELS_AT_ONCE = 512


def _unpivot_segments(accounts: DataFrame, columns: Sequence[str]) -> DataFrame:
    stack_args = ", ".join(f"{literal(name)}, string({name})" for name in columns)
    return accounts.selectExpr(
        "*", f"stack({len(columns)}, {stack_args}) AS (column_name, segment)"
    )


def segment_models(rows: DataFrame) -> DataFrame:
    """Fit class-balanced logistic regression `coefficients` and an `intercept` for each segment with both classes."""
    spark = rows.sparkSession
    schema = "column_name string, segment string, coefficients array<double>, intercept double"
    churn_rates = (
        rows.filter("segment IS NOT NULL")
        .groupBy(*SEGMENT_KEYS)
        .agg(*to_columns(share=f"avg({CHURN})"))
    )
    indexed_segments = checkpoint_df(
        with_position(churn_rates.filter("share > 0 AND share < 1"), SEGMENT_KEYS)
    )
    path = new_temp_path(spark, "segment-models")
    for offset in range(0, indexed_segments.count() + 1, MODELS_AT_ONCE):
        batch_df = indexed_segments.filter(
            f"position > {offset} AND position <= {offset + MODELS_AT_ONCE}"
        )
        segments = {row.position: row for row in batch_df.collect()}
        class_weights = {
            position: balanced_weights(row.share) for position, row in segments.items()
        }
        solutions = solve_logistic(
            rows.join(F.broadcast(batch_df), SEGMENT_KEYS),
            FEATURES,
            CHURN,
            "position",
            class_weights,
        )
        models = [
            (
                row.column_name,
                row.segment,
                solutions[position][:-1],
                solutions[position][-1],
            )
            for position, row in segments.items()
        ]
        create_local_df(spark, models, schema).coalesce(1).write.parquet(
            path, mode="append"
        )
    return spark.read.schema(schema).parquet(path)


def predict_by_segment(
    gold: DataFrame, columns: Sequence[str] = SEGMENTATION_COLUMNS
) -> DataFrame:
    """Score each TEST account with its segment's logistic model and the global model, per segmentation column.

    If the segment is null or its TRAIN rows lack a class, `own_model` is false and `probability` uses the global model.
    """
    dataset = prepare_dataset(gold, CHURN, carried=columns)
    jobs = {
        "global": lambda: fit_logistic(dataset.training),
        "segments": lambda: broadcast_if_small(
            segment_models(_unpivot_segments(dataset.part("TRAIN"), columns))
        ),
    }
    global_model, models_df = run_concurrently(gold.sparkSession, jobs).values()
    test_df = _unpivot_segments(
        dataset.part("TEST").withColumn(
            "global_probability", global_model.prediction()
        ),
        columns,
    )
    log_odds = f"aggregate(zip_with(coefficients, {vector(FEATURES)}, (a, b) -> a * b), intercept, (a, b) -> a + b)"
    prediction_columns = to_columns(
        own_model="intercept IS NOT NULL",
        probability=f"coalesce({sigmoid(log_odds)}, global_probability)",
    )
    return test_df.join(models_df, SEGMENT_KEYS, "left").select(
        "column_name", KEY, "segment", CHURN, *prediction_columns, "global_probability"
    )


def build_segment_report(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and average precision for each segment's `own` and `global` model from `predict_by_segment`."""
    unpivot_expr = "stack(2, 'own', if(own_model, probability, NULL), 'global', global_probability) AS (model, predicted)"
    unpivoted_df = predictions.filter("segment IS NOT NULL").selectExpr(
        *SEGMENT_KEYS, f"{CHURN} AS actual", unpivot_expr
    )
    return classification.ranking(
        unpivoted_df.filter("predicted IS NOT NULL"), [*SEGMENT_KEYS, "model"]
    )
