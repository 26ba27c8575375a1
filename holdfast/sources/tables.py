"""Schemas and readers for the input tables, each stored as `<name>.parquet` in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from holdfast.schema import CHURN, REDUCED_FEATURES, SILVER_TYPES, bronze_types, to_ddl
from holdfast.sources.files import get_total_bytes

SCHEMAS = {
    "account_exports": to_ddl(bronze_types("accounts")),
    "plan_catalog": to_ddl(bronze_types("catalog")),
    "export_files": "file_name string, feed string, delivered_at timestamp_ntz, content string",
    "accounts": to_ddl(
        {
            name: data_type
            for name, data_type in SILVER_TYPES.items()
            if name != "commentaire_csm"
        }
    ),
    "saved_extracts": "row_id bigint, client_id string, folder string, saved_on date, file_name string, "
    + to_ddl(dict.fromkeys((CHURN, *REDUCED_FEATURES), "double")),
    "saved_trees": """tree_id bigint, task string, model string, nodes array<struct<feature: string, threshold: double,
        left_child: int, right_child: int, missing_left: boolean, leaf: double, cover: double>>""",
    "score_requests": """request_id bigint, caller string, endpoint string, received_at timestamp_ntz,
        logged_at timestamp_ntz, body string""",
    "drift_requests": "request_id bigint, received_at timestamp_ntz, body string",
    "service_calls": "call_id bigint, caller string, endpoint string, called_at timestamp_ntz, logged_at timestamp_ntz",
    "served_scores": """score_id bigint, client_id string, scored_at timestamp_ntz, logged_at timestamp_ntz,
        probability double, alert boolean, lifetime_value_eur double""",
    "holdout_predictions": """prediction_id bigint, model string, task string, jeu string, client_id string,
        pays string, actual double, predicted double""",
    "tracking_runs": """run_id bigint, search_id bigint, experiment string, etape string, trial int, objectif string,
        started_at timestamp_ntz, params array<struct<name: string, value: string>>,
        metrics array<struct<name: string, value: double>>""",
}

# A table below this size has too few row groups to use all cores, and is cheap to shuffle.
REPARTITION_THRESHOLD_BYTES = 64 << 20


def _repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    if get_total_bytes(spark, path) >= REPARTITION_THRESHOLD_BYTES:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read an input table. With `spread`, repartition a small table across all cores for expensive per-row work."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return _repartition_if_small(df, path) if spread else df


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader that includes old files. By default Spark skips any a week older than the newest."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    files_per_batch: int | None = None,
    spread: bool = False,
) -> DataFrame:
    """Read an input table as a file stream, oldest file first."""
    # Use a glob pattern so that the table can be either a single file or a directory.
    stream_df = create_file_stream_reader(
        spark, SCHEMAS[name], files_per_batch
    ).parquet(f"{data_dir}/{{{name}.parquet}}")
    return (
        _repartition_if_small(stream_df, f"{data_dir}/{name}.parquet")
        if spread
        else stream_df
    )
