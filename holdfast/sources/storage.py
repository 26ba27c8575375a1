"""Parquet table I/O, checkpointing and row count reconciliation."""

import itertools
import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.functions.sql import to_select_exprs, to_columns
from holdfast.schema import to_ddl
from holdfast.session import run_concurrently
from holdfast.sources.files import new_temp_path, get_shared_folder, working_folder

log = logging.getLogger(__name__)

UTC_NOW = "convert_timezone('UTC', localtimestamp())"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stage = Callable[..., DataFrame]


class TableCount(NamedTuple):
    """Row counts for a table: produced by the job, and read back after the write."""

    layer: str
    table_name: str
    produced: int
    stored: int


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small local DataFrame from Python rows. Reading it does not trigger a Spark job."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metric(df: DataFrame, agg_expr: str) -> tuple[DataFrame, int]:
    """Like `checkpoint_df`, but also return a count or sum observed in the same job."""
    observation = Observation()
    return (
        checkpoint_df(df.observe(observation, *to_columns(total=agg_expr))),
        observation.get["total"] or 0,
    )


def stored(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the table at `path` with a DataFrame and read it back."""
    df.write.parquet(path, mode="overwrite", partitionBy=partition_by or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_and_count(df: DataFrame, path: str) -> int:
    """Overwrite the table at `path` with a DataFrame and return the number of rows passed to the writer."""
    observation = Observation()
    df.observe(observation, *to_columns(rows="count(*)")).write.parquet(
        path, mode="overwrite"
    )
    return observation.get["rows"]


def stage_as_table(df: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Like `checkpoint_df`, but write a staging table so that downstream steps can prune columns or partitions."""
    return stored(df, new_temp_path(df.sparkSession, purpose), *partition_by)


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function like `stage_as_table` that takes `(df, *partition_by)`. Its tables are deleted on exit."""
    table_ids = itertools.count()
    with working_folder(spark, purpose) as temp_dir:
        yield lambda df, *partition_by: stored(
            df, f"{temp_dir}/{next(table_ids)}", *partition_by
        )


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each query ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def write_reports(
    spark: SparkSession, output_dir: str, reports: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, int]:
    """Build reports concurrently, write each to `<output_dir>/<name>` and return their row counts."""

    def write_report(name: str) -> int:
        return write_and_count(reports[name](), f"{output_dir}/{name}")

    return run_concurrently(
        spark, {name: partial(write_report, name) for name in reports}
    )


def replace_layer_table(
    df: DataFrame, root: str, layer: str, name: str, column_types: Mapping[str, str]
) -> TableCount:
    """Overwrite a silver or gold table with its declared schema plus `transformed_at`, and reconcile row counts."""
    cast_exprs = {
        column: f"CAST({column} AS {data_type})"
        for column, data_type in column_types.items()
    }
    typed_df = df.selectExpr(
        *to_select_exprs({**cast_exprs, "transformed_at": UTC_NOW})
    )
    produced_count = write_and_count(typed_df, f"{root}/{layer}/{name}")
    counts = TableCount(
        layer,
        name,
        produced_count,
        read_layer_table(df.sparkSession, root, layer, name, column_types).count(),
    )
    log_level = logging.INFO if counts.produced == counts.stored else logging.WARNING
    log.log(log_level, "%s.%s: %d rows produced, %d stored", *counts)
    return counts


def read_layer_table(
    spark: SparkSession,
    root: str,
    layer: str,
    name: str,
    column_types: Mapping[str, str],
) -> DataFrame:
    """Read the declared columns of a layer table."""
    return (
        spark.read.schema(to_ddl(column_types))
        .option("recursiveFileLookup", True)
        .parquet(f"{root}/{layer}/{name}")
    )
