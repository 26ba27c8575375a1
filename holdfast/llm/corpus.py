"""The input schema for document operators, and helpers for joining filter results back to the source rows.

Documents have `doc_id` and `text` columns, both of which may contain duplicates and nulls. Additional
columns are allowed: reports ignore them, and filters pass them through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.sql import to_columns
from holdfast.operators.joins import broadcast_if_small

DOC_ID = "CAST(doc_id AS bigint)"
TEXT = "make_valid_utf8(coalesce(CAST(text AS string), ''))"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches unless a size is already configured, as text rows are wide and tasks copy batches."""
    spark.conf.set(BATCH_BYTES_SETTING, spark.conf.get(BATCH_BYTES_SETTING, "8m"))


def texts(documents: DataFrame, **extra_exprs: str) -> DataFrame:
    """Select `doc_id`, `text` and extra named expressions. Null text becomes empty; invalid UTF-8 becomes U+FFFD."""
    configure_arrow_batch_size(documents.sparkSession)
    return documents.select(*to_columns(doc_id=DOC_ID, text=TEXT, **extra_exprs))


def row_key(*extra_exprs: str) -> str:
    """Build a SQL expression for a composite row key: `doc_id` plus a hash of `text` and any extra expressions."""
    return f"named_struct('doc_id', {DOC_ID}, 'content', xxhash64({', '.join(('text', *extra_exprs))}))"


def to_keyed_rows(documents: DataFrame, key_expr: str) -> DataFrame:
    """Pack each document into a `row` struct to avoid column name collisions, and add its `key`."""
    return documents.select(F.struct("*").alias("row"), F.expr(key_expr).alias("key"))


def exclude_keys(
    documents: DataFrame, key_expr: str, excluded_df: DataFrame
) -> DataFrame:
    """Drop the documents whose key appears in the `key` column of `excluded_df`, using an anti join."""
    return (
        to_keyed_rows(documents, key_expr)
        .join(broadcast_if_small(excluded_df.select("key")), "key", "anti")
        .select("row.*")
    )
