"""Incrementally ingest CSV deliveries into bronze, loading each file exactly once."""

import json
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.functions.sql import to_columns
from holdfast.plans import bronze
from holdfast.schema import FEED_COLUMNS
from holdfast.session import run_concurrently
from holdfast.sources.deliveries import records_of_files, records_of_table
from holdfast.sources.files import FileEntry, glob_entries, read_text, write_text
from holdfast.sources.storage import stored
from holdfast.sources.tables import create_file_stream_reader
from holdfast.streaming.runner import run_micro_batches

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _folder(root: str) -> str:
    return f"{root}/streams/bronze"


def _row_ids_path(root: str, batch_id: int) -> str:
    # Alternate between two files so that a replayed batch starts from the same row ids.
    return f"{_folder(root)}/row-ids-{batch_id % 2}.json"


def _get_last_row_ids(spark: SparkSession, root: str, batch_id: int) -> dict[str, int]:
    """Return each feed's last row id before a batch. The first batch continues from the existing bronze tables."""
    path = _row_ids_path(root, batch_id)
    if not glob_entries(spark, path):
        write_text(
            spark,
            path,
            json.dumps(
                {
                    feed: last_id
                    for feed, (_, last_id) in bronze.extents(spark, root).items()
                }
            ),
        )
    return json.loads(read_text(spark, path))


def load_batch(root: str, records: DataFrame, batch_id: int) -> None:
    """Append a micro-batch's records to the bronze tables, using a separate directory per batch."""
    spark = records.sparkSession
    last_row_ids = _get_last_row_ids(spark, root, batch_id)
    manifest_df = stored(
        bronze.file_manifest(records, last_row_ids),
        f"{_folder(root)}/files/batch={batch_id}",
    )
    accepted_df = bronze.accepted_records(records, manifest_df)

    def append_feed(feed: str) -> None:
        bronze.bronze_rows(accepted_df, feed).write.parquet(
            f"{root}/bronze/{feed}/batch-{batch_id}", mode="overwrite"
        )

    def save_last_row_ids() -> None:
        max_row_ids = dict(
            manifest_df.filter("accepted").groupBy("feed").max("last_row_id").collect()
        )
        write_text(
            spark,
            _row_ids_path(root, batch_id + 1),
            json.dumps(last_row_ids | max_row_ids),
        )

    report_rejected = partial(
        bronze.report_refusals,
        manifest_df,
        f"{_folder(root)}/refused_files/batch={batch_id}",
    )
    append_jobs = {feed: partial(append_feed, feed) for feed in FEED_COLUMNS}
    run_concurrently(
        spark, append_jobs | {"refusals": report_rejected, "row ids": save_last_row_ids}
    )


def load_deliveries(
    deliveries_df: DataFrame, root: str, *, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream with one row per file and the columns `feed`, `file_name` and `content`."""
    return run_micro_batches(
        records_of_table(deliveries_df), partial(load_batch, root), _folder(root), every
    )


def load_folder(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    *,
    files_per_batch: int = 10_000,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest new files matching `<landing_dir>/<feed>/*.csv`. Spark's file source skips zero-byte files."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate, because a batch lists its files repeatedly if any file name contains a glob character.
        files = sorted({FileEntry(*row) for row in batch_df.collect()})
        load_batch(root, records_of_files(batch_df.sparkSession, files), batch_id)

    files_df = create_file_stream_reader(spark, _FILE_SCHEMA, files_per_batch).load(
        f"{landing_dir}/*/*.csv", "binaryFile"
    )
    return run_micro_batches(
        files_df.select("path", "length"), process_batch, _folder(root), every
    )


def read_loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """Return every processed file with its load status and the row count and last line actually stored in bronze."""
    lineage = "source_file AS file_name", "source_line"
    feed_dfs = [
        bronze.read_bronze(spark, root, feed).selectExpr(f"'{feed}' AS feed", *lineage)
        for feed in FEED_COLUMNS
    ]
    grouped_by_file = reduce(DataFrame.union, feed_dfs).groupBy("file_name", "feed")
    file_stats_df = grouped_by_file.agg(
        *to_columns(n="count(*)", last_line="max(source_line)")
    )
    return (
        spark.read.parquet(f"{_folder(root)}/files")
        .join(file_stats_df, ["file_name", "feed"], "left")
        .selectExpr(
            "file_name",
            "feed",
            "accepted AS loaded",
            "coalesce(n, 0) AS rows_stored",
            "last_line",
        )
    )
