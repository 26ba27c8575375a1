"""Upsert and append-only Parquet sinks. Both are idempotent: a replayed micro-batch overwrites its own files."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import literal_list, to_columns
from holdfast.operators.joins import broadcast_if_small
from holdfast.sources.files import glob_entries, read_text, write_text
from holdfast.sources.storage import create_local_df


def commit_batch(spark: SparkSession, folder: str, batch_id: int) -> None:
    """Write the commit marker that tells readers of `folder` a batch is fully written."""
    write_text(spark, f"{folder}/_last_batch", str(batch_id))


def get_last_committed_batch(spark: SparkSession, folder: str) -> int | None:
    """Return the id of the last batch committed in `folder`, or None if there is none."""
    return (
        int(read_text(spark, f"{folder}/_last_batch"))
        if glob_entries(spark, f"{folder}/_last_batch")
        else None
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, where `resolve` deduplicates rows that share a key.

    Keys are hashed into buckets, each stored as a base plus deltas. An upsert writes its deduplicated batch
    as deltas and compacts one bucket, round-robin, into a new base; the first batch is the base for all buckets.
    Reads resolve only the keys that have deltas. Directories are reused as a ring buffer to bound storage.
    """

    path: str
    schema: str
    key: str
    resolve: Callable[[DataFrame], DataFrame]
    buckets: int = 32

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/part-{batch_id % (2 * self.buckets)}"

    def _live(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Return the rows stored as of `batch_id`, excluding those superseded by a compaction of their `bucket`."""
        dfs = []
        for written_id in range(max(0, batch_id - self.buckets + 1), batch_id + 1):
            compacted_buckets = [
                later_id % self.buckets
                for later_id in range(written_id + 1, batch_id + 1)
            ]
            df = spark.read.schema(f"{self.schema}, bucket int, base boolean").parquet(
                self._folder(written_id)
            )
            dfs.append(df.filter(~df["bucket"].isin(compacted_buckets)))
        return reduce(DataFrame.union, dfs)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table. Batch ids must be consecutive and start at 0."""
        is_base = f"bucket = {batch_id % self.buckets}" if batch_id else "true"
        if batch_id:
            df = df.unionByName(
                self._live(df.sparkSession, batch_id - 1)
                .filter(is_base)
                .drop("bucket", "base")
            )
        bucketed_df = self.resolve(df).selectExpr(
            "*", f"int(pmod(xxhash64({self.key}), {self.buckets})) AS bucket"
        )
        # Sort so that a later compaction can skip the Parquet pages of all other buckets.
        sorted_df = bucketed_df.selectExpr(
            "*", f"{is_base} AS base"
        ).sortWithinPartitions("base", "bucket")
        sorted_df.write.option("partitionOverwriteMode", "static").parquet(
            self._folder(batch_id), "overwrite", "base"
        )
        commit_batch(df.sparkSession, self.path, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the table as of the last committed upsert."""
        if (batch_id := get_last_committed_batch(spark, self.path)) is None:
            return create_local_df(spark, [], self.schema)
        live_df = self._live(spark, batch_id)
        base_df, delta_df = (
            live_df.filter(predicate).drop("bucket", "base")
            for predicate in ("base", "NOT base")
        )
        if batch_id == 0:
            return base_df
        changed_keys_df = broadcast_if_small(delta_df.select(self.key))
        merged_df = self.resolve(
            base_df.join(changed_keys_df, self.key, "left_semi").unionByName(delta_df)
        )
        return base_df.join(changed_keys_df, self.key, "left_anti").unionByName(
            merged_df
        )


@dataclass(frozen=True)
class DailyLog:
    """An append-only table partitioned by event `day` and ingestion `batch`.

    Duplicates share an event time, so deduplication needs only the keys for the minutes present in a batch.
    Unlike a state store, this requires no watermark, so rows can arrive arbitrarily late.
    """

    path: str
    schema: str

    def read(
        self, spark: SparkSession, days: Sequence[date] | None = None
    ) -> DataFrame:
        """Read the partitions for `days`, or the whole table if `days` is None."""
        schema = f"{self.schema}, minute int, day date, batch bigint"
        patterns = [
            f"{self.path}/day={day}" for day in (["*"] if days is None else days)
        ]
        partition_paths = [
            entry.path for pattern in patterns for entry in glob_entries(spark, pattern)
        ]
        if not partition_paths:
            return create_local_df(spark, [], schema)
        return (
            spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )

    def earlier_keys(self, key: str, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the keys written by earlier batches for any `day` and `minute` present in this batch."""
        minutes_by_day = (
            dict(
                batch_df.groupBy("day")
                .agg(*to_columns(own="collect_set(minute)"))
                .collect()
            )
            if batch_id
            else {}
        )
        predicate = " OR ".join(
            f"day = DATE '{day}' AND minute IN ({literal_list(minutes)})"
            for day, minutes in minutes_by_day.items()
        )
        log_df = self.read(batch_df.sparkSession, [*minutes_by_day])
        return log_df.filter(f"batch < {batch_id} AND ({predicate or 'false'})").select(
            key
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. Rows must have a `day` column, and also `minute` if they are deduplicated by key."""
        overwrite_partitions(
            df.selectExpr("*", f"{batch_id}L AS batch"), self.path, "day", "batch"
        )


def build_event_time_exprs(timestamp_col: str) -> list[str]:
    """Return SQL expressions for the event-time columns of a `DailyLog`: `day` and `minute` of the day."""
    return [
        f"date({timestamp_col}) AS day",
        f"60 * hour({timestamp_col}) + minute({timestamp_col}) AS minute",
    ]


def collect_distinct_days(df: DataFrame) -> list[date]:
    """Collect the distinct `day` values to the driver. The result is small: at most one per calendar day."""
    return [row.day for row in df.select("day").distinct().collect()]


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite the table partitions present in `df`, leaving all others unchanged."""
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=partition_cols
    )
