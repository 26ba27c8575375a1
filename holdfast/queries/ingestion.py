"""Queries that ingest source CSV files through the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans import bronze, catalog, gold, medallion, silver
from holdfast.schema import CATALOG_TYPES, FEED_COLUMNS, to_ddl
from holdfast.sources.deliveries import records_of_table
from holdfast.sources.files import new_temp_path
from holdfast.sources.storage import create_local_df, read_layer_table, write_reports
from holdfast.sources.tables import read_table


def read_delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the files in `export_files` as numbered records."""
    return records_of_table(read_table(spark, data_dir, "export_files", spread=True))


def read_clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean `plan_catalog` without writing it."""
    return catalog.clean_catalog(read_table(spark, data_dir, "plan_catalog"))


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source file's header before loading, and report the first mismatch."""
    return bronze.check_headers(read_table(spark, data_dir, "export_files"))


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source files into string-typed bronze tables, and return the stored accounts feed."""
    root = new_temp_path(spark, "lake")
    bronze.load_bronze(read_delivered_records(spark, data_dir), root)
    accounts = bronze.read_bronze(spark, root, "accounts")
    return accounts.selectExpr("source_file", "source_line", *FEED_COLUMNS["accounts"])


def bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the source files to a copy of the existing bronze tables, and reconcile records read with rows stored."""
    root = new_temp_path(spark, "lake")
    existing_tables = {
        "accounts": lambda: read_table(spark, data_dir, "account_exports"),
        "catalog": lambda: read_table(spark, data_dir, "plan_catalog"),
    }
    write_reports(spark, f"{root}/bronze", existing_tables)
    load_stats = bronze.load_bronze(
        read_delivered_records(spark, data_dir), root, append=True
    )
    return create_local_df(
        spark,
        load_stats,
        to_ddl(dict.fromkeys(bronze.FeedLoad._fields, "bigint") | {"feed": "string"}),
    )


def silver_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, cast and write the plan catalog so it can be joined to accounts on plan code."""
    root = new_temp_path(spark, "lake")
    silver.build_catalog(read_table(spark, data_dir, "plan_catalog"), root)
    return read_layer_table(spark, root, "silver", "catalog", CATALOG_TYPES)


def silver_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the silver layer from the loaded exports: deduplicate, validate, split, cast and impute."""
    root = new_temp_path(spark, "lake")
    exports = read_table(spark, data_dir, "account_exports")
    plan_catalog = read_table(spark, data_dir, "plan_catalog")
    silver.build_silver(exports, plan_catalog, root)
    return medallion.read_silver(spark, root)


def gold_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with the derived features and one-hot indicators used by the models."""
    return gold.build_gold_accounts(
        read_table(spark, data_dir, "accounts", spread=True),
        read_clean_catalog(spark, data_dir),
    )


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ingestion pipeline on the source files, and return row counts for all seven output tables."""
    return medallion.run_all_layers(
        read_delivered_records(spark, data_dir), new_temp_path(spark, "lake")
    )
