"""Shared test helpers."""

import io
import math
import os
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from decimal import Decimal
from functools import cache
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.queries import load_expected_sql
from holdfast.sources.tables import SCHEMAS

Rows = DataFrame | pa.Table | Iterable[Mapping]


def data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_table_rows(folder: str, table_name: str) -> list[dict]:
    """Read a Parquet table into a list of dictionaries without using Spark."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def create_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table with the named input table's schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def create_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the named input table's schema."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


@cache
def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a cached in-process DuckDB connection with a view for each Parquet table in a folder."""
    connection = duckdb.connect()
    for file in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def run_reference_sql(folder: str, query_name: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the tables in a folder."""
    return duck(folder).sql(load_expected_sql(query_name)).to_arrow_table()


def as_dicts(rows: Rows) -> list[dict]:
    """Convert a DataFrame, Arrow table or iterable of mappings to a list of dictionaries."""
    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return (
        rows.to_pylist() if isinstance(rows, pa.Table) else [dict(row) for row in rows]
    )


def _row_sort_key(row: Mapping) -> tuple:
    values = [
        value.normalize() if isinstance(value, Decimal) else value
        for _, value in sorted(row.items())
    ]
    exact_values = [str(value) for value in values if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.7g}") for value in values if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same columns and rows, ignoring order and comparing floats within `tolerance`."""
    actual, expected = (
        sorted(as_dicts(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns differ: {actual_row.keys() ^ expected_row.keys()}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"(found, expected) {mismatches} in {actual_row}"


def only(rows: Rows, columns: Iterable[str]) -> list[dict]:
    """Select the given columns from each row."""
    columns = list(columns)
    return [{name: row[name] for name in columns} for row in as_dicts(rows)]


def unique(rows: Iterable[Mapping], key: str) -> list[Mapping]:
    """Deduplicate rows by `key`, keeping the last occurrence."""
    return list({row[key]: row for row in rows}.values())


def create_bronze_accounts(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a bronze accounts DataFrame whose lineage columns default to the input row order."""
    lineage = (
        {"row_id": index, "source_file": "a.csv", "source_line": index + 2}
        for index in count()
    )
    return create_dataframe(
        spark,
        "account_exports",
        (defaults | row for defaults, row in zip(lineage, rows)),
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan, as printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
