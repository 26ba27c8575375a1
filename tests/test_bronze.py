"""Tests for CSV ingestion into the bronze layer. The malformed files are synthetic."""

import random

import pytest
from holdfast.queries import ingestion
from holdfast.schema import FEED_COLUMNS
from tests.samples import get_expected_bronze_rows
from tests.support import assert_same_rows, read_table_rows


def test_bronze_load_matches_reference_csv_reader(spark, medium):
    files = read_table_rows(medium, "export_files")
    assert_same_rows(
        ingestion.bronze_load(spark, medium),
        get_expected_bronze_rows(files, "accounts"),
    )


def test_bronze_append_reconciles_row_counts_with_existing_tables(spark, small):
    files = read_table_rows(small, "export_files")
    table_by_feed = {"accounts": "account_exports", "catalog": "plan_catalog"}
    counts_before = {"sample": 0} | {
        feed: len(read_table_rows(small, name)) for feed, name in table_by_feed.items()
    }
    loads = ingestion.bronze_append(spark, small).collect()
    actual = {
        load.feed: (load.rows_before, load.records_read, load.difference)
        for load in loads
    }
    assert actual == {
        feed: (counts_before[feed], len(get_expected_bronze_rows(files, feed)), 0)
        for feed in FEED_COLUMNS
    }
