"""Shared fixtures, including a single Spark session for all tests."""

import pytest
from pyspark.sql import SparkSession

from holdfast.queries.ingestion import gold_accounts
from holdfast.session import RECOMMENDED_SETTINGS
from holdfast.sources.storage import stage_as_table
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC session with partition coalescing disabled, so even small groups span several partitions."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def gold(spark, medium):
    return stage_as_table(gold_accounts(spark, medium).coalesce(2), "gold")


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "lake")
