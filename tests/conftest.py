from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from churnmart.operators.sizing import SMALL_TABLE_SETTING
from churnmart.session import RECOMMENDED_SETTINGS
from churnmart.sources.dataset import Dataset
from tests.awkward_data import make_edge_case_tables
from tests.support import settings, write_tables

# Test jobs are too short to benefit from the JVM's optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("churnmart-tests")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic tables, large enough for model training."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of realistic tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small tables with a high density of edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory with an empty version of every input table."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample(spark, sample_dir) -> Dataset:
    return Dataset(spark, sample_dir)


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> Dataset:
    return Dataset(spark, awkward_dir)


@pytest.fixture
def nothing_is_small(spark):
    """Force large-data query plans by disabling broadcast joins and partition coalescing."""
    overrides = {
        SMALL_TABLE_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield
