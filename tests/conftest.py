"""Shared fixtures for the Spark session and test tables."""

import os
from itertools import count
from pathlib import Path

import pytest

from orderloom import Tables, Warehouse, build_session
from tests.odd_rows import generate_edge_case_tables
from tests.support import FAST_STARTUP_JVM_OPTIONS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


def sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of the smallest sample dataset."""
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Directory of a sample dataset with enough history to train a model."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of small tables with nulls, duplicates, ties, spelling variants and orphan keys."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every table exists but is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def make_tables(spark, tmp_path):
    """Factory that builds `Tables` from row lists keyed by table name. Omitted tables are empty."""
    counter = count()
    return lambda **rows: Tables(
        spark, write_tables(tmp_path / f"data{next(counter)}", rows)
    )


@pytest.fixture
def make_warehouse(spark, make_tables):
    """Factory that builds a new `Warehouse` whose source tables contain the given rows."""

    def build_warehouse(**rows):
        source_dir = make_tables(**rows).folder
        return Warehouse(spark, f"{source_dir}-warehouse", source_dir)

    return build_warehouse
