import os
from pathlib import Path

import pytest

from tests import awkward_data
from tests.support import override_spark_conf
from tillwatch.operators.slicing import SLICE_ROWS_SETTING
from tillwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Sample dataset with 3,000 training users (about 110 fraudulent) and a saved five-fold model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_sample_dir():
    """Sample dataset one tenth the size of ``sample_dir``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Sample dataset ten times the size of ``sample_dir``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small versions of all input tables with nulls, ties, hot keys and edge-case strings."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write_tables(data_dir, awkward_data.generate_tables())
    return str(data_dir)


@pytest.fixture
def tiny_slices(spark):
    """Lower the slice size so that even small groups exercise the hot-key code path."""
    with override_spark_conf(spark, {SLICE_ROWS_SETTING: "7"}):
        yield
