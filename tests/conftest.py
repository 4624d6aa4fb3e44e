import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from epitally import execution
from epitally.models import trees
from epitally.operators import head_to_head, quantiles
from epitally.session import DEFAULT_SPARK_CONF
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=DEFAULT_SPARK_CONF)
        .config("spark.driver.memory", "3g")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


def _sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def tiny_dir():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def uniform_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("uniform"), made_up.make_uniform_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), made_up.make_empty_tables()
    )


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Lower the size thresholds so small test data exercises the large-data code paths."""
    monkeypatch.setattr(execution, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(quantiles, "MAX_SORTED_VALUES", 2)
    monkeypatch.setattr(head_to_head, "MAX_MODEL_COLUMNS", 1)
    monkeypatch.setattr(trees, "MAX_UNSUMMED_ROWS", 0)
