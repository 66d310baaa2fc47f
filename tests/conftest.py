"""Shared fixtures for the Spark session and test data directories."""

import os
import sys
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_DATA_CONF, measure_shuffle, write_data_folder
from tillbook.session import build_session
from tillbook.sources import files
from tillbook.warehouse.store import Warehouse
from tillbook.warehouse.table import Table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone, so use one far from UTC with its own DST rules.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("tillbook-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the rest of the test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(settings):
    """Configure Spark to treat small tables like large ones for the rest of the test."""
    settings(LARGE_DATA_CONF)


@pytest.fixture
def shuffled_by(monkeypatch):
    """Return a function that runs an action and sums the `measure_shuffle` metrics of all its Parquet writes."""

    def measure(action) -> Counter:
        original_parquet = DataFrameWriter.parquet
        shuffle_metrics = []

        def instrumented_parquet(writer, *args, **options):
            shuffle_metrics.append(measure_shuffle(writer._df))
            original_parquet(writer, *args, **options)

        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", instrumented_parquet)
            action()
        return sum(shuffle_metrics, Counter())

    return measure


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse whose tables haven't been created yet."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stop_while_overwriting(monkeypatch):
    """Return a function that makes a table's next write fail after its old files have been moved out."""

    def inject_failure(table: Table) -> None:
        original_move_all = files.move_all

        def failing_move_all(spark, names, source, target):
            if target != table.path:
                return original_move_all(spark, names, source, target)
            monkeypatch.setattr(files, "move_all", original_move_all)
            original_move_all(spark, names[1:], source, target)
            raise OSError("stopped")

        monkeypatch.setattr(files, "move_all", failing_move_all)

    return inject_failure
