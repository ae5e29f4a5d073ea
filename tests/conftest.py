import itertools
import os
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from rooftally.session import build_session
from rooftally.sources.store import create_tables, open_table, read_table
from tests.awkward_data import generate_edge_case_tables
from tests.comparison import get_physical_plan
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_values = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that a job checkpoints."""
    captured_plans = []
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        captured_plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_spy)
    return captured_plans


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic sample dataset with a few tens of thousands of rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, data, tmp_path):
    """Return a factory that creates a store from test rows keyed by table name."""

    def create_store(**tables) -> str:
        store_dir = str(tmp_path / "store")
        source_dir = data(**tables)
        create_tables(spark, store_dir)
        for name in tables:
            open_table(spark, store_dir, name).overwrite(
                read_table(spark, source_dir, name)
            )
        return store_dir

    return create_store


@pytest.fixture
def data(tmp_path):
    """Return a factory that creates a data directory from test rows keyed by table name."""
    counter = itertools.count()
    return lambda **tables: write_tables(tmp_path / f"data-{next(counter)}", **tables)
