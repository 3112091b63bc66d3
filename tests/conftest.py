import os
from collections.abc import Callable, Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

from starwharf.session import build_session, create_small_df
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import LARGE_TABLE_SETTINGS

settings.register_profile(
    "spark",
    deadline=None,
    max_examples=8,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory, `frame(schema, *rows)`, that creates a small DataFrame."""
    return lambda schema, *rows: create_small_df(spark, rows, schema)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Make Spark plan small tables as if they were large, with shuffle joins and many blocks and files."""
    configure(LARGE_TABLE_SETTINGS)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def make_dataset(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a factory, `make_dataset(table=rows, ...)`, that writes a dataset directory. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), tables)


@pytest.fixture(scope="session")
def odd_dir(make_dataset) -> str:
    return make_dataset(**make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(make_dataset) -> str:
    return make_dataset()
