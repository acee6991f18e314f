from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spendloom.session import build_session
from spendloom.sources.tables import Table
from tests.awkward import generate_edge_case_rows
from tests.support import (
    LARGE_DATA_SETTINGS,
    sample_data_dir,
    settings,
    stoppable_write,
    write_sources,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    local_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The tests run many short queries, which the optimising JIT compiler would only slow down.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session(
        "spendloom tests", local_conf
    ) as session, pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", stoppable_write)
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def at_both_sizes(request: pytest.FixtureRequest) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return sample_data_dir()


@pytest.fixture(scope="session")
def warehouse(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=1)
    )


@pytest.fixture
def sources(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes rows as source tables in a temporary directory. Omitted tables are empty."""
    return lambda **tables: write_sources(tmp_path_factory.mktemp("sources"), tables)
