"""Shared fixtures for the Spark session and source datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from plantilla.session import build_session
from plantilla.sources.store import TableStore
from tests.builders import write_source
from tests.odd_company import generate_edge_case_company
from tests.plan_checks import PlanCheckingStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A Spark session in a time zone far from UTC, to expose time zone dependencies."""
    database_log = tmp_path_factory.mktemp("logs") / "database.log"
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty("derby.stream.error.file", str(database_log))
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings: dict[str, str | None] = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure: Callable[[dict[str, str]], None]) -> None:
    """Disable AQE coalescing so small inputs span several partitions, as large tables do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate host loss by unregistering all shuffle output every second."""
    spark_env = spark.sparkContext._jsc.sc().env()
    host = spark_env.blockManager().blockManagerId().host()
    stop_event = Event()

    def drop_shuffle_outputs() -> None:
        while not stop_event.wait(1):
            spark_env.mapOutputTracker().removeOutputsOnHost(host)

    thread = Thread(target=drop_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> TableStore:
    """An empty store that validates the query plan of every write."""
    return PlanCheckingStore(spark, str(tmp_path / "store"))


@pytest.fixture
def make_source(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """A factory that writes rows, keyed by table name, to a new source directory."""
    return lambda **tables: write_source(tmp_path_factory.mktemp("source"), tables)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """The source directory of the sample dataset with 2,500 employees."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """The source directory of a small dataset covering edge cases."""
    return write_source(
        tmp_path_factory.mktemp("odd"), generate_edge_case_company(seed=1)
    )


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def source_dir(request: pytest.FixtureRequest) -> str:
    """A source directory, parametrized over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
