"""Shared fixtures for Spark sessions and test data directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fieldgrant.session import build_session
from fieldgrant.sources.warehouse import Draft
from tests.awkward_data import write_edge_case_data
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Return a session with automatic broadcast joins disabled, to simulate very large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"), seed=0)


@pytest.fixture(scope="session")
def empty_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_data(spark: SparkSession, tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes each table's rows to a new data directory and returns its path."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"data-{next(counter)}", **tables)


@pytest.fixture
def warehouse_dir(tmp_path: Path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def stopped_at(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[..., AbstractContextManager]:
    """Return a context manager that simulates a node failure right after a table's n-th write."""

    @contextmanager
    def inject_failure(table: str, occurrence: int = 1) -> Iterator[None]:
        original_write = Draft._write
        write_counter = count(1)

        def write_then_fail(txn: Draft, name: str, *args: object) -> object:
            result = original_write(txn, name, *args)
            if name == table and next(write_counter) == occurrence:
                raise InterruptedError("simulated stop")
            return result

        with monkeypatch.context() as patch, pytest.raises(Exception) as exc_info:
            patch.setattr(Draft, "_write", write_then_fail)
            yield
        assert "simulated stop" in f"{exc_info.value} {exc_info.value!r}"

    return inject_failure
