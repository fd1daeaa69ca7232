"""Shared fixtures for the Spark session, data directories and warehouses."""

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from slotflow.session import build_session
from slotflow.sources.warehouse import Warehouse, scratch_scope
from tests import odd_data
from tests.builders import write_datasets

# On small test inputs, the JVM's optimizing compiler costs far more time than it saves.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# Tests using these fixtures modify process-wide state or already run concurrently.
_EXCLUSIVE_FIXTURES = {"capsys", "monkeypatch", "started"}
_OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a local Spark session that retries a failed task once, to mimic a cluster."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A large UTC offset with daylight saving exposes any dependence on the time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            # Listing local directories on the driver is faster than launching tasks to do it.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    with scratch_scope(session):
        yield session
    session.stop()


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return data directories by name: two sample sizes and generated edge-case and empty data."""
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(samples_dir / "sf0.001"),
        "medium": str(samples_dir / "sf0.01"),
        "odd": write_datasets(tmp_path_factory.mktemp("odd"), odd_data.DATASETS),
        "empty": write_datasets(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def started(request, spark, folders) -> Iterator[dict]:
    """Submit the module's ``run_case`` for each selected ``case`` and yield the futures by case.

    A small job uses only one core, so cases run concurrently and each test waits on its own future.
    """
    cases = {
        item.callspec.params["case"]: None
        for item in request.session.items
        if item.module is request.module and "started" in item.fixturenames
    }
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(request.module.run_case, spark, folders, case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def side_by_side(request, spark, tmp_path_factory) -> None:
    """Run the module's independent Spark tests concurrently. Each still reports its own result."""
    fixture_factories = {
        "warehouse": lambda: Warehouse.scratch(spark),
        "tmp_path": lambda: tmp_path_factory.mktemp("test"),
    }
    with ThreadPoolExecutor(5) as pool:
        for item in (
            item for item in request.session.items if item.module is request.module
        ):
            param_names = set(inspect.signature(item.function).parameters)
            if (
                param_names & {"spark", "warehouse"}
                and not param_names & _EXCLUSIVE_FIXTURES
            ):
                kwargs = dict(item.callspec.params) if hasattr(item, "callspec") else {}
                for name in param_names - set(kwargs):
                    kwargs[name] = (
                        fixture_factories[name]()
                        if name in fixture_factories
                        else request.getfixturevalue(name)
                    )
                item.stash[_OUTCOME_KEY] = pool.submit(item.function, **kwargs)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem) -> bool | None:
    if _OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True
