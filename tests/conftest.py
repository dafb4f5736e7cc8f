"""Fixtures shared by all tests."""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from senseweave.session import build_session
from tests.awkward import EdgeCaseTableGenerator
from tests.building import write_tables

_OUTCOMES = pytest.StashKey[dict]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a shared local SparkSession in a time zone with DST, which must not affect results."""
    # Collected timestamps are converted to the time zone of the Python process.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -Xmn512m",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that sets session config values for the duration of one test."""
    keys = []

    def set_conf(key: str, value: object) -> None:
        keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in keys:
        spark.conf.unset(key)


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest,
) -> Callable[[Callable[[str], None]], None]:
    """Run a check concurrently for a test's selected ``name`` cases and report this case's result.

    Query planning dominates jobs on tiny tables, so running them serially would leave cores idle.
    """

    def run(check: Callable[[str], None]) -> None:
        futures = request.session.stash.setdefault(_OUTCOMES, {})
        if request.node not in futures:
            with ThreadPoolExecutor(min(os.cpu_count(), 6)) as pool:
                for case in request.session.items:
                    if case.function is request.function:
                        futures[case] = pool.submit(check, case.callspec.params["name"])
        futures[request.node].result()

    return run


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    """Return the generated edge-case rows, keyed by table name."""
    return EdgeCaseTableGenerator(seed=1).all()


@pytest.fixture(scope="session")
def awkward_dir(
    spark: SparkSession, awkward_tables: dict, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write the edge-case tables to a temporary directory and return its path."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)
