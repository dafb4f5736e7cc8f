"""Spark session defaults, and helpers for running work on a session."""

from __future__ import annotations

import pickle
import sys
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Results never depend on these settings, so any session can be used.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Jobs checkpoint intermediate results; let Spark clean them up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column operator makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without a ``master``, the one from spark-submit applies."""
    builder = SparkSession.builder.appName("senseweave")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``df`` in a copy of its session, so that ``settings`` affect no other query."""
    spark = df.sparkSession
    new_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    view_name = f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Every action runs to completion, even if another one fails; the first failure is then raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_package_by_value() -> None:
    """Pickle this package's code by value with each task, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def broadcast_with_code(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an instance of one of this package's classes along with its class definition."""
    register_package_by_value()
    return spark.sparkContext.broadcast(_PickledValue(cloudpickle.dumps(value)))


class _PickledValue(bytes):
    """A cloudpickle payload that deserializes to the original value when unpickled.

    Needed because broadcasts use the standard pickler, which can't serialize code.
    """

    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)
