"""Interchangeable model implementations: live inference and replay of recorded responses."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from senseweave.inference.tasks import DECIDE, Task
from senseweave.session import register_package_by_value


class Model(Protocol):
    """Interface for running inference on a DataFrame."""

    def ask(self, df: DataFrame, task: Task, id_col: str, content: Column) -> DataFrame:
        """Add each row's raw response as ``body`` and its failure reason, if known, as ``failure``.

        ``id_col`` names the column that identifies a row, and ``content`` is the model's input.
        Rows with null content need no response. Rows are never dropped or duplicated.
        """


@dataclass(frozen=True)
class Request:
    """A single request to a backend.

    ``key`` is stable across Spark task retries. ``file_name`` is set for rows that have a
    ``file_path``, since speech services use it to detect the audio format.
    """

    task: Task
    key: str
    content: str | bytes
    file_name: str | None


Backend = Callable[[Request], str]


@dataclass(frozen=True)
class LiveModel:
    """Calls a Python backend directly from the executors that hold the data.

    ``connect`` runs once per Spark task and returns a thread-safe function mapping a request to its
    response text. Each task keeps up to ``concurrency`` calls in flight. Timeouts and connection
    errors are retried, up to ``attempts`` calls in total; other errors fail just that row at once.
    ``partitions`` sets the number of tasks, which limits the load on a remote service.
    """

    connect: Callable[[], Backend]
    concurrency: int = 4
    attempts: int = 3
    backoff_seconds: float = 1.0
    partitions: int | None = None

    def ask(self, df: DataFrame, task: Task, id_col: str, content: Column) -> DataFrame:
        register_package_by_value()

        @F.pandas_udf("body STRING, failure STRING")
        def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            send = partial(self._attempt, self.connect())
            with ThreadPoolExecutor(self.concurrency) as pool:
                map_fn = pool.map if self.concurrency > 1 else map
                for batch in batches:
                    requests = (
                        Request(task, *row) for row in batch.itertuples(index=False)
                    )
                    yield pd.DataFrame(
                        list(map_fn(send, requests)), columns=["body", "failure"]
                    )

        request = F.struct(
            F.concat_ws(":", F.lit(task.name), id_col).alias("key"),
            content.alias("content"),
            F.expr("file_path" if "file_path" in df.columns else "string(NULL)").alias(
                "name"
            ),
        )
        if self.partitions:
            df = df.repartition(self.partitions, id_col)
        # Mark the UDF as nondeterministic so the optimizer never duplicates a model call.
        responses_df = df.withColumn("_answer", call.asNondeterministic()(request))
        return responses_df.select(*df.columns, "_answer.*")

    def _attempt(
        self, backend: Backend, request: Request
    ) -> tuple[str | None, str | None]:
        if request.content is None:
            return None, None
        last_error = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            try:
                # Encode here so a non-string or invalid Unicode response can't fail the batch.
                return str.encode(backend(request)).decode(), None
            except (ConnectionError, TimeoutError) as error:
                last_error = repr(error)
            except Exception as error:
                return None, repr(error)
        return None, last_error


@dataclass(frozen=True)
class RecordedModel:
    """Replays logged responses, using the non-null body with the highest reply id per subject.

    The model input is unused, so Spark never computes it and no media bytes are shuffled.
    """

    calls: DataFrame

    @classmethod
    def of_media(cls, media_replies_df: DataFrame) -> RecordedModel:
        """Create a model from media responses, keyed by ``file_id``."""
        return cls(media_replies_df.withColumnRenamed("file_id", "subject_id"))

    @classmethod
    def of_decisions(cls, decision_replies_df: DataFrame) -> RecordedModel:
        """Create a model from decision responses, keyed by ``situation_id``."""
        calls_df = decision_replies_df.withColumnRenamed("situation_id", "subject_id")
        return cls(calls_df.withColumn("task", F.lit(DECIDE.name)))

    @classmethod
    def of_task(
        cls, task: Task, replies_df: DataFrame, subject_id: Column
    ) -> RecordedModel:
        """Create a model from a single task's response log, keyed by ``subject_id``."""
        return cls(
            replies_df.withColumns({"task": F.lit(task.name), "subject_id": subject_id})
        )

    @classmethod
    def of_results(
        cls, task: Task, results_df: DataFrame, id_col: str, fields: Iterable[str]
    ) -> RecordedModel:
        """Create a model that replays the valid responses a job has stored in ``fields``."""
        calls_df = results_df.withColumns(
            {"body": F.to_json(F.struct(*fields)), "reply_id": F.lit(0)}
        )
        return cls.of_task(task, calls_df, F.col(id_col))

    def answers(self, task: Task, id_col: str) -> DataFrame:
        """Return the task's latest non-null ``body`` per subject, with the id in ``id_col``."""
        responses_df = self.calls.where(F.col("task") == task.name).where(
            "body IS NOT NULL"
        )
        latest_df = responses_df.groupBy("subject_id").agg(
            F.expr("max_by(body, reply_id) AS body")
        )
        return latest_df.withColumnRenamed("subject_id", id_col)

    def ask(self, df: DataFrame, task: Task, id_col: str, content: Column) -> DataFrame:
        # Avoid a broadcast join: the log grows with the data but compresses enough to look small.
        responses_df = df.join(self.answers(task, id_col).hint("merge"), id_col, "left")
        return responses_df.withColumn("failure", F.expr("string(NULL)"))
