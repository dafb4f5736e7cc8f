"""A backend for services with the ``/chat/completions`` and ``/audio/transcriptions`` routes."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from urllib import error, parse, request

from pyspark.sql import Column, DataFrame, SparkSession

from senseweave.inference.models import LiveModel, Model, Request
from senseweave.inference.tasks import Task

SETTING_PREFIX = "spark.senseweave.model"
API_KEY_VARIABLE = "SENSEWEAVE_API_KEY"
TIMEOUT_SECONDS = 60

HttpPost = Callable[[str, Mapping[str, str], bytes], bytes]


def http_post(url: str, headers: Mapping[str, str], body: bytes) -> bytes:
    """Send a POST request. HTTP 408, 429, 5xx and unreachable hosts raise ``ConnectionError``."""
    try:
        with request.urlopen(
            request.Request(url, body, dict(headers)), None, TIMEOUT_SECONDS
        ) as r:
            return r.read()
    except error.HTTPError as http_error:
        if http_error.code in (408, 429) or http_error.code >= 500:
            raise ConnectionError(f"HTTP {http_error.code}") from http_error
        raise
    except error.URLError as url_error:
        raise ConnectionError(str(url_error.reason)) from url_error


@dataclass(frozen=True)
class Endpoint:
    """Sends each request to ``url``, selecting the model from ``models`` by input type.

    The API key is read from the executor's environment, so it never appears in query plans or logs.
    """

    url: str
    models: Mapping[str, str]
    post: HttpPost = http_post

    def __call__(self, model_request: Request) -> str:
        if model_request.task.takes == "audio":
            return self._transcribe(model_request)
        return self._chat(model_request)

    def _chat(self, model_request: Request) -> str:
        content = model_request.content
        if model_request.task.takes == "image":
            content = [{"type": "image_url", "image_url": {"url": content}}]
        body = {
            "model": self.models[model_request.task.takes],
            "temperature": 0,
            "response_format": {"type": "json_object"},
            "messages": [
                {"role": "system", "content": model_request.task.instructions},
                {"role": "user", "content": content},
            ],
        }
        response = self._send(
            "chat/completions", "application/json", json.dumps(body).encode()
        )
        return response["choices"][0]["message"]["content"]

    def _transcribe(self, model_request: Request) -> str:
        boundary = uuid.uuid4().hex
        part_prefix = f"--{boundary}\r\nContent-Disposition: form-data; name="
        body_prefix = (
            f'{part_prefix}"model"\r\n\r\n{self.models["audio"]}\r\n'
            f'{part_prefix}"file"; filename="{parse.quote(model_request.file_name)}"\r\n\r\n'
        )
        body = (
            body_prefix.encode()
            + model_request.content
            + f"\r\n--{boundary}--\r\n".encode()
        )
        content_type = f"multipart/form-data; boundary={boundary}"
        return self._send("audio/transcriptions", content_type, body)["text"]

    def _send(self, route: str, content_type: str, body: bytes) -> dict:
        headers = {"Content-Type": content_type}
        if api_key := os.environ.get(API_KEY_VARIABLE):
            headers["Authorization"] = f"Bearer {api_key}"
        return json.loads(self.post(f"{self.url.rstrip('/')}/{route}", headers, body))


@dataclass(frozen=True)
class ServiceModel:
    """A live model served by an :class:`Endpoint`. Rejects tasks that have no model configured."""

    endpoint: Endpoint
    concurrency: int
    partitions: int | None

    def require(self, *input_types: str) -> None:
        """Raise ``ValueError`` unless a model is configured for each of the given input types."""
        if missing_keys := [
            f"{SETTING_PREFIX}.{t}"
            for t in input_types
            if not self.endpoint.models.get(t)
        ]:
            raise ValueError(f"Name a model in {' and '.join(missing_keys)}.")

    def ask(self, df: DataFrame, task: Task, id_col: str, content: Column) -> DataFrame:
        self.require(task.takes)
        live_model = LiveModel(
            lambda: self.endpoint, self.concurrency, partitions=self.partitions
        )
        return live_model.ask(df, task, id_col, content)


def configured_model(spark: SparkSession, *required_types: str) -> Model | None:
    """Build a live model from the Spark config, or return ``None`` if none is configured.

    Config keys use the prefix ``spark.senseweave.model.``. Set ``url`` to the endpoint, and
    ``image``, ``audio`` or ``text`` to the model name for each input type that is used or listed
    in ``required_types``. ``concurrency`` and ``partitions`` are optional.
    """

    def get_conf(name: str, default: str | None = None) -> str | None:
        return spark.conf.get(f"{SETTING_PREFIX}.{name}", default)

    url = get_conf("url")
    models = {t: get_conf(t) for t in ("image", "audio", "text")}
    if not url:
        if any(models.values()):
            raise ValueError(f"A model is named, but {SETTING_PREFIX}.url isn't set.")
        return None
    partitions = int(get_conf("partitions", "0")) or None
    model = ServiceModel(
        Endpoint(url, models), int(get_conf("concurrency", "4")), partitions
    )
    model.require(*required_types)
    return model
