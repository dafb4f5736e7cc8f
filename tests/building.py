"""Helpers for building small input tables from dicts. Omitted fields default to null."""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from senseweave.inference.models import LiveModel
from senseweave.schemas import TABLE_SCHEMAS

Record = dict[str, Any]

# 2024-01-01 00:00:00 UTC. Hand-written test cases give times as offsets in seconds from this.
BASE_EPOCH_SECONDS = 1_704_067_200


def timestamp_at(seconds: float) -> datetime:
    """Return the naive UTC timestamp ``seconds`` after ``BASE_EPOCH_SECONDS``."""
    return datetime.fromtimestamp(BASE_EPOCH_SECONDS, UTC).replace(
        tzinfo=None
    ) + timedelta(seconds=seconds)


def iso_timestamp_at(seconds: int) -> str:
    return timestamp_at(seconds).isoformat()


def context_id(seconds: int) -> str:
    return f"ctx_{BASE_EPOCH_SECONDS + seconds:012d}"


def message(
    message_id: int, topic: str, seconds: int, user_id: str = "ann", **fields: Any
) -> Record:
    """Build a well-formed message whose arrival time equals its event time."""
    return {
        "message_id": message_id,
        "topic": f"{topic}_stream",
        "user_id": user_id,
        "arrived_at": timestamp_at(seconds),
        "payload": json.dumps({"timestamp": iso_timestamp_at(seconds), **fields}),
    }


def update(seconds: int, user_id: str = "ann", **sections: Record) -> Record:
    """Build the update record for a context that has a single version."""
    return {
        "update_id": zlib.crc32(f"{user_id} {seconds}".encode()),
        "user_id": user_id,
        "context_id": context_id(seconds),
        "created_at": iso_timestamp_at(seconds),
        "vision": {"objects": [], **sections.get("vision", {})},
        "audio": {"keywords": [], **sections.get("audio", {})},
        "location": sections.get("location", {}),
    }


def make_gps_fix(
    fix_id: int, seconds: float, user_id: str = "ann", **fields: Any
) -> Record:
    position = {"latitude": 48.0, "longitude": 2.0}
    return {
        "fix_id": fix_id,
        "user_id": user_id,
        "captured_at": timestamp_at(seconds),
        **position,
        **fields,
    }


def make_notifying_model() -> LiveModel:
    """Build a stub decision model that always notifies, echoing its input features as JSON."""
    response = {
        "should_act": True,
        "decision": "notify",
        "action_type": "context_warning",
    }
    response |= {"priority": "low", "confidence": 1, "reason": "Always."}

    def decide(request: Any) -> str:
        return json.dumps(
            response | {"message": json.dumps(json.loads(request.content)["context"])}
        )

    return LiveModel(lambda: decide)


def make_input_df(spark: SparkSession, table: str, rows: Iterable[Record]) -> DataFrame:
    """Create an in-memory DataFrame with the schema of the given input table."""
    return spark.createDataFrame(
        _to_arrow_table(table, rows), StructType.fromDDL(TABLE_SCHEMAS[table])
    )


def append_parquet_file(data_dir: Path, table: str, rows: Iterable[Record]) -> None:
    """Append rows to a table's directory as a new Parquet file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        append_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def _to_arrow_table(table: str, rows: Iterable[Record]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    )
