"""The ``warc`` data source, for reading and writing ``.warc`` and ``.warc.gz`` files.

Filters on the record type, the date, other header columns and the HTTP status are pushed down.
Records are parsed incrementally (header, HTTP head, then payload), stopping as soon as a filter
rejects the record or all columns in the schema have been read.
"""

from __future__ import annotations

import gzip
import io
import operator
import uuid
import zlib
from collections.abc import Callable, Container, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from senseweave.llm.warc_records import (
    NAMED_FIELDS,
    Block,
    Record,
    format_record,
    read_headers,
)
from senseweave.session import register_package_by_value
from senseweave.sources.storage import resolve_filesystem

_HEADER_COLUMNS = {
    "file": "string",
    **dict.fromkeys(NAMED_FIELDS, "string"),
    "content_length": "long",
    "date": "timestamp",
}
_STATUS_COLUMN = "http_status"
_BLOCK_COLUMNS = {
    _STATUS_COLUMN: "int",
    "http_headers": "map<string, string>",
    "payload": "binary",
}
COLUMNS = {**_HEADER_COLUMNS, "headers": "map<string, string>", **_BLOCK_COLUMNS}

_BATCH_BYTES = 4 * 1024**2
_HEADER_BYTES = 1024
_UNCOMMITTED_SUFFIX = ".open"
_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, values: value in values,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}


def register_warc(spark: SparkSession) -> None:
    """Register ``format("warc")`` with the session and enable filter pushdown.

    Spark 4.1 reuses the filters last pushed to a Python source for later scans of the same
    ``load()``. Call ``load()`` once per scan, or use :func:`read_warc`, which is safe to reuse.
    """
    register_package_by_value()
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str = "true",
    **options: object,
) -> DataFrame:
    """Read the records matching ``where`` from an archive, or recursively from a directory.

    Spark pushes the header predicates of ``where`` into the scan. It doesn't prune the columns of a
    Python source, so list the ``columns`` you need, including those referenced by ``where``.

    Options: ``partitionBytes``, the maximum input size per task (128 MiB) unless a single file is
    larger; ``minPartitions`` (the default parallelism); and ``ignoreCorruptFiles``, to keep a
    file's records up to the point of corruption instead of failing.
    """
    register_warc(spark)
    schema = ", ".join(f"{name} {COLUMNS[name]}" for name in columns)
    options = {"minPartitions": spark.sparkContext.defaultParallelism, **options}
    records = (
        spark.read.format("warc")
        .schema(schema)
        .options(**options)
        .load(path)
        .where(where)
    )
    # observe() acts as a pushdown barrier, so filters from later queries can't change this scan.
    return records.observe(f"warc-{uuid.uuid4().hex}", F.count("*").alias("records"))


class WarcSource(source.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("Archives are never replaced; write with mode('append').")
        return WarcWriter(self.options)


class WarcReader(source.DataSourceReader):
    def __init__(self, schema: StructType, options: Mapping[str, str]) -> None:
        self._schema = to_arrow_schema(schema)
        self._options = options
        self._header_tests: list[Callable[[Record], bool]] = []
        self._status_tests: list[Callable[[Record], bool]] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        self._header_tests, self._status_tests, unsupported_filters = [], [], []
        for condition in filters:
            if predicate := _filter_to_predicate(condition, _HEADER_COLUMNS):
                self._header_tests.append(predicate)
            elif predicate := _filter_to_predicate(condition, [_STATUS_COLUMN]):
                self._status_tests.append(predicate)
            else:
                unsupported_filters.append(condition)
        return unsupported_filters

    def partitions(self) -> list[source.InputPartition]:
        """Bin-pack whole files into partitions, since record boundaries can't be found mid-file."""
        filesystem, path = resolve_filesystem(self._options["path"])
        files = [filesystem.get_file_info(path)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                f
                for f in entries
                if f.is_file and f.path.endswith((".warc", ".warc.gz"))
            ]
        avg_bytes = sum(file.size for file in files) / int(
            self._options.get("minPartitions", 1)
        )
        target_bytes = min(
            avg_bytes, int(self._options.get("partitionBytes", 128 * 1024**2))
        )
        file_groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if file_groups[-1] and group_bytes + file.size > target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [source.InputPartition(paths) for paths in file_groups]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = resolve_filesystem(self._options["path"])
        records, batch_bytes = [], 0
        for record in chain.from_iterable(
            self._records(filesystem, p) for p in partition.value
        ):
            records.append(record)
            batch_bytes += _HEADER_BYTES + len(record.get("payload") or b"")
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, self._schema)
                records, batch_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records, self._schema)

    def _records(self, filesystem: fs.FileSystem, path: str) -> Iterator[Record]:
        with filesystem.open_input_file(path) as file:
            stream = (
                gzip.open(file) if path.endswith(".gz") else io.BufferedReader(file)
            )
            try:
                yield from self._passing(stream, path)
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                if self._options.get("ignoreCorruptFiles", "false").lower() != "true":
                    raise ValueError(f"{path} is damaged: {error}") from error

    def _passing(self, stream: BinaryIO, path: str) -> Iterator[Record]:
        requested_block_columns = _BLOCK_COLUMNS.keys() & self._schema.names
        for record in read_headers(stream):
            record["file"] = path
            if not all(predicate(record) for predicate in self._header_tests):
                continue
            if requested_block_columns or self._status_tests:
                block = Block(stream, record)
                record |= block.head
                if not all(predicate(record) for predicate in self._status_tests):
                    continue
                if "payload" in requested_block_columns:
                    record["payload"] = block.read_payload()
            yield record


def _filter_to_predicate(
    condition: source.Filter, columns: Container[str]
) -> Callable[[Record], bool] | None:
    """Convert a supported filter on ``columns`` to a record predicate, or else return ``None``."""
    negated = isinstance(condition, source.Not)
    condition = condition.child if negated else condition
    column = getattr(condition, "attribute", ("",))[0]
    filter_type = type(condition)
    if column not in columns:
        return None
    if filter_type in (source.IsNull, source.IsNotNull):
        matches_null = (filter_type is source.IsNull) != negated
        return lambda record: (record[column] is None) == matches_null
    if filter_type not in _COMPARISONS or (
        filter_type is source.In and None in condition.value
    ):
        return None
    compare = _COMPARISONS[filter_type]
    value = condition.value
    return (
        lambda record: record[column] is not None
        and compare(record[column], value) != negated
    )


@dataclass
class WarcCommitMessage(source.WriterCommitMessage):
    paths: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Writes one gzip member per record, or uncompressed records if ``compression`` is ``none``.

    Output rolls over to a new file after ``fileBytes`` (1 GiB). Files get their final names only
    when the job commits, so readers never see output from failed or duplicate task attempts.
    """

    def __init__(self, options: Mapping[str, str]) -> None:
        self._folder = options["path"]
        self._file_bytes = int(options.get("fileBytes", 1024**3))
        self._suffix = {"gzip": ".warc.gz", "none": ".warc"}[
            options.get("compression", "gzip")
        ]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, output_dir = resolve_filesystem(self._folder)
        filesystem.create_dir(output_dir)
        members = (
            format_record(record) for batch in iterator for record in batch.to_pylist()
        )
        if self._suffix.endswith(".gz"):
            members = (
                gzip.compress(member, compresslevel=4, mtime=0) for member in members
            )
        paths = []
        for first_member in members:
            paths.append(f"{output_dir}/part-{uuid.uuid4().hex}{self._suffix}")
            with filesystem.open_output_stream(
                paths[-1] + _UNCOMMITTED_SUFFIX, None, 2**20
            ) as out:
                for member in chain([first_member], members):
                    out.write(member)
                    if out.tell() >= self._file_bytes:
                        break
        return WarcCommitMessage(paths)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir = resolve_filesystem(self._folder)
        filesystem.create_dir(output_dir)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(path + _UNCOMMITTED_SUFFIX, path)
