"""Tests for reading and writing WARC files. All archives, including corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
from datetime import datetime

import pytest
from pyspark.sql import datasource as source
from pyspark.sql.types import StructType

from senseweave.llm import warc_source
from senseweave.llm.page_archives import read_pages, write_pages
from senseweave.llm.warc_source import WarcReader, read_warc
from senseweave.primitives.joins import BROADCAST_SETTING
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    has_same_rows,
    generate_text,
    with_clashing_columns,
)


def make_warc_record(record_type, block, *fields):
    header_lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *fields,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


GZIPPED_HTML = gzip.compress(b"<p>hi</p>")
WARC_RECORDS = [
    make_warc_record(
        "warcinfo",
        b"software: none",
        "WARC-Date: 2024-01-02T03:04:05Z",
        "Note: a",
        "\tb",
    ),
    make_warc_record(
        "response",
        b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
        b"5\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n"
        % (GZIPPED_HTML[:5], len(GZIPPED_HTML) - 5, GZIPPED_HTML[5:]),
        "WARC-Target-URI: https://a.example/",
        "Content-Type: application/http; msgtype=response",
    ),
    make_warc_record(
        "resource",
        make_warc_record("response", b"inner"),
        "WARC-Target-URI: ftp://b.example/",
    ),
]


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_clashing_columns(df)


def read_locally(archive_dir, schema, filters=(), **options):
    reader = WarcReader(
        StructType.fromDDL(schema), {"path": str(archive_dir), **options}
    )
    assert not reader.pushFilters(list(filters))
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize(("compression", "broadcast"), [("gzip", 10**6), ("none", 0)])
def test_pages_round_trip_with_payload_deduplication(
    spark, configure, tmp_path, compression, broadcast
):
    configure(BROADCAST_SETTING, broadcast)
    large_html = "é" * 500
    small_html = "\r\n\r\nWARC/1.1\r\n".ljust(999)
    texts = [*EDGE_CASE_TEXTS, small_html, small_html, generate_text(0, 100_000)]
    responses = [(n, f"https://a.example/{n}", text) for n, text in enumerate(texts)]
    responses += [(200, "https://a.example/é", large_html)] * 2 + [
        (None, "https://b.example", large_html)
    ]
    revisits = [(n, "https://c.example", large_html) for n in [100, *range(100, 200)]]
    invalid_url_rows = [(300, None, "a"), (301, "x\r\nWARC-Type: y", "b")]
    archive_dir = str(tmp_path / "an archive")
    pages_df = make_pages_df(spark, responses + revisits + invalid_url_rows)
    write_pages(pages_df, archive_dir, compression=compression, fileBytes=5000)

    responses += [(300, "about:blank", "a"), (301, "x%0D%0AWARC-Type: y", "b")]
    expected = [
        (n, url, "response", None, (html or "").encode()) for n, url, html in responses
    ]
    expected += [(n, url, "revisit", 200, html.encode()) for n, url, html in revisits]
    assert has_same_rows(read_pages(spark, archive_dir).collect(), expected)
    revisit_payloads_df = (
        read_warc(spark, archive_dir)
        .filter("record_type = 'revisit'")
        .select("payload")
    )
    assert revisit_payloads_df.distinct().collect() == [(b"",)]


def test_no_pages(spark, tmp_path):
    write_pages(make_pages_df(spark, []), str(tmp_path / "new"))
    assert read_pages(spark, str(tmp_path / "new")).collect() == []


def test_reads_and_filters_third_party_archives(spark, tmp_path, capsys):
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, WARC_RECORDS)))
    (tmp_path / "lost.warc.gz.open").write_bytes(b"half a file")
    info, response, resource = read_warc(spark, str(tmp_path)).collect()
    assert (info.date, info.headers["note"]) == (datetime(2024, 1, 2, 3, 4, 5), "a b")
    assert (response.http_status, response.payload) == (404, b"<p>hi</p>")
    assert resource.payload == make_warc_record("response", b"inner")

    header_predicate = (
        "NOT target_uri LIKE 'https%' AND content_length > 3 AND record_type != 'a'"
    )
    filtered_df = read_warc(spark, str(tmp_path), where=header_predicate)
    assert filtered_df.collect() == [resource]
    filtered_df.explain()
    assert "Filter " not in capsys.readouterr().out

    records_df = read_warc(spark, str(tmp_path))
    assert (
        records_df.filter(
            "record_type IN ('a', 'response') AND http_status > 0"
        ).count()
        == 1
    )
    assert records_df.count() == 3


def test_column_pruning_and_filter_pushdown_skip_blocks_and_payloads(
    spark, tmp_path, monkeypatch
):
    opened, decoded = [], []

    class SpyBlock(warc_source.Block):
        def __init__(self, stream, header):
            super().__init__(stream, header)
            opened.append(header["record_type"])

        def read_payload(self):
            decoded.append(opened[-1])
            return super().read_payload()

    monkeypatch.setattr(warc_source, "Block", SpyBlock)
    (tmp_path / "a.warc").write_bytes(b"".join(WARC_RECORDS))
    assert len(read_locally(tmp_path, "record_type string")) == 3 and not opened
    read_locally(
        tmp_path, "payload binary", [source.EqualTo(("record_type",), "resource")]
    )
    assert opened == decoded == ["resource"]
    assert read_locally(tmp_path, "http_status int") == [(None,), (404,), (None,)]
    assert (
        read_locally(
            tmp_path, "payload binary", [source.EqualTo(("http_status",), 200)]
        )
        == []
    )
    assert decoded == ["resource"]


def test_pushes_down_date_and_status_filters(spark, tmp_path, capsys):
    (tmp_path / "a.warc").write_bytes(
        b"".join([*WARC_RECORDS, make_warc_record("x", b"", "WARC-Date: 2024-01-02")])
    )
    for condition, record_type in [
        ("date > timestamp'2024-01-02T00:00:00Z'", "warcinfo"),
        ("http_status >= 400", "response"),
    ]:
        filtered_df = read_warc(spark, str(tmp_path), where=condition)
        assert [row.record_type for row in filtered_df.collect()] == [record_type]
        filtered_df.explain()
        assert "Filter " not in capsys.readouterr().out


def test_http_header_parsing_stops_at_block_boundary(spark, tmp_path):
    blocks = [b"HTTP/1.1 204 No Content\r\nA: b", b"", b"GET / HTTP/1.1\r\n\r\n"]
    records = (
        make_warc_record("x", block, "Content-Type: application/http")
        for block in blocks
    )
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    schema = "http_status int, http_headers map<string, string>, payload binary"
    expected = [(204, [("a", "b")], b""), (None, None, b""), (None, None, blocks[2])]
    assert read_locally(tmp_path, schema) == expected


def test_small_files_share_a_partition(spark, tmp_path):
    for name, size in zip("abcde", (500, 40, 40, 40, 10)):
        (tmp_path / f"{name}.warc").write_bytes(b"\n" * size)
    reader = WarcReader(StructType(), {"path": str(tmp_path), "partitionBytes": "100"})
    assert ["".join(path[-6] for path in p.value) for p in reader.partitions()] == [
        "a",
        "bc",
        "de",
    ]


@pytest.mark.parametrize("name", ["a.warc", "a.warc.gz"])
def test_truncated_archive_raises_unless_ignoring_corrupt_files(spark, tmp_path, name):
    members = map(gzip.compress if name.endswith("gz") else bytes, WARC_RECORDS)
    (tmp_path / name).write_bytes(b"".join(members)[:-25])
    with pytest.raises(ValueError, match="damaged"):
        read_locally(tmp_path, "record_type string")
    assert len(read_locally(tmp_path, "payload binary", ignoreCorruptFiles="true")) == 2
