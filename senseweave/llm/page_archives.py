"""Read and write web pages as WARC archives, deduplicating large payloads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from senseweave.llm.texts import text_bytes
from senseweave.llm.warc_source import read_warc, register_warc
from senseweave.primitives.joins import lookup, salted_lookup
from senseweave.sources.storage import StoragePath, checkpoint

PAGE_ID_FIELD = "Page-ID"
# The profile that the WARC standard defines for a revisit with an unchanged payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTML = "text/html; charset=utf-8"


def write_pages(
    pages: DataFrame, path: str, min_revisit_bytes: int = 1000, **options: object
) -> None:
    """Append one record per row of ``page_id``, ``url`` and ``html`` to the archives in ``path``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the highest id becomes a
    response record and the rest become revisit records that refer to it. All other pages, including
    any with a null id, are responses. Null html is written as an empty payload and a missing url as
    ``about:blank``. Duplicate rows produce duplicate records. Other columns are ignored, and empty
    input writes no files.
    """
    spark = pages.sparkSession
    register_warc(spark)
    path = StoragePath(spark, path).absolute()
    rows = pages.select("page_id", "url", text_bytes("html").alias("payload"))
    rows = rows.withColumn("content", F.sha2("payload", 256))
    by_digest = rows.filter(F.length("payload") >= min_revisit_bytes).groupBy("content")
    originals = by_digest.agg(
        F.max("page_id").alias("original"), F.count("*").alias("pages")
    )
    joined = lookup(
        rows, originals.filter("pages > 1").drop("pages"), ["content"], ["page_id"]
    )

    is_revisit = F.coalesce(F.col("page_id") < F.col("original"), F.lit(False))
    profile = F.when(is_revisit, REVISIT_PROFILE)
    http_headers = {"Content-Type": F.lit(_HTML), "Content-Length": F.length("payload")}
    records = joined.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank")).alias(
            "target_uri"
        ),
        F.lit(datetime.now(UTC).replace(microsecond=0)).alias("date"),
        F.concat(F.lit("sha1:"), F.sha1("payload")).alias("payload_digest"),
        F.when(is_revisit, _record_id("original")).alias("refers_to"),
        _to_string_map(
            {PAGE_ID_FIELD: F.col("page_id"), "WARC-Profile": profile}
        ).alias("headers"),
        F.lit(200).alias("http_status"),
        _to_string_map(http_headers).alias("http_headers"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    records.write.format("warc").options(**options).mode("append").save(path)


def read_pages(spark: SparkSession, path: str, **derived_columns: Column) -> DataFrame:
    """Read archived pages as ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``.

    A revisit gets the payload of its response, and ``refers_to`` is that response's page id; both
    are null if the response is missing. Pass ``derived_columns`` computed from ``payload`` to return
    those instead. They are evaluated during the scan, which avoids shuffling the payloads.
    """
    path = StoragePath(spark, path).absolute()
    derived_columns = derived_columns or {"payload": F.col("payload")}
    page_id = F.col("headers")[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id")

    def scan(record_type: str, *columns: str) -> DataFrame:
        required_cols = ["record_type", "target_uri", "headers", *columns]
        records = read_warc(
            spark, path, required_cols, F.col("record_type") == record_type
        )
        return records.select(
            page_id, F.col("target_uri").alias("url"), "record_type", *columns
        )

    page_cols = ["page_id", "url", "record_type"]
    exprs = [column.alias(name) for name, column in derived_columns.items()]
    responses = scan("response", "record_id", "payload").select(
        *page_cols, "record_id", *exprs
    )
    responses = checkpoint(responses)
    revisits = checkpoint(
        scan("revisit", "refers_to").withColumnRenamed("refers_to", "record_id")
    )
    targets = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), *derived_columns
    )
    resolved = salted_lookup(
        revisits, targets.dropDuplicates(["record_id"]), ["record_id"], page_cols
    )
    pages = resolved.unionByName(responses, allowMissingColumns=True)
    return pages.select(*page_cols, "refers_to", *derived_columns)


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID so that a revisit can reference its response without a lookup."""
    digest = F.md5(F.concat_ws(" ", page_id_col, "content"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-a$4-$5>"
    )


def _to_string_map(entries: dict[str, Column]) -> Column:
    string_values = (value.cast("string") for value in entries.values())
    return F.map_from_arrays(F.lit(list(entries)), F.array(*string_values))
