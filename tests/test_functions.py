"""Test column expressions on edge cases and against plain Python equivalents."""

from __future__ import annotations

import base64
import json
import math
from datetime import datetime
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from senseweave.functions import geo, media, numbers, text, time
from senseweave.functions.json import parse_record, parse_strict_object

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)
json_numbers = st.floats(allow_nan=False, allow_infinity=False)
number_and_text = partial(parse_record, schema="n DOUBLE, t STRING")


def evaluate_column_function(spark, function, values, data_type="STRING"):
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def check(spark, function, cases, data_type="STRING"):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_parse_event_time_accepts_only_valid_exact_format_times_from_1970(spark):
    valid = ["1970-01-01T00:00:00", "2024-02-29T23:59:59", "2025-03-09T02:30:00"]
    invalid = [
        "1969-12-31T23:59:59",
        "2025-02-30T00:00:00",
        "2025-01-01T24:00:00",
        "",
        None,
    ]
    invalid += [
        f"2025-01-01T00:00:00{suffix}" for suffix in ("Z", ".0", "+01:00", " ", "\n")
    ]
    invalid += ["2025-01-01 00:00:00", "2025-1-1T0:0:0", "２０２５-01-01T00:00:00"]
    cases = {value: datetime.fromisoformat(value) for value in valid} | dict.fromkeys(
        invalid
    )
    check(spark, time.parse_event_time, cases)


def test_event_time_round_trips_across_session_timezone_dst_gap(spark):
    def round_trip(value):
        return time.format_event_time(F.unix_seconds(time.parse_event_time(value)))

    timestamps = ["2025-03-09T02:30:00", "2025-03-09T10:00:00", "2025-11-02T08:30:00"]
    assert evaluate_column_function(spark, round_trip, timestamps) == timestamps


def test_bucket_floor_rounds_down_including_before_epoch(spark):
    check(spark, time.bucket_floor, {0: 0, 14: 0, 15: 15, -7: -15}, "BIGINT")


def test_next_boundary_is_strictly_later(spark):
    cases = {30.0: 45, 29.999: 30, 44.5: 45, -0.5: 0}
    check(
        spark,
        lambda seconds: time.next_boundary(F.timestamp_seconds(seconds)),
        cases,
        "DOUBLE",
    )


def test_context_ids_have_twelve_digits(spark):
    check(
        spark,
        time.context_id,
        {0: "ctx_000000000000", 1704067200: "ctx_001704067200"},
        "BIGINT",
    )


@few_examples
@given(st.lists(st.text(st.sampled_from("a \t\n\x1c\x85\xa0 　​")), min_size=20))
def test_strip_text_matches_python_strip(spark, values):
    assert evaluate_column_function(spark, text.strip_text, values) == [
        value.strip() for value in values
    ]


def test_strip_text_handles_long_internal_whitespace(spark):
    long_text = f"a{' ' * 1_000_000}b"
    assert evaluate_column_function(spark, text.strip_text, [f" {long_text} "]) == [
        long_text
    ]


def test_clean_string_list_preserves_order_and_duplicates(spark):
    lists = [[" cup\n", "", None, "cup", "\xa0", "a b"], [], None]
    cleaned = evaluate_column_function(
        spark, text.clean_string_list, lists, "ARRAY<STRING>"
    )
    assert cleaned == [["cup", "cup", "a b"], [], []]


def test_words_are_lowercase_alphanumeric_tokens(spark):
    cases = {
        "Où EST-il?": ["où", "est", "il"],
        "a_b 2x": ["a", "b", "2x"],
        "会議。": ["会議"],
        "!": [],
    }
    check(spark, text.words, cases)


def test_clamp_confidence_bounds_values_and_returns_null_for_nan_or_null(spark):
    values = [1.7, -2.0, 0.5, math.inf, math.nan, None]
    assert evaluate_column_function(
        spark, numbers.clamp_confidence, values, "DOUBLE"
    ) == [1, 0, 0.5, 1, None, None]


def test_file_extension(spark):
    cases = {"a.JPG": "jpg", "a.b.png": "png", "..jpg": "jpg", "x/a.wav": "wav"}
    check(
        spark,
        media.file_extension,
        cases | dict.fromkeys([".jpg", "a.", "a", "x.y/a", "x/.a"]),
    )


def test_data_urls_encode_full_content_without_line_breaks(spark):
    content = bytes(range(256)) * 9
    urls = evaluate_column_function(
        spark, partial(media.image_data_url, F.lit("a.PNG")), [content, b""], "BINARY"
    )
    prefix = "data:image/png;base64,"
    assert urls == [prefix + base64.b64encode(content).decode(), prefix]


def test_haversine_distance(spark):
    origin = F.expr("(0D AS latitude, 0D AS longitude)")
    points = [(0.0, 0.0), (90.0, 0.0), (0.0, 180.0)]
    data_type = "STRUCT<latitude DOUBLE, longitude DOUBLE>"
    metres = evaluate_column_function(
        spark, lambda point: geo.haversine_metres(origin, point), points, data_type
    )
    assert metres == pytest.approx([0, math.pi / 2 * 6_371_000, math.pi * 6_371_000])


def test_parse_strict_object_accepts_only_a_single_valid_object(spark):
    # Synthetic responses, most of them intentionally malformed.
    accepted = {
        '{"a": null}': ("null",),
        ' \n{"a": [1]}\t': ("array",),
        '{"A": 1}': (None,),
    }
    rejected = [
        '{"a": 1} ok',
        '{"a": 1}]',
        '{"a": 1},0]',
        '{"a": 1},{"a": 1}',
        '{"a": 1}{}',
    ]
    rejected += [
        '{"a": NaN}',
        '{"a": 1, "a": 1}',
        "{'a': 1}",
        '[{"a": 1}]',
        '"a"',
        "",
        None,
    ]
    types = parse_strict_object("value", {"a": "STRING"})["types"]
    check(spark, lambda _: types, accepted | dict.fromkeys(rejected))


def test_type_mismatch_nulls_field_and_syntax_error_nulls_record(spark):
    # Synthetic payloads, intentionally invalid.
    cases = {
        '{"n": "1", "t": "x"}': (None, "x"),
        '{"n": {"t": "inner"}, "t": "x"}': (None, "x"),
        '{"n": "NaN", "t": "x"}': (None, "x"),
        '{"t": "x", "n": [oops]}': None,
        '{"n": 1, "t": "\\u12"}': None,
        '{"n": 1, "t": "x': None,
    }
    check(spark, number_and_text, cases)


@few_examples
@given(st.lists(st.tuples(json_numbers, st.text()), min_size=20))
def test_records_decode_exactly(spark, pairs):
    payloads = [json.dumps({"n": number, "t": string}) for number, string in pairs]
    assert evaluate_column_function(spark, number_and_text, payloads) == pairs
