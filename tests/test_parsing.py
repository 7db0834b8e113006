"""Tests for parsing and decoding. All messages, including the malformed ones, are synthetic."""

import random
from collections import Counter
from datetime import datetime

import pytest

from ridestitch import parse_messages
from ridestitch.batch.retries import retry_errors
from ridestitch.operators.parsing import validate_messages
from ridestitch.plans.messages import dead_letters, feed_health, intake
from ridestitch.schemas import PAYLOAD_SCHEMA
from ridestitch.sources.streams import from_kafka_records
from tests import brute_force
from tests.builders import at, make_event, make_dataframe, message, payload
from tests.compare import assert_same_rows, collect_rows, read_input_rows

EVENT = make_event(1, "ride", 0)
VALID_PAYLOAD = payload(EVENT)


def payload_with_raw_field(field: str, raw_json: str) -> str:
    """Return the valid payload with one field's value replaced by raw JSON text."""
    return payload(EVENT, **{field: "@"}).replace('"@"', raw_json)


def validate_payloads(spark, payloads: list[str | None], **options) -> list[dict]:
    messages = [
        message(EVENT, message_id=i, value=text) for i, text in enumerate(payloads)
    ]
    rows = collect_rows(
        validate_messages(make_dataframe(spark, "ride_messages", messages), **options)
    )
    return sorted(rows, key=lambda row: row["message_id"])


REJECTED_CASES = {
    None: "empty message",
    " \t\r\n": "empty message",
    "\u00a0": "malformed JSON",
    "null": "malformed JSON",
    f"[{VALID_PAYLOAD}]": "malformed JSON",
    VALID_PAYLOAD[:-1]: "malformed JSON",
    VALID_PAYLOAD[:-1] + ",}": "malformed JSON",
    VALID_PAYLOAD.replace('"', "'"): "malformed JSON",
    VALID_PAYLOAD.replace(",", "", 1): "malformed JSON",
    "{1: 2, " + VALID_PAYLOAD[1:]: "malformed JSON",
    "\ufeff" + VALID_PAYLOAD: "malformed JSON",
    payload_with_raw_field("latitude", "Infinity"): "malformed JSON",
    payload_with_raw_field("latitude", "-NaN"): "malformed JSON",
    payload_with_raw_field("latitude", "01"): "malformed JSON",
    payload_with_raw_field("latitude", "1."): "malformed JSON",
    payload_with_raw_field("extra", '"a\tb"'): "malformed JSON",
    payload_with_raw_field("extra", r'"\q"'): "malformed JSON",
    "{}": "missing field: ride_id",
    VALID_PAYLOAD.replace("latitude", "Latitude"): "missing field: latitude",
    VALID_PAYLOAD[:-1] + ', "point_idx": null}': "missing field: point_idx",
    payload(EVENT, point_idx="1", latitude=None): "bad value: point_idx",
    payload_with_raw_field("ride_id", '""'): "bad value: ride_id",
    payload_with_raw_field("ride_status", "true"): "bad value: ride_status",
    payload_with_raw_field("ride_status", '["~"]'): "bad value: ride_status",
    payload_with_raw_field("point_idx", "1.0"): "bad value: point_idx",
    payload_with_raw_field("point_idx", "1e1"): "bad value: point_idx",
    payload_with_raw_field("point_idx", "NaN"): "bad value: point_idx",
    payload_with_raw_field("point_idx", "2147483648"): "bad value: point_idx",
    payload_with_raw_field("latitude", '"NaN"'): "bad value: latitude",
    payload_with_raw_field("latitude", '"1~"'): "bad value: latitude",
    payload_with_raw_field("timestamp", "1743281339"): "bad value: timestamp",
    payload_with_raw_field(
        "timestamp", '"2025-03-29T08:00:00"'
    ): "bad value: timestamp",
    payload_with_raw_field(
        "timestamp", '"2025-02-29T08:00:00Z"'
    ): "bad value: timestamp",
    payload_with_raw_field(
        "timestamp", '"2025-03-29T24:00:00Z"'
    ): "bad value: timestamp",
    payload_with_raw_field(
        "timestamp", '"2025-03-29T08:00:60Z"'
    ): "bad value: timestamp",
    payload_with_raw_field(
        "timestamp", r'"2025-03-29T08:00:00Z\n"'
    ): "bad value: timestamp",
}

ACCEPTED_CASES = [
    ("ride_id", "1.50", "1.50"),
    ("ride_id", r'" \u00f8\/\"~"', ' ø/"~'),
    ("ride_id", '"~"', "~"),
    ("ride_id", r'"$1\\"', "$1\\"),
    ("ride_status", '""', ""),
    ("point_idx", "-2147483648", -(2**31)),
    ("meter_reading", "6", 6.0),
    ("meter_reading", "1.27E-01", 0.127),
    (
        "timestamp",
        '"2025-03-29T08:00:00.123999999-02:00"',
        datetime(2025, 3, 29, 10, 0, 0, 123000),
    ),
    (
        "timestamp",
        '"1969-12-31T23:59:59.9995Z"',
        datetime(1969, 12, 31, 23, 59, 59, 999000),
    ),
]


def test_invalid_payloads_report_expected_errors(spark):
    reasons = [
        row["error_message"] for row in validate_payloads(spark, list(REJECTED_CASES))
    ]
    assert dict(zip(REJECTED_CASES, reasons)) == REJECTED_CASES


def test_valid_payloads_parse_to_exact_values(spark):
    rows = validate_payloads(
        spark,
        [
            payload_with_raw_field(field, raw_json)
            for field, raw_json, _ in ACCEPTED_CASES
        ],
    )
    assert [row["error_message"] for row in rows] == [None] * len(ACCEPTED_CASES)
    values = [row[field] for row, (field, _, _) in zip(rows, ACCEPTED_CASES)]
    assert values == [expected for _, _, expected in ACCEPTED_CASES]


def test_large_payloads_are_fully_parsed(spark):
    long_prefix = '{"noise": "' + r"\"x\n" * 200_000
    complete, truncated = validate_payloads(
        spark, [long_prefix + '", ' + VALID_PAYLOAD[1:], long_prefix]
    )
    assert (complete["error_message"], complete["passenger_count"]) == (None, 1)
    assert truncated["error_message"] == "malformed JSON"


@pytest.mark.parametrize("lenient", [False, True])
def test_fuzzed_payload_validation_matches_strict_json_parser(spark, lenient):
    rng = random.Random(7)
    fuzz_tokens = [
        *'{}[]",:\\~.-+eE01 \n',
        "",
        "NaN",
        "null",
        "true",
        '"7"',
        r"\u0041",
        '"ride_id":',
    ]
    payloads = []
    for _ in range(10_000):
        compact = VALID_PAYLOAD.replace(", ", ",").replace(": ", ":")
        nested = payload(EVENT, point_idx="4", more={"latitude": [1]})
        text = rng.choice([VALID_PAYLOAD, compact, nested])
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(text))
            text = (
                text[:position]
                + rng.choice(fuzz_tokens)
                + text[position + rng.randrange(3) :]
            )
        payloads.append(text)

    rows = validate_payloads(spark, payloads, allow_quoted_numbers=lenient)
    for text, row in zip(payloads, rows):
        actual = row["error_message"] or {
            field: row[field] for field in PAYLOAD_SCHEMA.names
        }
        assert repr(actual) == repr(brute_force.parse(text, lenient)), text
    assert 300 < sum(row["error_message"] is None for row in rows) < 3000


def test_parse_messages_splits_events_and_errors(spark):
    iso_timestamps = [
        f"2025-03-29T11:{minute}:48.33739-04:00" for minute in (42, 43, 59)
    ]
    messages = [
        message(EVENT, value=payload(EVENT, timestamp=timestamp), ts=None)
        for timestamp in iso_timestamps
    ]
    malformed = message(EVENT, value=VALID_PAYLOAD[:50], ts=at(0.0019))
    events_df, errors_df = parse_messages(
        make_dataframe(spark, "ride_messages", [*messages, malformed])
    )

    expected_times = [
        datetime(2025, 3, 29, 15, minute, 48, 337000) for minute in (42, 43, 59)
    ]
    timestamp_pairs = sorted(
        (row["ts"], row["timestamp"]) for row in collect_rows(events_df)
    )
    assert timestamp_pairs == list(zip(expected_times, expected_times))
    (error,) = collect_rows(errors_df)
    assert (error["input_data"], error["timestamp"]) == (VALID_PAYLOAD[:50], at(0.001))


def test_exports_are_decoded(spark, data_dir):
    exports_by_id = {
        row["message_id"]: row for row in read_input_rows(data_dir, "backlog_messages")
    }
    expected = [brute_force.decode_export(row) for row in exports_by_id.values()]
    assert_same_rows(intake.event_time_assign(spark, data_dir), expected)
    assert {row["ts_form"] for row in expected} == {
        "iso",
        "epoch_ms",
        "missing",
        "unreadable",
    }


def test_message_union_merges_live_and_exported_messages(spark, data_dir):
    tables = [
        read_input_rows(data_dir, name)
        for name in ("ride_messages", "backlog_messages")
    ]
    assert_same_rows(
        intake.message_union(spark, data_dir), brute_force.merge_sources(*tables)
    )


def test_kafka_event_time_is_read_from_header(spark):
    records_df = spark.sql(
        """SELECT 'rides' AS topic, 0 AS partition, offset, timestamp_seconds(5) AS timestamp,
                  X'7BFF' AS value,
                  array(named_struct('key', name, 'value', X'31353030')) AS headers
           FROM VALUES (1L, 'ts'), (2L, 'other') AS records(offset, name)"""
    )
    first, second = collect_rows(from_kafka_records(records_df))
    assert (first["value"], first["ts"]) == (
        "{\ufffd",
        datetime(1970, 1, 1, 0, 0, 1, 500000),
    )
    assert second["ts"] is None and first["message_id"] != second["message_id"]


def test_field_drift_uses_last_value_for_duplicate_keys(spark, data_dir):
    json_types = {str: "string", brute_force.JsonNumber: "number", bool: "boolean"}
    json_types |= {dict: "object", list: "array"}
    counts = Counter(
        (row["received_at"].date(), field, json_types.get(type(value), "null"))
        for row in read_input_rows(data_dir, "ride_messages")
        for field, value in (brute_force.parse_json_object(row["value"]) or {}).items()
    )
    expected = [
        {
            "received_day": day,
            "field_name": field,
            "json_type": json_type,
            "deliveries": count,
            "in_schema": field in PAYLOAD_SCHEMA.names,
            "first_day": min(key[0] for key in counts if key[1:] == (field, json_type)),
        }
        for (day, field, json_type), count in counts.items()
    ]
    assert_same_rows(feed_health.payload_field_drift(spark, data_dir), expected)


def test_dead_letter_replay_repairs_only_quoted_numbers(spark, data_dir):
    errors = read_input_rows(data_dir, "stored_errors")
    distinct_errors = {(row["input_data"], row["timestamp"]) for row in errors}
    expected = [
        {"ts": brute_force.truncate_to_millis(timestamp) or fields["timestamp"]}
        | fields
        | {"repaired": isinstance(brute_force.parse(text), str)}
        for text, timestamp in distinct_errors
        if isinstance(
            fields := brute_force.parse(text, allow_quoted_numbers=True), dict
        )
    ]
    assert_same_rows(dead_letters.dead_letter_replay(spark, data_dir), expected)
    assert {row["repaired"] for row in expected} == {True, False}


def test_retry_preserves_inputs_that_fail_again(spark, tmp_path):
    errors = [
        {
            "input_data": payload_with_raw_field("latitude", '" 46.3"'),
            "timestamp": at(0.000123),
        },
        {"input_data": None, "timestamp": None},
    ]
    recovered_path = f"{tmp_path}/recovered"
    failed_path = f"{tmp_path}/failing"
    retry_errors(
        make_dataframe(spark, "stored_errors", errors * 2), recovered_path, failed_path
    )
    assert spark.read.parquet(recovered_path).isEmpty()
    assert_same_rows(spark.read.parquet(failed_path), errors)
