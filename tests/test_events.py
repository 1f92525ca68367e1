"""Test event decoding, validation, repair and export. All malformed payloads are synthetic."""

import gzip
import json
from datetime import datetime
from fractions import Fraction
from itertools import product

import pytest

from logtally.operators.events import (
    decode_messages,
    repair_messages,
    validate_messages,
)
from logtally.plans.emit import emit_events
from logtally.queries.events import json_export
from logtally.schema import LOG_COLUMNS, MESSAGE_SCHEMA, READING_SCHEMA
from logtally.sources.datasets import raw_logs
from logtally.sources.json_lines import read_json_events, write_json_events
from tests.builders import (
    timestamp_at,
    index_by,
    column,
    write_parquet_file,
    event,
    make_messages,
    make_request,
    table,
)
from tests.compare import assert_same_rows

VALID = (None, None)
NOT_OBJECT = ("not_object", None)


def event_with_raw_value(key, raw_value):
    """Return a JSON event with ``key`` appended, even if present, and ``raw_value`` verbatim."""
    return f'{event()[:-1]}, "{key}": {raw_value}}}'


VALIDATION_CASES = [
    (event(), VALID),
    (f" \n{event()}\r\n\t", VALID),
    (event(without=["timestamp"]), VALID),
    (event(service_name="", log_level="17"), VALID),
    (event(http_status="200", response_ms="1.5e2", cpu_utilization=-3), VALID),
    (event(service_name='{"a":1}', log_level="true"), VALID),
    (event(http_status=200.0), VALID),
    (
        event(
            http_status=200.0,
            stack='at "1.5\\" -2\n' * 50_000,
            inner={"http_status": 0.5},
        ),
        VALID,
    ),
    (event(http_status=200.0, tags=["a", True, None] * 50_000, last=-1e-7), VALID),
    (event(http_status=-(2**31)), VALID),
    (event(upstream={"http_status": "timeout"}, stack="x" * 100_000), VALID),
    (event_with_raw_value("extra", '{"a": 1, "a": 2}'), VALID),
    ('{"http_status": "timeout", ' + event()[1:], VALID),
    (None, NOT_OBJECT),
    ("", NOT_OBJECT),
    ("null", NOT_OBJECT),
    ("17", NOT_OBJECT),
    ("connection reset", NOT_OBJECT),
    (f"[{event()}]", NOT_OBJECT),
    (event()[:-1], NOT_OBJECT),
    (event() + " trailing", NOT_OBJECT),
    (event() + event(), NOT_OBJECT),
    (event() + "," + event(), NOT_OBJECT),
    (event() + '],"seal":0}', NOT_OBJECT),
    (event().replace('"', "'"), NOT_OBJECT),
    (event_with_raw_value("response_ms", "NaN"), NOT_OBJECT),
    (event_with_raw_value("http_status", "0200"), NOT_OBJECT),
    ('{"timestamp": "cut\t, ' + event()[1:], NOT_OBJECT),
    ("{}", ("missing", "service_name")),
    (event(without=["log_level"], LOG_LEVEL="INFO"), ("missing", "log_level")),
    (
        event(without=["response_ms"], inner={"response_ms": 1}),
        ("missing", "response_ms"),
    ),
    (event(timestamp=None), ("null_value", "timestamp")),
    (event(service_name=None, http_status="x"), ("null_value", "service_name")),
    (
        event_with_raw_value("estimated_cost_usd", "null"),
        ("null_value", "estimated_cost_usd"),
    ),
    (
        event_with_raw_value("service_name", '{"a": 1, "a": 2}'),
        ("bad_value", "service_name"),
    ),
    *(
        (event(service_name=name), ("bad_value", "service_name"))
        for name in (17, True, {}, ["a"])
    ),
    *(
        (event(http_status=status), ("bad_value", "http_status"))
        for status in (200.5, "5xx", "", " 200", "0200", "+200", 2**31, True)
    ),
    *(
        (event(response_ms=latency), ("bad_value", "response_ms"))
        for latency in ("NaN", "Infinity", "12,5", "1d", ".5", "1\n", "1e999", [1.0])
    ),
    (event_with_raw_value("log_level", "1e999"), ("bad_value", "log_level")),
    (
        event_with_raw_value("cpu_utilization", "1e999"),
        ("bad_value", "cpu_utilization"),
    ),
    *(
        (event(timestamp=timestamp), ("bad_value", "timestamp"))
        for timestamp in (
            "2025-02-29T00:00:00",
            "2025-06-02T24:00:00",
            "2025-06-02T00:00:60",
            "2025-06-02 00:00:00",
            "2025-06-02",
            "2025-06-02T00:00:00.1234567",
            "2025-06-02T00:00:00+0200",
            "2025-06-02T00:00:00+25:00",
            "0000-06-02T00:00:00",
            "9999-12-31T23:00:00-05:00",
            "02/06/2025 00:00:00",
            1748822400,
        )
    ),
]


@pytest.fixture(scope="module")
def judged(spark):
    messages_df = table(
        spark, make_messages(payload for payload, _ in VALIDATION_CASES), MESSAGE_SCHEMA
    )
    return index_by(validate_messages(messages_df.repartition(2)), "message_id")


@pytest.mark.parametrize("number", range(len(VALIDATION_CASES)))
def test_validation_result(judged, number):
    row = judged[number]
    expected = VALIDATION_CASES[number][1]
    assert (row.reason, row.bad_key) == expected, row.payload
    assert row.is_valid == (expected == VALID) == (row.event_time is not None)


def test_timestamps_convert_to_utc_or_default_to_received_at(spark):
    times = [
        "02:00:00.000123+02:00",
        "00:00:00.000123Z",
        "00:00:00.000123",
        "00:00:00.5-09:30",
    ]
    payloads = [event(timestamp=f"2025-06-02T{time}") for time in times]
    messages = make_messages([*payloads, event(without=["timestamp"])])
    rows = (
        validate_messages(table(spark, messages, MESSAGE_SCHEMA))
        .orderBy("message_id")
        .collect()
    )
    assert [(row.event_time, row.time_defaulted) for row in rows] == [
        *[(timestamp_at(0.000123), False)] * 3,
        (datetime(2025, 6, 2, 9, 30, 0, 500000), False),
        (messages[-1]["received_at"], True),
    ]


def test_status_integer_check_uses_exact_value_not_nearest_double(spark):
    integer_parts = ["0", "2", "200", "2147483647", "2147483648"]
    fractional_parts = [
        "",
        ".0",
        ".5",
        ".050",
        ".00000000000000001",
        ".99999999999999999",
    ]
    exponents = ["", "e0", "E+1", "e2", "e-1", "e-2", "e-3", "e17", "e-400"]
    literals = list(
        map("".join, product(["", "-"], integer_parts, fractional_parts, exponents))
    )
    payloads = [
        event_with_raw_value("http_status", value)
        for literal in literals
        for value in (literal, f'"{literal}"')
    ]
    decoded = index_by(
        decode_messages(table(spark, make_messages(payloads), MESSAGE_SCHEMA)),
        "message_id",
    )
    for n, literal in enumerate(literals):
        exact = Fraction(literal)
        expected = (
            exact if exact.denominator == 1 and -(2**31) <= exact < 2**31 else None
        )
        assert (
            decoded[2 * n].http_status == decoded[2 * n + 1].http_status == expected
        ), literal


def test_decoding_preserves_parseable_fields(spark):
    invalid_payload = event(
        timestamp="soon", service_name='café "x"\n', http_status="timeout"
    )
    row = decode_messages(
        table(spark, make_messages([invalid_payload]), MESSAGE_SCHEMA)
    ).first()
    assert row.is_object
    assert {name: row[name] for name in LOG_COLUMNS} == make_request(
        None, 'café "x"\n', status=None
    )


def test_repairs_only_missing_cost_or_log_level(spark):
    payloads = [
        event(without=["log_level"], http_status=503),
        event(estimated_cost_usd=None, response_ms=250),
        event(
            without=["timestamp", "estimated_cost_usd"], log_level=None, http_status=502
        ),
        event(),
        event(log_level=5, estimated_cost_usd=None),
        event(log_level=None, estimated_cost_usd="free"),
        event(log_level=None, timestamp=None),
        event(without=["log_level", "cpu_utilization"]),
        "oops",
    ]
    messages_df = table(spark, make_messages(payloads), MESSAGE_SCHEMA)
    repaired_df = repair_messages(messages_df).filter("is_repaired")
    columns = (
        "message_id",
        "log_level",
        "estimated_cost_usd",
        "level_filled",
        "cost_filled",
    )
    assert sorted(repaired_df.select(*columns).collect()) == [
        (0, "CRITICAL", 0.0004, True, False),
        (1, "INFO", 0.00055, False, True),
        (2, "INFO", 0.0004, True, True),
    ]


def test_readings_are_either_published_or_rejected_with_a_reason(spark, tmp_path):
    statuses = [
        " 404 ",
        "0500",
        "200.5",
        "200 OK",
        "",
        "200\n",
        "1234567890",
        "٢٠٠",
        None,
    ]
    readings = [
        {**make_request(None, ""), "http_status": status} for status in statuses
    ]
    readings.append({**make_request(cpu=None), "http_status": "200"})
    readings = [
        {**row, "reading_id": n, "collected_at": timestamp_at(9.5)}
        for n, row in enumerate(readings)
    ]
    source_path = write_parquet_file(tmp_path / "readings", readings, READING_SCHEMA)
    emit_events(
        spark, str(source_path), str(tmp_path / "events"), str(tmp_path / "rejects")
    )

    published_df = read_json_events(spark, str(tmp_path / "events")).select(
        *LOG_COLUMNS
    )
    expected = [
        make_request(9.5, "", 404, level="WARN"),
        make_request(9.5, "", 500, level="ERROR"),
    ]
    assert_same_rows(published_df, table(spark, expected))
    rejected_df = spark.read.parquet(str(tmp_path / "rejects")).orderBy("reading_id")
    assert rejected_df.select("reason", "bad_key").collect() == [
        *[("bad_value", "http_status")] * 6,
        ("null_value", "http_status"),
        ("null_value", "cpu_utilization"),
    ]


def test_json_lines_round_trip_losslessly_as_standard_json(spark, tmp_path):
    rows = [
        make_request(0.000001, ' "a"\\\r\n é 配送 🙂', ms=0.1 + 0.2, cost=5e-324),
        make_request(1, "", ms=-0.0, cost=1.7976931348623157e308),
        dict.fromkeys(LOG_COLUMNS),
    ] * 2
    for _ in range(2):
        write_json_events(table(spark, rows), str(tmp_path))
    actual = read_json_events(spark, str(tmp_path)).drop("json_line").collect()
    assert sorted(map(repr, actual)) == sorted(map(repr, table(spark, rows).collect()))
    lines = [
        line
        for file in tmp_path.glob("part-*")
        for line in file.read_text().splitlines()
    ]
    expected_event = {
        **json.loads(event(rows[0])),
        "timestamp": "2025-06-02T00:00:00.000001Z",
    }
    assert len(lines) == len(rows)
    assert expected_event in map(json.loads, lines)


def test_json_export_round_trips_raw_logs(spark, data_dir):
    assert_same_rows(
        json_export(spark, data_dir).drop("json_line"), raw_logs(spark, data_dir)
    )


def test_json_export_is_gzip_compressed(spark, tmp_path):
    write_parquet_file(
        tmp_path / "raw_logs.parquet", [make_request(n, ms=n / 7) for n in range(2_000)]
    )
    exported_df = json_export(spark, str(tmp_path))
    file_contents = column(
        spark.read.format("binaryFile").load(exported_df.inputFiles()), "content"
    )
    lines = column(exported_df, "json_line")
    assert sum(map(len, file_contents)) < sum(map(len, lines)) / 4
    assert sorted(
        gzip.decompress(b"".join(file_contents)).decode().splitlines()
    ) == sorted(lines)
