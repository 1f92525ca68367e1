"""Fuzz test message decoding against Python's JSON parser using corrupted synthetic events."""

import json
import math
import random
import re
from contextlib import suppress
from datetime import datetime, timezone

from logtally.operators.events import decode_messages
from logtally.schema import LOG_COLUMNS, MESSAGE_SCHEMA
from tests.builders import make_dirty_requests, event, make_messages, table

JSON_FRAGMENTS = [
    *"{}[]\",:\\ \t\n.-+eE0159TZ/'é\x00",
    "null",
    "true",
    "\\u0041",
    '"a":',
    "1e400",
    "//",
]
NUMBER_PATTERN = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", re.ASCII)
TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?", re.ASCII
)


def corrupt_payload(payload, rng):
    for _ in range(rng.randint(1, 3)):
        index = rng.randrange(len(payload) + 1)
        payload = (
            payload[:index]
            + rng.choice(["", *JSON_FRAGMENTS])
            + payload[index + rng.choice([0, 0, 1, 4]) :]
        )
    return payload


def refuse(constant):
    raise ValueError(constant)


def number(value):
    if isinstance(value, str) and NUMBER_PATTERN.fullmatch(value):
        value = float(value)
    return value if isinstance(value, float) and math.isfinite(value) else None


def parse_utc_timestamp(value):
    with suppress(ValueError, OverflowError):
        if isinstance(value, str) and TIMESTAMP_PATTERN.fullmatch(value):
            parsed = datetime.fromisoformat(value)
            return (
                parsed.astimezone(timezone.utc).replace(tzinfo=None)
                if parsed.tzinfo
                else parsed
            )
    return None


def decoded(payload):
    fields = None
    with suppress(ValueError):
        fields = json.loads(payload, parse_int=float, parse_constant=refuse)
    if not isinstance(fields, dict):
        return (False, *[None] * len(LOG_COLUMNS))
    string_values = [
        text if isinstance(text := fields.get(key), str) else None
        for key in LOG_COLUMNS[1:3]
    ]
    status, *metrics = (number(fields.get(key)) for key in LOG_COLUMNS[3:])
    if status is not None and (status % 1 or not -(2**31) <= status < 2**31):
        status = None
    return (
        True,
        parse_utc_timestamp(fields.get("timestamp")),
        *string_values,
        status,
        *metrics,
    )


def test_decoding_matches_strict_json_parser(spark):
    rng = random.Random(18)
    payloads = []
    for row in make_dirty_requests(20_000, seed=19, nulls=0):
        timestamp = row["event_time"].isoformat() + rng.choice(
            ["", "Z", "+05:30", "-11:00"]
        )
        quoted_numbers = {
            "http_status": str(row["http_status"]),
            "response_ms": str(row["response_ms"]),
        }
        overrides = rng.choice(
            [{}, quoted_numbers, {"peer": {"log_level": [1, {"x": None}]}}]
        )
        payloads.append(
            corrupt_payload(event(row, timestamp=timestamp, **overrides), rng)
        )

    result_df = decode_messages(
        table(spark, make_messages(payloads), MESSAGE_SCHEMA).repartition(8)
    )
    rows = result_df.select("payload", "is_object", *LOG_COLUMNS).collect()
    assert 0.2 < sum(row.is_object for row in rows) / len(payloads) < 0.8
    assert [row for row in rows if row[1:] != decoded(row.payload)] == []
