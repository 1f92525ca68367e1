"""Parse raw readings and JSON messages into typed, validated log events.

A valid event is one JSON object with these top-level, case-sensitive keys:

* ``timestamp``: optional, an ISO-8601 string; the time zone defaults to UTC;
* ``service_name`` and ``log_level``: strings;
* ``http_status``: a 32-bit integer;
* ``response_ms``, ``cpu_utilization``, ``memory_utilization`` and ``estimated_cost_usd``:
  finite numbers.

Numbers may be quoted, unknown keys are ignored, and duplicate keys use the last value. There are no
range checks. All transformations are row-level and support both batch and streaming DataFrames.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.json_values import (
    original_value_text,
    null_if_year_out_of_range,
    parse_finite_double,
    json_string,
    may_be_unquoted,
    parse_utc_time,
    parse_exact_int,
)
from logtally.functions.numeric import all_not_null
from logtally.functions.requests import request_cost, status_log_level
from logtally.rules import CostRates
from logtally.schema import (
    COST,
    LATENCY,
    LOG_COLUMNS,
    RESOURCE_COLUMNS,
    SERVICE,
    TIME_KEY,
)

NOT_OBJECT = "not_object"
MISSING = "missing"
NULL_VALUE = "null_value"
BAD_VALUE = "bad_value"

_TEXT_KEYS = (SERVICE, "log_level")
_NUMBER_KEYS = ("http_status", LATENCY, *RESOURCE_COLUMNS, COST)
_EVENT_KEYS = (TIME_KEY, *_TEXT_KEYS, *_NUMBER_KEYS)
_REPAIRABLE_KEYS = ("log_level", COST)

_RAW_FIELDS = ", ".join(f"{key}: string" for key in _EVENT_KEYS)
_ENVELOPE_SCHEMA = f"body array<struct<{_RAW_FIELDS}>>, seal bigint, trouble string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "trouble",
}


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` into typed columns; missing or invalid fields become null.

    The new columns are ``is_object``, the eight log columns and ``faults``, a struct holding each
    key's validation error, or null if there is none.
    """
    typed_cols = {
        "event_time": parse_utc_time(f"_raw.{TIME_KEY}"),
        **{key: json_string(f"_raw.{key}", f"_variants.{key}") for key in _TEXT_KEYS},
        **{key: parse_finite_double(f"_raw.{key}") for key in _NUMBER_KEYS},
        "_status_text": original_value_text(
            "_raw.http_status", "payload", "http_status"
        ),
    }
    range_checked_cols = {
        "event_time": null_if_year_out_of_range("event_time"),
        "http_status": parse_exact_int("_status_text", "http_status"),
    }
    decoded = (
        _with_raw_fields(messages)
        .withColumns(typed_cols)
        .withColumns(range_checked_cols)
    )
    field_errors = F.struct(*map(_field_error, _EVENT_KEYS))
    fields = F.struct("is_object", *LOG_COLUMNS, field_errors.alias("faults"))
    # The generator blocks predicate pushdown. Without it, the payload would be parsed again for
    # each field referenced by a downstream filter.
    return decoded.select(*messages.columns, F.inline(F.array(fields)))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and add ``is_valid``, ``reason``, ``bad_key`` and ``time_defaulted``.

    ``bad_key`` is the first key that fails validation. ``event_time`` defaults to ``received_at``
    for valid events without a timestamp, and is null for invalid messages.
    """
    errors_sql = ", ".join(f"faults.{key}" for key in _EVENT_KEYS)
    when_clauses = " ".join(
        f"WHEN faults.{key} IS NOT NULL THEN '{key}'" for key in _EVENT_KEYS
    )
    validated = decode_messages(messages).selectExpr(
        "*",
        f"if(is_object, coalesce({errors_sql}), '{NOT_OBJECT}') AS reason",
        f"CASE {when_clauses} END AS bad_key",
    )
    is_valid = F.isnull("reason")
    return validated.withColumns(
        {
            "is_valid": is_valid,
            "time_defaulted": F.when(is_valid, F.isnull("event_time")),
            "event_time": F.when(is_valid, _event_time_or_received_at()),
        }
    )


def valid_events(messages: DataFrame) -> DataFrame:
    """Return the valid events with ``message_id``, ``received_at`` and the eight log columns."""
    valid = validate_messages(messages).filter("is_valid")
    return valid.select("message_id", "received_at", *LOG_COLUMNS)


def repair_messages(messages: DataFrame, rates: CostRates = CostRates()) -> DataFrame:
    """Repair otherwise valid messages by deriving a missing cost, log level or both.

    All messages are returned, decoded. ``is_repaired`` marks those that have become valid events;
    ``level_filled`` and ``cost_filled`` indicate which fields were filled in.
    """
    field_errors = F.col("faults")
    level_filled, cost_filled = (
        F.coalesce(field_errors[key].isin(MISSING, NULL_VALUE), F.lit(False))
        for key in _REPAIRABLE_KEYS
    )
    filled = decode_messages(messages).withColumns(
        {
            "level_filled": level_filled,
            "cost_filled": cost_filled,
            "log_level": F.when(level_filled, status_log_level()).otherwise(
                F.col("log_level")
            ),
            COST: F.when(cost_filled, request_cost(rates)).otherwise(F.col(COST)),
            "event_time": F.when(
                field_errors[TIME_KEY].isNull(), _event_time_or_received_at()
            ),
        }
    )
    any_filled = F.col("level_filled") | F.col("cost_filled")
    return filled.withColumn("is_repaired", any_filled & all_not_null(*LOG_COLUMNS))


def validate_readings(readings: DataFrame) -> DataFrame:
    """Add ``bad_key`` and ``reason`` for the first invalid field; both are null for valid readings."""
    required_cols = (SERVICE, "http_status", LATENCY, *RESOURCE_COLUMNS)
    invalid_conditions = {name: F.col(name).isNull() for name in required_cols}
    invalid_conditions["http_status"] |= ~F.col("http_status").rlike(
        r"\A *[0-9]{1,9} *\z"
    )
    bad_key = F.coalesce(
        *(F.when(condition, name) for name, condition in invalid_conditions.items())
    )
    is_malformed_status = (F.col("bad_key") == "http_status") & F.col(
        "http_status"
    ).isNotNull()
    reason = F.when(is_malformed_status, BAD_VALUE).when(
        F.col("bad_key").isNotNull(), NULL_VALUE
    )
    return readings.withColumn("bad_key", bad_key).withColumn("reason", reason)


def readings_to_events(
    readings: DataFrame, rates: CostRates = CostRates()
) -> DataFrame:
    """Derive the cost and log level of valid readings. ``event_time`` defaults to ``collected_at``."""
    return (
        readings.withColumn("http_status", F.trim("http_status").try_cast("int"))
        .withColumns(
            {
                "event_time": F.coalesce("event_time", "collected_at"),
                "log_level": status_log_level(),
                COST: request_cost(rates),
            }
        )
        .select(*LOG_COLUMNS)
    )


def _event_time_or_received_at() -> Column:
    return F.coalesce("event_time", "received_at")


def _field_error(key: str) -> Column:
    """Return a field's validation error, or null if there is none, aliased as ``key``."""
    value_col = "event_time" if key == TIME_KEY else key
    missing_error_sql = "NULL" if key == TIME_KEY else f"'{MISSING}'"
    return F.expr(f"""CASE WHEN {value_col} IS NOT NULL OR NOT is_object THEN NULL
            WHEN _raw.{key} IS NOT NULL THEN '{BAD_VALUE}'
            WHEN array_contains(_keys, '{key}') THEN '{NULL_VALUE}'
            ELSE {missing_error_sql}
        END AS {key}""")


def _with_raw_fields(messages: DataFrame) -> DataFrame:
    """Add ``is_object`` and ``_raw``, a struct of the event's fields as strings.

    Spark's parser stops after the first JSON value and ignores trailing content. To detect this,
    the payload is wrapped in an envelope ending in a checksum (``seal``), which the parser only
    reaches if the payload is well-formed.

    String values cannot distinguish a missing key from a null, or the string "17" from the number.
    Only the few ambiguous messages are parsed again, to populate ``_keys`` or ``_variants``.
    """
    checksum = F.xxhash64("payload")
    envelope = F.concat(
        F.lit('{"body":['), "payload", F.lit('],"seal":'), checksum, F.lit("}")
    )
    is_well_formed = F.expr("_parsed.trouble IS NULL AND size(_parsed.body) = 1")
    raw = F.when(
        is_well_formed & (F.col("_parsed.seal") == checksum), F.get("_parsed.body", 0)
    )

    is_object = F.isnotnull("_raw")
    has_null_fields = is_object & ~all_not_null(*(f"_raw.{key}" for key in _EVENT_KEYS))
    has_ambiguous_type = reduce(
        or_, (may_be_unquoted(f"_raw.{key}") for key in _TEXT_KEYS)
    )
    variants = F.from_json("payload", ", ".join(f"{key} variant" for key in _TEXT_KEYS))
    return (
        messages.withColumn(
            "_parsed", F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .withColumn("_raw", raw)
        .withColumns(
            {
                "is_object": is_object,
                "_keys": F.when(has_null_fields, F.json_object_keys("payload")),
                "_variants": F.when(has_ambiguous_type, variants),
            }
        )
    )
