"""Strict parsers for JSON event values. They take column names and return null for invalid input.

Spark's casts alone are too lenient: they accept ``NaN``, ``1d``, padded numbers and bare dates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as defined by the JSON grammar.
_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Prefixes of other non-string values. Spark quotes a number that overflows a double.
_OTHER_VALUE_PATTERN = r'\A(true\z|false\z|[\[{"])'

# Captures the text before the next unquoted number, then the number. Assumes well-formed JSON.
_NEXT_UNQUOTED_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([-+.0-9eE]++)'
)

# An ISO-8601 timestamp with up to six fractional digits and an optional UTC offset.
_ISO_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(\.[0-9]{1,6})?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?\z"
)


def may_be_unquoted(text_col: str) -> Column:
    """Return whether a value that Spark read as text may have been a non-string JSON value."""
    return F.expr(f"{text_col} RLIKE r'{_NUMBER_PATTERN}|{_OTHER_VALUE_PATTERN}'")


def json_string(text_col: str, variant_col: str) -> Column:
    """Return the text if it was a JSON string. ``variant_col`` is only needed if ambiguous."""
    is_string = F.expr(
        f"schema_of_variant({variant_col}) = 'STRING' AND string({variant_col}) = {text_col}"
    )
    return F.when(~may_be_unquoted(text_col) | is_string, F.col(text_col))


def parse_finite_double(text_col: str) -> Column:
    """Parse a quoted or unquoted JSON number as a finite double."""
    number = f"try_cast({text_col} AS DOUBLE)"
    is_valid = (
        f"{text_col} RLIKE r'{_NUMBER_PATTERN}' AND abs({number}) < double('infinity')"
    )
    return F.expr(f"CASE WHEN {is_valid} THEN {number} END")


def original_value_text(text_col: str, payload_col: str, key: str) -> Column:
    """Return the text of a payload field, preserving a number's original digits.

    The parser rounds unquoted decimals to doubles, so those payloads are reparsed with numbers quoted.
    """
    quoted_payload = F.regexp_replace(
        payload_col, _NEXT_UNQUOTED_NUMBER_PATTERN, '$1"$2"'
    )
    reparsed = F.from_json(quoted_payload, f"{key} string")[key]
    return F.when(F.col(text_col).contains("."), reparsed).otherwise(F.col(text_col))


def parse_exact_int(text_col: str, double_col: str) -> Column:
    """Parse a JSON number as an exact 32-bit integer, given its text and its double value.

    Integrality is checked on the text, since the double may have rounded away a tiny fraction.
    """
    mantissa = f"substring_index(lower({text_col}), 'e', 1)"
    exponent = f"coalesce(try_cast(split_part(lower({text_col}), 'e', 2) AS DOUBLE), 0)"
    significant_digits = f"trim(TRAILING '-0' FROM replace({mantissa}, '.'))"
    decimal_position = f"length(substring_index({mantissa}, '.', 1)) + {exponent}"
    is_integer = f"length({significant_digits}) <= greatest({decimal_position}, 0)"
    int_from_double = f"CASE WHEN {is_integer} THEN try_cast({double_col} AS INT) END"
    value = f"coalesce(try_cast({text_col} AS INT), {int_from_double})"
    return F.expr(f"CASE WHEN {double_col} IS NOT NULL THEN {value} END")


def parse_utc_time(text_col: str) -> Column:
    """Parse an ISO-8601 string as a UTC timestamp, assuming UTC if it has no offset."""
    local_time = f"try_cast(left({text_col}, length({text_col}) - 6) AS TIMESTAMP_NTZ)"
    offset = f"make_dt_interval(0, int(substr({text_col}, -5, 2)), int(substr({text_col}, -2)))"
    return F.expr(f"""CASE WHEN {text_col} RLIKE r'{_ISO_TIME_PATTERN}' THEN
            CASE substr({text_col}, -6, 1)
                WHEN '+' THEN {local_time} - {offset}
                WHEN '-' THEN {local_time} + {offset}
                ELSE try_cast({text_col} AS TIMESTAMP_NTZ)
            END
        END""")


def null_if_year_out_of_range(time_col: str) -> Column:
    """Return the timestamp, or null if conversion to UTC moved it outside the years 1 to 9999."""
    return F.expr(f"CASE WHEN year({time_col}) BETWEEN 1 AND 9999 THEN {time_col} END")
