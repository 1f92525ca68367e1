"""Schemas for the request log, its upstream inputs and its downstream marts.

All timestamps are ``timestamp_ntz`` values in UTC, so no result depends on the session time zone.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*base: StructField, **fields: DataType) -> StructType:
    """Build a schema from the ``base`` fields followed by nullable ``fields``."""
    return StructType(
        [*base, *(StructField(name, data_type) for name, data_type in fields.items())]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them to its types."""
    return df.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in schema
        )
    )


def make_unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


SERVICE = "service_name"
COST = "estimated_cost_usd"
LATENCY = "response_ms"

LOG_SCHEMA = build_schema(
    event_time=TIMESTAMP_NTZ,
    service_name=STRING,
    log_level=STRING,
    http_status=INT,
    response_ms=DOUBLE,
    cpu_utilization=DOUBLE,
    memory_utilization=DOUBLE,
    estimated_cost_usd=DOUBLE,
)
LOG_COLUMNS = tuple(LOG_SCHEMA.names)

# Legacy log tables lack these two columns; the staged schema has the columns common to both.
RESOURCE_COLUMNS = ("cpu_utilization", "memory_utilization")
STAGED_SCHEMA = build_schema(
    *(field for field in LOG_SCHEMA if field.name not in RESOURCE_COLUMNS)
)
STAGED_COLUMNS = tuple(STAGED_SCHEMA.names)

# Sort order within a service. Logs have no primary key, so the other columns break timestamp ties.
REQUEST_ORDER = (
    "event_time",
    "log_level",
    "http_status",
    "response_ms",
    "estimated_cost_usd",
)

# Name of the event time field in JSON events and in log tables loaded directly from them.
TIME_KEY = "timestamp"

MESSAGE_SCHEMA = build_schema(
    message_id=LONG, received_at=TIMESTAMP_NTZ, payload=STRING
)
QUARANTINE_SCHEMA = build_schema(*MESSAGE_SCHEMA, reason=STRING, bad_key=STRING)
BATCH_SCHEMA = build_schema(
    *build_schema(batch_id=LONG, flushed_at=TIMESTAMP_NTZ), *LOG_SCHEMA
)
READING_SCHEMA = build_schema(
    reading_id=LONG,
    collected_at=TIMESTAMP_NTZ,
    event_time=TIMESTAMP_NTZ,
    service_name=STRING,
    http_status=STRING,
    response_ms=DOUBLE,
    cpu_utilization=DOUBLE,
    memory_utilization=DOUBLE,
)

ENRICHED_SCHEMA = build_schema(
    event_time=TIMESTAMP_NTZ,
    service_name=STRING,
    log_level=STRING,
    http_status=INT,
    response_ms=DOUBLE,
    service_p95_ms=DOUBLE,
    estimated_cost_usd=DOUBLE,
    wasted_cost_usd=DOUBLE,
    cost_per_1k_req_usd=DOUBLE,
    rolling_unit_cost_per_1k_req_usd=DOUBLE,
    is_error=BOOLEAN,
    is_server_error=BOOLEAN,
    is_latency_tail=BOOLEAN,
    cost_z_score=DOUBLE,
    is_cost_anomaly=BOOLEAN,
    service_health_status=STRING,
)
SUMMARY_SCHEMA = build_schema(
    service_name=STRING,
    total_requests=LONG,
    avg_latency_ms=DOUBLE,
    p95_latency_ms=DOUBLE,
    max_latency_ms=DOUBLE,
    total_cost_usd=DOUBLE,
    wasted_cost_usd=DOUBLE,
    unit_cost_per_1k_req_usd=DOUBLE,
    server_error_rate_pct=DOUBLE,
    cost_anomaly_count=LONG,
    critical_count=LONG,
)
ANOMALY_SCHEMA = build_schema(
    event_time=TIMESTAMP_NTZ,
    service_name=STRING,
    http_status=INT,
    estimated_cost_usd=DOUBLE,
    cost_z_score=DOUBLE,
    severity=STRING,
)
