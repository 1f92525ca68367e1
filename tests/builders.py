"""Builders for small test tables. All service names and requests are synthetic."""

import json
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logtally.schema import LOG_SCHEMA

# A Monday.
START = datetime(2025, 6, 2)
MINUTE, HOUR, DAY = 60, 3600, 86400


def timestamp_at(seconds: float | None) -> datetime | None:
    return None if seconds is None else START + timedelta(seconds=seconds)


def make_request(
    seconds: float | None = 0,
    service: str | None = "shop",
    status: int | None = 200,
    ms: float | None = 100.0,
    cost: float | None = 0.0004,
    level: str | None = "INFO",
    cpu: float | None = 40.0,
    memory: float | None = 50.0,
) -> dict:
    values = (timestamp_at(seconds), service, level, status, ms, cpu, memory, cost)
    return dict(zip(LOG_SCHEMA.names, values, strict=True))


def event(
    row: dict | None = None, without: Iterable[str] = (), **changes: object
) -> str:
    """Serialize a request as a JSON event."""
    fields = dict(row or make_request())
    fields = {"timestamp": fields.pop("event_time").isoformat(), **fields, **changes}
    return json.dumps(
        {key: value for key, value in fields.items() if key not in without}
    )


def make_messages(payloads: Iterable[str | None], first_id: int = 0) -> list[dict]:
    """Build messages received one second apart, a week after ``START``."""
    return [
        {
            "message_id": msg_id,
            "received_at": timestamp_at(7 * DAY + msg_id),
            "payload": payload,
        }
        for msg_id, payload in enumerate(payloads, first_id)
    ]


def make_dirty_requests(
    count: int, seed: int, span: int = 3 * DAY, nulls: float = 0.03
) -> list[dict]:
    """Generate skewed requests with spikes, fixed costs, tied timestamps, duplicates and nulls."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < nulls else value

    rows = []
    while len(rows) < count:
        service = rng.choice(["busy"] * 5 + ["flat", "flat", "größe", " Busy", ""])
        is_spike = rng.random() < 0.06
        cost = 0.0007 if service == "flat" else round(rng.uniform(-0.00002, 0.0009), 6)
        row = make_request(
            seconds=maybe_null(
                rng.choice([rng.uniform(0, span), rng.randrange(span // HOUR) * HOUR])
            ),
            service=maybe_null(service),
            status=maybe_null(
                rng.choice([200, 500, 503] if is_spike else [200, 200, 200, 404, 500])
            ),
            ms=maybe_null(round(rng.lognormvariate(4, 1) - 5, 2)),
            cost=maybe_null(round(cost + 0.006, 6) if is_spike else cost),
            level=maybe_null(rng.choice(["INFO", "info", "ERROR"])),
            cpu=maybe_null(round(rng.uniform(5, 110), 1)),
            memory=maybe_null(round(rng.uniform(20, 90), 1)),
        )
        rows += [row] * rng.choice([1] * 20 + [3])
    return rows


def table(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = LOG_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_parquet_file(
    directory: Path, rows: Iterable[dict], schema: StructType = LOG_SCHEMA
) -> Path:
    """Write rows to a new Parquet file in ``directory``."""
    directory.mkdir(parents=True, exist_ok=True)
    path = directory / f"{uuid4().hex}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return path


def index_by(df: DataFrame, *keys: str) -> dict[object, Row]:
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        tuple(row[k] for k in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def column(df: DataFrame, name: str) -> list:
    return [row[0] for row in df.select(name).collect()]
