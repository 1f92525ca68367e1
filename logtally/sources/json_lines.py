"""Read and write log rows as JSON Lines events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.schema import (
    LOG_COLUMNS,
    LOG_SCHEMA,
    TIMESTAMP_NTZ,
    TIME_KEY,
    build_schema,
)

_OTHER_COLUMNS = LOG_COLUMNS[1:]
_EVENT_SCHEMA = build_schema(
    *build_schema(**{TIME_KEY: TIMESTAMP_NTZ}), *LOG_SCHEMA[1:]
)

_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    # Escaping non-ASCII characters also keeps Unicode line separators out of the records.
    "writeNonAsciiCharacterAsCodePoint": "true",
}

_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    # Gzip is not splittable, so keep each file small enough for one task.
    "maxRecordsPerFile": 250_000,
}


def write_json_events(logs: DataFrame, folder: str, gzip: bool = False) -> None:
    """Write one flat JSON object per log row, overwriting any existing export. Nulls are omitted.

    Keys repeat on every line, so ``gzip`` greatly reduces the size. Spark reads either format.
    """
    event = F.struct(F.col("event_time").alias(TIME_KEY), *_OTHER_COLUMNS)
    writer = logs.select(F.to_json(event, _OPTIONS)).write.mode("overwrite")
    writer.options(**(_GZIP_OPTIONS if gzip else {})).text(folder)


def read_json_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export into the eight log columns plus the raw ``json_line``.

    The input is not validated. Use ``operators.events.decode_messages`` for external events.
    """
    lines_df = spark.read.text(folder).toDF("json_line")
    events_df = lines_df.withColumn(
        "event", F.from_json("json_line", _EVENT_SCHEMA, _OPTIONS)
    )
    return events_df.select("event.*", "json_line").withColumnRenamed(
        TIME_KEY, "event_time"
    )
