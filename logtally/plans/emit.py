"""Publish raw request readings as JSON log events."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from logtally.operators.events import readings_to_events, validate_readings
from logtally.rules import CostRates
from logtally.scale.parallel import run_concurrently
from logtally.schema import READING_SCHEMA
from logtally.sources.files import validate_no_overlap
from logtally.sources.json_lines import write_json_events


def emit_events(
    spark: SparkSession,
    readings_path: str,
    events_dir: str,
    rejects_dir: str,
    rates: CostRates = CostRates(),
) -> None:
    """Write valid readings as gzipped JSON Lines events with an estimated cost and log level.

    Invalid readings are written to ``rejects_dir`` as Parquet, with their rejection reason.
    """
    validate_no_overlap(spark, readings_path, events_dir, rejects_dir)
    readings = validate_readings(
        spark.read.schema(READING_SCHEMA).parquet(readings_path)
    )
    is_valid = F.col("reason").isNull()
    events = readings_to_events(readings.filter(is_valid), rates)
    run_concurrently(
        spark,
        lambda: write_json_events(events, events_dir, gzip=True),
        lambda: readings.filter(~is_valid).write.mode("overwrite").parquet(rejects_dir),
    )
