"""Streaming ingestion into the log table, with a quarantine table for invalid messages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.events import validate_messages
from logtally.operators.spend import (
    sort_by_cost_desc,
    compute_service_metrics,
    with_cost_rank,
)
from logtally.scale.parallel import cached, ensure_min_parallelism
from logtally.schema import (
    LOG_COLUMNS,
    LOG_SCHEMA,
    LONG,
    QUARANTINE_SCHEMA,
    build_schema,
)
from logtally.sources.streams import message_stream
from logtally.sources.tables import DayPartitionedTable
from logtally.streaming.runner import MicroBatch, StreamJob
from logtally.streaming.seen import RequestFingerprintIndex


@dataclass(frozen=True)
class Ingestion(StreamJob):
    """Appends valid events to the log table and invalid messages to the quarantine table.

    The log table is created if needed, and existing data is preserved. Messages are written exactly
    once across restarts and failures. With ``deduplicate``, events already in the table are
    skipped, regardless of their age. With ``traced``, each row retains its ``message_id``.
    """

    deduplicate: bool = False
    traced: bool = False

    @property
    def logs(self) -> DayPartitionedTable:
        schema = (
            build_schema(*LOG_SCHEMA, message_id=LONG) if self.traced else LOG_SCHEMA
        )
        return DayPartitionedTable(self.spark, f"{self.folder}/logs", schema)

    @property
    def quarantine(self) -> DayPartitionedTable:
        return DayPartitionedTable(
            self.spark, f"{self.folder}/quarantine", QUARANTINE_SCHEMA, "received_at"
        )

    def run(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        max_batches: int | None = None,
    ) -> None:
        self.logs.create()
        super().run(stream_df, interval, max_batches)

    def commit(self, batch: MicroBatch) -> None:
        is_valid = F.col("is_valid")
        validated_df = (
            validate_messages(ensure_min_parallelism(batch.rows))
            .withColumn("payload", F.when(~is_valid, F.col("payload")))
            .select(is_valid, *LOG_COLUMNS, *QUARANTINE_SCHEMA.names)
        )
        with cached(validated_df):
            if self.deduplicate:
                RequestFingerprintIndex(self.logs, f"{self.folder}/seen").append_unseen(
                    validated_df.filter(is_valid)
                )
            else:
                self.logs.append(validated_df.filter(is_valid), batch.change_id)
            self.quarantine.append(validated_df.filter(~is_valid), batch.change_id)

    def snapshot(self) -> DataFrame:
        """Return per-service metrics for the entire log table, sorted by cost descending."""
        return sort_by_cost_desc(
            with_cost_rank(compute_service_metrics(self.logs.read()))
        )


def ingest(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> Ingestion:
    """Ingest new message files from ``source_path``, at most ``files_per_batch`` per commit."""
    job = Ingestion(spark, output_dir)
    job.run(message_stream(spark, source_path, file_format, files_per_batch))
    return job


def ingest_and_report(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Run :func:`ingest` on all available files, then return :meth:`Ingestion.snapshot`."""
    return ingest(
        spark, source_path, output_dir, files_per_batch, file_format
    ).snapshot()
