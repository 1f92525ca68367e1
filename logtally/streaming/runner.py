"""Base class for streaming jobs, which run as checkpointed ``foreachBatch`` queries."""

import json
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from logtally.session import clone_session
from logtally.sources.files import Location
from logtally.sources.scratch import unique_scratch_name, scratch_scope


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. When replayed after a failure, it has the same rows, number and change ID.

    The change ID is unique across checkpoints, so batches from different streams never collide.
    """

    rows: DataFrame
    number: int
    change_id: str


class _BatchLimitReached(Exception):
    """Raised to stop a query between micro-batches, since Spark has no API for this."""


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``."""

    spark: SparkSession
    folder: str

    output_mode: ClassVar[str] = "append"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally using its state store."""
        return stream_df

    @abstractmethod
    def commit(self, batch: MicroBatch) -> None:
        """Apply a micro-batch to the job's tables. Implementations must be idempotent."""

    def run(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        max_batches: int | None = None,
    ) -> None:
        """Process all data that has arrived since the last run, then stop.

        With a trigger ``interval`` (such as ``"30 seconds"``), the job keeps polling instead. With
        ``max_batches``, it stops after that many commits, and the next run resumes from there.
        """
        checkpoint_dir = Location(self.spark, self.folder) / "checkpoint"
        committed, limit_reached = 0, False

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal committed, limit_reached
            if committed == max_batches:
                limit_reached = True
                raise _BatchLimitReached(f"stopping as asked after {committed} batches")
            query_id = json.loads((checkpoint_dir / "metadata").read_text())["id"]
            with scratch_scope():
                self.commit(MicroBatch(batch_df, batch_id, f"{query_id}-{batch_id}"))
            committed += 1

        is_stateful = self.output_mode != "append"
        query = (
            self.transform(
                _with_capped_shuffle_partitions(stream_df) if is_stateful else stream_df
            )
            .writeStream.foreachBatch(process_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_dir.uri)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if not limit_reached:
                raise
        finally:
            query.stop()


def _with_capped_shuffle_partitions(stream_df: DataFrame) -> DataFrame:
    """Return the stream in a cloned session with at most one shuffle partition per core.

    Every batch commits every state partition, and Spark never coalesces them. Their count is fixed
    on the first run by ``spark.sql.shuffle.partitions``, which is tuned for much larger data.
    """
    spark = stream_df.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    view_name = unique_scratch_name("stream")
    num_partitions = min(
        int(spark.conf.get(conf_key)), spark.sparkContext.defaultParallelism
    )
    stream_df.createGlobalTempView(view_name)
    try:
        qualified_name = f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        return clone_session(spark, {conf_key: num_partitions}).readStream.table(
            qualified_name
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
