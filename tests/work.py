"""Collect Spark read, write and shuffle metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkMetrics:
    rows_read: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[WorkMetrics]:
    """Yield row counts summed over all stages run in the block, populated when it exits."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = WorkMetrics()

    def run_marker_job() -> int:
        """Run a trivial job and return its stage ID as a boundary, since IDs are sequential."""
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", "marker")
        spark.range(1).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        return max(
            tracker.getJobInfo(max(tracker.getJobIdsForGroup("marker"))).stageIds
        )

    first_stage_id = run_marker_job() + 1
    yield metrics
    for stage_id in range(first_stage_id, run_marker_job()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.rows_read += stage.inputRecords()
            metrics.rows_written += stage.outputRecords()
            metrics.rows_shuffled += stage.shuffleWriteRecords()
