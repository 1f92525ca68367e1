"""Determine how late-arriving and new requests affect published scores and labels."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logtally.functions.clock import hour_start
from logtally.operators.enrichment import (
    bulk_frame_statistics,
    frame_statistics,
    score_costs,
    tail_limits,
    with_cost_baseline,
    with_cost_scores,
    with_health,
)
from logtally.operators.staging import stage
from logtally.rules import Thresholds
from logtally.scale.joins import LookupTable
from logtally.scale.parallel import run_concurrently
from logtally.scale.slices import asc_nulls_last
from logtally.scale.windows import with_trailing_window_columns
from logtally.schema import (
    LONG,
    REQUEST_ORDER,
    SERVICE,
    STAGED_COLUMNS,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from logtally.sources.days import Day, decode_days, distinct_days
from logtally.sources.scratch import materialize

HOURLY_COUNT_SCHEMA = build_schema(
    service_name=STRING, hour_start=TIMESTAMP_NTZ, requests=LONG
)


def count_hourly_requests(logs: DataFrame) -> DataFrame:
    """Count requests per service and clock hour."""
    return logs.groupBy(SERVICE, hour_start()).agg(F.count("*").alias("requests"))


@dataclass(frozen=True)
class RestatementScope:
    """Each service's hours with stale cost scores, plus the lookback hours needed to recompute them.

    By default, a request falls in the window frames of the next 49 requests, regardless of elapsed
    time. An hour is therefore *stale* if it received new rows or its first frame overlaps an hour
    that did. Rescoring it also requires the earlier hours that its frames overlap.
    """

    hours: LookupTable
    thresholds: Thresholds

    @property
    def stale_days(self) -> set[Day]:
        return decode_days(self.hours.measured["stale_days"])

    @property
    def needed_days(self) -> set[Day]:
        return decode_days(self.hours.measured["needed_days"])

    def rescore(self, logs: DataFrame) -> DataFrame:
        """Recompute scores for stale hours. ``logs`` must include all rows for :attr:`needed_days`."""
        # Scoring scans its input up to three times, so materialize the small required subset first.
        scoring_input = materialize(
            stage(self.hours.join(logs.select("*", hour_start()), "semi"))
        )
        return self._where_stale(score_costs(scoring_input, self.thresholds), "semi")

    def undisturbed(self, df: DataFrame, time_column: str = "event_time") -> DataFrame:
        """Return the rows outside the stale hours."""
        return self._where_stale(df, "anti", time_column)

    def _where_stale(
        self, df: DataFrame, how: str, time_column: str = "event_time"
    ) -> DataFrame:
        with_hour = df.withColumn("hour_start", hour_start(time_column))
        return self.hours.join(with_hour, how, F.col("stale")).select(*df.columns)


def find_restatement_scope(
    hourly_counts: DataFrame,
    updated_hours: DataFrame,
    thresholds: Thresholds = Thresholds(),
) -> RestatementScope:
    """Find the stale and lookback hours resulting from new requests in ``updated_hours``.

    Both inputs use the :func:`count_hourly_requests` schema. ``hourly_counts`` must include the new
    requests and may contain multiple partial counts for the same hour.
    """
    lookback_rows = thresholds.frame_rows - 1
    update_flags = updated_hours.select(
        SERVICE, "hour_start", F.lit(True).alias("touched")
    )
    hourly_totals = (
        hourly_counts.select(*HOURLY_COUNT_SCHEMA.names)
        .unionByName(update_flags, allowMissingColumns=True)
        .groupBy(SERVICE, "hour_start")
        .agg(F.sum("requests").alias("requests"), F.max("touched").alias("touched"))
    )

    def cumulative_window(order: Column) -> WindowSpec:
        return (
            Window.partitionBy(SERVICE)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    forward_window = cumulative_window(F.asc_nulls_last("hour_start"))
    backward_window = cumulative_window(F.desc_nulls_first("hour_start"))
    end_offset = F.col("end")
    is_stale = F.col("stale")
    start_offset = end_offset - F.col("requests")
    required_hours = (
        hourly_totals.withColumn("end", F.sum("requests").over(forward_window))
        .withColumn(
            "stale",
            start_offset
            < F.max(F.when(F.col("touched"), end_offset)).over(forward_window)
            + lookback_rows,
        )
        .withColumn(
            "needed",
            end_offset
            > F.min(F.when(is_stale, start_offset)).over(backward_window)
            - lookback_rows,
        )
        .filter("needed")
        .select(SERVICE, "hour_start", "stale")
    )
    lookup = LookupTable(
        required_hours,
        [SERVICE, "hour_start"],
        needed_days=distinct_days("hour_start"),
        stale_days=distinct_days("hour_start", is_stale),
    )
    return RestatementScope(lookup, thresholds)


def compare_labels(
    published_logs: DataFrame,
    new_logs: DataFrame,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Count published requests by service and health label before and after adding ``new_logs``."""
    published_logs, new_logs, frame_rows = (
        stage(published_logs),
        stage(new_logs),
        thresholds.frame_rows,
    )

    def duplicate_index(window: WindowSpec) -> Column:
        # Duplicate rows can get different labels, so number them to preserve their order. The index
        # is capped because their labels are identical once duplicates fill the whole frame.
        return F.least(
            F.row_number().over(window) - F.rank().over(window), F.lit(frame_rows - 1)
        )

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {**frame_statistics(window, frame_rows), "copy": duplicate_index(window)}

    def with_bulk_window_columns(
        ordered_df: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(
            *asc_nulls_last(REQUEST_ORDER)
        )
        return bulk_frame_statistics(
            ordered_df.withColumn("copy", duplicate_index(window)),
            partition_keys,
            frame_rows,
        )

    def label_published_logs() -> DataFrame:
        with_baseline = with_trailing_window_columns(
            published_logs,
            [SERVICE],
            REQUEST_ORDER,
            frame_rows,
            build_window_columns,
            in_bulk=with_bulk_window_columns,
        )
        scored = with_cost_scores(with_baseline, thresholds)
        labelled = with_health(scored, tail_limits(published_logs, thresholds))
        label = F.col("service_health_status").alias("health_before")
        return materialize(labelled.select(*STAGED_COLUMNS, "copy", label))

    labelled_before, limits_after = run_concurrently(
        published_logs.sparkSession,
        label_published_logs,
        lambda: tail_limits(published_logs.union(new_logs), thresholds),
    )
    # New rows have a null duplicate index, so they sort after identical published rows.
    with_baseline = with_cost_baseline(
        labelled_before.unionByName(new_logs, allowMissingColumns=True), frame_rows
    )
    labelled_after = with_health(
        with_cost_scores(with_baseline, thresholds), limits_after
    )
    return (
        labelled_after.filter(F.col("health_before").isNotNull())
        .groupBy(
            SERVICE,
            "health_before",
            F.col("service_health_status").alias("health_after"),
        )
        .agg(F.count("*").alias("requests"))
    )
