"""Refresh the marts incrementally, with the same result as a full rebuild.

A refresh does not read the logs. Stored hourly totals identify the hours whose window frames the
load affects and provide the new summary rows. The new p95 is computed from stored latencies near
the previous one. Subpartitions of the enriched mart are rewritten only if they contain an affected
hour or a request whose latency tail flag changes with the new p95.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.clock import hour_start
from logtally.functions.scoring import is_latency_tail
from logtally.operators import tail_index
from logtally.operators.anomalies import list_anomalies
from logtally.operators.enrichment import (
    TAIL_LIMIT,
    compute_baselines,
    with_health,
    with_spend,
)
from logtally.operators.health import (
    SUMS_SCHEMA,
    aggregate_request_totals,
    summarize_from_totals,
)
from logtally.operators.restatement import count_hourly_requests, find_restatement_scope
from logtally.operators.staging import stage
from logtally.plans.marts import Marts
from logtally.rules import Thresholds
from logtally.scale.joins import LookupTable
from logtally.scale.parallel import run_concurrently
from logtally.schema import (
    BOOLEAN,
    ENRICHED_SCHEMA,
    SERVICE,
    TIMESTAMP_NTZ,
    build_schema,
)
from logtally.sources.days import Day
from logtally.sources.files import Location
from logtally.sources.scratch import materialize, scratch_scope
from logtally.sources.tables import (
    DayPartitionedTable,
    Subpartition,
    SubpartitionedTable,
    Table,
    validate_change_id,
)

_P95_COLUMN = "service_p95_ms"
_NEAR_P95_COLUMN = "is_near_p95"
_SERVICE_BUCKETS = 8
_NEAR_P95_PARTITION = _SERVICE_BUCKETS
_PARTITION_EXPR = f"if({_NEAR_P95_COLUMN}, {_NEAR_P95_PARTITION}, pmod(xxhash64({SERVICE}), {_SERVICE_BUCKETS}))"
_UNFINISHED = "unfinished"


@dataclass(frozen=True, kw_only=True)
class EnrichedMart(SubpartitionedTable):
    """Enriched requests, partitioned by day and service hash bucket.

    The files store all flags and labels but omit ``service_p95_ms``. This per-service value changes
    slightly with almost every load, so it is stored in the summary and joined at read time.

    Requests affected by a p95 change are spread across all days. Each day therefore stores requests
    near their service's p95 in a small, separate subpartition, so they can be relabelled without
    rewriting the other subpartitions.
    """

    summary: Table

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        p95 = self.summary.read().select(
            SERVICE, F.col("p95_latency_ms").alias(_P95_COLUMN)
        )
        return (
            LookupTable(p95, [SERVICE])
            .join(super().read(days))
            .select(*ENRICHED_SCHEMA.names)
        )

    def _completed(self, df: DataFrame) -> DataFrame:
        return (
            df
            if _NEAR_P95_COLUMN in df.columns
            else df.withColumn(_NEAR_P95_COLUMN, F.lit(False))
        )


class RefreshableMarts(Marts):
    """The three marts plus two small auxiliary tables used for incremental refresh."""

    @property
    def enriched(self) -> EnrichedMart:
        fields = (field for field in ENRICHED_SCHEMA if field.name != _P95_COLUMN)
        storage_schema = build_schema(*fields, **{_NEAR_P95_COLUMN: BOOLEAN})
        path = super().enriched.path
        return EnrichedMart(
            self.spark, path, storage_schema, part=_PARTITION_EXPR, summary=self.summary
        )

    @property
    def hourly_sums(self) -> DayPartitionedTable:
        schema = build_schema(*SUMS_SCHEMA, hour_start=TIMESTAMP_NTZ)
        return DayPartitionedTable(
            self.spark, f"{self.folder}/hourly_sums", schema, "hour_start"
        )

    @property
    def tail_index(self) -> Table:
        return Table(self.spark, f"{self.folder}/tail_index", tail_index.SCHEMA)

    @property
    def state(self) -> Location:
        """State file with the thresholds of the last job that wrote the marts, if it completed."""
        return Location(self.spark, self.folder) / "_state"

    def is_whole(self, thresholds: Thresholds) -> bool:
        state_matches = self.state.exists() and self.state.read_text() == repr(
            thresholds
        )
        return state_matches and not self.enriched.has_other_layout()


@scratch_scope()
def store_marts(
    logs: DataFrame, marts: RefreshableMarts, thresholds: Thresholds = Thresholds()
) -> None:
    """Build or repair the marts from the full logs, without running data quality checks."""
    scored, tail_limits = compute_baselines(logs, thresholds)
    marts.state.write_text(_UNFINISHED)
    marts.enriched.replace(_to_storage_schema(scored, tail_limits))
    enriched = SubpartitionedTable.read(marts.enriched)

    def write_totals_and_summary() -> None:
        marts.hourly_sums.replace(aggregate_request_totals(enriched, hour_start()))
        marts.summary.replace(
            summarize_from_totals(marts.hourly_sums.read(), tail_limits.table)
        )

    run_concurrently(
        marts.spark,
        write_totals_and_summary,
        lambda: marts.anomalies.replace(list_anomalies(enriched, thresholds)),
        lambda: marts.tail_index.replace(
            tail_index.build_index(enriched, tail_limits.table)
        ),
    )
    marts.state.write_text(repr(thresholds))


@scratch_scope()
def refresh_marts(
    marts: RefreshableMarts,
    logs: DataFrame,
    load: DataFrame,
    load_id: str,
    thresholds: Thresholds = Thresholds(),
) -> None:
    """Merge a ``load`` of new or late-arriving rows that are not yet in the marts.

    Idempotent per ``load_id``. ``logs`` must contain all rows, including the load. It is read only
    for a full rebuild, which runs if the marts are missing, were built with different thresholds,
    or were left partially written by an interrupted job.
    """
    load_marker = (
        Location(marts.spark, marts.folder) / "_loads" / validate_change_id(load_id)
    )
    is_consistent = marts.is_whole(thresholds)
    if is_consistent and load_marker.exists():
        return
    if is_consistent:
        writes = _plan_refresh(marts, materialize(stage(load)), thresholds)
    else:
        writes = [lambda: store_marts(logs, marts, thresholds)]
    marts.state.write_text(_UNFINISHED)
    load_marker.write_text("")
    run_concurrently(marts.spark, *writes)
    marts.state.write_text(repr(thresholds))


def _plan_refresh(
    marts: RefreshableMarts, load: DataFrame, thresholds: Thresholds
) -> list[Callable[[], None]]:
    """Compute the incremental changes and return the callables that write them."""
    mart = marts.enriched
    load_services = LookupTable(load.select(SERVICE).distinct(), [SERVICE])
    existing_totals = materialize(load_services.join(marts.hourly_sums.read(), "semi"))
    load_counts = count_hourly_requests(load)
    hourly_counts = existing_totals.select(*load_counts.columns).union(load_counts)

    def get_partitions(hours: DataFrame) -> set[Subpartition]:
        df = hours.withColumnRenamed("hour_start", "event_time")
        return _with_near_p95_partitions(
            mart.parts_of(df.withColumn(_NEAR_P95_COLUMN, F.lit(False)))
        )

    def read_service_rows(services: LookupTable) -> DataFrame:
        return services.join(
            mart.read_parts(get_partitions(services.join(hourly_counts, "semi"))),
            "semi",
        )

    scope, index_update = run_concurrently(
        marts.spark,
        lambda: find_restatement_scope(hourly_counts, load_counts, thresholds),
        lambda: tail_index.update_index(
            load_services.join(marts.tail_index.read(), "semi"),
            load,
            lambda services: stage(
                read_service_rows(services), services.join(load, "semi")
            ),
            thresholds,
        ),
    )
    merged_index = load_services.join(marts.tail_index.read(), "anti").unionByName(
        index_update.index
    )
    value_count = F.sum("requests").alias("value_count")
    tail_limits = LookupTable(
        merged_index.groupBy(SERVICE, TAIL_LIMIT).agg(value_count), [SERVICE]
    )
    tail_flag_changed = F.col("is_latency_tail") != is_latency_tail(TAIL_LIMIT)

    def rescore() -> DataFrame:
        scoring_input = stage(mart.read_parts(get_partitions(scope.hours.table)), load)
        return materialize(
            _to_storage_schema(scope.rescore(scoring_input), tail_limits)
        )

    rescored, stale_partitions, relabelled_partitions = run_concurrently(
        marts.spark,
        rescore,
        lambda: get_partitions(scope.hours.table.filter("stale")),
        lambda: mart.parts_of(
            tail_limits.join(read_service_rows(index_update.crossing)).filter(
                tail_flag_changed
            )
        ),
    )
    changed_partitions = _with_near_p95_partitions(
        stale_partitions | relabelled_partitions
    )
    retained = with_health(
        scope.undisturbed(mart.read_parts(changed_partitions)), tail_limits
    )
    # Never move a retained row out of the near-p95 partition: its service bucket might not be rewritten.
    retained = retained.withColumn(
        _NEAR_P95_COLUMN, F.col(_NEAR_P95_COLUMN) | tail_index.is_near_threshold()
    )
    enriched = retained.select(*rescored.columns).union(rescored)
    restated_totals = aggregate_request_totals(rescored, hour_start())
    merged_totals = scope.undisturbed(existing_totals, "hour_start").unionByName(
        restated_totals
    )
    summary = load_services.join(marts.summary.read(), "anti")
    summary = summary.unionByName(
        summarize_from_totals(merged_totals, tail_limits.table)
    )

    def overwrite_stale_days(
        table: DayPartitionedTable, restated_rows: DataFrame
    ) -> None:
        unaffected_rows = scope.undisturbed(
            table.read(scope.stale_days), table.time_column
        )
        table.overwrite_days(
            table.gather(unaffected_rows.unionByName(restated_rows)), scope.stale_days
        )

    return [
        lambda: mart.overwrite_parts(mart.gather(enriched), changed_partitions),
        lambda: overwrite_stale_days(
            marts.anomalies, list_anomalies(rescored, thresholds)
        ),
        lambda: overwrite_stale_days(marts.hourly_sums, restated_totals),
        lambda: marts.summary.replace(summary),
        lambda: marts.tail_index.replace(merged_index),
    ]


def _to_storage_schema(scored: DataFrame, tail_limits: LookupTable) -> DataFrame:
    enriched = with_spend(with_health(scored, tail_limits))
    return enriched.select(
        *ENRICHED_SCHEMA.names, tail_index.is_near_threshold().alias(_NEAR_P95_COLUMN)
    )


def _with_near_p95_partitions(partitions: set[Subpartition]) -> set[Subpartition]:
    return partitions | {(day, _NEAR_P95_PARTITION) for day, _ in partitions}
