"""Cost anomaly reports. ``scored_df`` is the output of ``enrichment.score_costs``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from logtally.functions.clock import log_day
from logtally.functions.numeric import rounded, sum_or_zero
from logtally.functions.requests import is_server_error
from logtally.functions.scoring import severity, z_score
from logtally.operators.enrichment import (
    FRAME_COLUMNS,
    bulk_frame_statistics,
    frame_statistics,
)
from logtally.operators.staging import stage
from logtally.rules import Thresholds
from logtally.scale.ranking import with_descending_rank, with_rank
from logtally.scale.windows import with_trailing_window_columns
from logtally.schema import ANOMALY_SCHEMA, COST, REQUEST_ORDER, SERVICE

_SEVERITY_SORT_COLUMNS = ("cost_z_score", COST, "event_time", "http_status")


def list_anomalies(
    scored_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return scored or enriched requests at or above the warning threshold, with their severity."""
    return (
        scored_df.filter(F.col("cost_z_score") >= thresholds.warning_z)
        .withColumn("severity", severity("cost_z_score", thresholds))
        .select(*ANOMALY_SCHEMA.names)
    )


def build_anomaly_feed(anomalies: DataFrame) -> DataFrame:
    """Rank anomalies newest first, with null timestamps last. Ties share a ``feed_position``."""
    ranked_df = with_descending_rank(anomalies, "event_time", "feed_position")
    return ranked_df.orderBy("feed_position", SERVICE, COST)


def worst_per_service(anomalies: DataFrame) -> DataFrame:
    """Return each service's most severe anomaly, with an ``overall_rank`` by descending severity."""
    # Null struct fields compare lowest, so max prefers non-null values.
    candidate = F.struct(*_SEVERITY_SORT_COLUMNS, "severity")
    worst_df = anomalies.groupBy(SERVICE).agg(F.max(candidate).alias("worst"))
    worst_df = worst_df.select(SERVICE, "worst.*").select(*ANOMALY_SCHEMA.names)
    sort_keys = [
        *map(F.desc_nulls_last, _SEVERITY_SORT_COLUMNS),
        F.asc_nulls_last(SERVICE),
    ]
    return with_rank(worst_df, sort_keys, "overall_rank").orderBy("overall_rank")


def lowest_scores(
    scored_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return each service's minimum z-score, to reveal a broken baseline or low-cost outliers."""
    return scored_df.groupBy(SERVICE).agg(
        F.count("cost_z_score").alias("scored_requests"),
        F.min("cost_z_score").alias("min_z_score"),
        F.count_if(F.col("cost_z_score") <= -thresholds.anomaly_z).alias(
            "low_outliers"
        ),
    )


def excess_spend(scored_df: DataFrame) -> DataFrame:
    """Sum the cost above the rolling mean for anomalous requests, per service and day."""
    excess = F.col(COST) - F.col("rolling_cost_mean")
    return (
        scored_df.filter("is_cost_anomaly")
        .groupBy(SERVICE, log_day())
        .agg(
            F.count("*").alias("anomalies"),
            F.sum(COST).alias("anomaly_cost_usd"),
            F.sum(excess).alias("excess_cost_usd"),
            sum_or_zero(excess, is_server_error()).alias("wasted_excess_usd"),
        )
    )


def sweep_thresholds(
    logs: DataFrame,
    frame_sizes: Sequence[int] = (20, 50, 200),
    z_thresholds: Sequence[int] = (2, 3, 4, 5),
) -> DataFrame:
    """Count the alerts and detected server errors for each frame size and threshold.

    All combinations share one shuffle, one sort and one aggregation.
    """

    def build_score_columns(window: WindowSpec) -> dict[str, Column]:
        stats_by_size = {size: frame_statistics(window, size) for size in frame_sizes}
        return {
            f"z_{size}": z_score(
                COST, stats["rolling_cost_mean"], stats["rolling_cost_std"]
            )
            for size, stats in stats_by_size.items()
        }

    def score_in_bulk(sorted_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        z = z_score(COST, "rolling_cost_mean", "rolling_cost_std")
        for size in frame_sizes:
            stats_df = bulk_frame_statistics(sorted_df, group_cols, size)
            sorted_df = stats_df.withColumn(f"z_{size}", z).drop(*FRAME_COLUMNS)
        return sorted_df

    def build_metrics(size: int, threshold: int) -> Column:
        is_alert = F.col(f"z_{size}") >= threshold
        is_true_positive = is_alert & is_server_error()
        return F.struct(
            F.lit(size).alias("frame_size"),
            F.lit(threshold).alias("z_threshold"),
            F.count_if(is_alert).alias("alerts"),
            F.count_if(is_true_positive).alias("caught_errors"),
            (F.count_if(is_server_error()) - F.count_if(is_true_positive)).alias(
                "missed_errors"
            ),
            sum_or_zero(COST, is_true_positive).alias("caught_waste_usd"),
        )

    scored_df = with_trailing_window_columns(
        stage(logs),
        [SERVICE],
        REQUEST_ORDER,
        max(frame_sizes),
        build_score_columns,
        in_bulk=score_in_bulk,
    )
    rounded_df = scored_df.withColumns(
        {f"z_{size}": rounded(f"z_{size}", 2) for size in frame_sizes}
    )
    metrics = [
        build_metrics(size, threshold)
        for size in frame_sizes
        for threshold in z_thresholds
    ]
    return rounded_df.agg(F.array(*metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )
