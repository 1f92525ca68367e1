"""Detect hourly spend spikes against each service's hour-of-day baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.clock import HOUR, log_day, interval_seconds
from logtally.functions.numeric import all_not_null, rounded, sum_or_zero
from logtally.functions.scoring import z_score
from logtally.models.holdout import explode_days, materialize_with_holdout
from logtally.schema import COST, SERVICE


def find_seasonal_anomalies(
    logs: DataFrame,
    scored_days: int = 7,
    min_training_days: int = 7,
    limit: float = 3.0,
) -> DataFrame:
    """Return the hours in the last ``scored_days`` days whose spend z-score exceeds ``limit``.

    The baseline is fitted per hour of day on all earlier days since the service first appeared,
    counting hours without requests as 0. Unlike a per-request score, this detects traffic surges.
    """
    hourly = (
        logs.filter(all_not_null("event_time"))
        .groupBy(SERVICE, log_day(), F.hour("event_time").alias("hour"))
        .agg(rounded(sum_or_zero(COST), 6).alias("spend"))
    )
    hourly, holdout_start = materialize_with_holdout(hourly, scored_days)

    is_train = F.col("log_day") < holdout_start
    spend = F.when(is_train, F.col("spend"))
    days = F.col("days")
    # Hours without requests have no rows, so add their contribution to the moments analytically.
    active_days = F.count(spend)
    mean = F.sum(spend) / days
    active_sum_sq = active_days * (F.var_pop(spend) + (F.avg(spend) - mean) ** 2)
    sum_sq = active_sum_sq + (days - active_days) * mean**2
    first_day = F.min("log_day").over(Window.partitionBy(SERVICE))
    has_variance = (F.min(spend) < F.max(spend)) | (
        (active_days < days) & (F.max(spend) != 0)
    )
    baselines = (
        hourly.withColumn("days", F.datediff(holdout_start, first_day))
        .filter(days >= min_training_days)
        .groupBy(SERVICE, "hour", "days")
        .agg(
            mean.alias("expected_cost_usd"),
            F.when(has_variance, F.sqrt(F.try_divide(sum_sq, days - 1))).alias(
                "deviation"
            ),
            F.collect_list(F.when(~is_train, F.struct("log_day", "spend"))).alias(
                "scored"
            ),
        )
    )

    actual = F.coalesce(
        F.try_element_at(F.map_from_entries("scored"), "log_day"), F.lit(0.0)
    )
    scored_df = baselines.withColumn(
        "log_day", explode_days(holdout_start, scored_days)
    ).select(
        SERVICE,
        (F.to_timestamp_ntz("log_day") + interval_seconds(HOUR) * F.col("hour")).alias(
            "hour_start"
        ),
        actual.alias("total_cost_usd"),
        "expected_cost_usd",
        z_score(actual, "expected_cost_usd", "deviation").alias("z_score"),
    )
    return scored_df.filter(F.col("z_score") > limit)
