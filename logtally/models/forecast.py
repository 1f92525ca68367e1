"""Forecast each service's daily spend as its robust level times fleet-wide weekly seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.clock import log_day
from logtally.functions.numeric import all_not_null, sum_or_zero
from logtally.models.holdout import explode_days, materialize_with_holdout
from logtally.scale.joins import null_safe_join
from logtally.schema import COST, SERVICE

# Every training day contributes to the long-term level, with an exponentially decaying weight.
_HALF_LIFE_DAYS = 28
_RECENT_DAYS = 7

# A service with no logs for this many days is considered retired.
_RETIRED_AFTER_DAYS = 3

# When estimating weekly seasonality, cap daily spend at this multiple of the service's median.
# The excess is treated as an incident, which is not expected to recur on the same weekday.
_INCIDENT_FACTOR = 1.5


def backtest_spend(logs: DataFrame, days: int = 7) -> DataFrame:
    """Forecast the last ``days`` days from earlier data and return forecast and actual spend.

    ``baseline_cost_usd`` is the naive baseline: the service's mean daily spend before the holdout.
    """
    daily_df = logs.filter(all_not_null("event_time")).groupBy(SERVICE, log_day())
    daily_df, start = materialize_with_holdout(
        daily_df.agg(sum_or_zero(COST).alias("spend")), days
    )
    forecast_df = forecast_spend(daily_df.filter(F.col("log_day") < start), start, days)
    return null_safe_join(forecast_df, daily_df, [SERVICE, "log_day"], "left").select(
        SERVICE,
        "log_day",
        F.coalesce("spend", F.lit(0.0)).alias("actual_cost_usd"),
        "baseline_cost_usd",
        "forecast_cost_usd",
    )


def forecast_spend(daily_df: DataFrame, start: Column, days: int = 7) -> DataFrame:
    """Forecast ``days`` days from ``start``, given each service's historical daily ``spend``.

    A service's level is the mean of the long-term and recent medians of its deseasonalized spend.
    Medians are robust to incidents, and the recent median tracks cost shifts caused by releases.
    The long-term median and the seasonality use every day since the service first appeared.
    """
    age_days = F.datediff(start, "log_day")
    services_df = daily_df.groupBy(SERVICE).agg(
        F.min("log_day").alias("first_day"),
        (F.min(age_days) > _RETIRED_AFTER_DAYS).alias("retired"),
        (F.sum("spend") / F.max(age_days)).alias("baseline_cost_usd"),
        F.map_from_entries(F.collect_list(F.struct("log_day", "spend"))).alias(
            "spend_by_day"
        ),
    )
    date_spine = F.explode(F.sequence("first_day", F.date_sub(start, 1)))
    spend = F.greatest(F.try_element_at("spend_by_day", "log_day"), F.lit(0.0))
    history_df = services_df.withColumn("log_day", date_spine).withColumn(
        "spend", spend
    )

    seasonality = F.get(F.lit(_weekday_factors(history_df)), F.weekday("log_day"))
    deseasonalized = F.try_divide("spend", seasonality)
    weight = F.greatest(
        F.round(1000 * F.pow(0.5, age_days / _HALF_LIFE_DAYS)), F.lit(1)
    ).cast("long")
    long_term_median = F.percentile(deseasonalized, 0.5, weight)
    level = (
        long_term_median + F.median(F.when(age_days <= _RECENT_DAYS, deseasonalized))
    ) / 2
    forecast = F.coalesce(
        F.when(~F.col("retired"), F.col("level") * seasonality), F.lit(0.0)
    )
    return (
        history_df.groupBy(SERVICE, "retired", "baseline_cost_usd")
        .agg(level.alias("level"))
        .withColumn("log_day", explode_days(start, days))
        .select(
            SERVICE, "log_day", "baseline_cost_usd", forecast.alias("forecast_cost_usd")
        )
    )


def _weekday_factors(history_df: DataFrame) -> list[float]:
    """Return the fleet-wide ratio of capped spend to median spend per weekday, Monday first."""
    median_spend = F.col("typical")
    factor = F.try_divide(
        F.sum(F.least("spend", median_spend * _INCIDENT_FACTOR)), F.sum(median_spend)
    )
    factors_df = (
        history_df.withColumn(
            "typical", F.median("spend").over(Window.partitionBy(SERVICE))
        )
        .groupBy(F.weekday("log_day"))
        .agg(F.coalesce(factor, F.lit(1.0)))
    )
    factors = dict(factors_df.collect())
    return [factors.get(weekday, 1.0) for weekday in range(7)]
