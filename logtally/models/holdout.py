"""Time-based train/test splitting that holds out the most recent days for evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.sources.scratch import materialize_with_metrics


def materialize_with_holdout(df: DataFrame, days: int) -> tuple[DataFrame, Column]:
    """Materialize ``df`` and return it with the start of its last ``days`` days by ``log_day``."""
    materialized_df, metrics = materialize_with_metrics(
        df, last=F.unix_date(F.max("log_day"))
    )
    last_day = F.date_from_unix_date(F.lit(metrics["last"]).cast("int"))
    return materialized_df, F.date_sub(last_day, days - 1)


def explode_days(start: Column, days: int) -> Column:
    """Explode into ``days`` consecutive calendar days, beginning at ``start``."""
    return F.explode(F.array(*(F.date_add(start, offset) for offset in range(days))))
