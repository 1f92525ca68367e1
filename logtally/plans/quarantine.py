"""Repair and replay quarantined events whose missing fields can be derived."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.events import MISSING, NULL_VALUE, repair_messages
from logtally.rules import CostRates
from logtally.scale.joins import LookupTable
from logtally.schema import BOOLEAN, LOG_SCHEMA, MESSAGE_SCHEMA, STRING, build_schema
from logtally.sources.tables import DayPartitionedTable
from logtally.streaming.ingest import Ingestion

REPAIR_SCHEMA = build_schema(
    *MESSAGE_SCHEMA,
    *LOG_SCHEMA,
    level_filled=BOOLEAN,
    cost_filled=BOOLEAN,
    replay_id=STRING,
)


def get_repair_history_table(ingestion: Ingestion) -> DayPartitionedTable:
    """Return the history table of all repaired messages and their resulting events."""
    return DayPartitionedTable(
        ingestion.spark, f"{ingestion.folder}/repairs", REPAIR_SCHEMA, "received_at"
    )


def replay_quarantine(
    ingestion: Ingestion, rates: CostRates = CostRates()
) -> DataFrame:
    """Move the repairable messages from quarantine to the log table, and return them.

    The repair history acts as a write-ahead log: repairs are recorded first, then applied to both
    tables. The next run completes an interrupted replay, even if more messages have been
    quarantined since.
    """
    quarantine = ingestion.quarantine
    history = get_repair_history_table(ingestion)
    quarantine.recover()
    replay_id = next(
        candidate_id
        for n in count(1)
        if not quarantine.has_taken(candidate_id := f"replay-{n}")
    )

    incomplete_messages = quarantine.read().filter(
        F.col("reason").isin(MISSING, NULL_VALUE)
    )
    new_repairs = repair_messages(incomplete_messages, rates).filter("is_repaired")
    affected_days = history.append(
        new_repairs.withColumn("replay_id", F.lit(replay_id)), replay_id
    )
    repaired = history.read(affected_days).filter(F.col("replay_id") == replay_id)

    def exclude_repaired(messages: DataFrame) -> DataFrame:
        join_keys = MESSAGE_SCHEMA.names
        return LookupTable(repaired.select(*join_keys).distinct(), join_keys).join(
            messages, "anti"
        )

    if affected_days:
        ingestion.logs.append(repaired, replay_id)
    quarantine.rewrite_days(affected_days, exclude_repaired, replay_id)
    return repaired
