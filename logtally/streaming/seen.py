"""A fingerprint index for deduplicating requests against a log table without scanning it."""

import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.clock import hour_start
from logtally.scale.joins import LookupTable
from logtally.schema import (
    BINARY,
    DOUBLE,
    LOG_COLUMNS,
    LOG_SCHEMA,
    TIMESTAMP_NTZ,
    build_schema,
)
from logtally.sources.days import Day
from logtally.sources.files import Location
from logtally.sources.scratch import materialize
from logtally.sources.tables import DayPartitionedTable, SubpartitionedTable

_SCHEMA = build_schema(hour_start=TIMESTAMP_NTZ, fingerprint=BINARY)


@dataclass(frozen=True)
class RequestFingerprintIndex:
    """An index of a log table's 128-bit request fingerprints, partitioned by hour at ``path``.

    The file count and byte size of each log partition are recorded when it is indexed. If they
    change, such as after an external load or a crash, the partition is reindexed on next use.
    """

    logs: DayPartitionedTable
    path: str

    @property
    def index(self) -> SubpartitionedTable:
        spark = self.logs.spark
        return SubpartitionedTable(
            spark, self.path, _SCHEMA, "hour_start", part="hour(hour_start)"
        )

    def append_unseen(self, incoming_df: DataFrame) -> None:
        """Append distinct requests not yet in the table, reading the index only for their hours."""
        extra_cols = (
            name for name in self.logs.schema.names if name not in LOG_COLUMNS
        )
        extra_aggs = [F.min(name).alias(name) for name in extra_cols]
        deduped_df = incoming_df.groupBy(*LOG_COLUMNS).agg(
            hour_start(), _fingerprint(), *extra_aggs
        )
        deduped_df = materialize(deduped_df)
        subpartitions = self.index.parts_of(deduped_df)
        self._catch_up({day for day, _ in subpartitions})

        fingerprint_lookup = LookupTable(
            deduped_df.select("fingerprint"), ["fingerprint"]
        )
        existing_df = fingerprint_lookup.narrow(
            self.index.read_parts(subpartitions).select("fingerprint")
        )
        new_df = materialize(deduped_df.join(existing_df, "fingerprint", "anti"))
        affected_days = self.logs.append(new_df)
        self.index.append(new_df)
        self._note(affected_days)

    def _catch_up(self, days: Collection[Day]) -> None:
        self.logs.recover()
        stale_days = {day for day in days if self._noted(day) != self._extent(day)}
        if stale_days:
            fingerprints_df = (
                self.logs.read(stale_days)
                .select(hour_start(), _fingerprint())
                .distinct()
            )
            self.index.overwrite_days(self.index.gather(fingerprints_df), stale_days)
            self._note(stale_days)

    def _extent(self, day: Day) -> str:
        partition_dir = self.logs.day_folder(day)
        return (
            json.dumps(partition_dir.files_and_bytes())
            if partition_dir.exists()
            else ""
        )

    def _noted(self, day: Day) -> str:
        return self._note_file(day).read_text() if self._note_file(day).exists() else ""

    def _note(self, days: Collection[Day]) -> None:
        for day in days:
            self._note_file(day).write_text(self._extent(day))

    def _note_file(self, day: Day) -> Location:
        return self.index.folder / "_indexed" / str(day)


def _fingerprint() -> Column:
    """Return a 128-bit hash of the log columns. Adding 0.0 normalizes -0.0 to 0.0."""
    values = [
        F.col(f.name) + 0.0 if f.dataType == DOUBLE else F.col(f.name)
        for f in LOG_SCHEMA
    ]
    serialized = F.to_json(F.array(*(value.cast("string") for value in values)))
    return F.unhex(F.left(F.sha2(serialized, 256), F.lit(32))).alias("fingerprint")
