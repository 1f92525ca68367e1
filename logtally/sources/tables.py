"""Tables stored as plain Parquet directories, readable by any engine and safe to write on reruns.

Each table supports a single writer. As with any Parquet directory, readers may see partial writes.
Existing rows are only removed by a Spark overwrite, after their replacements have been computed.
"""

import json
import re
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, replace
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logtally.schema import LOG_SCHEMA, conform_to_schema
from logtally.sources.days import PARTITION_COLUMN, Day, partition_day
from logtally.sources.files import Location
from logtally.sources.scratch import materialize, scratch_scope

# A (day, subpartition number) pair.
Subpartition = tuple[Day, int]

_SUBPARTITION_COLUMN = "part"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_COMMIT_PLAN_FILE = "_plan.json"


@dataclass(frozen=True)
class Table:
    """A Parquet directory with a fixed schema, for results that are small relative to the logs."""

    spark: SparkSession
    path: str
    schema: StructType

    @property
    def folder(self) -> Location:
        return Location(self.spark, self.path)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist yet."""
        return self._scan([self.folder])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema. Both are preserved if computing ``df`` fails."""
        df = self._conformed(df)
        with scratch_scope():
            self._write_whole(materialize(df) if self.folder.data_children() else df)

    def replace_with_values(self, rows: Iterable[tuple]) -> None:
        """Overwrite the table with a small number of in-memory rows, such as a job report."""
        self._write_whole(from_values(self.spark, rows, self.schema).coalesce(1))

    def _write_whole(self, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path)

    def _completed(self, df: DataFrame) -> DataFrame:
        """Hook for adding internal columns that are stored but not exposed to readers."""
        return df

    def _conformed(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(self._completed(df), self.schema)

    def _scan(self, locations: Iterable[Location]) -> DataFrame:
        paths = [location.uri for location in locations if location.exists()]
        if not paths:
            columns = [f"NULL AS {name}" for name in self.schema.names]
            null_row_df = self.spark.range(1).selectExpr(*columns)
            return conform_to_schema(null_row_df, self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*paths)


@dataclass(frozen=True)
class DayPartitionedTable(Table):
    """A table partitioned by the UTC day of ``time_column``, so that changes touch few files.

    Appends and rewrites are first staged in a hidden directory along with a commit plan. If the
    writer fails after staging, the next writer completes the commit. When a change has an ID, its
    plan is retained as a commit marker, which makes retries idempotent.
    """

    time_column: str = "event_time"

    def create(self) -> None:
        """Create an empty table if it does not exist. Existing data is preserved."""
        self._require_day_layout()
        if not self.days():
            self._scan([]).write.mode("ignore").parquet(
                (self.folder / self._undated()).uri
            )

    def days(self) -> set[Day]:
        """Return the days that have a partition."""
        return _list_partition_days(self.folder)

    def day_folder(self, day: Day) -> Location:
        return self.folder / _partition_path(day)

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Return the current rows. If ``days`` is given, list and read only those partitions."""
        return (
            super().read() if days is None else self._scan(map(self.day_folder, days))
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition key to avoid small files. Spark splits large partitions."""
        keys = self._partition_keys()
        return (
            self._completed(df).withColumns(keys).hint("rebalance", *keys).drop(*keys)
        )

    def replace(self, df: DataFrame) -> None:
        if self.has_other_layout():
            super().replace(df)
        else:
            self.recover()
            self._publish(
                self.gather(self._conformed(df)), self._partitions(self.days())
            )
        self.create()

    def append(self, df: DataFrame, change_id: str | None = None) -> set[Day]:
        """Append rows once per ``change_id``, matching columns by name. Return the affected days.

        Each append adds one subdirectory per partition, regardless of the number of files.
        """
        return self._change(lambda: df, change_id)

    def overwrite_days(self, df: DataFrame, days: Collection[Day] = ()) -> None:
        """Overwrite only the partitions present in ``df``, and truncate any others in ``days``.

        The data is written once, without a shuffle; see :meth:`gather`. If computing it fails, the
        table is unchanged. A crash during the directory swap can lose a partition, so use this
        only for data that can be recomputed; otherwise see :meth:`rewrite_days`.
        """
        self.recover()
        self._publish(df, self._partitions(days))

    def rewrite_days(
        self,
        days: Collection[Day],
        transform: Callable[[DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> None:
        """Rewrite the partitions for ``days`` by applying ``transform``, once per ``change_id``.

        The output rows must fall within ``days``. A full staged copy is retained until the commit
        completes, so a crash cannot lose data.
        """
        self._change(
            lambda: transform(self.read(days)) if days else None,
            change_id,
            replaced=days,
        )

    def merge_small_files(self, threshold_bytes: int) -> set[Day]:
        """Compact only the files below ``threshold_bytes``, in each day that has more than one."""
        self.recover()
        files_by_day = {
            day: _split_small_files(self.day_folder(day), threshold_bytes)
            for day in self.days()
        }
        days = {
            day
            for day, (small_files, _) in files_by_day.items()
            if len(small_files) > 1
        }
        if days:
            small_files, retained = (
                [entry for day in days for entry in files_by_day[day][i]]
                for i in (0, 1)
            )
            self._change(
                lambda: self._scan(small_files), None, replaced=days, spared=retained
            )
        return days

    def recover(self) -> None:
        """Complete any change that was fully staged but not committed."""
        self._require_day_layout()
        for staging_dir in (self.folder / "_pending").children():
            if (staging_dir / _COMMIT_PLAN_FILE).exists():
                self._finish(staging_dir)

    def has_taken(self, change_id: str) -> bool:
        """Return whether the change has already been committed."""
        return self._receipt(change_id).exists()

    def has_other_layout(self) -> bool:
        """Whether the folder holds data that is not partitioned as this table is."""
        entries = [self.folder]
        for key in self._partition_keys():
            entries = entries and entries[0].data_children()
            if not all(entry.name.startswith(f"{key}=") for entry in entries):
                return True
        return False

    def _change(
        self,
        build_df: Callable[[], DataFrame | None],
        change_id: str | None,
        replaced: Collection[Day] = (),
        spared: Iterable[Location] = (),
    ) -> set[Day]:
        """Append the computed rows, or overwrite the ``replaced`` days except ``spared`` paths."""
        self.recover()
        if change_id and self.has_taken(change_id):
            return _parse_partition_values(
                json.loads(self._receipt(change_id).read_text())["days"]
            )

        staging_dir = (self.folder / "_pending").make_work_folder("load")
        try:
            if (df := build_df()) is not None:
                self._write(self.gather(self._conformed(df)), staging_dir.uri, "static")
        except Exception:
            staging_dir.remove()
            raise
        days = _list_partition_days(staging_dir)
        plan = {
            "id": change_id,
            "days": sorted(map(_format_partition_value, days)),
            "replaced": sorted(map(_format_partition_value, replaced)),
            "spared": [entry.relative_to(self.folder) for entry in spared],
        }
        temp_plan_file = staging_dir / f"{_COMMIT_PLAN_FILE}.draft"
        temp_plan_file.write_text(json.dumps(plan))
        temp_plan_file.move_to(staging_dir / _COMMIT_PLAN_FILE)
        self._finish(staging_dir)
        staging_dir.remove()
        return days

    def _finish(self, staging_dir: Location) -> None:
        """Execute a commit plan. Safe to retry until the final step marks the plan as complete."""
        plan = json.loads((staging_dir / _COMMIT_PLAN_FILE).read_text())
        if plan["replaced"]:
            # An overwrite replaces the whole partition, so temporarily move retained files out.
            backup_paths = {
                self.folder / path: staging_dir / "_spared" / path
                for path in plan["spared"]
            }
            _move_existing(backup_paths.items())
            self._publish(
                self._scan([staging_dir]),
                self._partitions(_parse_partition_values(plan["replaced"])),
            )
            _move_existing(
                (backup, original) for original, backup in backup_paths.items()
            )
        else:
            paths = replace(self, path=staging_dir.uri)._partitions(
                _parse_partition_values(plan["days"])
            )
            _move_existing(
                (staging_dir / path, self.folder / path / staging_dir.name)
                for path in paths
            )
        (staging_dir / _COMMIT_PLAN_FILE).move_to(
            self._receipt(plan["id"]) if plan["id"] else staging_dir / "_done"
        )

    def _publish(self, df: DataFrame, partitions: Collection[str]) -> None:
        observation = Observation()
        if partitions:
            df = self._completed(df).observe(observation, self._paths())
        self._write(df, self.path, "dynamic")
        self._empty_unwritten(partitions, observation)

    def _paths(self) -> Column:
        """Return an aggregate that collects the distinct partition paths, relative to the table."""
        segments = [
            F.concat(
                F.lit(f"{name}="),
                F.coalesce(key.cast("string"), F.lit(_NULL_PARTITION_VALUE)),
            )
            for name, key in self._partition_keys().items()
        ]
        return F.collect_set(F.concat_ws("/", *segments)).alias("paths")

    def _empty_unwritten(
        self, partitions: Collection[str], observation: Observation
    ) -> None:
        """Truncate the ``partitions`` that received no rows, since dynamic overwrite skips them."""
        for path in set(partitions).difference(
            observation.get["paths"] if partitions else ()
        ):
            self._scan([]).write.mode("overwrite").parquet((self.folder / path).uri)

    def _write_whole(self, df: DataFrame) -> None:
        self._write(self.gather(df), self.path, "static")

    def _write(self, df: DataFrame, path: str, overwrite_mode: str) -> None:
        keys = self._partition_keys()
        writer = self._conformed(df).withColumns(keys).write.partitionBy(*keys)
        writer.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        ).parquet(path)

    def _partition_keys(self) -> dict[str, Column]:
        return {PARTITION_COLUMN: partition_day(self.time_column)}

    def _partitions(self, days: Collection[Day]) -> list[str]:
        """Return the relative paths of the existing partitions for ``days``."""
        return [_partition_path(day) for day in self.days().intersection(days)]

    def _undated(self) -> str:
        """Return the path of the null partition, which stores the schema of an empty table."""
        return _partition_path(None)

    def _require_day_layout(self) -> None:
        """Reject other layouts, where overwriting a partition would leave stale rows behind."""
        if self.has_other_layout():
            raise ValueError(f"{self.path} is not partitioned by day; reload it first")

    def _receipt(self, change_id: str) -> Location:
        return self.folder / "_receipts" / validate_change_id(change_id)


@dataclass(frozen=True, kw_only=True)
class SubpartitionedTable(DayPartitionedTable):
    """A table partitioned by day, then by ``part``, a low-cardinality integer SQL expression."""

    part: str

    def parts_of(self, df: DataFrame) -> set[Subpartition]:
        """Collect the distinct subpartitions in ``df``. The date range bounds their number."""
        keys_df = df.select(*self._partition_keys().values()).distinct()
        return {(day, part_number) for day, part_number in keys_df.collect()}

    def read_parts(self, subpartitions: Collection[Subpartition]) -> DataFrame:
        """Read the given subpartitions without listing any others."""
        return self._scan(
            self.folder / _subpartition_path(part) for part in subpartitions
        )

    def overwrite_parts(
        self, df: DataFrame, subpartitions: Collection[Subpartition]
    ) -> None:
        """Like :meth:`overwrite_days`, but truncate only ``subpartitions`` that receive no rows."""
        observation = Observation()
        existing_paths = [
            path
            for path in map(_subpartition_path, subpartitions)
            if (self.folder / path).exists()
        ]
        self.overwrite_days(
            df.observe(observation, self._paths()) if existing_paths else df
        )
        self._empty_unwritten(existing_paths, observation)

    def _partition_keys(self) -> dict[str, Column]:
        return {
            **super()._partition_keys(),
            _SUBPARTITION_COLUMN: F.coalesce(F.expr(self.part), F.lit(0)),
        }

    def _partitions(self, days: Collection[Day]) -> list[str]:
        folders = (
            part for day in days for part in self.day_folder(day).data_children()
        )
        return [folder.relative_to(self.folder) for folder in folders]

    def _undated(self) -> str:
        return f"{super()._undated()}/{_SUBPARTITION_COLUMN}=0"


def log_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Return the log table at ``path``, with the standard eight-column schema."""
    return DayPartitionedTable(spark, path, LOG_SCHEMA)


def from_values(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a small number of in-memory rows."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def validate_change_id(change_id: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", change_id):
        raise ValueError(f"a change id must be a plain file name, not {change_id!r}")
    return change_id


def _split_small_files(
    folder: Location, threshold_bytes: int
) -> tuple[list[Location], list[Location]]:
    """Return the small files under ``folder`` and a minimal list of paths covering the rest."""
    small_files, retained = [], []
    for entry, size in folder.data_sizes().items():
        if size is None:
            nested_small_files, nested_retained = _split_small_files(
                entry, threshold_bytes
            )
            small_files += nested_small_files
            retained += nested_retained if nested_small_files else [entry]
        else:
            (small_files if size < threshold_bytes else retained).append(entry)
    return small_files, retained


def _move_existing(moves: Iterable[tuple[Location, Location]]) -> None:
    for source, target in moves:
        if source.exists():
            source.move_to(target)


def _list_partition_days(folder: Location) -> set[Day]:
    split_names = (entry.name.partition("=") for entry in folder.children())
    return _parse_partition_values(
        value for name, _, value in split_names if name == PARTITION_COLUMN
    )


def _partition_path(day: Day) -> str:
    return f"{PARTITION_COLUMN}={_format_partition_value(day)}"


def _subpartition_path(part: Subpartition) -> str:
    day, part_number = part
    return f"{_partition_path(day)}/{_SUBPARTITION_COLUMN}={part_number}"


def _format_partition_value(day: Day) -> str:
    return _NULL_PARTITION_VALUE if day is None else day.isoformat()


def _parse_partition_values(values: Iterable[str]) -> set[Day]:
    return {
        None if value == _NULL_PARTITION_VALUE else date.fromisoformat(value)
        for value in values
    }
