"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written as tables, so they survive the loss of any executor.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from logtally.sources.files import Location, WorkFolder

_scoped_folders: ContextVar[list[WorkFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory accessible to all executors.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise at application exit.
    """
    scratch_dir = Location(spark, _get_scratch_root(spark)).make_work_folder(
        f"logtally-{label}"
    )
    scoped_dirs = _scoped_folders.get()
    if scoped_dirs is None:
        scratch_dir.remove_at_exit()
    else:
        scoped_dirs.append(scratch_dir)
    return scratch_dir.uri


def unique_scratch_name(label: str) -> str:
    """Generate a catalog table or view name that is unique across jobs."""
    return f"logtally_{label}_{uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, invalidating DataFrames that read them."""
    scoped_dirs: list[WorkFolder] = []
    token = _scoped_folders.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating their lineage."""
    path = create_scratch_folder(rows.sparkSession, "step")
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_root = Location(spark, f"file:{tempfile.gettempdir()}").make_work_folder(
        "logtally"
    )
    temp_root.remove_at_exit()
    sc.setCheckpointDir(temp_root.uri)
    return sc.getCheckpointDir()
