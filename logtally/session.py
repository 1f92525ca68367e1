"""SparkSession configuration tuned for these jobs. They also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression slows plan building noticeably.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For narrow rows such as logs, the record limit is enough to bound the Arrow batch size.
# With any lower byte limit, Spark recomputes the size of the whole batch after each appended row.
NARROW_ROW_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 10_000,
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**31 - 1,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("logtally")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Create an isolated session with the config of ``spark``, overridden by ``settings``."""
    session = spark.newSession()
    inherited = {
        key: value
        for key, value in spark.conf.getAll.items()
        if _is_modifiable(spark, key)
    }
    for key, value in {**inherited, **settings}.items():
        session.conf.set(key, str(value))
    return session


def _is_modifiable(spark: SparkSession, key: str) -> bool:
    return key.startswith("spark.logtally.") or spark.conf.isModifiable(key)
