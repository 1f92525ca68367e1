import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from logtally.scale import limits
from logtally.session import build_session

pytest.register_assert_rewrite("tests.compare")

# The tests run thousands of tiny jobs, so the JVM is tuned for fast startup, not peak throughput.
SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages -XX:+UseParallelGC "
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
}

# Force the large-scale code paths (group splitting and salted lookups) on small tables.
LARGE_SCALE_CONF = {limits.GROUP_ROWS: "5", limits.BROADCAST_BYTES: "0"}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of about 50,000 dirty requests, their feed and pending batches."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(setting: Callable[[str, object], None]) -> None:
    for key, value in LARGE_SCALE_CONF.items():
        setting(key, value)


@pytest.fixture(params=["small", "huge"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default config and once with ``LARGE_SCALE_CONF``."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
