from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tarnworks.session import get_local_session

# Tests run many tiny jobs, so JVM startup time matters more than JIT optimisation.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=300m -XX:+UseParallelGC"
    " -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=VFORK"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a SparkSession in a daylight saving time zone, which must not affect results."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = get_local_session(4, settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure) -> None:
    """Disable AQE partition coalescing so small shuffles use several tasks, as large ones do."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "6",
        }
    )
