import os
from pathlib import Path

import pytest

from spindlecast import settings
from spindlecast.session import build_session
from tests.fleet import Fleet, build_fleet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            # The optimizing JIT compiler costs more than it saves on thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def fleet(tmp_path_factory) -> Fleet:
    """Build a small on-disk dataset with many edge-case rows."""
    return build_fleet(tmp_path_factory.mktemp("fleet"))


@pytest.fixture(scope="session")
def readings(spark, fleet):
    return spark.read.parquet(f"{fleet.folder}/drive_readings.parquet")


@pytest.fixture(scope="session")
def feed(spark, fleet):
    return spark.read.parquet(f"{fleet.folder}/reading_feed.parquet")


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str | settings.Limit, value) -> None:
        key = key.name if isinstance(key, settings.Limit) else key
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def crowded(configure):
    """Lower thresholds so small inputs take the code paths for skewed keys and large tables."""
    configure(settings.ROWS_PER_KEY, 20)
    configure(settings.BROADCAST_BYTES, 0)
    configure(settings.BROADCAST_VECTORS, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
