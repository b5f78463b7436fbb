import os
from collections.abc import Callable, Iterator
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from lotline.operators import joins, key_ranges, slices
from lotline.session import start_session
from tests.samples import generate_dirty_rows, generate_mostly_valid_rows, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Start Spark outside the checkout so that tasks cannot import the package, as on a cluster."""
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    }
    with chdir(tmp_path_factory.mktemp("session")):
        session = start_session("lotline tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test."""
    previous_settings = []

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            previous_settings.append((name, spark.conf.get(name, None)))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in reversed(previous_settings):
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def as_on_large_data(configure) -> None:
    """Disable partition coalescing and automatic broadcast joins so that small groups span several tasks."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(params=["small tables", "large tables"])
def at_either_size(request, monkeypatch) -> None:
    """Run a test twice, the second time with size thresholds lowered to force the large-table code paths."""
    if request.param == "large tables":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(key_ranges, "_MAX_RUNS", 50)


@pytest.fixture
def beyond_all_size_checks(monkeypatch, configure) -> None:
    """Treat every table as too large to broadcast or shuffle cheaply."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "CHEAP_SHUFFLE_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def filling_files(monkeypatch) -> None:
    """Treat every table as having enough rows per partition for each task to write its own files."""
    monkeypatch.setattr(joins, "CHEAP_SHUFFLE_BYTES", 0)
    monkeypatch.setattr(slices, "MIN_FILE_ROWS", 1)


@pytest.fixture(scope="session")
def supplied_dir() -> Callable[[str], str]:
    """Return a function that resolves the test data directory for a scale factor, such as "sf0.01"."""
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("dirty"), generate_dirty_rows())


@pytest.fixture(scope="session")
def settled_dir(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("settled"), generate_mostly_valid_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))
