"""Shared pytest fixtures."""

import os
from contextlib import chdir, contextmanager

import pytest

from cupel import TableStore, build_session
from cupel.storage.folders import Folder
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST, since results must not depend on the zone.

    It starts in an empty directory so that workers cannot import the package, as on a cluster.
    """
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.default.parallelism": "2",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the sample feeds at three scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> str:
    """Write small feeds of edge-case values and return their directory."""
    return made_up.write_feeds(
        spark, tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_feeds()
    )


@pytest.fixture
def stopped_halfway(monkeypatch):
    """Return a context manager that fails a job between writing and publishing its files."""

    def fail_publish(*_):
        raise OSError("stopped")

    @contextmanager
    def simulate_publish_failure():
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(Folder, "publish_text", fail_publish)
            yield

    return simulate_publish_failure


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    """Create an empty TableStore."""
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override Spark configuration for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing to mimic large-table plans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
