import os
from pathlib import Path

import pytest

from footfall.plans.inputs import Inputs
from footfall.session import build_session
from footfall.sources.tables import Table
from footfall.sources.topics import FileTopic
from footfall.warehouse.star import Warehouse
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    """Provide a non-UTC Spark session to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny queries, so favor startup time over throughput.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            # As on a cluster, Python workers cannot import from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.log.level": "OFF",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "8",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test."""
    original_settings = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def cluster_settings():
    """Return settings that disable auto-broadcast and coalescing to mimic large-scale plans."""
    return {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


@pytest.fixture
def like_a_cluster(settings, cluster_settings):
    settings(cluster_settings)


@pytest.fixture
def small_skew_limits(like_a_cluster, settings):
    """Lower the AQE skew join thresholds so that skewed partitions are split on small data."""
    settings(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


@pytest.fixture(scope="session")
def shop_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_shop_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return made_up.write_folder(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return made_up.write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def data_of(tmp_path_factory):
    """Return a factory that writes tables to a new data directory; omitted tables are empty."""
    return lambda **tables: made_up.write_folder(
        tmp_path_factory.mktemp("data"), **tables
    )


@pytest.fixture
def shop_with(data_of):
    """Return a factory for a sample shop data directory whose topic holds the given events."""
    return lambda *events, first_offset=0: data_of(
        topic_records=made_up.records(events, first_offset),
        country_lines=made_up.COUNTRY_LINES,
        product_files=made_up.PRODUCT_FILES,
    )


@pytest.fixture
def topic_with(spark, shop_with):
    return lambda *events, **options: Inputs(spark, shop_with(*events, **options)).topic


@pytest.fixture
def warehouse(spark, shop_with, folder):
    """Return the sample shop's warehouse with static dimensions loaded and no facts."""
    inputs = Inputs(spark, shop_with())
    empty_warehouse = Warehouse(spark, folder)
    empty_warehouse.set_up(inputs.country_lines, inputs.product_files)
    return empty_warehouse


class SimulatedCrashError(Exception):
    pass


@pytest.fixture
def crash_before_writing(monkeypatch):
    """Return a helper that runs an action and crashes it on its first write to the named table."""
    original_write = Table._write

    def run_with_crash(table_name, action):
        def failing_write(table, *args, **kwargs):
            if table.spec.name == table_name:
                raise SimulatedCrashError
            return original_write(table, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrashError):
            patch.setattr(Table, "_write", failing_write)
            action()

    return run_with_crash


@pytest.fixture
def arrive(tmp_path):
    """Return a helper that appends a file of messages to a topic and returns the topic."""
    sent_records = []

    def append_messages(*payloads):
        records = made_up.records(payloads, len(sent_records))
        made_up.write_table(
            tmp_path / "topic" / f"{len(sent_records)}.parquet",
            "topic_records",
            records,
        )
        sent_records.extend(records)
        return FileTopic(str(tmp_path / "topic"))

    return append_messages
