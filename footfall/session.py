"""SparkSession setup and helpers for running Spark actions."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from footfall.schema import to_ddl

_COMPRESS_CACHE = "spark.sql.inMemoryColumnarStorage.compressed"
_SETTINGS_LOCK = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a UTC session with the web UI disabled. The jobs also run in any other session."""
    builder = SparkSession.builder.appName("footfall").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Recording the Python call site of every expression triples the time to build a plan.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # One micro-batch of the load compiles more classes than the default cache holds.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return True in local mode, where tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def core_count(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, used as the number of concurrent tasks."""
    return spark.sparkContext.defaultParallelism


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str], force: bool = False
) -> Iterator[None]:
    """Apply settings within a short block, overriding user-set values only if ``force`` is set."""
    with _SETTINGS_LOCK:
        previous_conf = {key: spark.conf.get(key, None) for key in settings}
        previous_conf = {
            key: value for key, value in previous_conf.items() if force or value is None
        }
        for key in previous_conf:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame, packed: bool = False) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Partitions on a lost executor are recomputed.

    Set ``packed`` to cache large rows in serialized form, so that ``spark.rdd.compress`` applies.
    """
    level = (
        StorageLevel.MEMORY_AND_DISK if packed else StorageLevel.MEMORY_AND_DISK_DESER
    )
    # Selecting a columnar compression scheme for URLs and payloads costs as much as parsing them.
    with default_settings(rows.sparkSession, {_COMPRESS_CACHE: "false"}):
        rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_scalar(rows: DataFrame, aggregate: Column) -> Any:
    """Compute one aggregate over all rows."""
    return rows.agg(aggregate).first()[0]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in order.

    This lets small writes share the cluster instead of queueing. All actions finish before any
    exception is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few literal rows, using Arrow to avoid starting Python workers."""
    values = {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    return spark.createDataFrame(pa.table(values), to_ddl(columns))
