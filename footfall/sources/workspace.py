"""File system helpers for the shared storage configured in ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from footfall.session import default_settings, is_single_process

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256"
}

# Captures the basename of each path in a string like {file:/data/first,file:/data/second}.
_LISTING_NAME_PATTERN = re.compile(r"/([^/]+)(?:,[\w+.-]+:(?=/)|}\Z)")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    Only a single-process session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_single_process(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def make_unique_path(parent: str, purpose: str) -> str:
    """Return a unique path under ``parent``, using ``purpose`` as the name prefix."""
    return f"{parent}/{purpose}-{uuid.uuid4().hex}"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return make_unique_path(f"{get_shared_folder(spark)}/footfall", purpose)


def materialize(df: DataFrame, by: str | None = None) -> DataFrame:
    """Write ``df`` to the shared directory, optionally partitioned on ``by``, and read it back.

    This truncates the lineage in a way that tolerates executor loss, and gives the optimizer
    accurate size statistics.
    """
    spark = df.sparkSession
    path = new_folder(spark, "scratch/step")
    df.write.parquet(path, partitionBy=by)
    return spark.read.schema(df.schema).parquet(path)


def read_partitioned(
    spark: SparkSession, schema: str, base: str, paths: Sequence[str]
) -> DataFrame:
    """Read the given partition directories under ``base``.

    A few months of daily partitions are listed on the driver to avoid the cost of a Spark job.
    """
    with default_settings(spark, _DRIVER_LISTING_SETTINGS):
        return spark.read.schema(schema).option("basePath", base).parquet(*paths)


class Folder:
    """Directory listing and small-file I/O on any file system that Spark is configured for."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._java = spark._jvm.org.apache
        self._path_type = self._java.hadoop.fs.Path
        self._path = self._path_type(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        if not self._file_system.exists(self._path):
            return []
        # Fetch the listing as one string, since a JVM call per entry slows long-running streams.
        paths = self._java.hadoop.fs.FileUtil.stat2Paths(
            self._file_system.listStatus(self._path)
        )
        return _LISTING_NAME_PATTERN.findall(
            self._java.commons.lang3.ArrayUtils.toString(paths)
        )

    def contains(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` exists in the directory."""
        return self._file_system.exists(self._path_type(self._path, relative_path))

    def is_single_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._file_system.isFile(self._path)

    def read_text(self, relative_path: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        if not self.contains(relative_path):
            return None
        with closing(
            self._file_system.open(self._path_type(self._path, relative_path))
        ) as file:
            return self._java.commons.io.IOUtils.toString(file, "UTF-8")

    def write_text(self, relative_path: str, text: str) -> None:
        """Write a small text file. Not atomic: an interrupted write may leave it empty."""
        with closing(
            self._file_system.create(self._path_type(self._path, relative_path))
        ) as file:
            file.write(text.encode())

    def publish_text(self, relative_path: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = f"{relative_path}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_path, text)
        paths = (
            self._path_type(self._path, name) for name in (temp_path, relative_path)
        )
        if not self._file_system.rename(*paths):
            raise OSError(
                f"Could not write {relative_path} in {self._path.toString()}."
            )
