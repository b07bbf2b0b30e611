"""Shared DataFrame helpers for text selection, checkpointing and batching lookup tables."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import collect_scalar
from footfall.sources.workspace import new_folder

WORD = r"[^\x20\x09-\x0D]+"
MAX_FILTER_WORDS = 1 << 21

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: each is copied off-heap several times during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def filter_with_doc_id(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return documents.filter(F.col("doc_id").isNotNull())


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_texts(documents: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, sanitized ``text`` and ``extra_columns``, avoiding name conflicts."""
    return filter_with_doc_id(documents).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text("text").alias("text"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def bounded_batches(
    df: DataFrame, key: str, size: Column, max_size: int
) -> Iterator[pa.Table]:
    """Collect a lookup table in batches whose total ``size`` is roughly ``max_size`` or less.

    Each batch can be broadcast, which costs one corpus scan but avoids shuffling the corpus.
    """
    num_batches = math.ceil((collect_scalar(df, F.sum(size)) or 0) / max_size)
    for batch_id in range(num_batches):
        batch = df.filter(
            F.pmod(F.xxhash64(key), F.lit(num_batches)) == batch_id
        ).toArrow()
        if len(batch):
            yield batch


def split_by_ids(df: DataFrame, ids_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches of ``ids_df`` on ``doc_id``.

    Uses a Bloom filter to keep most texts out of the shuffle in a subsequent exact join. The filter
    size is capped, so the false positive rate rises beyond a few tens of millions of IDs.
    """
    num_words = min(ids_df.count() // 4 + 1, MAX_FILTER_WORDS)
    bit_index = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(64 * num_words))
    word_index = F.shiftright(bit_index, 6)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bloom = F.broadcast(
        ids_df.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )
    is_set = (bloom["word"] == word_index) & (bloom["bits"].bitwiseAND(mask) != 0)
    return df.join(bloom, is_set, "left_semi"), df.join(bloom, is_set, "left_anti")


def write_table(df: DataFrame, directory: str) -> None:
    """Write Parquet to a new directory, defaulting to small Arrow batches and shuffle cleanup."""
    conf = df.sparkSession.conf
    unset_keys = [key for key in _STEP_SETTINGS if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _STEP_SETTINGS[key])
    try:
        df.write.parquet(directory)
    finally:
        for key in unset_keys:
            conf.unset(key)


class Steps:
    """Manage an operator's checkpoints in new directories under ``spark.checkpoint.dir``.

    Checkpoints survive executor loss, so their upstream shuffle files are deleted immediately.
    Exiting the ``with`` block deletes all checkpoints except those written by :meth:`keep`.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> "Steps":
        return self

    def __exit__(self, *error: object) -> None:
        self.release(*(df for df, _ in self._made))

    def store(self, df: DataFrame) -> DataFrame:
        """Write a temporary checkpoint for later steps and read it back."""
        self._made.append(self._write(df))
        return self._made[-1][0]

    def keep(self, df: DataFrame) -> DataFrame:
        """Write a checkpoint that is retained for the operator's result and read it back."""
        return self._write(df)[0]

    def release(self, *checkpoints: DataFrame) -> None:
        """Delete checkpoints created by :meth:`store`. They must not be read afterwards."""
        for df, directory in list(self._made):
            if any(df is checkpoint for checkpoint in checkpoints):
                path = self._spark._jvm.org.apache.hadoop.fs.Path(directory)
                path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                    path, True
                )
                self._made = [entry for entry in self._made if entry[0] is not df]

    def _write(self, df: DataFrame) -> tuple[DataFrame, str]:
        directory = new_folder(self._spark, "scratch/step")
        write_table(df, directory)
        return self._spark.read.schema(df.schema).parquet(directory), directory
