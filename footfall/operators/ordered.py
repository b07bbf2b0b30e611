"""Running totals and ranks over groups that are too large for one task.

A window function sorts each group in a single task. These operators instead split each group into
chunks that are contiguous in the sort order. The window is evaluated within each chunk, then
combined with the aggregate of the preceding chunks, joined from a table with one row per chunk.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.sources.workspace import materialize

CHUNK = "chunk"
CHUNK_BITS = 16

SortOrder = Sequence[str | Column]


def chunk_by_counter(
    rows: DataFrame, counter: str, bits: int = CHUNK_BITS
) -> DataFrame:
    """Assign chunk ids from an integer sort key that is unique per group, such as an offset."""
    return rows.withColumn(CHUNK, F.shiftright(counter, bits))


def chunk_by_range(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Assign chunk ids by range partitioning on ``order`` into chunks of roughly equal size.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn(CHUNK, F.spark_partition_id())
    )


def running_sum(
    rows: DataFrame,
    name: str,
    value: Column,
    order: SortOrder,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running sum of ``value`` per group. The rows must already be chunked."""
    return _with_running_aggregate(
        rows, name, value, order, keys, F.sum, lambda a, b: a + F.zeroifnull(b)
    )


def running_max(
    rows: DataFrame,
    name: str,
    value: Column,
    order: SortOrder,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running max of ``value`` per group. The rows must already be chunked."""
    return _with_running_aggregate(rows, name, value, order, keys, F.max, F.greatest)


def with_lag(
    rows: DataFrame, name: str, value: str, counter: Column, keys: Sequence[str]
) -> DataFrame:
    """Add the previous row's ``value`` within each group ordered by ``counter``, like ``lag``."""
    chunked = chunk_by_counter(rows.withColumn("_counter", counter), "_counter")
    sortable_value = F.struct("_counter", value)
    lagged = _with_running_aggregate(
        chunked,
        name,
        sortable_value,
        ["_counter"],
        keys,
        F.max,
        F.greatest,
        last_row=-1,
    )
    return lagged.withColumn(name, F.col(name)[value]).drop("_counter", CHUNK)


def with_row_number(rows: DataFrame, name: str, order: SortOrder) -> DataFrame:
    """Add a global row number starting at 1. The sort order must have no ties."""
    return running_sum(chunk_by_range(rows, order), name, F.lit(1), order).drop(CHUNK)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank in ``place``.

    Spark also applies the rank limit before the shuffle, so each task emits at most ``n`` rows
    per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", rank).filter(F.col("place") <= n)


def _with_running_aggregate(
    rows: DataFrame,
    name: str,
    value: Column,
    order: SortOrder,
    keys: Sequence[str],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    last_row: int = Window.currentRow,
) -> DataFrame:
    chunk_keys = [*keys, CHUNK]
    first_row = Window.unboundedPreceding
    prefix_window = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(first_row, -1)
    chunk_window = (
        Window.partitionBy(*chunk_keys).orderBy(*order).rowsBetween(first_row, last_row)
    )
    prefix_aggregates = (
        rows.groupBy(*chunk_keys)
        .agg(aggregate(value).alias("_total"))
        .select(
            *chunk_keys,
            aggregate(F.col("_total")).over(prefix_window).alias("_carried")
        )
        .filter(F.col("_carried").isNotNull())
    )
    return (
        rows.join(prefix_aggregates, chunk_keys, "left")
        .withColumn(
            name, combine(aggregate(value).over(chunk_window), F.col("_carried"))
        )
        .drop("_carried")
    )
