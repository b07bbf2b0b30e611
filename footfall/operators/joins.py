"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.session import create_small_dataframe
from footfall.sizing import (
    MAX_TASK_BYTES,
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
    estimate_input_bytes,
    is_stored,
)
from footfall.sources.workspace import materialize

MAX_SALTS = 64
MAX_LISTED_KEYS = 2_000
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 100_000

_SALT = "_salt"
_NUM_SALTS = "_salts"
# The optimizer's estimate for a source without statistics, such as a Kafka batch, exceeds this.
_UNKNOWN_SIZE = 2**60


def lookup(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a much smaller dimension; ``how`` must be ``inner`` or a left join type.

    The dimension is broadcast if it is small enough; a computed dimension of uncertain size is
    materialized first to measure it. Otherwise every key is salted and the dimension is replicated,
    up to a quarter of the input size in total. If that allows too few replicas, :func:`join_salted`
    replicates only the hot keys. The salt is derived from the input partition id, so it is stable
    across task retries.
    """
    broadcast_enabled = get_broadcast_threshold(rows.sparkSession) > 0
    if broadcast_enabled and not (fits_broadcast(dimension) or is_stored(dimension)):
        dimension = materialize(dimension)
    if fits_broadcast(dimension):
        return rows.join(F.broadcast(dimension), list(keys), how)
    input_bytes = estimate_input_bytes(rows)
    partition_id = F.spark_partition_id()
    max_replicas = (
        input_bytes // (4 * estimate_size_bytes(dimension) + 1)
        if input_bytes < _UNKNOWN_SIZE
        else 0
    )
    if max_replicas < MAX_SALTS and input_bytes > MAX_TASK_BYTES:
        return join_salted(rows, dimension, keys, partition_id, how)
    num_salts = F.lit(max(1, min(MAX_SALTS, max_replicas)))
    rows = rows.withColumn(_NUM_SALTS, num_salts)
    dimension = dimension.withColumn(_NUM_SALTS, num_salts)
    return _join_by_salt(rows, dimension, keys, partition_id, how)


def flag_members(
    rows: DataFrame, dimension: DataFrame, key: str, flag: str
) -> DataFrame:
    """Add a boolean ``flag`` column indicating whether the row's ``key`` is in the dimension.

    The dimension must be unique on ``key``. If it is too large to broadcast, only the distinct
    input keys are joined to it. Usually few keys are unmatched, in which case the rows themselves
    are not shuffled.
    """
    dimension_keys = dimension.select(key)
    has_match = F.col(flag).isNotNull()
    if fits_broadcast(dimension_keys):
        joined = lookup(rows, dimension_keys.withColumn(flag, F.lit(True)), [key])
        return joined.withColumn(flag, has_match)
    missing_keys = materialize(
        rows.select(key).dropna().distinct().join(dimension_keys, key, "left_anti")
    )
    missing_key_list = [row[key] for row in missing_keys.take(MAX_LISTED_KEYS + 1)]
    if len(missing_key_list) <= MAX_LISTED_KEYS:
        return rows.withColumn(
            flag, F.col(key).isNotNull() & ~F.col(key).isin(missing_key_list)
        )
    joined = lookup(rows, missing_keys.withColumn(flag, F.lit(True)), [key])
    return joined.withColumn(flag, F.col(key).isNotNull() & ~has_match)


def join_salted(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    salt_by: str | Column,
    how: str = "inner",
    size: str | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join rows to a table of any size with few rows per key, salting the hot keys.

    Rows with the :data:`MAX_HOT_KEYS` most frequent keys are salted by a hash of ``salt_by``, and
    the matching summary rows are replicated for each salt. Any other key accounts for less than
    0.01% of the rows. If the summary has a column of row counts per key, pass its name as ``size``
    to avoid recounting. A summary that is known to be small is broadcast instead.
    """
    if fits_broadcast(summary):
        return rows.join(F.broadcast(summary), list(keys), how)
    # Hash the keys as strings so that nulls and different numeric types also match.
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
    num_salts = F.ceil(F.col(size or "count") / rows_per_salt)
    key_counts = summary if size else rows.groupBy(*keys).count()
    hot_keys = dict(
        key_counts.filter(num_salts > 1)
        .orderBy(F.desc(num_salts))
        .select(key_hash, num_salts)
        .take(MAX_HOT_KEYS)
    )

    def with_num_salts(df: DataFrame) -> DataFrame:
        if not hot_keys:
            return df.withColumn(_NUM_SALTS, F.lit(1))
        salt_counts = create_small_dataframe(
            df.sparkSession,
            list(hot_keys.items()),
            {"_hot": "long", _NUM_SALTS: "long"},
        )
        joined = df.join(F.broadcast(salt_counts), key_hash == F.col("_hot"), "left")
        return joined.withColumn(_NUM_SALTS, F.coalesce(_NUM_SALTS, F.lit(1))).drop(
            "_hot"
        )

    return _join_by_salt(
        with_num_salts(rows), with_num_salts(summary), keys, F.xxhash64(salt_by), how
    )


def _join_by_salt(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_source: Column,
    how: str,
) -> DataFrame:
    salted = rows.withColumn(_SALT, F.pmod(salt_source, _NUM_SALTS))
    replicated = table.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.col(_NUM_SALTS) - 1))
    )
    return (
        salted.drop(_NUM_SALTS)
        .join(replicated.drop(_NUM_SALTS), [*keys, _SALT], how)
        .drop(_SALT)
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a table of any size with one row per key, using null-safe equality.

    A plain join reuses the shuffle from the summary's aggregation, which prevents AQE from
    splitting skewed partitions. The null-safe condition forces a separate shuffle on each side, so
    skew join optimization can apply.
    """
    renamed = summary.withColumnsRenamed({key: f"_summary_{key}" for key in keys})
    join_condition = [F.col(key).eqNullSafe(F.col(f"_summary_{key}")) for key in keys]
    return rows.join(renamed, join_condition, how).drop(
        *(f"_summary_{key}" for key in keys)
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, no task holds an entire group."""
    summary = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_summary(rows, summary, keys)
