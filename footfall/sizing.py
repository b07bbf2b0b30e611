"""Size estimates for DataFrames, and the broadcast and partitioning decisions based on them."""

from pyspark.sql import DataFrame, SparkSession

from footfall.session import core_count

MEBIBYTE = 1024 * 1024

# Compressed bytes per task: less is not worth the task overhead, and more should be split.
MIN_TASK_BYTES = MEBIBYTE // 4
MAX_TASK_BYTES = 64 * MEBIBYTE

# Assumed maximum ratio of a derived table's size to the size of its compressed input.
MAX_EXPANSION = 32

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 * MEBIBYTE


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and is huge if unknown."""
    return _get_plan_size(df._jdf.queryExecution().optimizedPlan())


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the size of the plan's largest source table. Joins do not inflate this estimate."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return max(_get_plan_size(leaves.apply(index)) for index in range(leaves.size()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return True if the DataFrame is known to fit within :func:`get_broadcast_threshold`.

    Optimizer estimates for derived data are unreliable, so its source files must be far smaller.
    """
    size = (
        estimate_size_bytes(df)
        if is_stored(df)
        else MAX_EXPANSION * estimate_input_bytes(df)
    )
    return size <= get_broadcast_threshold(df.sparkSession)


def is_stored(df: DataFrame) -> bool:
    """Return True if the plan only projects or filters files or literals, so its size is known."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.children().isEmpty()


def compute_task_count(spark: SparkSession, size: int) -> int:
    """Return the task count for ``size`` bytes: one per core, subject to the task size limits."""
    return max(
        1, min(core_count(spark), size // MIN_TASK_BYTES), size // MAX_TASK_BYTES
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition and sort a scan by join keys. Once cached, it needs no more shuffle or sort."""
    num_tasks = compute_task_count(df.sparkSession, estimate_size_bytes(df))
    return df.repartition(max(num_tasks, 2), *keys).sortWithinPartitions(*keys)


def repartition_for_write(df: DataFrame, column: str) -> DataFrame:
    """Repartition a DataFrame for a write that is partitioned by ``column``.

    Rebalancing gives a rare value one file and a frequent value many tasks. It would coalesce a
    small input into a single task, so small inputs are repartitioned across the cores instead.
    """
    if estimate_input_bytes(df) > MAX_TASK_BYTES:
        return df.hint("rebalance", column)
    return df.repartition(core_count(df.sparkSession), column)


def spread(df: DataFrame, key: str, size: int | None = None) -> DataFrame:
    """Repartition a scan that would leave most cores idle during expensive per-row work.

    Only inputs of up to a few mebibytes per core are shuffled; larger ones have enough splits.
    ``key`` must be nearly unique. For a stream, pass the ``size`` of a micro-batch. Later batches
    may be larger, so a stream is repartitioned across all cores or not at all.
    """
    spark = df.sparkSession
    size = estimate_size_bytes(df) if size is None else size
    num_tasks = compute_task_count(spark, size)
    num_splits = size // MIN_SPLIT_BYTES + 1
    if num_tasks < 2 * num_splits:
        return df
    return df.repartition(core_count(spark) if df.isStreaming else num_tasks, key)


def _get_plan_size(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
