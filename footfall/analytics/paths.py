"""Path analysis of the event sequences within sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.sessions import number_sessions, slot, filter_trackable_events
from footfall.session import collect_scalar
from footfall.sources.workspace import materialize

SEPARATOR = ">"
UNKNOWN_STEP = "unknown"
MAX_MATERIALIZED_PATH_LENGTH = 4_096
PIECE_BITS = 12


def common_paths(
    documents: DataFrame,
    top_n: int = 100,
    spelled_length: int = MAX_MATERIALIZED_PATH_LENGTH,
) -> DataFrame:
    """Return the ``top_n`` most common session paths.

    A path is a session's ordered event types, with consecutive duplicates collapsed.

    A crawler session's path can be gigabytes long, so paths longer than ``spelled_length`` are
    initially counted by length only. Identical paths have the same length, so that count is an
    upper bound. Long paths are materialized only if the bound ranks in the top N, which keeps the
    result exact.
    """
    segments = _path_segments(documents)
    sort_cols = [F.desc("sessions"), F.asc_nulls_first("path")]
    while True:
        counts = materialize(
            _session_paths(segments, spelled_length)
            .groupBy("path", "length")
            .agg(F.count("*").alias("sessions"))
        )
        top_paths = counts.orderBy(*sort_cols).limit(top_n)
        max_deferred_length = collect_scalar(
            top_paths.filter(F.col("path").isNull()), F.max("length")
        )
        if max_deferred_length is None:
            break
        spelled_length = max_deferred_length
    return top_paths.select(
        "path",
        F.row_number().over(Window.orderBy(*sort_cols)).alias("place"),
        "sessions",
        (F.col("sessions") / counts.agg(F.sum("sessions")).scalar()).alias("share"),
    )


def _path_segments(documents: DataFrame) -> DataFrame:
    """Build path segments of up to ``2**PIECE_BITS`` consecutive events within a device and slot.

    ``head`` and ``tail`` are a segment's first and last steps; ``rest`` is its path after ``head``.
    """
    sort_cols = ("device_id", "time_stamp", "_id")
    steps = F.col("steps")
    collapsed_steps = F.filter(
        steps, lambda step, index: ~step.eqNullSafe(F.get(steps, index - 1))
    )
    return (
        filter_trackable_events(documents)
        .select(*sort_cols, F.coalesce("collection", F.lit(UNKNOWN_STEP)).alias("step"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("position", F.monotonically_increasing_id())
        .groupBy("device_id", slot(), F.shiftright("position", PIECE_BITS))
        .agg(
            F.min("position").alias("position"),
            F.min("time_stamp").alias("start_ts"),
            F.max("time_stamp").alias("end_ts"),
            F.sort_array(F.collect_list(F.struct("position", "step")))["step"].alias(
                "steps"
            ),
        )
        .select(
            "device_id",
            "position",
            "start_ts",
            "end_ts",
            steps[0].alias("head"),
            F.element_at(steps, -1).alias("tail"),
            F.substr(
                F.array_join(collapsed_steps, SEPARATOR), F.length(steps[0]) + 1
            ).alias("rest"),
        )
    )


def _session_paths(segments: DataFrame, spelled_length: int) -> DataFrame:
    """Return each session's path ``length`` and ``path`` (null if over ``spelled_length``)."""
    session_window = Window.partitionBy("device_id", "session_no").orderBy("position")
    previous_step = F.lag("tail").over(session_window)
    prefix = (
        F.when(previous_step.isNull(), F.col("head"))
        .when(previous_step == F.col("head"), "")
        .otherwise(F.concat(F.lit(SEPARATOR), "head"))
    )
    segment_text = F.concat("joint", "rest")
    should_collect = (F.col("length") <= spelled_length) & (segment_text != "")
    sorted_segments = F.sort_array(
        F.collect_list(
            F.when(should_collect, F.struct("position", segment_text.alias("text")))
        )
    )
    return (
        segments.withColumn("rest_length", F.length("rest"))
        .withColumn(
            "rest", F.when(F.col("rest_length") <= spelled_length, F.col("rest"))
        )
        .transform(number_sessions, "position")
        .withColumn("joint", prefix)
        .withColumn(
            "length",
            F.sum(F.length("joint") + F.col("rest_length")).over(session_window),
        )
        .groupBy("device_id", "session_no")
        .agg(
            F.max("length").alias("length"),
            F.array_join(sorted_segments["text"], "").alias("path"),
        )
        .select(
            "length",
            F.when(F.col("length") <= spelled_length, F.col("path")).alias("path"),
        )
    )
