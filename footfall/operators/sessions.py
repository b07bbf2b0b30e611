"""Sessionize events by device without sorting all of a device's events in a single task.

Time is bucketed into slots as long as the session gap, so events with the same device and slot
always belong to the same session. Events are pre-aggregated per slot and only the aggregates are
sorted: at most 48 per device per day, regardless of event volume.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import is_plausible_epoch, period_index
from footfall.functions.text import is_non_empty

SESSION_GAP_SECONDS = 1_800

# Purchase funnel event types, as found in the ``collection`` field.
VIEW = "view_product_detail"
SELECT = "select_product_option"
CART = "add_to_cart"
CHECKOUT = "checkout"
PURCHASE = "purchase"


class Measure(NamedTuple):
    """A session metric: an aggregate function that can merge its partial results, and its input."""

    aggregate: Callable[[Column], Column]
    value: Column


def is_event_type(event_type: str) -> Column:
    """Return true for events of the given type; never null."""
    return F.col("collection").eqNullSafe(event_type)


def event_sort_key(*extra_fields: str | Column) -> Column:
    """Build a struct that orders a device's events by time, then id, with extra fields appended."""
    return F.struct("time_stamp", "_id", *extra_fields)


def count_matching(condition: Column) -> Measure:
    """Return a measure that counts a session's events matching the condition."""
    return Measure(F.sum, condition.cast("bigint"))


def any_matching(condition: Column) -> Measure:
    """Return a measure that is true if any event in a session matches the condition."""
    return Measure(F.max, condition.eqNullSafe(True))


def first_of(*fields: str | Column) -> Measure:
    """Return a measure that selects fields of a session's first event as a struct."""
    return Measure(F.min, event_sort_key(*fields))


def last_of(*fields: str | Column) -> Measure:
    """Return a measure that selects fields of a session's last event as a struct."""
    return Measure(F.max, event_sort_key(*fields))


def filter_trackable_events(events: DataFrame) -> DataFrame:
    """Keep events that can be sessionized: those with a device id and a plausible timestamp."""
    return events.filter(
        is_non_empty(F.col("device_id")) & is_plausible_epoch(F.col("time_stamp"))
    )


def slot() -> Column:
    """Return the index of an event's time slot."""
    return period_index(F.col("time_stamp"), SESSION_GAP_SECONDS).alias("slot")


def aggregate_by_slot(
    events: DataFrame, /, *extra_keys: str | Column, **measures: Measure
) -> DataFrame:
    """Aggregate events into one interval, with measures, per device, slot and ``extra_keys``."""
    return events.groupBy("device_id", slot(), *extra_keys).agg(
        F.min("time_stamp").alias("start_ts"),
        F.max("time_stamp").alias("end_ts"),
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        ),
    )


def number_sessions(stretches: DataFrame, order: str = "start_ts") -> DataFrame:
    """Add ``session_no``, starting at 1 per device, to possibly overlapping time intervals."""
    device_window = Window.partitionBy("device_id").orderBy(order)
    prev_max_end = F.max("end_ts").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_flag = F.when(
        F.col("start_ts") - prev_max_end <= SESSION_GAP_SECONDS, 0
    ).otherwise(1)
    return (
        stretches.withColumn("_opens", new_session_flag)
        .withColumn("session_no", F.sum("_opens").over(device_window))
        .drop("_opens")
    )


def merge_stretches(stretches: DataFrame, **measures: Measure) -> DataFrame:
    """Merge time intervals into sessions and re-aggregate their measures."""
    return (
        number_sessions(stretches)
        .groupBy("device_id", "session_no")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            *(
                measure.aggregate(F.col(name)).alias(name)
                for name, measure in measures.items()
            ),
        )
    )


def sessionize(events: DataFrame, /, **measures: Measure) -> DataFrame:
    """Return one row per ``device_id`` and ``session_no``, with its time range and measures."""
    return merge_stretches(aggregate_by_slot(events, **measures), **measures)
