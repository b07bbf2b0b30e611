"""Run streaming analytics jobs over all available records and return their stored output.

When rerun with the same ``folder``, a job resumes from its checkpoint and reads only new records.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.inputs import Inputs
from footfall.sources.workspace import new_folder
from footfall.streaming.aggregates import (
    DeviceState,
    RejectAlerts,
    RunningCounts,
    TrendingProducts,
)
from footfall.streaming.dedup import Deduplication
from footfall.streaming.load import DecodedEventLoad
from footfall.streaming.visits import LiveSessions, ViewToCart


def stream_decode(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Maintain a typed copy of the topic so that downstream jobs do not have to reparse the JSON.

    Returns one row per record, with ``malformed`` and the twenty event fields.
    """
    job = DecodedEventLoad(spark, folder or new_folder(spark, "decoded-events"))
    return job.catch_up(Inputs(spark, data_dir).topic, batch_size)


def stream_running_counts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Maintain running counts of valid events per browser and OS for a live dashboard.

    Each row includes the latest local time among its events.
    """
    job = RunningCounts(spark, folder or new_folder(spark, "running-counts"))
    return job.catch_up(Inputs(spark, data_dir).topic, batch_size)


def stream_dedup(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Deduplicate the stream by event id.

    Returns one original record per id, no matter how late its duplicates arrive. Records without an
    id are written to ``without_id``.
    """
    job = Deduplication(spark, folder or new_folder(spark, "first-copies"))
    return job.catch_up(Inputs(spark, data_dir).topic, batch_size)


def stream_trending_products(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Track the top five products in one-day sliding windows.

    Windows slide every six hours. Views are counted by event time, no matter how late they arrive.
    """
    job = TrendingProducts(spark, folder or new_folder(spark, "trending-products"))
    return job.catch_up(Inputs(spark, data_dir).topic, batch_size)


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Sessionize events incrementally, including those that arrive out of order.

    Returns one row per session, including open ones, with its time range, event count and product
    views. Events more than an hour from their record timestamp are written to ``untimely`` instead.
    """
    job = LiveSessions(spark, folder or new_folder(spark, "live-sessions"))
    return job.catch_up(Inputs(spark, data_dir).topic, batch_size)


def stream_view_to_cart(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Measure the time from product view to add-to-cart as events arrive.

    Returns each on-time cart event with its device's views of that product in the preceding 30
    minutes, and the seconds since the first of them. Views may arrive after the cart event.
    """
    job = ViewToCart(spark, folder or new_folder(spark, "view-to-cart"))
    return job.catch_up(Inputs(spark, data_dir).topic, batch_size)


def stream_device_state(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Maintain the current state of each device, for example for abandoned cart reminders.

    Each row holds the event count, first and last event times, last product, and whether a cart is
    still open. Updates are ordered by event time, so a late event never overwrites newer state.
    """
    job = DeviceState(spark, folder or new_folder(spark, "device-state"))
    return job.catch_up(Inputs(spark, data_dir).topic, batch_size)


def stream_reject_alerts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_size: int | None = None,
    min_records: int = 10,
    max_invalid_share: float = 0.5,
) -> DataFrame:
    """Alert on the hourly rate of invalid events to detect a broken tracker.

    Returns one row per arrival hour with invalid event counts by rule. ``alert`` is set once an
    hour has at least ``min_records`` records and more than ``max_invalid_share`` are invalid.
    """
    folder = folder or new_folder(spark, "reject-alerts")
    job = RejectAlerts(spark, folder, min_records, max_invalid_share)
    return job.catch_up(Inputs(spark, data_dir).topic, batch_size)
