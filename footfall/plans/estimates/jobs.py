"""Approximate aggregations for metrics whose exact computation would shuffle every event."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import estimates
from footfall.plans.inputs import Inputs
from footfall.sources.tables import store
from footfall.sources.workspace import new_folder


def approx_product_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors per product, which cannot be derived from summed view counts.

    Returns each product's exact view count and its distinct device count, accurate to about 1%.
    """
    return estimates.product_visitors(Inputs(spark, data_dir).documents)


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, folder: str | None = None, days: int = 7
) -> DataFrame:
    """Estimate distinct devices per store and day over a trailing window of ``days`` days.

    The result is computed only from persisted sketches of bounded size, one per store and day, so
    other window lengths do not require rescanning the events.
    """
    daily_sketches = estimates.daily_reach_summaries(Inputs(spark, data_dir).documents)
    stored = store(daily_sketches, folder or new_folder(spark, "reach"), "daily_reach")
    return estimates.rolling_reach(stored, days)


def approx_frequent_urls(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """List the URLs with at least ``min_share`` of all requests, without counting every URL.

    The result may include false positives with more than half that share. ``hits`` is approximate.
    """
    return estimates.frequent_urls(Inputs(spark, data_dir).documents, min_share)


def approx_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the topic's ingestion latency.

    Returns, per arrival date, the approximate median, 95th and 99th percentiles and the exact
    maximum of the delay from event time to record time, in milliseconds.
    """
    return estimates.ingest_delays(Inputs(spark, data_dir).messages)
