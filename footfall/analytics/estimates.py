"""Approximate metrics from mergeable sketches whose size is bounded regardless of event volume."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.analytics.audiences import is_product_view
from footfall.functions.clock import is_plausible_epoch, utc_date
from footfall.functions.text import is_non_empty
from footfall.operators.decode import decode
from footfall.operators.sessions import filter_trackable_events

# A theta sketch of 2**13 hashes uses at most 64 KiB. It is exact up to that cardinality and has a
# standard error of 1.1% above it.
SKETCH_BITS = 13

DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

_SKETCH_MERGE_PARTITIONS = 64


def product_visitors(documents: DataFrame) -> DataFrame:
    """Return the exact view count and approximate distinct device count per product."""
    return (
        documents.filter(is_product_view() & is_non_empty(F.col("device_id")))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("views"),
            F.theta_sketch_estimate(_device_sketch()).alias("devices"),
        )
    )


def daily_reach_summaries(documents: DataFrame) -> DataFrame:
    """Return the exact ``events`` count and a ``sketch`` of device IDs per store and day."""
    return (
        filter_trackable_events(documents)
        .filter(is_non_empty(F.col("store_id")))
        .groupBy("store_id", utc_date(F.col("time_stamp")).alias("day"))
        .agg(F.count("*").alias("events"), _device_sketch().alias("sketch"))
    )


def rolling_reach(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct devices over a trailing window of ``days`` days for each daily summary."""
    day_offset = F.col("age")
    return (
        summaries.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy("store_id", F.date_add("day", day_offset).alias("day"))
        .agg(
            F.sum(F.when(day_offset == 0, F.col("events"))).alias("events"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS)).alias(
                "devices"
            ),
        )
        .filter(F.col("events").isNotNull())
        .withColumnRenamed("devices", f"devices_{days}d")
    )


def frequent_urls(documents: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all URLs with at least ``min_share`` of requests, and none below ``min_share / 2``.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of the row
    count, regardless of input order. Keeping this below ``min_share / 4`` allows a threshold
    midway between the two bounds. Sketches are merged in two stages so that no single task
    receives a sketch from every input partition.
    """
    url = F.col("current_url")
    num_counters = F.lit(math.ceil(20 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    partial_sketch = F.call_function("approx_top_k_accumulate", url, num_counters)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    return (
        documents.filter(is_non_empty(url))
        .select(
            url, (F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS).alias("merger")
        )
        .groupBy("merger")
        .agg(F.count("*").alias("requests"), partial_sketch.alias("sketch"))
        .groupBy(F.lit(True))
        .agg(F.sum("requests").alias("requests"), merged_sketch.alias("sketch"))
        .select(
            "requests",
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
        )
        .filter(F.col("count") >= F.col("requests") * min_share * 0.75)
        .select(F.col("item").alias("current_url"), F.col("count").alias("hits"))
    )


def ingest_delays(records: DataFrame) -> DataFrame:
    """Return approximate quantiles and the exact maximum of ingestion delay per arrival date."""
    delay_ms = F.unix_millis("appended_at") - F.col("time_stamp") * 1_000
    quantiles = F.percentile_approx(delay_ms, list(DELAY_QUANTILES.values()))
    return (
        decode(records, ["time_stamp"])
        .filter(is_plausible_epoch(F.col("time_stamp")))
        .groupBy(utc_date(F.unix_seconds("appended_at")).alias("day"))
        .agg(
            F.count("*").alias("records"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
            F.max(delay_ms).alias("max_ms"),
        )
    )


def _device_sketch() -> Column:
    return F.theta_sketch_agg("device_id", SKETCH_BITS)
