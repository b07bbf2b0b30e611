"""Anomaly detection for daily store traffic."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import DAY, epoch_seconds, utc_date


def detect_daily_anomalies(
    documents: DataFrame, start_date: date, end_date: date, score_threshold: float = 5.0
) -> DataFrame:
    """Return days whose event count is over ``score_threshold`` MADs from the store's median.

    The MAD (median absolute deviation) has a floor of 1. Each store's daily counts, zero-filled
    for days without events, fit in a single array with one element per day of the date range.
    """
    time_stamp = F.col("time_stamp")
    median = F.col("median_events")
    counts = F.col("counts")
    date_range = F.sequence(F.lit(start_date), F.lit(end_date))
    abs_deviations = F.transform(
        counts, lambda event_count: F.abs(event_count - median)
    )
    score = (F.col("events") - median) / F.col("spread")
    return (
        documents.filter(F.col("store_id").isNotNull())
        .filter(
            time_stamp.between(
                epoch_seconds(start_date), epoch_seconds(end_date) + DAY - 1
            )
        )
        .groupBy("store_id", utc_date(time_stamp).alias("day"))
        .count()
        .groupBy("store_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "count"))).alias("by_day")
        )
        .withColumn(
            "counts",
            F.transform(
                date_range, lambda day: F.coalesce(F.col("by_day")[day], F.lit(0))
            ),
        )
        .withColumn("median_events", _median(counts))
        .withColumn("spread", F.greatest(_median(abs_deviations), F.lit(1.0)))
        .select(
            "store_id", median, "spread", F.posexplode(counts).alias("day_no", "events")
        )
        .select(
            "store_id",
            F.date_add(F.lit(start_date), "day_no").alias("day"),
            "events",
            median,
            "spread",
            score.alias("score"),
        )
        .filter(F.abs("score") > score_threshold)
    )


def _median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        sorted_values[F.shiftright(size - 1, 1)] + sorted_values[F.shiftright(size, 1)]
    ) / 2
