"""Forecast each store's hourly product views from its daily and weekly seasonality.

A forecast is the product of the store's recent daily level, a weekday factor and the hour's share
of daily views. All three are plain aggregates, so every store is fitted in the same pass.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import (
    HOURS_PER_DAY,
    HOUR,
    DAYS_PER_WEEK,
    HOURS_PER_WEEK,
    epoch_seconds,
    period_index,
)
from footfall.operators.sessions import VIEW, is_event_type

# Exponential decay for the level: each week's weight relative to the following week.
WEEKLY_DECAY = 0.7
# Uniform pseudo-counts added to a store's views to dampen the seasonality of low-traffic stores.
WEEKDAY_PRIOR_VIEWS = 300.0
HOUR_PRIOR_VIEWS = 24.0
# Triangular smoothing kernel for the hourly shares, keyed by hour offset.
HOUR_SMOOTHING = {-2: 1 / 9, -1: 2 / 9, 0: 3 / 9, 1: 2 / 9, 2: 1 / 9}


@dataclass(frozen=True)
class Horizon:
    """A training window of whole weeks from ``first_day``, followed by the forecast window."""

    first_day: date
    training_weeks: int
    forecast_hours: int = HOURS_PER_WEEK

    @property
    def training_hours(self) -> int:
        """The length of the training window in hours."""
        return self.training_weeks * HOURS_PER_WEEK

    @property
    def all_hours(self) -> int:
        """The combined length of the training and forecast windows in hours."""
        return self.training_hours + self.forecast_hours


def hourly_views(documents_df: DataFrame, horizon: Horizon) -> DataFrame:
    """Count product views per store and ``hour_no``, the hour offset from the horizon's start."""
    start_ts = epoch_seconds(horizon.first_day)
    time_stamp = F.col("time_stamp")
    return (
        documents_df.filter(is_event_type(VIEW) & F.col("store_id").isNotNull())
        .filter(time_stamp.between(start_ts, start_ts + horizon.all_hours * HOUR - 1))
        .groupBy(
            "store_id",
            period_index(time_stamp - start_ts, HOUR).cast("int").alias("hour_no"),
        )
        .agg(F.count("*").alias("views"))
    )


def fit(hourly_df: DataFrame, horizon: Horizon, cap_factor: float) -> DataFrame:
    """Compute each store's daily ``level``, views ``by_weekday`` and ``by_hour``, and their totals.

    Daily views are capped at ``cap_factor`` times the store's median to limit sale-day spikes.
    """
    hour_no = F.col("hour_no")
    day_no = F.col("day_no")
    views = F.col("views")
    training_df = hourly_df.filter(hour_no < horizon.training_hours)
    weeks_ago = horizon.training_weeks - 1 - F.floor(day_no / DAYS_PER_WEEK)
    total_weight = DAYS_PER_WEEK * sum(
        WEEKLY_DECAY**week for week in range(horizon.training_weeks)
    )
    median_daily_views = F.median(views).over(Window.partitionBy("store_id"))
    weekly_profile_df = (
        training_df.groupBy(
            "store_id", F.floor(hour_no / HOURS_PER_DAY).alias("day_no")
        )
        .agg(F.sum(views).alias("views"))
        .withColumn("views", F.least(views, median_daily_views * cap_factor))
        .groupBy("store_id")
        .agg(
            (F.sum(views * F.pow(WEEKLY_DECAY, weeks_ago)) / total_weight).alias(
                "level"
            ),
            _views_by_phase(day_no, DAYS_PER_WEEK).alias("by_weekday"),
            F.sum(views).alias("capped_views"),
        )
    )
    daily_profile_df = training_df.groupBy("store_id").agg(
        _views_by_phase(hour_no, HOURS_PER_DAY).alias("by_hour"),
        F.sum(views).alias("training_views"),
    )
    return weekly_profile_df.join(daily_profile_df, "store_id")


def predict(model_df: DataFrame, hourly_df: DataFrame, horizon: Horizon) -> DataFrame:
    """Forecast views per store and hour, with the ``actual`` views and a ``flat`` mean baseline."""
    hour_no = F.col("hour_no")
    weekday_views = F.get(
        "by_weekday", (hour_no / HOURS_PER_DAY).cast("int") % DAYS_PER_WEEK
    )
    weekday_factor = (weekday_views * DAYS_PER_WEEK + WEEKDAY_PRIOR_VIEWS) / (
        F.col("capped_views") + WEEKDAY_PRIOR_VIEWS
    )
    smoothed_hour_views = sum(
        F.get("by_hour", (hour_no + offset) % HOURS_PER_DAY) * weight
        for offset, weight in HOUR_SMOOTHING.items()
    )
    hour_share = (smoothed_hour_views + HOUR_PRIOR_VIEWS / HOURS_PER_DAY) / (
        F.col("training_views") + HOUR_PRIOR_VIEWS
    )
    forecast_hours = F.sequence(
        F.lit(horizon.training_hours), F.lit(horizon.all_hours - 1)
    )
    hour_start_ts = hour_no.cast("bigint") * HOUR + epoch_seconds(horizon.first_day)
    return (
        model_df.withColumn("hour_no", F.explode(forecast_hours))
        .select(
            "store_id",
            hour_no,
            (F.col("level") * weekday_factor * hour_share).alias("forecast"),
            (F.col("training_views") / horizon.training_hours).alias("flat"),
        )
        .join(hourly_df, ["store_id", "hour_no"], "left")
        .select(
            "store_id",
            F.timestamp_seconds(hour_start_ts).alias("hour_start"),
            F.zeroifnull("views").alias("actual"),
            "forecast",
            "flat",
        )
    )


def evaluate_forecast(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the total squared error of the forecast and baseline, and their ratio."""
    forecast_sse, baseline_sse = (
        F.sum((F.col("actual") - F.col(name)) ** 2) for name in ("forecast", "flat")
    )
    return predictions_df.agg(
        forecast_sse.alias("squared_error"),
        baseline_sse.alias("flat_squared_error"),
        F.try_divide(forecast_sse, baseline_sse).alias("error_ratio"),
    )


def _views_by_phase(time_index: Column, season_length: int) -> Column:
    return F.array(
        *(
            F.sum(
                F.when(time_index % season_length == phase, F.col("views")).otherwise(0)
            )
            for phase in range(season_length)
        )
    )
