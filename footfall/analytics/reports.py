"""Reports on the fact table. Facts are aggregated before ranking or joining dimension names.

Reused aggregates are materialized so that each report scans the fact table only once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import (
    HOURS_PER_DAY,
    DAYS_PER_WEEK,
    HOURS_PER_WEEK,
    week_start,
    weekday_name,
)
from footfall.functions.keys import UNKNOWN_MEMBER
from footfall.functions.urls import clean_host
from footfall.operators.joins import lookup, with_group_aggregates
from footfall.operators.ordered import top_n_per_group
from footfall.schema import FACT_VIEW
from footfall.sources.workspace import materialize

FLAT_VIEW_COLUMNS = (
    "id",
    "full_date",
    "hour",
    "day_of_week",
    "product_id",
    "product_name",
    "country_code",
    "country_name",
    "region",
    "browser_name",
    "os_name",
    "store_id",
    "current_url",
    "referrer_url",
    "total_view",
)


def top_products(
    facts: DataFrame, calendar: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most viewed products per day, breaking ties by lowest product ID."""
    daily_views = _sum_views(_join_calendar(facts, calendar), "day", "product_id")
    ranked = top_n_per_group(
        daily_views, ["day"], [F.desc("views"), "product_id"], top_n
    )
    return ranked.join(products, "product_id", "left").select(
        "day", "place", "product_id", "product_name", "views"
    )


def region_totals(facts: DataFrame, territories: DataFrame) -> DataFrame:
    """Roll up views, distinct products and share by country, sub-region, region and overall."""
    geo_cols = ("region", "sub_region", "country_code")
    level = (
        F.when(F.grouping("region") == 1, "all")
        .when(F.grouping("sub_region") == 1, "region")
        .when(F.grouping("country_code") == 1, "sub_region")
        .otherwise("country")
    )
    totals = materialize(
        lookup(
            _sum_views(facts, "territory_id", "product_id"),
            territories,
            ["territory_id"],
        )
        .rollup(*geo_cols)
        .agg(
            level.alias("level"),
            F.sum("views").alias("views"),
            F.count_distinct("product_id").alias("products"),
        )
    )
    share = F.try_divide(
        "views", totals.filter(F.col("level") == "all").select("views").scalar()
    )
    return totals.select("level", *geo_cols, "views", "products", share.alias("share"))


def store_ranking(facts: DataFrame, territories: DataFrame) -> DataFrame:
    """Rank countries, and stores within each country, by views. Ties share a rank."""
    territory_lookup = territories.select(
        "territory_id", "country_name", F.col("territory_id").alias("known")
    )
    stores = (
        lookup(
            _sum_views(facts, "territory_id", "store_id"),
            territory_lookup,
            ["territory_id"],
        )
        .withColumn("territory_id", F.coalesce("known", F.lit(UNKNOWN_MEMBER)))
        .groupBy("territory_id", "store_id", "country_name")
        .agg(F.sum("views").alias("views"))
    )
    # The unpartitioned window is safe: it has at most one row per line of the country file.
    countries = (
        stores.groupBy("territory_id")
        .agg(F.sum("views").alias("country_views"))
        .withColumn(
            "country_rank", F.rank().over(Window.orderBy(F.desc("country_views")))
        )
    )
    country_window = Window.partitionBy("territory_id").orderBy(F.desc("views"))
    return stores.join(countries, "territory_id").select(
        *stores.columns,
        "country_views",
        F.rank().over(country_window).alias("store_rank"),
        "country_rank",
    )


def referrer_shares(facts: DataFrame) -> DataFrame:
    """Return each store's views by referrer host, classified as direct, internal or external."""
    host = F.col("referrer_host")
    referrer_type = (
        F.when(host.isNull(), "direct")
        .when(host == clean_host(F.col("current_url")), "internal")
        .otherwise("external")
    )
    facts_with_host = facts.withColumn(
        "referrer_host", clean_host(F.col("referrer_url"))
    )
    host_views = _sum_views(
        facts_with_host, "store_id", referrer_type.alias("kind"), host
    )
    return _with_share(host_views, "store_id")


def hour_profiles(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each product's views by hour of day (0-23) and its peak hour (earliest on ties)."""
    hourly_sums = [
        F.sum(F.when(F.col("hour") == hour, F.col("total_view")).otherwise(0))
        for hour in range(HOURS_PER_DAY)
    ]
    peak_hour = F.array_position("hourly_views", F.array_max("hourly_views")) - 1
    return (
        _join_calendar(facts, calendar)
        .groupBy("product_id")
        .agg(
            F.array(*hourly_sums).alias("hourly_views"),
            F.sum("total_view").alias("views"),
        )
        .withColumn("peak_hour", peak_hour.cast("int"))
    )


def weekday_grid(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each store's total and mean views for all 168 hours of the week.

    The mean is taken over all occurrences of that weekday in the date range of the facts.
    """
    hour_of_week = F.weekday("day") * HOURS_PER_DAY + F.col("hour")
    cells = materialize(
        _join_calendar(facts, calendar)
        .groupBy("store_id", hour_of_week.alias("cell"))
        .agg(
            F.sum("total_view").alias("views"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
    )
    date_range = cells.agg(
        F.struct(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    cell = F.col("cell")
    weekday = (cell / HOURS_PER_DAY).cast("int")
    days_to_weekday = F.pmod(weekday - F.weekday("period.first"), F.lit(DAYS_PER_WEEK))
    remaining_days = F.datediff("period.last", "period.first") - days_to_weekday
    weekday_occurrences = F.floor(remaining_days / DAYS_PER_WEEK) + 1
    views = F.zeroifnull(F.try_element_at("cells", cell))
    return (
        cells.groupBy("store_id")
        .agg(F.map_from_entries(F.collect_list(F.struct(cell, "views"))).alias("cells"))
        .withColumn("period", date_range.scalar())
        .withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))))
        .select(
            "store_id",
            weekday_name(weekday).alias("day_of_week"),
            (cell % HOURS_PER_DAY).alias("hour"),
            views.alias("views"),
            F.try_divide(views, weekday_occurrences).alias("mean_views"),
        )
    )


def platform_hours(
    facts: DataFrame,
    calendar: DataFrame,
    browsers: DataFrame,
    operating_systems: DataFrame,
) -> DataFrame:
    """Return views by hour of day, browser and OS, with their share of the hourly total."""
    group_cols = ("hour", "browser_id", "os_id")
    return (
        _with_share(_sum_views(_join_calendar(facts, calendar), *group_cols), "hour")
        .join(browsers, "browser_id", "left")
        .join(operating_systems, "os_id", "left")
        .select(*group_cols, "browser_name", "os_name", "views", "share")
    )


def weekly_trend(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each product's weekly views, week-over-week growth and running total."""
    week = F.col("week_start")
    views = F.col("views")
    previous_views = F.col("previous_views")
    product_window = Window.partitionBy("product_id").orderBy(week)
    is_consecutive = F.datediff(week, F.lag(week).over(product_window)) == DAYS_PER_WEEK
    facts_with_week = _join_calendar(facts, calendar).withColumn(
        "week_start", week_start(F.col("day"))
    )
    return (
        _sum_views(facts_with_week, "product_id", week)
        .withColumn(
            "previous_views",
            F.when(is_consecutive, F.lag(views).over(product_window)).otherwise(0),
        )
        .withColumn("growth", F.try_divide(views - previous_views, previous_views))
        .withColumn("running_views", F.sum(views).over(product_window))
    )


def unviewed_products(
    facts: DataFrame, calendar: DataFrame, products: DataFrame, days: int = 28
) -> DataFrame:
    """Return products with no fact rows in the ``days`` days ending on the latest fact date."""
    history = materialize(
        _join_calendar(facts, calendar)
        .groupBy("product_id")
        .agg(
            F.max("day").alias("last_viewed"),
            F.sum("total_view").alias("earlier_views"),
        )
    )
    days_unviewed = F.datediff(
        history.agg(F.max("last_viewed")).scalar(), "last_viewed"
    )
    return (
        products.join(history, "product_id", "left")
        .filter(F.col("last_viewed").isNull() | (days_unviewed >= days))
        .fillna({"earlier_views": 0})
    )


def flat_view(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalize facts by joining all five dimensions; unmatched keys yield null attributes."""
    for join_key, table_name in FACT_VIEW.foreign_keys.items():
        facts = lookup(facts, dimensions[table_name], [join_key])
    return facts.select(*FLAT_VIEW_COLUMNS)


def _join_calendar(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Inner join facts to the calendar dimension, adding ``day`` and ``hour``."""
    calendar_hours = calendar.select("date_id", F.col("full_date").alias("day"), "hour")
    return lookup(facts, calendar_hours, ["date_id"], "inner")


def _sum_views(facts: DataFrame, *group_cols: str | Column) -> DataFrame:
    return facts.groupBy(*group_cols).agg(F.sum("total_view").alias("views"))


def _with_share(view_totals: DataFrame, group_col: str) -> DataFrame:
    return with_group_aggregates(view_totals, [group_col], total=F.sum("views")).select(
        *view_totals.columns, F.try_divide("views", "total").alias("share")
    )
