"""Reporting jobs on the fact table."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import reports
from footfall.plans.inputs import Inputs
from footfall.sources.tables import store
from footfall.sources.workspace import new_folder


def top_products_daily(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Rank each day's ``top`` products by views across all stores.

    Ties are broken by the lower id. Products missing from the product dimension have a null name.
    """
    inputs = Inputs(spark, data_dir)
    return reports.top_products(inputs.facts, inputs.calendar, inputs.products, top)


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up views by geography.

    Returns views, distinct products and the share of total views at each ``level``:
    ``country``, ``sub_region``, ``region`` and ``all``.
    """
    inputs = Inputs(spark, data_dir)
    return reports.region_totals(inputs.facts, inputs.territories)


def store_ranking_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank territories, and the stores within each territory, by views.

    Returns one row per territory and store with the views and rank of both; ties share a rank.
    Facts with no matching territory are assigned to the unknown territory.
    """
    inputs = Inputs(spark, data_dir)
    return reports.store_ranking(inputs.facts, inputs.territories)


def referrer_host_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each store's views by referrer host.

    ``kind`` is ``direct`` if there is no referrer host, ``internal`` if it matches the page's host,
    and ``external`` otherwise.
    """
    return reports.referrer_shares(Inputs(spark, data_dir).facts)


def product_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each product's views by hour of day.

    Returns one row per product with its views in each of the 24 local hours and its ``peak_hour``.
    """
    inputs = Inputs(spark, data_dir)
    return reports.hour_profiles(inputs.facts, inputs.calendar)


def weekday_hour_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate store traffic by weekday and hour, for example to plan campaigns or maintenance.

    Returns all 168 hours of the week for every store, with total views and the mean per occurrence
    of that weekday in the fact table's date range.
    """
    inputs = Inputs(spark, data_dir)
    return reports.weekday_grid(inputs.facts, inputs.calendar)


def browser_os_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the browser and OS distribution by hour of day.

    Returns one row per local hour, browser and OS, with its views and share of that hour's total.
    """
    inputs = Inputs(spark, data_dir)
    return reports.platform_hours(
        inputs.facts, inputs.calendar, inputs.browsers, inputs.systems
    )


def product_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week view trends per product.

    Returns one row per product and week (starting on Monday) with its views, ``growth`` over the
    previous calendar week and running total.
    """
    inputs = Inputs(spark, data_dir)
    return reports.weekly_trend(inputs.facts, inputs.calendar)


def unviewed_products(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Find candidates for removal: products with no facts in the last ``days`` days of the data.

    Returns each product with its last viewed date, if any, and its historical view count.
    """
    inputs = Inputs(spark, data_dir)
    return reports.unviewed_products(
        inputs.facts, inputs.calendar, inputs.products, days
    )


def flat_view_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the star schema as one denormalized table, for reporting tools that cannot join.

    Each fact appears once with its dimension attributes, which are null where no dimension row
    matches. Each export overwrites the previous one.
    """
    inputs = Inputs(spark, data_dir)
    denormalized_df = reports.flat_view(inputs.facts, inputs.star)
    return store(denormalized_df, folder or new_folder(spark, "export"), "flat_view")
