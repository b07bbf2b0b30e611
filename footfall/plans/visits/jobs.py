"""Session, visitor and page analytics jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import anomalies, audiences, pages, paths, visits
from footfall.plans.inputs import Inputs


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's events, ending a session after more than 30 minutes of inactivity.

    Returns one row per session with its time range, event and product view counts, purchase flag,
    store, and landing and exit pages. Events without a device id or a plausible timestamp are
    excluded.
    """
    return visits.summarize_sessions(Inputs(spark, data_dir).documents)


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's purchase funnel to show where customers drop off.

    Counts the sessions that reach product view, cart, checkout and purchase, in that order.
    ``conversion`` is the share of sessions with a product view that complete the funnel.
    """
    return visits.purchase_funnel(Inputs(spark, data_dir).documents)


def session_paths(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Rank the ``top`` event type sequences across sessions, such as ``search>checkout``.

    Consecutive duplicates are collapsed. Returns each path with its session count and share.
    """
    return paths.common_paths(Inputs(spark, data_dir).documents, top)


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to a campaign using last-touch attribution.

    A purchase is attributed to the device's latest event with a ``utm_source`` in a seven-day
    lookback window. If there is none, the campaign columns are null.
    """
    return visits.last_touch_attribution(Inputs(spark, data_dir).documents)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention: the share of each week's new devices active in each later week.

    Returns one row per ``cohort_week`` and ``weeks_later`` with at least one active device.
    """
    return visits.retention(Inputs(spark, data_dir).documents)


def recommendation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate whether showing recommendations increases the add-to-cart rate.

    Sessions are grouped by whether their first event showed recommendations. Returns, per store,
    each group's size and cart rate, the ratio of the rates, and recommendation click-through.
    """
    return visits.recommendation_effect(Inputs(spark, data_dir).documents)


def traffic_anomalies(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2020, 11, 6),
    last_day: date = date(2020, 12, 31),
) -> DataFrame:
    """Detect anomalies in each store's daily event counts, such as promotions and outages.

    A day in the date range is flagged if its count is more than five median absolute deviations
    from the store's daily median.
    """
    return anomalies.detect_daily_anomalies(
        Inputs(spark, data_dir).documents, first_day, last_day
    )


def crawler_devices(
    spark: SparkSession,
    data_dir: str,
    events_per_minute: int = audiences.CRAWLER_EVENTS_PER_MINUTE,
) -> DataFrame:
    """List crawler devices so that analyses can exclude them.

    A device is flagged if its user agent identifies it as a bot or if it sends at least
    ``events_per_minute`` events within one clock minute.
    """
    return audiences.crawler_report(
        Inputs(spark, data_dir).documents, events_per_minute
    )


def co_viewed_products(
    spark: SparkSession, data_dir: str, min_sessions: int = 3
) -> DataFrame:
    """Find product pairs viewed together in at least ``min_sessions`` sessions.

    A ``lift`` above 1 means that the products co-occur more often than their individual popularity
    predicts. Crawlers are excluded.
    """
    return audiences.find_co_viewed_products(
        Inputs(spark, data_dir).documents, min_sessions
    )


def similar_audiences(
    spark: SparkSession,
    data_dir: str,
    min_devices: int = 3,
    min_similarity: float = 0.2,
) -> DataFrame:
    """Find products with overlapping audiences across sessions.

    Returns pairs whose sets of viewing devices have at least ``min_devices`` members and a Jaccard
    similarity of at least ``min_similarity``. Crawlers are excluded. The result is approximate: up
    to 3% of pairs that share only devices with very high product counts are missed.
    """
    documents = Inputs(spark, data_dir).documents
    return audiences.similar_audiences(documents, min_devices, min_similarity)


def visitor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve visitor identities across devices.

    Devices are linked transitively by a shared account or email address. Returns each device with
    the lowest device id in its connected component as ``visitor_id``, and the component's size.
    """
    return audiences.resolve_visitors(Inputs(spark, data_dir).documents)


def page_importance(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute PageRank over the shop's navigation graph.

    Edges are referrer-to-page transitions within one host, weighted by frequency.
    Returns each page's ``score`` and inbound transition count. The scores sum to 1.
    """
    return pages.compute_pagerank(Inputs(spark, data_dir).documents, iterations)


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click depth to find deeply nested or unreachable pages.

    A page's ``depth`` is the length of the shortest path of observed transitions from any home
    page, or null if the page is unreachable.
    """
    return pages.click_depths(Inputs(spark, data_dir).documents)
