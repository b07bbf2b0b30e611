"""Audience analytics: crawler detection, cross-device identity resolution and product affinity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import MINUTE, period_index
from footfall.functions.text import empty_to_null, is_non_empty, matches, normalize_text
from footfall.operators.graph import connected_components
from footfall.operators.joins import lookup, with_group_aggregates
from footfall.operators.overlap import find_overlapping_pairs, find_similar_pairs
from footfall.operators.sessions import (
    VIEW,
    is_event_type,
    number_sessions,
    aggregate_by_slot,
    filter_trackable_events,
)
from footfall.sources.workspace import materialize

CRAWLER_EVENTS_PER_MINUTE = 20


def detect_crawlers(
    documents: DataFrame, events_per_minute: int = CRAWLER_EVENTS_PER_MINUTE
) -> DataFrame:
    """Return devices that have a bot user agent or reach the event threshold in a clock minute."""
    return (
        filter_trackable_events(documents)
        .groupBy("device_id", period_index(F.col("time_stamp"), MINUTE))
        .agg(
            F.count("*").alias("events"),
            F.bool_or(matches(F.col("user_agent"), "(?i)bot/")).alias("declared"),
        )
        .groupBy("device_id")
        .agg(
            F.sum("events").alias("events"),
            F.max("events").alias("peak_per_minute"),
            F.bool_or("declared").alias("declared"),
        )
        .filter(F.col("declared") | (F.col("peak_per_minute") >= events_per_minute))
    )


def crawler_report(
    documents: DataFrame, events_per_minute: int = CRAWLER_EVENTS_PER_MINUTE
) -> DataFrame:
    """Return the :func:`detect_crawlers` output with each device's distinct ``products`` count."""
    crawlers = materialize(detect_crawlers(documents, events_per_minute))
    return (
        lookup(
            filter_trackable_events(documents).select("device_id", "product_id"),
            crawlers,
            ["device_id"],
            "inner",
        )
        .groupBy(*crawlers.columns)
        .agg(F.count_distinct("product_id").alias("products"))
    )


def filter_human_events(documents: DataFrame) -> DataFrame:
    """Return trackable events from non-crawler devices.

    Crawler IDs are materialized first so their size is known and the events need no shuffle.
    """
    crawler_ids = materialize(detect_crawlers(documents).select("device_id"))
    return lookup(
        filter_trackable_events(documents), crawler_ids, ["device_id"], "left_anti"
    )


def is_product_view() -> Column:
    """Return a predicate matching view events with a non-empty ``product_id``."""
    return is_event_type(VIEW) & is_non_empty(F.col("product_id"))


def find_co_viewed_products(documents: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Return product pairs viewed in the same non-crawler sessions, with their lift."""
    item = F.when(is_product_view(), F.col("product_id")).alias("item")
    session_keys = ("device_id", "session_no")
    memberships = materialize(
        number_sessions(aggregate_by_slot(filter_human_events(documents), item))
        .filter(F.col("item").isNotNull())
        .select("item", *session_keys)
        .distinct()
        .select("item", F.concat_ws(":", *session_keys).alias("group"))
    )
    session_count = memberships.select("group").distinct().count()
    min_overlap = F.lit(min_sessions)
    pairs = find_overlapping_pairs(
        memberships, min_sessions, lambda *_: min_overlap, lambda _: min_overlap
    )
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("shared").alias("sessions"),
        (
            F.col("shared") * float(session_count) / F.col("size_a") / F.col("size_b")
        ).alias("lift"),
    )


def similar_audiences(
    documents: DataFrame, min_devices: int = 3, min_similarity: float = 0.2
) -> DataFrame:
    """Return product pairs whose sets of viewing devices meet the Jaccard similarity threshold.

    A false negative is possible only if every shared device has viewed a very large number of
    products.
    """
    memberships = (
        filter_human_events(documents)
        .filter(is_product_view())
        .select(F.col("product_id").alias("item"), F.col("device_id").alias("group"))
        .distinct()
    )
    overlap = F.col("shared")
    return find_similar_pairs(memberships, min_devices, min_similarity).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        overlap.alias("shared_devices"),
        (overlap / (F.col("size_a") + F.col("size_b") - overlap)).alias("similarity"),
    )


def resolve_visitors(documents: DataFrame) -> DataFrame:
    """Map each device to a visitor ID by linking devices that share an account or email address."""
    logins = materialize(
        documents.filter(is_non_empty(F.col("device_id")))
        .select("device_id", "user_id_db", "email_address")
        .distinct()
    )
    identifiers = F.array(
        F.concat(F.lit("account:"), empty_to_null(F.col("user_id_db"))),
        F.concat(F.lit("mail:"), normalize_text(F.col("email_address"))),
    )
    device_identifiers = logins.select(
        F.col("device_id").alias("source"), F.explode(identifiers).alias("name")
    )
    # Link each device to the lowest device ID per identifier to avoid enumerating all pairs.
    edges = with_group_aggregates(
        device_identifiers.dropna(), ["name"], target=F.min("source")
    )
    components = with_group_aggregates(
        connected_components(edges),
        ["component"],
        visitor_id=F.min("node"),
        devices=F.count("*"),
    )
    return (
        logins.select("device_id")
        .distinct()
        .join(components.withColumnRenamed("node", "device_id"), "device_id", "left")
        .select(
            "device_id",
            F.coalesce("visitor_id", "device_id").alias("visitor_id"),
            F.coalesce("devices", F.lit(1)).alias("devices"),
        )
    )
