"""Visitor analytics: sessions, conversion, campaign attribution and retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import clock
from footfall.functions.text import normalize_text
from footfall.operators import sessions
from footfall.operators.joins import join_salted
from footfall.operators.ordered import chunk_by_range, running_max
from footfall.operators.sessions import (
    CART,
    CHECKOUT,
    PURCHASE,
    VIEW,
    Measure,
    event_sort_key,
    is_event_type,
    sessionize,
    filter_trackable_events,
)
from footfall.sources.workspace import materialize

NO_CAMPAIGN = "false"

_SESSION_KEYS = ("device_id", "session_no")


def summarize_sessions(documents: DataFrame) -> DataFrame:
    """Summarize each session's event counts, purchase flag, store, and landing and exit pages."""
    measures = {
        "events": sessions.count_matching(F.lit(True)),
        "product_views": sessions.count_matching(is_event_type(VIEW)),
        "purchased": sessions.any_matching(is_event_type(PURCHASE)),
    }
    return sessionize(
        filter_trackable_events(documents),
        **measures,
        first=sessions.first_of("store_id", "current_url"),
        last=sessions.last_of("current_url"),
    ).select(
        *_SESSION_KEYS,
        "start_ts",
        "end_ts",
        *measures,
        "first.store_id",
        F.col("first.current_url").alias("landing_url"),
        F.col("last.current_url").alias("exit_url"),
    )


def purchase_funnel(documents: DataFrame) -> DataFrame:
    """Count sessions per store that reach view, cart, checkout and purchase in that order.

    Two aggregations avoid sorting or collecting each session's events. The steps occur in order
    if and only if the first cart after the first view precedes the last checkout before the last
    purchase, so only those four events are needed.
    """
    events = filter_trackable_events(documents)
    slots = materialize(_slots_with_session_ends(events))
    sort_key = F.col("order")
    mid_funnel_events = events.filter(F.col("collection").isin(CART, CHECKOUT)).select(
        "device_id", sessions.slot(), "collection", event_sort_key().alias("order")
    )
    first_cart = F.min(
        F.when(is_event_type(CART) & (sort_key > F.col("first_view")), sort_key)
    )
    checkout = F.when(is_event_type(CHECKOUT), sort_key)
    funnel_progress = (
        join_salted(
            mid_funnel_events,
            slots.filter("has_middle_step"),
            ["device_id", "slot"],
            sort_key,
        )
        .groupBy(*_SESSION_KEYS, "store_id")
        .agg(
            first_cart.isNotNull().alias("carted"),
            (first_cart < F.max(checkout)).alias("checked_out"),
            (
                first_cart < F.max(F.when(sort_key < F.col("last_purchase"), checkout))
            ).alias("purchased"),
        )
    )
    session_starts = slots.filter("opens_session").select(
        "store_id",
        F.lit(True).alias("sessions"),
        F.col("first_view").isNotNull().alias("viewed"),
    )
    steps = ("sessions", "viewed", "carted", "checked_out", "purchased")
    return (
        session_starts.unionByName(funnel_progress, allowMissingColumns=True)
        .groupBy("store_id")
        .agg(*(F.count_if(step).alias(step) for step in steps))
        .withColumn("conversion", F.try_divide("purchased", "viewed"))
    )


def _slots_with_session_ends(events: DataFrame) -> DataFrame:
    """Return slots that start a session or contain a cart or checkout, with session aggregates."""
    slot_summaries = sessions.aggregate_by_slot(
        events,
        first=sessions.first_of("store_id"),
        first_view=Measure(F.min, F.when(is_event_type(VIEW), event_sort_key())),
        last_purchase=Measure(F.max, F.when(is_event_type(PURCHASE), event_sort_key())),
        has_middle_step=sessions.any_matching(F.col("collection").isin(CART, CHECKOUT)),
    )
    session_window = Window.partitionBy(*_SESSION_KEYS)
    return (
        sessions.number_sessions(slot_summaries)
        .select(
            *_SESSION_KEYS,
            "slot",
            "has_middle_step",
            (F.col("slot") == F.min("slot").over(session_window)).alias(
                "opens_session"
            ),
            F.min("first").over(session_window)["store_id"].alias("store_id"),
            F.min("first_view").over(session_window).alias("first_view"),
            F.max("last_purchase").over(session_window).alias("last_purchase"),
        )
        .filter(F.col("opens_session") | F.col("has_middle_step"))
    )


def recommendation_effect(documents: DataFrame) -> DataFrame:
    """Compute click and cart rates per store for sessions with and without recommendations.

    Sessions are classified by whether recommendations were shown at the start.
    """
    is_shown, is_hidden = (
        F.col("first.show_recommendation") == flag for flag in ("true", "false")
    )

    def compute_rate(outcome: str, condition: Column) -> Column:
        return F.avg(F.when(condition, F.col(outcome).cast("int")))

    return (
        sessionize(
            filter_trackable_events(documents),
            first=sessions.first_of("store_id", "show_recommendation"),
            clicked=sessions.any_matching(F.col("recommendation")),
            carted=sessions.any_matching(is_event_type(CART)),
        )
        .filter(is_shown | is_hidden)
        .groupBy(F.col("first.store_id").alias("store_id"))
        .agg(
            F.count_if(is_shown).alias("shown_sessions"),
            F.count_if(is_hidden).alias("hidden_sessions"),
            compute_rate("clicked", is_shown).alias("click_rate"),
            compute_rate("carted", is_shown).alias("shown_cart_rate"),
            compute_rate("carted", is_hidden).alias("hidden_cart_rate"),
        )
        .withColumn("cart_ratio", F.try_divide("shown_cart_rate", "hidden_cart_rate"))
    )


def last_touch_attribution(
    documents: DataFrame, look_back_seconds: int = clock.WEEK
) -> DataFrame:
    """Attribute each purchase to its device's last campaign touch within the lookback window."""
    utm_columns = {
        name: F.nullif(normalize_text(F.col(name)), F.lit(NO_CAMPAIGN))
        for name in ("utm_source", "utm_medium")
    }
    touches_and_purchases = (
        filter_trackable_events(documents)
        .filter((F.col("utm_source") != NO_CAMPAIGN) | is_event_type(PURCHASE))
        .withColumns({**utm_columns, "is_purchase": is_event_type(PURCHASE)})
        .select("device_id", "time_stamp", "_id", *utm_columns, "is_purchase")
    )
    order_by = ["time_stamp", "_id"]
    chunked = chunk_by_range(touches_and_purchases, ["device_id", *order_by])
    touch = F.when(F.col("utm_source").isNotNull(), event_sort_key(*utm_columns))
    touch_age = F.col("time_stamp") - F.col("touch.time_stamp")
    return (
        running_max(chunked, "touch", touch, order_by, ["device_id"])
        .filter("is_purchase")
        .withColumn("touch", F.when(touch_age <= look_back_seconds, F.col("touch")))
        .select(
            "_id",
            F.col("touch._id").alias("touch_id"),
            "touch.utm_source",
            "touch.utm_medium",
            touch_age.alias("seconds_since"),
        )
    )


def retention(documents: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of devices grouped by their first active week."""
    week = clock.week_start(clock.utc_date(F.col("time_stamp")))
    weeks_later = (F.datediff("week", "cohort_week") / clock.DAYS_PER_WEEK).cast("int")
    return (
        filter_trackable_events(documents)
        .select("device_id", week.alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("device_id")))
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("devices"))
        .withColumn(
            "cohort_size", F.max("devices").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("devices") / F.col("cohort_size"))
    )
