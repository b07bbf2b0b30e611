"""Streaming sessionization and view-to-cart matching.

A watermark would make results depend on micro-batch boundaries, and Spark's session windows and
stream-stream joins send all of a device's events to one task. These jobs instead keep
pre-aggregated state in tables, so results are independent of arrival order.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.clock import DAY, HOUR, epoch_to_date, period_index, utc_date
from footfall.functions.text import is_non_empty
from footfall.operators.decode import decode
from footfall.operators.joins import join_salted, join_summary
from footfall.operators.sessions import (
    CART,
    SESSION_GAP_SECONDS,
    VIEW,
    count_matching,
    is_event_type,
    merge_stretches,
    sessionize,
)
from footfall.schema import POSITION_FIELDS, TableSpec
from footfall.session import cached, run_concurrently
from footfall.sources.tables import Table, UpsertTable
from footfall.streaming.job import BatchId, StreamJob

MAX_CLOCK_SKEW = HOUR
LOOKBACK_SECONDS = 1_800

_DEVICE_PRODUCT_FIELDS = {"device_id": "string", "product_id": "string"}
_DEVICE_PRODUCT_TIME_FIELDS = {**_DEVICE_PRODUCT_FIELDS, "time_stamp": "bigint"}

SESSIONS = TableSpec(
    "sessions",
    {
        "device_id": "string",
        **dict.fromkeys(["start_ts", "end_ts", "events", "product_views"], "bigint"),
    },
    key=("device_id", "start_ts"),
)
UNTIMELY = TableSpec(
    "untimely",
    {
        **POSITION_FIELDS,
        "appended_at": "timestamp",
        "time_stamp": "bigint",
        "payload": "binary",
    },
    key=tuple(POSITION_FIELDS),
)
VIEW_COUNTS = TableSpec(
    "view_counts", {**_DEVICE_PRODUCT_TIME_FIELDS, "views": "bigint"}
)
CARTS = TableSpec(
    "carts",
    {**POSITION_FIELDS, **_DEVICE_PRODUCT_TIME_FIELDS},
    key=tuple(POSITION_FIELDS),
)
CART_MATCHES = TableSpec(
    "cart_matches",
    {
        **POSITION_FIELDS,
        **_DEVICE_PRODUCT_TIME_FIELDS,
        "views": "bigint",
        "seconds_to_cart": "bigint",
    },
    key=tuple(POSITION_FIELDS),
)


def is_timely() -> Column:
    """Return whether event time and arrival time differ by at most an hour. Never null."""
    arrival_ts = F.unix_seconds("appended_at")
    bounds = arrival_ts - MAX_CLOCK_SKEW, arrival_ts + MAX_CLOCK_SKEW
    return F.col("time_stamp").between(*bounds).eqNullSafe(True)


class LiveSessions(StreamJob):
    """Sessionizes on-time events and routes other records to the ``untimely`` side table.

    Each batch writes its own sessions, split at midnight. The table merges adjacent sessions within
    a day, so an out-of-order event can bridge two sessions. Compacted days are read without
    merging, and only sessions near midnight are merged across days.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._measures = {
            "events": count_matching(F.lit(True)),
            "product_views": count_matching(is_event_type(VIEW)),
        }
        merge_sessions = partial(self._day_by_day, merge_stretches, "start_ts")
        self.sessions = Table(
            spark, root, SESSIONS, merge_sessions, day=utc_date(F.col("start_ts"))
        )
        self.untimely = Table(spark, root, UNTIMELY)

    def transform(self, records: DataFrame) -> DataFrame:
        events = decode(records, ("device_id", "time_stamp", "collection"))
        return events.withColumn(
            "payload", F.when(~is_timely(), F.col("payload"))
        ).select(*UNTIMELY.columns, "device_id", "collection")

    def write_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df) as events:
            valid_events = events.filter(is_timely() & is_non_empty(F.col("device_id")))
            self.untimely.append(events.filter(~is_timely()), batch_id.label)
            self.sessions.append(
                self._day_by_day(sessionize, "time_stamp", valid_events), batch_id.label
            )

    def result(self) -> DataFrame:
        sessions = self.sessions.read()
        gap_seconds = SESSION_GAP_SECONDS
        padded_start = F.col("start_ts") - gap_seconds
        padded_end = F.col("end_ts") + gap_seconds
        is_within_day = period_index(padded_start, DAY) == period_index(padded_end, DAY)
        boundary_sessions = merge_stretches(
            sessions.filter(~is_within_day), **self._measures
        )
        return sessions.filter(is_within_day).union(
            boundary_sessions.select(*SESSIONS.columns)
        )

    def _day_by_day(
        self, build_sessions: Callable[..., DataFrame], time_col: str, df: DataFrame
    ) -> DataFrame:
        """Build sessions per device and day, using a temporary composite key as ``device_id``."""
        device_day_key = F.struct("device_id", period_index(F.col(time_col), DAY))
        sessions = build_sessions(
            df.withColumn("device_id", device_day_key), **self._measures
        )
        return sessions.withColumn("device_id", F.col("device_id.device_id"))


class ViewToCart(StreamJob):
    """Matches each on-time cart event to recent views of the same product on the same device.

    A batch recomputes only the cart events it can affect, based on its devices, products and time
    range. The tables are partitioned by day, so only the relevant partitions are read.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        event_date = utc_date(F.col("time_stamp"))
        self.views = Table(spark, root, VIEW_COUNTS, day=event_date)
        self.carts = Table(spark, root, CARTS, day=event_date)
        self.matches = UpsertTable(spark, root, CART_MATCHES, event_date)

    def transform(self, records: DataFrame) -> DataFrame:
        return (
            decode(records, (*_DEVICE_PRODUCT_TIME_FIELDS, "collection"))
            .filter(is_timely() & (is_event_type(VIEW) | is_event_type(CART)))
            .filter(
                is_non_empty(F.col("device_id")) & is_non_empty(F.col("product_id"))
            )
            .select(*CARTS.columns, "collection")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df) as events:
            min_ts, max_ts = events.agg(
                F.min("time_stamp"), F.max("time_stamp")
            ).first()
            if min_ts is None:
                return
            views = (
                events.filter(is_event_type(VIEW))
                .groupBy(*_DEVICE_PRODUCT_TIME_FIELDS)
                .agg(F.count("*").alias("views"))
            )
            run_concurrently(
                self.spark,
                partial(self.views.append, views, batch_id.label),
                partial(
                    self.carts.append,
                    events.filter(is_event_type(CART)),
                    batch_id.label,
                ),
            )
            views = _read_time_range(
                self.views, min_ts - LOOKBACK_SECONDS, max_ts + LOOKBACK_SECONDS
            )
            carts = _read_time_range(self.carts, min_ts, max_ts + LOOKBACK_SECONDS)
            batch_keys = events.select(*_DEVICE_PRODUCT_FIELDS).distinct()
            affected_carts = join_summary(
                carts, batch_keys, list(_DEVICE_PRODUCT_FIELDS), "left_semi"
            )
            self.matches.append(match_carts(affected_carts, views), batch_id.label)

    def result(self) -> DataFrame:
        return self.matches.read().drop("time_stamp")


def _read_time_range(table: Table, start_ts: int, end_ts: int) -> DataFrame:
    df = table.read_days(epoch_to_date(start_ts), epoch_to_date(end_ts))
    return df.filter(F.col("time_stamp").between(start_ts, end_ts)).select(
        *table.spec.columns
    )


def match_carts(carts: DataFrame, view_counts: DataFrame) -> DataFrame:
    """Add each cart event's lookback ``views`` count and ``seconds_to_cart`` since the first view.

    To avoid a range join, time is split into buckets the length of the lookback. A cart event's
    lookback covers its own bucket up to its second, and the previous bucket from the same second
    onward. Both are running totals over at most one row per second.
    """
    time_stamp = F.col("time_stamp")
    views = F.col("views")
    bucket = period_index(time_stamp, LOOKBACK_SECONDS) + F.zeroifnull("slots_on")
    second_in_bucket = F.pmod(time_stamp, F.lit(LOOKBACK_SECONDS))
    is_current_bucket = F.col("slots_on") == 0
    is_previous_bucket = F.col("slots_on") == 1
    per_second_stats = (
        view_counts.withColumn("slots_on", F.explode(F.lit([0, 1])))
        .unionByName(
            carts.select(*_DEVICE_PRODUCT_TIME_FIELDS), allowMissingColumns=True
        )
        .groupBy(
            *_DEVICE_PRODUCT_FIELDS,
            bucket.alias("slot"),
            second_in_bucket.alias("second"),
        )
        .agg(
            F.sum(F.when(is_current_bucket, views)).alias("own_views"),
            F.min(F.when(is_current_bucket, time_stamp)).alias("own_ts"),
            F.sum(F.when(is_previous_bucket, views)).alias("previous_views"),
            F.min(F.when(is_previous_bucket, time_stamp)).alias("previous_ts"),
            F.min(F.when(F.col("slots_on").isNull(), time_stamp)).alias("cart_ts"),
        )
    )
    bucket_window = Window.partitionBy(*_DEVICE_PRODUCT_FIELDS, "slot")
    asc_window = bucket_window.orderBy("second")
    desc_window = bucket_window.orderBy(F.desc("second"))
    running_totals = F.sum("own_views").over(asc_window), F.sum("previous_views").over(
        desc_window
    )
    first_view_ts = F.least(
        F.min("own_ts").over(asc_window), F.min("previous_ts").over(desc_window)
    )
    matches = per_second_stats.select(
        *_DEVICE_PRODUCT_FIELDS,
        F.col("cart_ts").alias("time_stamp"),
        sum(map(F.zeroifnull, running_totals)).alias("views"),
        (F.col("cart_ts") - first_view_ts).alias("seconds_to_cart"),
    )
    return join_salted(
        carts, matches, list(_DEVICE_PRODUCT_TIME_FIELDS), "record_offset"
    )
