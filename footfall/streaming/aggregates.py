"""Running aggregates over a topic.

These jobs set no watermark, because events can arrive days late and must still be counted. Partial
aggregation before the shuffle reduces a hot product or device key to a few rows for the state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import hour_start, is_plausible_epoch
from footfall.operators.decode import decode
from footfall.operators.enrich import with_agent_families
from footfall.operators.ordered import top_n_per_group
from footfall.operators.sessions import (
    CART,
    PURCHASE,
    VIEW,
    is_event_type,
    filter_trackable_events,
)
from footfall.operators.validate import (
    RULE_COUNTS,
    VALIDATED_FIELDS,
    filter_valid_events,
    validity_counts,
)
from footfall.schema import TableSpec
from footfall.sources.tables import Table, UpsertTable
from footfall.streaming.job import LARGE_STATE_SETTINGS, BatchId, StreamJob


class RunningAggregate(StreamJob):
    """A job that upserts each batch's updated groups into the table declared by ``spec``."""

    output_mode = "update"
    spec: TableSpec

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.table = UpsertTable(spark, root, self.spec)

    def write_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        if not self.table.append(batch_df, batch_id.label):
            # The replayed batch is already written, but Spark must compute it to update its state.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.table.read()


class RunningCounts(RunningAggregate):
    """Counts valid events as views per browser and operating system."""

    spec = TableSpec(
        "running_counts",
        {
            "browser_name": "string",
            "os_name": "string",
            "total_view": "bigint",
            "last_local_time": "timestamp",
        },
        key=("browser_name", "os_name"),
    )

    def transform(self, records: DataFrame) -> DataFrame:
        events = filter_valid_events(decode(records, (*VALIDATED_FIELDS, "user_agent")))
        return (
            with_agent_families(events)
            .groupBy(*self.spec.key)
            .agg(
                F.count("*").alias("total_view"),
                F.max("local_time").alias("last_local_time"),
            )
        )


class TrendingProducts(RunningAggregate):
    """Counts product views per sliding window and ranks the ``top`` products in each window."""

    state_settings = LARGE_STATE_SETTINGS
    spec = TableSpec(
        "window_views",
        {"window_start": "timestamp", "product_id": "string", "views": "bigint"},
        key=("window_start", "product_id"),
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        top_n: int = 5,
        window_hours: int = 24,
        slide_hours: int = 6,
    ) -> None:
        super().__init__(spark, root)
        self.top = top_n
        self.hours = window_hours
        self.every_hours = slide_hours

    def transform(self, records: DataFrame) -> DataFrame:
        # Null out implausible timestamps, since the window may convert them before any filter runs.
        event_ts = F.when(is_plausible_epoch(F.col("time_stamp")), F.col("time_stamp"))
        window = F.window(
            "viewed_at", f"{self.hours} hours", f"{self.every_hours} hours"
        )
        return (
            decode(records, ("collection", "product_id", "time_stamp"))
            .filter(is_event_type(VIEW))
            .select("product_id", F.timestamp_seconds(event_ts).alias("viewed_at"))
            .dropna()
            .groupBy(window["start"].alias("window_start"), "product_id")
            .agg(F.count("*").alias("views"))
        )

    def result(self) -> DataFrame:
        order_by = [F.desc("views"), "product_id"]
        ranked = top_n_per_group(
            self.table.read(), ["window_start"], order_by, self.top
        )
        return ranked.select("window_start", "place", "product_id", "views")


class DeviceState(RunningAggregate):
    """Tracks each device's activity, latest product and open-cart status by event time."""

    state_settings = LARGE_STATE_SETTINGS
    spec = TableSpec(
        "device_state",
        {
            "device_id": "string",
            "events": "bigint",
            "first_ts": "bigint",
            "last_ts": "bigint",
            "last_product_id": "string",
            "open_cart": "boolean",
        },
        key=("device_id",),
    )

    def transform(self, records: DataFrame) -> DataFrame:
        time_stamp = F.col("time_stamp")
        product_id = F.col("product_id")
        last_product = F.max(
            F.when(product_id.isNotNull(), F.struct(time_stamp, product_id))
        )
        last_cart_ts, last_purchase_ts = (
            F.zeroifnull(F.max(F.when(is_event_type(event_type), time_stamp)))
            for event_type in (CART, PURCHASE)
        )
        events = decode(
            records, ("device_id", "time_stamp", "collection", "product_id")
        )
        return (
            filter_trackable_events(events)
            .groupBy("device_id")
            .agg(
                F.count("*").alias("events"),
                F.min(time_stamp).alias("first_ts"),
                F.max(time_stamp).alias("last_ts"),
                last_product["product_id"].alias("last_product_id"),
                (last_cart_ts > last_purchase_ts).alias("open_cart"),
            )
        )


class RejectAlerts(RunningAggregate):
    """Counts invalid events per arrival hour. ``alerts`` holds the hours currently in alert."""

    spec = TableSpec(
        "hourly_rejects",
        {
            "hour_start": "timestamp",
            **dict.fromkeys(["records", "invalid", *RULE_COUNTS], "bigint"),
        },
        key=("hour_start",),
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_records: int = 10,
        max_invalid_share: float = 0.5,
    ) -> None:
        super().__init__(spark, root)
        self.min_records = min_records
        self.max_invalid_share = max_invalid_share
        self.alerts = Table(
            spark, root, TableSpec("alerts", self.spec.columns, self.spec.key)
        )

    def transform(self, records: DataFrame) -> DataFrame:
        return (
            decode(records, VALIDATED_FIELDS)
            .groupBy(hour_start(F.unix_seconds("appended_at")).alias("hour_start"))
            .agg(*validity_counts())
        )

    def write_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        super().write_batch(batch_df, batch_id)
        self.alerts.replace(self.result().filter("alert"))

    def result(self) -> DataFrame:
        record_count = F.col("records")
        exceeds_threshold = F.col("invalid") > record_count * self.max_invalid_share
        return self.table.read().withColumn(
            "alert", (record_count >= self.min_records) & exceeds_threshold
        )
