"""Produce to, relay and monitor the topic."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics import documents, topic_health
from footfall.operators.decode import encode_documents, parse_documents
from footfall.operators.offsets import get_committed_positions, get_unread_ranges
from footfall.plans.inputs import Inputs
from footfall.schema import MESSAGES, POSITION_FIELDS
from footfall.sizing import spread
from footfall.sources.tables import Table, store
from footfall.sources.topics import LiveTopic, open_topic
from footfall.sources.workspace import new_folder
from footfall.streaming.relay import Relay
from footfall.warehouse.incremental import plan_batches

SOURCE_SETTING = "spark.footfall.source"


def document_export(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    export_name: str = "export",
) -> DataFrame:
    """Export the collection to the topic as one unkeyed JSON message per document.

    Exports are atomic and idempotent per ``export_name``. Returns the stored messages with their
    payloads parsed back into fields. ``python -m footfall export`` sends the same messages to
    Kafka.
    """
    messages = Table(spark, folder or new_folder(spark, "export"), MESSAGES)
    messages.append(
        encode_documents(spread(Inputs(spark, data_dir).documents, "_id")), export_name
    )
    return parse_documents(messages.read())


def document_pages(
    spark: SparkSession, data_dir: str, page_size: int = 1_000
) -> DataFrame:
    """Split an export into key ranges that can run in parallel or be retried independently.

    Returns consecutive id ranges of ``page_size`` documents. Unlike skip/limit pagination, the
    ranges never overlap or miss a document.
    """
    return documents.key_ranges(Inputs(spark, data_dir).documents, page_size)


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that an export delivered each document exactly once.

    Returns every id in the collection or the topic with its message count, distinct payload count
    and status: ``missing``, ``once``, ``repeated`` or ``topic_only``.
    """
    inputs = Inputs(spark, data_dir)
    return documents.reconcile(inputs.documents, inputs.messages)


def topic_relay(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_size: int | None = None,
    group: str = "relay",
    target_topic: str = "airflow",
) -> DataFrame:
    """Forward a consumer group's unread records to another topic in batches of ``batch_size``.

    Payloads are forwarded unchanged, null payloads are skipped, and offsets are committed only
    after the messages are written. Returns the forwarded messages with their source offsets.
    """
    inputs = Inputs(spark, data_dir)
    relay = Relay(spark, folder or new_folder(spark, "relay"), target_topic)
    relay.start_from(get_committed_positions(inputs.commits, group))
    return relay.catch_up(inputs.topic, batch_size)


def bounded_pull(
    spark: SparkSession,
    data_dir: str,
    start: date | datetime = date(2020, 12, 1),
    end: date | datetime = date(2020, 12, 8),
    source: str | None = None,
) -> DataFrame:
    """Fetch the raw messages in a time range, for example to investigate an incident.

    As with Kafka's offset lookup by timestamp, each partition is read from its first offset at or
    after ``start`` up to its first at or after ``end``, regardless of the timestamps in between.
    Null payloads are dropped. ``source``, which defaults to ``spark.footfall.source``, can point to
    a topic outside ``data_dir``.
    """
    topic = _resolve_topic(spark, data_dir, source)
    records = topic.read(spark, topic.ranges(spark, start, end))
    return records.filter(F.col("payload").isNotNull()).select(
        *POSITION_FIELDS, "appended_at", "payload"
    )


def backlog_batch_plan(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    group: str = "loader",
    batch_size: int = 1_000,
    source: str | None = None,
) -> DataFrame:
    """Split a consumer group's backlog into batches of ``batch_size`` offsets.

    Returns the stored plan: one offset range per batch and partition, with record and byte counts.
    The topic is resolved as in :func:`bounded_pull`. Only unread offsets are fetched, and the
    group's committed offsets are unchanged.
    """
    topic = _resolve_topic(spark, data_dir, source)
    positions = get_committed_positions(Inputs(spark, data_dir).commits, group)
    plan = plan_batches(
        spark, topic, get_unread_ranges(topic.ranges(spark), positions), batch_size
    )
    return store(plan, folder or new_folder(spark, "backlog"), "batch_plan")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag of the topic's consumer groups.

    Returns one row per group and partition with its last committed offset, its lag in offsets and
    records, and the timestamp of the oldest unread record.
    """
    inputs = Inputs(spark, data_dir)
    return topic_health.consumer_lag(inputs.records, inputs.commits)


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset commits that caused a consumer group to reprocess records.

    Returns each commit that rewound an offset (by ``offsets_back``) or deleted it.
    """
    return topic_health.find_offset_rewinds(Inputs(spark, data_dir).commits)


def topic_flow_monitor(
    spark: SparkSession, data_dir: str, stall_hours: int = 2
) -> DataFrame:
    """Detect partitions that stop receiving data.

    Returns record and byte counts per partition and hour, and the ``silent_hours`` that follow. An
    hour followed by at least ``stall_hours`` idle hours is flagged as ``stalled``.
    """
    return topic_health.hourly_flow(Inputs(spark, data_dir).records, stall_hours)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps to detect data loss, since the load silently skips missing offsets.

    Returns each range of missing offsets, its length, and the timestamp of the next record.
    """
    return topic_health.offset_gaps(Inputs(spark, data_dir).records)


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late events to help choose a watermark delay.

    Lateness is measured against the maximum preceding event time in the partition. Returns, per
    partition, how many events a watermark of a minute, ten minutes, an hour or a day would drop.
    """
    return topic_health.count_late_events(Inputs(spark, data_dir).messages)


def resend_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether duplicate messages are identical before deduplicating them.

    Returns the event ids with conflicting duplicates, and the fields that differ.
    """
    return topic_health.find_conflicting_duplicates(Inputs(spark, data_dir).messages)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect tracker schema drift that decoding would hide, such as renamed or retyped fields.

    Returns one row per top-level field and JSON type with its record count, when it was first and
    last seen, and whether it is ``declared`` in the event schema.
    """
    return topic_health.schema_drift(Inputs(spark, data_dir).messages)


def _resolve_topic(spark: SparkSession, data_dir: str, source: str | None) -> LiveTopic:
    source = source or spark.conf.get(SOURCE_SETTING, None)
    return open_topic(spark, source) if source else Inputs(spark, data_dir).topic
