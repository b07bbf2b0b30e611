"""Topic health metrics: throughput, offset gaps, consumer lag and message quality.

A topic has only a few partitions, each far too large for a single task, so computations that
depend on offset order are split into chunks of offsets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import json
from footfall.functions.clock import (
    HOUR,
    epoch_seconds,
    is_plausible_epoch,
    period_index,
)
from footfall.functions.rules import violated_rules
from footfall.operators.decode import decode
from footfall.operators.joins import lookup, with_group_aggregates
from footfall.operators.offsets import DateOrDatetime, get_latest_positions
from footfall.operators.ordered import CHUNK, chunk_by_counter, running_max, with_lag
from footfall.operators.validate import VALIDATED_FIELDS, validity_counts
from footfall.schema import EVENT_FIELDS, PARTITION_COLUMNS, POSITION_FIELDS
from footfall.sources.workspace import materialize


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag for every partition of the topics it reads.

    Chunks after the committed offset are counted from per-chunk aggregates. Only the chunk
    containing that offset is checked row by row, so extra groups add little cost. The latest
    offsets are materialized first because the optimizer would otherwise estimate them to be as
    large as the commit log.
    """
    consumer_keys = ["group_name", *PARTITION_COLUMNS]
    offset = F.col("record_offset")
    committed = F.col("committed_offset")
    chunked = chunk_by_counter(
        records.select(*POSITION_FIELDS, "appended_at"), "record_offset"
    )
    latest_offsets = materialize(
        get_latest_positions(commits).toDF(*consumer_keys, "committed_offset")
    )
    chunked_offsets = chunk_by_counter(latest_offsets, "committed_offset")
    is_unread_chunk = committed.isNull() | (F.col(CHUNK) > F.col("position_chunk"))
    partition_stats = (
        chunked.groupBy(*PARTITION_COLUMNS, CHUNK)
        .agg(
            F.count("*").alias("records"),
            F.min(offset).alias("lowest"),
            F.max(offset).alias("highest"),
            F.min("appended_at").alias("oldest"),
        )
        .transform(
            lookup,
            latest_offsets.select("group_name", "topic").distinct(),
            ["topic"],
            "inner",
        )
        .transform(
            lookup,
            chunked_offsets.withColumnRenamed(CHUNK, "position_chunk"),
            consumer_keys,
        )
        .groupBy(*consumer_keys, committed)
        .agg(
            F.min("lowest").alias("lowest"),
            (F.max("highest") + 1).alias("end_offset"),
            F.sum(F.when(is_unread_chunk, F.col("records"))).alias("later_records"),
            F.min(F.when(is_unread_chunk, F.col("oldest"))).alias("later_oldest"),
        )
    )
    current_chunk_stats = (
        lookup(chunked, chunked_offsets, [*PARTITION_COLUMNS, CHUNK], "inner")
        .filter(offset >= committed)
        .groupBy(*consumer_keys)
        .agg(
            F.count("*").alias("own_records"), F.min("appended_at").alias("own_oldest")
        )
    )
    lag = F.col("end_offset") - F.greatest(committed, "lowest")
    return partition_stats.join(current_chunk_stats, consumer_keys, "left").select(
        *consumer_keys,
        committed,
        "end_offset",
        F.greatest(lag, F.lit(0)).alias("offset_lag"),
        (F.zeroifnull("own_records") + F.zeroifnull("later_records")).alias(
            "pending_records"
        ),
        F.least("own_oldest", "later_oldest").alias("oldest_pending_at"),
    )


def find_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Find commits that rewound or cleared an offset, causing records to be reprocessed."""
    consumer_keys = ["group_name", *PARTITION_COLUMNS]
    previous_offset = F.col("previous_offset")
    next_offset = F.col("next_offset")
    return (
        with_lag(
            commits, "previous_offset", "next_offset", F.col("commit_id"), consumer_keys
        )
        .filter(
            previous_offset.isNotNull()
            & (next_offset.isNull() | (next_offset < previous_offset))
        )
        .select(
            *consumer_keys, "commit_id", "committed_at", previous_offset, next_offset
        )
        .withColumn("offsets_back", previous_offset - next_offset)
    )


def hourly_flow(
    records: DataFrame, stall_hours: int = 2, as_of: DateOrDatetime | None = None
) -> DataFrame:
    """Compute hourly throughput per partition and the idle hours after each active hour.

    Idle hours are counted up to the topic's last active hour or the last full hour before
    ``as_of``, whichever is later. Detecting a stall across all partitions requires ``as_of``.
    """
    hour = F.col("hour_no")
    last_hour = F.greatest(
        F.max(hour), F.lit(epoch_seconds(as_of) // HOUR - 1 if as_of else None)
    )
    hourly_stats = records.groupBy(
        *PARTITION_COLUMNS,
        period_index(F.unix_seconds("appended_at"), HOUR).alias("hour_no"),
    ).agg(
        F.count("*").alias("records"),
        F.zeroifnull(F.sum(F.length("payload"))).alias("payload_bytes"),
    )
    next_hour = F.lead(hour).over(Window.partitionBy(*PARTITION_COLUMNS).orderBy(hour))
    return (
        with_group_aggregates(materialize(hourly_stats), ["topic"], last_hour=last_hour)
        .select(
            *PARTITION_COLUMNS,
            F.timestamp_seconds(hour * HOUR).alias("hour_start"),
            "records",
            "payload_bytes",
            (F.coalesce(next_hour - 1, "last_hour") - hour).alias("silent_hours"),
        )
        .withColumn("stalled", F.col("silent_hours") >= stall_hours)
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between each partition's first and last record."""

    def find_gaps(offset_ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
        first_missing = (
            F.lag("last").over(Window.partitionBy(*keys).orderBy("first")) + 1
        )
        return offset_ranges.select(
            *PARTITION_COLUMNS,
            first_missing.alias("first_missing"),
            (F.col("first") - 1).alias("last_missing"),
            (F.col("first") - first_missing).alias("missing_records"),
            F.col("appended_at").alias("resumed_at"),
        ).filter(F.col("missing_records") > 0)

    offset = F.col("record_offset")
    chunked = chunk_by_counter(records, "record_offset")
    record_ranges = chunked.withColumns({"first": offset, "last": offset})
    chunk_ranges = chunked.groupBy(*PARTITION_COLUMNS, CHUNK).agg(
        F.min(offset).alias("first"),
        F.max(offset).alias("last"),
        F.min_by("appended_at", offset).alias("appended_at"),
    )
    return find_gaps(record_ranges, [*PARTITION_COLUMNS, CHUNK]).union(
        find_gaps(chunk_ranges, PARTITION_COLUMNS)
    )


def count_late_events(
    records: DataFrame, allowed_seconds: Sequence[int] = (60, 600, 3_600, 86_400)
) -> DataFrame:
    """Count late events per partition for each allowed lateness threshold.

    Lateness is measured against the maximum event time seen so far in the partition.
    """
    event_time = F.col("time_stamp")
    lateness = F.col("newest") - F.col("time_stamp")
    events = decode(records, ["time_stamp"]).filter(is_plausible_epoch(event_time))
    chunked = chunk_by_counter(
        materialize(events.select(*POSITION_FIELDS, event_time)), "record_offset"
    )
    late_counts = [
        F.struct(
            F.lit(threshold).alias("allowed_seconds"),
            F.count_if(lateness > threshold).alias("late"),
        )
        for threshold in allowed_seconds
    ]
    return (
        running_max(chunked, "newest", event_time, ["record_offset"], PARTITION_COLUMNS)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("records"),
            F.max(lateness).alias("max_lateness"),
            F.array(*late_counts).alias("waits"),
        )
        .select("*", F.inline("waits"))
        .select(
            *PARTITION_COLUMNS, "allowed_seconds", "records", "late", "max_lateness"
        )
    )


def release_health(records: DataFrame) -> DataFrame:
    """Summarize well-formed records, rule violations and arrival times per tracker release."""
    return (
        decode(records, ("api_version", *VALIDATED_FIELDS))
        .filter(~F.col("malformed"))
        .groupBy("api_version")
        .agg(
            *validity_counts(),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
    )


def find_conflicting_duplicates(records: DataFrame) -> DataFrame:
    """Find duplicate IDs with conflicting values, listing ``changed_fields`` alphabetically.

    A field conflicts if its min and max 64-bit hashes differ, which avoids pairwise comparisons.
    """

    def has_conflict(name: str) -> Column:
        value = F.to_json(name) if name == "option" else F.col(name)
        digest = F.xxhash64(value.isNull(), value)
        return F.min(digest) != F.max(digest)

    conflict_checks = {
        name: has_conflict(name) for name in sorted(EVENT_FIELDS) if name != "_id"
    }
    return (
        decode(records)
        .filter(F.col("_id").isNotNull())
        .groupBy("_id")
        .agg(
            F.count("*").alias("messages"),
            violated_rules(conflict_checks).alias("changed_fields"),
        )
        .filter(F.size("changed_fields") > 0)
    )


def schema_drift(records: DataFrame) -> DataFrame:
    """Report record counts and first and last arrival times per top-level field and JSON type."""
    marked_json = json.mark_strings(json.decode_utf8(F.col("payload")))
    return (
        records.select(
            "appended_at", json.parse(marked_json, json.STRING_MAP_TYPE).alias("parsed")
        )
        .select("appended_at", json.parsed_object(F.col("parsed")).alias("fields"))
        .select("appended_at", _last_entries(F.col("fields")).alias("entries"))
        .select("appended_at", F.inline_outer("entries"))
        .groupBy("key", json.infer_marked_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("records"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
        .filter(F.col("key").isNotNull())
        .withColumn("key", json.unmark_string(F.col("key")))
        .withColumnRenamed("key", "field")
        .withColumn("declared", F.col("field").isin(*EVENT_FIELDS))
    )


def _last_entries(fields: Column) -> Column:
    """Return a parsed object's entries, keeping only the last occurrence of each key."""
    keys = F.map_keys(fields)
    entries = F.map_entries(fields)
    deduplicated = F.filter(
        entries,
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, F.size(keys)), entry.key
        ),
    )
    has_unique_keys = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.when(has_unique_keys, entries).otherwise(deduplicated)
