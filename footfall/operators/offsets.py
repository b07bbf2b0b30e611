"""Consumer positions and offset ranges for a topic.

As in Spark's offset log, these have one entry per partition and are stored as plain values.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import epoch_seconds
from footfall.functions.rules import any_of
from footfall.schema import PARTITION_COLUMNS
from footfall.session import create_small_dataframe

MAX_PUSHED_RANGES = 128

RANGE_COLUMNS = {
    "topic": "string",
    "partition_no": "bigint",
    "first_offset": "bigint",
    "next_offset": "bigint",
}

_LOWEST_OFFSET = -(2**63)

# Maps (topic, partition) to the first unread offset.
Positions = Mapping[tuple[str, int], int]
DateOrDatetime = date | datetime


class OffsetRange(NamedTuple):
    """A partition's offsets from ``first_offset`` (inclusive) to ``next_offset`` (exclusive)."""

    topic: str
    partition_no: int
    first_offset: int
    next_offset: int

    @property
    def partition(self) -> tuple[str, int]:
        """The key of this range in :data:`Positions`."""
        return self.topic, self.partition_no

    @property
    def length(self) -> int:
        """The number of offsets in the range, which may exceed the number of records."""
        return self.next_offset - self.first_offset


def get_latest_positions(commits: DataFrame) -> DataFrame:
    """Return the last committed ``next_offset`` per group and partition, even if lower or null."""
    return commits.groupBy("group_name", *PARTITION_COLUMNS).agg(
        F.max_by("next_offset", "commit_id").alias("next_offset")
    )


def get_committed_positions(commits: DataFrame, group: str) -> Positions:
    """Return a consumer group's committed positions, excluding any reset to null."""
    latest = get_latest_positions(commits.filter(F.col("group_name") == group)).dropna()
    return {(row.topic, row.partition_no): row.next_offset for row in latest.collect()}


def get_end_positions(ranges: Iterable[OffsetRange]) -> Positions:
    """Return a consumer's positions after reading the given ranges."""
    return {offset_range.partition: offset_range.next_offset for offset_range in ranges}


def get_unread_ranges(
    ranges: Iterable[OffsetRange], positions: Positions
) -> list[OffsetRange]:
    """Trim the ranges to offsets at or after ``positions``, dropping empty ranges."""
    unread = []
    for offset_range in ranges:
        start_offset = max(
            offset_range.first_offset,
            positions.get(offset_range.partition, _LOWEST_OFFSET),
        )
        if start_offset < offset_range.next_offset:
            unread.append(offset_range._replace(first_offset=start_offset))
    return unread


def find_offset_ranges(
    records: DataFrame,
    start: DateOrDatetime | None = None,
    end: DateOrDatetime | None = None,
) -> list[OffsetRange]:
    """Return each partition's offset range from ``start`` (inclusive) to ``end`` (exclusive).

    Each bound resolves to the first record appended at or after that time. If ``end`` is omitted
    or has no such record, the range extends to the end of the partition.
    """
    offset = F.col("record_offset")

    def get_offset_for_time(timestamp: DateOrDatetime) -> Column:
        is_at_or_after = F.col("appended_at") >= F.timestamp_seconds(
            F.lit(epoch_seconds(timestamp))
        )
        return F.min(F.when(is_at_or_after, offset))

    bounds = records.groupBy(*PARTITION_COLUMNS).agg(
        get_offset_for_time(start) if start else F.min(offset),
        F.coalesce(get_offset_for_time(end) if end else F.lit(None), F.max(offset) + 1),
    )
    ranges = (OffsetRange(*row) for row in bounds.collect() if None not in row[2:])
    return sorted(offset_range for offset_range in ranges if offset_range.length > 0)


def filter_by_offset_ranges(
    records: DataFrame,
    ranges: Sequence[OffsetRange],
    max_pushed_ranges: int = MAX_PUSHED_RANGES,
) -> DataFrame:
    """Return the records within the given ranges. Expects at most one range per partition.

    Predicate pushdown lets the scan skip payloads outside the ranges. Up to ``max_pushed_ranges``
    ranges are pushed down individually; beyond that, only the minimum and maximum offsets are.
    """
    if len(ranges) > max_pushed_ranges:
        start = min(offset_range.first_offset for offset_range in ranges)
        end = max(get_end_positions(ranges).values())
        records = records.filter(F.col("record_offset").between(start, end - 1))
    return _apply_range_filter(records, ranges, max_pushed_ranges, keep=True)


def filter_unread_records(records: DataFrame, positions: Positions) -> DataFrame:
    """Return records at or after their partition's position, or all if it has no position."""
    return _apply_range_filter(
        records, _get_consumed_ranges(positions), MAX_PUSHED_RANGES, keep=False
    )


def filter_consumed_records(records: DataFrame, positions: Positions) -> DataFrame:
    """Return records before their partition's position."""
    return filter_by_offset_ranges(records, _get_consumed_ranges(positions))


def _get_consumed_ranges(positions: Positions) -> list[OffsetRange]:
    return [
        OffsetRange(*partition, _LOWEST_OFFSET, end)
        for partition, end in positions.items()
    ]


def _apply_range_filter(
    records: DataFrame,
    ranges: Sequence[OffsetRange],
    max_pushed_ranges: int,
    keep: bool,
) -> DataFrame:
    def is_in_range(offset_range: OffsetRange | DataFrame) -> Column:
        return (
            (records["topic"] == offset_range.topic)
            & (records["partition_no"] == offset_range.partition_no)
            & (records["record_offset"] >= offset_range.first_offset)
            & (records["record_offset"] < offset_range.next_offset)
        )

    if len(ranges) <= max_pushed_ranges:
        in_any_range = any_of([is_in_range(offset_range) for offset_range in ranges])
        return records.filter(in_any_range if keep else ~in_any_range)
    range_table = F.broadcast(
        create_small_dataframe(records.sparkSession, ranges, RANGE_COLUMNS)
    )
    return records.join(
        range_table, is_in_range(range_table), "left_semi" if keep else "left_anti"
    )
