"""Track the topic offsets loaded into a table, stored in the same commit as the rows.

The next writer, whether a stream, a scheduled pull or a restore, resumes from those offsets. Load
modes can therefore be mixed, and any of them can finish another's partial load. This relies on the
log's ordering guarantee: a partition never gains a record below an offset it has already exposed.
"""

from pyspark.sql import DataFrame

from footfall.operators.offsets import Positions, filter_unread_records
from footfall.sources.tables import CommitMetadata, Table


class Bookmark:
    """One writer's view of a table's committed offsets.

    A ``stream`` tracks its progress in its checkpoint, and its files may arrive out of offset
    order. It therefore skips only the records that were loaded before it became the writer.
    """

    def __init__(self, table: Table, stream: str | None = None) -> None:
        self.table = table
        self._stream = stream
        metadata = table.state().notes.get("bookmark", {})
        self.exists = bool(metadata)
        self.reached = _decode_positions(metadata.get("reached", []))
        is_same_stream = stream is not None and stream == metadata.get("stream")
        self.start = (
            _decode_positions(metadata["start"]) if is_same_stream else self.reached
        )

    def unread(self, records: DataFrame) -> DataFrame:
        """Return the records that have not been loaded into the table."""
        return filter_unread_records(records, self.start)

    def moved_to(self, end_offsets: Positions) -> CommitMetadata:
        """Build the commit metadata that advances the offsets. Offsets never move backward."""
        advanced = {
            key: max(end, self.reached.get(key, end))
            for key, end in end_offsets.items()
        }
        offsets = {"start": self.start, "reached": {**self.reached, **advanced}}
        return {
            "bookmark": {"stream": self._stream}
            | {k: _encode_positions(v) for k, v in offsets.items()}
        }

    def append(self, df: DataFrame, label: str, end_offsets: Positions) -> bool:
        """Append the unread rows and advance to ``end_offsets``. Rows must have topic positions."""
        return self.table.append(self.unread(df), label, self.moved_to(end_offsets))

    def start_from(self, offsets: Positions) -> None:
        """Initialize from a consumer group's offsets, unless the table already has a bookmark."""
        if not self.exists:
            self.table.annotate(self.moved_to(offsets))


def _encode_positions(positions: Positions) -> list:
    return [[*partition, offset] for partition, offset in positions.items()]


def _decode_positions(entries: list) -> Positions:
    return {(topic, partition_no): offset for topic, partition_no, offset in entries}
