"""Forward a consumer group's unconsumed messages to another topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.offsets import Positions, get_end_positions, find_offset_ranges
from footfall.schema import POSITION_FIELDS, TableSpec
from footfall.sources.bookmarks import Bookmark
from footfall.sources.tables import Table
from footfall.sources.topics import MessageSink
from footfall.streaming.job import BatchId, StreamJob

RELAYED = TableSpec(
    "relayed",
    {
        **POSITION_FIELDS,
        "target_topic": "string",
        "record_key": "binary",
        "payload": "binary",
    },
    tuple(POSITION_FIELDS),
)


class Relay(StreamJob):
    """Forwards every non-null payload unchanged, with a null key.

    Messages are written to ``outbox`` if given, or else to a table in place of the target topic.
    Offsets are committed only after the messages are written.
    """

    cuts_batches = True

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        target_topic: str,
        outbox: MessageSink | None = None,
    ) -> None:
        super().__init__(spark, root)
        self.target_topic = target_topic
        self.relayed = Table(spark, root, RELAYED)
        self.outbox = outbox

    def positions(self) -> Positions:
        """Return the next offset to relay for each partition."""
        return Bookmark(self.relayed).reached

    def start_from(self, positions: Positions) -> None:
        """Initialize from a consumer group's offsets, unless the relay already has its own."""
        Bookmark(self.relayed).start_from(positions)

    def write_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        bookmark = Bookmark(self.relayed, batch_id.stream_id)
        messages = (
            bookmark.unread(batch_df)
            .filter(F.col("payload").isNotNull())
            .withColumn("target_topic", F.lit(self.target_topic))
            .withColumn("record_key", F.lit(None).cast("binary"))
        )
        bookmark_update = bookmark.moved_to(
            get_end_positions(find_offset_ranges(batch_df))
        )
        if self.outbox is None:
            self.relayed.append(messages, batch_id.label, bookmark_update)
        elif not self.relayed.has(batch_id.label):
            self.outbox.append(messages, batch_id.label)
            self.relayed.append(messages.limit(0), batch_id.label, bookmark_update)

    def result(self) -> DataFrame:
        return self.relayed.read()
