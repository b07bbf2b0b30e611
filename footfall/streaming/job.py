"""Base class for streaming jobs, covering checkpointing, triggers and idempotent writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.offsets import OffsetRange, filter_by_offset_ranges
from footfall.operators.ordered import with_row_number
from footfall.schema import PARTITION_COLUMNS, POSITION_FIELDS
from footfall.session import core_count, default_settings, is_single_process
from footfall.sources.topics import LiveTopic
from footfall.sources.workspace import Folder

# The state partition count is fixed for the life of a checkpoint, so large state needs headroom.
STATE_PARTITIONS_SETTING = "spark.footfall.state.partitions"
CLUSTER_STATE_PARTITIONS = 1_024

# Keep unbounded state on disk in RocksDB and upload only each batch's changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class BatchId(NamedTuple):
    """Identifies a micro-batch or a chunk of one. ``stream_id`` is stable per checkpoint."""

    stream_id: str
    number: int
    piece: int = 0

    @property
    def label(self) -> str:
        """The idempotency key for the batch's appends, stable across replays."""
        return f"{self.stream_id}-{self.number}-{self.piece}"


class StreamJob(ABC):
    """A streaming job that stores its tables, and by default its checkpoint, under ``root``.

    File sources deliver whole files, so a micro-batch can exceed the batch size. With
    ``cuts_batches`` set, it is split into chunks, each a set of offset ranges with its own label.
    """

    output_mode = "append"
    cuts_batches = False
    state_settings: Mapping[str, str] = {}

    def __init__(
        self, spark: SparkSession, root: str, checkpoint: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self.checkpoint = checkpoint or f"{root}/checkpoint"

    def transform(self, records: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return records

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Write one micro-batch. Must be idempotent for a given ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from its tables."""

    def start(
        self,
        source: LiveTopic,
        batch_size: int | None = None,
        trigger_seconds: int | None = None,
    ) -> StreamingQuery:
        """Start the query. Without a trigger interval, it processes available data and stops."""
        stream = self.transform(source.stream(self.spark, batch_size))
        chunk_size = 0 if source.has_exact_batches else batch_size or 0
        writer = stream.writeStream.outputMode(self.output_mode)
        writer = writer.foreachBatch(partial(self._on_batch, chunk_size))
        if trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
        configured_partitions = self.spark.conf.get(STATE_PARTITIONS_SETTING, None)
        needs_headroom = self.state_settings and not is_single_process(self.spark)
        min_partitions = CLUSTER_STATE_PARTITIONS if needs_headroom else 1
        shuffle_settings = {
            "spark.sql.shuffle.partitions": configured_partitions
            or str(max(min_partitions, core_count(self.spark)))
        }
        with (
            default_settings(self.spark, self.state_settings),
            default_settings(
                self.spark, shuffle_settings, force=bool(configured_partitions)
            ),
        ):
            return writer.start(checkpointLocation=self.checkpoint)

    def catch_up(self, source: LiveTopic, batch_size: int | None = None) -> DataFrame:
        """Process all available records and return the :meth:`result`."""
        self.start(source, batch_size).awaitTermination()
        return self.result()

    def _on_batch(
        self, chunk_size: int, batch_df: DataFrame, batch_number: int
    ) -> None:
        stream_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        effective_size = (
            self._size_of_first_try(batch_number, chunk_size)
            if self.cuts_batches
            else 0
        )
        for chunk_index, chunk_df in enumerate(_split_batch(batch_df, effective_size)):
            self.write_batch(chunk_df, BatchId(stream_id, batch_number, chunk_index))

    def _size_of_first_try(self, batch_number: int, chunk_size: int) -> int:
        """Return the chunk size of the batch's first attempt, saving it if the batch is new.

        A replay must produce the same chunks, even if the batch size has since changed.
        """
        folder = Folder(self.spark, self.checkpoint)
        saved_batch_number, _, saved_size = (
            folder.read_text("piece-size") or ""
        ).partition(" ")
        if saved_batch_number == str(batch_number):
            return int(saved_size)
        folder.write_text("piece-size", f"{batch_number} {chunk_size}")
        return chunk_size


def _split_batch(records: DataFrame, chunk_size: int) -> Iterator[DataFrame]:
    """Yield chunks of up to ``chunk_size`` records (0 for no limit) by partition and offset."""
    if not chunk_size or records.count() <= chunk_size:
        yield records
        return
    chunk_index = F.floor((F.col("place") - 1) / chunk_size).alias("piece")
    offset = F.col("record_offset")
    numbered = with_row_number(
        records.select(*POSITION_FIELDS), "place", list(POSITION_FIELDS)
    )
    bounds = numbered.groupBy(chunk_index, *PARTITION_COLUMNS).agg(
        F.min(offset), F.max(offset) + 1
    )
    sorted_bounds = (
        bounds.repartition(1).sortWithinPartitions("piece").toLocalIterator()
    )
    for _, chunk_bounds in groupby(sorted_bounds, lambda row: row.piece):
        yield filter_by_offset_ranges(
            records, [OffsetRange(*row[1:]) for row in chunk_bounds]
        )
