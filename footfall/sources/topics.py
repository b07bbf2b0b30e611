"""Message sources backed by a Kafka topic or by Parquet files with the same records.

Both return the columns of :data:`footfall.schema.RECORD_FIELDS`, as a batch or as a stream.
"""

import json
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import epoch_seconds
from footfall.operators.offsets import (
    DateOrDatetime,
    OffsetRange,
    find_offset_ranges,
    filter_by_offset_ranges,
)
from footfall.schema import RECORD_FIELDS, TableSpec, to_ddl
from footfall.session import core_count, create_small_dataframe
from footfall.sizing import MEBIBYTE, MIN_SPLIT_BYTES, estimate_size_bytes, spread
from footfall.sources.tables import Table
from footfall.sources.workspace import Folder

# Default micro-batch size limits, used when no batch size is given.
BATCH_BYTES_PER_CORE = 128 * MEBIBYTE
BATCH_RECORDS_PER_CORE = 500_000

_KAFKA_SCHEME = "kafka://"
_BYTE_ARRAY_DESERIALIZER = "org.apache.kafka.common.serialization.ByteArrayDeserializer"

# Maps record columns to their names in Spark's Kafka connector.
_KAFKA_COLUMN_MAPPING = {
    "topic": "topic",
    "partition_no": "partition",
    "record_offset": "offset",
    "appended_at": "timestamp",
    "timestamp_type": "timestampType",
    "record_key": "key",
    "payload": "value",
}


class Topic(Protocol):
    """A log of records that can be read by offset range."""

    def ranges(
        self,
        spark: SparkSession,
        start: DateOrDatetime | None = None,
        end: DateOrDatetime | None = None,
    ) -> list[OffsetRange]:
        """Return the retained offset ranges, optionally from ``start`` to ``end`` (exclusive)."""

    def read(
        self, spark: SparkSession, ranges: Sequence[OffsetRange] | None = None
    ) -> DataFrame:
        """Read the given offset ranges, or all currently retained records by default."""


class LiveTopic(Topic, Protocol):
    """A topic that also supports streaming reads."""

    has_exact_batches: bool

    def stream(self, spark: SparkSession, batch_size: int | None = None) -> DataFrame:
        """Stream the topic in micro-batches of about ``batch_size`` records."""


class MessageSink(Protocol):
    """A destination for messages: a :class:`KafkaTopic` or a table used in place of one."""

    def append(self, df: DataFrame, label: str) -> bool:
        """Write each row's ``record_key`` and ``payload``, blocking until all are stored."""


class _ParquetTopic:
    """Base class providing offset lookup and filtering for Parquet-backed topics."""

    def ranges(
        self,
        spark: SparkSession,
        start: DateOrDatetime | None = None,
        end: DateOrDatetime | None = None,
    ) -> list[OffsetRange]:
        """Return the offset ranges that contain records, without reading payloads."""
        return find_offset_ranges(self._records(spark), start, end)

    def read(
        self, spark: SparkSession, ranges: Sequence[OffsetRange] | None = None
    ) -> DataFrame:
        """Read the given offset ranges, or all records by default."""
        records = self._records(spark)
        return records if ranges is None else filter_by_offset_ranges(records, ranges)

    def _records(self, spark: SparkSession) -> DataFrame:
        raise NotImplementedError


class TableTopic(_ParquetTopic):
    """A table-backed topic with atomic appends."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = Table(spark, root, TableSpec("records", RECORD_FIELDS))

    def _records(self, spark: SparkSession) -> DataFrame:
        return self.table.read()


@dataclass(frozen=True)
class FileTopic(_ParquetTopic):
    """A topic backed by a single Parquet file or by a directory that receives new files."""

    path: str

    has_exact_batches = False

    def _records(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(to_ddl(RECORD_FIELDS)).parquet(self.path)

    def stream(self, spark: SparkSession, batch_size: int | None = None) -> DataFrame:
        """Stream the records in micro-batches of whole files; see :func:`write_segments`.

        The default batch size scales with the core count, so batches stay bounded on a backlog.
        """
        reader = spark.readStream.schema(to_ddl(RECORD_FIELDS))
        backlog = self.read(spark)
        batch_bytes = estimate_size_bytes(backlog)
        if batch_size is None:
            reader.option(
                "maxBytesPerTrigger", BATCH_BYTES_PER_CORE * core_count(spark)
            )
        else:
            num_files = len(backlog.inputFiles())
            files_per_batch = max(1, batch_size * num_files // max(1, backlog.count()))
            reader.option("maxFilesPerTrigger", files_per_batch)
            batch_bytes //= max(1, num_files // files_per_batch)
        return spread(
            reader.parquet(self._watched_path(spark)), "record_offset", batch_bytes
        )

    def _watched_path(self, spark: SparkSession) -> str:
        """Return the path to stream. A single file becomes a glob, as file streams require."""
        if not Folder(spark, self.path).is_single_file():
            return self.path
        parent, separator, name = self.path.rpartition("/")
        return f"{parent}{separator}{{{name}}}"


def write_segments(records: DataFrame, path: str, records_per_file: int) -> FileTopic:
    """Copy records into files of at most ``records_per_file`` rows, to stream in small batches."""
    # Small row groups let all cores read a single-file batch in parallel.
    writer = records.write.option("parquet.block.size", MIN_SPLIT_BYTES)
    writer.option("maxRecordsPerFile", records_per_file).parquet(path)
    return FileTopic(path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package in the session.

    ``options`` are passed through to the connector, for example ``kafka.security.protocol``.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    has_exact_batches = True

    def read_options(self, batch_size: int | None = None) -> dict[str, str]:
        """Build connector options that start at the earliest offset and tolerate data loss."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        if batch_size is not None:
            options["maxOffsetsPerTrigger"] = str(batch_size)
        return {**options, **self.options}

    def range_options(self, ranges: Sequence[OffsetRange]) -> dict[str, str]:
        """Build connector options that read the given ranges and assign only their partitions."""

        def offsets_to_json(attr: str) -> str:
            return json.dumps(
                {self.name: {r.partition_no: getattr(r, attr) for r in ranges}}
            )

        options = {
            **self.read_options(),
            "assign": json.dumps({self.name: [r.partition_no for r in ranges]}),
            "startingOffsets": offsets_to_json("first_offset"),
            "endingOffsets": offsets_to_json("next_offset"),
        }
        del options["subscribe"]
        return options

    def write_options(self) -> dict[str, str]:
        """Build connector options for an idempotent producer with ``acks=all``."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self.options,
        }

    def ranges(
        self,
        spark: SparkSession,
        start: DateOrDatetime | None = None,
        end: DateOrDatetime | None = None,
    ) -> list[OffsetRange]:
        """Query the brokers for offset ranges, without fetching records."""
        with closing(self._consumer(spark)) as consumer:
            partitions = self._partitions(spark, consumer)
            latest = {
                p.partition(): offset
                for p, offset in consumer.endOffsets(partitions).items()
            }

            def get_offsets_at(timestamp: DateOrDatetime) -> dict[int, int]:
                # Py4J would pass a smaller number as an Integer, where Kafka expects a Long.
                millis = max(1_000 * epoch_seconds(timestamp), 2**31)
                offsets = consumer.offsetsForTimes(dict.fromkeys(partitions, millis))
                return latest | {
                    p.partition(): entry.offset()
                    for p, entry in offsets.items()
                    if entry
                }

            earliest = {
                p.partition(): offset
                for p, offset in consumer.beginningOffsets(partitions).items()
            }
            starts = get_offsets_at(start) if start else earliest
            ends = get_offsets_at(end) if end else latest
        ranges = (OffsetRange(self.name, p, starts[p], ends[p]) for p in sorted(latest))
        return [r for r in ranges if r.length > 0]

    def read(
        self, spark: SparkSession, ranges: Sequence[OffsetRange] | None = None
    ) -> DataFrame:
        """Read the given offset ranges, or all currently retained records by default."""
        if ranges is None:
            return self._load(spark, spark.read, self.read_options())
        if not ranges:
            return create_small_dataframe(spark, [], RECORD_FIELDS)
        return self._load(spark, spark.read, self.range_options(ranges))

    def stream(self, spark: SparkSession, batch_size: int | None = None) -> DataFrame:
        """Stream the topic in micro-batches of at most ``batch_size`` records."""
        batch_size = batch_size or default_batch_size(spark)
        return self._load(spark, spark.readStream, self.read_options(batch_size))

    def append(self, df: DataFrame, label: str) -> bool:
        """Write the messages to Kafka. ``label`` is ignored, so a retry produces duplicates."""
        to_kafka(df).write.format("kafka").options(**self.write_options()).save()
        return True

    def _consumer(self, spark: SparkSession):
        """Create a JVM ``KafkaConsumer`` (bundled with the connector) with no consumer group."""
        settings = {
            key.removeprefix("kafka."): value
            for key, value in self.read_options().items()
            if key.startswith("kafka.")
        }
        settings |= dict.fromkeys(
            ["key.deserializer", "value.deserializer"], _BYTE_ARRAY_DESERIALIZER
        )
        return spark._jvm.org.apache.kafka.clients.consumer.KafkaConsumer(settings)

    def _partitions(self, spark: SparkSession, consumer) -> list:
        partition_cls = spark._jvm.org.apache.kafka.common.TopicPartition
        return [
            partition_cls(self.name, p.partition())
            for p in consumer.partitionsFor(self.name)
        ]

    @staticmethod
    def _load(spark: SparkSession, reader, options: Mapping[str, str]) -> DataFrame:
        """Load records, splitting Kafka partitions into enough offset ranges to use every core."""
        reader = reader.format("kafka").option("minPartitions", core_count(spark))
        return from_kafka(reader.options(**options).load())


def default_batch_size(spark: SparkSession) -> int:
    """Return the default records per batch, sized to use all cores and fit in memory."""
    return BATCH_RECORDS_PER_CORE * core_count(spark)


def open_topic(spark: SparkSession, uri: str) -> LiveTopic:
    """The topic at ``kafka://SERVERS/NAME``, or the Parquet records at any other path.

    Kafka's client settings, credentials included, come from ``spark.footfall.kafka.*``.
    """
    if not uri.startswith(_KAFKA_SCHEME):
        return FileTopic(uri)
    servers, _, name = uri.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected kafka://SERVERS/NAME, got {uri!r}")
    options = {
        key.removeprefix("spark.footfall."): value
        for key, value in spark.conf.getAll.items()
        if key.startswith("spark.footfall.kafka.")
    }
    return KafkaTopic(servers, name, options)


def from_kafka(df: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to the record schema."""
    return df.select(
        *(
            F.col(_KAFKA_COLUMN_MAPPING[name]).cast(dtype).alias(name)
            for name, dtype in RECORD_FIELDS.items()
        )
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the ``key`` and ``value`` columns that the Kafka sink expects."""
    return messages.select(
        F.col("record_key").alias("key"), F.col("payload").alias("value")
    )
