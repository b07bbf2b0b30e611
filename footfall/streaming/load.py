"""Stream a topic into the warehouse."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from footfall.operators.decode import decode
from footfall.operators.validate import invalid_events
from footfall.schema import (
    EVENT_FIELDS,
    INVALID_TABLE,
    LOAD_FIELDS,
    POSITION_FIELDS,
    TableSpec,
)
from footfall.sources.database import Database
from footfall.sources.tables import Table
from footfall.sources.topics import LiveTopic
from footfall.streaming.job import BatchId, StreamJob
from footfall.warehouse.publish import publish_warehouse
from footfall.warehouse.star import Warehouse

DECODED_EVENTS = TableSpec(
    "decoded_events",
    {**POSITION_FIELDS, "malformed": "boolean", **EVENT_FIELDS},
    tuple(POSITION_FIELDS),
)


class WarehouseLoad(StreamJob):
    """Loads a topic into an initialized warehouse, counting or quarantining every record."""

    cuts_batches = True

    def __init__(self, warehouse: Warehouse, checkpoint: str | None = None) -> None:
        checkpoint = checkpoint or f"{warehouse.progress_folder}/checkpoint"
        super().__init__(warehouse.spark, warehouse.root, checkpoint)
        self.warehouse = warehouse

    def write_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.warehouse.load(batch_df, batch_id.label, batch_id.stream_id)

    def result(self) -> DataFrame:
        return self.warehouse.fact_view.read()


class DatabaseLoad(WarehouseLoad):
    """A warehouse load that also publishes to a database after every batch."""

    def __init__(
        self, warehouse: Warehouse, database: Database, checkpoint: str | None = None
    ) -> None:
        super().__init__(warehouse, checkpoint)
        self.database = database

    def write_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        super().write_batch(batch_df, batch_id)
        publish_warehouse(self.warehouse, self.database)


class InterruptedLoad(WarehouseLoad):
    """A warehouse load that injects a failure to test recovery.

    It fails after a batch has written all its tables but before Spark commits it to the checkpoint.
    """

    def __init__(self, warehouse: Warehouse, written_batches: int) -> None:
        super().__init__(warehouse)
        self._writes_left = written_batches

    def write_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        super().write_batch(batch_df, batch_id)
        self._writes_left -= 1
        if self._writes_left == 0:
            raise RuntimeError(
                f"Planned stop before the commit of batch {batch_id.number}"
            )

    def run_until_failure(self, source: LiveTopic, batch_size: int | None) -> None:
        """Run until the injected failure. Raise if the query fails or finishes before then."""
        try:
            self.start(source, batch_size).awaitTermination()
        except StreamingQueryException:
            if self._writes_left:
                raise
        else:
            raise RuntimeError("The stream ended before its planned stop.")


class AppendJob(StreamJob):
    """A job that appends the rows of each batch to the table declared by ``spec``."""

    spec: TableSpec

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.table = Table(spark, root, self.spec)

    def write_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.table.append(batch_df, batch_id.label)

    def result(self) -> DataFrame:
        return self.table.read()


class InvalidEventLoad(AppendJob):
    """Loads only the reject table: invalid events with their rejection reasons and raw message."""

    spec = INVALID_TABLE

    def transform(self, records: DataFrame) -> DataFrame:
        return invalid_events(decode(records, LOAD_FIELDS))


class DecodedEventLoad(AppendJob):
    """Stores every record as typed columns, so downstream jobs do not have to reparse the JSON."""

    spec = DECODED_EVENTS

    def transform(self, records: DataFrame) -> DataFrame:
        return decode(records)
