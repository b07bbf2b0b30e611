"""Deduplicate a stream by event ID, regardless of how late duplicates arrive."""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.decode import decode
from footfall.schema import POSITION_FIELDS, TableSpec
from footfall.session import cached, run_concurrently
from footfall.sources.tables import Table
from footfall.streaming.job import LARGE_STATE_SETTINGS, BatchId, StreamJob

RECORDS_WITHOUT_ID = TableSpec(
    "without_id", {**POSITION_FIELDS, "payload": "binary"}, tuple(POSITION_FIELDS)
)
DEDUPLICATED_RECORDS = TableSpec(
    "first_copies", {"_id": "string", **RECORDS_WITHOUT_ID.columns}, ("_id",)
)


class Deduplication(StreamJob):
    """Writes one record per ``_id`` and routes records without an ID to a side table.

    The state store holds only IDs, not payloads, and never expires them, because a repeated export
    can redeliver an event months later. Records without an ID bypass the state store.
    """

    state_settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.first_copies = Table(spark, root, DEDUPLICATED_RECORDS)
        self.without_id = Table(spark, root, RECORDS_WITHOUT_ID)

    def transform(self, records: DataFrame) -> DataFrame:
        decoded = decode(records, ["_id"]).select(*DEDUPLICATED_RECORDS.columns)
        candidates = decoded.filter(F.col("_id").isNotNull()).filter(
            _is_first_in_arrow_batch(F.col("_id"))
        )
        return candidates.dropDuplicates(["_id"]).union(
            decoded.filter(F.col("_id").isNull())
        )

    def write_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        has_id = F.col("_id").isNotNull()
        with cached(batch_df) as deduplicated:
            # Force exactly one state update, even on a replay where both tables are already written.
            deduplicated.count()
            run_concurrently(
                self.spark,
                partial(
                    self.first_copies.append,
                    deduplicated.filter(has_id),
                    batch_id.label,
                ),
                partial(
                    self.without_id.append, deduplicated.filter(~has_id), batch_id.label
                ),
            )

    def result(self) -> DataFrame:
        return self.first_copies.read()


def _is_first_in_arrow_batch(key: Column) -> Column:
    """Flag the first occurrence of each key per Arrow batch. Only the keys are sent to Python.

    Streaming ``dropDuplicates`` does no map-side deduplication before its shuffle, so a heavily
    duplicated event would skew a single task.
    """

    def is_first(keys: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(keys, value_set=keys), pa.array(range(len(keys))))

    return F.arrow_udf(is_first, "boolean").asNondeterministic()(key)
