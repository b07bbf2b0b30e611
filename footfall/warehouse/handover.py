"""Idempotently merge upstream fact batches, which may be replayed or delivered in parts."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.constraints import (
    get_accepted_batch_rows,
    get_rejected_batch_rows,
)
from footfall.operators.facts import merge_by_grain, with_origin_flags
from footfall.schema import FACT_BATCH_FIELDS, GRAIN_FIELDS, TableSpec
from footfall.session import run_concurrently
from footfall.sources.tables import Table
from footfall.warehouse.star import FactTable

_ROW_KEY = ("batch_id", *GRAIN_FIELDS)

RECEIVED_FACTS = TableSpec("received_facts", FACT_BATCH_FIELDS, _ROW_KEY)
REFUSED_FACTS = TableSpec(
    "refused_facts", {**FACT_BATCH_FIELDS, "reasons": "array<string>"}, _ROW_KEY
)


class IdempotentFactWriter:
    """Adds each upstream row to the fact table exactly once.

    Rows are first deduplicated against a ledger and appended to it. Each ledger entry is then
    applied under its own label, so the next merge can complete an interrupted one.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.facts = FactTable(spark, root)
        self.received = Table(spark, root, RECEIVED_FACTS)
        self.refused = Table(spark, root, REFUSED_FACTS)

    def merge(self, batch_rows: DataFrame) -> None:
        """Merge rows from any number of batches, quarantining those that violate constraints."""
        self._pass_on_last_entry()
        self.received.append(self._unseen(batch_rows), uuid.uuid4().hex)
        self._pass_on_last_entry()

    def _unseen(self, batch_rows: DataFrame) -> DataFrame:
        distinct_rows = batch_rows.distinct()
        if not self.received.exists():
            return distinct_rows
        # The range filter lets the scan skip ledger files that belong to other batches.
        existing_rows = self.received.read().filter(
            F.col("batch_id").between(*_get_batch_id_range(batch_rows))
        )
        existing_keys = existing_rows.select(F.struct(*_ROW_KEY).alias("seen"))
        return distinct_rows.join(
            existing_keys, F.struct(*_ROW_KEY) == F.col("seen"), "left_anti"
        )

    def _pass_on_last_entry(self) -> None:
        label = self.received.state().label
        if not label or (self.facts.has(label) and self.refused.has(label)):
            return
        batch_rows = self.received.read_append(label)
        views = merge_by_grain(with_origin_flags(get_accepted_batch_rows(batch_rows)))
        run_concurrently(
            self.spark,
            partial(self.refused.append, get_rejected_batch_rows(batch_rows), label),
            partial(self.facts.add, views, label),
        )


def _get_batch_id_range(batch_rows: DataFrame) -> tuple[int, int]:
    """Return the minimum and maximum ``batch_id``, or ``(0, 0)`` if there are no rows."""
    min_id, max_id = batch_rows.agg(F.min("batch_id"), F.max("batch_id")).first()
    return min_id or 0, max_id or 0
