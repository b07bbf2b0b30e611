"""Reprocess rejected events once their late-arriving dimension members are available."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.constraints import ACCEPTED, classify_events
from footfall.schema import POSITION_FIELDS, REJECTED_TABLE
from footfall.sources.tables import Table
from footfall.warehouse.star import Warehouse

RECOVERED = replace(REJECTED_TABLE, name="recovered")


class RejectedEventReprocessor:
    """Loads each rejected event exactly once after its missing product or hour has been added.

    The reject table is not modified. Events that now pass validation are first written to a
    ledger. Each entry is then loaded under its own label, so the next run can complete an
    interrupted one.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.recovered = Table(warehouse.spark, warehouse.ledger_folder, RECOVERED)

    def open_rejects(self) -> DataFrame:
        """Return the rejected events that have not been recovered, with their original reasons."""
        rejected = self.warehouse.rejected_table.read()
        return rejected.join(self.recovered.read(), list(POSITION_FIELDS), "left_anti")

    def run(self, extend_calendar: bool = False) -> None:
        """Reprocess open rejects, optionally adding their hours to the date dimension first."""
        self.finish()
        warehouse = self.warehouse
        pending = self.open_rejects().drop("reasons")
        if extend_calendar:
            warehouse.extend_calendar(pending)
        classified = classify_events(
            pending, warehouse.dim_product.read(), warehouse.dim_date.read()
        )
        accepted = classified.filter(F.col("outcome") == ACCEPTED)
        self.recovered.append(accepted, f"retry-{uuid.uuid4().hex}")
        self.finish()

    def finish(self) -> None:
        """Load the latest ledger entry into the fact table if it is still pending."""
        if label := self.recovered.state().label:
            self.warehouse.count_recovered(self.recovered.read_append(label), label)
