"""Correct loaded view counts by retracting them or restating them under different keys.

The fact table is additive, so a correction is a single append that includes negative counts. It
is therefore atomic, and propagates to a published database like any other load.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.analytics.audiences import detect_crawlers
from footfall.operators.decode import decode
from footfall.operators.dimensions import extract_dimension_members
from footfall.operators.enrich import with_dimension_keys, with_agent_families
from footfall.operators.facts import count_by_grain, with_grain_columns
from footfall.operators.joins import join_salted, lookup
from footfall.operators.offsets import filter_consumed_records
from footfall.operators.validate import filter_valid_events
from footfall.schema import GRAIN_FIELDS, LOAD_FIELDS, POSITION_FIELDS, TableSpec
from footfall.session import run_concurrently
from footfall.sources.bookmarks import Bookmark
from footfall.sources.tables import Table
from footfall.sources.workspace import materialize
from footfall.warehouse.recovery import RejectedEventReprocessor
from footfall.warehouse.star import Warehouse

RETRACTED = TableSpec(
    "retracted",
    {**POSITION_FIELDS, **GRAIN_FIELDS, "reason": "string"},
    tuple(POSITION_FIELDS),
)

_OLD_KEYS = {"browser_id": "old_browser_id", "os_id": "old_os_id"}


class MissingViewsError(RuntimeError):
    """A correction would remove views that the fact table does not have."""


class Retraction:
    """Subtracts crawler views and duplicate messages from the fact table exactly once.

    Records are first written to the ``retracted`` ledger. Each ledger entry is then subtracted
    under its own label, so the next run can complete an interrupted one.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.retracted = Table(warehouse.spark, warehouse.ledger_folder, RETRACTED)

    def run(self, records: DataFrame) -> None:
        """Retract a topic's loaded crawler and duplicate views, dropping facts that reach zero."""
        self.finish()
        events = decode(records, ("_id", "device_id", *LOAD_FIELDS))
        events = materialize(events.drop("record_key", "payload"))
        loaded_events = with_grain_columns(get_loaded_events(self.warehouse, events))
        candidates = _find_events_to_retract(loaded_events, detect_crawlers(events))
        new_retractions = materialize(
            self.not_retracted(candidates).select(*RETRACTED.columns)
        )
        if not new_retractions.isEmpty():
            _require_views(self.warehouse, count_by_grain(new_retractions))
            self.retracted.append(new_retractions, f"retraction-{uuid.uuid4().hex}")
            self.finish()

    def finish(self) -> None:
        """If the latest ledger entry is still pending, subtract it and compact the fact table."""
        label = self.retracted.state().label
        facts = self.warehouse.fact_view
        if label and not facts.has(label):
            facts.correct(
                count_by_grain(self.retracted.read_append(label), F.lit(-1)), label
            )
            facts.compact()

    def not_retracted(self, events: DataFrame) -> DataFrame:
        """Return the events that have not been retracted."""
        return events.join(self.retracted.read(), list(POSITION_FIELDS), "left_anti")

    def report(self) -> DataFrame:
        """Return the current ``total_view`` and the ``views_removed`` for each affected grain."""
        removed = count_by_grain(self.retracted.read())
        removed = removed.withColumnRenamed("total_view", "views_removed")
        joined = removed.join(
            self.warehouse.fact_view.read().drop("id"), list(GRAIN_FIELDS), "left"
        )
        remaining_views = F.zeroifnull("total_view").alias("total_view")
        return joined.select("id", *GRAIN_FIELDS, remaining_views, "views_removed")


def restate_agent_families(
    warehouse: Warehouse, archive: DataFrame, catalog: str = "full"
) -> None:
    """Restate the views of archived events using another catalog's browser and OS keys.

    The restatement and the catalog setting for later loads share one commit, so reruns are
    idempotent. Views without an archived event, such as inherited ones, keep their keys, and the
    total view count is preserved.
    """
    if warehouse.catalog == catalog:
        return
    retraction = Retraction(warehouse)
    retraction.finish()
    reclassified = _find_reclassified_agents(archive, warehouse.catalog, catalog)
    events = archive.select(*POSITION_FIELDS, *LOAD_FIELDS)
    events = lookup(
        events, reclassified.select("user_agent"), ["user_agent"], "left_semi"
    )
    loaded_events = with_grain_columns(
        retraction.not_retracted(get_loaded_events(warehouse, events))
    )
    views = (
        loaded_events.groupBy(*GRAIN_FIELDS, "user_agent")
        .count()
        .withColumnsRenamed(_OLD_KEYS)
    )
    new_key_counts = materialize(lookup(views, reclassified, ["user_agent"], "inner"))
    old_key_counts = new_key_counts.withColumns(
        {name: F.col(old_name) for name, old_name in _OLD_KEYS.items()}
    )
    _require_views(warehouse, count_by_grain(old_key_counts, F.col("count")))
    run_concurrently(
        warehouse.spark,
        *(
            partial(
                table.insert_absent,
                extract_dimension_members(new_key_counts, table.spec),
            )
            for table in (warehouse.dim_browser, warehouse.dim_os)
        ),
    )
    signed_counts = new_key_counts.union(
        old_key_counts.withColumn("count", -F.col("count"))
    )
    deltas = count_by_grain(signed_counts, F.col("count"))
    label = f"restatement-{uuid.uuid4().hex}"
    warehouse.fact_view.correct(
        deltas.filter("total_view != 0"), label, {"catalog": catalog}
    )
    warehouse.fact_view.compact()


def get_loaded_events(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Return the decoded topic events already loaded into the fact table, with dimension keys."""
    reprocessor = RejectedEventReprocessor(warehouse)
    reprocessor.finish()
    consumed_events = filter_consumed_records(
        filter_valid_events(events), Bookmark(warehouse.fact_view).reached
    )
    loaded_events = consumed_events.join(
        reprocessor.open_rejects(), list(POSITION_FIELDS), "left_anti"
    )
    return with_dimension_keys(
        loaded_events, warehouse.dim_territory.read(), warehouse.catalog
    )


def _find_reclassified_agents(
    events: DataFrame, old_catalog: str, new_catalog: str
) -> DataFrame:
    """Return user agents whose browser or OS differs between catalogs, with the new families."""
    agents = materialize(events.select("user_agent").distinct())
    old_families = with_agent_families(agents, old_catalog).withColumnsRenamed(
        _OLD_KEYS
    )
    return materialize(
        with_agent_families(old_families, new_catalog)
        .filter("browser_id != old_browser_id OR os_id != old_os_id")
        .drop(*_OLD_KEYS.values())
    )


def _find_events_to_retract(loaded_events: DataFrame, crawlers: DataFrame) -> DataFrame:
    """Return crawler events and duplicates of an earlier event id, each with its ``reason``."""
    arrival = F.struct("appended_at", *POSITION_FIELDS)
    first_arrivals = materialize(
        loaded_events.filter(F.col("_id").isNotNull())
        .groupBy("_id")
        .agg(F.min(arrival).alias("first_arrival"), F.count("*").alias("messages"))
        .filter("messages > 1")
    )
    flagged = join_salted(
        loaded_events, first_arrivals, ["_id"], "record_offset", "left"
    )
    crawler_devices = crawlers.select("device_id", F.lit(True).alias("crawls"))
    flagged = lookup(flagged, crawler_devices, ["device_id"])
    reason = F.when(F.col("crawls"), "crawler").when(
        arrival > F.col("first_arrival"), "resend"
    )
    return flagged.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def _require_views(warehouse: Warehouse, required_views: DataFrame) -> None:
    stored_views = warehouse.fact_view.read().select(
        *GRAIN_FIELDS, F.col("total_view").alias("stored")
    )
    shortfall = (
        required_views.join(stored_views, list(GRAIN_FIELDS), "left")
        .filter("nvl(stored, 0) < total_view")
        .first()
    )
    if shortfall:
        raise MissingViewsError(
            f"The facts were not loaded from these events: {shortfall.asDict()}"
        )
