"""Build, load, validate, archive and publish the warehouse."""

import logging
import math
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics.operations import daily_reliability
from footfall.operators.decode import cast_documents_to_events
from footfall.operators.enrich import enrich
from footfall.operators.joins import lookup
from footfall.operators.offsets import DateOrDatetime, get_committed_positions
from footfall.plans.inputs import Inputs
from footfall.schema import DIMENSIONS, FACT_VIEW
from footfall.session import run_concurrently, create_small_dataframe, collect_scalar
from footfall.sizing import spread
from footfall.sources.database import Database, ParquetDatabase, is_database_configured
from footfall.sources.topics import default_batch_size
from footfall.sources.workspace import materialize, new_folder
from footfall.streaming.load import InterruptedLoad, InvalidEventLoad, WarehouseLoad
from footfall.warehouse import alerts, archive, audits, publish, quality
from footfall.warehouse.corrections import Retraction, restate_agent_families
from footfall.warehouse.incremental import load_unread
from footfall.warehouse.recovery import RejectedEventReprocessor
from footfall.warehouse.schedule import ScheduledRun
from footfall.warehouse.star import Warehouse, get_table_sizes

log = logging.getLogger(__name__)


def warehouse_init(
    spark: SparkSession, data_dir: str, folder: str | None = None, reset: bool = False
) -> DataFrame:
    """Create the warehouse tables and populate the date, territory and product dimensions.

    Existing rows are preserved unless ``reset`` is set. Setup runs twice, as it does when a load
    restarts. Returns the resulting ``row_count`` for each of the seven tables.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = _set_up_warehouse(inputs, _set_up_warehouse(inputs, folder, reset).root)
    tables = [
        table
        for table in warehouse.loaded_tables
        if table is not warehouse.rejected_table
    ]
    return get_table_sizes([*warehouse.static_tables, *tables]).drop("total_view")


def warehouse_stream_load(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_size: int | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Stream the topic into the star schema and return the stored fact table.

    Each micro-batch is decoded, validated and assigned dimension keys. Failing events are
    quarantined with their reasons in ``invalid_table`` or ``rejected_table``; every other event
    increments ``total_view`` for its product, territory, hour, OS, browser, URLs and store. The job
    stops once it has caught up; ``python -m footfall load`` runs the same stream continuously. With
    ``catalog="full"``, a new warehouse also classifies crawlers, apps and TVs.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = _set_up_warehouse(inputs, folder)
    warehouse.choose_catalog(catalog)
    return WarehouseLoad(warehouse).catch_up(inputs.topic, batch_size)


def warehouse_stream_restart(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Simulate a streaming load crash to demonstrate recovery without data loss or duplicates.

    The load fails after writing its second batch but before committing it, is restarted, and then
    runs once more with no new data. Returns the row counts of all eight tables and the total views,
    which must match those of an uninterrupted run.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = _set_up_warehouse(inputs, None)
    record_count = inputs.records.count()
    batch_size = min(
        max(1, math.ceil(record_count / batches)), default_batch_size(spark)
    )
    if record_count:
        load = InterruptedLoad(
            warehouse, written_batches=2 if record_count > batch_size else 1
        )
        load.run_until_failure(inputs.topic, batch_size)
    for _ in range(2):
        restarted_load = WarehouseLoad(Warehouse(spark, warehouse.root))
        restarted_load.start(inputs.topic, batch_size).awaitTermination()
    return get_table_sizes([*warehouse.static_tables, *warehouse.loaded_tables])


def invalid_table_load(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Quarantine the stream's invalid records for inspection, without running the full load.

    Returns the stored table: each invalid record's topic, partition and offset, its load fields
    exactly as decoded, the validation rules it failed and its raw payload.
    """
    job = InvalidEventLoad(spark, folder or new_folder(spark, "invalid-events"))
    return job.catch_up(Inputs(spark, data_dir).topic, batch_size)


def warehouse_backfill(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Backfill the warehouse from the document collection in one batch, bypassing the topic.

    Documents are validated with the same rules as streamed events, and failures are quarantined in
    ``refused_documents``. Existing facts are overwritten. Returns the new fact table.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = _set_up_warehouse(inputs, folder)
    warehouse.rebuild(cast_documents_to_events(spread(inputs.documents, "_id")))
    return warehouse.fact_view.read()


def load_on_new_data(
    spark: SparkSession, data_dir: str, folder: str | None = None, group: str = "loader"
) -> DataFrame:
    """Merge a consumer group's unread records into an existing warehouse; return the fact table.

    Designed to be scheduled frequently. The first run bootstraps from the existing tables and the
    group's committed offsets. Later runs on the same folder write nothing without new records.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, folder or new_folder(spark, "warehouse"))
    if not warehouse.has_positions():
        run_concurrently(
            spark,
            partial(warehouse.inherit, inputs.facts, inputs.browsers, inputs.systems),
            partial(
                warehouse.load_static_tables, inputs.country_lines, inputs.product_files
            ),
        )
        warehouse.start_from(get_committed_positions(inputs.commits, group))
    load_unread(warehouse, inputs.topic)
    return warehouse.fact_view.read()


def rejected_reload(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the topic, add missing hours to the date dimension and reprocess rejected events.

    Rerunning with a newer product dictionary also recovers events for previously unknown products.
    Returns the fact table.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = _set_up_warehouse(inputs, folder)
    WarehouseLoad(warehouse).catch_up(inputs.topic)
    RejectedEventReprocessor(warehouse).run(extend_calendar=True)
    return warehouse.fact_view.read()


def warehouse_database_publish(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the stored star schema to a SQL database with primary and foreign keys.

    Rows that would violate database constraints are first quarantined in ``folder``. Publishing
    runs twice to confirm that it is idempotent. Connection settings come from
    ``spark.footfall.database.*``. Returns each table's row count as reported by the database.
    """
    database = Database.from_settings(spark)
    quarantine_path = folder or new_folder(spark, "left-out")
    tables = publish.publishable(Inputs(spark, data_dir).star, quarantine_path)
    for _ in range(2):
        publish.publish(tables, database)
    return publish.published_sizes(database)


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a stored star schema against its declared constraints, which Parquet does not enforce.

    Returns one row per table and constraint (primary key, not null, length or foreign key) with the
    number of rows checked and failed.
    """
    return audits.audit_constraints(
        Inputs(spark, data_dir).star, (*DIMENSIONS, FACT_VIEW)
    )


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    limits: Mapping[str, float] = quality.DEFAULT_LIMITS,
) -> DataFrame:
    """Run data quality checks per ingestion date to catch bad data before it reaches reports.

    Returns the stored report: one row per day and check, with ``passed`` set if the failure rate is
    within the check's percentage limit. Malformed, invalid and duplicate rates are relative to all
    records; rejected and unknown-territory rates are relative to valid records. A failure is
    logged, and makes ``footfall run`` and ``footfall quality`` exit with status 1.
    """
    inputs = Inputs(spark, data_dir)
    checks = quality.daily_checks(
        inputs.messages, inputs.territories, inputs.products, inputs.calendar, limits
    )
    result = quality.gate(checks, folder or new_folder(spark, "quality"))
    if not result.passed:
        log.warning("The quality gate failed on at least one day.")
    return result.report


def health_alerts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    min_lost_offsets: int = alerts.MIN_LOST_OFFSETS,
    max_pending: int = alerts.MAX_CONSUMER_LAG,
    as_of: DateOrDatetime | None = None,
) -> DataFrame:
    """Alert on stalled partitions, lost offsets, consumer lag, quality failures and failed jobs.

    Alerts are stored in ``folder``, and each run returns only new ones. Pass ``as_of`` to detect
    when the entire topic has stalled.
    """
    inputs = Inputs(spark, data_dir)
    checks = quality.daily_checks(
        inputs.messages, inputs.territories, inputs.products, inputs.calendar
    )
    current_alerts = alerts.get_current_alerts(
        inputs.records,
        inputs.commits,
        checks,
        inputs.attempts,
        as_of,
        min_lost_offsets,
        max_pending,
    )
    return alerts.record_new_alerts(
        current_alerts, folder or new_folder(spark, "alerts")
    )


def job_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize job failures and retry outcomes from the scheduler log.

    Returns one row per job and day with run and attempt counts, the number of runs that succeeded,
    succeeded only on retry or failed permanently, and the maximum run duration.
    """
    return daily_reliability(Inputs(spark, data_dir).attempts)


def event_archive(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive enriched events, partitioned by local date, to keep them beyond topic retention.

    The latest partition is then rewritten, as a daily run does for an incomplete day. Returns the
    event count, distinct products and time range per date, read back from the archive.
    """
    path = f"{folder or new_folder(spark, 'archive')}/events"
    events = _build_archive_events(Inputs(spark, data_dir))
    archive.archive_days(events, path)
    latest_date = collect_scalar(events, F.max(archive.DATE_COLUMN))
    archive_df = archive.archive_days(
        events.filter(F.col(archive.DATE_COLUMN) == latest_date), path
    )
    return archive.archive_summary(archive_df)


def archive_restore(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive the events and restore a warehouse from the archive alone; return its fact table.

    This is the recovery path once old records have expired from the topic. Later loads resume after
    the restored events.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = _set_up_warehouse(inputs, folder)
    archive_df = archive.archive_days(
        _build_archive_events(inputs), f"{warehouse.root}/archive"
    )
    archive.restore(archive_df, warehouse)
    return warehouse.fact_view.read()


def scheduled_warehouse_run(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    first_run_cutoff: DateOrDatetime = datetime(2020, 12, 15, 12),
) -> DataFrame:
    """Run the scheduled job up to ``first_run_cutoff``, then on the rest, then with no new data.

    Each run relays unread records to a local topic, loads them, runs daily quality checks and
    archives them. Returns the stored totals after each run. ``footfall schedule`` performs one run.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = _set_up_warehouse(inputs, folder)
    root = warehouse.root
    schedule = ScheduledRun(inputs.topic, f"{root}/topic", warehouse, f"{root}/archive")
    rows = []
    for run_no, cutoff in enumerate([first_run_cutoff, None, None], start=1):
        status = schedule.run(cutoff)
        if status.error:
            raise RuntimeError(
                f"Run {run_no} failed in {status.failed_stage}."
            ) from status.error
        totals = schedule.totals() | {"failed_checks": len(status.failed_checks)}
        rows.append((run_no, *totals.values()))
    return create_small_dataframe(
        spark, rows, {"run_no": "int"} | dict.fromkeys(totals, "bigint")
    )


def invalid_table_publish(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish invalid events to a typed reject table in the database and return that table.

    Events that do not fit its schema are quarantined in ``folder``. Publishing runs twice; the
    second run is a no-op. Falls back to a Parquet-backed database if
    ``spark.footfall.database.url`` is not set.
    """
    folder = folder or new_folder(spark, "invalid-events")
    load = InvalidEventLoad(spark, folder)
    load.catch_up(Inputs(spark, data_dir).topic)
    fallback_db = ParquetDatabase(spark, f"{folder}/database")
    database = (
        Database.from_settings(spark) if is_database_configured(spark) else fallback_db
    )
    for _ in range(2):
        publish.publish_invalid(load.table, database, folder)
    return database.read(publish.PUBLISHED_INVALID)


def view_retraction(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the topic, then retract views caused by crawlers and duplicate messages.

    The retraction runs twice; the second run is a no-op. Returns each affected fact key with its
    retracted and remaining view counts.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = _set_up_warehouse(inputs, folder)
    load_unread(warehouse, inputs.topic)
    retraction = Retraction(warehouse)
    for _ in range(2):
        retraction.run(inputs.messages)
    return retraction.report()


def agent_family_restatement(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    switch_at: DateOrDatetime = datetime(2020, 12, 15, 12),
) -> DataFrame:
    """Migrate a live warehouse to the full browser and OS catalog, preserving all views.

    Records before ``switch_at`` are loaded with the basic user agent rules and then re-keyed from
    the archive; later records use the full catalog. Returns the facts with browser and OS names.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = _set_up_warehouse(inputs, folder)
    _, archive_df = run_concurrently(
        spark,
        partial(load_unread, warehouse, inputs.topic, until=switch_at),
        lambda: archive.archive_days(
            _build_archive_events(inputs), f"{warehouse.root}/archive"
        ),
    )
    restate_agent_families(warehouse, archive_df)
    load_unread(warehouse, inputs.topic)
    joined_df = lookup(
        warehouse.fact_view.read(), warehouse.dim_browser.read(), ["browser_id"]
    )
    joined_df = lookup(joined_df, warehouse.dim_os.read(), ["os_id"])
    return joined_df.select(*FACT_VIEW.columns, "browser_name", "os_name")


def _build_archive_events(inputs: Inputs) -> DataFrame:
    return materialize(
        archive.with_event_date(enrich(inputs.messages, inputs.territories))
    )


def _set_up_warehouse(
    inputs: Inputs, folder: str | None, reset: bool = False
) -> Warehouse:
    warehouse = Warehouse(inputs.spark, folder or new_folder(inputs.spark, "warehouse"))
    warehouse.set_up(inputs.country_lines, inputs.product_files, reset)
    return warehouse
