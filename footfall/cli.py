"""Load, check and analyse a web shop's clickstream warehouse."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext, suppress
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.enrich import CATALOGS
from footfall.plans.catalog import discover_jobs
from footfall.schema import JOB_ATTEMPTS, MESSAGES, TableSpec
from footfall.session import build_session, create_small_dataframe
from footfall.sources import files
from footfall.sources.database import Database
from footfall.sources.inputs import INPUT_TABLES
from footfall.sources.tables import Table
from footfall.sources.topics import KafkaTopic, open_topic
from footfall.streaming import aggregates, dedup, load, visits
from footfall.streaming.job import StreamJob
from footfall.streaming.relay import Relay
from footfall.warehouse import alerts, archive, publish, quality
from footfall.warehouse.corrections import Retraction, restate_agent_families
from footfall.warehouse.incremental import load_unread
from footfall.warehouse.recovery import RejectedEventReprocessor
from footfall.warehouse.schedule import ScheduledRun
from footfall.warehouse.star import Warehouse

CORRUPT_LINES_TABLE = TableSpec("broken_lines", {"payload": "binary"})

TRIGGER_SECONDS = 20
LOAD_BATCH_SIZE = 1_000
RELAY_BATCH_SIZE = 10

STREAM_JOBS = {
    "decoded-events": load.DecodedEventLoad,
    "invalid-events": load.InvalidEventLoad,
    "running-counts": aggregates.RunningCounts,
    "trending-products": aggregates.TrendingProducts,
    "device-state": aggregates.DeviceState,
    "reject-alerts": aggregates.RejectAlerts,
    "first-copies": dedup.Deduplication,
    "sessions": visits.LiveSessions,
    "view-to-cart": visits.ViewToCart,
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    if arguments.command == "jobs":
        _describe_jobs(arguments.job)
        return 0
    spark = spark or build_session(arguments.master)
    failure_recorder = nullcontext()
    if "warehouse" in arguments and arguments.command != "sql":
        failure_recorder = alerts.recording_failure(
            spark, arguments.warehouse, arguments.command
        )
    with failure_recorder:
        return arguments.action(spark, arguments) or 0


def _describe_jobs(job_name: str | None) -> None:
    if job_name is None:
        for name, job in discover_jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    job = discover_jobs()[job_name]
    print(inspect.getdoc(job))
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is not parameter.empty:
            print(f"  --set {name}=...  (default: {parameter.default})")


def _run(spark: SparkSession, arguments: Arguments) -> int:
    """Run a built-in job on a data directory; exit with status 1 if any of its checks fail."""
    result = discover_jobs()[arguments.job](
        spark, arguments.data, **dict(arguments.set)
    )
    _write_or_show(result, arguments)
    return int("passed" in result.columns and not result.filter("NOT passed").isEmpty())


def _init(spark: SparkSession, arguments: Arguments) -> None:
    """Create the warehouse's tables and load its static dimensions."""
    _init_warehouse(spark, arguments, arguments.reset)


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Initialize the warehouse, then stream a topic into it."""
    warehouse = _init_warehouse(spark, arguments)
    job = load.WarehouseLoad(warehouse, arguments.checkpoint)
    if arguments.publish:
        database = Database.from_settings(spark, required=True)
        publish.publish_warehouse(warehouse, database)
        job = load.DatabaseLoad(warehouse, database, arguments.checkpoint)
    _run_stream(job, arguments)


def _load_incremental(spark: SparkSession, arguments: Arguments) -> None:
    """Incrementally load any unread records from the topic."""
    loaded = load_unread(
        _open_warehouse(spark, arguments), open_topic(spark, arguments.source)
    )
    print("Loaded new records." if loaded else "Nothing new.")


def _backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Rebuild the warehouse from the document collection."""
    _init_warehouse(spark, arguments).rebuild(
        files.read_documents(spark, arguments.documents)
    )


def _retry(spark: SparkSession, arguments: Arguments) -> None:
    """Reprocess rejected events whose missing product or hour now exists in the dimensions."""
    reprocessor = RejectedEventReprocessor(_open_warehouse(spark, arguments))
    reprocessor.run(arguments.extend_calendar)
    print(f"{reprocessor.open_rejects().count()} events remain rejected.")


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Merge the fact table's loads for uncompacted days to avoid aggregating them on read."""
    _open_warehouse(spark, arguments).fact_view.compact()


def _sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run a Spark SQL query on the warehouse's tables."""
    _open_warehouse(spark, arguments).create_views()
    _write_or_show(spark.sql(arguments.query), arguments)


def _archive(spark: SparkSession, arguments: Arguments) -> None:
    """Append the topic's valid, unarchived events to the archive's date partitions."""
    warehouse = _open_warehouse(spark, arguments)
    source = open_topic(spark, arguments.source)
    archive.archive_unread(warehouse, source, arguments.archive)


def _restore(spark: SparkSession, arguments: Arguments) -> None:
    """Restore archived events that the warehouse has not loaded."""
    warehouse = _open_warehouse(spark, arguments)
    if not (warehouse.has_positions() or warehouse.fact_view.read().isEmpty()):
        raise SystemExit(
            f"{warehouse.root} has facts from no topic; a restore may count twice."
        )
    archive.restore(archive.read_archive(spark, arguments.archive), warehouse)


def _retract(spark: SparkSession, arguments: Arguments) -> None:
    """Retract crawler views and duplicate views from the fact table."""
    retraction = Retraction(_open_warehouse(spark, arguments))
    retraction.run(open_topic(spark, arguments.source).read(spark))
    print(f"{retraction.retracted.read().count()} views have been taken back in all.")


def _restate(spark: SparkSession, arguments: Arguments) -> None:
    """Re-key archived views with another user-agent catalogue and use it for future loads."""
    archived_events = archive.read_archive(spark, arguments.archive)
    restate_agent_families(
        _open_warehouse(spark, arguments), archived_events, arguments.catalog
    )


def _schedule(spark: SparkSession, arguments: Arguments) -> int:
    """Relay, load, check and archive new records; exit with status 1 if a check fails."""
    warehouse = _open_warehouse(spark, arguments)
    source = open_topic(spark, arguments.source)
    scheduled_run = ScheduledRun(source, arguments.local, warehouse, arguments.archive)
    status = scheduled_run.run(arguments.until)
    if status.error:
        raise RuntimeError(f"The {status.failed_stage} stage failed.") from status.error
    print("Failed checks:", ", ".join(status.failed_checks) or "none")
    return int(not status.passed)


def _quality(spark: SparkSession, arguments: Arguments) -> int:
    """Run per-day data quality checks on the topic; exit with status 1 if a check fails."""
    warehouse = _open_warehouse(spark, arguments)
    records = open_topic(spark, arguments.source).read(spark)
    limits = {**quality.DEFAULT_LIMITS, **dict(arguments.limit)}
    result = quality.gate(
        quality.checks_for(warehouse, records, limits), warehouse.root
    )
    if result.passed:
        return 0
    result.report.filter("NOT passed").orderBy("day", ascending=False).show()
    return 1


def _alerts(spark: SparkSession, arguments: Arguments) -> int:
    """Show new alerts for a topic and its warehouse; exit with status 1 if there are any."""
    warehouse = _open_warehouse(spark, arguments)
    source = open_topic(spark, arguments.source)
    committed_offsets = warehouse.positions()
    records = source.read(spark)
    commits = [
        (
            0,
            "warehouse",
            *offset_range.partition,
            committed_offsets.get(offset_range.partition),
            None,
        )
        for offset_range in source.ranges(spark)
    ]
    current_alerts = alerts.get_current_alerts(
        records,
        create_small_dataframe(spark, commits, INPUT_TABLES["group_commits"]),
        quality.checks_for(warehouse, records),
        Table(spark, warehouse.root, JOB_ATTEMPTS).read(),
        arguments.as_of or datetime.now(UTC),
        max_pending=arguments.max_pending,
    )
    new_alerts = alerts.record_new_alerts(current_alerts, warehouse.root)
    _write_or_show(new_alerts, arguments)
    return int(not new_alerts.isEmpty())


def _publish(spark: SparkSession, arguments: Arguments) -> None:
    """Bring the database in spark.footfall.database.url up to date with the warehouse."""
    database = Database.from_settings(spark, required=True)
    publish.publish_warehouse(_open_warehouse(spark, arguments), database)
    publish.published_sizes(database).show()


def _export(spark: SparkSession, arguments: Arguments) -> None:
    """Export every document as a JSON message to Kafka or a directory."""
    target = open_topic(spark, arguments.target)
    sink = (
        target
        if isinstance(target, KafkaTopic)
        else Table(spark, arguments.target, MESSAGES)
    )
    if sink is target and not arguments.quarantine:
        raise SystemExit(
            "An export to Kafka needs --quarantine, a folder for broken lines."
        )
    messages = files.read_messages(spark, arguments.documents)
    quarantine = Table(
        spark, arguments.quarantine or arguments.target, CORRUPT_LINES_TABLE
    )
    quarantine.append(messages.filter("malformed"), arguments.name)
    sink.append(messages.filter("NOT malformed"), arguments.name)
    print(
        f"{quarantine.read_append(arguments.name).count()} broken lines are in {quarantine.path}."
    )


def _relay(spark: SparkSession, arguments: Arguments) -> None:
    """Copy unread messages to Kafka or, given a plain name, to a table in the job directory."""
    target = open_topic(spark, arguments.target)
    if isinstance(target, KafkaTopic):
        _run_stream(Relay(spark, arguments.folder, target.name, target), arguments)
    else:
        _run_stream(Relay(spark, arguments.folder, arguments.target), arguments)


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Run a streaming analytics job."""
    _run_stream(STREAM_JOBS[arguments.job](spark, arguments.folder), arguments)


def _init_warehouse(
    spark: SparkSession, arguments: Arguments, reset: bool = False
) -> Warehouse:
    warehouse = Warehouse(spark, arguments.warehouse)
    country_lines = files.read_country_file(spark, arguments.countries)
    warehouse.set_up(
        country_lines, files.read_product_files(spark, arguments.products), reset
    )
    warehouse.choose_catalog(arguments.catalog)
    return warehouse


def _open_warehouse(spark: SparkSession, arguments: Arguments) -> Warehouse:
    warehouse = Warehouse(spark, arguments.warehouse)
    if not all(table.exists() for table in warehouse.static_tables):
        raise SystemExit(
            f"{arguments.warehouse} holds no warehouse; run 'footfall init' first."
        )
    return warehouse


def _write_or_show(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


def _run_stream(job: StreamJob, arguments: Arguments) -> None:
    source = open_topic(job.spark, arguments.source)
    trigger_seconds = None if arguments.once else arguments.trigger_seconds
    job.start(source, arguments.batch_size or None, trigger_seconds).awaitTermination()


def _parse_assignment(text: str) -> tuple[str, object]:
    """Split ``name=value``, parsing the value as JSON, a date or a datetime where possible."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    for parse in (json.loads, date.fromisoformat, datetime.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of the configuration"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    jobs_parser = subparsers.add_parser(
        "jobs", help="List the ready-made jobs, or describe one."
    )
    jobs_parser.add_argument("job", nargs="?", choices=discover_jobs(), metavar="JOB")
    path_help = {
        "data": "folder with the input tables",
        "source": "kafka://SERVERS/TOPIC, or Parquet records",
        "target": "kafka://SERVERS/TOPIC, or its stand-in",
        "local": "folder of the local topic",
        "warehouse": "folder of the warehouse",
        "countries": "the country file (CSV)",
        "products": "the product dictionary (JSON files)",
        "documents": "the document collection (JSON lines or .parquet)",
        "archive": "folder of the archive",
        "folder": "folder for the job's tables and checkpoint",
    }
    assignment_kwargs = {"type": _parse_assignment, "action": "append", "default": []}

    def add_command(
        name: str, action: Callable, *required_paths: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for path in required_paths:
            subparser.add_argument(f"--{path}", required=True, help=path_help[path])
        if "products" in required_paths:
            subparser.add_argument(
                "--catalog", choices=CATALOGS, help="how to name user agents"
            )
        return subparser

    def add_streaming_options(
        subparser: argparse.ArgumentParser, batch_size: int
    ) -> None:
        subparser.add_argument(
            "--batch-size",
            type=int,
            default=batch_size,
            help="records per batch, 0 to suit the cluster (default: %(default)s)",
        )
        subparser.add_argument(
            "--trigger-seconds",
            type=int,
            default=TRIGGER_SECONDS,
            help="time between batches (default: %(default)s)",
        )
        subparser.add_argument(
            "--once", action="store_true", help="stop after catching up"
        )

    run_parser = add_command("run", _run, "data")
    run_parser.add_argument(
        "job", choices=discover_jobs(), metavar="JOB", help="see 'footfall jobs'"
    )
    run_parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        help="a parameter of the job",
        **assignment_kwargs,
    )

    sql_parser = add_command("sql", _sql, "warehouse")
    sql_parser.add_argument("query")

    init_paths = ("warehouse", "countries", "products")
    init_parser = add_command("init", _init, *init_paths)
    init_parser.add_argument(
        "--reset", action="store_true", help="empty the existing tables"
    )

    load_parser = add_command("load", _load, "source", *init_paths)
    load_parser.add_argument(
        "--checkpoint", help="by default a folder in the warehouse"
    )
    load_parser.add_argument(
        "--publish", action="store_true", help="add each batch to the database"
    )
    add_streaming_options(load_parser, LOAD_BATCH_SIZE)

    add_command("load-new", _load_incremental, "source", "warehouse")
    add_command("backfill", _backfill, "documents", *init_paths)
    add_command("publish", _publish, "warehouse")
    add_command("compact", _compact, "warehouse")

    retry_parser = add_command("retry", _retry, "warehouse")
    retry_parser.add_argument(
        "--extend-calendar", action="store_true", help="add missing hours first"
    )

    add_command("archive", _archive, "source", "warehouse", "archive")
    add_command("restore", _restore, "archive", "warehouse")
    add_command("retract", _retract, "source", "warehouse")

    restate_parser = add_command("restate", _restate, "archive", "warehouse")
    restate_parser.add_argument("--catalog", choices=CATALOGS, default="full")

    datetime_kwargs = {"type": datetime.fromisoformat, "metavar": "TIME"}
    schedule_parser = add_command(
        "schedule", _schedule, "source", "local", "warehouse", "archive"
    )
    schedule_parser.add_argument(
        "--until", help="stop before the first records of this time", **datetime_kwargs
    )

    alerts_parser = add_command("alerts", _alerts, "source", "warehouse")
    alerts_parser.add_argument(
        "--as-of",
        help="measure silence up to this time; by default now",
        **datetime_kwargs,
    )
    alerts_parser.add_argument(
        "--max-pending", type=int, default=alerts.MAX_CONSUMER_LAG, metavar="RECORDS"
    )
    for subparser in (run_parser, sql_parser, alerts_parser):
        subparser.add_argument(
            "--output", help="new folder for the result; by default it is shown"
        )

    quality_parser = add_command("quality", _quality, "source", "warehouse")
    quality_parser.add_argument(
        "--limit", metavar="CHECK=PERCENT", help="change a limit", **assignment_kwargs
    )

    export_parser = add_command("export", _export, "documents", "target")
    export_parser.add_argument(
        "--name", default="export", help="a folder takes each name only once"
    )
    export_parser.add_argument(
        "--quarantine", help="folder for broken lines; by default the target"
    )

    add_streaming_options(
        add_command("relay", _relay, "source", "target", "folder"), RELAY_BATCH_SIZE
    )

    stream_parser = add_command("stream", _stream, "source", "folder")
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    add_streaming_options(stream_parser, 0)
    return parser
