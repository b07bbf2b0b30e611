"""Health alerts for the whole pipeline, from the tracker to the warehouse.

Each alert has a type, the ``subject`` it applies to, a start time (``since``) and an ``amount``
that measures its severity. Sending notifications is left to the job's scheduler.
"""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics import topic_health
from footfall.analytics.operations import job_runs
from footfall.functions.clock import DAY, HOUR
from footfall.operators.offsets import DateOrDatetime
from footfall.schema import JOB_ATTEMPTS, PARTITION_COLUMNS, TableSpec
from footfall.session import create_small_dataframe
from footfall.sources.tables import Table

ALERTS = TableSpec(
    "health_alerts",
    {"alert": "string", "subject": "string", "since": "timestamp", "amount": "bigint"},
    key=("alert", "subject", "since"),
)
OPEN_INCIDENTS = replace(ALERTS, name="open_incidents")

MIN_LOST_OFFSETS = 10
MAX_CONSUMER_LAG = 1_000

_CONSUMER_LAG_ALERT = "consumer_behind"


def detect_stalled_ingestion(hourly_flow: DataFrame) -> DataFrame:
    """Return alerts for partitions that stopped receiving records; ``amount`` is in hours."""
    since = F.timestamp_seconds(F.unix_seconds("hour_start") + HOUR)
    stalled = hourly_flow.filter("stalled")
    return _build_alerts(
        stalled, "ingestion_stalled", PARTITION_COLUMNS, since, "silent_hours"
    )


def detect_lost_offsets(gaps: DataFrame, min_lost: int) -> DataFrame:
    """Return alerts for gaps of at least ``min_lost`` offsets.

    Transaction markers cause smaller gaps, which are harmless.
    """
    large_gaps = gaps.filter(F.col("missing_records") >= min_lost)
    subject_cols = (*PARTITION_COLUMNS, "first_missing")
    return _build_alerts(
        large_gaps, "offsets_lost", subject_cols, F.col("resumed_at"), "missing_records"
    )


def detect_lagging_consumers(lag: DataFrame, max_pending: int) -> DataFrame:
    """Return alerts for consumers whose lag exceeds ``max_pending``, a sign of a stopped job."""
    lagging = lag.filter(F.col("pending_records") > max_pending)
    subject_cols = ("group_name", *PARTITION_COLUMNS)
    since = F.col("oldest_pending_at")
    return _build_alerts(
        lagging, _CONSUMER_LAG_ALERT, subject_cols, since, "pending_records"
    )


def failed_checks(daily_checks: DataFrame) -> DataFrame:
    """Return an alert per failed quality check and day; ``amount`` is the failed row count."""
    since = F.timestamp_seconds(F.unix_date("day").cast("bigint") * DAY)
    failed = daily_checks.filter(~F.col("passed"))
    return _build_alerts(
        failed, "quality_failed", ("check_name",), since, "rows_failed"
    )


def detect_failed_runs(attempts: DataFrame) -> DataFrame:
    """Return alerts for runs that never succeeded and whose last attempt failed.

    ``amount`` is the number of failed attempts.
    """
    failed = job_runs(attempts).filter("outcome = 'failed'")
    since = F.col("first_failure_at")
    return _build_alerts(
        failed, "job_failed", ("job_name", "run_id"), since, "failures"
    )


def get_current_alerts(
    records: DataFrame,
    commits: DataFrame,
    daily_checks: DataFrame,
    attempts: DataFrame,
    as_of: DateOrDatetime | None = None,
    min_lost: int = MIN_LOST_OFFSETS,
    max_pending: int = MAX_CONSUMER_LAG,
) -> DataFrame:
    """Return all topic, consumer, data quality and job alerts at ``as_of``."""
    alert_dfs = [
        detect_stalled_ingestion(topic_health.hourly_flow(records, as_of=as_of)),
        detect_lost_offsets(topic_health.offset_gaps(records), min_lost),
        detect_lagging_consumers(
            topic_health.consumer_lag(records, commits), max_pending
        ),
        failed_checks(daily_checks),
        detect_failed_runs(attempts),
    ]
    return reduce(DataFrame.union, alert_dfs)


def record_new_alerts(alerts: DataFrame, root: str) -> DataFrame:
    """Store and return the alerts that no earlier run has raised, so that each is sent once.

    Consumer lag detected by consecutive runs is a single incident, even if the offset advances.
    """
    spark = alerts.sparkSession
    label = uuid.uuid4().hex
    alert_history = Table(spark, root, ALERTS)
    incidents = Table(spark, root, OPEN_INCIDENTS)
    lag_starts = incidents.read().filter(F.col("alert") == _CONSUMER_LAG_ALERT)
    lag_starts = lag_starts.select("alert", "subject", F.col("since").alias("began"))
    joined = alerts.join(lag_starts, ["alert", "subject"], "left")
    incidents.replace(
        joined.withColumn("since", F.coalesce("began", "since")).hint("rebalance")
    )
    alert_history.append(
        incidents.read().join(alert_history.read(), list(ALERTS.key), "left_anti"),
        label,
    )
    return alert_history.read_append(label)


@contextmanager
def recording_failure(spark: SparkSession, root: str, job_name: str) -> Iterator[None]:
    """If the block raises, record a new failed run in ``job_attempts`` and re-raise."""
    started_at = datetime.now(UTC)
    try:
        yield
    except Exception:
        run_id = time.time_ns()
        attempt = run_id, run_id, job_name, started_at, datetime.now(UTC), "failed"
        attempt_df = create_small_dataframe(spark, [attempt], JOB_ATTEMPTS.columns)
        Table(spark, root, JOB_ATTEMPTS).append(attempt_df, str(run_id))
        raise


def _build_alerts(
    df: DataFrame,
    alert_type: str,
    subject_cols: tuple[str, ...],
    since: Column,
    amount_col: str,
) -> DataFrame:
    columns = F.lit(alert_type), F.concat_ws("/", *subject_cols), since, amount_col
    return df.select(*columns).toDF(*ALERTS.columns)
