"""Operational metrics: scheduled job reliability and late-arriving product dictionary entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import utc_date
from footfall.functions.text import whole_number
from footfall.operators.decode import decode
from footfall.operators.dimensions import get_valid_product_entries
from footfall.operators.joins import lookup
from footfall.operators.validate import VALIDATED_FIELDS, filter_valid_events


def job_runs(attempts: DataFrame) -> DataFrame:
    """Aggregate attempts into one row per job and run.

    ``outcome`` is ``succeeded`` if any attempt succeeded, otherwise the latest attempt's outcome.
    """
    outcome = F.col("outcome")
    ended_at = F.col("ended_at")
    success = F.max(F.when(outcome == "succeeded", outcome))
    return attempts.groupBy("job_name", "run_id").agg(
        F.coalesce(success, F.max_by(outcome, F.struct(ended_at, "attempt_id"))).alias(
            "outcome"
        ),
        F.count("*").alias("attempts"),
        F.count_if(outcome == "failed").alias("failures"),
        F.min("started_at").alias("started_at"),
        F.min(F.when(outcome == "failed", ended_at)).alias("first_failure_at"),
        F.max(ended_at).alias("ended_at"),
    )


def daily_reliability(attempts: DataFrame) -> DataFrame:
    """Summarize run outcomes and maximum duration by job and start date."""
    outcome = F.col("outcome")
    duration_seconds = F.unix_seconds("ended_at") - F.unix_seconds("started_at")
    return (
        job_runs(attempts)
        .groupBy("job_name", utc_date(F.unix_seconds("started_at")).alias("day"))
        .agg(
            F.count("*").alias("runs"),
            F.sum("attempts").alias("attempts"),
            F.count_if(outcome == "succeeded").alias("succeeded"),
            F.count_if((outcome == "succeeded") & (F.col("failures") > 0)).alias(
                "saved_by_retry"
            ),
            F.count_if(outcome == "failed").alias("failed"),
            F.max(duration_seconds).alias("longest_seconds"),
        )
    )


def early_events(
    records: DataFrame, product_files: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Count each product's valid events that reached the topic before its first valid entry."""
    first_arrivals = (
        get_valid_product_entries(product_files)
        .join(arrivals, "file_no")
        .groupBy("product_id")
        .agg(F.min("arrived_at").alias("known_since"))
    )
    events = filter_valid_events(decode(records, VALIDATED_FIELDS))
    events = events.select(
        whole_number(F.col("product_id")).alias("product_id"), "appended_at"
    )
    wait_seconds = F.unix_seconds("known_since") - F.unix_seconds("appended_at")
    return (
        lookup(events, first_arrivals, ["product_id"], "inner")
        .filter(F.col("appended_at") < F.col("known_since"))
        .groupBy("product_id", "known_since")
        .agg(
            F.count("*").alias("early_events"),
            F.max(wait_seconds).alias("longest_wait_seconds"),
        )
    )
