"""Run the load stages individually: decode, validate, enrich, check constraints and aggregate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics.topic_health import release_health
from footfall.operators.constraints import REJECTED, CONSTRAINT_FIELDS, classify_events
from footfall.operators.decode import decode
from footfall.operators.enrich import enrich, with_dimension_keys
from footfall.operators.facts import count_views
from footfall.operators.validate import VALIDATED_FIELDS, flag_validity
from footfall.plans.inputs import Inputs
from footfall.schema import EVENT_FIELDS, LOAD_FIELDS, POSITION_FIELDS, REJECTED_TABLE
from footfall.sources.tables import Table
from footfall.sources.workspace import new_folder
from footfall.warehouse.audits import reconcile_record_counts


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's raw bytes into typed columns, one row per record.

    A payload that is not a JSON object is flagged ``malformed`` and its fields are all null. A
    type mismatch nulls only the affected field.
    """
    return decode(Inputs(spark, data_dir).messages).select(
        *POSITION_FIELDS, "malformed", *EVENT_FIELDS
    )


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which records the load would quarantine as invalid, and why.

    An event needs a ``product_id``, a ``local_time`` in whole seconds and an ``ip`` in IPv4 format.
    Every record gets ``is_valid`` and the names of the rules it violates.
    """
    events = decode(Inputs(spark, data_dir).messages, VALIDATED_FIELDS)
    return flag_validity(events).select(*POSITION_FIELDS, "is_valid", "reasons")


def tracker_release_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute invalid events to the tracker release that sent them.

    Returns one row per ``api_version`` with its parseable record count, the violation count for
    each validation rule, and when the release was first and last seen.
    """
    return release_health(Inputs(spark, data_dir).messages)


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add dimension keys to valid events, one row per event, as the load does before aggregating.

    The territory comes from the page host's top-level domain (-1 if unknown), the hour from client
    time, and the browser and OS from the user agent. Null URLs become ``Undefine``.
    """
    inputs = Inputs(spark, data_dir)
    return enrich(inputs.messages, inputs.territories)


def constraint_rejects(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Reject valid events that violate fact table constraints before they can fail a whole write.

    Product and store ids must be 32-bit integers, product and hour must exist in their dimensions,
    and URLs are limited to 255 characters. Writes the rejected events with their payloads and
    returns their topic positions and reasons.
    """
    inputs = Inputs(spark, data_dir)
    classified = classify_events(
        decode(inputs.messages, LOAD_FIELDS), inputs.products, inputs.calendar
    )
    rejected_table = Table(
        spark, folder or new_folder(spark, "rejects"), REJECTED_TABLE
    )
    rejected_table.replace(classified.filter(F.col("outcome") == REJECTED))
    return rejected_table.read().select(*POSITION_FIELDS, "reasons")


def fact_view_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fact rows that loading the topic would produce, without writing anything.

    Useful as a dry run after the product dictionary or the country file has changed.
    """
    inputs = Inputs(spark, data_dir)
    events = decode(inputs.messages, (*CONSTRAINT_FIELDS, "user_agent"))
    classified = classify_events(events, inputs.products, inputs.calendar)
    return count_views(with_dimension_keys(classified, inputs.territories))


def load_balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile record counts to verify that the load drops nothing silently.

    Returns one row per partition, where ``records`` equals the sum of the ``invalid``, ``rejected``
    and ``loaded`` counts.
    """
    inputs = Inputs(spark, data_dir)
    events = decode(inputs.messages, CONSTRAINT_FIELDS)
    return reconcile_record_counts(
        classify_events(events, inputs.products, inputs.calendar)
    )
