"""Merge and audit incoming fact rows from micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.constraints import (
    get_accepted_batch_rows,
    get_rejected_batch_rows,
)
from footfall.operators.facts import merge_by_id
from footfall.plans.inputs import Inputs
from footfall.session import run_concurrently, collect_scalar
from footfall.sources.tables import store
from footfall.sources.workspace import new_folder
from footfall.warehouse import audits
from footfall.warehouse.handover import IdempotentFactWriter


def fact_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Add incoming view counts to the existing facts by grain and return the merged table.

    Redelivered rows are counted once, and rows that violate constraints are quarantined. To
    simulate a restart, the batches are merged in two runs that both include the median batch.
    """
    inputs = Inputs(spark, data_dir)
    writer = IdempotentFactWriter(spark, folder or new_folder(spark, "warehouse"))
    batches = inputs.fact_batches
    batch_id = F.col("batch_id")
    median_batch_id, *_ = run_concurrently(
        spark,
        lambda: collect_scalar(batches, F.percentile_approx(batch_id, 0.5, 100)),
        lambda: writer.facts.exists() or writer.facts.inherit(inputs.facts),
    )
    writer.merge(batches.filter(batch_id <= median_batch_id))
    writer.merge(batches.filter(batch_id >= median_batch_id))
    return writer.facts.read()


def fact_upsert_by_id(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert incoming view counts by fact id, for consumers that rely on unique ids.

    Views are summed and the other columns keep their first written values. Ids exclude the store,
    so one store can be credited with another's views; :func:`fact_upsert` avoids this.
    """
    inputs = Inputs(spark, data_dir)
    merged = merge_by_id(
        inputs.facts, get_accepted_batch_rows(inputs.fact_batches.distinct())
    )
    return store(merged, folder or new_folder(spark, "warehouse"), "fact_view_by_id")


def fact_batch_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct incoming rows that violate fact table constraints, with ``reasons``.

    A row needs an id of at most 100 characters, numeric product and store ids, and URLs of at most
    255 characters.
    """
    return get_rejected_batch_rows(Inputs(spark, data_dir).fact_batches.distinct())


def fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many incoming rows would be rejected if foreign keys were enforced.

    Returns one row per dimension with counts of distinct matched and orphaned rows, the views of
    the orphaned rows, and the number of distinct missing keys.
    """
    inputs = Inputs(spark, data_dir)
    dimensions = {
        "product": inputs.products,
        "territory": inputs.territories,
        "date": inputs.calendar,
        "browser": inputs.browsers,
        "os": inputs.systems,
    }
    return audits.audit_foreign_keys(inputs.fact_batches, dimensions)


def fact_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids for which an upsert by id would merge unrelated views.

    Returns each id that maps to multiple grains across existing and accepted incoming rows, with
    its number of grains, stores and affected views.
    """
    inputs = Inputs(spark, data_dir)
    return audits.find_key_conflicts(inputs.facts, inputs.fact_batches)


def batch_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overcounting that replays would cause in a non-idempotent fact load.

    Returns one row per batch with its received and distinct row counts, its deduplicated views and
    ``excess_views``, and the running total of deduplicated views.
    """
    return audits.audit_replays(Inputs(spark, data_dir).fact_batches)
