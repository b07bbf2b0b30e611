"""Count views at the fact table's grain, and merge counts from different loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.keys import fact_id
from footfall.functions.text import whole_number
from footfall.operators.constraints import ACCEPTED
from footfall.operators.enrich import fill_missing_urls
from footfall.schema import FACT_VIEW, GRAIN_FIELDS

INHERITED = "inherited"
CORRECTED = "corrected"


def count_views(checked_events: DataFrame) -> DataFrame:
    """Aggregate accepted events into fact rows. Requires ``outcome`` and the dimension keys."""
    return count_by_grain(
        with_grain_columns(checked_events.filter(F.col("outcome") == ACCEPTED))
    )


def with_grain_columns(events: DataFrame) -> DataFrame:
    """Fill null URLs and cast product and store ids to integers to match the fact table."""
    numeric_ids = {
        name: whole_number(F.col(name)) for name in ("product_id", "store_id")
    }
    return fill_missing_urls(events).withColumns(numeric_ids)


def count_by_grain(rows: DataFrame, views: Column | None = None) -> DataFrame:
    """Aggregate to the fact grain by counting rows, or by summing ``views`` if provided."""
    total_views = F.count("*") if views is None else F.sum(views)
    aggregated = rows.groupBy(*GRAIN_FIELDS).agg(total_views.alias("total_view"))
    return aggregated.select(fact_id().alias("id"), *GRAIN_FIELDS, "total_view")


def merge_by_grain(facts: DataFrame) -> DataFrame:
    """Sum fact rows with the same grain. The merge is commutative and associative.

    Each grain keeps its smallest id. Rows imported from an existing warehouse are flagged
    ``inherited``, and their ids take precedence because other systems may already reference them.
    Grains whose view count was corrected to zero are dropped.
    """
    inherited_id = F.min(F.when(F.col(INHERITED), F.col("id")))
    merged = facts.groupBy(*GRAIN_FIELDS).agg(
        F.coalesce(inherited_id, F.min("id")).alias("id"),
        F.sum("total_view").alias("total_view"),
        F.max(INHERITED).alias(INHERITED),
        F.max(CORRECTED).alias(CORRECTED),
    )
    return merged.filter(~F.col(CORRECTED) | (F.col("total_view") != 0))


def with_origin_flags(
    facts: DataFrame, inherited: bool = False, corrected: bool = False
) -> DataFrame:
    """Add the flags required by :func:`merge_by_grain`."""
    return facts.withColumns({INHERITED: F.lit(inherited), CORRECTED: F.lit(corrected)})


def merge_by_id(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by id, summing views and using first-write-wins for all other columns.

    The existing row takes precedence, then the incoming row with the lowest ``batch_id`` and grain.
    Because ids exclude the store, this can attribute one store's views to another.
    """
    precedence = F.struct(
        F.col("batch_id").isNotNull().alias("is_added"), "batch_id", *GRAIN_FIELDS
    )
    return (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.min(precedence).alias("first"), F.sum("total_view").alias("total_view"))
        .select("id", "first.*", "total_view")
        .select(*FACT_VIEW.columns)
    )
