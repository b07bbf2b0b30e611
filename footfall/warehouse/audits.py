"""Data quality audits for warehouse inputs and stored tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import whole_number
from footfall.operators.constraints import (
    ACCEPTED,
    INVALID,
    REJECTED,
    get_accepted_batch_rows,
    check_table_constraints,
    build_constraint_rules,
)
from footfall.operators.ordered import CHUNK, chunk_by_counter, running_sum
from footfall.schema import GRAIN_FIELDS, PARTITION_COLUMNS, TableSpec
from footfall.session import create_small_dataframe
from footfall.sources.workspace import materialize


def reconcile_record_counts(classified: DataFrame) -> DataFrame:
    """Count the total, invalid, rejected and loaded records in each partition."""
    outcomes = {"invalid": INVALID, "rejected": REJECTED, "loaded": ACCEPTED}
    return classified.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("records"),
        *(
            F.count_if(F.col("outcome") == value).alias(name)
            for name, value in outcomes.items()
        ),
    )


def audit_foreign_keys(
    batch_rows: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count matched and orphan batch rows, orphan views and missing keys for each dimension.

    ``dimensions`` maps a name such as ``product`` to the table whose key is ``product_id``. All
    keys are counted in one pass, and only their distinct values are joined.
    """
    spark = batch_rows.sparkSession
    foreign_key_cols = [
        F.col(f"{name}_id").cast("string").alias(name) for name in dimensions
    ]
    raw_key = F.col("written")
    key = F.when(F.col("dimension") == "product", whole_number(raw_key))
    key_counts = (
        batch_rows.distinct()
        .unpivot("total_view", foreign_key_cols, "dimension", "written")
        .groupBy("dimension", "written")
        .agg(F.count("*").alias("rows"), F.sum("total_view").alias("views"))
        .withColumn("key", key.otherwise(raw_key.try_cast("bigint")))
    )
    dimension_keys = [
        table.select(F.lit(name).alias("dimension"), F.col(f"{name}_id").alias("key"))
        for name, table in dimensions.items()
    ]
    known_keys = (
        reduce(DataFrame.union, dimension_keys)
        .distinct()
        .withColumn("known", F.lit(True))
    )
    dimension_names = create_small_dataframe(
        spark, [(name,) for name in dimensions], {"dimension": "string"}
    )
    is_orphan = F.col("known").isNull()
    return (
        key_counts.join(known_keys, ["dimension", "key"], "left")
        .unionByName(dimension_names, allowMissingColumns=True)
        .groupBy("dimension")
        .agg(
            F.zeroifnull(F.sum(F.when(~is_orphan, F.col("rows")))).alias(
                "matched_rows"
            ),
            F.zeroifnull(F.sum(F.when(is_orphan, F.col("rows")))).alias("orphan_rows"),
            F.zeroifnull(F.sum(F.when(is_orphan, F.col("views")))).alias(
                "orphan_views"
            ),
            F.count(F.when(is_orphan, raw_key)).alias("missing_keys"),
        )
    )


def find_key_conflicts(stored_facts: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Return fact ids that map to multiple grains across stored facts and accepted batch rows."""
    accepted_rows = get_accepted_batch_rows(batch_rows.distinct())
    return (
        stored_facts.unionByName(accepted_rows, allowMissingColumns=True)
        .groupBy("id", *GRAIN_FIELDS)
        .agg(
            F.sum("total_view").alias("total_view"),
            F.bool_or(F.col("batch_id").isNull()).alias("is_stored"),
        )
        .groupBy("id")
        .agg(
            F.count("*").alias("grains"),
            F.count_distinct("store_id").alias("stores"),
            F.sum("total_view").alias("total_view"),
            F.bool_or("is_stored").alias("is_stored"),
        )
        .filter(F.col("grains") > 1)
    )


def audit_replays(batch_rows: DataFrame) -> DataFrame:
    """Report the duplicate rows and excess views delivered in each batch."""
    delivery_count = F.col("count")
    views = F.col("total_view")
    batch_stats = materialize(
        batch_rows.groupBy(*batch_rows.columns)
        .count()
        .groupBy("batch_id")
        .agg(
            F.sum(delivery_count).alias("rows_received"),
            F.count("*").alias("rows_distinct"),
            F.sum(views).alias("views"),
            F.sum((delivery_count - 1) * views).alias("excess_views"),
            F.bool_or(delivery_count > 1).alias("replayed"),
        )
    )
    chunked = chunk_by_counter(batch_stats, "batch_id")
    return running_sum(chunked, "running_views", F.col("views"), ["batch_id"]).drop(
        CHUNK
    )


def audit_constraints(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]
) -> DataFrame:
    """Count the checked and violating rows for each declared table constraint."""

    def audit_table(spec: TableSpec) -> DataFrame:
        rules = list(build_constraint_rules(spec))
        failure_counts = [
            F.count_if(F.array_contains("reasons", rule)).alias(rule) for rule in rules
        ]
        return (
            check_table_constraints(tables[spec.name], spec, tables)
            .agg(F.count("*").alias("rows_checked"), *failure_counts)
            .unpivot("rows_checked", rules, "rule", "rows_failed")
            .select(
                F.lit(spec.name).alias("table_name"),
                "rule",
                "rows_checked",
                "rows_failed",
            )
        )

    return reduce(DataFrame.union, map(audit_table, specs))
