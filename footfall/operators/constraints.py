"""Check fact table constraints before writing, so that one bad row cannot fail the whole load."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.keys import hour_key
from footfall.functions.rules import Rules, violates_any, violated_rules
from footfall.functions.text import whole_number
from footfall.operators.joins import flag_members, join_summary, lookup
from footfall.operators.validate import VALIDATED_FIELDS, validity_rules
from footfall.schema import MAX_ID_LENGTH, MAX_URL_LENGTH, TableSpec

CONSTRAINT_FIELDS = (*VALIDATED_FIELDS, "store_id", "current_url", "referrer_url")

INVALID = "invalid"
REJECTED = "rejected"
ACCEPTED = "accepted"


def classify_events(
    events_df: DataFrame, products_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Validate each event, adding its ``outcome`` and any violated rules as ``reasons``.

    An event is ``invalid`` if it fails a validity rule, else ``rejected`` if it violates the fact
    table's type, length or foreign key constraints, else ``accepted``.
    """
    product_keys_df = products_df.select(F.col("product_id").alias("_product"))
    hour_keys_df = calendar_df.select(F.col("date_id").alias("_hour"))
    validation_rules = validity_rules()
    constraint_rules = _event_rules()
    failure_outcome = F.when(violates_any(validation_rules), INVALID).when(
        violates_any(constraint_rules), REJECTED
    )
    # Collect violated rules only for the few events that fail a check.
    reasons = (
        F.when(F.col("outcome") == INVALID, violated_rules(validation_rules))
        .when(F.col("outcome") == REJECTED, violated_rules(constraint_rules))
        .otherwise(violated_rules({}))
    )
    return (
        events_df.withColumns(
            {
                "_product": whole_number(F.col("product_id")),
                "_hour": hour_key(F.unix_seconds("local_time")),
            }
        )
        .transform(flag_members, product_keys_df, "_product", "_product_known")
        .transform(flag_members, hour_keys_df, "_hour", "_hour_known")
        .withColumn("outcome", failure_outcome.otherwise(ACCEPTED))
        .select(*events_df.columns, "outcome", reasons.alias("reasons"))
    )


def get_rejected_batch_rows(batch_df: DataFrame) -> DataFrame:
    """Return the incoming fact rows that violate a constraint, unchanged but for ``reasons``."""
    rules = _batch_row_rules()
    return batch_df.filter(violates_any(rules)).withColumn(
        "reasons", violated_rules(rules)
    )


def get_accepted_batch_rows(batch_df: DataFrame) -> DataFrame:
    """Return the valid incoming fact rows, with product and store ids parsed as integers."""
    return batch_df.filter(~violates_any(_batch_row_rules())).withColumns(
        {name: whole_number(F.col(name)) for name in ("product_id", "store_id")}
    )


def check_table_constraints(
    df: DataFrame, spec: TableSpec, referenced_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``reasons``, listing the rules from :func:`build_constraint_rules` that a row violates.

    ``referenced_tables`` maps the name of each table referenced by a foreign key to its DataFrame.
    """
    duplicate_keys_df = (
        df.groupBy(*spec.key).agg(F.count("*").alias("_copies")).filter("_copies > 1")
    )
    flagged_df = join_summary(df, duplicate_keys_df, spec.key, "left")
    for name, table_name in spec.foreign_keys.items():
        referenced_keys_df = (
            referenced_tables[table_name]
            .select(name, F.lit(True).alias(f"_has_{name}"))
            .distinct()
        )
        flagged_df = lookup(flagged_df, referenced_keys_df, [name])
    return flagged_df.select(
        *df.columns, violated_rules(build_constraint_rules(spec)).alias("reasons")
    )


def build_constraint_rules(spec: TableSpec) -> Rules:
    """Build unique, not-null, length and foreign key rules for :func:`check_table_constraints`."""
    return {
        "key_repeated": F.col("_copies").isNotNull(),
        **{f"{name}_missing": F.col(name).isNull() for name in spec.required},
        **{
            f"{name}_long": F.length(name) > limit
            for name, limit in spec.max_lengths.items()
        },
        **{
            f"{name}_unknown": F.col(name).isNotNull() & F.col(f"_has_{name}").isNull()
            for name in spec.foreign_keys
        },
    }


def _url_rules() -> Rules:
    return {
        f"{name}_long": F.length(name) > MAX_URL_LENGTH
        for name in ("current_url", "referrer_url")
    }


def _event_rules() -> Rules:
    return {
        "product_not_number": F.col("_product").isNull(),
        "product_unknown": F.col("_product").isNotNull() & ~F.col("_product_known"),
        "store_not_number": whole_number(F.col("store_id")).isNull(),
        "date_unknown": ~F.col("_hour_known"),
        **_url_rules(),
    }


def _batch_row_rules() -> Rules:
    return {
        "id_bad": F.col("id").isNull() | (F.length("id") > MAX_ID_LENGTH),
        "product_not_number": whole_number(F.col("product_id")).isNull(),
        "store_not_number": whole_number(F.col("store_id")).isNull(),
        **_url_rules(),
    }
