"""The three validation rules that a decoded event must pass to be loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.rules import Rules, violates_any, violated_rules
from footfall.functions.text import matches_ipv4_pattern

VALIDATED_FIELDS = ("product_id", "local_time", "ip")

# Maps each violation count column to its rule.
RULE_COUNTS = {"bad_product": "product_id", "bad_time": "local_time", "bad_ip": "ip"}


def validity_rules() -> Rules:
    """Return rules requiring a product id, a whole-second local time and an IPv4-format address."""
    local_time = F.col("local_time")
    return {
        "product_id": F.col("product_id").isNull(),
        "local_time": local_time.isNull()
        | (F.unix_micros(local_time) % 1_000_000 != 0),
        "ip": ~matches_ipv4_pattern(F.col("ip")),
    }


def is_invalid() -> Column:
    """Return true for events that violate any validation rule; never null."""
    return violates_any(validity_rules())


def validity_counts() -> list[Column]:
    """Return aggregates for total ``records``, ``invalid`` records and the :data:`RULE_COUNTS`."""
    rules = validity_rules()
    return [
        F.count("*").alias("records"),
        F.count_if(is_invalid()).alias("invalid"),
        *(F.count_if(rules[rule]).alias(name) for name, rule in RULE_COUNTS.items()),
    ]


def flag_validity(events: DataFrame) -> DataFrame:
    """Add ``reasons`` (the violated rules) and ``is_valid`` (``valid`` or ``invalid``)."""
    return events.withColumn("reasons", violated_rules(validity_rules())).withColumn(
        "is_valid", F.when(F.size("reasons") == 0, "valid").otherwise("invalid")
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the events that pass all validation rules."""
    return events.filter(~is_invalid())


def invalid_events(events: DataFrame) -> DataFrame:
    """Return the events that fail validation, with the violated rules in ``reasons``."""
    return events.filter(is_invalid()).withColumn(
        "reasons", violated_rules(validity_rules())
    )
