"""Enrich events with dimension keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import agent_catalog
from footfall.functions.keys import UNKNOWN_MEMBER, hour_key, member_key
from footfall.functions.urls import last_label, raw_host
from footfall.functions.user_agents import OTHER, browser_family, os_family
from footfall.operators.decode import decode
from footfall.operators.joins import join_salted, lookup
from footfall.operators.validate import filter_valid_events
from footfall.schema import LOAD_FIELDS, MISSING_URL, POSITION_FIELDS
from footfall.session import core_count
from footfall.sources.workspace import materialize

DERIVED_COLUMNS = {
    "territory_id": "bigint",
    "date_id": "bigint",
    "browser_name": "string",
    "browser_id": "bigint",
    "os_name": "string",
    "os_id": "bigint",
}

# Browser and OS parsers for each catalog. "short" uses a few rules, while "full" also recognizes
# crawlers, apps and TVs.
CATALOGS = {
    "short": (browser_family, os_family),
    "full": (agent_catalog.browser_family, agent_catalog.os_family),
}
DEFAULT_CATALOG = "short"
# Evaluating these catalogs' regexes on an event costs more than parsing its message.
EXPENSIVE_CATALOGS = frozenset({"full"})


def extract_territory_code() -> Column:
    """Extract the territory code: the last host label of ``current_url``, keeping case and port."""
    return last_label(raw_host(F.col("current_url")))


def with_territory(
    rows: DataFrame, territories: DataFrame, code: Column, name: str = "territory_id"
) -> DataFrame:
    """Add the id of the territory whose lowercased code equals ``code``, or the unknown member."""
    territory_lookup = territories.filter(F.col("country_code").isNotNull()).select(
        F.lower("country_code").alias("_code"), F.col("territory_id").alias(name)
    )
    joined = lookup(rows.withColumn("_code", code), territory_lookup, ["_code"])
    return joined.withColumn(name, F.coalesce(name, F.lit(UNKNOWN_MEMBER))).drop(
        "_code"
    )


def with_agent_families(events: DataFrame, catalog: str = DEFAULT_CATALOG) -> DataFrame:
    """Parse ``user_agent`` and add the browser and operating system names and keys.

    With :data:`EXPENSIVE_CATALOGS`, each distinct user agent in a batch is parsed only once. This
    scans the events twice, so they should be materialized or cached.
    """
    parse_distinct = catalog in EXPENSIVE_CATALOGS and not events.isStreaming
    parsed = (
        _parse_distinct_user_agents(events, catalog)
        if parse_distinct
        else _parse_user_agents(events, catalog)
    )
    return parsed.withColumns(
        {
            "browser_id": member_key(F.col("browser_name")),
            "os_id": member_key(F.col("os_name")),
        }
    )


def with_dimension_keys(
    events: DataFrame, territories: DataFrame, catalog: str = DEFAULT_CATALOG
) -> DataFrame:
    """Add all :data:`DERIVED_COLUMNS` without dropping or duplicating events."""
    enriched = with_agent_families(
        with_territory(events, territories, extract_territory_code()), catalog
    )
    return enriched.withColumn("date_id", hour_key(F.unix_seconds("local_time")))


def fill_missing_urls(events: DataFrame) -> DataFrame:
    """Replace null URLs with the warehouse placeholder, leaving empty strings unchanged."""
    return events.fillna(MISSING_URL, ["current_url", "referrer_url"])


def enrich(
    records: DataFrame, territories: DataFrame, catalog: str = DEFAULT_CATALOG
) -> DataFrame:
    """Decode the load fields, drop invalid events, add dimension keys and fill null URLs."""
    events = with_dimension_keys(
        filter_valid_events(decode(records, LOAD_FIELDS)), territories, catalog
    )
    return fill_missing_urls(events).select(
        *POSITION_FIELDS, *LOAD_FIELDS, *DERIVED_COLUMNS
    )


def _parse_user_agents(rows: DataFrame, catalog: str) -> DataFrame:
    browser_name, os_name = (
        parser(F.col("user_agent")) for parser in CATALOGS[catalog]
    )
    return rows.withColumns({"browser_name": browser_name, "os_name": os_name})


def _parse_distinct_user_agents(events: DataFrame, catalog: str) -> DataFrame:
    name_cols = ["browser_name", "os_name"]
    agents = events.groupBy("user_agent").agg(F.count("*").alias("_events"))
    # Repartition explicitly: the data is small but CPU-heavy, and AQE would coalesce it to one task.
    agents = materialize(
        _parse_user_agents(agents.repartition(core_count(events.sparkSession)), catalog)
    )
    joined = join_salted(
        events.drop(*name_cols),
        agents,
        ["user_agent"],
        F.spark_partition_id(),
        "left",
        size="_events",
    )
    return joined.fillna(OTHER, name_cols).select(
        *dict.fromkeys([*events.columns, *name_cols])
    )
