"""Profile and clean the document collection."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import documents
from footfall.plans.inputs import Inputs
from footfall.sources.tables import store
from footfall.sources.workspace import new_folder


def user_agent_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the browser and OS family that the load assigns to each distinct user agent.

    The first matching substring rule applies. ``events`` is the user agent's event count.
    """
    return documents.classify_user_agents(Inputs(spark, data_dir).documents)


def user_agent_full_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct user agent in more detail than the warehouse dimensions do.

    An extended rule set also identifies crawlers, in-app browsers and tools, and adds the
    ``device_kind``, such as phone, television or console.
    """
    return documents.build_agent_catalog(Inputs(spark, data_dir).documents)


def url_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which territory each page host's traffic is attributed to.

    Returns one row per host with its territory by the load's exact match and by normalized code.
    Where the two differ, uppercase or a port maps the host's ``events`` to the unknown member.
    """
    inputs = Inputs(spark, data_dir)
    return documents.map_host_territories(inputs.documents, inputs.territories)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the 32-bit surrogate keys of all dimension members in use for hash collisions.

    Returns every territory code, browser and OS in the collection with its key, and whether it
    ``collides`` with another member of the same dimension.
    """
    return documents.audit_dimension_keys(Inputs(spark, data_dir).documents)


def event_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the product options, such as alloy or stone, for tools that cannot read arrays.

    Options are numbered from 1 within each document. A document without options gets a single row
    numbered 0.
    """
    return documents.explode_options(Inputs(spark, data_dir).documents)


def option_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the popularity of each product's variants.

    Returns one row per product, option and value, ignoring case and surrounding whitespace, with
    how often it was selected or added to the cart and its ``share`` among the option's values.
    """
    return documents.option_popularity(Inputs(spark, data_dir).documents)


def address_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate two stricter validation rules on historical data before enforcing them in the load.

    Returns per-store counts of provided and malformed email addresses, and of IP addresses that
    have the wrong format or an octet above 255.
    """
    return documents.count_invalid_addresses(Inputs(spark, data_dir).documents)


def document_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a collection before loading it, returning one row per string column.

    Counts nulls, empty strings, distinct values and values over 255 characters, and reports the
    maximum length.
    """
    return documents.profile_text_columns(Inputs(spark, data_dir).documents)


def document_dedup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a deduplicated collection, dropping events that the tracker resent under a new id.

    Among documents that match on all other fields, the one with the lowest id is kept. Returns the
    main fields of each retained document and its number of ``copies``.
    """
    deduplicated = documents.deduplicate_documents(Inputs(spark, data_dir).documents)
    stored = store(
        deduplicated, folder or new_folder(spark, "documents"), "kept_documents"
    )
    return stored.select(
        "_id", "time_stamp", "device_id", "collection", "product_id", "copies"
    )


def store_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check client clock offsets, since client time determines the hour of a fact.

    Returns each store's most common offset from server time, in 15-minute increments, with counts
    of the events that match it and of those that are off by a day or more.
    """
    return documents.estimate_clock_offsets(Inputs(spark, data_dir).documents)
