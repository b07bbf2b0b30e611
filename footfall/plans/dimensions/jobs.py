"""Load and extend the dimensions. Jobs are idempotent: reruns on the same folder add no rows."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics.operations import early_events
from footfall.operators.decode import decode
from footfall.operators.dimensions import (
    extract_dimension_members,
    parse_countries,
    build_product_history,
)
from footfall.operators.enrich import with_agent_families
from footfall.operators.validate import VALIDATED_FIELDS, filter_valid_events
from footfall.plans.inputs import Inputs
from footfall.sources.tables import Table
from footfall.sources.workspace import new_folder
from footfall.warehouse.star import Warehouse


def dim_date_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the date dimension with one row per hour of 2020, regardless of the input data."""
    warehouse = _open_warehouse(spark, folder)
    warehouse.load_calendar()
    return warehouse.dim_date.read()


def calendar_extension(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Extend the date dimension with any missing hours needed to load the valid events.

    Returns the rows for hours outside 2020, each with the number of ``events`` that reference it.
    """
    warehouse = _open_warehouse(spark, folder)
    if not warehouse.dim_date.exists():
        warehouse.load_calendar()
    events = decode(Inputs(spark, data_dir).messages, VALIDATED_FIELDS)
    return warehouse.extend_calendar(filter_valid_events(events))


def country_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspect the country file before it is loaded.

    Returns every line after the header with its eleven typed fields. A line is ``malformed`` if it
    has the wrong number of fields or a numeric code that is not an integer.
    """
    return parse_countries(Inputs(spark, data_dir).country_lines).drop("line_text")


def dim_territory_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the territory dimension from the country file and return the stored table.

    Lines are deduplicated by case-insensitive two-letter code, keeping the first. Hosts without a
    country map to the unknown member (-1). Suspect lines are recorded in ``country_problems``.
    """
    warehouse = _open_warehouse(spark, folder)
    warehouse.load_territories(Inputs(spark, data_dir).country_lines)
    return warehouse.dim_territory.read()


def dim_product_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the product dimension from the JSON dictionary files and return the stored table.

    Each product's name comes from its latest valid entry. Malformed files, non-numeric ids and
    non-string or overlong names are quarantined in ``product_problems``.
    """
    warehouse = _open_warehouse(spark, folder)
    warehouse.load_products(Inputs(spark, data_dir).product_files)
    return warehouse.dim_product.read()


def product_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's name history, for interpreting older reports.

    A name is valid from its ``first_file`` until ``replaced_in_file``, which is null for the
    current name.
    """
    return build_product_history(Inputs(spark, data_dir).product_files)


def late_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving products, viewed before they were in the dictionary, to plan retries.

    The load rejects such events. Returns each product with its arrival time, the number of earlier
    events and the maximum delay. Files without a logged arrival are ignored.
    """
    inputs = Inputs(spark, data_dir)
    return early_events(inputs.messages, inputs.product_files, inputs.product_arrivals)


def dim_browser_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Add new browsers from the topic's valid events and return the full browser dimension.

    The merge is insert-only, so manually corrected names are preserved.
    """
    inputs = Inputs(spark, data_dir)
    return _upsert_agent_families(
        _open_warehouse(spark, folder).dim_browser, inputs.browsers, inputs.messages
    )


def dim_os_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Add new operating systems from the topic's valid events and return the full OS dimension.

    The merge is insert-only, so manually corrected names are preserved.
    """
    inputs = Inputs(spark, data_dir)
    return _upsert_agent_families(
        _open_warehouse(spark, folder).dim_os, inputs.systems, inputs.messages
    )


def _upsert_agent_families(
    dimension: Table, initial_members: DataFrame, records: DataFrame
) -> DataFrame:
    if not dimension.exists():
        dimension.replace(initial_members)
    events = filter_valid_events(decode(records, (*VALIDATED_FIELDS, "user_agent")))
    dimension.insert_absent(
        extract_dimension_members(with_agent_families(events), dimension.spec)
    )
    return dimension.read()


def _open_warehouse(spark: SparkSession, folder: str | None) -> Warehouse:
    return Warehouse(spark, folder or new_folder(spark, "warehouse"))
