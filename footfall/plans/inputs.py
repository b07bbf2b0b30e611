"""Job inputs: the tables in a data directory and the dimensions derived from them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall import schema
from footfall.operators.dimensions import (
    build_date_dimension,
    build_product_dimension,
    build_territory_dimension,
)
from footfall.sizing import spread
from footfall.sources.inputs import input_path, read_input
from footfall.sources.topics import FileTopic


def _table(name: str, description: str) -> property:
    return property(
        lambda self: read_input(self.spark, self.data_dir, name), doc=description
    )


@dataclass(frozen=True)
class Inputs:
    """Lazy DataFrames over a data directory."""

    spark: SparkSession
    data_dir: str

    documents = _table(
        "behavior_docs", "The document collection, one row per tracked event."
    )
    records = _table("topic_records", "The message log as a batch.")
    commits = _table("group_commits", "The log of consumer groups' positions.")
    country_lines = _table("country_lines", "The lines of the country file.")
    product_files = _table("product_files", "The files of the product dictionary.")
    product_arrivals = _table("product_arrivals", "When each dictionary file arrived.")
    facts = _table("stored_facts", "The fact table of an existing warehouse.")
    browsers = _table(
        "stored_browsers", "The browser dimension of an existing warehouse."
    )
    systems = _table("stored_systems", "The system dimension of an existing warehouse.")
    fact_batches = _table(
        "fact_batches", "Unchecked fact rows that micro-batches handed over."
    )
    attempts = _table("job_attempts", "The scheduler's log of attempts to run a job.")

    @property
    def messages(self) -> DataFrame:
        """The message log, partitioned across all cores for jobs that parse every payload."""
        return spread(self.records, "record_offset")

    @property
    def topic(self) -> FileTopic:
        """The message log as a streaming source."""
        return FileTopic(input_path(self.data_dir, "topic_records"))

    @property
    def calendar(self) -> DataFrame:
        """The standard date dimension."""
        return build_date_dimension(self.spark)

    @property
    def territories(self) -> DataFrame:
        """The territory dimension built from the country file."""
        return build_territory_dimension(self.country_lines)

    @property
    def products(self) -> DataFrame:
        """The product dimension built from the product dictionary."""
        return build_product_dimension(self.product_files)

    @property
    def star(self) -> dict[str, DataFrame]:
        """The star schema: the stored fact table and its five dimensions, keyed by table name."""
        return {
            schema.DIM_DATE.name: self.calendar,
            schema.DIM_TERRITORY.name: self.territories,
            schema.DIM_PRODUCT.name: self.products,
            schema.DIM_BROWSER.name: self.browsers,
            schema.DIM_OS.name: self.systems,
            schema.FACT_VIEW.name: self.facts,
        }
