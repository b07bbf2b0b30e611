"""Read the input tables of a data directory with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from footfall import schema

INPUT_TABLES = {
    "behavior_docs": schema.DOCUMENT_FIELDS,
    "topic_records": schema.RECORD_FIELDS,
    "group_commits": {
        "commit_id": "bigint",
        "group_name": "string",
        "topic": "string",
        "partition_no": "bigint",
        "next_offset": "bigint",
        "committed_at": "timestamp",
    },
    "product_files": {"file_no": "bigint", "body": "string"},
    "product_arrivals": {"file_no": "bigint", "arrived_at": "timestamp"},
    "country_lines": {"line_no": "bigint", "line_text": "string"},
    "stored_facts": schema.FACT_VIEW.columns,
    "fact_batches": schema.FACT_BATCH_FIELDS,
    "stored_browsers": schema.DIM_BROWSER.columns,
    "stored_systems": schema.DIM_OS.columns,
    "job_attempts": schema.JOB_ATTEMPTS.columns,
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the :data:`INPUT_TABLES` with its declared schema."""
    return spark.read.schema(schema.to_ddl(INPUT_TABLES[name])).parquet(
        input_path(data_dir, name)
    )
