"""Read the shop's raw files into the schemas of the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.decode import decode, cast_documents_to_events, encode_documents
from footfall.operators.ordered import with_row_number
from footfall.schema import to_ddl
from footfall.sizing import spread
from footfall.sources.inputs import INPUT_TABLES

_EXTENDED_JSON_PATTERN = r'\{\s*+"\$(?:oid"\s*+:\s*+("\w*+")|number(?:Long|Int)"\s*+:\s*+"(0|-?[1-9][0-9]*+)")\s*+\}'


def read_country_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a country CSV file as numbered lines. A ``.parquet`` input is already numbered."""
    if _is_parquet(path):
        return _read_table(spark, path, "country_lines")
    lines = F.split(F.regexp_replace("value", r"(\r?\n)+\z", ""), r"\r?\n")
    return (
        spark.read.text(path, wholetext=True)
        .select(F.posexplode(lines).alias("index", "line_text"))
        .select((F.col("index") + 1).cast("bigint").alias("line_no"), "line_text")
    )


def read_product_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON product dictionaries, numbered in path order, or their ``.parquet`` table."""
    if _is_parquet(path):
        return _read_table(spark, path, "product_files")
    files_df = spark.read.text(path, wholetext=True).select(
        "_metadata.file_path", "value"
    )
    numbered_df = with_row_number(files_df, "file_no", ["file_path"])
    return numbered_df.select("file_no", F.col("value").alias("body"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read and decode events from a JSON Lines dump or its ``.parquet`` table.

    A malformed line yields an event whose fields are all null, which every load rejects.
    """
    if _is_parquet(path):
        return cast_documents_to_events(
            spread(_read_table(spark, path, "behavior_docs"), "_id")
        )
    return decode(_read_dump_messages(spark, path))


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read documents as messages, flagging as ``malformed`` any that is not a complete JSON object.

    Dump lines are passed through as text, which preserves fields missing from the event schema.
    """
    if _is_parquet(path):
        messages_df = encode_documents(_read_table(spark, path, "behavior_docs"))
        return messages_df.withColumn("malformed", F.lit(False))
    return decode(_read_dump_messages(spark, path), fields=())


def _read_dump_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump, unwrapping Extended JSON IDs and integers such as ``{"$oid": "5e"}``."""
    unwrapped = F.regexp_replace("value", _EXTENDED_JSON_PATTERN, "$1$2")
    payload = F.when(F.is_valid_utf8("value"), unwrapped).otherwise(F.col("value"))
    lines_df = spark.read.text(path).filter(F.trim("value") != "")
    null_key = F.lit(None).cast("binary")
    return lines_df.select(
        null_key.alias("record_key"), payload.cast("binary").alias("payload")
    )


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(path)
