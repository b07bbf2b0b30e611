"""Decode JSON messages into typed events, and encode documents as JSON messages."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import json
from footfall.functions.clock import parse_timestamp
from footfall.functions.columns import with_pushdown_barrier
from footfall.schema import DOCUMENT_FIELDS, EVENT_FIELDS, OPTION_FIELDS, to_ddl


def decode(records: DataFrame, fields: Iterable[str] = EVENT_FIELDS) -> DataFrame:
    """Parse the JSON ``payload`` and add the requested event fields and a ``malformed`` flag.

    A payload that is not a single complete UTF-8 JSON object is malformed, and all its fields are
    null. A type mismatch nulls only the affected field, except that string fields accept any value
    as its JSON text. Supports both batch and streaming DataFrames.
    """
    fields = list(fields)
    raw_types = {
        name: "variant" if name == "time_stamp" else "string" for name in fields
    }
    raw_schema = f"struct<{to_ddl({**raw_types, json.END_FIELD: 'string'})}>"
    raw = F.col("_raw")
    typed_columns = [_cast_field(name, raw[name]).alias(name) for name in fields]
    return (
        records.withColumn("_raw", json.decode_utf8(F.col("payload")))
        .withColumn("_raw", json.parse(json.escape_json(raw, "time_stamp"), raw_schema))
        .withColumn("_raw", json.parsed_object(raw))
        .select(
            *records.columns,
            with_pushdown_barrier(raw.isNull().alias("malformed"), *typed_columns),
        )
    )


def cast_documents_to_events(documents: DataFrame) -> DataFrame:
    """Cast document columns to the types that :func:`decode` produces."""
    return documents.withColumns(
        {
            "local_time": parse_timestamp(F.col("local_time")),
            "recommendation": F.col("recommendation").cast("string"),
        }
    )


def encode_documents(documents: DataFrame) -> DataFrame:
    """Serialize each document to a message with a null ``record_key`` and a JSON ``payload``."""
    return documents.select(
        F.lit(None).cast("binary").alias("record_key"),
        F.to_json(F.struct(*DOCUMENT_FIELDS)).cast("binary").alias("payload"),
    )


def parse_documents(messages: DataFrame) -> DataFrame:
    """Parse :func:`encode_documents` output into document fields and a string ``payload``."""
    payload = F.col("payload").cast("string")
    return messages.select(
        F.from_json(payload, to_ddl(DOCUMENT_FIELDS)).alias("document"),
        payload.alias("payload"),
    ).select("document.*", "payload")


def _cast_field(name: str, raw: Column) -> Column:
    if name == "time_stamp":
        return F.when(F.schema_of_variant(raw) == "BIGINT", raw.try_cast("bigint"))
    if name == "local_time":
        return parse_timestamp(raw)
    if name == "option":
        return _parse_options(raw)
    return json.unescape_value(raw)


def _parse_options(options_json: Column) -> Column:
    """Parse the option array, returning null for a JSON string that only looks like an array.

    The payload is reparsed only if one of its strings may start with a bracket.
    """
    payload = F.col("payload").cast("string")
    marked_json = F.from_json(json.mark_strings(payload), "` option` string")[" option"]
    is_ambiguous = payload.contains('"[') | payload.contains("\\u005")
    is_array = options_json.startswith("[") & (
        ~is_ambiguous | marked_json.startswith("[")
    )

    def unescape_option(option: Column) -> Column:
        fields = (
            json.unescape_value(option[name]).alias(name) for name in OPTION_FIELDS
        )
        return F.when(option.isNotNull(), F.struct(*fields))

    return F.when(
        is_array,
        F.transform(F.from_json(options_json, EVENT_FIELDS["option"]), unescape_option),
    )
