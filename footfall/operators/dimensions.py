"""Build the date, territory, product, browser and operating system dimensions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import clock, json
from footfall.functions.keys import UNKNOWN_MEMBER, hour_key, member_key
from footfall.functions.rules import violated_rules
from footfall.functions.text import whole_number
from footfall.operators.joins import with_group_aggregates
from footfall.operators.ordered import with_lag
from footfall.schema import DIM_TERRITORY, MAX_NAME_LENGTH, TableSpec, to_ddl
from footfall.sources.workspace import materialize

CALENDAR_FIRST_DAY = date(2020, 1, 1)
CALENDAR_LAST_DAY = date(2020, 12, 31)

# Schema of the country CSV file, in column order.
COUNTRY_FIELDS = {
    "name": "string",
    "alpha_2": "string",
    "alpha_3": "string",
    "numeric_code": "int",
    "iso_3166_2": "string",
    "region": "string",
    "sub_region": "string",
    "intermediate_region": "string",
    "region_code": "int",
    "sub_region_code": "int",
    "intermediate_region_code": "int",
}


def build_date_dimension(
    spark: SparkSession,
    first_day: date = CALENDAR_FIRST_DAY,
    last_day: date = CALENDAR_LAST_DAY,
) -> DataFrame:
    """Build the hourly date dimension from ``first_day`` to ``last_day``, inclusive."""
    start = clock.epoch_seconds(first_day)
    end = clock.epoch_seconds(last_day) + clock.DAY
    num_years = last_day.year - first_day.year + 1
    return spark.range(start, end, clock.HOUR, num_years).select(
        *_build_date_columns(F.col("id"))
    )


def find_missing_hours(events: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return date rows and ``events`` counts for ``local_time`` hours not in ``dim_date``."""
    hour_start = (
        clock.period_index(F.unix_seconds("local_time"), clock.HOUR) * clock.HOUR
    )
    return (
        events.groupBy(hour_start.alias("seconds"))
        .agg(F.count("*").alias("events"))
        .select(*_build_date_columns(F.col("seconds")), "events")
        .join(dim_date.select("date_id"), "date_id", "left_anti")
    )


def _build_date_columns(epoch_seconds: Column) -> list[Column]:
    day = clock.utc_date(epoch_seconds)
    weekday = clock.weekday_name(F.weekday(day))
    return [
        hour_key(epoch_seconds).alias("date_id"),
        day.alias("full_date"),
        weekday.alias("day_of_week"),
        F.substring(weekday, 1, 3).alias("day_of_week_short"),
        F.dayofmonth(day).alias("day_of_month"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        clock.hour_of_day(epoch_seconds).alias("hour"),
    ]


def parse_countries(lines: DataFrame) -> DataFrame:
    """Parse the country CSV into typed fields and a ``malformed`` flag, skipping the header.

    A line is malformed if it has the wrong number of fields or a non-integer numeric code. Fields
    that can still be parsed are kept.
    """
    header_line_no = lines.agg(F.min("line_no")).scalar()
    fields = F.from_csv(
        "line_text",
        to_ddl({**COUNTRY_FIELDS, "error": "string"}),
        {"escape": '"', "columnNameOfCorruptRecord": "error"},
    )
    return (
        lines.filter(F.col("line_no") > header_line_no)
        .select("line_no", "line_text", F.inline(F.array(fields)))
        .withColumn(
            "malformed", F.col("error").isNotNull() | (F.col("line_text") == "")
        )
        .drop("error")
    )


def build_territory_dimension(lines: DataFrame) -> DataFrame:
    """Build the territory dimension from the first line per country code and the unknown member."""
    attributes = F.struct(
        F.col("alpha_2").alias("country_code"),
        F.col("name").alias("country_name"),
        "iso_3166_2",
        "region",
        "sub_region",
        "intermediate_region",
    )
    countries = (
        parse_countries(lines)
        .filter(F.col("alpha_2").isNotNull())
        .groupBy(F.lower("alpha_2").alias("code"))
        .agg(F.min_by(attributes, "line_no").alias("first"))
        .select(member_key(F.col("code")).alias("territory_id"), "first.*")
    )
    unknown_member = lines.sparkSession.range(
        UNKNOWN_MEMBER, UNKNOWN_MEMBER + 1, numPartitions=1
    )
    return countries.unionByName(
        unknown_member.toDF(*DIM_TERRITORY.key), allowMissingColumns=True
    )


def country_problems(lines: DataFrame) -> DataFrame:
    """Return lines that are malformed or have a missing or duplicate code, with ``reasons``."""
    countries = parse_countries(lines).withColumn("code", F.lower("alpha_2"))
    rules = {
        "malformed": F.col("malformed"),
        "code_missing": F.col("code").isNull(),
        "code_repeated": F.col("code").isNotNull()
        & (F.col("line_no") > F.col("first_line")),
    }
    return (
        with_group_aggregates(countries, ["code"], first_line=F.min("line_no"))
        .select("line_no", "line_text", violated_rules(rules).alias("reasons"))
        .filter(F.size("reasons") > 0)
    )


def parse_product_entries(files: DataFrame) -> DataFrame:
    """Parse product dictionary files into entries, listing validation failures in ``reasons``.

    A file that is not a single complete JSON object yields one row, with its body as
    ``entry_value``.
    """
    body = F.col("body")
    parsed = files.withColumns(
        {
            "plain": json.parse(body, json.STRING_MAP_TYPE),
            "marked": json.parse(json.mark_strings(body), json.STRING_MAP_TYPE),
        }
    ).withColumn("plain", json.parsed_object(F.col("plain")))
    entries = F.arrays_zip(
        F.map_keys("plain").alias("key"),
        F.map_values("plain").alias("value"),
        F.map_values(F.get("marked.items", 0)).alias("marked"),
    )
    exploded = parsed.select(
        "file_no",
        F.when(F.col("plain").isNull(), body).alias("unreadable"),
        entries.alias("all"),
    ).select(
        "file_no", "unreadable", F.posexplode_outer("all").alias("entry_no", "entry")
    )

    is_entry = F.col("entry_no").isNotNull()
    product_id = whole_number(F.col("entry.key"))
    rules = {
        "file_unreadable": ~is_entry,
        "id_not_number": is_entry & product_id.isNull(),
        "name_not_text": is_entry
        & (json.infer_marked_type(F.col("entry.marked")) != "string"),
        "name_long": F.length("entry.value") > MAX_NAME_LENGTH,
    }
    return exploded.filter(is_entry | F.col("unreadable").isNotNull()).select(
        "file_no",
        "entry_no",
        F.col("entry.key").alias("entry_key"),
        F.coalesce("entry.value", "unreadable").alias("entry_value"),
        product_id.alias("product_id"),
        violated_rules(rules).alias("reasons"),
    )


def build_product_dimension(files: DataFrame) -> DataFrame:
    """Build the product dimension from the latest valid entry for each product id."""
    latest_name = F.max_by("entry_value", F.struct("file_no", "entry_no"))
    return (
        get_valid_product_entries(files)
        .groupBy("product_id")
        .agg(latest_name.alias("product_name"))
    )


def build_product_history(files: DataFrame) -> DataFrame:
    """Build the SCD Type 2 name history, valid from ``first_file`` until ``replaced_in_file``."""
    keys = ["product_id"]
    first_file = F.col("first_file")
    names_by_file = materialize(
        get_valid_product_entries(files)
        .groupBy(*keys, F.col("file_no").alias("first_file"))
        .agg(F.max_by("entry_value", "entry_no").alias("product_name"))
    )
    changes = materialize(
        with_lag(names_by_file, "old_name", "product_name", first_file, keys)
        .filter(~F.col("product_name").eqNullSafe(F.col("old_name")))
        .select(*keys, "product_name", first_file)
    )
    return with_lag(changes, "replaced_in_file", "first_file", -first_file, keys)


def get_valid_product_entries(files: DataFrame) -> DataFrame:
    """Return dictionary entries with an integer id and a string name within the length limit."""
    return parse_product_entries(files).filter(F.size("reasons") == 0)


def product_problems(files: DataFrame) -> DataFrame:
    """Return unparseable dictionary files and invalid entries, with ``reasons``."""
    return parse_product_entries(files).filter(F.size("reasons") > 0).drop("product_id")


def extract_dimension_members(events: DataFrame, dimension: TableSpec) -> DataFrame:
    """Return the distinct browser or operating system members in enriched events."""
    return events.select(*dimension.columns).distinct()
