"""Event schema and warehouse table definitions."""

from collections.abc import Mapping
from dataclasses import dataclass, field

OPTION_FIELDS = ("option_label", "option_id", "value_label", "value_id")

# Schema of a decoded tracking event.
EVENT_FIELDS = {
    "_id": "string",
    "time_stamp": "bigint",
    "ip": "string",
    "user_agent": "string",
    "resolution": "string",
    "user_id_db": "string",
    "device_id": "string",
    "api_version": "string",
    "store_id": "string",
    "local_time": "timestamp",
    "show_recommendation": "string",
    "current_url": "string",
    "referrer_url": "string",
    "email_address": "string",
    "recommendation": "string",
    "utm_source": "string",
    "utm_medium": "string",
    "collection": "string",
    "product_id": "string",
    "option": f"array<struct<{','.join(f'{name}:string' for name in OPTION_FIELDS)}>>",
}

# The same fields, with the types used in the document collection.
DOCUMENT_FIELDS = {**EVENT_FIELDS, "local_time": "string", "recommendation": "boolean"}

# Event fields used by the warehouse load.
LOAD_FIELDS = (
    "time_stamp",
    "ip",
    "user_agent",
    "store_id",
    "local_time",
    "current_url",
    "referrer_url",
    "product_id",
)

PARTITION_COLUMNS = ("topic", "partition_no")
POSITION_FIELDS = {
    "topic": "string",
    "partition_no": "bigint",
    "record_offset": "bigint",
}
RECORD_FIELDS = {
    **POSITION_FIELDS,
    "appended_at": "timestamp",
    "timestamp_type": "int",
    "record_key": "binary",
    "payload": "binary",
}

# Fact table grain: the columns that views are aggregated by.
GRAIN_FIELDS = {
    "product_id": "bigint",
    "territory_id": "bigint",
    "date_id": "bigint",
    "os_id": "bigint",
    "browser_id": "bigint",
    "current_url": "string",
    "referrer_url": "string",
    "store_id": "bigint",
}

# Maximum lengths in code points, and the sentinel that existing warehouses use for a missing URL.
MAX_ID_LENGTH = 100
MAX_NAME_LENGTH = 100
MAX_URL_LENGTH = 255
MISSING_URL = "Undefine"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and constraints.

    ``foreign_keys`` maps a column to the referenced table, whose primary key has the same name.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: Mapping[str, str] = field(default_factory=dict)

    def constraints_of(self, column: str) -> dict[str, object]:
        """Return a column's constraints, which are stored with the data as column metadata."""
        constraints = {
            "key": column in self.key,
            "required": column in self.required,
            "max_length": self.max_lengths.get(column),
            "foreign_key": self.foreign_keys.get(column),
        }
        return {name: value for name, value in constraints.items() if value}


def _build_dimension_spec(
    name: str, key: str, attributes: Mapping[str, str], **max_lengths: int
) -> TableSpec:
    return TableSpec(name, {key: "bigint", **attributes}, (key,), (key,), max_lengths)


def _build_quarantine_spec(name: str) -> TableSpec:
    fields = {column: EVENT_FIELDS[column] for column in LOAD_FIELDS}
    columns = {
        **POSITION_FIELDS,
        **fields,
        "reasons": "array<string>",
        "payload": "binary",
    }
    return TableSpec(
        name,
        columns,
        key=tuple(POSITION_FIELDS),
        required=(*POSITION_FIELDS, "reasons"),
    )


DIM_DATE = _build_dimension_spec(
    "dim_date",
    "date_id",
    {
        "full_date": "date",
        "day_of_week": "string",
        "day_of_week_short": "string",
        "day_of_month": "int",
        "year": "int",
        "month": "int",
        "hour": "int",
    },
    day_of_week=10,
    day_of_week_short=10,
)
DIM_TERRITORY = _build_dimension_spec(
    "dim_territory",
    "territory_id",
    {
        "country_code": "string",
        "country_name": "string",
        "iso_3166_2": "string",
        "region": "string",
        "sub_region": "string",
        "intermediate_region": "string",
    },
    country_code=10,
    country_name=MAX_NAME_LENGTH,
    iso_3166_2=30,
    region=MAX_NAME_LENGTH,
    sub_region=MAX_NAME_LENGTH,
    intermediate_region=MAX_NAME_LENGTH,
)
DIM_PRODUCT = _build_dimension_spec(
    "dim_product",
    "product_id",
    {"product_name": "string"},
    product_name=MAX_NAME_LENGTH,
)
DIM_BROWSER = _build_dimension_spec(
    "dim_browser",
    "browser_id",
    {"browser_name": "string"},
    browser_name=MAX_NAME_LENGTH,
)
DIM_OS = _build_dimension_spec(
    "dim_os", "os_id", {"os_name": "string"}, os_name=MAX_NAME_LENGTH
)
DIMENSIONS = (DIM_DATE, DIM_TERRITORY, DIM_PRODUCT, DIM_BROWSER, DIM_OS)

FACT_VIEW = TableSpec(
    "fact_view",
    {"id": "string", **GRAIN_FIELDS, "total_view": "bigint"},
    key=tuple(GRAIN_FIELDS),
    required=(
        "id",
        *(dimension.key[0] for dimension in DIMENSIONS),
        "store_id",
        "total_view",
    ),
    max_lengths={
        "id": MAX_ID_LENGTH,
        "current_url": MAX_URL_LENGTH,
        "referrer_url": MAX_URL_LENGTH,
    },
    foreign_keys={dimension.key[0]: dimension.name for dimension in DIMENSIONS},
)

# Schema of a micro-batch's fact rows; product_id and store_id are still unvalidated strings.
FACT_BATCH_FIELDS = {
    "batch_id": "bigint",
    **FACT_VIEW.columns,
    "product_id": "string",
    "store_id": "string",
}

INVALID_TABLE = _build_quarantine_spec("invalid_table")
REJECTED_TABLE = _build_quarantine_spec("rejected_table")

# Scheduler log. All attempts of a run, including retries, share a run_id.
JOB_ATTEMPTS = TableSpec(
    "job_attempts",
    {
        "attempt_id": "bigint",
        "run_id": "bigint",
        "job_name": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "outcome": "string",
    },
    key=("attempt_id",),
)

# Message table used in place of a Kafka topic.
MESSAGES = TableSpec("messages", {"record_key": "binary", "payload": "binary"})
