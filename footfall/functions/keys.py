"""Deterministic surrogate keys for the warehouse, so loads need no shared sequence."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.clock import hour_of_day, utc_date

UNKNOWN_MEMBER = -1

# Columns hashed into the fact ID, in order. The store is excluded to match existing warehouses.
FACT_ID_PARTS = (
    "date_id",
    "territory_id",
    "product_id",
    "browser_id",
    "os_id",
    "referrer_url",
    "current_url",
)


def member_key(name: Column) -> Column:
    """Return a dimension member's surrogate key: the absolute 32-bit Murmur3 hash of its name.

    The hash is cast to bigint first because ``abs`` overflows on the minimum 32-bit integer.
    """
    return F.abs(F.hash(name).cast("bigint"))


def hour_key(epoch_seconds: Column) -> Column:
    """Return the hour key, ``HHddMMyyyy`` as an integer. Keys do not sort chronologically."""
    date = utc_date(epoch_seconds)
    return (
        hour_of_day(epoch_seconds).cast("bigint") * 100_000_000
        + F.dayofmonth(date) * 1_000_000
        + F.month(date) * 10_000
        + F.year(date)
    )


def hour_key_to_date(key: Column) -> Column:
    """Extract the date from an :func:`hour_key`, or return null if it is not a valid date."""
    digits = F.lpad((key % 100_000_000).cast("string"), 8, "0")
    year, month, day = (F.substring(digits, *span) for span in ((5, 4), (3, 2), (1, 2)))
    return F.concat_ws("-", year, month, day).try_cast("date")


def fact_id() -> Column:
    """Return the fact row ID: the hex MD5 of the concatenated :data:`FACT_ID_PARTS` columns."""
    return F.md5(F.concat_ws("", *FACT_ID_PARTS))
