"""Validation and conversion helpers for the tracker's string fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-match patterns, anchored with \z because $ would accept a trailing newline.
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
IPV4_PATTERN = r"\A(?:[0-9]{1,3}\.){3}[0-9]{1,3}\z"
EMAIL_PATTERN = r"\A[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"

_OCTET_OVER_255 = r"25[6-9]|2[6-9][0-9]|[3-9][0-9][0-9]"


def matches(text: Column, pattern: str) -> Column:
    """Match like ``rlike``, but return false for null input."""
    return text.isNotNull() & text.rlike(pattern)


def is_non_empty(text: Column) -> Column:
    """Return true if the string is neither null nor empty."""
    return text.isNotNull() & (text != "")


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def normalize_text(text: Column) -> Column:
    """Trim spaces and lowercase the string, returning null if the result is empty."""
    return empty_to_null(F.lower(F.trim(text)))


def whole_number(text: Column) -> Column:
    """Parse a string such as ``' 007'`` to bigint; null unless it is a signed 32-bit integer."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int").cast("bigint"))


def matches_ipv4_pattern(text: Column) -> Column:
    """Return true for four dot-separated groups of one to three digits, even ``999.1.1.1``."""
    return matches(text, IPV4_PATTERN)


def is_ipv4_out_of_range(text: Column) -> Column:
    """Return true if the string matches the IPv4 pattern but has an octet above 255."""
    return matches_ipv4_pattern(text) & text.rlike(_OCTET_OVER_255)


def matches_email_pattern(text: Column) -> Column:
    """Return true for a plain ASCII email address without surrounding spaces."""
    return matches(text, EMAIL_PATTERN)
