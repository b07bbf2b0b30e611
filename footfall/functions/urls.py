"""URL helpers. Tracked URLs are often malformed, so these use string operations, not a parser."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.text import empty_to_null


def _substring_before(text: Column, delimiters: str) -> Column:
    for delimiter in delimiters:
        text = F.substring_index(text, delimiter, 1)
    return text


def raw_host(url: Column) -> Column:
    """Return the third ``/``-separated segment, preserving case and port, or null if absent."""
    return F.get(F.split(url, "/", 4), 2)


def last_label(host: Column) -> Column:
    """Return the host's last ``.``-separated label (the TLD), usually a country code."""
    return F.substring_index(host, ".", -1)


def normalize_host(host: Column) -> Column:
    """Lowercase a host or label and strip any port, query string or fragment."""
    return F.lower(_substring_before(host, ":?#"))


def clean_host(url: Column) -> Column:
    """Return the normalized host of a URL, or null if it is missing or empty."""
    return empty_to_null(normalize_host(raw_host(url)))


def strip_query_and_fragment(url: Column) -> Column:
    """Remove the query string and fragment from a URL."""
    return _substring_before(url, "?#")


def is_http_url(url: Column) -> Column:
    """Return true for URLs with a lowercase HTTP or HTTPS scheme."""
    return url.startswith("https://") | url.startswith("http://")


def is_home_page(url: Column) -> Column:
    """Return true if the host is followed only by an optional trailing ``/``."""
    return F.coalesce(F.get(F.split(url, "/", 4), 3), F.lit("")) == ""
