"""Strict JSON object parsing built on ``from_json``."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Randomly generated per process to avoid collisions with input data.
_SENTINEL = uuid.uuid4().hex

END_FIELD = f"end_{_SENTINEL}"
STRING_MAP_TYPE = "map<string,string>"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_PLAIN_INTEGER = r"(?:0|-?[1-9][0-9]{0,18}+)(?![0-9.eE])"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?(?=\s*+[,}\]])"
_NEXT_OTHER_NUMBER = rf'\G((?:{_STRING}|[^"0-9-]++|{_PLAIN_INTEGER})*+)({_NUMBER})'

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse(text: Column, data_type: str) -> Column:
    """Parse text as exactly one JSON object; use :func:`parsed_object` to extract it.

    ``from_json`` ignores anything after the first value. To detect trailing text without a second
    pass, the input is wrapped in an array with a sentinel as its second element. ``data_type``
    must be :data:`STRING_MAP_TYPE` or a struct with a string field named :data:`END_FIELD`.
    Select the result as a separate column to avoid parsing it more than once.
    """
    wrapped = F.concat(F.lit('{"items":['), text, F.lit(f',{{"{END_FIELD}":""}}]}}'))
    return F.from_json(
        wrapped, f"items array<{data_type}>, error string", _STRICT_OPTIONS
    )


def parsed_object(parsed: Column) -> Column:
    """Extract the object from a :func:`parse` result; null unless it was one complete object."""
    items = parsed["items"]
    reached_end = (F.size(items) == 2) & F.get(items, 1)[END_FIELD].isNotNull()
    return F.when(parsed["error"].isNull() & reached_end, F.get(items, 0))


def escape_json(text: Column, integer_field: str) -> Column:
    """Escape the rare values that ``from_json`` would alter or reject; see :func:`unescape_value`.

    ``from_json`` reformats decimals and rejects very long numbers, so these become strings tagged
    with a sentinel. It also rejects some objects in fields parsed as variants, so an object or
    array in ``integer_field`` is moved to a separate sentinel field.
    """
    container_pattern = rf'(?=[{{\[])(?<="{integer_field}"\s{{0,16}}:\s{{0,16}})'
    needs_escaping = text.rlike(
        rf"[:,\[]\s*+(?!\")(?:(?!{_PLAIN_INTEGER}){_NUMBER}|{container_pattern})"
    )
    quoted = F.regexp_replace(
        text, _NEXT_OTHER_NUMBER, f'$1"{_SENTINEL}$2_{_SENTINEL}"'
    )
    escaped = F.regexp_replace(quoted, container_pattern, f'null,"{_SENTINEL}":')
    return F.when(needs_escaping, escaped).otherwise(text)


def unescape_value(value: Column) -> Column:
    """Restore a value that was parsed as a string from :func:`escape_json` output."""
    sentinel_pattern = f'null,"{_SENTINEL}":|_{_SENTINEL}"?|"?{_SENTINEL}'
    return F.when(
        value.contains(_SENTINEL), F.regexp_replace(value, sentinel_pattern, "")
    ).otherwise(value)


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string; return null if they are not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string and field name with a space.

    ``12`` and ``"12"`` are indistinguishable when parsed as strings. Adding a space after every
    quote keeps the JSON valid and lets :func:`infer_marked_type` tell them apart.
    """
    return F.replace(text, F.lit('"'), F.lit('" '))


def unmark_string(marked: Column) -> Column:
    """Restore a string or field name parsed from :func:`mark_strings` output."""
    return F.replace(F.substr(marked, F.lit(2)), F.lit('" '), F.lit('"'))


def infer_marked_type(value: Column) -> Column:
    """Infer the JSON type of a value parsed as a string from :func:`mark_strings` output."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(" "), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
