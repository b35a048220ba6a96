"""Render property values as graph statement literals, and parse literals into values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    replace,
    split,
    substring,
    transform,
    unix_seconds,
    when,
)
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from edgeloom.functions.conversions import (
    INTEGER,
    is_full_match,
    parse,
    normalize_time_fraction,
)
from edgeloom.functions.property_types import is_string, get_storage_type
from edgeloom.functions.text import format_datetime, wrap_text, fill_null_text

# Escape sequences for string literals. The backslash must come first, so that the backslashes
# added by the other escapes are not escaped again.
ESCAPES = {
    "\\": r"\\",
    "\t": r"\t",
    "\n": r"\n",
    '"': r"\"",
    "'": r"\'",
    "\r": r"\r",
    "\b": r"\b",
}

# Types whose literals use function call syntax, such as date("1990-07-04").
CALL_TYPES = ("date", "time", "datetime", "timestamp")

# Possessive quantifiers never backtrack, which avoids a stack overflow on long strings.
STRING_LITERAL = r""""(?:[^"\\]++|\\[\\tn"'rb])*+\""""
_FLOATING_LITERAL = r"-?(?:[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|Infinity)|NaN"


def escape(text: Column) -> Column:
    """Escape backslashes, quotes and the control characters in `ESCAPES` for use in a string literal."""
    for character, escaped in ESCAPES.items():
        text = replace(text, lit(character), lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Reverse `escape`, splitting on escaped backslashes first so they cannot start another escape sequence."""

    def unescape_segment(segment: Column) -> Column:
        for character, escaped in list(ESCAPES.items())[1:]:
            segment = replace(segment, lit(escaped), lit(character))
        return segment

    return array_join(transform(split(text, r"\\\\"), unescape_segment), "\\")


def string_literal(text: Column) -> Column:
    """Escape the text and wrap it in double quotes. Null input returns null."""
    return wrap_text('"', escape(text), '"')


def render_literal(value: Column, source_type: DataType, property_type: str) -> Column:
    """Render a value as a literal of a property type, without validating it. Null is rendered as `null`."""
    is_timestamp = isinstance(source_type, (TimestampType, TimestampNTZType))
    text = format_datetime(value) if is_timestamp else value.cast("string")
    if is_string(property_type):
        text = string_literal(text)
    elif property_type in CALL_TYPES:
        call = wrap_text(f'{property_type}("', text, '")')
        text = (
            when(is_full_match(text, INTEGER), text).otherwise(call)
            if property_type == "timestamp"
            else call
        )
    return fill_null_text(text)


def literal_pattern(property_type: str) -> str:
    """Return a regex, without capturing groups, that matches the non-null literals of a property type."""
    call_pattern = rf'{property_type}\("[^"\\]*+"\)'
    if is_string(property_type):
        return STRING_LITERAL
    if property_type in CALL_TYPES:
        return (
            f"{INTEGER}|{call_pattern}"
            if property_type == "timestamp"
            else call_pattern
        )
    if property_type in ("float", "double"):
        return _FLOATING_LITERAL
    return "true|false" if property_type == "bool" else INTEGER


def parse_literal(text: Column, property_type: str) -> Column:
    """Parse a literal that is `null` or matches `literal_pattern`. Out-of-range values return null."""
    if is_string(property_type):
        unquoted = substring(text, 2, length(text) - 2)
        return when(text != "null", parse(unescape(unquoted), property_type))
    if property_type in ("float", "double"):
        return text.try_cast(get_storage_type(property_type))
    if property_type not in CALL_TYPES:
        return parse(text, property_type)
    argument = normalize_time_fraction(regexp_extract(text, '"(.*)"', 1))
    if property_type != "timestamp":
        return parse(argument, property_type)
    utc_timestamp = concat(parse(argument, "datetime").cast("string"), lit("Z")).cast(
        "timestamp_ltz"
    )
    return coalesce(parse(text, "timestamp"), unix_seconds(utc_timestamp))
