"""Strict conversion of source values to property types.

Every function returns null for an unconvertible value instead of failing the task, so a value
is invalid if and only if it is non-null and its conversion is null. Whitespace is not trimmed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    hour,
    lit,
    lpad,
    minute,
    octet_length,
    regexp_replace,
    second,
    split_part,
    substring_index,
    unix_date,
    unix_seconds,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from edgeloom.functions.property_types import (
    get_byte_limit,
    is_string,
    get_storage_type,
)
from edgeloom.functions.text import as_text

# Accepted input formats. A time may end with a colon followed by a microsecond count.
INTEGER = r"-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
EXPONENT_PATTERN = r"[eE][-+]?[0-9]+"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
TIME_PATTERN = r"(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9](?::[0-9]{1,6})?"
BOOL_PATTERN = r"(?i:true|false)"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `$`, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def to_integer(text: Column, width: DataType | str = "bigint") -> Column:
    """Parse ASCII digits with an optional minus sign as an integer within the range of `width`."""
    return when(is_full_match(text, INTEGER), text.try_cast(width))


def to_decimal(
    text: Column, target_type: DataType | str = "double", exponents: bool = False
) -> Column:
    """Parse digits with an optional minus sign and fractional part.

    With `exponents`, also accept finite values in scientific notation, such as 5.0E-4.
    """
    number = text.try_cast(target_type)
    if exponents:
        return when(
            is_full_match(text, f"{DECIMAL_PATTERN}(?:{EXPONENT_PATTERN})?")
            & (F.abs(number) < math.inf),
            number,
        )
    return when(is_full_match(text, DECIMAL_PATTERN), number)


def to_bool(text: Column) -> Column:
    """Parse `true` or `false`, case-insensitively."""
    return when(is_full_match(text, BOOL_PATTERN), text.try_cast("boolean"))


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-M-d format."""
    return when(is_full_match(text, DATE_PATTERN), text.try_cast("date"))


def _append_microseconds(prefix: Column, text: Column) -> Column:
    return concat_ws(".", prefix, lpad(split_part(text, lit(":"), lit(4)), 6, "0"))


def to_time(text: Column) -> Column:
    """Normalize a time of day from H:m:s or H:m:s:microseconds to HH:mm:ss.ffffff."""
    hms = concat_ws(
        ":",
        *(lpad(split_part(text, lit(":"), lit(part)), 2, "0") for part in (1, 2, 3)),
    )
    return when(is_full_match(text, TIME_PATTERN), _append_microseconds(hms, text))


def to_datetime(text: Column) -> Column:
    """Parse a date and a time of day separated by `T` or a single space."""
    timestamp = _append_microseconds(substring_index(text, ":", 3), text).try_cast(
        "timestamp_ntz"
    )
    return when(is_full_match(text, f"{DATE_PATTERN}[T ]{TIME_PATTERN}"), timestamp)


def normalize_time_fraction(text: Column) -> Column:
    """Rewrite a trailing `.ffffff` (the storage format for times) as the `:ffffff` that the parsers accept."""
    return regexp_replace(text, r"\.([0-9]{6})\z", ":$1")


_PARSERS = {"bool": to_bool, "date": to_date, "time": to_time, "datetime": to_datetime}


def parse(text: Column, property_type: str, exponents: bool = False) -> Column:
    """Convert text to a property type. Text too long for a fixed-length string is invalid, never truncated."""
    if is_string(property_type):
        limit = get_byte_limit(property_type)
        return text if limit is None else when(octet_length(text) <= limit, text)
    if property_type in _PARSERS:
        return _PARSERS[property_type](text)
    target_type = get_storage_type(property_type)
    return (
        to_integer(text, target_type)
        if isinstance(target_type, IntegralType)
        else to_decimal(text, target_type, exponents)
    )


def convert(
    value: Column, source_type: DataType, property_type: str, exponents: bool = False
) -> Column:
    """Convert a value of any Spark type, casting directly where safe and otherwise parsing its string form."""
    target_type = get_storage_type(property_type)
    if isinstance(source_type, StringType):
        return parse(value, property_type, exponents)
    if source_type == target_type:
        return value
    if isinstance(source_type, NumericType) and isinstance(target_type, NumericType):
        number = value.try_cast(target_type)
        return (
            when(number == value, number)
            if isinstance(target_type, IntegralType)
            else number
        )
    if isinstance(source_type, (DateType, TimestampType, TimestampNTZType)):
        if property_type in ("date", "datetime"):
            return value.cast(target_type)
        if property_type == "timestamp":
            return _epoch_seconds(value, source_type)
    return parse(as_text(value, source_type), property_type, exponents)


def _epoch_seconds(timestamp: Column, source_type: DataType) -> Column:
    if isinstance(source_type, TimestampType):
        return unix_seconds(timestamp)
    seconds = hour(timestamp) * 3600 + minute(timestamp) * 60 + second(timestamp)
    return unix_date(timestamp.cast("date")).cast("bigint") * 86400 + seconds
