"""Format values of any Spark type as strings. Properties are scalar, so arrays and maps are stored this way."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    make_valid_utf8,
    map_entries,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def format_datetime(timestamp: Column) -> Column:
    """Format as yyyy-MM-ddTHH:mm:ss.ffffff, without applying the session time zone to TIMESTAMP_NTZ values."""
    text = timestamp.cast("string")
    whole_seconds = replace(substring_index(text, ".", 1), lit(" "), lit("T"))
    return concat(
        whole_seconds, lit("."), rpad(regexp_extract(text, r"\.([0-9]+)", 1), 6, "0")
    )


def _format_short_datetime(timestamp: Column) -> Column:
    """Format like `format_datetime`, omitting trailing seconds, milliseconds or microseconds that are zero."""
    return regexp_replace(
        format_datetime(timestamp), r"(:00\.000000|\.000000|000)\z", ""
    )


def _format_double(number: Column) -> Column:
    """Format a double as the shortest decimal string that round-trips.

    Java before version 19 prints extra digits for some numbers in scientific notation, such as
    1.9999999999999998E23 for 2.0E23, so those are reformatted with 15, 16 and 17 significant digits.
    """
    raw_text = number.cast("string")
    candidates = [format_string(f"%.{decimals}E", number) for decimals in (14, 15, 16)]
    shortest = coalesce(
        *(when(text.try_cast("double") == number, text) for text in candidates),
        raw_text,
    )
    normalized = regexp_replace(shortest, r"(\.[0-9]+?)0*E\+?(-?)0*", "$1E$2")
    return when(raw_text.rlike("[0-9]{15}E"), normalized).otherwise(raw_text)


def fill_null_text(text: Column) -> Column:
    """Replace null values with the string `null`."""
    return coalesce(text, lit("null"))


def wrap_text(prefix: str, text: Column, suffix: str) -> Column:
    """Add a prefix and suffix to the text. Null input returns null."""
    return concat(lit(prefix), text, lit(suffix))


def as_text(value: Column, data_type: DataType) -> Column:
    """Format a value as a string: arrays as `[a, b]`, maps and structs as `{key=value}`.

    A top-level null stays null; a null inside an array, map or struct becomes the string `null`.
    Binary values are decoded as UTF-8, using the replacement character for invalid sequences.
    """

    def format_item(item: Column, item_type: DataType) -> Column:
        return fill_null_text(as_text(item, item_type))

    def format_map_entry(kv: Column) -> Column:
        return concat_ws(
            "=",
            format_item(kv["key"], data_type.keyType),
            format_item(kv["value"], data_type.valueType),
        )

    match data_type:
        case ArrayType():
            items = transform(
                value, lambda item: format_item(item, data_type.elementType)
            )
            return wrap_text("[", array_join(items, ", "), "]")
        case MapType():
            return wrap_text(
                "{",
                array_join(transform(map_entries(value), format_map_entry), ", "),
                "}",
            )
        case StructType():
            fields = [
                concat(lit(f"{f.name}="), format_item(value[f.name], f.dataType))
                for f in data_type
            ]
            return when(
                value.isNotNull(), wrap_text("{", concat_ws(", ", *fields), "}")
            )
        case BinaryType():
            return make_valid_utf8(value.cast("string"))
        case TimestampType() | TimestampNTZType():
            return _format_short_datetime(value)
        case DoubleType():
            return _format_double(value)
    return value.cast("string")
