"""Supported property types and their Spark storage types."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from edgeloom.runtime.settings import validate_choice

# `time` is stored as an HH:mm:ss.ffffff string, and `timestamp` as Unix epoch seconds.
STORAGE_TYPES = {
    "int8": ByteType(),
    "int16": ShortType(),
    "int32": IntegerType(),
    "int64": LongType(),
    "bool": BooleanType(),
    "float": FloatType(),
    "double": DoubleType(),
    "string": StringType(),
    "date": DateType(),
    "datetime": TimestampNTZType(),
    "time": StringType(),
    "timestamp": LongType(),
}

_FIXED_STRING = re.compile(r"fixed_string\(([1-9][0-9]*)\)")


def get_byte_limit(property_type: str) -> int | None:
    """Return the byte limit n of `fixed_string(n)`, or None for any other type."""
    match = _FIXED_STRING.fullmatch(property_type)
    return int(match[1]) if match else None


def is_string(property_type: str) -> bool:
    """Return whether the type is `string` or `fixed_string(n)`."""
    return property_type == "string" or get_byte_limit(property_type) is not None


def validate_property_type(name: str) -> str:
    """Validate a property type name and return it in lowercase."""
    normalized = str(name).lower()
    return (
        normalized
        if is_string(normalized)
        else validate_choice("property type", name, STORAGE_TYPES)
    )


def get_storage_type(property_type: str) -> DataType:
    """Return the Spark type used to store values of a property type."""
    return StringType() if is_string(property_type) else STORAGE_TYPES[property_type]


def infer_property_type(data_type: DataType) -> str:
    """Infer the property type from a Spark type. Nested and binary values are stored as strings."""
    if isinstance(data_type, TimestampType):
        return "datetime"
    if isinstance(data_type, DecimalType):
        return "int64" if data_type.scale == 0 else "double"
    return next(
        (
            name
            for name, storage_type in STORAGE_TYPES.items()
            if storage_type == data_type
        ),
        "string",
    )
