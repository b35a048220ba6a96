"""Strict decoding of one JSON object per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from edgeloom.errors import ConfigError
from edgeloom.functions.columns import field, with_columns_evaluated_once
from edgeloom.model import REASON

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"
_CORRUPT_RECORD_FIELD = "_unfit"

# Match numbers that the parser would reformat, and the text up to the next such number outside a string.
_LOSSY_NUMBER_PATTERN = r"-?[0-9]++[.eE][-+.eE0-9]*+|-0"
_NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?!{_LOSSY_NUMBER_PATTERN})-?[0-9]++)*+)({_LOSSY_NUMBER_PATTERN})'


def decode_json(df: DataFrame, column: str, fields: Sequence[str]) -> DataFrame:
    """Extract the named fields of the JSON object in `column` as string columns.

    Numbers keep their original formatting and full precision; distinguishing invalid values from
    missing ones is left to the conversions. Names must match exactly and other fields are ignored.
    A row that is not exactly one complete object gets the reason `malformed_record`.

    On its own, `from_json` accepts truncated objects, arrays and trailing text. The text is therefore
    parsed as the first element of an array whose second element is a sentinel holding the text's
    hash. The sentinel ends up in second position only if exactly one complete value precedes it.
    """
    conflicts = sorted(set(fields) & set(df.columns))
    if conflicts:
        raise ConfigError(
            f"the JSON field {', '.join(conflicts)} has the name of a column of its source"
        )
    text = field(column)
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(
        lit("["), text, lit(f',{{"{_SENTINEL_FIELD}":"'), sentinel, lit('"}]')
    )
    schema = StructType(
        [StructField(name, StringType()) for name in [*fields, _SENTINEL_FIELD]]
    )
    # Only records with numbers that would be reformatted are parsed again, with those numbers quoted.
    quoted = when(
        text.rlike(rf":\s*+(?:{_LOSSY_NUMBER_PATTERN})"),
        regexp_replace(text, _NEXT_LOSSY_NUMBER_PATTERN, '$1"$2"'),
    )
    parsed_columns = {
        "_parsed": from_json(wrapped, ArrayType(schema), _STANDARD_JSON),
        "_as_spelt": from_json(quoted, schema),
    }
    record = when(get("_parsed", 1)[_SENTINEL_FIELD] == sentinel, get("_parsed", 0))

    def extract_field(name: str) -> Column:
        is_scalar = col("_as_spelt").isNotNull() & ~substring(record[name], 1, 1).isin(
            "{", "["
        )
        return when(is_scalar, col("_as_spelt")[name]).otherwise(record[name])

    decoded = {name: extract_field(name) for name in fields} | {
        REASON: when(record.isNull(), "malformed_record")
    }
    return (
        with_columns_evaluated_once(df, parsed_columns)
        .withColumns(decoded)
        .drop(*parsed_columns)
    )


def decode_typed_json(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Extract the fields of `schema`, flagging non-object rows and type mismatches as `malformed_record`."""
    parse_schema = StructType(list(schema)).add(_CORRUPT_RECORD_FIELD, "string")
    parsed = from_json(
        field(column),
        parse_schema,
        {"columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD},
    )
    record = col("_parsed")
    reason = when(
        record.isNull() | record[_CORRUPT_RECORD_FIELD].isNotNull(), "malformed_record"
    )
    decoded = {name: record[name] for name in schema.names} | {REASON: reason}
    return (
        with_columns_evaluated_once(df, {"_parsed": parsed})
        .withColumns(decoded)
        .drop("_parsed")
    )
