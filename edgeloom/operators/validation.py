"""Field validation and type conversion for source records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from edgeloom.functions.columns import field, with_columns_evaluated_once
from edgeloom.functions.conversions import convert
from edgeloom.model import REASON, RECORD
from edgeloom.runtime.lineage import materialize
from edgeloom.runtime.settings import find_column


@dataclass(frozen=True)
class FieldRule:
    """Rule that maps a source field to a target column and property type.

    Nulls are rejected if the field is `required`, and otherwise replaced with `default`.
    `exponents` allows scientific notation when parsing floats and doubles.
    """

    source: str
    target: str
    type: str
    required: bool = False
    default: int | float | None = None
    exponents: bool = False


class RecordValidator:
    """Validates records against field rules. Construction fails if a field is missing from the schema.

    The rejection reason is the first non-null of: the source's own `_reason`, `null_<field>` or
    `bad_<field>` in rule order, and `extra_reasons`.
    """

    def __init__(
        self,
        source_name: str,
        schema: StructType,
        rules: Sequence[FieldRule],
        extra_reasons: Sequence[Column] = (),
    ):
        self._fields: list[tuple[FieldRule, Column, Column]] = []
        self._conversions: dict[str, Column] = {}
        reasons = [col(REASON)] if REASON in schema.names else []
        for index, rule in enumerate(rules):
            column = find_column(source_name, schema, rule.source)
            raw = value = field(column.name)
            if rule.required:
                reasons.append(when(raw.isNull(), f"null_{rule.source}"))
            conversion = convert(raw, column.dataType, rule.type, rule.exponents)
            if conversion is not raw:
                self._conversions[f"_value{index}"] = conversion
                value = col(f"_value{index}")
                reasons.append(
                    when(raw.isNotNull() & value.isNull(), f"bad_{rule.source}")
                )
            self._fields.append((rule, raw, value))
        self._reason = coalesce(*reasons, *extra_reasons, lit(None).cast("string"))

    def flag(self, df: DataFrame) -> DataFrame:
        """Add `_reason` to every record, leaving the other columns unchanged."""
        return (
            self._converted(df)
            .withColumn(REASON, self._reason)
            .drop(*self._conversions)
        )

    def accept(
        self, df: DataFrame, *extra_cols: Column, fail_on_fault: bool = False
    ) -> DataFrame:
        """Return the converted fields of the valid records, followed by `extra_cols`.

        Invalid records are dropped, or fail the query if `fail_on_fault` is set.
        """
        is_valid = self._reason.isNull()
        if fail_on_fault:
            is_valid = assert_true(
                is_valid, concat(lit("a record was rejected: "), self._reason)
            ).isNull()
        return self._converted(df).filter(is_valid).select(*self._values(), *extra_cols)

    def judge(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        """Convert fields like `accept`, but keep all records and set `_reason` and `_record` on invalid ones."""
        rejected_record = when(
            self._reason.isNotNull(), struct(*map(field, df.drop(REASON).columns))
        )
        columns = [
            *self._values(),
            *extra_cols,
            rejected_record.alias(RECORD),
            self._reason.alias(REASON),
        ]
        return self._converted(df).select(*columns)

    def split(self, df: DataFrame, *extra_cols: Column) -> tuple[DataFrame, DataFrame]:
        """Return the results of `accept` and `flag` from a single, eagerly materialized pass.

        In the second DataFrame, only rejected records retain their field values.
        """
        validated_df = materialize(self.judge(df, *extra_cols))
        return validated_df.filter(col(REASON).isNull()).drop(
            RECORD, REASON
        ), validated_df.select(f"{RECORD}.*", REASON)

    def report(self, df: DataFrame) -> DataFrame:
        """Count the null, valid and invalid values per field and target type in a single pass."""
        field_stats = {
            (rule.source, rule.type): struct(
                lit(rule.source).alias("field_name"),
                lit(rule.type).alias("target_type"),
                (count("*") - count(raw)).alias("null_count"),
                count(value).alias("valid_count"),
                (count(raw) - count(value)).alias("invalid_count"),
            )
            for rule, raw, value in self._fields
        }
        return (
            self._converted(df)
            .agg(array(*field_stats.values()).alias("lines"))
            .select(inline("lines"))
        )

    def _values(self) -> list[Column]:
        return [
            (
                value if rule.default is None else coalesce(value, lit(rule.default))
            ).alias(rule.target)
            for rule, _, value in self._fields
        ]

    def _converted(self, df: DataFrame) -> DataFrame:
        return (
            with_columns_evaluated_once(df, self._conversions)
            if self._conversions
            else df
        )
