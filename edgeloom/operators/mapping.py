"""Map source records to rows of a tag or an edge type."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, lit, lower, struct, when
from pyspark.sql.types import StructType

from edgeloom.errors import ConfigError
from edgeloom.functions.columns import field
from edgeloom.functions.conversions import convert
from edgeloom.functions.geo import (
    INDEX_LEVELS,
    enclosing_cells,
    is_coordinate,
    leaf_cell,
)
from edgeloom.functions.property_types import (
    validate_property_type,
    infer_property_type,
)
from edgeloom.model import (
    DEFAULT_BATCH,
    EDGE_TYPE,
    MODE,
    ORDER,
    POSITION,
    RANK,
    WRITE_MODES,
    LabelSchema,
    validate_key_policy,
)
from edgeloom.operators.dedupe import latest_per_key, compact_changes
from edgeloom.operators.validation import FieldRule, RecordValidator
from edgeloom.runtime.settings import at_least, find_column, validate_choice


@dataclass(frozen=True)
class KeyField:
    """Source field of a vertex id, with an optional policy (hash or uuid) that maps it to an integer."""

    field: str
    policy: str | None = None


@dataclass(frozen=True)
class GeoFields:
    """Coordinate fields used to derive one edge source per level: the enclosing geo cell."""

    lat: str
    lng: str
    levels: Sequence[int] = INDEX_LEVELS


@dataclass
class LabelMapping:
    """Mapping from source fields to the key columns and properties of a label.

    `ids` is keyed by `vid`, or by `src` and `dst`; `geo` can replace `src`. `properties` maps each
    property to its source field. The latest record per key according to `order_by` takes precedence;
    to compare strings as another type, map each of those fields to a property type. All records are
    written in `mode`, unless `mode_field` names a field with a per-record write mode. `batch` is the
    maximum number of rows per statement; it does not limit writes to the store. `exponents` allows
    scientific notation, such as 5.0E-4, for floats and doubles.
    """

    kind: str
    name: str
    ids: Mapping[str, KeyField]
    properties: Mapping[str, str]
    rank: str | None = None
    geo: GeoFields | None = None
    types: Mapping[str, str] = dataclasses.field(default_factory=dict)
    order_by: Sequence[str] | Mapping[str, str] = ()
    mode: str = "insert"
    mode_field: str | None = None
    batch: int = DEFAULT_BATCH
    exponents: bool = False

    def __post_init__(self) -> None:
        self.mode = validate_choice("write mode", self.mode, WRITE_MODES)
        self.types = {
            name: validate_property_type(prop_type)
            for name, prop_type in self.types.items()
        }
        at_least("the batch size", self.batch, 1)
        if unmapped := sorted(set(self.types) - set(self.properties)):
            raise ConfigError(
                f"{self.name} declares a type for {', '.join(unmapped)}, which no field feeds"
            )
        if self.mode_field and not self.order_by:
            raise ConfigError(
                f"the changes to {self.name} mix write modes, so they need order_by"
            )

    @property
    def source_fields(self) -> list[str]:
        """The distinct source fields mapped to key columns and properties."""
        geo_fields = [self.geo.lat, self.geo.lng] if self.geo else []
        field_names = [
            *(key.field for key in self.ids.values()),
            *geo_fields,
            self.rank,
            *self.properties.values(),
        ]
        return [name for name in dict.fromkeys(field_names) if name]

    def known_types(self, stored_schema: LabelSchema | None) -> dict[str, str]:
        """Merge the stored and declared property types, raising `ConfigError` if they conflict."""
        return dict(
            stored_schema.extended(self.types).properties
            if stored_schema
            else self.types
        )


class RecordMapper:
    """Applies a label mapping, which is fully validated against the source and graph on construction.

    A property uses its stored type, falling back to its declared type. Types are inferred from the
    source only for new labels, so a misspelled name cannot add a property to an existing label.
    """

    def __init__(
        self,
        mapping: LabelMapping,
        source: StructType,
        id_type: str,
        stored_schema: LabelSchema | None = None,
    ):
        self.mapping = mapping
        self._source = source
        self._what = f"the source of {mapping.name}"
        self.policies = {
            name: validate_key_policy(key.policy, id_type)
            for name, key in mapping.ids.items()
            if key.policy
        }
        if mapping.geo and id_type != "int64":
            raise ConfigError(
                f"{mapping.name} starts at map cells, which need a graph with integer ids"
            )
        for key in mapping.ids.values():
            find_column(self._what, source, key.field)

        types = self._property_types(stored_schema)
        geo_types = {"cell_level": "int32"} if mapping.geo else {}
        self.schema = LabelSchema(
            mapping.kind, mapping.name, geo_types | types, id_type
        )
        rules = [
            FieldRule(
                key.field,
                name,
                "string" if name in self.policies else id_type,
                required=True,
            )
            for name, key in mapping.ids.items()
        ]
        if mapping.rank:
            rules.append(FieldRule(mapping.rank, RANK, "int64", default=0))
        for name, prop_type in types.items():
            rules.append(
                FieldRule(
                    mapping.properties[name],
                    name,
                    prop_type,
                    exponents=mapping.exponents,
                )
            )
        self._carried, reasons = self._derived_columns()
        self.check = RecordValidator(self._what, source, rules, reasons)

    def _property_types(self, stored_schema: LabelSchema | None) -> dict[str, str]:
        if self.mapping.mode == "delete" and not self.mapping.mode_field:
            return {}
        known_types = self.mapping.known_types(stored_schema)
        types = {}
        for name, source_field in self.mapping.properties.items():
            column = find_column(self._what, self._source, source_field)
            if stored_schema and name not in known_types:
                raise ConfigError(
                    f"{stored_schema.name} has no property {name}; declare its type to add it"
                )
            types[name] = known_types.get(name) or infer_property_type(column.dataType)
        return types

    def _field(self, name: str, property_type: str | None = None) -> Column:
        column = find_column(self._what, self._source, name)
        value = field(column.name)
        if not property_type:
            return value
        return convert(
            value,
            column.dataType,
            validate_property_type(property_type),
            self.mapping.exponents,
        )

    def _derived_columns(self) -> tuple[list[Column], list[Column]]:
        """Build the derived columns selected alongside the converted fields, and their rejection reasons."""
        mapping, reasons = self.mapping, []
        order_by = mapping.order_by or (
            [POSITION] if POSITION in self._source.names else []
        )
        order_types = order_by if isinstance(order_by, Mapping) else {}
        order_cols = [
            self._field(name, order_types.get(name)).alias(name) for name in order_by
        ]
        columns = [(struct(*order_cols) if order_cols else lit(0)).alias(ORDER)]
        if mapping.kind == EDGE_TYPE and not mapping.rank:
            columns.append(lit(0).cast("bigint").alias(RANK))
        if mapping.mode_field:
            mode = lower(self._field(mapping.mode_field))
            columns.append(mode.alias(MODE))
            reasons.append(
                when(
                    mode.isNull() | ~mode.isin(*WRITE_MODES),
                    f"bad_{mapping.mode_field}",
                )
            )
        if mapping.geo:
            lat = self._field(mapping.geo.lat, "double")
            lng = self._field(mapping.geo.lng, "double")
            columns.append(leaf_cell(lat, lng).alias("_leaf"))
            reasons.append(when(~is_coordinate(lat, lng), "bad_coordinates"))
        return columns, reasons

    def rows(self, source_df: DataFrame) -> DataFrame:
        """Map valid records to key columns, properties, `_order` and, for mixed write modes, `_mode`.

        Keys with a key policy remain strings. No shuffle is needed, so the input can be a stream.
        """
        return self._from_cells(self.check.accept(source_df, *self._carried))

    def judge(self, source_df: DataFrame, *extra_cols: Column) -> DataFrame:
        """Map records like `rows`, but include the invalid ones; see `RecordValidator.judge`."""
        return self._from_cells(
            self.check.judge(source_df, *self._carried, *extra_cols)
        )

    def split(self, source_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the output of `rows` and the records flagged for an error folder, in a single eager pass."""
        valid_df, flagged_df = self.check.split(source_df, *self._carried)
        return self._from_cells(valid_df), flagged_df

    def _from_cells(self, df: DataFrame) -> DataFrame:
        if self.mapping.geo:
            cells = inline(enclosing_cells(col("_leaf"), self.mapping.geo.levels))
            df = df.select("*", cells).withColumnRenamed("cell", "src").drop("_leaf")
        return df

    def one_per_key(self, df: DataFrame, *extra_key_cols: str) -> DataFrame:
        """Deduplicate by the label key and `extra_key_cols`, keeping the latest row or the net change."""
        key_cols = [*self.schema.key, *extra_key_cols]
        return (
            compact_changes(df, key_cols)
            if self.mapping.mode_field
            else latest_per_key(df, key_cols, [ORDER])
        )
