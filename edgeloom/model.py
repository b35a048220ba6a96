"""Property graph data model: label schemas, key columns and reserved column names.

A label is a vertex type (a tag) or an edge type. A vertex is identified by its id, and an edge
by its source, its target and a rank that distinguishes parallel edges.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from edgeloom.errors import ConfigError
from edgeloom.functions.property_types import validate_property_type, is_string
from edgeloom.runtime.files import validate_folder_name
from edgeloom.runtime.settings import validate_choice

TAG = "tag"
EDGE_TYPE = "edge_type"

RANK = "edge_rank"
KEY_COLUMNS = {TAG: ("vid",), EDGE_TYPE: ("src", "dst", RANK)}

# 1-based store partition id. Edges are partitioned by their source vertex.
PART_ID = "part_id"
# Rejection reason; null for valid records.
REASON = "_reason"
# Original fields of a rejected record, as a struct.
RECORD = "_record"
# Position of a record in the source files; later records have higher values.
POSITION = "_position"
# Ordering value for rows with the same key; the row with the highest value is applied last.
ORDER = "_order"
# Write mode of a row; one of WRITE_MODES.
MODE = "_mode"
# Ordering value of the latest insert or delete in a compacted change.
DECIDED = "_decided"
# Tombstone flag: whether a stored change deletes its key.
DELETED = "_deleted"

WRITE_MODES = ("insert", "update", "delete")
KEY_POLICIES = ("hash", "uuid")
DEFAULT_BATCH = 1000
DEFAULT_PARTITIONS = 10


def validate_id_type(id_type: str) -> str:
    """Validate a vertex id type and return its lowercase name."""
    name = validate_property_type(id_type)
    if name != "int64" and not is_string(name):
        raise ConfigError(
            f"vertex ids are int64, string or fixed_string(n), not {id_type!r}"
        )
    return name


def validate_key_policy(policy: str | None, id_type: str) -> str | None:
    """Validate an optional policy for mapping string keys to integer ids and return its lowercase name."""
    if policy is None:
        return None
    name = validate_choice("key policy", policy, KEY_POLICIES)
    if is_string(id_type):
        raise ConfigError(
            f"the key policy {name} makes integer ids, but the graph has string ids"
        )
    return name


@dataclass
class LabelSchema:
    """Schema of a tag or edge type, with an ordered mapping of property names to types."""

    kind: str
    name: str
    properties: Mapping[str, str]
    id_type: str = "int64"

    def __post_init__(self) -> None:
        self.kind = validate_choice("kind of label", self.kind, KEY_COLUMNS)
        self.name = validate_folder_name("the label", self.name)
        self.id_type = validate_id_type(self.id_type)
        self.properties = {
            name: validate_property_type(prop_type)
            for name, prop_type in self.properties.items()
        }
        used_names = {*self.key, PART_ID, REASON, RECORD, ORDER, MODE, DECIDED, DELETED}
        for name in self.properties:
            if name.lower() in used_names:
                raise ConfigError(
                    f"{self.name} cannot have a property {name}: the name is taken"
                )
            used_names.add(name.lower())

    @property
    def key(self) -> list[str]:
        """The names of the key columns."""
        return list(KEY_COLUMNS[self.kind])

    @property
    def columns(self) -> dict[str, str]:
        """Column names mapped to property types, with the key columns first."""
        return {
            name: "int64" if name == RANK else self.id_type for name in self.key
        } | dict(self.properties)

    def extended(self, properties: Mapping[str, str]) -> LabelSchema:
        """Return a copy of this schema with `properties` added. Existing properties cannot change type."""
        merged = replace(self, properties={**self.properties, **properties})
        for name, stored_type in self.properties.items():
            if merged.properties[name] != stored_type:
                raise ConfigError(
                    f"{self.name} stores {name} as {stored_type}, not as {merged.properties[name]}"
                )
        return merged
