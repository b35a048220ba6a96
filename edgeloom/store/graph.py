"""Manage a stored graph's id type, partition count and labels.

<path>/graph.json                  id type and partition count
<path>/tags/<name>/                one directory per label; see `StoredLabel`
<path>/edge_types/<name>/
<path>/generated_ids/              surrogate ids assigned by the uuid policy
<path>/errors/<name>/              rejected records, unless a job overrides the location
<path>/streams/                    checkpoints and counters for streaming imports
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from edgeloom.errors import ConcurrentWriteError, ConfigError
from edgeloom.functions.property_types import infer_property_type, get_storage_type
from edgeloom.model import (
    DEFAULT_PARTITIONS,
    EDGE_TYPE,
    KEY_COLUMNS,
    TAG,
    LabelSchema,
    validate_id_type,
)
from edgeloom.runtime.files import Folder, join_path
from edgeloom.runtime.settings import at_least, find_column
from edgeloom.store.label import StoredLabel

_SETTINGS_FILE = "graph.json"


class GraphStore:
    """A graph stored in a directory. Opening it writes nothing; the first write creates the graph.

    `id_type` (int64, string or fixed_string(n)) and `partitions` cannot change after creation.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        id_type: str | None = None,
        partitions: int | None = None,
    ):
        self.spark, self.path = spark, str(path)
        self._folder = Folder(spark, self.path)
        requested_settings = {}
        if id_type is not None:
            requested_settings["id_type"] = validate_id_type(id_type)
        if partitions is not None:
            requested_settings["partitions"] = at_least(
                "the number of partitions", partitions, 1
            )
        stored_settings = (
            self._folder.read_json(_SETTINGS_FILE)
            if self._folder.exists(_SETTINGS_FILE)
            else {}
        )
        if stored_settings and stored_settings | requested_settings != stored_settings:
            raise ConfigError(
                f"the graph in {path} was created with {stored_settings}, not with {requested_settings}"
            )
        self._settings = (
            {"id_type": "int64", "partitions": DEFAULT_PARTITIONS}
            | stored_settings
            | requested_settings
        )
        self.id_type, self.partitions = (
            self._settings["id_type"],
            self._settings["partitions"],
        )
        self.errors_path = join_path(self.path, "errors")

    def find(self, kind: str, name: str) -> StoredLabel | None:
        """Return the latest version of a label, or None if it was never written."""
        label = self._open(LabelSchema(kind, name, {}, self.id_type))
        return label if label.version else None

    def schema(self, kind: str, name: str) -> LabelSchema | None:
        """Return the schema of a label, or None if it was never written."""
        label = self.find(kind, name)
        return label.schema if label else None

    def label(self, kind: str, name: str) -> StoredLabel:
        """Return the latest version of a label, raising `ConfigError` if it does not exist."""
        label = self.find(kind, name)
        if label is None:
            raise ConfigError(
                f"the graph in {self.path} has no {kind.replace('_', ' ')} {name}"
            )
        return label

    def tag(self, name: str) -> StoredLabel:
        """Return the latest version of a tag, raising `ConfigError` if it does not exist."""
        return self.label(TAG, name)

    def edge_type(self, name: str) -> StoredLabel:
        """Return the latest version of an edge type, raising `ConfigError` if it does not exist."""
        return self.label(EDGE_TYPE, name)

    def labels(self, kind: str) -> list[StoredLabel]:
        """Return all tags or all edge types, ordered by name."""
        candidates = (
            self.find(kind, name)
            for name in Folder(self.spark, join_path(self.path, f"{kind}s")).names()
        )
        return [label for label in candidates if label is not None]

    def prepare(self, schema: LabelSchema) -> StoredLabel:
        """Open a new or existing label for writing, adding any missing properties to its schema."""
        created = self._folder.publish_json(_SETTINGS_FILE, self._settings)
        if not created and self._folder.read_json(_SETTINGS_FILE) != self._settings:
            raise ConcurrentWriteError(
                f"the graph in {self.path} has meanwhile been created with other settings"
            )
        label = self._open(schema)
        label.add_properties(schema.properties)
        return label

    def adopt(
        self,
        kind: str,
        name: str,
        location: str,
        types: Mapping[str, str] | None = None,
    ) -> StoredLabel:
        """Register a Parquet table as a label without copying it. It must have the key columns and unique keys.

        `types` declares time and timestamp properties that cannot be inferred from the table's schema.
        """
        table_schema = self.spark.read.parquet(location).schema
        inferred_types = {
            column.name: infer_property_type(column.dataType)
            for column in table_schema
            if column.name not in KEY_COLUMNS[kind]
        }
        schema = LabelSchema(
            kind, name, inferred_types | dict(types or {}), self.id_type
        )
        for column, declared_type in schema.columns.items():
            if find_column(location, table_schema, column).dataType != get_storage_type(
                declared_type
            ):
                raise ConfigError(
                    f"{location} does not hold {column} as {declared_type}; import it instead"
                )
        label = self.prepare(schema)
        label.adopt(location)
        return label

    def generated_ids(self) -> StoredLabel:
        """Return the table that maps string keys (`vid`) to surrogate ids (`generated_id`)."""
        schema = LabelSchema(TAG, "generated_ids", {"generated_id": "int64"}, "string")
        return StoredLabel(
            self.spark, join_path(self.path, schema.name), schema, self.partitions
        )

    def _open(self, schema: LabelSchema) -> StoredLabel:
        return StoredLabel(
            self.spark,
            join_path(self.path, f"{schema.kind}s", schema.name),
            schema,
            self.partitions,
        )
