"""Merge-on-read storage for a graph label: a base table plus subsequent change tables.

Each write appends a table containing only the changed keys, so its cost scales with the change
rather than the label. Writes are committed atomically by publishing a small manifest of the current
tables, so a failed job exposes no partial data. Reads merge the changes into the base with an anti join.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from edgeloom.errors import ConfigError
from edgeloom.functions.columns import field, quote_name
from edgeloom.functions.keys import get_store_partition
from edgeloom.functions.property_types import get_storage_type
from edgeloom.model import DELETED, PART_ID, LabelSchema
from edgeloom.operators.dedupe import latest_per_key
from edgeloom.operators.unions import union_all
from edgeloom.runtime.files import Folder, Journal, join_path
from edgeloom.runtime.session import create_local_dataframe

# A write that exceeds MAX_CHANGE_TABLES triggers compaction. Change tables are merged into the base
# if they total at least REWRITE_SHARE of its size in bytes, and otherwise with each other.
MAX_CHANGE_TABLES = 8
REWRITE_SHARE = 0.25


class StoredLabel:
    """A snapshot of a label at the version this instance opened or last committed.

    Writes raise `ConcurrentWriteError` if another writer has committed since that version.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: LabelSchema, partitions: int
    ):
        self._spark = spark
        self._path = path
        self._partitions = partitions
        self._journal = Journal(spark, join_path(path, "versions"))
        self.version, manifest = self._journal.latest()
        self._tables = manifest["tables"] if manifest else {"changes": []}
        self.schema = (
            dataclasses.replace(schema, properties=manifest["properties"])
            if manifest
            else schema
        )

    def read(
        self, partitions: Sequence[int] | None = None, with_partition: bool = False
    ) -> DataFrame:
        """Read the key columns and properties, optionally filtering by store partition and including `part_id`."""
        rows = self._base(partitions)
        changes = self._changes(partitions)
        if changes:
            unchanged_rows = rows.join(
                union_all(changes).select(*self.schema.key),
                self.schema.key,
                "left_anti",
            )
            rows = unchanged_rows.unionByName(
                self._newest(changes).filter(~col(DELETED)).drop(DELETED)
            )
        return rows if with_partition else rows.drop(PART_ID)

    def add_properties(self, properties: Mapping[str, str]) -> None:
        """Add properties to the schema, committed on the next write. They are null for existing rows."""
        self.schema = self.schema.extended(properties)

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace full rows, which must have unique keys. Missing properties are set to null.

        Rows where the optional `_deleted` column is true are tombstones that delete their key.
        """
        if DELETED not in rows.columns and not any(self._tables.values()):
            self._commit(base=self._write(rows), changes=[])
            return
        self._commit(
            **self._tables
            | {"changes": [*self._tables["changes"], self._write_changes(rows)]}
        )
        if len(self._tables["changes"]) > MAX_CHANGE_TABLES:
            self._merge_changes()

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows matching `keys`, which must be distinct. Unknown keys have no effect."""
        self.upsert(keys.select(*self.schema.key, lit(True).alias(DELETED)))

    def adopt(self, location: str) -> None:
        """Initialize a new label from an existing Parquet table, without copying or ever modifying it."""
        if self.version:
            raise ConfigError(f"{self.schema.name} exists already")
        self._commit(adopted=location, changes=[])

    def compact(self) -> None:
        """Rewrite the label as a single base table."""
        self.replace(self.read())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the label with `rows` (one per key), partitioned by store partition and sorted by key per file."""
        name = uuid.uuid4().hex
        # Rebalance so each store partition gets tasks in proportion to its size and each task writes one directory.
        sorted_rows = (
            self._conformed(rows)
            .hint("rebalance", PART_ID)
            .sortWithinPartitions(PART_ID, *self.schema.key)
        )
        sorted_rows.write.partitionBy(PART_ID).parquet(self._location(name))
        self._commit(base=name, changes=[])

    def superseded_folders(self) -> list[str]:
        """List table paths this version does not reference. Older readers may need them, so cleanup is up to the owner."""
        active_tables = {self._tables.get("base"), *self._tables["changes"]}
        table_names = Folder(self._spark, self._location()).names()
        return [
            self._location(name) for name in table_names if name not in active_tables
        ]

    def _location(self, *name: str) -> str:
        return join_path(self._path, "tables", *name)

    def _base_location(self) -> str | None:
        return (
            self._location(self._tables["base"])
            if "base" in self._tables
            else self._tables.get("adopted")
        )

    def _columns(self) -> StructType:
        return StructType(
            [
                StructField(name, get_storage_type(declared_type))
                for name, declared_type in self.schema.columns.items()
            ]
        )

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            PART_ID,
            get_store_partition(
                col(self.schema.key[0]), self._partitions, self.schema.id_type
            ),
        )

    def _base(self, partitions: Sequence[int] | None) -> DataFrame:
        storage_schema = self._columns()
        if "adopted" in self._tables:
            rows = self._with_partition(
                self._spark.read.schema(storage_schema).parquet(self._base_location())
            )
        elif "base" in self._tables:
            rows = self._spark.read.schema(
                storage_schema.add(PART_ID, "integer")
            ).parquet(self._base_location())
        else:
            rows = create_local_dataframe(
                self._spark, [], storage_schema.add(PART_ID, "integer")
            )
        return _filter_partitions(rows, partitions)

    def _changes(self, partitions: Sequence[int] | None = None) -> list[DataFrame]:
        reader = self._spark.read.schema(
            self._columns().add(DELETED, "boolean").add(PART_ID, "integer")
        )
        return [
            _filter_partitions(reader.parquet(self._location(name)), partitions)
            for name in self._tables["changes"]
        ]

    def _newest(self, changes: list[DataFrame]) -> DataFrame:
        if len(changes) == 1:
            return changes[0]
        indexed_changes = union_all(
            df.withColumn("_table", lit(index)) for index, df in enumerate(changes)
        )
        return latest_per_key(indexed_changes, self.schema.key, ["_table"]).drop(
            "_table"
        )

    def _conformed(self, rows: DataFrame, *extra_exprs: str) -> DataFrame:
        input_columns, cast_exprs = set(rows.columns), []
        for column in self._columns():
            name = quote_name(column.name)
            value = name if column.name in input_columns else "NULL"
            cast_exprs.append(
                f"CAST({value} AS {column.dataType.simpleString()}) AS {name}"
            )
        return self._with_partition(rows.selectExpr(*cast_exprs, *extra_exprs))

    def _write(self, rows: DataFrame, *extra_exprs: str) -> str:
        """Write a table without a shuffle, sorted by store partition so filtered scans can skip Parquet pages."""
        name = uuid.uuid4().hex
        self._conformed(rows, *extra_exprs).sortWithinPartitions(PART_ID).write.parquet(
            self._location(name)
        )
        return name

    def _write_changes(self, rows: DataFrame) -> str:
        return self._write(
            rows, DELETED if DELETED in rows.columns else f"false AS {DELETED}"
        )

    def _merge_changes(self) -> None:
        base_path = self._base_location()
        table_names = self._tables["changes"]
        sizes = [
            Folder(self._spark, self._location(name)).size() for name in table_names
        ]
        if (
            base_path is None
            or sum(sizes) >= REWRITE_SHARE * Folder(self._spark, base_path).size()
        ):
            self.compact()
            return
        # Skip old tables much larger than all newer ones combined, so a stream does not keep rewriting them.
        merge_start = 0
        while merge_start < len(table_names) - 2 and sizes[merge_start] > 2 * sum(
            sizes[merge_start + 1 :]
        ):
            merge_start += 1
        merged_name = self._write_changes(self._newest(self._changes()[merge_start:]))
        self._commit(
            **self._tables | {"changes": [*table_names[:merge_start], merged_name]}
        )

    def _commit(self, **tables: str | list[str]) -> None:
        self._journal.append(
            self.version, {"properties": self.schema.properties, "tables": tables}
        )
        self.version += 1
        self._tables = tables


def _filter_partitions(rows: DataFrame, partitions: Sequence[int] | None) -> DataFrame:
    return (
        rows
        if partitions is None
        else rows.filter(field(PART_ID).isin(list(partitions)))
    )
