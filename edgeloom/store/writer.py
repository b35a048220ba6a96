"""Write DataFrames to a stored graph.

Insert mode upserts full rows. Update mode sets the supplied properties on existing rows, including
nulls, and preserves the rest. Delete mode removes rows. All three modes are idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from edgeloom.functions.columns import field
from edgeloom.functions.conversions import normalize_time_fraction
from edgeloom.model import DELETED, EDGE_TYPE, MODE, ORDER, REASON, TAG
from edgeloom.operators.mapping import KeyField, LabelMapping, RecordMapper
from edgeloom.runtime.lineage import materialize, temporary_tables
from edgeloom.sinks.error_folder import ErrorFolder, RecordCounts
from edgeloom.store.graph import GraphStore
from edgeloom.store.key_policies import resolve_ids
from edgeloom.store.label import StoredLabel


def write_vertices(
    store: GraphStore,
    table: DataFrame,
    tag: str,
    vid: str = "vid",
    *,
    policy: str | None = None,
    vid_as_property: bool = False,
    **options: Any,
) -> RecordCounts:
    """Write a DataFrame to a tag. Non-key columns become properties, as does the id if `vid_as_property` is set.

    `options` are passed to `LabelMapping`: `mode`, `mode_field`, `order_by`, `types` and `batch`.
    The `mode_field` and `order_by` columns control the write and are not stored. Rejected rows are
    quarantined in the tag's error folder. This requires a separate pass, so materialize `table`
    first if it is expensive to compute.
    """
    properties = _properties(table, {vid: vid_as_property}, options)
    return _write(
        store,
        table,
        LabelMapping(TAG, tag, {"vid": KeyField(vid, policy)}, properties, **options),
    )


def write_edges(
    store: GraphStore,
    table: DataFrame,
    edge_type: str,
    src: str = "src",
    dst: str = "dst",
    rank: str | None = None,
    *,
    src_policy: str | None = None,
    dst_policy: str | None = None,
    src_as_property: bool = False,
    dst_as_property: bool = False,
    rank_as_property: bool = False,
    **options: Any,
) -> RecordCounts:
    """Write a DataFrame to an edge type, like `write_vertices`. A null or missing rank defaults to 0."""
    key_as_property = {src: src_as_property, dst: dst_as_property} | (
        {rank: rank_as_property} if rank else {}
    )
    key_fields = {"src": KeyField(src, src_policy), "dst": KeyField(dst, dst_policy)}
    properties = _properties(table, key_as_property, options)
    return _write(
        store,
        table,
        LabelMapping(EDGE_TYPE, edge_type, key_fields, properties, rank, **options),
    )


def delete_vertices(
    store: GraphStore,
    table: DataFrame,
    vid: str = "vid",
    *,
    policy: str | None = None,
    with_edges: bool = False,
) -> RecordCounts:
    """Delete vertices from every tag and, if `with_edges` is set, their incident edges of every type."""
    id_only_mapping = LabelMapping(TAG, "vertices", {"vid": KeyField(vid, policy)}, {})
    mapper = RecordMapper(id_only_mapping, table.schema, store.id_type)
    counts = ErrorFolder(store.spark, store.errors_path, mapper.schema.name).quarantine(
        mapper.check.flag(table)
    )
    with temporary_tables(store.spark):
        vertex_ids = materialize(
            resolve_ids(store, mapper.rows(table), mapper.policies)
            .select("vid")
            .distinct()
        )
        # Delete edges first so a partial failure leaves no dangling edges.
        for label in store.labels(EDGE_TYPE) if with_edges else []:
            edge_keys = label.read().select(*label.schema.key)
            outgoing, incoming = (
                edge_keys.join(vertex_ids.toDF(endpoint), endpoint, "left_semi")
                for endpoint in ("src", "dst")
            )
            label.delete(outgoing.unionByName(incoming).distinct())
        for label in store.labels(TAG):
            label.delete(vertex_ids)
    return counts


def write_rows(
    store: GraphStore, mapper: RecordMapper, rows: DataFrame, errors: ErrorFolder
) -> int:
    """Write the output of `mapper.rows` and return the number of updates rejected for an unknown key."""
    rows = resolve_ids(store, rows, mapper.policies)
    updated_rows = apply_changes(store, mapper, mapper.one_per_key(rows))
    if updated_rows is None:
        return 0
    unmatched_rows = rows.join(
        updated_rows.select(*mapper.schema.key), mapper.schema.key, "left_anti"
    )
    return errors.quarantine(
        unmatched_rows.withColumn(REASON, lit("unknown_key")), "unmatched"
    ).rejected


def apply_changes(
    store: GraphStore, mapper: RecordMapper, changes: DataFrame
) -> DataFrame | None:
    """Commit one change per key as a single version. Return the matched rows for update-only writes, else None."""
    label = store.prepare(mapper.schema)
    changes = changes.drop(ORDER)
    if mapper.mapping.mode_field:
        changes = materialize(changes, store.spark)
        is_update = col(MODE) == "update"
        updates = _fill_from_stored(label, changes.filter(is_update))
        full_rows = changes.filter(~is_update).unionByName(
            updates, allowMissingColumns=True
        )
        label.upsert(full_rows.withColumn(DELETED, col(MODE) == "delete"))
    elif mapper.mapping.mode == "update":
        updated_rows = materialize(
            _fill_from_stored(label, materialize(changes, store.spark))
        )
        label.upsert(updated_rows)
        return updated_rows
    elif mapper.mapping.mode == "delete":
        label.delete(changes)
    else:
        label.upsert(changes)
    return None


def _fill_from_stored(label: StoredLabel, updates: DataFrame) -> DataFrame:
    """Return the updates that match an existing key, filling omitted properties from the stored rows."""
    updated_properties = [
        name for name in updates.columns if name in label.schema.properties
    ]
    return updates.join(label.read().drop(*updated_properties), label.schema.key)


def _properties(
    table: DataFrame, key_as_property: Mapping[str, bool], options: Mapping[str, Any]
) -> dict[str, str]:
    control_columns = [
        name
        for name in [*options.get("order_by", ()), options.get("mode_field")]
        if name
    ]
    is_property = {
        name.lower(): include
        for name, include in (
            dict.fromkeys(control_columns, False) | dict(key_as_property)
        ).items()
    }
    return {name: name for name in table.columns if is_property.get(name.lower(), True)}


def _write(store: GraphStore, table: DataFrame, mapping: LabelMapping) -> RecordCounts:
    mapper = RecordMapper(
        mapping, table.schema, store.id_type, store.schema(mapping.kind, mapping.name)
    )
    # Scans format times differently from raw input, so normalize them to let scan output be written back.
    string_columns = {
        name for name, spark_type in table.dtypes if spark_type == "string"
    }
    time_columns = [
        name
        for name, declared_type in mapper.schema.properties.items()
        if declared_type in ("time", "datetime")
    ]
    table = table.withColumns(
        {
            name: normalize_time_fraction(field(name))
            for name in time_columns
            if name in string_columns
        }
    )
    errors = ErrorFolder(store.spark, store.errors_path, mapping.name)
    counts = errors.quarantine(mapper.check.flag(table))
    with temporary_tables(store.spark):
        return counts + RecordCounts(
            rejected=write_rows(store, mapper, mapper.rows(table), errors)
        )
