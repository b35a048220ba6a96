"""Incrementally compute degrees and connected components from an edge stream and store them as a tag."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from edgeloom.algorithms import connected_components, degrees, vertices_of
from edgeloom.algorithms.edges import undirected_pairs
from edgeloom.functions.property_types import infer_property_type
from edgeloom.kernels.repeats import first_of_each
from edgeloom.model import TAG, LabelSchema
from edgeloom.runtime.lineage import materialize, run_with_metrics
from edgeloom.runtime.settings import find_column
from edgeloom.store.graph import GraphStore
from edgeloom.store.label import StoredLabel
from edgeloom.streaming.imports import progress_path
from edgeloom.streaming.queries import Trigger, start_query


def start_degrees(
    store: GraphStore,
    tag: str,
    edges: DataFrame,
    identity: Sequence[str],
    trigger: Trigger,
    *extra_aggs: Column,
) -> StreamingQuery:
    """Start a query that maintains `degree`, `in_degree`, `out_degree` and `extra_aggs` as tag properties.

    Edges are deduplicated on the `identity` columns, which must not be nested, regardless of how far
    apart duplicates arrive. Duplicates are first dropped before the shuffle, so a heavily repeated
    edge does not overload the task that holds its state.
    """
    identity = [
        find_column("the edge stream", edges.schema, name).name for name in identity
    ]
    locally_deduplicated = edges.mapInArrow(
        partial(first_of_each, identity=identity), edges.schema
    )
    degrees_df = degrees(
        locally_deduplicated.dropDuplicates(identity), *extra_aggs
    ).withColumnRenamed("id", "vid")
    properties = {
        column.name: infer_property_type(column.dataType)
        for column in degrees_df.schema
        if column.name != "vid"
    }
    schema = LabelSchema(TAG, tag, properties, store.id_type)
    checkpoint_path = progress_path(store, tag, "degrees")
    return start_query(
        degrees_df,
        lambda batch_df, _: store.prepare(schema).upsert(batch_df),
        checkpoint_path,
        trigger,
    )


def start_components(
    store: GraphStore, tag: str, edges: DataFrame, trigger: Trigger
) -> StreamingQuery:
    """Start a query that maintains `cc`, the smallest id in each vertex's component, as a tag property."""
    schema = LabelSchema(TAG, tag, {"cc": store.id_type}, store.id_type)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_components(
            store.prepare(schema), materialize(undirected_pairs(batch_df), store.spark)
        )

    return start_query(
        edges.select("src", "dst"),
        process_batch,
        progress_path(store, tag, "components"),
        trigger,
    )


def merge_components(label: StoredLabel, new_edges: DataFrame) -> None:
    """Update a stored `(vid, cc)` table with new edges. This operation is idempotent.

    Each existing component is represented only by its id, so the graph to search scales with the
    new edges. Existing vertices are rewritten only if their component id changes, and the scan
    for them is skipped if no component id does.
    """
    if not label.version:
        label.upsert(
            connected_components(new_edges).selectExpr("id AS vid", "component AS cc")
        )
        return
    existing_components = label.read().select("vid", "cc")
    membership_edges = materialize(
        existing_components.join(
            vertices_of(new_edges).toDF("vid"), "vid", "left_semi"
        ).toDF("src", "dst")
    )
    merged_components = connected_components(
        new_edges.unionByName(membership_edges)
    ).select("id", "component")
    changes = merged_components.join(vertices_of(membership_edges), "id", "left_anti")
    component_mapping = merged_components.filter("id != component").join(
        membership_edges.selectExpr("dst AS id"), "id", "left_semi"
    )
    component_mapping, metrics = run_with_metrics(
        materialize, component_mapping.toDF("cc", "component"), renames=count("*")
    )
    if metrics["renames"]:
        changes = changes.union(
            existing_components.join(component_mapping, "cc").select("vid", "component")
        )
    label.upsert(changes.toDF("vid", "cc"))
