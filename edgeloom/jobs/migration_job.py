"""Migration job: copy a graph to a target with a different id type or partition count.

{"source": {"path": "..."}, "target": {"path": "...", "id_type": "string", "partitions": 16}}
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when

from edgeloom.errors import ConfigError
from edgeloom.functions.conversions import parse
from edgeloom.model import KEY_COLUMNS, RANK
from edgeloom.runtime.session import run_concurrently
from edgeloom.runtime.settings import call_with_settings
from edgeloom.store.graph import GraphStore
from edgeloom.store.label import StoredLabel


@dataclass
class MigrationConfig:
    """Source and target graph settings. The target's `id_type` and `partitions` default to the source's."""

    source: Mapping[str, Any]
    target: Mapping[str, Any]


def run_migration(spark: SparkSession, config: Mapping[str, Any]) -> GraphStore:
    """Copy every tag and edge type with its schema, and return the target graph. The source is not modified.

    Ids are converted via their string representation. The job fails if an id does not round-trip,
    such as "007" cast to an integer, because distinct vertices could collide. Labels already written
    to the target are skipped, so an interrupted migration is safe to rerun.
    """
    job = call_with_settings("the migration job", MigrationConfig, config)
    source = call_with_settings("the source graph", GraphStore, job.source, spark)
    settings = {
        "id_type": source.id_type,
        "partitions": source.partitions,
        **job.target,
    }
    target = call_with_settings("the target graph", GraphStore, settings, spark)
    labels = [label for kind in KEY_COLUMNS for label in source.labels(kind)]
    if not labels:
        raise ConfigError(f"there is no graph to migrate in {source.path}")
    run_concurrently(spark, *(partial(_copy_label, label, target) for label in labels))
    if source.generated_ids().version and not target.generated_ids().version:
        target.generated_ids().replace(source.generated_ids().read())
    return target


def _copy_label(label: StoredLabel, target: GraphStore) -> None:
    target_label = target.prepare(replace(label.schema, id_type=target.id_type))
    if not target_label.version:
        id_columns = {
            name: _cast_vertex_id(col(name), target.id_type)
            for name in label.schema.key
            if name != RANK
        }
        target_label.replace(label.read().withColumns(id_columns))


def _cast_vertex_id(vertex_id: Column, id_type: str) -> Column:
    text = vertex_id.cast("string")
    converted = parse(text, id_type)
    error_message = concat(lit(f"not an id of type {id_type}: "), text)
    return when(converted.cast("string") == text, converted).otherwise(
        raise_error(error_message)
    )
