"""Algorithm job: read an edge list, run one graph algorithm and write the result.

    {
        "source": {"type": "csv", "path": "...", "src": "_c0", "dst": "_c1"},
        "algorithm": {"name": "pagerank", "max_iterations": 10},
        "sink": {"type": "csv", "path": "..."},
        "errors": "..."
    }

The source is any of `edgeloom.sources` with the names of its `src`, `dst` and optional `weight`
fields, or `{"type": "store", "path": ..., "edge_types": [...], "weights": [...]}`. Weights may
use scientific notation (5.0E-4) unless the source sets `"exponents": false`. The sink is `csv`,
`text`, `parquet`, or `store` with a `path` and a `tag`. Names are case-insensitive.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from edgeloom.algorithms.edges import DEFAULT_WEIGHT
from edgeloom.errors import ConfigError
from edgeloom.jobs.named_algorithms import ALGORITHMS, RESULT_ID, WHOLE_GRAPH_ALGORITHMS
from edgeloom.model import TAG
from edgeloom.operators.mapping import KeyField, LabelMapping, RecordMapper
from edgeloom.operators.validation import FieldRule, RecordValidator
from edgeloom.runtime.files import Folder
from edgeloom.runtime.lineage import temporary_tables
from edgeloom.runtime.settings import (
    validate_settings,
    call_with_settings,
    parse_choice,
)
from edgeloom.sinks.error_folder import ErrorFolder
from edgeloom.sinks.files import write_csv, write_delimited
from edgeloom.sources import read_source
from edgeloom.store import GraphStore, weighted_edges
from edgeloom.store.writer import apply_changes

Section = Mapping[str, Any]


@dataclass
class AlgorithmConfig:
    """Algorithm job configuration. Without an `errors` folder, an invalid edge record fails the job."""

    source: Section
    algorithm: str | Section
    sink: Section
    errors: str | None = None


def run_algorithm(spark: SparkSession, config: Section) -> DataFrame:
    """Run the configured algorithm job and return the result, read back from the sink."""
    job = call_with_settings("the algorithm job", AlgorithmConfig, config)
    name, parameters = parse_choice("algorithm", job.algorithm, ALGORITHMS, key="name")
    validate_settings(f"the algorithm {name}", ALGORITHMS[name], parameters, given=1)
    sink, settings = parse_choice("sink", job.sink, _SINKS)
    validate_settings(f"the {sink} sink", _SINKS[sink], settings, given=1)
    if sink == "store" and name in WHOLE_GRAPH_ALGORITHMS:
        raise ConfigError(
            f"{name} gives no value per vertex, so it cannot be stored as a tag"
        )
    if sink != "store" and Folder(spark, settings["path"]).exists():
        raise ConfigError(f"the result folder {settings['path']} exists already")

    df, validator = _read_edge_records(spark, job.source)
    with temporary_tables(spark):
        edges, flagged = (
            validator.split(df)
            if job.errors
            else (validator.accept(df, fail_on_fault=True), None)
        )
        result = ALGORITHMS[name](edges, **parameters)
        if job.errors:
            ErrorFolder(spark, job.errors, "edges").quarantine(flagged)
        return _SINKS[sink](result, **settings)


def _read_stored_edges(
    spark: SparkSession,
    path: str,
    edge_types: Sequence[str],
    weights: Sequence[str] | None = None,
    where: str | None = None,
) -> DataFrame:
    return weighted_edges(GraphStore(spark, path), edge_types, weights, where)


def _read_edge_records(
    spark: SparkSession, source: Section
) -> tuple[DataFrame, RecordValidator]:
    """Return the source records and a validator that yields integer `src` and `dst`, plus `weight` if configured."""
    settings = dict(source)
    allow_exponents = settings.pop("exponents", True)
    if str(settings.get("type")).lower() == "store":
        del settings["type"]
        src = "src"
        dst = "dst"
        weight = "weight" if settings.get("weights") else None
        records = call_with_settings(
            "the store source", _read_stored_edges, settings, spark
        )
    else:
        src = settings.pop("src", "src")
        dst = settings.pop("dst", "dst")
        weight = settings.pop("weight", None)
        records = read_source(spark, settings)

    rules = [
        FieldRule(src, "src", "int64", required=True),
        FieldRule(dst, "dst", "int64", required=True),
    ]
    if weight:
        rules.append(
            FieldRule(
                weight,
                "weight",
                "double",
                default=DEFAULT_WEIGHT,
                exponents=allow_exponents,
            )
        )
    return records, RecordValidator("the edge source", records.schema, rules)


def _write_parquet(result: DataFrame, path: str) -> DataFrame:
    result.write.parquet(path)
    return result.sparkSession.read.schema(result.schema).parquet(path)


def _write_tag(result: DataFrame, path: str, tag: str) -> DataFrame:
    """Upsert the result by vertex id. Rows are unique and valid, so no deduplication or quarantine is needed."""
    store = GraphStore(result.sparkSession, path)
    properties = {name: name for name in result.columns if name != RESULT_ID}
    mapping = LabelMapping(TAG, tag, {"vid": KeyField(RESULT_ID)}, properties)
    mapper = RecordMapper(mapping, result.schema, store.id_type, store.schema(TAG, tag))
    apply_changes(store, mapper, mapper.check.accept(result, fail_on_fault=True))
    return store.tag(tag).read().select(col("vid").alias(RESULT_ID), *properties)


_SINKS = {
    "csv": write_csv,
    "text": write_delimited,
    "parquet": _write_parquet,
    "store": _write_tag,
}
