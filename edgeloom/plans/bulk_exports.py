"""End-to-end bulk exports: write deduplicated rows to sorted files per store partition, then read them back."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from edgeloom.jobs.import_job import run_import
from edgeloom.plans import sql_parts as sql
from edgeloom.plans.table_imports import cell_source
from edgeloom.plans.tables import (
    HAS_BOTH_ENDPOINTS,
    create_empty_graph,
    graph_config,
    table_source,
)
from edgeloom.runtime.lineage import new_folder_path


def _export(
    spark: SparkSession,
    section: str,
    label_config: dict[str, Any],
    id_type: str = "int64",
) -> DataFrame:
    path = new_folder_path(spark, "bulk")
    graph = graph_config(create_empty_graph(spark, id_type))
    run_import(
        spark,
        {
            "graph": graph,
            section: [{**label_config, "sink": {"type": "bulk", "path": path}}],
        },
    )
    return spark.read.parquet(path)


def bulk_export_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the latest valid record for each person in the raw export."""
    tag = {
        "name": "person",
        "source": table_source(tables_dir, "person_rows"),
        "vid": "id",
        "fields": ["full_name", "age", "city"],
        "types": {"age": "int8"},
        "order_by": ["row_no"],
    }
    return _export(spark, "tags", tag).select(
        "vid", "part_id", "full_name", "age", "city"
    )


PARTITIONED_PEOPLE_SQL = f"""
SELECT vid, {sql.partition("vid")} AS part_id, full_name, age, city FROM ({sql.LATEST_PERSON_ROWS})"""


def bulk_export_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the latest transfer per edge key as both an out-edge of the payer and an in-edge of the payee."""
    edge_type = {
        "name": "transfer",
        "source": table_source(tables_dir, "transfers"),
        "src": "payer",
        "dst": "payee",
        "rank": "ref_no",
        "fields": ["amount_cents", "channel"],
        "order_by": ["transfer_id"],
    }
    columns = [
        "vid",
        "direction",
        "edge_rank",
        "other_vid",
        "part_id",
        "amount_cents",
        "channel",
    ]
    return _export(spark, "edges", edge_type).select(*columns)


PARTITIONED_TRANSFERS_SQL = f"""
SELECT vid, direction, edge_rank, other_vid, {sql.partition("vid")} AS part_id, amount_cents, channel
FROM (
    SELECT *, unnest([payer, payee]) AS vid, unnest([1, -1]) AS direction, unnest([payee, payer]) AS other_vid
    FROM (
        SELECT *, coalesce(ref_no, 0) AS edge_rank FROM transfers WHERE {HAS_BOTH_ENDPOINTS}
        {sql.latest("payer, payee, edge_rank", "transfer_id")}))"""


def bulk_export_string_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export device models for a graph with 8-byte string ids. Longer row keys are rejected, not truncated."""
    tag = {
        "name": "device",
        "source": cell_source(tables_dir, "info", "model"),
        "vid": "rowkey",
        "fields": ["model"],
    }
    return _export(spark, "tags", tag, "fixed_string(8)").select(
        "vid", "part_id", "model"
    )


PARTITIONED_DEVICES_SQL = f"""
WITH devices AS (SELECT * FROM ({sql.latest_cells("info", "model")}) WHERE strlen(row_key) <= 8),
    {sql.key_hashes("SELECT row_key AS key FROM devices")}
SELECT row_key AS vid, {sql.partition("id")} AS part_id, model FROM devices JOIN hashes ON key = row_key"""
