"""End-to-end import jobs for the source tables. Each returns its label's stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.jobs.import_job import run_import
from edgeloom.plans import sql_parts as sql
from edgeloom.plans.tables import (
    HAS_BOTH_ENDPOINTS,
    create_empty_graph,
    graph_config,
    import_edge_type,
    import_tag,
    table_source,
)
from edgeloom.runtime.lineage import new_folder_path


def import_graph_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load people, places and transfers from one config and return the import counters for each label."""
    config = {
        "graph": graph_config(create_empty_graph(spark)),
        "retry": True,
        "tags": [
            {
                "name": "person",
                "source": table_source(tables_dir, "person_rows"),
                "vid": "id",
                "fields": ["full_name", "age"],
                "types": {"age": "int8"},
                "order_by": ["row_no"],
                "partitions": spark.sparkContext.defaultParallelism,
            },
            {
                "name": "place",
                "source": table_source(tables_dir, "places"),
                "vid": "place_id",
                "fields": ["title"],
                "order_by": ["entry_no"],
            },
        ],
        "edges": [
            {
                "name": "transfer",
                "source": table_source(tables_dir, "transfers"),
                "src": "payer",
                "dst": "payee",
                "rank": "ref_no",
                "fields": ["amount_cents"],
                "order_by": ["transfer_id"],
            }
        ],
    }
    return run_import(spark, config)


_VALID_PERSON_CONDITION = f"""{sql.integer("id")} IS NOT NULL AND {sql.null_or_convertible("age", sql.integer("age", "TINYINT"))}"""
# Covers every report column except the elapsed time.
IMPORT_COUNTERS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{label}' AS label_name, count(*) AS rows_read, count(*) FILTER ({is_valid}) AS rows_accepted,
        count(*) FILTER (NOT ({is_valid})) AS rows_rejected, count(DISTINCT {key}) FILTER ({is_valid}) AS stored
    FROM {table}"""
    for label, table, is_valid, key in (
        ("person", "person_rows", _VALID_PERSON_CONDITION, sql.integer("id")),
        ("place", "places", "place_id IS NOT NULL", "place_id"),
        (
            "transfer",
            "transfers",
            HAS_BOTH_ENDPOINTS,
            "(payer, payee, coalesce(ref_no, 0))",
        ),
    )
)


def import_edges_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load transfers as edges with `ref_no` as the rank, keeping the latest transfer for each edge key."""
    edge_type = {
        "name": "transfer",
        "source": table_source(tables_dir, "transfers"),
        "src": "payer",
        "dst": "payee",
        "rank": "ref_no",
        "fields": ["amount_cents", "channel", "memo", "sent_at"],
        "properties": ["cents", "channel", "note", "sent_at"],
        "order_by": ["transfer_id"],
    }
    return import_edge_type(create_empty_graph(spark), edge_type)


LEDGER_EDGES_SQL = f"""
SELECT payer AS src, payee AS dst, coalesce(ref_no, 0) AS edge_rank,
    amount_cents AS cents, channel, memo AS note, sent_at
FROM transfers WHERE {HAS_BOTH_ENDPOINTS} {sql.latest("src, dst, edge_rank", "transfer_id")}"""


def import_edges_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load purchase edges from a SQL query that aggregates the sales tables by customer, part and year."""
    source = {
        "type": "sql",
        "named": {
            name: table_source(tables_dir, name) for name in ("orders", "lineitem")
        },
        "sql": """
            SELECT o_custkey, l_partkey, coalesce(year(o_orderdate), 0) AS order_year,
                count(*) AS line_count, sum(l_quantity) AS quantity
            FROM lineitem JOIN orders ON o_orderkey = l_orderkey GROUP BY ALL""",
    }
    key_fields = {"src": "o_custkey", "dst": "l_partkey", "rank": "order_year"}
    edge_type = {
        "name": "bought",
        "source": source,
        **key_fields,
        "fields": ["line_count", "quantity"],
    }
    return import_edge_type(create_empty_graph(spark), edge_type)


YEARLY_PURCHASES_SQL = """
SELECT o_custkey AS src, l_partkey AS dst, coalesce(year(o_orderdate), 0) AS edge_rank,
    count(*) AS line_count, sum(l_quantity) AS quantity
FROM lineitem JOIN orders ON o_orderkey = l_orderkey WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL"""


def cell_source(tables_dir: str, family: str, *qualifiers: str) -> dict:
    """Build a job's `source` config for one column family of the device table."""
    cells = table_source(tables_dir, "wide_cells")
    return {"type": "cells", "cells": cells, "family": family, "qualifiers": qualifiers}


def import_vertices_wide_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load devices from the latest cells in the `info` column family, using row keys as string IDs."""
    fields = ["model", "os", "boots"]
    source = cell_source(tables_dir, "info", *fields)
    tag = {
        "name": "device",
        "source": source,
        "vid": "RowKey",
        "fields": fields,
        "types": {"boots": "int32"},
    }
    return import_tag(create_empty_graph(spark, "string"), tag)


DEVICES_SQL = f"""
SELECT row_key AS vid, model, os, {sql.integer("c.boots", "INTEGER")} AS boots
FROM ({sql.latest_cells("info", "model", "os", "boots")}) c
WHERE {sql.null_or_convertible("c.boots", sql.integer("c.boots", "INTEGER"))}"""


def import_edges_wide_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load edges from each device's owner to its guest, reading their IDs from the `link` column family."""
    edge_type = {
        "name": "shares_device",
        "source": cell_source(tables_dir, "link", "owner", "guest", "uses"),
        "src": "owner",
        "dst": "guest",
        "fields": ["rowkey", "uses"],
        "properties": ["device", "uses"],
        "types": {"uses": "int32"},
        "order_by": ["rowkey"],
    }
    return import_edge_type(create_empty_graph(spark), edge_type)


SHARED_DEVICES_SQL = f"""
SELECT {sql.integer("owner")} AS src, {sql.integer("guest")} AS dst, 0::BIGINT AS edge_rank, row_key AS device,
    {sql.integer("c.uses", "INTEGER")} AS uses
FROM ({sql.latest_cells("link", "owner", "guest", "uses")}) c
WHERE src IS NOT NULL AND dst IS NOT NULL AND {sql.null_or_convertible("c.uses", sql.integer("c.uses", "INTEGER"))}
{sql.latest("src, dst", "row_key")}"""


def import_paged_with_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate the legacy links in ten pages across two runs. The second run resumes from the saved offsets."""
    store = create_empty_graph(spark, "string")
    pagination = {
        "order_by": ["link_id"],
        "count": 10,
        "steps": 2,
        "offsets": new_folder_path(spark, "offsets"),
    }
    edge_type = {
        "name": "link",
        "source": table_source(tables_dir, "legacy_links"),
        "src": "start_key",
        "dst": "end_key",
        "rank": "link_id",
        "fields": ["link_type", "page_no", "source_offset"],
    }
    import_edge_type(store, {**edge_type, "pages": {**pagination, "stop_after": 1}})
    return import_edge_type(store, {**edge_type, "pages": pagination})


PAGED_LINKS_SQL = """
SELECT start_key AS src, end_key AS dst, link_id AS edge_rank, link_type,
    (ntile(10) OVER (ORDER BY link_id) - 1)::INTEGER AS page_no,
    row_number() OVER (ORDER BY link_id) - 1 AS source_offset
FROM legacy_links QUALIFY src IS NOT NULL AND dst IS NOT NULL"""


def import_edges_flattened(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the legacy links with all properties, preserving scalar types and converting arrays and maps to strings."""
    edge_type = {
        "name": "link",
        "source": table_source(tables_dir, "legacy_links"),
        "src": "start_key",
        "dst": "end_key",
        "rank": "link_id",
        "fields": [
            "link_type",
            "visits",
            "strength",
            "verified",
            "opened",
            "touched",
            "tags",
            "origin",
            "raw_note",
        ],
    }
    return import_edge_type(create_empty_graph(spark, "string"), edge_type)


def import_edges_hashed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the legacy links into a graph with integer IDs by hashing their string keys."""
    edge_type = {
        "name": "link",
        "source": table_source(tables_dir, "legacy_links"),
        "src": {"field": "start_key", "policy": "hash"},
        "dst": {"field": "end_key", "policy": "hash"},
        "fields": ["start_key", "end_key", "link_type", "visits"],
        "order_by": ["link_id"],
    }
    return import_edge_type(create_empty_graph(spark), edge_type)


HASHED_LINKS_SQL = f"""
WITH {sql.key_hashes("SELECT start_key AS key FROM legacy_links UNION SELECT end_key FROM legacy_links")}
SELECT a.id AS src, b.id AS dst, 0::BIGINT AS edge_rank, start_key, end_key, link_type, visits
FROM legacy_links JOIN hashes a ON a.key = start_key JOIN hashes b ON b.key = end_key
{sql.latest("src, dst", "link_id")}"""


def import_vertices_generated_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the endpoint keys of the legacy links as vertices, assigning each a stable integer surrogate ID."""
    source = {
        "type": "sql",
        "named": {"links": table_source(tables_dir, "legacy_links")},
        "sql": """
            SELECT node_key, count(*) AS mentions
            FROM (SELECT explode(array(start_key, end_key)) AS node_key FROM links)
            WHERE node_key IS NOT NULL GROUP BY node_key""",
    }
    vid_config = {"field": "node_key", "policy": "uuid"}
    tag = {
        "name": "node",
        "source": source,
        "vid": vid_config,
        "fields": ["node_key", "mentions"],
    }
    return import_tag(create_empty_graph(spark), tag).select(
        "node_key", "mentions", "vid"
    )


def import_geo_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a spatial index with an edge to each place from its containing geo cells at levels 10 to 18."""
    source = table_source(tables_dir, "places")
    edge_type = {
        "name": "located",
        "source": source,
        "geo": {"lat": "lat", "lng": "lng"},
        "dst": "place_id",
    }
    return import_edge_type(create_empty_graph(spark), edge_type).select(
        "src", "dst", "cell_level", "edge_rank"
    )


_DRY_RUN_TYPES = {
    "age": "int8",
    "grade": "int16",
    "logins": "int32",
    "born": "date",
    "flagged": "bool",
    "full_name": "string",
}


def import_dry_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry-run the person import and report null, valid and invalid value counts per field, without writing."""
    source = table_source(tables_dir, "person_rows")
    tag = {
        "name": "person",
        "source": source,
        "vid": "id",
        "fields": list(_DRY_RUN_TYPES),
        "types": _DRY_RUN_TYPES,
    }
    report = run_import(
        spark,
        {"graph": graph_config(create_empty_graph(spark)), "tags": [tag]},
        dry_run=True,
    )
    return report.drop("label_name")


CONVERSION_COUNTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS field_name, '{target_type}' AS target_type, count(*) - count({name}) AS null_count,
        count({cast_expr}) AS valid_count, count({name}) - count({cast_expr}) AS invalid_count
    FROM person_rows"""
    for name, target_type, cast_expr in (
        ("id", "int64", sql.integer("id")),
        ("age", "int8", sql.integer("age", "TINYINT")),
        ("grade", "int16", sql.integer("grade", "SMALLINT")),
        ("logins", "int32", sql.integer("logins", "INTEGER")),
        ("born", "date", sql.date("born")),
        ("flagged", "bool", "CASE WHEN lower(flagged) IN ('true', 'false') THEN 1 END"),
        ("full_name", "string", "full_name"),
    )
)
