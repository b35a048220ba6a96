"""Jobs that read from the graph store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from edgeloom.functions.keys import get_reader_partitions
from edgeloom.operators.unions import union_all
from edgeloom.plans import sql_parts as sql
from edgeloom.plans.tables import create_populated_graph
from edgeloom.store import scan_edges, scan_vertices, triplets, weighted_edges


def store_scan_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact person vertices by store partition, then scan all their properties with widened types."""
    store = create_populated_graph(spark, tables_dir, "person")
    store.tag("person").compact()
    return scan_vertices(store, "person")


WIDENED_PEOPLE_SQL = """
SELECT vid::VARCHAR AS _vertex_id, full_name, handle,
    age::BIGINT AS age, grade::BIGINT AS grade, logins::BIGINT AS logins,
    points, strftime(born, '%Y-%m-%d') AS born, strftime(last_seen, '%Y-%m-%dT%H:%M:%S.%f') AS last_seen,
    joined_epoch, flagged, balance, rating::DOUBLE AS rating, call_time, city
FROM person"""


def store_scan_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact friend edges by store partition, then scan their keys, `since` and `closeness`."""
    store = create_populated_graph(spark, tables_dir, "friend")
    store.edge_type("friend").compact()
    return scan_edges(store, "friend", ["since", "closeness"])


WIDENED_FRIENDSHIPS_SQL = """
SELECT src::VARCHAR AS _src_id, dst::VARCHAR AS _dst_id, edge_rank AS _rank,
    strftime(since, '%Y-%m-%d') AS since, closeness::BIGINT AS closeness
FROM friend"""


def store_scan_keys_by_reader(
    spark: SparkSession, tables_dir: str, readers: int = 3
) -> DataFrame:
    """Scan all friend edge keys, simulating independent readers that each read only their assigned partitions."""
    store = create_populated_graph(spark, tables_dir, "friend")
    store.edge_type("friend").compact()
    assignments = {
        reader: get_reader_partitions(reader, readers, store.partitions)
        for reader in range(1, readers + 1)
    }
    return union_all(
        scan_edges(store, "friend", [], partitions).withColumn("reader_no", lit(reader))
        for reader, partitions in assignments.items()
    )


FRIENDSHIP_KEYS_BY_READER_SQL = f"""
SELECT src::VARCHAR AS _src_id, dst::VARCHAR AS _dst_id, edge_rank AS _rank,
    ({sql.partition("src")} - 1) % 3 + 1 AS reader_no
FROM friend"""


def store_graph_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every friend edge with the name and age of each endpoint, or nulls if the vertex is missing."""
    store = create_populated_graph(spark, tables_dir, "person", "friend")
    columns = ["src", "dst", "edge_rank", "properties.closeness"]
    for endpoint in ("src", "dst"):
        properties_col = f"{endpoint}_properties"
        columns += [
            f"{properties_col} IS NOT NULL AS {endpoint}_stored",
            f"{properties_col}.full_name AS {endpoint}_name",
            f"{properties_col}.age AS {endpoint}_age",
        ]
    return triplets(
        store, "person", "friend", ["full_name", "age"], ["closeness"]
    ).selectExpr(*columns)


FRIENDSHIPS_WITH_ENDPOINTS_SQL = """
SELECT src, dst, edge_rank, closeness::BIGINT AS closeness,
    a.vid IS NOT NULL AS src_stored, a.full_name AS src_name, a.age::BIGINT AS src_age,
    b.vid IS NOT NULL AS dst_stored, b.full_name AS dst_name, b.age::BIGINT AS dst_age
FROM friend LEFT JOIN person a ON a.vid = src LEFT JOIN person b ON b.vid = dst"""


def union_edge_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union friendships weighted by closeness and payments weighted by amount into one edge list."""
    store = create_populated_graph(spark, tables_dir, "friend", "transfer")
    return weighted_edges(store, ["friend", "transfer"], ["closeness", "amount_cents"])


WEIGHTED_EDGES_SQL = f"""
SELECT 'friend' AS edge_type, src, dst, edge_rank, coalesce(closeness, 1)::DOUBLE AS weight FROM friend
UNION ALL
SELECT 'transfer', src, dst, transfer_id, coalesce(amount_cents, 1)::DOUBLE FROM ({sql.PAYMENTS})"""
