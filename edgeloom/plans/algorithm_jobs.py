"""End-to-end graph algorithm jobs. Each runs from a config and returns the result read back from its sink."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from edgeloom.algorithms.degrees import get_top_in_degree_ids
from edgeloom.jobs.algorithm_job import run_algorithm
from edgeloom.plans import sql_parts as sql
from edgeloom.plans.tables import (
    HAS_BOTH_ENDPOINTS,
    create_empty_graph,
    read_payments,
    create_populated_graph,
    table_source,
)
from edgeloom.runtime.lineage import new_folder_path


def _files(spark: SparkSession, file_format: str = "csv") -> dict[str, Any]:
    return {"type": file_format, "path": new_folder_path(spark, "result")}


def _run_on_edge_files(
    spark: SparkSession, path: str, algorithm: str | dict[str, Any]
) -> DataFrame:
    source = {
        "type": "csv",
        "path": path,
        "quote": "",
        "fields": ["src", "dst", "third"],
    }
    errors_dir = new_folder_path(spark, "errors")
    return run_algorithm(
        spark,
        {
            "source": source,
            "algorithm": algorithm,
            "sink": _files(spark),
            "errors": errors_dir,
        },
    )


def _run_on_friendships(
    spark: SparkSession,
    tables_dir: str,
    algorithm: dict[str, Any],
    tag: str | None = None,
    **source_options: Any,
) -> DataFrame:
    """Run an algorithm on the stored friendship edges, writing to `tag` if given and otherwise to CSV."""
    store = create_populated_graph(spark, tables_dir, "friend")
    source = {
        "type": "store",
        "path": store.path,
        "edge_types": ["friend"],
        **source_options,
    }
    sink = {"type": "store", "path": store.path, "tag": tag} if tag else _files(spark)
    return run_algorithm(
        spark, {"source": source, "algorithm": algorithm, "sink": sink}
    )


def _run_on_payment_links(
    spark: SparkSession, tables_dir: str, algorithm: str | dict[str, Any], sink: dict
) -> DataFrame:
    """Run an algorithm on transfers without deduplicating them. The algorithm must ignore parallel edges."""
    source = table_source(
        tables_dir, "transfers", src="payer", dst="payee", where=HAS_BOTH_ENDPOINTS
    )
    return run_algorithm(
        spark, {"source": source, "algorithm": algorithm, "sink": sink}
    )


def rank_edge_files(spark: SparkSession, path: str) -> DataFrame:
    """Run PageRank on a headerless CSV edge list. Malformed lines are quarantined."""
    return _run_on_edge_files(
        spark,
        path,
        {"name": "PageRank", "max_iterations": 10, "reset_probability": 0.15},
    )


def count_edge_file_triangles(spark: SparkSession, path: str) -> DataFrame:
    """Count the triangles in a headerless CSV edge list."""
    return _run_on_edge_files(spark, path, "GraphTriangleCount")


def degrees_of_transfer_files(spark: SparkSession, path: str) -> DataFrame:
    """Compute account degrees from transfers in JSON Lines files and write them as delimited text."""
    source = {
        "type": "json",
        "path": path,
        "schema": "transfer_id bigint, payer bigint, payee bigint",
        "where": HAS_BOTH_ENDPOINTS,
        "distinct_on": ["transfer_id"],
        "src": "payer",
        "dst": "payee",
    }
    sink = _files(spark, "text")
    errors_dir = new_folder_path(spark, "errors")
    return run_algorithm(
        spark,
        {
            "source": source,
            "algorithm": "degreestatic",
            "sink": sink,
            "errors": errors_dir,
        },
    )


def pagerank_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run PageRank on the combined friendship and payment edges and write to the `pagerank` tag."""
    store = create_populated_graph(spark, tables_dir, "friend", "transfer")
    config = {
        "source": {
            "type": "store",
            "path": store.path,
            "edge_types": ["friend", "transfer"],
        },
        "algorithm": {"name": "pagerank", "max_iterations": 10},
        "sink": {"type": "store", "path": store.path, "tag": "pagerank"},
    }
    return run_algorithm(spark, config)


COMBINED_PAGERANK_SQL = f"""
WITH {sql.pagerank(f"{sql.FRIENDSHIPS} UNION ALL SELECT src, dst FROM ({sql.PAYMENTS})")}
SELECT id AS _id, pagerank FROM pagerank"""


def connected_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each person with the minimum id within 20 friendship hops and write to the `cc` tag."""
    return _run_on_friendships(
        spark,
        tables_dir,
        {"name": "connectedcomponent", "max_iterations": 20},
        tag="cc",
    )


_MIN_LABEL_STEP_SQL = """
    SELECT id, min(cc) AS cc
    FROM (SELECT * FROM previous UNION ALL SELECT other, cc FROM links JOIN previous USING (id)) GROUP BY id"""
BOUNDED_COMPONENTS_SQL = f"""
WITH {sql.graph(sql.FRIENDSHIPS)}, {sql.chain_ctes("nearby", "SELECT id, id AS cc FROM vertices", _MIN_LABEL_STEP_SQL, 20)}
SELECT id AS _id, cc FROM nearby"""


def strong_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the strongly connected components of the payment graph."""
    return _run_on_payment_links(
        spark, tables_dir, "stronglyconnectedcomponent", _files(spark)
    )


STRONG_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.graph(sql.PAYMENTS)}, {sql.STRONG_COMPONENTS}
SELECT id AS _id, component AS scc FROM strong"""


def strong_components_bounded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find strongly connected components with a single colouring pass; unresolved accounts keep their own id."""
    algorithm = {"name": "stronglyconnectedcomponent", "max_iterations": 2}
    return _run_on_payment_links(spark, tables_dir, algorithm, _files(spark))


def label_propagation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect communities in the friendship graph with 20 iterations of label propagation."""
    return _run_on_friendships(
        spark, tables_dir, {"name": "labelpropagation", "max_iterations": 20}
    )


PROPAGATED_LABELS_SQL = f"""
WITH {sql.graph(sql.FRIENDSHIPS)}, {sql.propagated_labels(20)}
SELECT id AS _id, label AS lpa FROM votes"""


def shortest_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute shortest-path hop counts from every account to the two with the highest payment in-degree."""
    landmarks = ",".join(
        map(str, get_top_in_degree_ids(read_payments(spark, tables_dir), 2))
    )
    return _run_on_payment_links(
        spark,
        tables_dir,
        {"name": "shortestpaths", "landmarks": landmarks},
        _files(spark),
    )


LANDMARK_HOPS_SQL = f"""
WITH RECURSIVE {sql.graph(f"SELECT src, dst, 1 AS weight FROM ({sql.PAYMENTS})")}, {sql.LANDMARK_DISTANCES}
SELECT id AS _id,
    'Map(' || coalesce(string_agg(landmark || ' -> ' || distance::BIGINT, ', ' ORDER BY landmark), '') || ')'
        AS shortestpath
FROM vertices LEFT JOIN distances USING (id) GROUP BY id"""


def kcore_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the k-core (k=3) of the friendship graph, limited to nine pruning rounds."""
    return _run_on_friendships(
        spark, tables_dir, {"name": "kcore", "degree": 3, "max_iterations": 10}
    )


_KCORE_PRUNE_STEP_SQL = """
    SELECT id, count(*) AS kcore FROM arcs
    WHERE id IN (SELECT id FROM previous) AND other IN (SELECT id FROM previous) GROUP BY id HAVING count(*) >= 3"""
BOUNDED_CORE_SQL = f"""
WITH {sql.graph(sql.FRIENDSHIPS)}, {sql.chain_ctes("kept", "SELECT id FROM vertices", _KCORE_PRUNE_STEP_SQL, 9)}
SELECT id AS _id, kcore FROM kept"""


def triangle_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count triangles per account in the payment graph and write to the `trianglecount` tag."""
    sink = {
        "type": "store",
        "path": create_empty_graph(spark).path,
        "tag": "trianglecount",
    }
    return _run_on_payment_links(spark, tables_dir, "trianglecount", sink)


VERTEX_TRIANGLES_SQL = f"""
WITH {sql.graph(sql.PAYMENTS)}, {sql.TRIANGLES}
SELECT id AS _id, triangles AS trianglecount FROM triangles"""


def louvain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run Louvain on friendships with a positive closeness weight and write to the `louvain` tag."""
    algorithm = {
        "name": "louvain",
        "max_levels": 20,
        "max_iterations": 10,
        "min_gain": 0.5,
    }
    return _run_on_friendships(
        spark,
        tables_dir,
        algorithm,
        tag="louvain",
        weights=["closeness"],
        where="closeness > 0",
    )


def betweenness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute betweenness centrality in the friendship graph over paths of at most five hops."""
    return _run_on_friendships(
        spark, tables_dir, {"name": "betweenness", "max_hops": 5}
    )


_BFS_STEP_SQL = """
    SELECT * FROM previous
    UNION ALL
    SELECT p.source, l.other, p.hops + 1, sum(p.paths) FROM previous p JOIN links l ON l.id = p.id
    ANTI JOIN previous seen ON seen.source = p.source AND seen.id = l.other GROUP BY ALL"""
BETWEENNESS_SQL = f"""
WITH {sql.graph(sql.FRIENDSHIPS)},
    {sql.chain_ctes("near", "SELECT id AS source, id, 0 AS hops, 1::DOUBLE AS paths FROM vertices", _BFS_STEP_SQL, 5)},
    shares AS (
        SELECT a.id, sum(a.paths * b.paths / whole.paths) AS betweenness
        FROM near a JOIN near b ON b.source = a.id AND a.hops + b.hops <= 5
        JOIN near whole ON whole.source = a.source AND whole.id = b.id AND whole.hops = a.hops + b.hops
        WHERE a.hops BETWEEN 1 AND 4 AND b.hops BETWEEN 1 AND 4 AND whole.source < whole.id GROUP BY a.id)
SELECT id AS _id, coalesce(betweenness, 0) AS betweenness FROM vertices LEFT JOIN shares USING (id)"""
