"""Structural graph metrics: degrees, triangles, k-cores and neighbourhoods."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit

from edgeloom import algorithms
from edgeloom.operators.unions import union_all
from edgeloom.plans import sql_parts as sql
from edgeloom.plans.tables import (
    read_payment_links,
    read_payments,
    read_table,
    create_populated_graph,
)
from edgeloom.runtime.session import run_concurrently


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile friendships and payments in one row each: size, self-loops, reciprocity and connectivity."""
    edges_by_type = {
        "friend": read_table(spark, tables_dir, "friend"),
        "transfer": read_payments(spark, tables_dir),
    }
    profiles = run_concurrently(
        spark,
        *(partial(algorithms.graph_profile, edges) for edges in edges_by_type.values()),
    )
    return union_all(
        df.select(lit(name).alias("edge_type"), "*")
        for name, df in zip(edges_by_type, profiles)
    )


GRAPH_SUMMARY_SQL = " UNION ALL ".join(
    f"""(
    WITH RECURSIVE {sql.graph(edges_sql)}, {sql.DEGREES}, {sql.COMPONENTS}
    SELECT '{name}' AS edge_type,
        (SELECT count(*) FROM vertices) AS vertices,
        (SELECT count(*) FROM edges) AS edges,
        (SELECT count(*) FROM edges WHERE src = dst) AS loops,
        (SELECT count(*) FROM links WHERE id < other) AS linked_pairs,
        (SELECT count(*) FROM (SELECT src, dst FROM edges WHERE src < dst INTERSECT SELECT dst, src FROM edges))
            AS mutual_pairs,
        (SELECT coalesce(max(degree), 0) FROM degrees) AS max_degree,
        (SELECT count(DISTINCT component) FROM components) AS components,
        (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM components GROUP BY component))
            AS largest_component)"""
    for name, edges_sql in (("friend", sql.FRIENDSHIPS), ("transfer", sql.PAYMENTS))
)


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count accounts by in-degree, out-degree and total degree, with cumulative counts at or above each degree."""
    unpivot_expr = "stack(3, 'in', in_degree, 'out', out_degree, 'total', degree) AS (direction, degree)"
    degrees_df = algorithms.degrees(read_payments(spark, tables_dir)).selectExpr(
        unpivot_expr
    )
    counts = degrees_df.groupBy("direction", "degree").agg(count("*").alias("vertices"))
    # Window partitions stay small: one row per distinct degree, at most about 2 * sqrt(m) for m edges.
    cumulative_window = Window.partitionBy("direction").orderBy(desc("degree"))
    return counts.withColumn("at_least", F.sum("vertices").over(cumulative_window))


DEGREE_DISTRIBUTION_SQL = f"""
WITH edges AS ({sql.PAYMENTS}), {sql.DEGREES}
SELECT direction, degree, count(*) AS vertices,
    (sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC))::BIGINT AS at_least
FROM (SELECT unnest(['in', 'out', 'total']) AS direction, unnest([in_degree, out_degree, d.degree]) AS degree
    FROM degrees d)
GROUP BY direction, degree"""


def clustering_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each person's local clustering coefficient: the fraction of neighbour pairs that share an edge."""
    counts = algorithms.vertex_triangles(
        read_table(spark, tables_dir, "friend")
    ).withColumnRenamed("id", "vid")
    coefficient = expr(
        "if(neighbours < 2, 0D, triangles / (neighbours / 2 * (neighbours - 1)))"
    )
    return counts.withColumn("coefficient", coefficient)


CLUSTERING_COEFFICIENTS_SQL = f"""
WITH {sql.graph(sql.FRIENDSHIPS)}, {sql.TRIANGLES}
SELECT id AS vid, n AS neighbours, triangles,
    CASE WHEN n < 2 THEN 0 ELSE 2 * triangles / (n * (n - 1)) END AS coefficient
FROM (SELECT id, t.triangles, count(other) AS n FROM triangles t LEFT JOIN links USING (id) GROUP BY ALL)"""


def approx_triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the triangle count of the combined friendship and payment graph."""
    friendships = read_table(spark, tables_dir, "friend").select("src", "dst")
    return algorithms.estimated_triangles(
        friendships.unionByName(read_payment_links(spark, tables_dir))
    )


def core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each person's core number (highest k-core) in the friendship graph."""
    return algorithms.core_numbers(
        read_table(spark, tables_dir, "friend")
    ).withColumnRenamed("id", "vid")


def neighbourhood_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the people and friendships within one, two and three hops of each person."""
    return algorithms.neighbourhood_counts(
        read_table(spark, tables_dir, "friend"), 3
    ).withColumnRenamed("id", "vid")


NEIGHBOURHOOD_SIZES_SQL = f"""
WITH RECURSIVE {sql.graph(sql.FRIENDSHIPS)},
    moves AS (SELECT id, other FROM links UNION ALL SELECT id, id FROM vertices),
    inside(vid, hops, id) AS (
        SELECT id, 0, id FROM vertices
        UNION SELECT vid, hops + 1, other FROM inside JOIN moves USING (id) WHERE hops < 3),
    people AS (SELECT vid, hops, count(*) - 1 AS n FROM inside WHERE hops > 0 GROUP BY ALL),
    touched AS (
        SELECT vid, i.hops + 1 AS hops, count(DISTINCT (least(id, other), greatest(id, other))) AS n
        FROM inside i JOIN links USING (id) GROUP BY ALL)
SELECT vid, hops, people.n AS vertices, coalesce(touched.n, 0) AS edges
FROM people LEFT JOIN touched USING (vid, hops)"""


def approx_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of accounts within three hops of each account in the payment graph."""
    return algorithms.estimated_reach(
        read_payment_links(spark, tables_dir), 3
    ).withColumnRenamed("id", "vid")


def vertex_measures_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert friendship graph metrics into person vertices: degree, triangle count, weak and strong component IDs."""
    store = create_populated_graph(spark, tables_dir, "person", "friend")
    edges = store.edge_type("friend").read()
    person_table = store.tag("person")
    metric_dfs = run_concurrently(
        spark,
        lambda: algorithms.degrees(edges).selectExpr("id AS vid", "degree"),
        lambda: algorithms.vertex_triangles(edges).selectExpr("id AS vid", "triangles"),
        lambda: algorithms.connected_components(edges).selectExpr(
            "id AS vid", "component AS cc"
        ),
        lambda: algorithms.strong_components(edges).selectExpr(
            "id AS vid", "component AS scc"
        ),
    )
    people = person_table.read()
    for metric_df in metric_dfs:
        people = people.join(metric_df, "vid", "left")
    defaults = {
        "degree": lit(0),
        "triangles": lit(0),
        "cc": col("vid"),
        "scc": col("vid"),
    }
    person_table.add_properties(dict.fromkeys(defaults, "int64"))
    person_table.upsert(
        people.withColumns(
            {name: coalesce(name, default) for name, default in defaults.items()}
        )
    )
    return person_table.read().select("vid", "full_name", *defaults)


VERTEX_MEASURES_SQL = f"""
WITH RECURSIVE {sql.graph(sql.FRIENDSHIPS)}, {sql.DEGREES}, {sql.TRIANGLES}, {sql.COMPONENTS}, {sql.STRONG_COMPONENTS}
SELECT vid, full_name, coalesce(d.degree, 0) AS degree, coalesce(t.triangles, 0) AS triangles,
    coalesce(c.component, vid) AS cc, coalesce(s.component, vid) AS scc
FROM person LEFT JOIN degrees d ON d.id = vid LEFT JOIN triangles t ON t.id = vid
LEFT JOIN components c ON c.id = vid LEFT JOIN strong s ON s.id = vid"""
