"""Jobs for connected components, community detection and graph contraction by city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
)

from edgeloom import algorithms
from edgeloom.algorithms.edges import join_vertex_attributes
from edgeloom.plans import sql_parts as sql
from edgeloom.plans.tables import read_payment_links, read_payments, read_table
from edgeloom.runtime.lineage import materialize


def connected_components_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the connected components of the friendship graph and their sizes, with no path length limit."""
    return algorithms.connected_components(
        read_table(spark, tables_dir, "friend")
    ).toDF("vid", "cc", "component_size")


CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.graph(sql.FRIENDSHIPS)}, {sql.COMPONENTS}
SELECT id AS vid, component AS cc, count(*) OVER (PARTITION BY component) AS component_size FROM components"""


def string_key_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute connected components of the legacy links directly on their string keys to avoid id collisions."""
    edges = algorithms.edge_list(
        read_table(spark, tables_dir, "legacy_links"), "start_key", "end_key"
    )
    return algorithms.connected_components(edges).toDF(
        "node_key", "component", "component_size"
    )


_STRING_KEY_EDGES_SQL = "SELECT start_key AS src, end_key AS dst FROM legacy_links WHERE src IS NOT NULL AND dst IS NOT NULL"
STRING_KEY_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.graph(_STRING_KEY_EDGES_SQL)}, {sql.COMPONENTS}
SELECT id AS node_key, component, count(*) OVER (PARTITION BY component) AS component_size FROM components"""


def isolated_islands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize all payment graph components except the largest, including people with no payments."""
    people = read_table(spark, tables_dir, "person").selectExpr(
        "vid AS id", "true AS stored"
    )
    out_degrees = (
        read_payments(spark, tables_dir)
        .groupBy(col("src").alias("id"))
        .agg(count("*").alias("sent"))
    )
    members = algorithms.connected_components(
        read_payment_links(spark, tables_dir), people
    )
    by_component = (
        members.join(people, "id", "left")
        .join(out_degrees, "id", "left")
        .groupBy(col("component").alias("island"))
    )
    counts = [
        "count(*) AS members",
        "count(stored) AS stored_members",
        "coalesce(sum(sent), 0) AS edges",
    ]
    components = materialize(by_component.agg(*map(expr, counts)))
    return components.join(
        components.orderBy(desc("members"), "island").limit(1), "island", "left_anti"
    )


ISOLATED_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.graph(f"SELECT src, dst FROM ({sql.PAYMENTS}) UNION ALL SELECT vid, vid FROM person")},
    {sql.COMPONENTS}
SELECT component AS island, count(DISTINCT id) AS members, count(DISTINCT vid) AS stored_members, count(src) AS edges
FROM components LEFT JOIN person ON vid = id LEFT JOIN ({sql.PAYMENTS}) ON src = id
GROUP BY component ORDER BY members DESC, island OFFSET 1"""


def louvain_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the nested friendship communities at each of five levels of unweighted Louvain."""
    edges = read_table(spark, tables_dir, "friend")
    levels = algorithms.louvain_levels(edges, levels=5, max_iterations=5, min_gain=0.5)
    return levels.withColumnRenamed("id", "vid")


def community_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute quality metrics for the friendship communities found by five iterations of label propagation."""
    edges = read_table(spark, tables_dir, "friend")
    return algorithms.community_measures(edges, algorithms.label_propagation(edges, 5))


COMMUNITY_QUALITY_SQL = f"""
WITH {sql.graph(sql.FRIENDSHIPS)}, {sql.propagated_labels(5)},
    counted AS (
        SELECT near.label AS community, count(DISTINCT a.id) AS members,
            count(*) FILTER (near.label = far.label) // 2 AS inner_edges,
            count(*) FILTER (near.label <> far.label) AS cut_edges, (SELECT count(*) FROM edges) AS m
        FROM arcs a JOIN votes near ON near.id = a.id JOIN votes far ON far.id = a.other GROUP BY near.label)
SELECT * EXCLUDE (m), inner_edges / m - pow((2 * inner_edges + cut_edges) / (2 * m), 2) AS modularity FROM counted"""


def community_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend to each person the three most popular payees in their community that they have not yet paid."""
    membership = algorithms.label_propagation(
        read_table(spark, tables_dir, "friend"), 20
    )
    recommendations = algorithms.recommend_by_community(
        membership, read_payment_links(spark, tables_dir), picks=3
    )
    return recommendations.toDF("vid", "pick_no", "payee", "payers", "community")


COMMUNITY_RECOMMENDATIONS_SQL = f"""
WITH {sql.graph(sql.FRIENDSHIPS)}, {sql.propagated_labels(20)},
    paid AS MATERIALIZED (SELECT DISTINCT payer AS id, payee FROM transfers WHERE payer <> payee),
    popular AS (SELECT label, payee, count(*) AS payers FROM paid JOIN votes USING (id) GROUP BY ALL)
SELECT id AS vid, (row_number() OVER (PARTITION BY id ORDER BY payers DESC, payee))::INTEGER AS pick_no,
    payee, payers, label AS community
FROM votes JOIN popular USING (label) ANTI JOIN paid USING (id, payee) WHERE id <> payee QUALIFY pick_no <= 3"""


def contract_graph_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract the graph by city, returning the count and sum of payments within and between cities."""
    person_cities = (
        read_table(spark, tables_dir, "person")
        .filter("city IS NOT NULL")
        .selectExpr("vid AS id", "city")
    )
    # Shuffle a numeric surrogate key instead of the city name. Materializing keeps the keys stable across joins,
    # and Spark broadcasts the lookup table only if it is small.
    city_lookup = materialize(
        person_cities.select("city")
        .distinct()
        .withColumn("city_no", monotonically_increasing_id())
    )
    # Unless Spark knows the join key is unique, it estimates the join size as the product of both sides.
    people = person_cities.join(city_lookup.dropDuplicates(["city"]), "city").drop(
        "city"
    )
    edges = join_vertex_attributes(read_payments(spark, tables_dir), people)
    endpoints = [
        least("src_city_no", "dst_city_no").alias("src"),
        greatest("src_city_no", "dst_city_no").alias("dst"),
    ]
    totals = [
        count("*").alias("edges"),
        expr("coalesce(sum(amount_cents), 0) AS cents"),
    ]
    contracted = join_vertex_attributes(
        edges.groupBy(*endpoints).agg(*totals),
        city_lookup.withColumnRenamed("city_no", "id"),
    )
    city_pair = [
        least("src_city", "dst_city").alias("city_a"),
        greatest("src_city", "dst_city").alias("city_b"),
    ]
    return contracted.select(*city_pair, "edges", "cents")


PAYMENTS_BETWEEN_CITIES_SQL = f"""
SELECT least(a.city, b.city) AS city_a, greatest(a.city, b.city) AS city_b, count(*) AS edges,
    coalesce(sum(amount_cents), 0)::BIGINT AS cents
FROM ({sql.PAYMENTS}) JOIN person a ON a.vid = src JOIN person b ON b.vid = dst
WHERE a.city IS NOT NULL AND b.city IS NOT NULL GROUP BY ALL"""
