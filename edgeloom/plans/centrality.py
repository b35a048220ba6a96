"""Centrality jobs: PageRank, betweenness and weighted shortest paths to the highest in-degree vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from edgeloom import algorithms
from edgeloom.algorithms.degrees import get_top_in_degree_ids
from edgeloom.plans import sql_parts as sql
from edgeloom.plans.tables import read_payments, read_table
from edgeloom.sources.edge_text import parse_edge_lines


def weighted_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute account PageRank weighted by payment amount, using only positive amounts."""
    edges = (
        read_payments(spark, tables_dir)
        .filter("amount_cents > 0")
        .withColumnRenamed("amount_cents", "weight")
    )
    return algorithms.pagerank(edges, 10, weighted=True).withColumnRenamed("id", "vid")


WEIGHTED_PAGERANK_SQL = f"""
WITH {sql.pagerank(f"SELECT * FROM ({sql.PAYMENTS}) WHERE amount_cents > 0", "amount_cents")}
SELECT id AS vid, pagerank FROM pagerank"""


def pagerank_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run PageRank on the payment graph until every rank is guaranteed to be within 1% of its limit."""
    return algorithms.converged_pagerank(
        read_payments(spark, tables_dir), tolerance=0.01
    ).withColumnRenamed("id", "vid")


def top_ranked_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten people in each city by PageRank on the payment graph.

    Ranks are compared at six decimal places so floating-point summation order cannot affect the ranking.
    Spark limits each task to ten rows per city before the shuffle, so large cities do not cause skew.
    """
    ranks = algorithms.pagerank(read_payments(spark, tables_dir), 10).withColumnRenamed(
        "id", "vid"
    )
    people = read_table(spark, tables_dir, "person").filter("city IS NOT NULL")
    city_rank = row_number().over(
        Window.partitionBy("city").orderBy(F.round("pagerank", 6).desc(), "vid")
    )
    ranked_people = people.join(ranks, "vid").select(
        "city", city_rank.alias("place_no"), "vid", "full_name", "pagerank"
    )
    return ranked_people.filter("place_no <= 10")


TOP_RANKED_PER_CITY_SQL = f"""
WITH {sql.pagerank(sql.PAYMENTS)}
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY round(r.pagerank, 6) DESC, vid))::INTEGER AS place_no,
    vid, full_name, r.pagerank
FROM person JOIN pagerank r ON id = vid WHERE city IS NOT NULL QUALIFY place_no <= 10"""


def copurchase_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute PageRank on the co-purchase graph, which links products that appear in the same order."""
    basket_items = read_table(spark, tables_dir, "lineitem").selectExpr(
        "l_orderkey AS basket", "l_partkey AS id"
    )
    return algorithms.basket_pagerank(basket_items, 10).withColumnRenamed("id", "vid")


_COPURCHASE_EDGES_SQL = """
    SELECT DISTINCT a.l_partkey AS src, b.l_partkey AS dst
    FROM lineitem a JOIN lineitem b USING (l_orderkey) WHERE a.l_partkey <> b.l_partkey"""
COPURCHASE_PAGERANK_SQL = f"""
WITH {sql.pagerank(_COPURCHASE_EDGES_SQL)}, {sql.DEGREES}
SELECT id AS vid, out_degree AS neighbours, r.pagerank FROM pagerank r JOIN degrees USING (id)"""


def weighted_betweenness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute friendship betweenness within five hops of each source, using positive closeness as edge length."""
    friendships = read_table(spark, tables_dir, "friend").filter("closeness > 0")
    edges = algorithms.edge_list(friendships, weight="closeness")
    return algorithms.betweenness_by_length(edges, 5).withColumnRenamed("id", "vid")


def approx_betweenness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate five-hop betweenness on the friendship graph from a sample of source vertices."""
    return algorithms.sampled_betweenness(
        read_table(spark, tables_dir, "friend"), 5
    ).withColumnRenamed("id", "vid")


def weighted_shortest_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the shortest-path cost from every follower to each of the two most followed vertices."""
    lines = read_table(spark, tables_dir, "edge_lines")
    edges = parse_edge_lines(
        lines, "line_text", weight_position=2, keep=col("weight") > 0
    ).filter("status = 'ok'")
    return algorithms.landmark_distances(
        edges, get_top_in_degree_ids(edges, 2), weighted=True
    ).toDF("vid", "landmark", "cost")


CHEAPEST_PATHS_SQL = f"""
WITH RECURSIVE
    edges AS MATERIALIZED (
        SELECT src, dst, {sql.decimal("third")} AS weight FROM ({sql.FOLLOW_LINES}) WHERE weight > 0),
    {sql.LANDMARK_DISTANCES}
SELECT id AS vid, landmark, distance AS cost FROM distances"""
