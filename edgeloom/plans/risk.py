"""Financial risk analysis on the payment graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from edgeloom import algorithms
from edgeloom.algorithms.edges import join_vertex_attributes
from edgeloom.plans import sql_parts as sql
from edgeloom.plans.tables import (
    read_payment_links,
    read_payments,
    read_table,
    create_populated_graph,
)
from edgeloom.runtime.lineage import materialize


def kcore_subgraph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the payments in the 10-core, the subgraph in which every account has at least ten payments."""
    edges = materialize(read_payments(spark, tables_dir))
    core_ids = algorithms.k_core(edges, 10).select("id")
    return join_vertex_attributes(edges, core_ids, "left_semi").select(
        "transfer_id", "src", "dst", "amount_cents"
    )


def transfer_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find transfer rings (strongly connected components) and sum their internal, inbound and outbound payments."""
    members = algorithms.strong_components(
        read_payment_links(spark, tables_dir)
    ).withColumnRenamed("component", "ring")
    flagged_people = (
        read_table(spark, tables_dir, "person")
        .filter("flagged")
        .selectExpr("vid AS id", "flagged")
    )
    flows = join_vertex_attributes(
        read_payments(spark, tables_dir), members
    ).selectExpr(
        "stack(2, src_ring, if(src_ring = dst_ring, 'inner', 'out'), dst_ring, if(src_ring = dst_ring, NULL, 'in'))"
        " AS (ring, side)",
        "amount_cents",
    )
    members_and_flows = members.join(flagged_people, "id", "left").unionByName(
        flows, allowMissingColumns=True
    )
    amount_sums = [
        f"coalesce(sum(if(side = '{side}', amount_cents, 0)), 0) AS {side}_cents"
        for side in ("inner", "in", "out")
    ]
    counts = [
        "count(id) AS members",
        "count(flagged) AS flagged_members",
        "count_if(side = 'inner') AS inner_transfers",
    ]
    return (
        members_and_flows.groupBy("ring")
        .agg(*map(expr, counts + amount_sums))
        .filter("members >= 2")
    )


TRANSFER_RINGS_SQL = f"""
WITH RECURSIVE {sql.graph(sql.PAYMENTS)}, {sql.STRONG_COMPONENTS},
    rings AS (
        SELECT component AS ring, count(*) AS members, count(*) FILTER (flagged) AS flagged_members
        FROM strong LEFT JOIN person ON vid = id GROUP BY ring HAVING members >= 2),
    flows AS (
        SELECT a.component AS origin, b.component AS target, amount_cents
        FROM edges JOIN strong a ON a.id = src JOIN strong b ON b.id = dst)
SELECT ring, members, flagged_members, count(*) FILTER (origin = target) AS inner_transfers,
    coalesce(sum(amount_cents) FILTER (origin = target), 0)::BIGINT AS inner_cents,
    coalesce(sum(amount_cents) FILTER (origin <> ring), 0)::BIGINT AS in_cents,
    coalesce(sum(amount_cents) FILTER (target <> ring), 0)::BIGINT AS out_cents
FROM rings JOIN flows ON ring IN (origin, target) GROUP BY ALL"""


def learn_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a logistic regression on payment counts and store each person's probability of being flagged as `score`.

    Labelled people are split by id: ids divisible by 5 are held out as `test`, and only the
    rest (`train`) are used to fit the model.
    """
    store = create_populated_graph(spark, tables_dir, "person")
    people = store.tag("person")
    endpoints = read_payments(spark, tables_dir).selectExpr(
        "stack(2, src, dst, 0, dst, src, 1) AS (vid, partner, incoming)"
    )
    partner_counts = endpoints.groupBy("vid", "partner").agg(
        F.sum("incoming").alias("received"), count("*").alias("edges")
    )
    feature_exprs = [
        "sum(received) AS in_degree",
        "sum(edges - received) AS out_degree",
        "count_if(partner != vid) AS partners",
    ]
    features = partner_counts.groupBy("vid").agg(*map(expr, feature_exprs))

    feature_columns = ["in_degree", "out_degree", "partners"]
    split = expr(
        "CASE WHEN flagged IS NULL THEN 'unreviewed' WHEN vid % 5 = 0 THEN 'test' ELSE 'train' END"
    )
    dataset = materialize(
        people.read()
        .join(features, "vid", "left")
        .fillna(0, feature_columns)
        .withColumn("split", split)
    )
    people.add_properties(
        {
            **dict.fromkeys(feature_columns, "int64"),
            "split": "string",
            "score": "double",
        }
    )
    people.upsert(
        algorithms.logistic_scores(
            dataset, feature_columns, expr("if(split = 'train', flagged, NULL)")
        )
    )
    return people.read().select("vid", *feature_columns, "split", "score")
