"""Pre- and post-import audits: partition skew, duplicate keys, dangling edges and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lead, max_by, row_number

from edgeloom.functions.keys import get_store_partition, get_partition_reader
from edgeloom.model import DEFAULT_PARTITIONS, PART_ID
from edgeloom.operators.dedupe import latest_per_key
from edgeloom.operators.reconciliation import reconcile
from edgeloom.operators.skew import may_be_hot
from edgeloom.operators.validation import FieldRule, RecordValidator
from edgeloom.plans import sql_parts as sql
from edgeloom.plans.tables import HAS_BOTH_ENDPOINTS, read_payments, read_table


def partition_load_report(
    spark: SparkSession,
    tables_dir: str,
    partitions: int = DEFAULT_PARTITIONS,
    readers: int = 3,
) -> DataFrame:
    """Report the person vertex count, payment edge counts and assigned reader for each store partition."""
    endpoints = read_payments(spark, tables_dir).selectExpr(
        "stack(2, src, 'out_edges', dst, 'in_edges') AS (vid, role)"
    )
    ids = endpoints.unionByName(
        read_table(spark, tables_dir, "person").selectExpr("vid", "'vertices' AS role")
    )
    assignments = ids.select(
        get_store_partition(col("vid"), partitions).alias(PART_ID), "role"
    )
    all_partitions = spark.range(1, partitions + 1, numPartitions=1).select(
        col("id").cast("int").alias(PART_ID)
    )
    counts = [
        count_if(col("role") == role).alias(role)
        for role in ("vertices", "out_edges", "in_edges")
    ]
    reader = get_partition_reader(col(PART_ID), readers).alias("reader_no")
    return (
        assignments.unionByName(all_partitions, allowMissingColumns=True)
        .groupBy(PART_ID)
        .agg(reader, *counts)
    )


PARTITION_LOADS_SQL = f"""
WITH edges AS ({sql.PAYMENTS})
SELECT part::INTEGER AS part_id, ((part - 1) % 3 + 1)::INTEGER AS reader_no,
    (SELECT count(*) FROM person WHERE {sql.partition("vid")} = part) AS vertices,
    (SELECT count(*) FROM edges WHERE {sql.partition("src")} = part) AS out_edges,
    (SELECT count(*) FROM edges WHERE {sql.partition("dst")} = part) AS in_edges
FROM range(1, 11) parts(part)"""


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each duplicate edge key in the ledger, the transfer retained and the amount lost to deduplication."""
    transfers = read_table(spark, tables_dir, "transfers").filter(HAS_BOTH_ENDPOINTS)
    key = ["src", "dst", "edge_rank"]
    edges = transfers.selectExpr(
        "payer AS src",
        "payee AS dst",
        "coalesce(ref_no, 0) AS edge_rank",
        "transfer_id",
        "coalesce(amount_cents, 0) AS cents",
    )
    is_hot_key = may_be_hot(edges, key)
    return _report_regular_key_duplicates(edges.filter(~is_hot_key), key).unionByName(
        _report_hot_key_duplicates(edges.filter(is_hot_key), key)
    )


def _report_regular_key_duplicates(edges: DataFrame, key: list[str]) -> DataFrame:
    """Report duplicates in one shuffle and one sort; each key's last row holds its retained transfer and totals."""
    key_window = Window.partitionBy(*key).orderBy("transfer_id", "cents")
    numbered = edges.select(
        "*",
        row_number().over(key_window).cast("long").alias("row_count"),
        lead("transfer_id").over(key_window).alias("next_id"),
        lead("cents").over(key_window).alias("next_cents"),
    )
    is_last_for_key = col("next_cents").isNull()
    is_last_copy = expr("NOT (transfer_id <=> next_id AND cents <=> next_cents)")
    is_unique_key = is_last_for_key & (col("row_count") == 1)
    totals = {
        "transfer_count": count("*").over(key_window),
        "kept_transfer_id": col("transfer_id"),
        "lost_cents": F.sum("cents").over(key_window)
        - max_by("cents", "transfer_id").over(key_window),
    }
    return (
        numbered.filter(is_last_copy & ~is_unique_key)
        .withColumns(totals)
        .filter(is_last_for_key)
        .select(*key, "row_count", *totals)
    )


def _report_hot_key_duplicates(edges: DataFrame, key: list[str]) -> DataFrame:
    """Report duplicates in two shuffles, pre-aggregating by transfer so no task receives all rows of a hot key."""
    distinct_transfers = edges.groupBy(*key, "transfer_id", "cents").agg(
        count("*").alias("copies")
    )
    report = distinct_transfers.groupBy(*key).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("transfer_count"),
        F.max("transfer_id").alias("kept_transfer_id"),
        (F.sum("cents") - max_by("cents", "transfer_id")).alias("lost_cents"),
    )
    return report.filter("row_count > 1")


DUPLICATE_KEYS_SQL = f"""
WITH keyed AS (
    SELECT payer AS src, payee AS dst, coalesce(ref_no, 0) AS edge_rank, transfer_id, amount_cents,
        max(transfer_id) OVER (PARTITION BY payer, payee, coalesce(ref_no, 0)) AS kept,
        row_number() OVER (PARTITION BY transfer_id) AS copy_no
    FROM transfers WHERE {HAS_BOTH_ENDPOINTS})
SELECT src, dst, edge_rank, count(*) AS row_count, count(DISTINCT transfer_id) AS transfer_count,
    kept AS kept_transfer_id,
    coalesce(sum(amount_cents) FILTER (copy_no = 1 AND transfer_id <> kept), 0)::BIGINT AS lost_cents
FROM keyed GROUP BY ALL HAVING count(*) > 1"""


def dangling_edge_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return friendship and payment endpoints missing from the person table, with their edge counts."""
    endpoint_expr = "explode(array_distinct(array(src, dst))) AS vid"
    friend_endpoints = read_table(spark, tables_dir, "friend").selectExpr(
        endpoint_expr, "true AS is_friend"
    )
    endpoints = friend_endpoints.unionByName(
        read_payments(spark, tables_dir).selectExpr(endpoint_expr, "false AS is_friend")
    )
    counts = [
        expr("count_if(is_friend) AS friend_edges"),
        expr("count_if(NOT is_friend) AS transfer_edges"),
    ]
    # Union the stored ids into the aggregation. Spark would push an anti join below the aggregate,
    # where it would process every edge of a high-degree vertex instead of one row.
    stored_ids = read_table(spark, tables_dir, "person").select("vid")
    by_vertex = endpoints.unionByName(stored_ids, allowMissingColumns=True).groupBy(
        "vid"
    )
    return (
        by_vertex.agg(*counts, expr("every(is_friend IS NOT NULL) AS dangling"))
        .filter("dangling")
        .drop("dangling")
    )


DANGLING_IDS_SQL = f"""
WITH edges AS (
    SELECT src, dst, 'friend' AS kind FROM friend UNION ALL SELECT src, dst, 'transfer' FROM ({sql.PAYMENTS}))
SELECT vid, count(*) FILTER (kind = 'friend') AS friend_edges, count(*) FILTER (kind = 'transfer') AS transfer_edges
FROM (SELECT src AS vid, kind FROM edges UNION ALL SELECT dst, kind FROM edges WHERE dst <> src)
ANTI JOIN person USING (vid) GROUP BY vid"""


def import_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the latest valid record for each exported person against the stored record."""
    records = read_table(spark, tables_dir, "person_rows")
    field_types = {"full_name": "string", "age": "int8", "city": "string"}
    rules = [
        FieldRule("id", "vid", "int64", required=True),
        *(FieldRule(name, name, dtype) for name, dtype in field_types.items()),
    ]
    valid_records = RecordValidator("the export", records.schema, rules).accept(
        records, col("row_no")
    )
    latest_records = latest_per_key(valid_records, ["vid"], ["row_no"])
    return reconcile(
        latest_records,
        read_table(spark, tables_dir, "person"),
        ["vid"],
        list(field_types),
    )


RECONCILIATION_SQL = f"""
WITH compared AS (
    SELECT s.vid AS source_vid, p.vid AS stored_vid, concat_ws(',',
        CASE WHEN s.age IS DISTINCT FROM p.age THEN 'age' END,
        CASE WHEN s.city IS DISTINCT FROM p.city THEN 'city' END,
        CASE WHEN s.full_name IS DISTINCT FROM p.full_name THEN 'full_name' END) AS changed
    FROM ({sql.LATEST_PERSON_ROWS}) s FULL JOIN person p ON p.vid = s.vid)
SELECT coalesce(source_vid, stored_vid) AS vid,
    CASE WHEN stored_vid IS NULL THEN 'source_only' WHEN source_vid IS NULL THEN 'store_only'
        WHEN changed = '' THEN 'same' ELSE 'differs' END AS status,
    CASE WHEN status = 'differs' THEN changed END AS changed_fields
FROM compared"""
