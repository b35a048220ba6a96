"""Data movement jobs: writing changes to a server, re-importing result files and migrating a graph."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit

from edgeloom.jobs.import_job import run_import
from edgeloom.jobs.migration_job import run_migration
from edgeloom.model import PART_ID
from edgeloom.operators.unions import union_all
from edgeloom.plans import sql_parts as sql
from edgeloom.plans.tables import (
    create_empty_graph,
    graph_config,
    read_table,
    create_populated_graph,
    table_source,
    with_key_text,
)
from edgeloom.runtime.lineage import materialize, run_with_metrics, new_folder_path
from edgeloom.sinks.client import FIRST_SENDING, Execute
from edgeloom.sinks.files import write_csv


def client_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send both change logs to a client as batched statements, retry failed batches and count the outcomes.

    The client simulates a busy server. It rejects a batch if its first id is divisible by 3
    on the first attempt, or by 9 on the retry.
    """

    @contextmanager
    def connect(attempt: int) -> Iterator[Execute]:
        id_pattern = re.compile("-?[0-9]+")
        divisor = 3 if attempt == FIRST_SENDING else 9
        yield lambda statement: int(id_pattern.search(statement)[0]) % divisor != 0

    def build_label_config(name: str, **mapping: str | list[str]) -> dict:
        return {
            "name": name,
            "source": table_source(
                tables_dir, f"{name}_changes", distinct_on=["change_id"]
            ),
            "sink": {"type": "client", "connect": connect, "fold": False},
            "mode_field": "write_mode",
            "order_by": ["change_id"],
            "batch": 256,
            **mapping,
        }

    config = {
        "graph": graph_config(create_empty_graph(spark)),
        "tags": [
            build_label_config("person", vid="vid", fields=["full_name", "age", "city"])
        ],
        "edges": [
            build_label_config(
                "friend",
                src="src",
                dst="dst",
                rank="edge_rank",
                fields=["closeness", "note"],
            )
        ],
        "retry": True,
    }
    return run_import(spark, config).select("label_name", inline("batches"))


CLIENT_COUNTERS_SQL = f"""
WITH changes AS (
        SELECT 'person' AS label_name, change_id, lower(write_mode) AS write_mode, vid AS id FROM person_changes
        UNION SELECT 'friend', change_id, lower(write_mode), src FROM friend_changes WHERE dst IS NOT NULL),
    batched AS (
        SELECT *, {sql.partition("id")} AS part_id,
            (row_number() OVER (PARTITION BY label_name, write_mode, part_id ORDER BY change_id) - 1) // 256 AS batch
        FROM changes WHERE id IS NOT NULL),
    batches AS (
        SELECT label_name, write_mode, count(*) AS size, arg_min(id, change_id) AS first_id
        FROM batched GROUP BY label_name, write_mode, part_id, batch),
    report AS (
        SELECT label_name, unnest(['insert', 'update', 'delete']) AS write_mode
        FROM (VALUES ('person'), ('friend')) labels(label_name))
SELECT label_name, write_mode, coalesce(sum(size), 0)::BIGINT AS rows_sent,
    count(*) FILTER (first_id % 3 <> 0) AS batches_succeeded, count(*) FILTER (first_id % 3 = 0) AS batches_failed,
    count(*) FILTER (first_id % 3 = 0 AND first_id % 9 <> 0) AS reload_succeeded,
    count(*) FILTER (first_id % 9 = 0) AS reload_failed,
    coalesce(sum(size) FILTER (first_id % 9 <> 0), 0)::BIGINT AS rows_delivered
FROM report LEFT JOIN batches USING (label_name, write_mode) GROUP BY ALL"""


def import_result_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export each payee's received amount and share of the total to CSV and JSON, then re-import each as a tag.

    Spark writes small and large doubles in scientific notation, so this shows that results round-trip losslessly.
    """
    transfers = read_table(spark, tables_dir, "transfers").filter(
        "payee IS NOT NULL AND amount_cents > 0"
    )
    amounts = transfers.selectExpr(
        "transfer_id", "payee", "CAST(amount_cents AS DECIMAL(28)) AS cents"
    ).distinct()
    payee_totals = amounts.groupBy("payee").agg(F.sum("cents").alias("cents"))
    payee_totals, metrics = run_with_metrics(
        materialize, payee_totals, total=F.sum("cents").cast("double")
    )
    received = col("cents").cast("double")
    results = payee_totals.select(
        "payee",
        received.alias("received"),
        (received / lit(metrics["total"])).alias("share"),
    )

    sources = {
        "csv": {"type": "csv", "path": new_folder_path(spark, "csv"), "header": True},
        "json": {
            "type": "json",
            "path": new_folder_path(spark, "json"),
            "fields": results.columns,
        },
    }
    write_csv(results, sources["csv"]["path"])
    results.write.json(sources["json"]["path"])

    store = create_empty_graph(spark)
    types = {"received": "double", "share": "double"}
    mapping = {"vid": "payee", "fields": list(types), "types": types, "exponents": True}
    tags = [
        {"name": name, "source": source, **mapping} for name, source in sources.items()
    ]
    run_import(spark, {"graph": graph_config(store), "tags": tags})
    return union_all(
        store.tag(name).read().select(lit(name).alias("file_format"), "*")
        for name in sources
    )


RECEIVED_SHARES_SQL = """
SELECT unnest(['csv', 'json']) AS file_format, * FROM (
    SELECT payee AS vid, sum(amount_cents)::DOUBLE AS received, received / sum(sum(amount_cents)) OVER () AS share
    FROM (SELECT DISTINCT * FROM transfers WHERE payee IS NOT NULL AND amount_cents > 0) GROUP BY payee)"""


def migrate_graph_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate people and friendships to a graph with string ids and 16 partitions, and return all its rows."""
    source = graph_config(create_populated_graph(spark, tables_dir, "person", "friend"))
    target = {
        "path": new_folder_path(spark, "graph"),
        "id_type": "string",
        "partitions": 16,
    }
    graph = run_migration(spark, {"source": source, "target": target})
    tables = (
        with_key_text(
            label.read(with_partition=True).select(PART_ID, *label.schema.columns),
            label.schema,
        )
        for label in (graph.tag("person"), graph.edge_type("friend"))
    )
    return union_all(tables, fill_missing=True)


MIGRATED_GRAPH_SQL = f"""
WITH {sql.key_hashes("SELECT vid::VARCHAR AS key FROM person UNION SELECT src::VARCHAR FROM friend")}
SELECT label_name, key_text, ((id::HUGEINT + {2**64}) % 16 + 1)::INTEGER AS part_id,
    * EXCLUDE (label_name, key_text, key, id, vid, src, dst, edge_rank)
FROM (
    SELECT 'person' AS label_name, vid::VARCHAR AS key_text, vid::VARCHAR AS key, * FROM person
    UNION ALL BY NAME
    SELECT 'friend' AS label_name, src || '->' || dst || '@' || edge_rank AS key_text, src::VARCHAR AS key, *
    FROM friend)
JOIN hashes USING (key)"""
