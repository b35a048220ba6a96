"""Source tables for the built-in jobs. Each is a Parquet file or directory named `<name>.parquet`.

person, friend                   the stored tag and edge type
transfers                        a payment ledger with some duplicate records
person_rows, edge_lines          raw exports of people and follower relationships
person_changes, friend_changes   change logs of inserts, updates and deletes
wide_cells, legacy_links         extracts from a wide-column table and another graph database
places                           location reference data
customer, orders, lineitem       sales data
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, lit

from edgeloom.jobs.import_job import run_import
from edgeloom.model import EDGE_TYPE, TAG, LabelSchema
from edgeloom.runtime.files import join_path
from edgeloom.runtime.lineage import new_folder_path
from edgeloom.store import GraphStore, write_edges

HAS_BOTH_ENDPOINTS = "payer IS NOT NULL AND payee IS NOT NULL"

# The kind of each stored label, with overrides for property types that Parquet cannot represent.
_STORED_LABELS = {
    "person": (TAG, {"joined_epoch": "timestamp", "call_time": "time"}),
    "friend": (EDGE_TYPE, {}),
}


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of a source table."""
    return join_path(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a source table from Parquet."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_source(tables_dir: str, name: str, **options: Any) -> dict[str, Any]:
    """Build a job's `source` config for a source table."""
    return {"type": "parquet", "path": table_path(tables_dir, name), **options}


def read_payment_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read payer-to-payee `(src, dst)` edges without deduplicating, for metrics that ignore parallel edges."""
    return (
        read_table(spark, tables_dir, "transfers")
        .filter(HAS_BOTH_ENDPOINTS)
        .selectExpr("payer AS src", "payee AS dst")
    )


def read_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read transfers that have both endpoints as `(transfer_id, src, dst, amount_cents)`, deduplicated by ID."""
    transfers = read_table(spark, tables_dir, "transfers").filter(HAS_BOTH_ENDPOINTS)
    edges = transfers.selectExpr(
        "transfer_id", "payer AS src", "payee AS dst", "amount_cents"
    )
    return edges.dropDuplicates(["transfer_id"])


def read_changes_by_mode(
    spark: SparkSession, tables_dir: str, name: str, mode: str
) -> DataFrame:
    """Read the `change_id`, keys and properties of the change log rows with the given write mode."""
    changes = read_table(spark, tables_dir, name)
    return changes.filter(f"lower(write_mode) = '{mode}'").drop(
        "changed_at", "write_mode"
    )


def create_empty_graph(spark: SparkSession, id_type: str = "int64") -> GraphStore:
    """Create an empty graph store under the shared directory."""
    return GraphStore(spark, new_folder_path(spark, "graph"), id_type)


def create_populated_graph(
    spark: SparkSession, tables_dir: str, *labels: str
) -> GraphStore:
    """Create a graph store populated with the given labels (`person`, `friend` or `transfer`).

    `person` and `friend` are registered in place. Transfers are written as edges with `transfer_id` as the rank.
    """
    store = create_empty_graph(spark)
    for label in labels:
        if label == "transfer":
            raw_df = read_table(spark, tables_dir, "transfers")
            transfers = raw_df.select("payer", "payee", "transfer_id", "amount_cents")
            write_edges(store, transfers, label, "payer", "payee", "transfer_id")
        else:
            kind, type_overrides = _STORED_LABELS[label]
            store.adopt(kind, label, table_path(tables_dir, label), type_overrides)
    return store


def graph_config(store: GraphStore) -> dict[str, Any]:
    """Build an import job's `graph` config for a graph store."""
    return {
        "path": store.path,
        "id_type": store.id_type,
        "partitions": store.partitions,
    }


def with_key_text(df: DataFrame, schema: LabelSchema) -> DataFrame:
    """Replace the key columns with `label_name` and `key_text` (e.g. 41 or 41->-52@0) so labels can be unioned."""
    key_text = format_string(
        "%s" if schema.kind == TAG else "%s->%s@%s", *schema.key
    ).alias("key_text")
    return df.select(lit(schema.name).alias("label_name"), key_text, "*").drop(
        *schema.key
    )


def import_tag(store: GraphStore, tag: dict[str, Any], **job_options: Any) -> DataFrame:
    """Run an import job for one tag and return its stored vertices."""
    run_import(
        store.spark, {"graph": graph_config(store), "tags": [tag], **job_options}
    )
    return store.tag(tag["name"]).read()


def import_edge_type(
    store: GraphStore, edge_type: dict[str, Any], **job_options: Any
) -> DataFrame:
    """Run an import job for one edge type and return its stored edges."""
    run_import(
        store.spark, {"graph": graph_config(store), "edges": [edge_type], **job_options}
    )
    return store.edge_type(edge_type["name"]).read()
