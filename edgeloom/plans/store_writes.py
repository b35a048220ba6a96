"""Jobs that apply change logs to the graph store. Each returns its label's rows after the write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.algorithms.edges import join_vertex_attributes
from edgeloom.plans import sql_parts as sql
from edgeloom.plans.tables import (
    HAS_BOTH_ENDPOINTS,
    read_changes_by_mode,
    create_empty_graph,
    read_table,
    create_populated_graph,
)
from edgeloom.store import delete_vertices, write_edges, write_vertices

_PERSON_SUMMARY_COLUMNS = ["vid", "full_name", "age", "city", "handle"]


def _write_people(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    store = create_populated_graph(spark, tables_dir, "person")
    changes = read_changes_by_mode(spark, tables_dir, "person_changes", mode)
    write_vertices(store, changes, "person", mode=mode, order_by=["change_id"])
    return store.tag("person").read().select(*_PERSON_SUMMARY_COLUMNS)


def _write_friendships(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    store = create_populated_graph(spark, tables_dir, "friend")
    changes = read_changes_by_mode(spark, tables_dir, "friend_changes", mode)
    write_edges(
        store, changes, "friend", rank="edge_rank", mode=mode, order_by=["change_id"]
    )
    return store.edge_type("friend").read()


def _latest_person_changes_cte(mode: str) -> str:
    return f"""
    changes AS (
        SELECT * FROM person_changes WHERE lower(write_mode) = '{mode}' AND vid IS NOT NULL
        {sql.latest("vid", "change_id")})"""


def _latest_friend_changes_cte(mode: str) -> str:
    return f"""
    changes AS (
        SELECT * REPLACE (coalesce(c.edge_rank, 0) AS edge_rank) FROM friend_changes c
        WHERE lower(write_mode) = '{mode}' AND src IS NOT NULL AND dst IS NOT NULL
        {sql.latest("src, dst, coalesce(c.edge_rank, 0)", "change_id")})"""


def store_insert_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert person vertices from change log inserts. Properties not in the change log are set to null."""
    return _write_people(spark, tables_dir, "insert")


PEOPLE_AFTER_INSERTS_SQL = f"""
WITH {_latest_person_changes_cte("insert")}
SELECT vid, full_name, age, city, handle FROM person ANTI JOIN changes USING (vid)
UNION ALL SELECT vid, full_name, age, city, NULL FROM changes"""


def store_update_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply change log updates to the name, age and city of existing person vertices."""
    return _write_people(spark, tables_dir, "update")


PEOPLE_AFTER_UPDATES_SQL = f"""
WITH {_latest_person_changes_cte("update")}
SELECT vid, full_name, age, city, handle FROM person ANTI JOIN changes USING (vid)
UNION ALL SELECT vid, c.full_name, c.age, c.city, handle FROM person JOIN changes c USING (vid)"""


def store_delete_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply change log deletes to person vertices without cascading to their edges."""
    return _write_people(spark, tables_dir, "delete")


PEOPLE_AFTER_DELETES_SQL = f"""
WITH {_latest_person_changes_cte("delete")}
SELECT vid, full_name, age, city, handle FROM person ANTI JOIN changes USING (vid)"""


def store_insert_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert friend edges from change log inserts, replacing existing rows in full."""
    return _write_friendships(spark, tables_dir, "insert")


FRIENDSHIPS_AFTER_INSERTS_SQL = f"""
WITH {_latest_friend_changes_cte("insert")}
SELECT * FROM friend ANTI JOIN changes USING (src, dst, edge_rank)
UNION ALL SELECT src, dst, edge_rank, closeness, NULL, note FROM changes"""


def store_update_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply change log updates to the closeness and note of existing friend edges."""
    return _write_friendships(spark, tables_dir, "update")


FRIENDSHIPS_AFTER_UPDATES_SQL = f"""
WITH {_latest_friend_changes_cte("update")}
SELECT * FROM friend ANTI JOIN changes USING (src, dst, edge_rank)
UNION ALL SELECT src, dst, edge_rank, c.closeness, since, c.note
FROM friend JOIN changes c USING (src, dst, edge_rank)"""


def store_delete_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply change log deletes to friend edges, matching on source, target and rank."""
    return _write_friendships(spark, tables_dir, "delete")


FRIENDSHIPS_AFTER_DELETES_SQL = f"""
WITH {_latest_friend_changes_cte("delete")}
SELECT * FROM friend ANTI JOIN changes USING (src, dst, edge_rank)"""


def store_write_keys_as_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write transfers as a new edge type, also storing the source and rank columns as properties."""
    store = create_empty_graph(spark)
    transfers = read_table(spark, tables_dir, "transfers")
    write_options = {"src_as_property": True, "rank_as_property": True}
    write_edges(
        store,
        transfers,
        "transfer",
        src="payer",
        dst="payee",
        rank="transfer_id",
        **write_options,
    )
    return store.edge_type("transfer").read()


TRANSFERS_WITH_KEYS_SQL = f"""
SELECT DISTINCT payer AS src, payee AS dst, transfer_id AS edge_rank, * EXCLUDE (payee)
FROM transfers WHERE {HAS_BOTH_ENDPOINTS}"""


def apply_vertex_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the full change log to person vertices, with the same result as replaying it in order."""
    store = create_populated_graph(spark, tables_dir, "person")
    changes = read_table(spark, tables_dir, "person_changes").drop("changed_at")
    write_vertices(
        store, changes, "person", mode_field="write_mode", order_by=["change_id"]
    )
    return store.tag("person").read().select(*_PERSON_SUMMARY_COLUMNS)


PEOPLE_AFTER_ALL_CHANGES_SQL = f"""
WITH history AS (
    SELECT vid, 0 AS era, 0 AS change_id, 'insert' AS mode, full_name, age, city, handle FROM person
    UNION ALL
    SELECT vid, 1, change_id, lower(write_mode), full_name, age, city, NULL FROM person_changes
    WHERE lower(write_mode) IN ('insert', 'update', 'delete'))
SELECT vid, newest.full_name, newest.age, newest.city, decisive.handle
FROM (SELECT * FROM history {sql.latest("vid", "era, change_id")}) newest
JOIN (SELECT * FROM history WHERE mode <> 'update' {sql.latest("vid", "era, change_id")}) decisive USING (vid)
WHERE decisive.mode = 'insert'"""


def delete_vertices_with_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply cascading person deletes and return the remaining friend edges, flagging whether both endpoints exist."""
    store = create_populated_graph(spark, tables_dir, "person", "friend")
    delete_vertices(
        store,
        read_changes_by_mode(spark, tables_dir, "person_changes", "delete"),
        with_edges=True,
    )
    people = store.tag("person").read().selectExpr("vid AS id", "true AS stored")
    return join_vertex_attributes(
        store.edge_type("friend").read(), people, "left"
    ).selectExpr(
        "src",
        "dst",
        "edge_rank",
        "closeness",
        "coalesce(src_stored AND dst_stored, false) AS ends_stored",
    )


FRIENDSHIPS_AFTER_ERASURE_SQL = f"""
WITH {_latest_person_changes_cte("delete")}
SELECT src, dst, edge_rank, closeness,
    src IN (SELECT vid FROM person) AND dst IN (SELECT vid FROM person) AS ends_stored
FROM friend WHERE src NOT IN (SELECT vid FROM changes) AND dst NOT IN (SELECT vid FROM changes)"""
