"""Render values and rows as graph server literals and statements. Statements are also written to text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from edgeloom.functions.keys import get_store_partition
from edgeloom.functions.literals import render_literal
from edgeloom.functions.text import as_text
from edgeloom.jobs.import_job import run_import
from edgeloom.model import (
    DEFAULT_PARTITIONS,
    EDGE_TYPE,
    PART_ID,
    RANK,
    TAG,
    LabelSchema,
)
from edgeloom.operators.mapping import KeyField, LabelMapping, RecordMapper
from edgeloom.operators.numbering import BATCH_NO, assign_batches
from edgeloom.operators.statements import StatementFormat
from edgeloom.operators.unions import union_all
from edgeloom.plans import sql_parts as sql
from edgeloom.plans.tables import (
    read_changes_by_mode,
    create_empty_graph,
    graph_config,
    read_table,
    table_source,
)
from edgeloom.runtime.lineage import new_folder_path
from edgeloom.sinks.error_folder import ErrorFolder

# Change log table and label schema for each entity kind.
_CHANGE_LOGS = {
    "vertex": (
        "person_changes",
        LabelSchema(
            TAG, "person", {"full_name": "string", "age": "int8", "city": "string"}
        ),
    ),
    "edge": (
        "friend_changes",
        LabelSchema(EDGE_TYPE, "friend", {"closeness": "int32", "note": "string"}),
    ),
}


def _write_lines(statements_df: DataFrame) -> None:
    statements_df.select("stmt_text").write.text(
        new_folder_path(statements_df.sparkSession, "statements")
    )


def _render_per_partition(
    df: DataFrame, formatter: StatementFormat, batch: int
) -> DataFrame:
    """Render batched statements in key order. No statement spans multiple store partitions."""
    key_columns = formatter.schema.key
    partitioned_df = df.withColumn(
        PART_ID, get_store_partition(col(key_columns[0]), DEFAULT_PARTITIONS)
    )
    return formatter.render(
        assign_batches(partitioned_df, key_columns, batch, per_partition=True)
    )


def _keyed_changes(
    spark: SparkSession, tables_dir: str, table: str, schema: LabelSchema, mode: str
) -> DataFrame:
    changes = read_changes_by_mode(spark, tables_dir, table, mode)
    return (changes.fillna(0, [RANK]) if schema.kind == EDGE_TYPE else changes).dropna(
        subset=schema.key
    )


def stringify_source_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the scalar, array and map properties of the legacy links to the strings an import loads."""
    links = read_table(spark, tables_dir, "legacy_links")
    columns = [
        "visits",
        "strength",
        "verified",
        "opened",
        "touched",
        "tags",
        "origin",
        "raw_note",
    ]
    return links.select(
        "link_id",
        *(
            as_text(col(name), links.schema[name].dataType).alias(name)
            for name in columns
        ),
    )


_LITERAL_TYPES = {
    "full_name": "string",
    "age": "int8",
    "born": "date",
    "last_seen": "datetime",
    "call_time": "time",
    "joined_epoch": "timestamp",
}


def render_property_literals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render raw person export fields as typed literals, leaving validation to the server."""
    raw_df = read_table(spark, tables_dir, "person_rows")
    literals = [
        render_literal(col(name), raw_df.schema[name].dataType, target_type).alias(name)
        for name, target_type in _LITERAL_TYPES.items()
    ]
    return raw_df.select("row_no", *literals)


PROPERTY_LITERALS_SQL = f"""
SELECT row_no, {sql.string_literal("r.full_name")} AS full_name, coalesce(r.age, 'null') AS age,
    coalesce('date("' || r.born || '")', 'null') AS born,
    coalesce('datetime("' || r.last_seen || '")', 'null') AS last_seen,
    coalesce('time("' || r.call_time || '")', 'null') AS call_time,
    CASE WHEN regexp_full_match(r.joined_epoch, '-?[0-9]+') THEN r.joined_epoch
        ELSE coalesce('timestamp("' || r.joined_epoch || '")', 'null') END AS joined_epoch
FROM person_rows r"""


def render_insert_vertex_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export person vertices as deterministic INSERT statements, in batches of 256 per store partition."""
    schema = LabelSchema(
        TAG, "person", {"full_name": "string", "age": "int8", "born": "date"}
    )
    people = read_table(spark, tables_dir, "person").select(*schema.columns)
    statements_df = _render_per_partition(people, StatementFormat(schema), batch=256)
    _write_lines(statements_df)
    return statements_df


VERTEX_INSERTS_SQL = f"""
WITH entries AS (
    SELECT vid, {sql.partition("vid")} AS part_id,
        (row_number() OVER (PARTITION BY part_id ORDER BY vid) - 1) // 256 AS batch_no,
        vid || ': (' || {sql.string_literal("full_name")} || ', ' || {sql.literal("age")} || ', '
            || coalesce('date("' || born || '")', 'null') || ')' AS entry
    FROM person)
SELECT part_id, batch_no, count(*)::INTEGER AS row_count,
    'INSERT VERTEX `person`(`full_name`,`age`,`born`) VALUES ' || string_agg(entry, ', ' ORDER BY vid) AS stmt_text
FROM entries GROUP BY part_id, batch_no"""


def render_insert_edge_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export legacy links as INSERT batches of 256. The server hashes source keys and generates target IDs."""
    links = read_table(spark, tables_dir, "legacy_links")
    key_fields = {
        "src": KeyField("start_key", "hash"),
        "dst": KeyField("end_key", "uuid"),
    }
    mapping = LabelMapping(
        EDGE_TYPE,
        "link",
        key_fields,
        {"link_type": "link_type", "visits": "visits"},
        "link_id",
        batch=256,
    )
    mapper = RecordMapper(mapping, links.schema, "int64")
    ErrorFolder(spark, new_folder_path(spark, "errors"), mapping.name).quarantine(
        mapper.check.flag(links)
    )

    formatter = StatementFormat(mapper.schema, "insert", mapper.policies)
    batched_df = assign_batches(mapper.rows(links), [RANK], mapping.batch)
    _write_lines(formatter.render(batched_df))
    return batched_df.select(RANK, formatter.entry(batched_df), BATCH_NO).toDF(
        "link_id", "entry", "batch_id"
    )


EDGE_INSERT_ENTRIES_SQL = f"""
SELECT link_id,
    'hash(' || {sql.string_literal("start_key")} || ')->uuid(' || {sql.string_literal("end_key")} || ')@' || link_id
        || ': (' || {sql.string_literal("link_type")} || ', ' || {sql.literal("visits")} || ')' AS entry,
    (row_number() OVER (ORDER BY link_id) - 1) // 256 AS batch_id
FROM legacy_links WHERE start_key IS NOT NULL AND end_key IS NOT NULL"""


def render_update_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render one statement per change log update. Output files hold up to 1000 per line, in change order."""
    statement_dfs, batch_dfs = [], []
    for kind, (table, schema) in _CHANGE_LOGS.items():
        formatter = StatementFormat(schema, "update")
        batched_df = assign_batches(
            _keyed_changes(spark, tables_dir, table, schema, "update").distinct(),
            ["change_id"],
            1000,
        )
        batch_dfs.append(formatter.render(batched_df))
        statement_col = formatter.entry(batched_df).alias("stmt_text")
        statement_dfs.append(
            batched_df.select(lit(kind).alias("kind"), "change_id", statement_col)
        )
    _write_lines(union_all(batch_dfs))
    return union_all(statement_dfs)


UPDATE_STATEMENTS_SQL = f"""
SELECT 'vertex' AS kind, change_id,
    'UPDATE VERTEX ON `person` ' || vid || ' SET `full_name`=' || {sql.string_literal("full_name")}
        || ',`age`=' || {sql.literal("age")} || ',`city`=' || {sql.string_literal("city")} AS stmt_text
FROM person_changes WHERE lower(write_mode) = 'update' AND vid IS NOT NULL
UNION
SELECT 'edge', change_id,
    'UPDATE EDGE ON `friend` ' || src || '->' || dst || '@' || coalesce(edge_rank, 0)
        || ' SET `closeness`=' || {sql.literal("closeness")} || ',`note`=' || {sql.string_literal("note")}
FROM friend_changes WHERE lower(write_mode) = 'update' AND src IS NOT NULL AND dst IS NOT NULL"""


def render_delete_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export change log deletes as deterministic statements, in batches of 1000 keys per store partition."""
    statement_dfs = []
    for kind, (table, schema) in _CHANGE_LOGS.items():
        keys_df = (
            _keyed_changes(spark, tables_dir, table, schema, "delete")
            .select(*schema.key)
            .distinct()
        )
        rendered_df = _render_per_partition(
            keys_df, StatementFormat(schema, "delete"), batch=1000
        )
        statement_dfs.append(rendered_df.select(lit(kind).alias("kind"), "*"))
    result_df = union_all(statement_dfs).withColumnRenamed("row_count", "key_count")
    _write_lines(result_df)
    return result_df


DELETE_STATEMENTS_SQL = f"""
WITH keys AS (
        SELECT 'vertex' AS kind, vid AS src, 0 AS dst, 0 AS edge_rank, vid::VARCHAR AS entry
        FROM person_changes WHERE lower(write_mode) = 'delete'
        UNION
        SELECT 'edge', src, dst, coalesce(edge_rank, 0), src || '->' || dst || '@' || coalesce(edge_rank, 0)
        FROM friend_changes WHERE lower(write_mode) = 'delete'),
    numbered AS (
        SELECT kind, entry, {sql.partition("src")} AS part_id,
            row_number() OVER (PARTITION BY kind, part_id ORDER BY src, dst, edge_rank) - 1 AS place
        FROM keys WHERE entry IS NOT NULL)
SELECT kind, part_id, place // 1000 AS batch_no, count(*)::INTEGER AS key_count,
    if(kind = 'vertex', 'DELETE VERTEX ', 'DELETE EDGE `friend` ') || string_agg(entry, ',' ORDER BY place) AS stmt_text
FROM numbered GROUP BY kind, part_id, batch_no"""


def restore_from_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip a backup: export person vertices as INSERT statements and reload them into an empty graph."""
    properties = read_table(spark, tables_dir, "person").drop("vid").columns
    tag = {
        "name": "person",
        "source": table_source(tables_dir, "person"),
        "vid": "vid",
        "fields": properties,
    }
    store = create_empty_graph(spark)
    sink = {"type": "statements", "path": new_folder_path(spark, "statements")}
    run_import(spark, {"graph": graph_config(store), "tags": [{**tag, "sink": sink}]})
    run_import(
        spark, {"graph": graph_config(store), "tags": [tag]}, reload=sink["path"]
    )
    return store.tag("person").read()


RESTORED_PEOPLE_SQL = "SELECT * FROM person"
