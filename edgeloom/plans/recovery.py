"""Error handling for records that fail to load: quarantine, repair, replay and dead-lettering."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from edgeloom.jobs.import_config import LabelConfig, Repair
from edgeloom.jobs.label_load import LabelLoader
from edgeloom.model import REASON, TAG
from edgeloom.plans import sql_parts as sql
from edgeloom.plans.tables import create_empty_graph, read_table, table_source
from edgeloom.runtime.lineage import new_folder_path
from edgeloom.sinks.batches import deliver_batches
from edgeloom.sinks.error_folder import RELOAD, ErrorFolder
from edgeloom.sources.edge_text import parse_edge_lines

# Fix the export's common data quality issues: surrounding spaces, empty strings for nulls and slashes in dates.
_REPAIR_EXPRESSIONS = {
    "id": "nullif(trim(id), '')",
    "age": "nullif(trim(age), '')",
    "born": "replace(nullif(trim(born), ''), '/', '-')",
}


def _build_people_load(
    spark: SparkSession, tables_dir: str, repair: Repair | None = None
) -> LabelLoader:
    source = table_source(tables_dir, "person_rows")
    types = {"age": "int8", "born": "date"}
    config = LabelConfig(
        TAG,
        "person",
        source,
        vid="id",
        fields=list(types),
        types=types,
        order_by=["row_no"],
        repair=repair,
    )
    return LabelLoader(create_empty_graph(spark), config)


def quarantine_vertex_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load valid records from the person export and return the invalid ones with their rejection reasons."""
    loader = _build_people_load(spark, tables_dir)
    loader.run()
    return loader.errors.read().select(
        "row_no", col(REASON).alias("reason"), "id", "age", "born"
    )


_REJECTION_REASON_SQL = f"""
    CASE WHEN id IS NULL THEN 'null_id' WHEN {sql.integer("id")} IS NULL THEN 'bad_id'
        WHEN NOT {sql.null_or_convertible("age", sql.integer("age", "TINYINT"))} THEN 'bad_age'
        WHEN NOT {sql.null_or_convertible("born", sql.date("born"))} THEN 'bad_born' END"""
REJECTED_PEOPLE_SQL = f"SELECT row_no, {_REJECTION_REASON_SQL} AS reason, id, age, born FROM person_rows WHERE reason IS NOT NULL"


def replay_quarantined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair quarantined person records, load those that pass validation and report whether each recovered."""
    loader = _build_people_load(spark, tables_dir, _REPAIR_EXPRESSIONS)
    loader.run()
    loader.replay()
    recovered = loader.mapper.check.accept(
        loader.repaired(), col("row_no"), lit(True).alias("recovered")
    )
    replay_failures = loader.errors.read(RELOAD).select(
        "row_no", lit(False).alias("recovered")
    )
    return replay_failures.unionByName(recovered, allowMissingColumns=True)


REPLAYED_PEOPLE_SQL = f"""
WITH repaired AS (
        SELECT row_no, nullif(trim(q.id, ' '), '') AS id, nullif(trim(q.age, ' '), '') AS age,
            replace(nullif(trim(q.born, ' '), ''), '/', '-') AS born
        FROM ({REJECTED_PEOPLE_SQL}) q),
    judged AS (SELECT *, {_REJECTION_REASON_SQL} IS NULL AS recovered FROM repaired)
SELECT row_no, recovered, CASE WHEN recovered THEN {sql.integer("id")} END AS vid,
    CASE WHEN recovered THEN {sql.integer("j.age", "TINYINT")} END AS age,
    CASE WHEN recovered THEN {sql.date("j.born")} END AS born
FROM judged j"""


def write_batches_to_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write deduplicated transfers to a sink that rejects incomplete records, and dead-letter the rejects."""

    def accept_if_complete(batch: pa.RecordBatch, token: str) -> bool:
        return not any(
            batch[name].null_count for name in ("payer", "payee", "amount_cents")
        )

    transfers = read_table(spark, tables_dir, "transfers").distinct()
    delivery = deliver_batches(
        transfers, ["transfer_id"], accept_if_complete, batch=1000
    )
    ErrorFolder(spark, new_folder_path(spark, "errors"), "transfer").quarantine(
        delivery.flagged
    )
    return delivery.receipts.selectExpr(
        "transfer_id", "delivered", "batch_no AS batch_id"
    )


DELIVERY_RECEIPTS_SQL = """
SELECT transfer_id, payer IS NOT NULL AND payee IS NOT NULL AND amount_cents IS NOT NULL AS delivered,
    (row_number() OVER (ORDER BY transfer_id) - 1) // 1000 AS batch_id
FROM (SELECT DISTINCT transfer_id, payer, payee, amount_cents FROM transfers)"""


def load_weighted_edge_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the follower edge list into edges with positive weights and report the status of each line."""
    lines = read_table(spark, tables_dir, "edge_lines")
    parsed = parse_edge_lines(
        lines, "line_text", separator=",", weight_position=2, keep=col("weight") > 0
    )
    ErrorFolder(spark, new_folder_path(spark, "errors"), "follows").quarantine(
        parsed.select(*lines.columns, REASON)
    )
    return parsed.select("line_no", "status", "src", "dst", "weight")


PARSED_EDGE_LINES_SQL = f"""
WITH parsed AS (
    SELECT line_no, len(parts) AS fields, {sql.integer("parts[1]")} AS one, {sql.integer("parts[2]")} AS two,
        {sql.decimal("parts[3]")} AS three
    FROM (SELECT line_no, string_split(line_text, ',') AS parts FROM edge_lines WHERE line_text <> ''))
SELECT line_no,
    CASE WHEN fields < 3 THEN 'too_few_fields' WHEN one IS NULL OR two IS NULL THEN 'bad_id'
        WHEN three IS NULL THEN 'bad_weight' WHEN three <= 0 THEN 'filtered' ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN one END AS src, CASE WHEN status = 'ok' THEN two END AS dst,
    CASE WHEN status = 'ok' THEN three END AS weight
FROM parsed"""
