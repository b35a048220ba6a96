"""Execution of statements, one per line, on a graph server through a user-supplied client.

    @contextmanager
    def connect(attempt):
        with open_session(extended_timeout=attempt > 1) as session:
            yield lambda statement: session.execute(statement).succeeded

`connect` runs on the executors, once per task that has statements. `attempt` is 1 for the initial load
and 2 for a reload. If an executor is lost, its statements are resent; they are idempotent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from edgeloom.kernels.delivery import execute_statements
from edgeloom.model import REASON
from edgeloom.operators.statements import entry_count, statement_mode
from edgeloom.runtime.lineage import materialize

Execute = Callable[[str], bool]
Connect = Callable[[int], AbstractContextManager[Execute]]
# Counts keyed by (write mode, accepted by the client, unit), where unit is "batches" or "rows".
ResponseCounts = Counter[tuple[str | None, bool, str]]

FIRST_SENDING, RELOADING = 1, 2


def send_statements(
    statements_df: DataFrame, connect: Connect, attempt: int
) -> tuple[DataFrame, ResponseCounts]:
    """Eagerly send a single-column DataFrame of statements. Return receipts flagged for quarantine, and counts.

    Statement text is retained only for rejected statements, in the `refused` column.
    """
    execute = partial(execute_statements, connect=connect, attempt=attempt)
    sent_df = statements_df.toDF("stmt_text").mapInArrow(
        execute, "stmt_text string, taken boolean"
    )
    text = col("stmt_text")
    accepted = col("taken")
    receipt_cols = {
        "mode": statement_mode(text),
        "rows": entry_count(text),
        "refused": when(~accepted, text),
    }
    # Materialize the receipts so that downstream actions do not call the client again.
    receipts_df = materialize(sent_df.withColumns(receipt_cols).drop("stmt_text"))
    counts: ResponseCounts = Counter()
    for mode, success, batches, rows in (
        receipts_df.groupBy("mode", "taken").agg(count("*"), F.sum("rows")).collect()
    ):
        counts[mode, success, "batches"], counts[mode, success, "rows"] = batches, rows
    return receipts_df.withColumn(REASON, when(~accepted, "refused_by_client")), counts
