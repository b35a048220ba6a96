"""Batched delivery of rows to a user-supplied sink, such as a client for a remote server."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.types import StructType

from edgeloom.kernels.delivery import deliver
from edgeloom.model import DEFAULT_BATCH, REASON
from edgeloom.operators.numbering import BATCH_NO, ROW_NO, assign_batches
from edgeloom.runtime.lineage import materialize, run_with_metrics

_log = logging.getLogger(__name__)

# Called on the executors with a batch and an idempotency token. Returns whether the batch was
# accepted; if it raises, Spark retries the task.
BatchSink = Callable[[pa.RecordBatch, str], bool]


class DeliveryResult(NamedTuple):
    """The input rows with `batch_no` and `delivered`, plus first-attempt batch success and failure counts."""

    receipts: DataFrame
    succeeded_batches: int
    failed_batches: int

    @property
    def flagged(self) -> DataFrame:
        """The delivery receipts with `_reason` set on dead-letter rows, ready to be quarantined."""
        return self.receipts.withColumn(
            REASON, when(~col("delivered"), "refused_by_sink")
        ).drop("delivered")


def deliver_batches(
    df: DataFrame, key: Sequence[str], sink: BatchSink, batch: int = DEFAULT_BATCH
) -> DeliveryResult:
    """Eagerly send `df` to `sink` in batches of at most `batch` rows, ordered by the unique `key`.

    A rejected batch is bisected until the failing rows are isolated. Each call's idempotency token is
    its row number range. If an executor is lost, its calls are retried with the same rows and
    tokens, so a sink that deduplicates on the token within a run gets exactly-once delivery.
    """
    columns = df.columns
    batched_df = assign_batches(df, key, batch)
    schema = (
        StructType(list(batched_df.schema))
        .add("delivered", "boolean")
        .add("batch_taken", "boolean")
    )
    sent_df = batched_df.groupBy(BATCH_NO).applyInArrow(
        lambda table: deliver(table, sink, columns, ROW_NO), schema
    )
    is_batch_start = col(ROW_NO) % batch == 0
    accepted = col("batch_taken")
    # Materialize the receipts so that downstream actions do not call the sink again.
    receipts_df, counts = run_with_metrics(
        materialize,
        sent_df,
        succeeded=count_if(is_batch_start & accepted),
        failed=count_if(is_batch_start & ~accepted),
    )
    _log.info(
        "the sink took %d batches and refused %d", counts["succeeded"], counts["failed"]
    )
    return DeliveryResult(
        receipts_df.drop(ROW_NO, "batch_taken"), counts["succeeded"], counts["failed"]
    )
