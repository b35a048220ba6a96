"""Streaming imports that stay correct with out-of-order, late or duplicate records.

Each label has one query, which decodes each record once. Its state holds one entry per key with the
net change, and one entry per record seen. Each micro-batch writes its changed keys to the sink and
counts or quarantines new records. It does not read or rewrite the whole label, except that updates
look up the stored values of properties they leave unchanged.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from edgeloom.functions.columns import field
from edgeloom.model import DECIDED, ORDER, REASON, RECORD
from edgeloom.operators.mapping import RecordMapper
from edgeloom.runtime.files import Journal, join_path
from edgeloom.runtime.lineage import materialize
from edgeloom.runtime.session import run_concurrently
from edgeloom.sinks.error_folder import ErrorFolder
from edgeloom.sources.streams import MESSAGE_IDENTITY
from edgeloom.store.graph import GraphStore
from edgeloom.streaming.queries import Trigger, start_query

# Functions that merge each micro-batch counter into its running total.
_COUNTERS = {"accepted": operator.add, "rejected": operator.add, "last_offset": max}
_IDENTITY = "_identity"


def start_import(
    store: GraphStore,
    mapper: RecordMapper,
    records: DataFrame,
    write_changes: Callable[[DataFrame], None],
    errors: ErrorFolder,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a label's import query. `write_changes` receives the net change for each key changed in a micro-batch.

    Messages are identified by topic, shard and offset, and other records by their `order_by` columns.
    """
    label_name = mapper.schema.name
    is_message = set(MESSAGE_IDENTITY) <= set(records.columns)
    counter_tracker = _CounterTracker(store, label_name, errors, is_message)

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        updates = materialize(updates, store.spark)
        is_change = col(_IDENTITY).isNull()
        changes = updates.filter(is_change).drop(_IDENTITY, RECORD, REASON, DECIDED)
        run_concurrently(
            store.spark,
            partial(write_changes, changes),
            partial(counter_tracker.add, updates.filter(~is_change), batch_id),
        )

    updates = _aggregate_stream_updates(
        mapper,
        records,
        MESSAGE_IDENTITY if is_message else list(mapper.mapping.order_by),
    )
    return start_query(
        updates, process_batch, progress_path(store, label_name, "import"), trigger
    )


def _aggregate_stream_updates(
    mapper: RecordMapper, records: DataFrame, identity: Sequence[str]
) -> DataFrame:
    """Return the state entries the current micro-batch contributed to. Per-key entries have a null `_identity`.

    Deduplication keeps the earliest arrival, so a redelivered record emits no entries, and a new
    but already superseded record emits only its own per-record entry.
    """
    arrival_priority = -unix_micros(current_timestamp())
    validated_records = mapper.judge(
        records, struct(*map(field, identity)).alias(_IDENTITY)
    )
    identities = when(col(REASON).isNull(), array(_IDENTITY, lit(None))).otherwise(
        array(_IDENTITY)
    )
    change_columns = {
        name: when(col(_IDENTITY).isNull(), field(name))
        for name in [*mapper.schema.columns, ORDER]
    }
    entries = validated_records.withColumn(_IDENTITY, explode(identities)).withColumns(
        change_columns
    )
    merged_entries = mapper.one_per_key(
        entries.withColumn(ORDER, struct(ORDER, arrival_priority.alias("earliness"))),
        _IDENTITY,
    )
    return merged_entries.filter(
        arrival_priority.isin(
            *(
                col(name)["earliness"]
                for name in (ORDER, DECIDED)
                if name in merged_entries.columns
            )
        )
    )


def progress_path(store: GraphStore, label: str, query_name: str) -> str:
    """Return the checkpoint path for a query that writes to a label, inside the graph's own directory."""
    return join_path(store.path, "streams", label, query_name)


def stream_counters(store: GraphStore, label: str) -> list[dict[str, Any]]:
    """Return the `accepted` and `rejected` record counts for a label's stream across all runs.

    Message streams have one entry per `topic` and `shard`, which also includes `last_offset`.
    """
    _, saved_state = Journal(
        store.spark, progress_path(store, label, "counters")
    ).latest()
    return saved_state["shards"] if saved_state else []


class _CounterTracker:
    """Count each record exactly once. Totals are saved with the last batch id, so replayed batches are skipped."""

    def __init__(
        self, store: GraphStore, label: str, errors: ErrorFolder, is_message: bool
    ):
        self._spark, self._errors = store.spark, errors
        self._journal = Journal(store.spark, progress_path(store, label, "counters"))
        self._shard = ["topic", "shard"] if is_message else []

    def add(self, entries: DataFrame, batch_id: int) -> None:
        version, saved_state = self._journal.latest()
        if saved_state and saved_state["batch_id"] >= batch_id:
            return
        count_aggs = [
            count_if(col(REASON).isNull()).alias("accepted"),
            count(REASON).alias("rejected"),
        ]
        offset_aggs = [F.max("msg_offset").alias("last_offset")] if self._shard else []
        # Safe to collect: one row per shard, like the offsets Spark itself tracks.
        shard_counts = (
            entries.select(f"{_IDENTITY}.*", REASON)
            .groupBy(*self._shard)
            .agg(*count_aggs, *offset_aggs)
        )
        batch_counters = [row.asDict() for row in shard_counts.collect()]
        if any(shard["rejected"] for shard in batch_counters):
            query_id = self._spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self._errors.quarantine(
                entries.select(f"{RECORD}.*", REASON), run=f"{query_id}-{batch_id:010d}"
            )
        totals = self._summed(
            saved_state["shards"] if saved_state else [], batch_counters
        )
        self._journal.append(version, {"batch_id": batch_id, "shards": totals})

    def _summed(
        self, saved_counters: list[dict], batch_counters: list[dict]
    ) -> list[dict]:
        totals: dict[tuple, dict] = {}
        for shard in [*saved_counters, *batch_counters]:
            key = tuple(shard[name] for name in self._shard)
            previous = totals.get(key, {})
            totals[key] = shard | {
                name: merge(previous[name], shard[name])
                for name, merge in _COUNTERS.items()
                if name in previous
            }
        return list(totals.values())
