"""Start streaming queries and await their termination."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from edgeloom.runtime.lineage import temporary_tables
from edgeloom.runtime.session import clone_session

DEFAULT_INTERVAL_SECONDS = 30

# Late data is never dropped, so state grows with the number of keys seen and must stay off the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Trigger:
    """Trigger settings: run micro-batches at a fixed interval indefinitely, or process available data and stop."""

    interval_seconds: int = DEFAULT_INTERVAL_SECONDS
    until_caught_up: bool = False


def stream_session(spark: SparkSession, partitions: int | None = None) -> SparkSession:
    """Create a streaming session that uses the RocksDB state store unless `spark` is configured otherwise.

    `partitions` is the number of state partitions, which cannot change after a query's first run.
    """
    settings = {
        name: spark.conf.get(name, value) for name, value in _STATE_SETTINGS.items()
    }
    return clone_session(
        spark,
        settings | ({"spark.sql.shuffle.partitions": partitions} if partitions else {}),
    )


def start_query(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows and batch id to `process_batch`.

    Progress is saved to `checkpoint_path`, and a later query with the same path resumes from there.
    The last micro-batch is replayed after a crash, so `process_batch` must be idempotent.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(stream.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.foreachBatch(process_batch_with_cleanup)
    if trigger.until_caught_up:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{trigger.interval_seconds} seconds").start()


@contextmanager
def running() -> Iterator[list[StreamingQuery]]:
    """Yield a list to collect started queries and await them all on exit. If one fails, stop the rest."""
    queries: list[StreamingQuery] = []
    try:
        yield queries
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
