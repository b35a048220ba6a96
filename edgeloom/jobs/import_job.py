"""Import job: load tables, files and streams into the tags and edge types of a graph."""

from __future__ import annotations

import logging
import time
from collections import Counter
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, struct

from edgeloom.errors import ConfigError
from edgeloom.jobs.import_config import ImportConfig
from edgeloom.jobs.import_sinks import ClientSink, StoreSink
from edgeloom.jobs.label_load import LabelLoader
from edgeloom.jobs.reload_job import reload_statements
from edgeloom.operators.unions import union_all
from edgeloom.runtime.settings import call_with_settings
from edgeloom.sinks.error_folder import RecordCounts
from edgeloom.store.graph import GraphStore
from edgeloom.streaming.imports import start_import, stream_counters
from edgeloom.streaming.queries import Trigger, running

_log = logging.getLogger(__name__)


def run_import(
    spark: SparkSession,
    config: Mapping[str, Any],
    dry_run: bool = False,
    reload: str | None = None,
) -> DataFrame:
    """Run the configured import job; see `ImportConfig`.

    The whole configuration is validated against its sources before anything is written. Tags are
    loaded first, then edge types, and finally all streams run concurrently.

    Returns one row per label: `label_name`, `rows_read`, `rows_accepted`, `rows_rejected`, `stored`
    (current row count) and `seconds` (elapsed time). The counters cover the first attempt and exclude
    retries; streaming counters are cumulative across runs. A label with a client sink also has
    `batches`, the client's response counts per write mode. With `dry_run`, nothing is written and the
    result counts conversion failures per field. With `reload`, the statements in that error folder are
    replayed instead of reading the sources; see `reload_statements`.
    """
    job, store = _open(spark, config)
    if reload is not None:
        return reload_statements(store, job, reload, dry_run)
    loaders = _plan_loads(job, store)
    batch_loaders = [loader for loader in loaders if not loader.records.isStreaming]
    stream_loaders = [loader for loader in loaders if loader.records.isStreaming]
    _validate_streams(stream_loaders)
    if dry_run:
        return union_all(loader.dry_run() for loader in loaders)
    reports = [
        *_load_tables(batch_loaders, job.retry),
        *_run_streams(stream_loaders, job.until_caught_up),
    ]
    return union_all(reports, fill_missing=True)


def replay_rejected(spark: SparkSession, config: Mapping[str, Any]) -> DataFrame:
    """Repair and retry the records rejected by earlier runs of this import, and return the counters."""
    job, store = _open(spark, config)
    reports = []
    for loader in _plan_loads(job, store):
        start_time = time.monotonic()
        reports.append(
            _build_report(loader, loader.replay(), time.monotonic() - start_time)
        )
    return union_all(reports, fill_missing=True)


def _open(
    spark: SparkSession, config: Mapping[str, Any]
) -> tuple[ImportConfig, GraphStore]:
    job = call_with_settings("the import job", ImportConfig, config)
    return job, call_with_settings("the graph", GraphStore, job.graph, spark)


def _plan_loads(job: ImportConfig, store: GraphStore) -> list[LabelLoader]:
    loaders, planned_schemas = [], {}
    for label in job.labels:
        loaders.append(
            LabelLoader(
                store, label, job.errors, planned_schemas.get((label.kind, label.name))
            )
        )
        planned_schemas[label.kind, label.name] = loaders[-1].resulting_schema
    return loaders


def _validate_streams(loaders: list[LabelLoader]) -> None:
    streams_per_label = Counter(loader.config.name for loader in loaders)
    for loader in loaders:
        if streams_per_label[loader.config.name] > 1:
            raise ConfigError(
                f"{loader.config.name} has more than one stream; give one source several topics"
            )
        if not loader.mapper.mapping.order_by:
            raise ConfigError(
                f"the stream of {loader.config.name} needs order_by, which also identifies a record"
            )


def _load_tables(loaders: list[LabelLoader], retry: bool) -> list[DataFrame]:
    results = []
    for loader in loaders:
        start_time = time.monotonic()
        counts = loader.run()
        results.append((loader, counts, time.monotonic() - start_time))
        _log.info(
            "%s: read %d records and rejected %d",
            loader.config.name,
            counts.read,
            counts.rejected,
        )
    for loader, counts, _ in results:
        if retry and isinstance(loader.sink, ClientSink):
            loader.sink.retry()
        if counts.rejected and (retry or loader.config.repair):
            retry_counts = loader.replay(counts.folders)
            _log.info(
                "%s: recovered %d of %d records",
                loader.config.name,
                retry_counts.accepted,
                retry_counts.read,
            )
    return [_build_report(*result) for result in results]


def _run_streams(loaders: list[LabelLoader], until_caught_up: bool) -> list[DataFrame]:
    start_time = time.monotonic()
    with running() as queries:
        for loader in loaders:
            trigger = Trigger(loader.config.interval_seconds, until_caught_up)
            write = loader.sink.write_micro_batch
            queries.append(
                start_import(
                    loader.store,
                    loader.mapper,
                    loader.records,
                    write,
                    loader.errors,
                    trigger,
                )
            )
    elapsed_seconds = time.monotonic() - start_time
    reports = []
    for loader in loaders:
        shards = stream_counters(loader.store, loader.config.name)
        accepted, rejected = (
            sum(shard[name] for shard in shards) for name in ("accepted", "rejected")
        )
        reports.append(
            _build_report(
                loader, RecordCounts(accepted + rejected, rejected), elapsed_seconds
            )
        )
    return reports


def _build_report(
    loader: LabelLoader, counts: RecordCounts, elapsed_seconds: float
) -> DataFrame:
    """Build a one-row report for a label. The stored row count is evaluated lazily."""
    label = (
        loader.store.find(loader.config.kind, loader.config.name)
        if isinstance(loader.sink, StoreSink)
        else None
    )
    counters = {
        "rows_read": counts.read,
        "rows_accepted": counts.accepted,
        "rows_rejected": counts.rejected,
    }
    report = (label.read() if label else loader.store.spark.range(0)).agg(
        lit(loader.config.name).alias("label_name"),
        *(lit(count).cast("bigint").alias(name) for name, count in counters.items()),
        F.count("*").alias("stored"),
        lit(elapsed_seconds).alias("seconds"),
    )
    if not isinstance(loader.sink, ClientSink):
        return report
    return report.withColumn("batches", array(*map(_as_struct, loader.sink.counters())))


def _as_struct(counters: Mapping[str, str | int]) -> Column:
    sql_types = {int: "bigint", str: "string"}
    return struct(
        *(
            lit(value).cast(sql_types[type(value)]).alias(name)
            for name, value in counters.items()
        )
    )
