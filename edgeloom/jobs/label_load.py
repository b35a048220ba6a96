"""Load one label of an import job: read, validate, quarantine, write and retry."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from edgeloom.errors import ConfigError
from edgeloom.jobs.import_config import LabelConfig
from edgeloom.jobs.import_sinks import BulkSink, open_sink
from edgeloom.jobs.paging import OFFSET, PAGE, load_in_pages
from edgeloom.model import ORDER, REASON, LabelSchema
from edgeloom.operators.mapping import RecordMapper
from edgeloom.runtime.lineage import materialize, temporary_tables
from edgeloom.runtime.session import run_concurrently, create_local_dataframe
from edgeloom.sinks.error_folder import (
    ACCEPTED,
    REJECTED,
    RELOAD,
    ErrorFolder,
    RecordCounts,
)
from edgeloom.sources import STREAM_READERS, read_source
from edgeloom.store.graph import GraphStore
from edgeloom.streaming.queries import stream_session


class LabelLoader:
    """Loads one label. The constructor checks that its source, mapping and sink are compatible, and writes nothing.

    `planned_schema` is the label's expected schema at load time, if an earlier loader also writes to it.
    """

    def __init__(
        self,
        store: GraphStore,
        config: LabelConfig,
        errors_path: str | None = None,
        planned_schema: LabelSchema | None = None,
    ):
        if config.source is None:
            raise ConfigError(f"the label {config.name} needs the setting source")
        self.store, self.config = store, config
        is_stream = config.source_type in STREAM_READERS
        session = (
            stream_session(store.spark, config.partitions) if is_stream else store.spark
        )
        self.records = read_source(
            session, config.source, positions=not config.mapping.order_by
        )

        source_schema = StructType(list(self.records.schema))
        if config.paging:
            source_schema.add(OFFSET, "long").add(PAGE, "integer")
        existing = planned_schema or store.schema(config.kind, config.name)
        self.mapper = RecordMapper(
            config.mapping, source_schema, store.id_type, existing
        )
        self.resulting_schema = (
            existing.extended(self.mapper.schema.properties)
            if existing
            else self.mapper.schema
        )
        self.errors = ErrorFolder(
            store.spark, errors_path or store.errors_path, config.name
        )
        self.sink = open_sink(config.sink, store, self.mapper, self.errors)
        has_paging_or_repair = config.paging or config.repair
        if self.records.isStreaming and has_paging_or_repair:
            raise ConfigError(
                f"the stream of {config.name} can have neither pages nor a repair"
            )
        if isinstance(self.sink, BulkSink) and (
            has_paging_or_repair or self.records.isStreaming
        ):
            raise ConfigError(
                f"the bulk files of {config.name} are written at once: no stream, pages or repair"
            )

    def dry_run(self) -> DataFrame:
        """Count conversion failures for each mapped field. Streaming sources are validated but not read."""
        records = self.records
        if records.isStreaming:
            records = create_local_dataframe(self.store.spark, [], records.schema)
        if self.config.paging:
            records = records.withColumns({OFFSET: lit(0).cast("bigint"), PAGE: lit(0)})
        return self.mapper.check.report(records).select(
            lit(self.config.name).alias("label_name"), "*"
        )

    def run(self) -> RecordCounts:
        """Load the label's records, or only the remaining pages if paging is enabled."""
        with temporary_tables(self.store.spark):
            if self.config.paging:
                return load_in_pages(
                    self.records, self.config.paging, self.config.name, self._load
                )
            return self._load(self.records)

    def replay(self, folders: Sequence[str] | None = None) -> RecordCounts:
        """Repair the quarantined records in `folders` (default: all pending) and load those that are now valid.

        A record is skipped if the run that rejected it accepted a newer record with the same key. Records
        that fail again go to the error folder's `reload` stage, where they stay pending until the repair
        changes. This makes replay idempotent.
        """
        config_hash = _fingerprint(
            [
                self.config.repair,
                self.mapper.schema.properties,
                self.config.mapping.exponents,
            ]
        )
        if folders is None:
            retried_runs = self.errors.waiting(RELOAD)
            folders = self.errors.waiting(REJECTED) + [
                run for run in retried_runs if f"/{config_hash}-" not in run
            ]
        if not folders:
            return RecordCounts()
        with temporary_tables(self.store.spark):
            rows, flagged = self.mapper.split(self.repaired(folders))
            counts = self.errors.quarantine(
                flagged, RELOAD, f"{config_hash}-{_fingerprint(folders)}"
            )
            if counts.accepted:
                counts += RecordCounts(
                    rejected=self.sink.write(self._not_outdated(rows))
                )
        self.errors.mark_replayed(folders)
        return counts

    def repaired(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the quarantined records. If a repair is configured, apply it and clear the rejection reasons."""
        records = self.errors.read(runs=folders)
        repair = self.config.repair
        if repair is None:
            return records
        if callable(repair):
            records = repair(records)
        else:
            records = records.withColumns(
                {name: expr(sql) for name, sql in repair.items()}
            )
        return records.withColumn(REASON, lit(None).cast("string"))

    def _load(self, records: DataFrame, run: str | None = None) -> RecordCounts:
        if self.config.partitions:
            records = records.repartition(self.config.partitions)
        rows, flagged = self.mapper.split(records)

        def quarantine_rejected() -> RecordCounts:
            counts = self.errors.quarantine(flagged, run=run)
            # The store does not track record order. Save the accepted versions so a replay won't overwrite newer rows.
            if counts.rejected or self.config.paging:
                self.errors.keep(self._versions(rows), ACCEPTED, run)
            return counts

        counts, sink_rejections = run_concurrently(
            self.store.spark, quarantine_rejected, lambda: self.sink.write(rows)
        )
        return counts + RecordCounts(rejected=sink_rejections)

    def _versions(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.mapper.schema.key, ORDER)

    def _not_outdated(self, rows: DataFrame) -> DataFrame:
        """Drop recovered rows superseded by a newer accepted record, and save the versions of the remaining rows."""
        key = self.mapper.schema.key
        runs = self.errors.runs(ACCEPTED, like=self._versions(rows))
        if runs:
            accepted_versions = self.errors.read(runs=runs).join(
                rows.select(*key), key, "left_semi"
            )
            latest = materialize(
                accepted_versions.groupBy(*key).agg(F.max(ORDER).alias("_latest"))
            )
            rows = (
                rows.join(latest, key, "left")
                .filter(f"_latest IS NULL OR _latest <= {ORDER}")
                .drop("_latest")
            )
        self.errors.keep(self._versions(rows), ACCEPTED)
        return rows


def _fingerprint(settings: Any) -> str:
    """Return a short hash of the settings, which may include functions."""
    serialized = json.dumps(
        settings, sort_keys=True, default=lambda func: cloudpickle.dumps(func).hex()
    )
    return hashlib.sha256(serialized.encode()).hexdigest()[:16]
