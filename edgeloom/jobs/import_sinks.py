"""Import job sinks: `store`, `bulk`, `statements` and `client`."""

from __future__ import annotations

import pkgutil
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from edgeloom.errors import ConfigError
from edgeloom.functions.keys import get_store_partition
from edgeloom.kernels.delivery import without_connection
from edgeloom.model import MODE, ORDER, PART_ID, WRITE_MODES
from edgeloom.operators.mapping import RecordMapper
from edgeloom.operators.numbering import assign_batches
from edgeloom.operators.statements import StatementFormat
from edgeloom.operators.unions import union_all
from edgeloom.runtime.files import Folder
from edgeloom.runtime.settings import call_with_settings, parse_choice
from edgeloom.sinks.bulk import export_sorted
from edgeloom.sinks.client import (
    FIRST_SENDING,
    RELOADING,
    ResponseCounts,
    Connect,
    Execute,
    send_statements,
)
from edgeloom.sinks.error_folder import (
    REFUSED,
    REFUSED_AGAIN,
    ErrorFolder,
    RecordCounts,
    new_run_name,
)
from edgeloom.store.graph import GraphStore
from edgeloom.store.key_policies import resolve_ids
from edgeloom.store.writer import apply_changes, write_rows


@dataclass
class LabelSink(ABC):
    """Base class for sinks that write one label's converted rows. Subclass fields are the sink's settings."""

    store: GraphStore
    mapper: RecordMapper
    errors: ErrorFolder

    @abstractmethod
    def write(self, rows: DataFrame) -> int:
        """Write the output of `mapper.rows` and return the number of rejected rows."""

    def write_micro_batch(self, changes: DataFrame) -> None:
        """Write a micro-batch of changes that is already deduplicated by key."""
        self.write(changes)


class StoreSink(LabelSink):
    """Applies changes to the label in the graph store."""

    def write(self, rows: DataFrame) -> int:
        return write_rows(self.store, self.mapper, rows, self.errors)

    def write_micro_batch(self, changes: DataFrame) -> None:
        if self.mapper.policies:
            super().write_micro_batch(changes)
        else:
            apply_changes(self.store, self.mapper, changes)


@dataclass
class BulkSink(LabelSink):
    """Writes sorted files for each store partition to `path`, which must not exist yet."""

    path: str

    def __post_init__(self) -> None:
        if self.mapper.mapping.mode != "insert" or self.mapper.mapping.mode_field:
            raise ConfigError(
                "bulk files hold whole rows, so they can only be written in insert mode"
            )
        if Folder(self.store.spark, self.path).exists():
            raise ConfigError(f"the bulk folder {self.path} exists already")

    def write(self, rows: DataFrame) -> int:
        deduplicated = self.mapper.one_per_key(
            resolve_ids(self.store, rows, self.mapper.policies)
        )
        export_sorted(
            deduplicated, self.mapper.schema, self.store.partitions, self.path
        )
        return 0


@dataclass(kw_only=True)
class _BaseStatementSink(LabelSink):
    """Renders one statement per batch of rows with the same write mode. The server applies key policies.

    With `fold`, records are merged into one net change per key, so statements can be executed in any order.
    Otherwise every record is rendered, and batches preserve record order within each store partition.
    """

    fold: bool = True

    @property
    def modes(self) -> Sequence[str]:
        """The write modes that the label's rows can have."""
        return (
            WRITE_MODES
            if self.mapper.mapping.mode_field
            else [self.mapper.mapping.mode]
        )

    def _statements(self, rows: DataFrame) -> DataFrame:
        mapper = self.mapper
        modes = self.modes
        group_id = lit(0)
        if self.fold:
            rows = mapper.one_per_key(rows)
        else:
            partition_key = mapper.schema.key[0]
            id_type = (
                "string" if partition_key in mapper.policies else self.store.id_type
            )
            group_id = get_store_partition(
                col(partition_key), self.store.partitions, id_type
            ) * len(modes)
        if mapper.mapping.mode_field:
            group_id += array_position(lit(list(modes)), col(MODE)).cast("int") - 1
        # Each (partition, write mode) pair has its own group id, so all batches are assigned in one pass.
        order_by = mapper.schema.key if self.fold else [ORDER]
        batched = assign_batches(
            rows.withColumn(PART_ID, group_id),
            order_by,
            mapper.mapping.batch,
            per_partition=True,
        )
        formats = [
            StatementFormat(mapper.schema, mode, mapper.policies) for mode in modes
        ]
        statements = (
            fmt.render(batched.filter(col(PART_ID) % len(modes) == i))
            for i, fmt in enumerate(formats)
        )
        return union_all(statements).select("stmt_text")


@dataclass
class StatementFileSink(_BaseStatementSink):
    """Writes text files to a new subfolder of `path`, with one statement per line."""

    path: str

    def write(self, rows: DataFrame) -> int:
        Folder(self.store.spark, self.path).publish(
            new_run_name(), self._statements(rows).write.text
        )
        return 0


@dataclass
class ClientSink(_BaseStatementSink):
    """Sends each statement to a client from the executors; see `edgeloom.sinks.client`.

    Set `connect`, or `execute` if no connection is needed. Each accepts a function or its `module:name`
    import path. Failed statements are saved as text in the error folder's `statements` stage,
    and those that fail during a reload in its `reload_statements` stage.
    """

    execute: str | Execute | None = None
    connect: str | Connect | None = None

    def __post_init__(self) -> None:
        if (self.execute is None) == (self.connect is None):
            raise ConfigError(
                "the client sink needs exactly one of execute and connect"
            )
        func_or_name = self.connect or self.execute
        func = (
            pkgutil.resolve_name(func_or_name)
            if isinstance(func_or_name, str)
            else func_or_name
        )
        self._connect = func if self.connect else partial(without_connection, func)
        self._refused_runs: list[str] = []
        self._answers = {FIRST_SENDING: Counter(), RELOADING: Counter()}

    def write(self, rows: DataFrame) -> int:
        responses = self._send(self._statements(rows), FIRST_SENDING)
        return sum(responses[mode, False, "rows"] for mode in self.modes)

    def reload(self, statements: DataFrame) -> RecordCounts:
        """Resend statements unchanged and return the total and failed statement counts."""
        responses = self._send(statements, RELOADING)
        batch_counts = [
            (succeeded, n)
            for (_, succeeded, unit), n in responses.items()
            if unit == "batches"
        ]
        return RecordCounts(
            sum(n for _, n in batch_counts),
            sum(n for succeeded, n in batch_counts if not succeeded),
        )

    def retry(self) -> None:
        """Reload the statements that failed since this sink was opened or last retried."""
        failed_runs, self._refused_runs = self._refused_runs, []
        if failed_runs:
            self.reload(self.store.spark.read.text(failed_runs))

    def counters(self) -> list[dict[str, str | int]]:
        """Return the client's response counts per write mode, for initial attempts and reloads."""
        initial = self._answers[FIRST_SENDING]
        reloaded = self._answers[RELOADING]
        return [
            {
                "write_mode": mode,
                "rows_sent": initial[mode, True, "rows"] + initial[mode, False, "rows"],
                "batches_succeeded": initial[mode, True, "batches"],
                "batches_failed": initial[mode, False, "batches"],
                "reload_succeeded": reloaded[mode, True, "batches"],
                "reload_failed": reloaded[mode, False, "batches"],
                "rows_delivered": initial[mode, True, "rows"]
                + reloaded[mode, True, "rows"],
            }
            for mode in self.modes
        ]

    def _send(self, statements: DataFrame, attempt: int) -> ResponseCounts:
        flagged, responses = send_statements(statements, self._connect, attempt)
        self._answers[attempt] += responses
        if not all(succeeded for _, succeeded, _ in responses):
            is_first_attempt = attempt == FIRST_SENDING
            failed = self.errors.quarantine(
                flagged, REFUSED if is_first_attempt else REFUSED_AGAIN, line="refused"
            )
            self._refused_runs += failed.folders if is_first_attempt else ()
        return responses


_SINKS = {
    "store": StoreSink,
    "bulk": BulkSink,
    "statements": StatementFileSink,
    "client": ClientSink,
}


def open_sink(
    config: str | Mapping[str, Any],
    store: GraphStore,
    mapper: RecordMapper,
    errors: ErrorFolder,
) -> LabelSink:
    """Create a label's sink from its configuration, without writing anything."""
    sink_type, settings = parse_choice("sink", config, _SINKS)
    return call_with_settings(
        f"the {sink_type} sink", _SINKS[sink_type], settings, store, mapper, errors
    )
