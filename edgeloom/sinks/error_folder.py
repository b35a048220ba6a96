"""Quarantine storage that retains full rejected records and their rejection reasons for repair and replay."""

from __future__ import annotations

import posixpath
import time
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from edgeloom.errors import ConfigError
from edgeloom.model import REASON
from edgeloom.operators.unions import union_all
from edgeloom.runtime.files import Folder, join_path
from edgeloom.runtime.lineage import run_with_metrics

# Error folder stages: records rejected on initial load and on reload, statements rejected by the client on
# initial load and on reload, keys and ordering of accepted records, and per-key outcomes of reloaded statements.
REJECTED = "rejected"
RELOAD = "reload"
REFUSED = "statements"
REFUSED_AGAIN = "reload_statements"
ACCEPTED = "accepted"
OUTCOMES = "outcomes"
_REPLAYED = "replayed"


@dataclass(frozen=True)
class RecordCounts:
    """Counts of read and rejected records, and the directories containing the rejected records."""

    read: int = 0
    rejected: int = 0
    folders: tuple[str, ...] = ()

    @property
    def accepted(self) -> int:
        return self.read - self.rejected

    def __add__(self, other: RecordCounts) -> RecordCounts:
        return RecordCounts(
            self.read + other.read,
            self.rejected + other.rejected,
            self.folders + other.folders,
        )


def new_run_name() -> str:
    """Generate a unique name for a run's output. Names sort chronologically."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


class ErrorFolder:
    """Quarantine storage at `<root>/<label>/<stage>/<run>.<hash>`, where the hash identifies the run's schema.

    Initial failures are written to the `rejected` stage and repeated failures to `reload`. Nothing is
    ever deleted: replayed runs are tracked with marker files.
    """

    def __init__(self, spark: SparkSession, root: str, label: str):
        self._spark = spark
        self.path = join_path(root, label)

    def quarantine(
        self,
        flagged_df: DataFrame,
        stage: str = REJECTED,
        run: str | None = None,
        line: str | None = None,
    ) -> RecordCounts:
        """Write the records with a non-null `_reason`, and count all records in the same pass.

        The output is Parquet, or text if `line` names a column to write. Writes are idempotent
        per `run`, so retrying a step after a crash adds no duplicates.
        """
        folder, run, counts = (
            self._stage(stage),
            _with_schema_suffix(run, flagged_df),
            {},
        )
        folder.publish(
            run, lambda path: counts.update(_write_rejected(flagged_df, path, line))
        )
        # No metrics are observed if the run was already written, or if no record can have a reason.
        counts = (
            counts
            or flagged_df.agg(
                count("*").alias("read"), count(REASON).alias("rejected")
            ).first()
        )
        return RecordCounts(
            counts["read"], counts["rejected"], (join_path(folder.path, run),)
        )

    def keep(self, df: DataFrame, stage: str, run: str | None = None) -> None:
        """Write all rows of `df` as a single run in `stage`."""
        self._stage(stage).publish(_with_schema_suffix(run, df), df.write.parquet)

    def runs(self, stage: str, like: DataFrame | None = None) -> list[str]:
        """List the run paths in `stage`, optionally only those with the same schema as `like`."""
        folder = self._stage(stage)
        suffix = "" if like is None else _schema_suffix(like)
        return [
            join_path(folder.path, run)
            for run in folder.names()
            if run.endswith(suffix)
        ]

    def waiting(self, stage: str) -> list[str]:
        """List the run paths in `stage` that are pending replay."""
        replayed = set(self._stage(_REPLAYED).names())
        return [
            run for run in self.runs(stage) if posixpath.basename(run) not in replayed
        ]

    def mark_replayed(self, runs: Iterable[str]) -> None:
        """Mark runs as replayed, meaning that every record was either loaded or quarantined again."""
        for run in runs:
            self._stage(_REPLAYED).publish_json(
                posixpath.basename(run), {"folder": run}
            )

    def read(
        self, stage: str = REJECTED, runs: Iterable[str] | None = None
    ) -> DataFrame:
        """Read and union the given Parquet runs (default: all in `stage`), filling missing columns with null."""
        runs_by_schema = defaultdict(list)
        for run in self.runs(stage) if runs is None else runs:
            runs_by_schema[run.rpartition(".")[2]].append(run)
        if not runs_by_schema:
            raise ConfigError(
                f"nothing has been quarantined in {join_path(self.path, stage)}"
            )
        return union_all(
            (self._spark.read.parquet(*paths) for paths in runs_by_schema.values()),
            fill_missing=True,
        )

    def _stage(self, name: str) -> Folder:
        return Folder(self._spark, join_path(self.path, name))


def _schema_suffix(df: DataFrame) -> str:
    return f".{zlib.crc32(df.schema.simpleString().encode()):08x}"


def _with_schema_suffix(run: str | None, df: DataFrame) -> str:
    return (run or new_run_name()) + _schema_suffix(df)


def _write_rejected(
    flagged_df: DataFrame, path: str, line: str | None
) -> dict[str, int]:
    def write(df: DataFrame) -> None:
        rejected_df = df.filter(col(REASON).isNotNull())
        if line:
            rejected_df.select(line).write.text(path)
        else:
            rejected_df.write.parquet(path)

    return run_with_metrics(write, flagged_df, read=count("*"), rejected=count(REASON))[
        1
    ]
