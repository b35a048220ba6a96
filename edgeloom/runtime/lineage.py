"""Lineage truncation on shared storage, so that losing an executor only reruns that executor's tasks."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from edgeloom.errors import ConfigError
from edgeloom.runtime.files import join_path, resolve_hadoop_path

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary one."""
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ConfigError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="edgeloom-"))
    return configured_dir or sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return join_path(
        shared_folder(spark), f"edgeloom-{app_id}", f"{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly write `frame` to a reliable checkpoint, preserving its partitioning."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


class ScratchFolder:
    """A unique directory for intermediate tables, under the shared checkpoint directory."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = new_folder_path(spark, "tables")

    def materialize(
        self, frame: DataFrame, session: SparkSession | None = None
    ) -> DataFrame:
        """Materialize `frame` as a table in this directory; see the module-level `materialize`."""
        path = join_path(self._path, uuid.uuid4().hex)
        frame.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
        return (session or frame.sparkSession).read.schema(frame.schema).parquet(path)

    def discard(self) -> None:
        """Delete the directory, which contains only tables written by this instance."""
        fs, path = resolve_hadoop_path(self._spark, self._path)
        fs.delete(path, True)


_job_scratch: ContextVar[ScratchFolder | None] = ContextVar("job_scratch", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this context on exit. Results must be written to a sink first."""
    scratch = ScratchFolder(spark)
    token = _job_scratch.set(scratch)
    try:
        yield
    finally:
        _job_scratch.reset(token)
        scratch.discard()


def materialize(frame: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Eagerly write `frame` to a Parquet table and read it back in `session` (default: its own session).

    Unlike a checkpoint, a table has size statistics and supports column pruning. Spark broadcasts it
    only if it is small and otherwise shuffles it, which allows skew join optimization.
    The table is not cleaned up unless it is created inside `temporary_tables`.
    """
    return (_job_scratch.get() or ScratchFolder(frame.sparkSession)).materialize(
        frame, session
    )


def run_with_metrics(
    action: Callable[[DataFrame], T], frame: DataFrame, **metrics: Column
) -> tuple[T, dict[str, Any]]:
    """Run `action` on `frame` and collect the aggregate `metrics` in the same pass.

    The action must not shuffle `frame`: Spark counts each task of a job's result stage exactly
    once, even when it is retried, but does not guarantee this for earlier stages.
    """
    observation = Observation()
    result = action(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
    )
    return result, observation.get
