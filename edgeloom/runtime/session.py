"""SparkSession creation and configuration for the library's jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# With artifact isolation disabled, sessions share Python workers and the codegen cache.
_ARTIFACT_ISOLATION_SETTING = "spark.sql.artifact.isolation.enabled"
_FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # High-degree vertices skew edge-to-vertex joins; AQE splits the skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    _FORCE_SKEW_JOIN_SETTING: "true",
    # Clean up each iteration's checkpoint once it is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterations and micro-batches repeat the same stages, so cache the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    _ARTIFACT_ISOLATION_SETTING: "false",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "edgeloom", settings: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`.

    This helper is optional; the library works with any session.
    """
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def set_default(spark: SparkSession, key: str, value: str) -> None:
    """Set a session config value unless it is already set explicitly."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization for all shuffle joins, unless it is already configured explicitly.

    By default, Spark does not split a skewed partition if a downstream operator could reuse the join's partitioning.
    """
    set_default(spark, _FORCE_SKEW_JOIN_SETTING, "true")


def clone_session(spark: SparkSession, settings: Mapping[str, Any]) -> SparkSession:
    """Return a new session on the same SparkContext with the config of `spark`, overridden by `settings`.

    A job can tune the clone without affecting other queries in the caller's session.
    """
    cloned_session = spark.newSession()
    cloned_session.conf.set(_ARTIFACT_ISOLATION_SETTING, "false")
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        # Application-level configs cannot be set at runtime, and already apply to the clone.
        with suppress(AnalysisException):
            cloned_session.conf.set(key, value)
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame that needs no Spark tasks from a few Python rows, such as job metrics."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently so that small stages do not leave the cluster idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
