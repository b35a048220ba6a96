"""Graph analytics and property-graph imports on Spark DataFrames."""

from edgeloom.errors import ConcurrentWriteError, ConfigError, OffsetError
from edgeloom.jobs.algorithm_job import run_algorithm
from edgeloom.jobs.import_job import replay_rejected, run_import
from edgeloom.jobs.migration_job import run_migration
from edgeloom.runtime.session import build_session
from edgeloom.store import GraphStore

__all__ = [
    "ConcurrentWriteError",
    "ConfigError",
    "GraphStore",
    "OffsetError",
    "build_session",
    "replay_rejected",
    "run_algorithm",
    "run_import",
    "run_migration",
]
