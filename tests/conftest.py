import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from edgeloom.algorithms import iteration
from edgeloom.runtime.session import (
    build_session,
    clone_session,
    create_local_dataframe,
)
from edgeloom.store import GraphStore


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, which are faster with small memory pages and the parallel GC.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("edgeloom-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def started_jobs(request, spark, tables_dir):
    """Run the jobs of a module's selected tests concurrently; one job on small tables cannot saturate the machine."""
    marks = [
        item.get_closest_marker("job")
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            mark.kwargs["run"]: pool.submit(mark.kwargs["run"], spark, tables_dir)
            for mark in marks
            if mark
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started_jobs):
    """Return the DataFrame produced by the job in the test's `job` marker."""
    return started_jobs[request.node.get_closest_marker("job").kwargs["run"]].result()


@pytest.fixture
def table(spark):
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def edges(table):
    """Return a factory that creates an edge DataFrame from `(src, dst, weight)` rows."""
    return lambda rows: table("src bigint, dst bigint, weight double", *rows)


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower thresholds so small graphs take the large-graph code paths: many partitions, hub splitting and AQE."""
    monkeypatch.setattr(iteration, "MIN_TASK_ROWS", 4)
    monkeypatch.setattr(iteration, "MAX_TASK_ROWS", 2000)
    monkeypatch.setattr(iteration, "ADAPTIVE_ROWS", 50)
    monkeypatch.setattr(iteration, "HUB_PARTITIONS", 0.25)


@pytest.fixture
def plain_session(spark):
    """Return a session with a 16 KB skew threshold, and with auto-broadcast and forced skew joins disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    session = clone_session(spark, settings)
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    return session


@pytest.fixture
def store(spark, tmp_path):
    """Return an empty graph store with integer ids."""
    return GraphStore(spark, str(tmp_path / "graph"), partitions=3)


@pytest.fixture
def text_file(tmp_path):
    """Return a helper that writes lines to a file under `tmp_path` and returns its parent directory."""

    def write(name, *lines):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8", newline=""
        )
        return str(path.parent)

    return write
