"""End-to-end tests for the algorithm job, from configuration to sink."""

import json

import pytest
from pyspark.errors import SparkRuntimeException

from edgeloom import ConfigError, run_algorithm
from edgeloom.cli import main
from edgeloom.sinks.error_folder import ErrorFolder
from edgeloom.store import write_edges
from tests.compare import as_dict, close_to, rows
from tests.graphs import COMPLETE_FOUR


@pytest.fixture
def job(text_file, tmp_path):
    """Return a job config for a complete graph (4 vertices, 16 edges) in a CSV with non-default column order."""
    source_dir = text_file(
        "edges/a.csv",
        "cost,to,from",
        *(f"{weight},{dst},{src}" for src, dst, weight in COMPLETE_FOUR),
    )
    source = {
        "type": "CSV",
        "path": source_dir,
        "header": True,
        "src": "from",
        "dst": "to",
    }
    return {
        "source": source,
        "algorithm": "degreestatic",
        "sink": {"type": "Csv", "path": str(tmp_path / "out")},
    }


@pytest.mark.parametrize(
    ("algorithm", "expected"),
    [
        (
            {"name": "PageRank", "max_iterations": 2, "reset_probability": 1.0},
            [close_to(1.0)] * 4,
        ),
        (
            {"name": "louvain", "max_levels": 5, "max_iterations": 2, "min_gain": 1.0},
            [1, 2, 3, 4],
        ),
        ({"name": "connectedcomponent"}, [1] * 4),
        ({"name": "stronglyconnectedcomponent", "max_iterations": 5}, [1] * 4),
        ({"name": "labelpropagation", "max_iterations": 2}, [1] * 4),
        (
            {"name": "shortestpaths", "landmarks": "2, 1"},
            [
                "Map(1 -> 0, 2 -> 1)",
                "Map(1 -> 1, 2 -> 0)",
                "Map(1 -> 1, 2 -> 1)",
                "Map(1 -> 1, 2 -> 1)",
            ],
        ),
        ({"name": "degreestatic"}, [(8, 4, 4)] * 4),
        ({"name": "kcore", "max_iterations": 10, "degree": 3}, [8] * 4),
        ({"name": "betweenness"}, [0.0] * 4),
        ({"name": "trianglecount"}, [3] * 4),
    ],
    ids=lambda value: value["name"] if isinstance(value, dict) else "",
)
def test_runs_each_algorithm_by_name(spark, job, algorithm, expected):
    assert as_dict(run_algorithm(spark, {**job, "algorithm": algorithm})) == dict(
        enumerate(expected, 1)
    )


@pytest.mark.usefixtures("spark")
def test_runs_job_from_cli(job, tmp_path):
    config_path = tmp_path / "job.json"
    config_path.write_text(json.dumps({**job, "algorithm": "graphTriangleCount"}))
    main(["algorithm", str(config_path)])
    assert [file.read_text() for file in (tmp_path / "out").glob("*.csv")] == [
        "count\n4\n"
    ]


def test_reads_weights_from_store_and_writes_results_to_tag(spark, store, table):
    write_edges(
        store,
        table("src int, dst int, r int, km int", (1, 2, 9, 1), (2, 3, 9, None)),
        "road",
        rank="r",
    )
    write_edges(store, table("src int, dst int, fare double", (1, 3, 5.0)), "ferry")
    config = {
        "source": {
            "type": "store",
            "path": store.path,
            "edge_types": ["road", "ferry"],
            "weights": ["km", "fare"],
        },
        "algorithm": "betweenness",
        "sink": {"type": "store", "path": store.path, "tag": "central"},
    }
    assert (
        as_dict(run_algorithm(spark, config))
        == as_dict(store.tag("central").read())
        == {1: 0, 2: 1, 3: 0}
    )


def test_malformed_edges_are_quarantined_or_fail_the_job(
    spark, job, text_file, tmp_path
):
    text_file("edges/b.csv", "cost,to,from", "1,x,1")
    with pytest.raises(SparkRuntimeException, match="bad_to"):
        run_algorithm(spark, job)
    quarantine_config = {
        **job,
        "sink": {"type": "parquet", "path": str(tmp_path / "other")},
        "errors": str(tmp_path / "errors"),
    }
    assert set(as_dict(run_algorithm(spark, quarantine_config)).values()) == {(8, 4, 4)}
    assert rows(ErrorFolder(spark, quarantine_config["errors"], "edges").read()) == [
        ("1", "x", "1", "bad_to")
    ]


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"algorithm": "dijkstra"}, "unknown algorithm"),
        ({"algorithm": {"name": "pagerank", "damping": 0.85}}, "no setting damping"),
        (
            {"algorithm": {"name": "kcore", "degree": 1, "max_iterations": 1}},
            "at least 2",
        ),
        (
            {"algorithm": {"name": "shortestpaths", "landmarks": "1,b"}},
            "integer vertex ids",
        ),
        ({"source": {"type": "xml"}}, "unknown source"),
        ({"sink": {"type": "xml"}}, "unknown sink"),
        (
            {
                "algorithm": "graphtrianglecount",
                "sink": {"type": "store", "path": "x", "tag": "t"},
            },
            "no value per",
        ),
    ],
)
def test_rejects_invalid_config(spark, job, change, message):
    with pytest.raises(ConfigError, match=message):
        run_algorithm(spark, {**job, **change})
