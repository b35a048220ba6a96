"""Tests for shared storage directories, journals and Spark sessions."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from edgeloom import algorithms
from edgeloom.algorithms.edges import join_vertex_attributes
from edgeloom.errors import ConcurrentWriteError, ConfigError
from edgeloom.runtime.files import Folder, Journal
from edgeloom.runtime.lineage import materialize, shared_folder, temporary_tables
from edgeloom.runtime.session import set_default, clone_session
from tests.compare import as_dict, has_skew_join
from tests.graphs import THIRTEEN_VERTEX_GRAPH


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_results_are_stored_in_shared_folder_and_survive_cache_clear(spark, edges):
    result_df = algorithms.bounded_components(edges(THIRTEEN_VERTEX_GRAPH), 6)
    spark.catalog.clearCache()
    shared_path = urlparse(shared_folder(spark)).path
    assert all(
        urlparse(uri).path.startswith(shared_path) for uri in result_df.inputFiles()
    )
    assert set(as_dict(result_df).values()) == {0}


def test_temporary_tables_cleans_up_only_tables_created_in_scope(spark):
    def get_existence_flags(files):
        return {Path(urlparse(uri).path).exists() for uri in files}

    existing_files = materialize(spark.range(1)).inputFiles()
    with temporary_tables(spark):
        temp_files = materialize(spark.range(1)).inputFiles()
        assert get_existence_flags(temp_files) == {True}
    assert (get_existence_flags(existing_files), get_existence_flags(temp_files)) == (
        {True},
        {False},
    )


def test_journal_returns_latest_version_and_rejects_stale_append(spark, tmp_path):
    for version in range(12):
        assert Journal(spark, tmp_path).latest() == (
            version,
            {"n": version} if version else None,
        )
        Journal(spark, tmp_path).append(version, {"n": version + 1})
    with pytest.raises(ConcurrentWriteError):
        Journal(spark, tmp_path).append(3, {})


def test_failed_publish_leaves_no_visible_entry(spark, tmp_path):
    def write_and_fail(path):
        spark.range(1).write.parquet(path)
        raise OSError("made up for the test")

    with pytest.raises(OSError, match="made up"):
        Folder(spark, tmp_path).publish("entry", write_and_fail)
    assert Folder(spark, tmp_path).names() == []


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    parent = clone_session(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"})
    child = clone_session(parent, {"spark.sql.shuffle.partitions": 3})
    assert child.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert parent.conf.get("spark.sql.shuffle.partitions") == "8"


def test_skew_join_applies_in_plain_session_despite_downstream_aggregation(
    plain_session,
):
    edges = plain_session.range(60_000).selectExpr(
        "id AS src", "if(id % 3 = 0, 0, id) AS dst"
    )
    vertices = plain_session.range(60_000).selectExpr("id", "xxhash64(id) AS value")
    assert has_skew_join(
        join_vertex_attributes(edges, vertices)
        .groupBy("dst")
        .max("src_value", "dst_value")
    )


def test_set_default_preserves_user_config(plain_session):
    set_default(plain_session, "spark.sql.autoBroadcastJoinThreshold", "1m")
    assert plain_session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
