"""Test streams with late, duplicate and malformed records across restarts and crashes. All messages are synthetic."""

import time
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from edgeloom import run_import
from edgeloom.kernels.repeats import first_of_each
from edgeloom.runtime.files import Folder, Journal
from edgeloom.sinks.error_folder import ErrorFolder
from edgeloom.sources.streams import MESSAGE_SCHEMA, read_file_stream
from edgeloom.store import delete_vertices
from edgeloom.streaming.imports import progress_path, stream_counters
from edgeloom.streaming.measures import start_degrees
from edgeloom.streaming.queries import Trigger, stream_session
from tests.compare import as_dict, rows


@pytest.fixture
def land(table, tmp_path):
    """Provide a function that appends records to a landing directory and returns its path."""

    def append_records(schema, *records):
        table(schema, *records).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "landing")
        )
        return str(tmp_path / "landing")

    return append_records


def message(offset, day, payload, topic="person"):
    return topic, 0, offset, datetime(2025, 3, day), payload


def people_job_config(store, path):
    source = {
        "type": "message_files",
        "path": path,
        "topic_pattern": "per.on",
        "fields": ["id", "name"],
    }
    tag = {
        "name": "person",
        "source": source,
        "vid": "id",
        "fields": ["name"],
        "partitions": 2,
    }
    return {
        "graph": {"path": store.path, "partitions": store.partitions},
        "tags": [tag],
        "until_caught_up": True,
    }


def test_import_keeps_latest_by_publish_time_and_counts_each_message_once(
    spark, store, land
):
    first_batch = [
        message(0, 5, '{"id": 1, "name": "new"}'),
        message(1, 1, "ping"),
        message(2, 1, '{"id": 2, "name": "old"}'),
    ]
    config = people_job_config(
        store,
        land(MESSAGE_SCHEMA, *first_batch, message(0, 9, '{"id": 9}', "personnel")),
    )
    run_import(spark, config)
    land(
        MESSAGE_SCHEMA,
        *first_batch,
        message(3, 2, '{"id": "1", "name": "late"}'),
        message(4, 2, '{"id": 2}'),
    )
    assert rows(run_import(spark, config).drop("seconds")) == [("person", 5, 4, 1, 2)]
    assert as_dict(store.tag("person").read()) == {1: "new", 2: None}
    [counters] = stream_counters(store, "person")
    assert counters == {
        "topic": "person",
        "shard": 0,
        "accepted": 4,
        "rejected": 1,
        "last_offset": 4,
    }
    assert rows(
        ErrorFolder(spark, store.errors_path, "person").read().select("payload")
    ) == [("ping",)]


def test_redelivered_and_stale_messages_are_not_written_to_sinks(
    spark, store, land, table, tmp_path
):
    def execute(statement):
        with open(tmp_path / "sent.txt", "a") as statement_log:
            return statement_log.write(f"{statement}\n") > 0

    first_msg = message(0, 5, '{"id": 1, "name": "new"}')
    config = people_job_config(store, land(MESSAGE_SCHEMA, first_msg))
    config["tags"].append(
        {
            **config["tags"][0],
            "name": "remote",
            "sink": {"type": "client", "execute": execute},
        }
    )
    run_import(spark, config)
    delete_vertices(store, table("vid bigint", (1,)))
    land(
        MESSAGE_SCHEMA,
        first_msg,
        message(1, 2, '{"id": 1, "name": "old"}'),
        message(2, 2, '{"id": 2, "name": 1.50}'),
    )
    run_import(spark, config)
    assert as_dict(store.tag("person").read()) == {2: "1.50"}
    sent_values = [
        line.partition("VALUES ")[2]
        for line in (tmp_path / "sent.txt").read_text().splitlines()
    ]
    assert sent_values == ['1: ("new")', '2: ("1.50")']


def test_micro_batch_replay_after_crash_is_idempotent(spark, store, land, monkeypatch):
    config = people_job_config(
        store,
        land(
            MESSAGE_SCHEMA, message(0, 1, '{"id": 1, "name": "a"}'), message(1, 1, None)
        ),
    )
    original_append = Journal.append

    def append_and_crash(journal, after, document):
        original_append(journal, after, document)
        raise RuntimeError("lost before the micro-batch was committed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Journal, "append", append_and_crash)
        run_import(spark, config)
    assert rows(run_import(spark, config).drop("seconds")) == [("person", 2, 1, 1, 1)]
    rejected_df = ErrorFolder(spark, store.errors_path, "person").read()
    query_id = Folder(spark, progress_path(store, "person", "import")).read_json(
        "metadata"
    )["id"]
    assert rejected_df.count() == 1
    assert all(query_id in uri for uri in rejected_df.inputFiles())


def test_running_stream_updates_degrees_incrementally(spark, store, land):
    schema = "n int, src bigint, dst bigint"
    edges = read_file_stream(
        stream_session(spark, 2), land(schema, (1, 1, 2), (2, 1, 1)), schema
    )
    query = start_degrees(store, "degree", edges, ["n"], Trigger(interval_seconds=1))
    try:
        query.processAllAvailable()
        land(schema, (1, 1, 2), (3, 3, 2))
        expected = {1: (3, 1, 2), 2: (2, 2, 0), 3: (1, 0, 1)}
        deadline = time.monotonic() + 60
        while as_dict(store.tag("degree").read()) != expected:
            assert time.monotonic() < deadline
            query.processAllAvailable()
    finally:
        query.stop()


def test_edges_are_deduplicated_before_shuffle():
    edges = pa.record_batch(
        {
            "row": [1, 1, None, None, 1] * 1000,
            "day": [*"aaaab"] * 1000,
            "src": range(5000),
        }
    )
    deduplicated_batches = first_of_each(
        iter([edges, edges.slice(0, 0)]), ["row", "day"]
    )
    assert [sorted(batch["src"].to_pylist()) for batch in deduplicated_batches] == [
        [0, 2, 4],
        [],
    ]


def test_string_keyed_streams_share_generated_ids_and_support_statement_sink(
    spark, store, land, tmp_path
):
    path = land(
        MESSAGE_SCHEMA,
        message(0, 1, '{"id": "ann", "name": "bob"}'),
        message(1, 1, '{"id": "bob"}'),
    )
    config = people_job_config(store, path)
    [tag] = config["tags"]
    person_id, friend_id = (
        {"field": name, "policy": "uuid"} for name in ("id", "name")
    )
    statement_sink = {"type": "statements", "path": str(tmp_path / "dump")}
    config["tags"] = [
        {**tag, "vid": person_id},
        {**tag, "name": "remote", "vid": person_id, "sink": statement_sink},
    ]
    config["edges"] = [
        {
            "name": "knows",
            "source": tag["source"],
            "src": person_id,
            "dst": friend_id,
            "partitions": 2,
        }
    ]
    run_import(spark, config)
    ids_by_key = as_dict(store.generated_ids().read())
    assert as_dict(store.tag("person").read()) == {
        ids_by_key["ann"]: "bob",
        ids_by_key["bob"]: None,
    }
    assert rows(store.edge_type("knows").read()) == [
        (ids_by_key["ann"], ids_by_key["bob"], 0)
    ]
    [(statement,)] = rows(
        spark.read.text(statement_sink["path"], recursiveFileLookup=True)
    )
    assert (
        statement
        == 'INSERT VERTEX `remote`(`name`) VALUES uuid("ann"): ("bob"), uuid("bob"): (null)'
    )
