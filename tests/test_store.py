"""Tests for graph store reads and writes."""

import random
from datetime import date, datetime

import pytest

from edgeloom.errors import ConcurrentWriteError, ConfigError
from edgeloom.functions.keys import get_reader_partitions
from edgeloom.model import TAG
from edgeloom.sinks.error_folder import ErrorFolder
from edgeloom.store import (
    GraphStore,
    delete_vertices,
    label,
    scan_edges,
    scan_vertices,
    triplets,
    weighted_edges,
    write_edges,
    write_vertices,
)
from tests import brute_force
from tests.compare import as_dict, rows


@pytest.fixture
def people(store, table):
    write_vertices(
        store,
        table("vid bigint, name string, age tinyint", (1, "Ann", 30), (-2, "Bob", 40)),
        "person",
    )
    return store


def test_insert_replaces_entire_rows_and_quarantines_invalid_rows(people, table):
    changes = table(
        "vid bigint, age int, n int",
        (1, 32, 2),
        (1, 31, 1),
        (3, None, 3),
        (None, 5, 4),
        (4, 300, 5),
    )
    counts = write_vertices(people, changes, "person", order_by=["n"])
    assert as_dict(people.tag("person").read()) == {
        1: (None, 32),
        -2: ("Bob", 40),
        3: (None, None),
    }
    assert (counts.read, counts.accepted, counts.rejected) == (5, 3, 2)
    rejected_df = ErrorFolder(people.spark, people.errors_path, "person").read()
    assert rows(rejected_df.select("n", "_reason")) == [(4, "null_vid"), (5, "bad_age")]


def test_update_preserves_other_properties_and_rejects_unknown_keys(people, table):
    updates = table("vid bigint, name string", (1, None), (9, "Zed"), (9, "Z"))
    counts = write_vertices(people, updates, "person", mode="UPDATE")
    assert as_dict(people.tag("person").read()) == {1: (None, 30), -2: ("Bob", 40)}
    assert counts.rejected == 2


def test_change_log_is_applied_in_sequence_order(people, table):
    rng = random.Random(6)
    modes = ["insert", "update", "update", "delete"]
    log = [(n, rng.choice(modes), rng.randrange(2, 30), f"v{n}") for n in range(90)]
    log += [
        (90, "update", 1, "kept"),
        (91, "delete", -2, None),
        (92, "update", -2, "gone"),
        (93, "merge", 1, "no"),
    ]
    changes = table(
        "n int, mode string, vid bigint, name string",
        *rng.sample(log + log[:20], len(log) + 20),
    )
    write_vertices(people, changes, "person", mode_field="mode", order_by=["n"])
    initial_state = {1: {"name": "Ann", "age": 30}, -2: {"name": "Bob", "age": 40}}
    expected = brute_force.apply_changes(
        initial_state, [(n, mode, vid, {"name": name}) for n, mode, vid, name in log]
    )
    assert as_dict(people.tag("person").read()) == {
        vid: (row["name"], row.get("age")) for vid, row in expected.items()
    }


def test_edges_are_deleted_by_direction_and_rank(store, table):
    write_edges(
        store,
        table("src int, dst int, r int", (1, 2, None), (1, 2, 5), (2, 1, 0)),
        "friend",
        rank="r",
    )
    write_edges(
        store,
        table("src int, dst int, ignored string", (1, 2, "x"), (7, 8, "x")),
        "friend",
        mode="delete",
    )
    assert rows(store.edge_type("friend").read()) == [(1, 2, 5), (2, 1, 0)]


def test_key_columns_are_stored_as_properties_only_when_enabled(store, table):
    payments = table("a int, b int, r int, w double", (1, 2, 3, 0.5))
    write_edges(store, payments, "paid", "a", "b", "r", dst_as_property=True)
    write_vertices(
        store,
        table("key string, n int", ("1", 2)),
        "node",
        "key",
        policy="hash",
        vid_as_property=True,
    )
    assert store.edge_type("paid").schema.properties == {"b": "int32", "w": "double"}
    assert rows(store.tag("node").read()) == [(-8286773200217731421, "1", 2)]


def test_delete_vertices_applies_to_all_tags_and_optionally_cascades_to_edges(
    people, table
):
    write_vertices(people, table("vid bigint", (1,), (5,)), "member")
    write_edges(
        people,
        table("src bigint, dst bigint", (1, 5), (5, 1), (1, 1), (5, -2)),
        "friend",
    )
    delete_vertices(people, table("vid bigint", (1,), (None,), (77,)), with_edges=True)
    assert [rows(tag.read().select("vid")) for tag in people.labels(TAG)] == [
        [(5,)],
        [(-2,)],
    ]
    assert rows(people.edge_type("friend").read()) == [(5, -2, 0)]


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"vid": "key"}, "key"),
        ({"mode": "merge"}, "merge"),
        ({"batch": 0}, "batch"),
        ({"policy": "md5"}, "md5"),
        ({}, "nick"),
    ],
)
def test_invalid_write_is_rejected_before_commit(people, table, options, message):
    with pytest.raises(ConfigError, match=message):
        write_vertices(
            people,
            table("vid bigint" + ("" if options else ", nick string")),
            "person",
            **options,
        )
    assert people.tag("person").version == 1


def test_generated_ids_are_unique_and_stable(store, table):
    write_vertices(
        store,
        table("key string", *zip(["m", "M", ""])),
        "node",
        "key",
        policy="uuid",
        vid_as_property=True,
    )
    ids_by_key = as_dict(store.tag("node").read().select("key", "vid"))
    write_edges(
        store,
        table("src string, dst string", ("a", "m")),
        "link",
        src_policy="uuid",
        dst_policy="uuid",
    )
    [(src, dst, _)] = rows(store.edge_type("link").read())
    assert dst == ids_by_key["m"]
    assert len({src, *ids_by_key.values()}) == 4


def test_scan_widens_types_and_round_trips(store, table):
    schema = "vid bigint, n tinyint, x float, day date, seen timestamp_ntz, at string"
    input_df = table(
        schema, (-1, 3, 0.5, date(2020, 1, 2), datetime(2020, 1, 2, 3, 4), "9:5:0:250")
    )
    write_vertices(store, input_df, "thing", types={"at": "time"})
    expected = [
        ("-1", 3, 0.5, "2020-01-02", "2020-01-02T03:04:00.000000", "09:05:00.000250")
    ]
    scanned_df = scan_vertices(store, "thing")
    assert [dtype for _, dtype in scanned_df.dtypes] == [
        "string",
        "bigint",
        "double",
        "string",
        "string",
        "string",
    ]
    assert rows(scanned_df) == expected
    assert write_vertices(store, scanned_df, "thing", "_vertex_id").rejected == 0
    assert rows(scan_vertices(store, "thing")) == expected
    assert scan_vertices(store, "thing", []).columns == ["_vertex_id"]
    for tag, properties in (("nothing", None), ("thing", ["colour"])):
        with pytest.raises(ConfigError, match="has no"):
            scan_vertices(store, tag, properties)


def test_readers_scan_disjoint_partitions_that_cover_the_label(store, table):
    write_edges(store, table("src int, dst int", *[(n, 0) for n in range(6)]), "friend")
    write_edges(store, table("src int, dst int", (6, 0), (7, 0)), "friend")
    scans = [
        scan_edges(store, "friend", partitions=get_reader_partitions(reader, 2, 3))
        for reader in (1, 2)
    ]
    assert [sorted(int(src) for src, *_ in rows(scan)) for scan in scans] == [
        [0, 2, 3, 5, 6],
        [1, 4, 7],
    ]


def test_graph_views_cast_string_ids_to_integers(spark, tmp_path, table):
    store = GraphStore(spark, tmp_path, "fixed_string(8)")
    write_vertices(
        store, table("vid string, age int", ("1", 30), ("123456789", 1)), "person"
    )
    write_edges(store, table("src string, dst string, w int", ("1", "-2", 7)), "friend")
    columns = ["src", "dst", "properties.w", "src_properties.age", "dst_properties"]
    triplets_df = triplets(store, "person", "friend").select(*columns)
    assert rows(triplets_df) == [(1, -2, 7, 30, None)]
    assert GraphStore(spark, tmp_path).id_type == "fixed_string(8)"
    with pytest.raises(ConfigError, match="created with"):
        GraphStore(spark, tmp_path, "int64")
    with pytest.raises(ConfigError, match="one weight each"):
        weighted_edges(store, ["friend"], ["w", "w"])


@pytest.mark.parametrize(
    "rewrite_share", [0, 1000], ids=["into the base", "into one table"]
)
def test_compaction_preserves_rows_and_older_snapshots(
    people, table, monkeypatch, rewrite_share
):
    monkeypatch.setattr(label, "MAX_CHANGE_TABLES", 2)
    monkeypatch.setattr(label, "REWRITE_SHARE", rewrite_share)
    tag = people.tag("person")
    snapshot = tag.read()
    tag.delete(table("vid bigint", (1,), (-2,)))
    tag.add_properties({"city": "string"})
    tag.upsert(table("vid bigint, city string", (1, "Oslo"), (3, "Rome")))
    assert tag.superseded_folders() == []
    tag.upsert(table("vid bigint, name string", (3, "Cy")))
    assert as_dict(people.tag("person").read()) == {
        1: (None, None, "Oslo"),
        3: ("Cy", None, None),
    }
    assert len(tag.superseded_folders()) == (3 if rewrite_share else 4)
    assert as_dict(snapshot) == {1: ("Ann", 30), -2: ("Bob", 40)}


def test_compaction_merges_small_change_tables_without_rewriting_large_one(
    spark, people, table, monkeypatch
):
    monkeypatch.setattr(label, "MAX_CHANGE_TABLES", 2)
    monkeypatch.setattr(label, "REWRITE_SHARE", 1000)
    tag = people.tag("person")
    tag.upsert(spark.range(10, 20_010).toDF("vid"))
    tag.delete(table("vid bigint", (10,), (11,)))
    tag.upsert(table("vid bigint", (11,)))
    assert len(tag.superseded_folders()) == 2
    assert rows(tag.read().filter("vid < 13").select("vid")) == [
        (-2,),
        (1,),
        (11,),
        (12,),
    ]


def test_only_first_concurrent_writer_commits(people, table):
    first_writer = people.tag("person")
    second_writer = people.tag("person")
    first_writer.delete(table("vid bigint", (1,)))
    with pytest.raises(ConcurrentWriteError):
        second_writer.delete(table("vid bigint", (-2,)))
    assert rows(people.tag("person").read().select("vid")) == [(-2,)]


def test_external_table_files_are_not_modified(store, table, tmp_path):
    location = tmp_path / "people"
    table("vid bigint, name string", (1, "Ann"), (2, "Bob")).write.parquet(
        str(location)
    )
    original_files = sorted(location.iterdir())
    store.adopt(TAG, "person", str(location)).delete(table("vid bigint", (1,)))
    store.tag("person").compact()
    assert rows(store.tag("person").read()) == [(2, "Bob")]
    assert sorted(location.iterdir()) == original_files
