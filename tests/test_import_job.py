"""End-to-end tests for the import job, from config to stored graph. All invalid records are synthetic."""

import json
import uuid
from contextlib import contextmanager

import pytest

from edgeloom import (
    ConfigError,
    OffsetError,
    replay_rejected,
    run_import,
    run_migration,
)
from edgeloom.cli import main
from edgeloom.jobs.paging import get_page_number, plan_pages, get_remaining_pages
from edgeloom.sinks.error_folder import RELOAD, ErrorFolder
from edgeloom.store import delete_vertices, write_vertices
from tests import brute_force
from tests.compare import as_dict, rows


@pytest.fixture
def person(text_file):
    text_file("people/a.csv", "1,Ann,30", "2,Bob,40", " 3,Cy,50", "4,Di,old")
    source_dir = text_file("people/b.csv", "1,Anna,31", "01,Anne,")
    source = {"type": "csv", "path": source_dir, "fields": ["id", "name", "age"]}
    return {
        "name": "person",
        "source": source,
        "vid": "id",
        "fields": ["name", "age"],
        "types": {"age": "int8"},
    }


@pytest.fixture
def job(store):
    return lambda **sections: {
        "graph": {"path": store.path, "partitions": store.partitions},
        **sections,
    }


def counters(report_df):
    return as_dict(report_df.drop("seconds", "batches"))


def test_import_keeps_last_record_per_key_and_is_idempotent(
    spark, store, job, person, text_file
):
    json_dir = text_file(
        "friends/a.json",
        '{"a": 1, "b": "2", "r": 5}',
        '{"a": 1, "b": 2}',
        '{"a": 1',
        '{"a": 1}',
    )
    source = {"type": "json", "path": json_dir, "fields": ["a", "b", "r"]}
    friend = {"name": "friend", "source": source, "src": "a", "dst": "b"}
    config = job(
        tags=[{**person, "partitions": 3}], edges=[{**friend, "rank": "r"}], retry=True
    )
    for _ in range(2):
        assert counters(run_import(spark, config)) == {
            "person": (6, 4, 2, 2),
            "friend": (4, 2, 2, 2),
        }
        assert as_dict(store.tag("person").read()) == {
            1: ("Anne", None),
            2: ("Bob", 40),
        }
        assert rows(store.edge_type("friend").read()) == [(1, 2, 0), (1, 2, 5)]
    rejected_df = (
        ErrorFolder(spark, store.errors_path, "friend")
        .read(RELOAD)
        .select("_line", "_reason")
        .distinct()
    )
    assert as_dict(rejected_df) == {'{"a": 1': "malformed_record", '{"a": 1}': "null_b"}


def test_replay_repairs_rejected_records(spark, store, job, person):
    run_import(spark, job(tags=[person]))
    repair_config = job(tags=[{**person, "repair": {"id": "trim(id)"}}])
    assert counters(replay_rejected(spark, repair_config)) == {"person": (2, 1, 1, 3)}
    assert as_dict(store.tag("person").read())[3] == ("Cy", 50)
    rejected_df = ErrorFolder(spark, store.errors_path, "person").read(RELOAD)
    assert rows(rejected_df.select("id", "_reason")) == [("4", "bad_age")]


def test_replay_preserves_newer_records_and_applies_each_record_once(
    spark, store, job, person, text_file, table
):
    text_file("people/c.csv", " 5,Old,1", "5,New,2", "6,Old,1", " 6,New,2")
    run_import(spark, job(tags=[person], retry=True))
    repair_config = job(tags=[{**person, "repair": {"id": "trim(id)"}}])
    replay_rejected(spark, repair_config)
    assert as_dict(store.tag("person").read().filter("vid >= 3")) == {
        3: ("Cy", 50),
        5: ("New", 2),
        6: ("New", 2),
    }

    delete_vertices(store, table("vid bigint", (3,)))
    error_folder = ErrorFolder(spark, store.errors_path, "person")
    version = store.tag("person").version
    reload_runs = error_folder.runs(RELOAD)
    assert counters(replay_rejected(spark, repair_config)) == {"person": (0, 0, 0, 4)}
    assert (store.tag("person").version, error_folder.runs(RELOAD)) == (
        version,
        reload_runs,
    )

    replay_rejected(
        spark, job(tags=[{**person, "repair": {"age": "nullif(age, 'old')"}}])
    )
    assert as_dict(store.tag("person").read().filter("vid IN (3, 4)")) == {
        4: ("Di", None)
    }


def test_loads_small_and_large_doubles_from_json_and_from_csv_with_exponents_enabled(
    spark, store, job, text_file
):
    json_dir = text_file(
        "json/a.json",
        '{"id": 1, "w": 0.0005}',
        '{"id": 2, "w": 12345678.5}',
        '{"id": 3, "w": 1e-9}',
    )
    json_source = {"type": "json", "path": json_dir, "fields": ["id", "w"]}
    csv_source = {
        "type": "csv",
        "path": text_file("csv/a.csv", "4,1.0E-4"),
        "fields": ["id", "w"],
    }
    tag = {"name": "score", "vid": "id", "fields": ["w"], "types": {"w": "double"}}
    run_import(
        spark,
        job(
            tags=[
                {**tag, "source": json_source},
                {**tag, "source": csv_source, "exponents": True},
            ]
        ),
    )
    assert as_dict(store.tag("score").read()) == {
        1: 0.0005,
        2: 12345678.5,
        3: 1e-9,
        4: 1e-4,
    }


def test_cli_dry_run_writes_nothing(job, person, tmp_path, capsys):
    config_path = tmp_path / "job.json"
    config_path.write_text(json.dumps(job(tags=[person])))
    main(["import", str(config_path), "--dry-run"])
    report = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert {row["field_name"]: row["invalid_count"] for row in report} == {
        "id": 1,
        "name": 0,
        "age": 1,
    }
    assert not (tmp_path / "graph").exists()


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"source": {"type": "excel"}}, "unknown source"),
        ({"sink": "printer"}, "unknown sink"),
        ({"sink": "bulk"}, "needs the setting path"),
        ({"fields": ["nick", "age"]}, "no column nick"),
        ({"properties": ["name"]}, "2 fields for 1 properties"),
        ({"properties": ["vid", "age"]}, "name is taken"),
        ({"types": {"age": "number"}}, "unknown property type"),
        ({"vid": {"field": "id", "policy": "md5"}}, "unknown key policy"),
        ({"vid": None}, "needs vid"),
        ({"batch": 0}, "batch size"),
        ({"partitions": 0}, "partitions"),
        ({"name": "../elsewhere"}, "must be a letter"),
        ({"colour": "red"}, "no setting colour"),
    ],
)
def test_invalid_label_config_fails_before_any_write(
    spark, job, person, tmp_path, change, message
):
    with pytest.raises(ConfigError, match=message):
        run_import(spark, job(tags=[person, {**person, "name": "second", **change}]))
    assert not (tmp_path / "graph").exists()


def test_key_policy_requires_integer_ids(spark, person, tmp_path):
    tag = {**person, "vid": {"field": "id", "policy": "hash"}}
    with pytest.raises(ConfigError, match="string ids"):
        run_import(
            spark,
            {
                "graph": {"path": str(tmp_path / "graph"), "id_type": "string"},
                "tags": [tag],
            },
        )


def test_rejects_conflicting_property_types_for_same_label(spark, job, person):
    with pytest.raises(ConfigError, match="age"):
        run_import(spark, job(tags=[person, {**person, "types": {"age": "string"}}]))


def test_counts_records_when_validation_cannot_fail(spark, job):
    tag = {
        "name": "number",
        "source": {"type": "dataframe", "rows": spark.range(5)},
        "vid": "id",
    }
    assert counters(run_import(spark, job(tags=[tag]))) == {"number": (5, 5, 0, 5)}


def test_geo_import_creates_edge_from_each_enclosing_s2_cell(spark, store, job, table):
    places_df = table(
        "id int, lat string, lng string",
        (1, "-33.9", "151.2"),
        (2, "91", "0"),
        (3, None, "0"),
    )
    geo = {"lat": "lat", "lng": "lng", "levels": [10, 18]}
    source = {"type": "dataframe", "rows": places_df}
    run_import(
        spark, job(edges=[{"name": "at", "source": source, "geo": geo, "dst": "id"}])
    )
    actual = as_dict(store.edge_type("at").read().select("cell_level", "src", "dst"))
    assert actual == {
        level: (brute_force.s2_cell_id(-33.9, 151.2, level), 1) for level in (10, 18)
    }


def test_statements_rejected_by_client_can_be_reloaded(
    spark, store, job, person, tmp_path
):
    client_sink = {
        "type": "client",
        "execute": lambda statement: "Bob" not in statement,
    }
    assert counters(
        run_import(spark, job(tags=[{**person, "sink": client_sink, "batch": 1}]))
    ) == {"person": (6, 3, 3, 0)}
    failed_dir = f"{store.errors_path}/person/statements"
    assert rows(run_import(spark, job(tags=[person]), reload=failed_dir)) == [(1, 0)]
    assert rows(store.tag("person").read()) == [(2, "Bob", 40)]


def test_client_connects_once_per_task_and_reload_retries_rejected_updates(
    spark, store, job, person, tmp_path
):
    @contextmanager
    def connect(attempt):
        received = []
        yield lambda statement: received.append(
            statement
        ) or attempt > 1 or "Bob" not in statement
        (tmp_path / f"{attempt}-{uuid.uuid4()}.closed").write_text("\n".join(received))

    config = job(
        tags=[
            {
                **person,
                "sink": {"type": "client", "connect": connect},
                "mode": "update",
                "batch": 1,
            }
        ]
    )
    assert rows(run_import(spark, config).selectExpr("inline(batches)")) == [
        ("update", 2, 1, 1, 0, 0, 1)
    ]
    assert rows(
        run_import(spark, config, reload=f"{store.errors_path}/person/statements")
    ) == [(1, 0)]
    first_attempt, second_attempt = (
        file.read_text().splitlines() for file in sorted(tmp_path.glob("*.closed"))
    )
    assert len(first_attempt) == 2 and second_attempt == [
        'UPDATE VERTEX ON `person` 2 SET `name`="Bob",`age`=40'
    ]


def test_reloaded_update_fails_if_key_is_missing_when_applied(
    spark, store, job, table, text_file
):
    def build_update(vid, name):
        return f'UPDATE VERTEX ON `person` {vid} SET `name`="{name}"'

    write_vertices(
        store,
        table("vid bigint, name string, age int", (1, "a", 10), (2, "b", 20)),
        "person",
    )
    text_file(
        "failed/a.txt",
        f"{build_update(3, 'early')};{build_update(1, 'c')}",
        "DELETE VERTEX 2,9",
        "DELETE VERTEX x",
    )
    text_file(
        "failed/b.txt",
        build_update(2, "gone"),
        'INSERT VERTEX `person`(`name`) VALUES 3: ("d")',
    )
    failed_dir = text_file("failed/c.txt", build_update(3, "e"))
    config = job(tags=[{"name": "person", "vid": "id", "fields": ["name"]}])
    assert rows(run_import(spark, config, dry_run=True, reload=failed_dir)) == [(3, 3)]
    assert rows(run_import(spark, config, reload=failed_dir)) == [(3, 3)]
    assert as_dict(store.tag("person").read()) == {1: ("c", 10), 3: ("e", None)}
    rejected_df = spark.read.text(
        f"{store.errors_path}/statements/reload", recursiveFileLookup=True
    )
    assert rows(rejected_df) == [
        ("DELETE VERTEX x",),
        (build_update(2, "gone"),),
        (build_update(3, "early"),),
    ]


def test_migration_is_idempotent_and_reversible_and_prevents_id_collisions(
    spark, store, table, tmp_path
):
    def migrate(source, name, **target):
        return run_migration(
            spark,
            {
                "source": {"path": source.path},
                "target": {"path": tmp_path / name, **target},
            },
        )

    write_vertices(
        store, table("vid bigint, name string", (-7, ""), (7, None)), "person"
    )
    for _ in range(2):
        string_store = migrate(store, "texts", id_type="string", partitions=16)
    assert (
        as_dict(string_store.tag("person").read()),
        string_store.tag("person").version,
    ) == ({"-7": "", "7": None}, 1)
    assert as_dict(
        migrate(string_store, "numbers", id_type="int64").tag("person").read()
    ) == {-7: "", 7: None}
    write_vertices(string_store, table("vid string", ("007",)), "person")
    with pytest.raises(Exception, match="not an id of type int64: 007"):
        migrate(string_store, "merged", id_type="int64")


def test_edges_round_trip_through_statement_dump(
    spark, store, job, table, tmp_path, text_file
):
    links_df = table("a string, b int, w double", ("x\ny", 2, 1e-9), ("", 3, None))
    endpoints = {"src": {"field": "a", "policy": "hash"}, "dst": "b"}
    edge = {"name": "link", **endpoints, "fields": ["w"], "types": {"w": "double"}}
    sink = {
        "type": "statements",
        "path": text_file(
            "dump/other.txt", "INSERT EDGE `other`() VALUES 1->2: ()", ""
        ),
    }
    run_import(
        spark,
        job(
            edges=[
                {
                    **edge,
                    "source": {"type": "dataframe", "rows": links_df},
                    "sink": sink,
                }
            ]
        ),
    )
    assert rows(run_import(spark, job(edges=[edge]), reload=sink["path"])) == [(1, 2)]
    actual = as_dict(store.edge_type("link").read())
    assert actual == {
        brute_force.murmur64(b"x\ny"): (2, 0, 1e-9),
        brute_force.murmur64(b""): (3, 0, None),
    }
    rejected_df = spark.read.text(
        f"{store.errors_path}/statements/reload", recursiveFileLookup=True
    )
    assert rows(rejected_df) == [("",), ("INSERT EDGE `other`() VALUES 1->2: ()",)]


def test_page_sizes_differ_by_at_most_one_record(spark):
    assert plan_pages(10, 3) == [range(4), range(4, 7), range(7, 10)]
    for num_rows, num_pages in ((10, 3), (9, 3), (2, 5), (23, 10)):
        offsets_df = spark.range(num_rows, numPartitions=1).toDF("source_offset")
        expected = {
            offset: page_no
            for page_no, page in enumerate(plan_pages(num_rows, num_pages))
            for offset in page
        }
        assert (
            as_dict(offsets_df.select("*", get_page_number(num_rows, num_pages)))
            == expected
        )
    with pytest.raises(OffsetError, match="empty"):
        plan_pages(0, 3)


def test_saved_offsets_must_be_complete_and_within_page_bounds():
    pages = plan_pages(10, 3)
    assert get_remaining_pages(pages, {"0": 2, "1": 4, "2": 9}) == [
        range(2, 4),
        range(4, 7),
        range(9, 10),
    ]
    assert get_remaining_pages(pages, {"0": 2, "1": 4}) == pages
    for saved_offsets in ({"0": 0, "1": 3, "2": 7}, {"0": 5, "1": 7, "2": 10}):
        with pytest.raises(OffsetError, match="outside page"):
            get_remaining_pages(pages, saved_offsets)


def test_paged_import_resumes_from_saved_offsets(spark, store, job, table, tmp_path):
    source = {
        "type": "dataframe",
        "rows": table(
            "n int, id int", *[(n * 3, None if n == 4 else n) for n in range(10)]
        ),
    }
    pages = {
        "order_by": ["n"],
        "count": 3,
        "steps": 2,
        "stop_after": 1,
        "offsets": str(tmp_path / "offsets"),
    }
    config = job(
        tags=[
            {
                "name": "node",
                "source": source,
                "vid": "id",
                "fields": ["source_offset"],
                "pages": pages,
            }
        ]
    )
    assert [counters(run_import(spark, config))["node"] for _ in range(3)] == [
        (6, 5, 1, 5),
        (4, 4, 0, 9),
        (0, 0, 0, 9),
    ]
    assert as_dict(store.tag("node").read()) == {n: n for n in range(10) if n != 4}
