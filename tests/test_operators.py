"""Tests for the deduplication, row numbering, validation, statement and reconciliation operators."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import expr

from edgeloom.errors import ConfigError
from edgeloom.model import EDGE_TYPE, TAG, LabelSchema
from edgeloom.operators.dedupe import latest_per_key
from edgeloom.operators.numbering import number_rows, assign_batches
from edgeloom.operators.reconciliation import reconcile
from edgeloom.operators.statements import (
    StatementFormat,
    StatementParser,
    entry_count,
    statement_mode,
)
from edgeloom.operators.validation import FieldRule, RecordValidator
from edgeloom.runtime.session import clone_session
from tests.compare import as_dict, rows

PERSON = LabelSchema(TAG, "person", {"name": "string", "age": "int8"})
FRIEND = LabelSchema(EDGE_TYPE, "friend", {"since": "date"})


def test_latest_per_key_keeps_entire_row_including_nulls(table):
    df = table(
        "key int, value string, version int",
        (1, "old", 1),
        (1, None, 2),
        (1, None, 2),
        (2, "only", 1),
    )
    assert rows(latest_per_key(df, ["key"], ["version"]).select("key", "value")) == [
        (1, None),
        (2, "only"),
    ]


def test_row_numbers_are_consecutive_across_tasks(spark):
    no_aqe_session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    df = no_aqe_session.range(-500, 500).withColumn(
        "part_id", expr("if(id % 10 = 0, 1, 2)")
    )
    numbered_df, num_rows = number_rows(df, ["id"], "number", per_partition=True)
    partitions = [
        [n for n in range(-500, 500) if (n % 10 == 0) == is_first]
        for is_first in (True, False)
    ]
    assert num_rows == 1000
    assert as_dict(numbered_df.drop("part_id")) == {
        n: i for partition in partitions for i, n in enumerate(partition)
    }


def test_only_last_batch_is_partial(table):
    batched_df = assign_batches(table("key string", *zip("edcba")), ["key"], 2)
    assert as_dict(batched_df.select("key", "batch_no")) == {
        "a": 0,
        "b": 0,
        "c": 1,
        "d": 1,
        "e": 2,
    }
    assert rows(assign_batches(table("key string"), ["key"], 2)) == []


def test_rejection_reason_is_first_failed_rule(table):
    records_df = table(
        "n int, id string, age string",
        (1, None, "x"),
        (2, "", "x"),
        (3, "1", "x"),
        (4, "01", None),
    )
    rules = [
        FieldRule("id", "vid", "int64", required=True),
        FieldRule("age", "age", "int8"),
    ]
    validator = RecordValidator("records", records_df.schema, rules)
    assert as_dict(validator.flag(records_df).select("n", "_reason")) == {
        1: "null_id",
        2: "bad_id",
        3: "bad_age",
        4: None,
    }
    assert rows(validator.accept(records_df)) == [(1, None)]
    assert rows(validator.report(records_df)) == [
        ("age", "int8", 1, 0, 3),
        ("id", "int64", 1, 2, 1),
    ]


def render_statements(statement_format, batched_df):
    return [row.stmt_text for row in statement_format.render(batched_df).collect()]


def test_renders_vertex_statements(table):
    batched_df = assign_batches(
        table("vid bigint, name string, age tinyint", (51, None, 7), (-4, 'A"n', 30)),
        ["vid"],
        9,
    )
    assert {
        mode: render_statements(StatementFormat(PERSON, mode), batched_df)
        for mode in ("insert", "update", "delete")
    } == {
        "insert": [
            r'INSERT VERTEX `person`(`name`,`age`) VALUES -4: ("A\"n", 30), 51: (null, 7)'
        ],
        "update": [
            r'UPDATE VERTEX ON `person` -4 SET `name`="A\"n",`age`=30;'
            "UPDATE VERTEX ON `person` 51 SET `name`=null,`age`=7"
        ],
        "delete": ["DELETE VERTEX -4,51"],
    }


def test_renders_edge_statements_with_key_policies_or_string_ids(table):
    edges_df = table(
        "src string, dst string, edge_rank bigint, since date",
        ("a,b", "c", 2, date(2021, 5, 1)),
    )
    batched_df = assign_batches(edges_df, FRIEND.key, 9)
    policies = {"src": "hash", "dst": "UUID"}
    assert {
        mode: render_statements(StatementFormat(FRIEND, mode, policies), batched_df)
        for mode in ("insert", "update")
    } == {
        "insert": [
            'INSERT EDGE `friend`(`since`) VALUES hash("a,b")->uuid("c")@2: (date("2021-05-01"))'
        ],
        "update": [
            'UPDATE EDGE ON `friend` hash("a,b")->uuid("c")@2 SET `since`=date("2021-05-01")'
        ],
    }
    string_id_schema = LabelSchema(EDGE_TYPE, "friend", {}, "string")
    assert render_statements(
        StatementFormat(string_id_schema, "delete"), batched_df
    ) == ['DELETE EDGE `friend` "a,b"->"c"@2']
    with pytest.raises(ConfigError, match="string ids"):
        StatementFormat(string_id_schema, "insert", policies)
    with pytest.raises(ConfigError, match="md5"):
        StatementFormat(FRIEND, "insert", {"src": "md5"})


@pytest.mark.parametrize("mode", ["insert", "update", "delete"])
def test_statement_render_parse_round_trip(table, mode):
    rng = random.Random(4)
    tokens = ['"', "\\", "), 5: (", ", ", "null", "\n", "é", "'", ",`age`=1;", " SET "]
    people = [
        (vid, "".join(rng.choices(tokens, k=vid % 6)), rng.choice([None, -128]))
        for vid in range(-40, 40)
    ]
    source_df = table("vid bigint, name string, age tinyint", *people)
    statement_format = StatementFormat(PERSON, mode)
    parser = StatementParser(statement_format)
    checked_df = parser.check(
        statement_format.render(assign_batches(source_df, ["vid"], 7)), "stmt_text"
    )
    expected_df = source_df.select("vid") if mode == "delete" else source_df
    assert rows(
        parser.rows(checked_df, "batch_no").drop("_order", "_statement")
    ) == rows(expected_df)
    inferred_df = checked_df.select(
        statement_mode(checked_df.stmt_text),
        entry_count(checked_df.stmt_text) - checked_df.row_count,
    )
    assert set(rows(inferred_df)) == {(mode, 0)}


def test_parser_validates_entire_statement(table):
    # Synthetic statement bodies, most of them intentionally invalid.
    expected_reasons = {
        '1: ("a", 2), -3: (null, null)': None,
        "": "malformed_statement",
        '1: ("a", 2), ': "malformed_statement",
        '1: ("a", 2),3: ("b", 4)': "malformed_statement",
        '1: ("a", 2), 3: ("b"': "malformed_statement",
        r'1: ("\x", 2)': "malformed_statement",
        '1: ("a", "2")': "malformed_statement",
        '1: ("a", 2), 3: ("b", 128)': "bad_value",
        f'{2**63}: ("a", 2)': "bad_value",
    }
    parser = StatementParser(StatementFormat(PERSON))
    lines_df = table(
        "body string, line string",
        *[(body, parser.head + body) for body in expected_reasons],
    )
    assert (
        as_dict(parser.check(lines_df, "line").select("body", "_reason"))
        == expected_reasons
    )


def test_reconcile_distinguishes_null_from_empty_string(table):
    source_df = table(
        "vid int, b string, a string", (1, None, "x"), (2, "", "X"), (3, None, None)
    )
    stored_df = table(
        "vid int, b string, a string", (1, None, "x"), (2, None, "x"), (4, None, None)
    )
    assert rows(reconcile(source_df, stored_df, ["vid"], ["b", "a"])) == [
        (1, "same", None),
        (2, "differs", "a,b"),
        (3, "source_only", None),
        (4, "store_only", None),
    ]
