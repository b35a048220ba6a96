"""Tests for the ledger reports, covering edge cases, hot keys and shuffles. All rows are synthetic."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from edgeloom.operators.skew import may_be_hot
from edgeloom.plans import audits, communities
from edgeloom.runtime.session import clone_session
from tests.compare import as_dict, assert_matches_sql, rows, has_skew_join
from tests.test_scaling import hub_edges, get_executed_plan

TABLE_SCHEMAS = {
    "transfers": "transfer_id bigint, payer bigint, payee bigint, ref_no bigint, amount_cents bigint",
    "person": "vid bigint, city string",
}
UNIQUE_TRANSFERS = [(number, number, number + 1, 0, 5) for number in range(1000, 5000)]
PEOPLE = [(vid, f"city {vid % 7}") for vid in range(20_000)]


@pytest.fixture
def tables(table, tmp_path):
    """Return a helper that writes source tables as Parquet and returns their directory."""

    def write_tables(**records_by_table):
        for name, records in records_by_table.items():
            pq.write_table(
                table(TABLE_SCHEMAS[name], *records).toArrow(),
                tmp_path / f"{name}.parquet",
            )
        return str(tmp_path)

    return write_tables


def test_duplicate_report_shuffles_once_without_hot_keys(spark, tables):
    report_df = audits.duplicate_key_report(
        spark, tables(transfers=[*UNIQUE_TRANSFERS, UNIQUE_TRANSFERS[0]])
    )
    assert get_executed_plan(report_df).count("Exchange") == 1
    assert rows(report_df) == [(1000, 1001, 0, 2, 1, 1000, 0)]


@pytest.mark.parametrize(
    "others", [[], UNIQUE_TRANSFERS], ids=["as hot keys", "as ordinary keys"]
)
def test_duplicate_report_handles_nulls_and_redelivered_transfers(
    spark, tables, others
):
    redelivered = [(1, 1, 2, 0, 10)] * 3
    null_rank = [
        (2, 2, 1, None, 7),
        (2, 2, 1, None, 7),
        (3, 2, 1, 0, -9),
        (4, 2, 1, 0, 7),
        (4, 2, 1, 0, 7),
    ]
    null_amounts = [(5, 3, 3, 1, None), (6, 3, 3, 1, None)]
    null_ids = [
        (None, 4, 5, 0, 1),
        (None, 4, 5, 0, 2),
        (7, 4, 5, 0, 4),
        (None, 5, 6, 0, 8),
        (None, 5, 6, 0, 8),
    ]
    excluded = [
        (8, None, 2, 0, 1),
        (8, None, 2, 0, 1),
        (9, 1, None, 0, 1),
        (10, 1, None, 0, 1),
        (11, 1, 2, 1, 1),
    ]
    source_dir = tables(
        transfers=[
            *redelivered,
            *null_rank,
            *null_amounts,
            *null_ids,
            *excluded,
            *others,
        ]
    )
    assert as_dict(audits.duplicate_key_report(spark, source_dir), keys=3) == {
        (1, 2, 0): (3, 1, 1, 0),
        (2, 1, 0): (5, 3, 4, -2),
        (3, 3, 1): (2, 2, 6, 0),
        (4, 5, 0): (3, 3, 7, 3),
        (5, 6, 0): (2, 1, None, None),
    }


def test_duplicate_report_is_empty_for_empty_ledger(spark, tables):
    assert rows(audits.duplicate_key_report(spark, tables(transfers=[]))) == []


def test_detects_hot_key_with_few_false_positives(spark):
    edges_df = hub_edges(spark, 30_001)
    flagged_counts = as_dict(
        edges_df.filter(may_be_hot(edges_df, ["src"])).groupBy("src").count()
    )
    assert flagged_counts[0] == 10_000 and len(flagged_counts) < 400
    assert edges_df.filter(may_be_hot(edges_df, ["src", "dst"])).isEmpty()


def test_duplicate_report_partitions_hot_keys_by_transfer_id(spark, tables):
    same_key = [(i // 2, 1, 2, 0, i // 2) for i in range(1500)]
    same_transfer = [(900, 3, 4, 0, 1)] * 1500
    source_dir = tables(
        transfers=[
            *same_key,
            *same_transfer,
            *UNIQUE_TRANSFERS,
            *UNIQUE_TRANSFERS[:500],
        ]
    )
    report_df = audits.duplicate_key_report(spark, source_dir)
    assert any(
        "Exchange" in line and "transfer_id" in line
        for line in get_executed_plan(report_df).splitlines()
    )
    assert_matches_sql(report_df, audits.DUPLICATE_KEYS_SQL, source_dir)


def test_contraction_shuffles_people_and_payments_without_city_names(
    spark, tables, capsys
):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"})
    source_dir = tables(transfers=UNIQUE_TRANSFERS, person=PEOPLE)
    contracted_df = communities.contract_graph_by_city(session, source_dir)
    contracted_df.explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput.*\b(?:id|src|dst)#.*", capsys.readouterr().out
    )
    assert shuffle_inputs and not any("city#" in columns for columns in shuffle_inputs)
    city_by_vid = dict(PEOPLE)
    pair_counts = Counter(
        tuple(sorted([city_by_vid[payer], city_by_vid[payee]]))
        for _, payer, payee, _, _ in UNIQUE_TRANSFERS
    )
    assert as_dict(contracted_df, keys=2) == {
        pair: (count, 5 * count) for pair, count in pair_counts.items()
    }


def test_contraction_avoids_sort_merge_join_for_small_person_table(spark, tables):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"})
    contracted_df = communities.contract_graph_by_city(
        session, tables(transfers=UNIQUE_TRANSFERS, person=PEOPLE[:100])
    )
    assert "SortMergeJoin" not in get_executed_plan(contracted_df)


@pytest.mark.parametrize("session", ["spark", "plain_session"])
def test_contraction_handles_nulls_duplicates_and_unmatched_ids(
    request, session, tables
):
    people = [
        (1, "é"),
        (2, "b"),
        (3, "B"),
        (4, "b "),
        (5, ""),
        (6, None),
        (None, "b"),
        (7, "z"),
        (7, "z"),
        (7, "b"),
    ]
    bidirectional = [(1, 1, 2, 0, 10), (1, 1, 2, 0, 10), (2, 2, 1, 0, -3)]
    excluded = [
        (3, 1, 6, 0, 1),
        (4, 99, 1, 0, 1),
        (5, None, 1, 0, 1),
        (6, 1, None, 0, 1),
    ]
    transfers = [
        *bidirectional,
        *excluded,
        (7, 4, 3, 0, None),
        (8, 5, 5, 0, 2),
        (9, 7, 5, 0, 4),
    ]
    source_dir = tables(transfers=transfers, person=people)
    assert as_dict(
        communities.contract_graph_by_city(
            request.getfixturevalue(session), source_dir
        ),
        keys=2,
    ) == {
        ("b", "é"): (2, 7),
        ("B", "b "): (1, 0),
        ("", ""): (1, 2),
        ("", "z"): (2, 8),
        ("", "b"): (1, 4),
    }


@pytest.mark.parametrize(
    "transfers, people",
    [([], PEOPLE), (UNIQUE_TRANSFERS, [])],
    ids=["no payments", "no people"],
)
def test_contraction_is_empty_when_either_table_is_empty(
    spark, tables, transfers, people
):
    assert (
        rows(
            communities.contract_graph_by_city(
                spark, tables(transfers=transfers, person=people)
            )
        )
        == []
    )


def test_contraction_uses_skew_join_for_hub_vertex(plain_session, tables):
    transfers = [(i, i if i % 3 else 0, i, 0, i) for i in range(20_000)]
    source_dir = tables(transfers=transfers, person=PEOPLE)
    assert has_skew_join(communities.contract_graph_by_city(plain_session, source_dir))
