"""Tests for removing boilerplate lines by distinct site count. All texts are synthetic."""

import pytest

from edgeloom.llm import queries, remove_boilerplate
from edgeloom.llm.boilerplate import find_frequent_lines
from tests.compare import as_dict, assert_matches_sql, sort_rows, rows


def test_counts_near_threshold_are_exact_despite_sketch_error(spark):
    lines = spark.range(1, 1000, 3).withColumnRenamed("id", "line")
    occurrences = lines.selectExpr(
        "line", "explode(sequence(1000 * line + 1, 1001 * line)) AS site"
    )
    actual = as_dict(
        find_frequent_lines(
            occurrences.union(occurrences), min_sites=400, sketch_bits=7
        )
    )
    assert actual.keys() == set(range(400, 1000, 3))
    assert all(actual[line] == (line, True) for line in range(400, 450, 3))
    assert any(
        site_count != line and not is_exact
        for line, (site_count, is_exact) in actual.items()
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_removes_only_lines_meeting_min_sites(table, request, broadcast):
    if not broadcast:
        request.getfixturevalue("without_broadcasts")
    long_text = "\n".join(f"line {number}" for number in range(50_000))
    cases = [
        (1, "a", "menu\nours\n\nfirst\nmenu", "ours\n\nfirst", 2),
        (1, "b", "  menu\r\n\npair", "\npair", 1),
        *[(None, None, "pair\n\nmenu\n", "pair\n\n", 1)] * 2,
        *[(doc_id, "a", "ours\nours", "ours\nours", 0) for doc_id in (2, 3, 4)],
        (5, "a", "menu", "", 1),
        (6, "b", None, None, 0),
        (7, "c", "", "", 0),
        (8, "a", long_text.replace("\n", "\nmenu\n"), long_text, 49_999),
    ]
    docs = table(
        "doc_id int, source string, text string, key int",
        *[(*case[:3], 0) for case in cases],
    )
    expected = sort_rows(
        (doc_id, site, cleaned, 0, removed)
        for doc_id, site, _, cleaned, removed in cases
    )
    assert rows(remove_boilerplate(docs, min_sites=3)) == expected


def test_handles_empty_input(table):
    assert (
        rows(
            remove_boilerplate(
                table("doc_id int, source string, text string, lines_removed string")
            )
        )
        == []
    )


def test_texts_without_boilerplate(spark, tables_dir):
    cleaned = queries.texts_without_boilerplate(spark, tables_dir)
    assert_matches_sql(cleaned, queries.TEXTS_WITHOUT_BOILERPLATE_SQL, tables_dir)
    assert not cleaned.filter("lines_removed > 0").isEmpty()
