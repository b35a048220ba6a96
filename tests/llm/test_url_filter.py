"""Tests for URL filtering rules, using synthetic URLs."""

import pytest
from pyspark.sql.functions import length

from edgeloom import ConfigError
from edgeloom.llm import judge_urls, queries, url_filter
from tests.compare import as_dict, assert_matches_sql, rows

RULE_SCHEMA = "host string, path string, verdict string"
RULE_ROWS = [
    *queries.URL_RULES,
    ("Bad.NET", None, "block"),
    ("a.io", "/", "allow"),
    ("io", "/xy", "block"),
]
EXPECTED = {
    "http://example.org/en/12?q=/": (
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "https://A.B.Example.ORG/es/x#f": (
        "a.b.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "https://example.org?/es/": ("example.org", "", None, "allow"),
    "https://x.com:80/de/": ("x.com:80", "/de/", None, "allow"),
    "x://É.com/de/a://b.org/": ("É.com", "/de/a://b.org/", "com/de/", "block"),
    "http://www.bad.net": ("www.bad.net", "", "bad.net", "block"),
    "http://a.io/xyz": ("a.io", "/xyz", "io/xy", "block"),
    f"http://{'a.' * 5000}org/{'b' * 100_000}": (
        "a." * 5000 + "org",
        "/" + "b" * 100_000,
        "org/",
        "allow",
    ),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_matching_rule_takes_precedence(table):
    assert (
        as_dict(
            judge_urls(
                table("url string", *zip(EXPECTED)), table(RULE_SCHEMA, *RULE_ROWS)
            )
        )
        == EXPECTED
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_full_digests_resolve_hash_prefix_collisions(table, monkeypatch):
    original_hashes = url_filter._hashes
    monkeypatch.setattr(
        url_filter,
        "_hashes",
        lambda text: [(length(text) * 0).alias("prefix"), original_hashes(text)[1]],
    )
    assert (
        as_dict(
            judge_urls(
                table("url string", *zip(EXPECTED)), table(RULE_SCHEMA, *RULE_ROWS)
            )
        )
        == EXPECTED
    )


def test_handles_duplicate_rows_column_name_collisions_and_empty_tables(table):
    pages_df = table("url string, host int, key int", *[("http://a.org/", 1, 2)] * 2)
    duplicate_rules_df = table(
        RULE_SCHEMA, ("org", "/", "allow"), ("org", "/", "block"), ("org", "/", "block")
    )
    assert (
        rows(judge_urls(pages_df, duplicate_rules_df))
        == [("http://a.org/", "a.org", 2, "/", "org/", "block")] * 2
    )
    assert (
        rows(
            judge_urls(pages_df, table(RULE_SCHEMA), default="block").select(
                "rule", "verdict"
            )
        )
        == [(None, "block")] * 2
    )
    assert rows(judge_urls(pages_df.limit(0), duplicate_rules_df)) == []


@pytest.mark.parametrize(
    "rule",
    [
        (None, "/", "block"),
        ("org", "es", "block"),
        ("a", "/", None),
        ("a/b", "", "allow"),
    ],
)
def test_rejects_invalid_rules(table, rule):
    with pytest.raises(ConfigError, match="is no rule"):
        judge_urls(table("url string"), table(RULE_SCHEMA, rule))


def test_url_verdicts(spark, tables_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, tables_dir), queries.URL_VERDICTS_SQL, tables_dir
    )
