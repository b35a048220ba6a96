"""Tests for mixing sources to target weights, checked against hand-computed quotas and a sort-based reference."""

from collections import Counter

import pytest

from edgeloom import ConfigError
from edgeloom.llm import Level, mix_sources, queries
from edgeloom.llm.mixing import allocate_token_quotas
from tests.compare import sort_rows, rows

MIXTURE_LEVELS = [
    Level("domain", {"web": 3, "books": 1}, default=0),
    Level("lang", {"en": 2}),
    Level("source"),
]


@pytest.mark.parametrize(
    ("available", "quotas"),
    [
        pytest.param(
            [999, 999, 999, 999], [300, 300, 300, 300], id="enough of everything"
        ),
        pytest.param(
            [100, 999, 999, 999], [100, 500, 300, 300], id="a sibling source makes up"
        ),
        pytest.param(
            [100, 200, 999, 999], [100, 200, 600, 300], id="then another language"
        ),
        pytest.param([100, 200, 0, 999], [100, 200, 0, 900], id="then another domain"),
        pytest.param([100, 200, 50, 70], [100, 200, 50, 70], id="nobody can"),
    ],
)
def test_redistributes_shortfall_to_siblings_before_ancestors(table, available, quotas):
    paths = [
        ("web", "en", "a"),
        ("web", "en", None),
        ("web", "de", "a"),
        ("books", "en", "b"),
        ("spam", "en", "c"),
    ]
    leaves = table(
        "path array<string>, available bigint", *zip(paths, [*available, 5000])
    )
    assert {
        tuple(row.path): row.quota
        for row in allocate_token_quotas(leaves, MIXTURE_LEVELS, 1200).collect()
    } == dict(zip(paths, [*quotas, 0]))


@pytest.mark.usefixtures("without_broadcasts")
def test_fills_each_leaf_quota_in_seeded_epoch_order(spark):
    source_expr = "CASE WHEN id % 50 = 0 THEN 'rare' WHEN id % 5 = 1 THEN NULL ELSE 'hot' END AS source"
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "'' AS text", source_expr, "id % 7 AS size"
    )
    mixed = mix_sources(
        docs, [Level("source")], 6000, max_epochs=2.5, seed=4, token_column="size"
    )

    rare_quota = round(2.5 * sum(doc_id % 7 for doc_id in range(0, 3000, 50)))
    remaining = {"rare": rare_quota} | dict.fromkeys(
        [None, "hot"], (6000 - rare_quota + 1) // 2
    )
    expected = []
    epochs = docs.selectExpr("*", "explode(sequence(0L, 2L)) AS epoch")
    candidates = epochs.selectExpr(
        "epoch",
        "xxhash64(xxhash64(4, doc_id, text), epoch)",
        "doc_id",
        "source",
        "size",
    )
    for epoch, sort_key, doc_id, leaf, size in sorted(candidates.collect()):
        if remaining[leaf] > 0:
            expected.append((doc_id, epoch, sort_key))
            remaining[leaf] -= size
    assert rows(mixed.select("doc_id", "epoch", "draw")) == sort_rows(expected)
    assert "Python" not in mixed._jdf.queryExecution().executedPlan().toString()


def test_handles_edge_case_rows(table):
    cases = [
        (None, None, "a"),
        (1, "", "a"),
        *[(1, " two\nwords ", "a")] * 2,
        (2, "word " * 200_000, None),
        (3, "", "b"),
    ]
    docs = table(
        "doc_id int, text string, source string, epoch string",
        *[(*row, "x") for row in cases],
    )
    actual = mix_sources(docs, [Level("source")]).select("doc_id", "tokens", "epoch")
    assert rows(actual) == [
        (1, 0, 0),
        (1, 2, 0),
        (1, 2, 0),
        (2, 200_000, 0),
        (None, 0, 0),
    ]
    assert rows(mix_sources(docs.limit(0), [Level("source")])) == []
    with pytest.raises(ConfigError, match="negative"):
        Level("source", {"a": -1})


def test_training_mixture(spark, tables_dir, document_texts):
    mixed = queries.training_mixture(spark, tables_dir).collect()
    tokens_by_domain = Counter()
    for row in mixed:
        assert row.tokens == len(document_texts[row.doc_id].split())
        tokens_by_domain[row.domain] += row.tokens
    shares = {
        domain: count / tokens_by_domain.total()
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx(queries.MIXTURE[0].weights, abs=0.04)
    assert max(Counter(row.doc_id for row in mixed).values()) == 2
