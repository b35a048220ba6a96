"""Tests for language identification on two synthetic languages and on held-out documents."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from edgeloom.llm import fit_languages, identify_language, queries
from edgeloom.llm.kernels.kneser_ney import (
    count_grams,
    compute_cross_entropies,
    estimate_model,
    compute_probabilities,
)
from edgeloom.runtime.session import create_local_dataframe
from tests.compare import as_dict, connect, rows
from tests.llm.plain import SYLLABLES, generate_text

TRAINING_TEXTS = [generate_text(seed, 30) for seed in range(5)]


def train_ngram_model(texts, order):
    counts = pa.Table.from_batches(
        count_grams([pa.record_batch({"part": [0] * len(texts), "text": texts})], order)
    )
    return estimate_model(counts["gram"].to_pylist(), counts["count"].to_numpy(), order)


def trigrams(text):
    padded = f"  {text} "
    return [padded[start : start + 3] for start in range(len(padded) - 2)]


def reference_probability(counts, gram):
    """Compute the interpolated Kneser-Ney probability from its recursive definition, using dictionaries."""
    if not gram:
        return 1 / 65_536
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), gram[1:]
    )
    count_of_counts = Counter(counts.values())
    discount = np.clip(
        count_of_counts[1] / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
        0.1,
        0.9,
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == gram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[gram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        (language, generate_text(seed, 5 + seed, language))
        for language in SYLLABLES
        for seed in range(80)
    ]
    return create_local_dataframe(
        spark,
        [*texts, (None, "unlabelled"), ("aa", None), ("cc", "123")],
        "lang string, text string",
    )


def test_cross_entropy_matches_reference():
    counts = Counter(gram for sample in TRAINING_TEXTS for gram in trigrams(sample))
    text = generate_text(9, 12) + " qé"
    expected = -np.mean(
        [np.log2(reference_probability(counts, gram)) for gram in trigrams(text)]
    )
    noisy = f" {text.upper().replace(' ', ', 42 ')}!"
    actual = compute_cross_entropies(
        pa.array(["before", text, noisy]), [train_ngram_model(TRAINING_TEXTS, 3)]
    ).to_pylist()
    assert (
        actual[1]
        == actual[2]
        == {"symbols": len(text) + 1, "bits": [pytest.approx(expected, rel=1e-6)]}
    )


@pytest.mark.parametrize("context", ["kak", " ka", "qqa", "qqq"])
def test_probabilities_sum_to_one(context):
    grams = np.column_stack(
        [np.tile(list(map(ord, context)), (65_536, 1)), np.arange(65_536)]
    ).astype(np.uint32)
    assert compute_probabilities(
        [train_ngram_model(TRAINING_TEXTS, 4)], grams
    ).sum() == pytest.approx(1, rel=1e-6)


def test_identifies_known_languages_and_rejects_unknown(table, labelled):
    known = {
        generate_text(seed, num_words, lang): lang
        for lang in SYLLABLES
        for seed, num_words in ((900, 1), (901, 200))
    }
    known[f"{generate_text(1, 1000)} {generate_text(2, 300_000, 'bb')}"] = "bb"
    unknown = ["the quick brown fox jumps over the lazy dog", "Это совсем другой язык"]
    docs = table(
        "text string, score string",
        *[(text, "x") for text in [*known, *unknown, None, "", "12 + 3"]],
    )
    actual = as_dict(
        identify_language(docs, fit_languages(labelled)).select(
            "text", "lang_pred", "score", "rejected"
        )
    )
    assert all(
        actual[text][::2] == (lang, False) and 0.5 < actual[text][1] <= 1
        for text, lang in known.items()
    )
    assert all(
        actual[text][0] in SYLLABLES and 0 <= actual[text][1] < 0.5 and actual[text][2]
        for text in unknown
    )
    assert actual[None] == actual[""] == actual["12 + 3"] == ("und", 0.0, True)


def test_training_sample_is_bounded_and_ignores_duplicates(labelled, table):
    def get_model_sizes(docs):
        return [
            len(model[-1][0][0])
            for model in fit_languages(docs, sample_chars=4000).models
        ]

    duplicates = table(labelled.schema, *[("aa", generate_text(3, 8))] * 500)
    assert get_model_sizes(labelled) == get_model_sizes(labelled.union(duplicates))
    assert all(200 < size <= 2000 for size in get_model_sizes(labelled))


def test_handles_ties_and_empty_input(table):
    docs = table("lang string, text string", ("y", "same"), ("x", "same"))
    assert (
        rows(identify_language(docs, fit_languages(docs)).select("lang_pred"))
        == [("x",)] * 2
    )
    assert rows(identify_language(docs.limit(0), fit_languages(docs))) == []
    assert (
        rows(identify_language(docs, fit_languages(docs.limit(0))).select("lang_pred"))
        == [("und",)] * 2
    )


def test_predicted_languages(spark, tables_dir):
    labels = dict(
        connect(tables_dir).execute("SELECT doc_id, lang FROM documents").fetchall()
    )
    held_out = (
        queries.predicted_languages(spark, tables_dir).filter("held_out").collect()
    )
    assert len(held_out) > len(labels) / 6
    assert (
        np.mean(
            [
                row.lang_pred == labels[row.doc_id] and not row.rejected
                for row in held_out
            ]
        )
        >= 0.97
    )
