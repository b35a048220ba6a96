"""Tests for fingerprinting and near-duplicate detection against exact Jaccard similarity, using synthetic texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import explode

from edgeloom.llm import (
    Fingerprinter,
    drop_near_duplicates,
    near_duplicate_classes,
    queries,
    similarity,
)
from edgeloom.llm.kernels.arrays import splitmix64
from edgeloom.llm.kernels.bag_minhash import bag_minhash
from edgeloom.llm.kernels.minhash import minhash
from edgeloom.llm.kernels.overlap import signatures, compute_jaccard_matrix
from edgeloom.llm.kernels.shingles import ShingleBags, build_shingle_bags
from tests.compare import as_dict, rows
from tests.llm import plain
from tests.llm.plain import apply_random_edits, generate_text

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "one",
    "ONE ",
    "one two",
    "É é " * 40,
    generate_text(0, 3000),
]


def corpus():
    """Build a corpus with borderline near duplicates, chained edits, a shared passage, repeated text and edge cases."""
    original = generate_text(1, 120)
    shared_passage = generate_text(2, 70)
    repeated_phrase = generate_text(3, 30) + " "
    texts = [apply_random_edits(original, seed, seed % 5) for seed in range(60)]
    texts.append(generate_text(4, 150))
    for seed in range(25):
        texts.append(apply_random_edits(texts[-1], seed, 3))
    texts += [
        f"{shared_passage} {generate_text(seed, 6 + seed % 20)}"
        for seed in range(100, 140)
    ]
    texts += [
        repeated_phrase * 2,
        repeated_phrase * 9,
        repeated_phrase * 10,
        *EDGE_CASE_TEXTS,
    ]
    return dict(zip(np.random.default_rng(5).permutation(len(texts)).tolist(), texts))


@pytest.mark.parametrize("weighted", [False, True])
def test_jaccard_matrix_is_exact(weighted):
    texts = [text or "" for text in corpus().values()][::3]
    bags = [plain.shingles(text, weighted) for text in texts]
    actual = compute_jaccard_matrix(build_shingle_bags(pa.array(texts), 5), weighted)
    np.fill_diagonal(actual, 1)
    assert actual.tolist() == [
        [plain.jaccard(left, right) for right in bags] for left in bags
    ]


@pytest.mark.parametrize(
    ("sketch", "left", "right"),
    [
        (minhash, [1] * 80 + [0] * 20, [0] * 20 + [1] * 80),
        (bag_minhash, [1] * 80 + [0] * 20, [0] * 20 + [1] * 80),
        (bag_minhash, [3], [4]),
        (bag_minhash, [1000, 5, 1], [700, 9, 0]),
        (bag_minhash, range(60), range(60, 0, -1)),
    ],
)
def test_signatures_are_unbiased_with_independent_slots(sketch, left, right):
    weights = np.array([left, right])
    hashes = splitmix64(np.nonzero(weights)[1].astype(np.uint64) + 1)
    bags = ShingleBags(hashes, weights[weights > 0], np.count_nonzero(weights, axis=1))
    match_rates = [np.equal(*sketch(bags, 128, seed)).mean() for seed in range(200)]
    exact = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(match_rates) == pytest.approx(exact, abs=0.01)
    assert np.std(match_rates) == pytest.approx(
        np.sqrt(exact * (1 - exact) / 128), rel=0.2
    )


@pytest.mark.parametrize("sketch", [minhash, bag_minhash])
def test_signatures_are_independent_of_batching(sketch):
    texts = list(corpus().values())
    unbatched = [
        signatures(pa.array([text], pa.string()), sketch, 5, 64, 0)[0] for text in texts
    ]
    assert list(signatures(pa.array(texts), sketch, 5, 64, 0)) == unbatched


def test_fingerprints_estimate_full_text_jaccard_similarity(table):
    long_text = generate_text(1, 100_000)
    pairs = [
        (None, ""),
        ("a", "b"),
        (long_text, long_text),
        (long_text, f"{long_text} {generate_text(2, 100_000)}"),
    ]
    fingerprinter = Fingerprinter()
    pairs_df = table("left string, right string", *pairs)
    similarity_col = fingerprinter.likeness(
        fingerprinter.fingerprint(pairs_df.left),
        fingerprinter.fingerprint(pairs_df.right),
    )
    actual = [row[0] for row in pairs_df.select(similarity_col).collect()]
    assert actual == [1, 0, 1, pytest.approx(0.5, abs=0.15)]


def test_fingerprint_classes(table):
    texts = corpus()
    result_df = Fingerprinter().with_classes(
        table("doc_id bigint, text string", *texts.items())
    )
    assert as_dict(result_df.drop("text")) == plain.similarity_classes(
        texts, weighted=False
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_finds_all_near_duplicates_when_buckets_exceed_tile_size(table, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_BYTES", 20_000)
    texts = corpus()
    result_df = near_duplicate_classes(
        table("doc_id bigint, text string", *texts.items())
    )
    assert (
        as_dict(result_df.drop("text"))
        == plain.similarity_classes(texts, weighted=True)
        != plain.similarity_classes(texts, weighted=False)
    )


@pytest.mark.parametrize("own_words", [25, 12])
def test_shared_passage_does_not_trigger_pairwise_block_comparison(
    table, monkeypatch, own_words
):
    monkeypatch.setattr(similarity, "BLOCK_BYTES", 100_000)
    tile_assignment_counts = []
    original_fn = similarity._crowd_tiles

    def record_tile_assignments(large_buckets_df):
        tile_assignment_counts.append(
            original_fn(large_buckets_df).select(explode("tiles")).count()
        )
        return original_fn(large_buckets_df)

    monkeypatch.setattr(similarity, "_crowd_tiles", record_tile_assignments)
    shared_passage = generate_text(0, 75)
    texts = {
        doc_id: f"{shared_passage} {generate_text(doc_id, own_words)}"
        for doc_id in range(1, 2001)
    }
    texts |= {
        -doc_id: apply_random_edits(texts[doc_id], doc_id, 1) for doc_id in range(1, 21)
    }
    result_df = near_duplicate_classes(
        table("doc_id bigint, text string", *texts.items())
    )
    assert as_dict(result_df.drop("text")) == {
        doc_id: -doc_id if 1 <= doc_id <= 20 else doc_id for doc_id in texts
    }
    assert tile_assignment_counts[0] < 5 * len(texts)


def test_deduplication_keeps_one_row_per_class_with_null_or_duplicate_ids(table):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in range(3))
    expected_rows = [
        (4, text_a, "x"),
        (4, text_b, "x"),
        (None, text_c, "x"),
        (7, None, "x"),
    ]
    duplicate_rows = [
        (4, text_a, "x"),
        (None, text_a, "y"),
        (5, apply_random_edits(text_b, 0, 1), "y"),
        (None, text_c, "x"),
        (8, "", "y"),
    ]
    docs_df = table(
        "doc_id int, text string, class_id string", *duplicate_rows, *expected_rows
    )
    assert rows(drop_near_duplicates(docs_df)) == rows(
        table(docs_df.schema, *expected_rows)
    )
    assert rows(drop_near_duplicates(docs_df.limit(0))) == []


def test_duplicate_classes(spark, tables_dir, document_texts):
    expected = {
        doc_id: (class_id, doc_id == class_id)
        for doc_id, class_id in plain.similarity_classes(
            document_texts, weighted=True
        ).items()
    }
    assert as_dict(queries.duplicate_classes(spark, tables_dir)) == expected
