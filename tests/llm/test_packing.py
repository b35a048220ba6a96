"""Tests for sequence packing, checked by an exact round trip of all tokens. The texts are synthetic."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from edgeloom import ConfigError
from edgeloom.llm import assemble_sequences, pack_documents, queries
from edgeloom.llm.kernels.tiers import assign_windows_to_devices, pack_windows
from edgeloom.llm.kernels.token_ids import encode, load_encoders
from tests.compare import rows
from tests.llm.plain import generate_text


@pytest.fixture(scope="module")
def encoders(tokenizer_file):
    return load_encoders(tokenizer_file)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def assert_contiguous(spans, total_length=None):
    starts, lengths = np.array(sorted(spans)).T
    assert starts.tolist() == (np.cumsum(lengths) - lengths).tolist()
    assert lengths.min() > 0 and total_length in (None, lengths.sum())


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 150), max_size=60))
def test_packs_each_token_once_with_at_most_one_partial_window(lengths):
    windows_by_tier = pack_windows(lengths, [8, 32, 64])
    padding = [
        size - sum(piece.length for piece in window)
        for size, windows in windows_by_tier.items()
        for window in windows
    ]
    assert all(pad >= 0 for pad in padding) and np.count_nonzero(padding) <= 1
    pieces = [
        piece
        for windows in windows_by_tier.values()
        for window in windows
        for piece in window
    ]
    for document, length in enumerate(lengths):
        assert_contiguous(
            [
                (piece.start, piece.length)
                for piece in pieces
                if piece.document == document
            ],
            length,
        )


def test_uses_all_tiers_splits_few_documents_and_balances_steps():
    lengths = np.random.default_rng(1).lognormal(5.5, 1.0, 8000).astype(int) + 1
    windows_by_tier = pack_windows(lengths.tolist(), [512, 1024, 2048])
    assert all(len(windows) > 100 for windows in windows_by_tier.values())
    assert (
        sum(len(window) for windows in windows_by_tier.values() for window in windows)
        < 1.15 * np.ceil(lengths / 2048).sum()
    )

    tokens = defaultdict(Counter)
    costs = defaultdict(Counter)
    tiers = defaultdict(set)
    for tier, step, device, window in assign_windows_to_devices(windows_by_tier, 4):
        tokens[step][device] += tier
        costs[step][device] += sum(piece.length**2 for piece in window)
        tiers[step].add(tier)
    assert all(len(step_tiers) == 1 for step_tiers in tiers.values())
    assert (
        sum(
            step_tokens != dict.fromkeys(range(4), 2048)
            for step_tokens in tokens.values()
        )
        <= 3
    )
    assert 4 * sum(max(loads.values()) for loads in costs.values()) < 1.01 * sum(
        loads.total() for loads in costs.values()
    )


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*" \n\t\x1c\x85\xa0　aZé字😀1²'!", "'s", "<|endoftext|>", "the"]
        )
    ).map("".join)
)
@example(" " * 1_100_000 + "x")
def test_fast_encoder_matches_tokenizer_ids(encoders, ids_of, text):
    assert encoders[1] is not None
    assert encode(pa.array([text]), encoders, 1)[0].tolist() == ids_of(text)


def test_falls_back_to_tokenizer_when_fast_encoder_is_unsupported():
    tokenizer, fast_encoder = load_encoders(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    ids, _ = encode(pa.array(["Some  Words"]), (tokenizer, fast_encoder), 1)
    assert fast_encoder is None and ids.tolist() == [
        *tokenizer.encode("some words", add_special_tokens=False).ids,
        1,
    ]


def test_edge_case_rows_round_trip_regardless_of_partitioning(
    table, tokenizer_file, ids_of
):
    texts = dict(
        enumerate(
            [
                None,
                "",
                generate_text(0, 20_000),
                *(generate_text(seed, seed) for seed in range(60)),
            ]
        )
    ) | {None: "no id"}
    docs = table(
        "doc_id int, text string, pool int",
        *[(doc_id, text, 0) for doc_id, text in texts.items()],
    )
    options = {"tiers": (16, 64), "devices": 2, "pool_bytes": 30_000}
    pieces = pack_documents(docs, tokenizer_file, 1, **options)
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(pieces).collect()
    }
    restored = defaultdict(list)
    for piece in pieces.orderBy("start").collect():
        restored[piece.id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert restored == {doc_id: ids_of(text) for doc_id, text in texts.items()}
    assert rows(
        pack_documents(docs.repartition(5), tokenizer_file, 1, **options)
    ) == rows(pieces)
    assert rows(pack_documents(docs.limit(0), tokenizer_file, 1)) == []
    with pytest.raises(ConfigError, match="divide"):
        pack_documents(docs, tokenizer_file, 1, tiers=(48, 64))


def test_duplicate_rows_are_all_packed_and_distributed_across_pools(
    table, tokenizer_file, ids_of
):
    docs = table(
        "doc_id int, text string", *[(1, "again and again")] * 2000, (2, "once")
    )
    pieces = pack_documents(docs, tokenizer_file, 1, pool_bytes=20_000).collect()
    assert sum(piece.length for piece in pieces) == 2000 * len(
        ids_of("again and again")
    ) + len(ids_of("once"))
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 250


def test_packing_layout(spark, tables_dir, document_texts, ids_of):
    tokens_by_doc = {
        doc_id: np.array(ids_of(text), "<u4") for doc_id, text in document_texts.items()
    }
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in queries.packing_layout(spark, tables_dir).collect():
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert (
            piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
            and piece.offset + piece.length <= piece.tier <= 2048
        )
        spans_by_doc[piece.doc_id].append((piece.start, piece.length))
        spans_by_sequence[piece.sequence_id, piece.tier].append(
            (piece.offset, piece.length)
        )
    for doc_id, token_ids in tokens_by_doc.items():
        assert_contiguous(spans_by_doc[doc_id], len(token_ids))
    for spans in spans_by_sequence.values():
        assert_contiguous(spans)
    assert (
        sum(tier for _, tier in spans_by_sequence)
        - sum(map(len, tokens_by_doc.values()))
        < 2048
    )
