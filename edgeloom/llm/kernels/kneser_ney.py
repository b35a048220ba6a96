"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

A model holds two tables per n-gram order: the discounted probability of each n-gram given its
context, and the backoff weight of each context. Each table is a sorted array of hashes with a
parallel array of values.
"""

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from edgeloom.llm.kernels.arrays import (
    split_to_binary,
    ranges,
    find_run_starts,
    sizes_to_offsets,
    iter_text_chunks,
)

NgramTable = tuple[np.ndarray, np.ndarray]
Model = list[tuple[NgramTable, NgramTable]]

_SPACE = ord(" ")
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Unigrams back off to a uniform distribution over this many characters, regardless of language.
_ALPHABET_SIZE = 65_536
_BLOCK_SIZE = 1 << 20


def _normalize_code_point(code_point: int) -> int:
    """Lowercase letters and combining marks, and map all other characters to a space."""
    return (
        ord(chr(code_point).lower()[0])
        if unicodedata.category(chr(code_point))[0] in "LM"
        else _SPACE
    )


def _extract_ngrams(texts: Sequence[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row per n-gram across all texts, and the row count for each text.

    Texts are separated by `order - 1` padding spaces. All other runs of spaces are collapsed,
    so rows that end in consecutive spaces can be identified as padding.
    """
    padding = " " * (order - 1)
    code_points = np.frombuffer(
        f"{padding}{f' {padding}'.join(texts)} {padding}".encode("utf-32-le"), np.uint32
    )
    translation_table = np.bincount(code_points).astype(np.uint32)
    unique_code_points = np.flatnonzero(translation_table)
    translation_table[unique_code_points] = [
        _normalize_code_point(code) for code in unique_code_points.tolist()
    ]
    normalized = translation_table.take(code_points)

    starts = sizes_to_offsets(np.array([*map(len, texts), 0]) + order)
    keep_mask = normalized != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[ranges(starts, np.full(len(starts), order - 1))] = True
    return (
        sliding_window_view(normalized[keep_mask], order),
        np.add.reduceat(keep_mask, starts)[:-1],
    )


def _is_padding(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams[:, -2:] == _SPACE).all(axis=1)


def _hashes(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for symbols in ngrams.T:
        hashes += symbols
        hashes *= _HASH_FACTOR
    return hashes


def _deduplicate_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique n-grams and the inverse indices that map each input row to one of them."""
    encoded = pa.array(_hashes(ngrams)).dictionary_encode()
    inverse = encoded.indices.to_numpy().astype(np.intp)
    unique_idx = np.empty(len(encoded.dictionary), np.intp)
    unique_idx[inverse] = np.arange(len(ngrams))
    return ngrams[unique_idx], inverse


def count_grams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate `(part, text)` rows into partial counts `(part, gram, count)`, with n-grams encoded as UTF-32."""
    for batch in batches:
        for part in pc.unique(batch["part"]):
            for chunk in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["part"], part))
            ):
                ngrams, inverse = _deduplicate_ngrams(
                    _extract_ngrams(chunk.to_pylist(), order)[0]
                )
                is_valid = ~_is_padding(ngrams)
                encoded = split_to_binary(
                    ngrams[is_valid], np.full(is_valid.sum(), order)
                )
                counts = {
                    "part": pa.repeat(part, len(encoded)),
                    "gram": encoded,
                    "count": np.bincount(inverse)[is_valid],
                }
                yield pa.record_batch(counts)


def estimate_model(
    encoded_ngrams: Sequence[bytes], counts: np.ndarray, order: int
) -> Model:
    """Build a model from its highest-order n-gram counts. Counts for duplicate n-grams are summed."""
    ngrams = np.frombuffer(b"".join(encoded_ngrams), np.uint32).reshape(-1, order)
    model = []
    for _ in range(order):
        keys, unique_idx, inverse = np.unique(
            _hashes(ngrams), return_index=True, return_inverse=True
        )
        ngrams = ngrams[unique_idx]
        counts = np.bincount(inverse, counts)
        num_singletons = np.count_nonzero(counts == 1)
        num_doubletons = np.count_nonzero(counts == 2)
        discount = np.clip(
            num_singletons / max(num_singletons + 2 * num_doubletons, 1), 0.1, 0.9
        )
        contexts, context_idx = np.unique(_hashes(ngrams[:, :-1]), return_inverse=True)
        totals = np.bincount(context_idx, counts)
        probs = (counts - discount) / totals[context_idx]
        backoff_weights = discount * np.bincount(context_idx) / totals
        model.insert(
            0,
            (
                (keys, probs.astype(np.float32)),
                (contexts, backoff_weights.astype(np.float32)),
            ),
        )
        # Lower orders use continuation counts: the number of distinct characters that precede each n-gram.
        ngrams, counts = ngrams[:, 1:], np.ones(len(ngrams))
    return model


def _look_up_ngrams(
    tables: Sequence[NgramTable], ngrams: np.ndarray, default: float
) -> np.ndarray:
    """Look up each n-gram in each table, returning `default` for missing entries."""
    lookup_keys, inverse = np.unique(_hashes(ngrams), return_inverse=True)
    results = np.full((len(tables), len(lookup_keys)), default, np.float32)
    for row, (keys, values) in zip(results, tables):
        if len(keys):
            idx = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
            np.copyto(row, values[idx], where=keys[idx] == lookup_keys)
    return results.take(inverse, axis=1)


def compute_probabilities(models: Sequence[Model], ngrams: np.ndarray) -> np.ndarray:
    """Return the probability of each n-gram's last character given its context, under each model."""
    probs = np.full((len(models), len(ngrams)), 1 / _ALPHABET_SIZE)
    for length, tables in enumerate(zip(*models), 1):
        prob_tables, backoff_tables = zip(*tables)
        probs *= _look_up_ngrams(backoff_tables, ngrams[:, -length:-1], 1)
        probs += _look_up_ngrams(prob_tables, ngrams[:, -length:], 0)
    return probs


def compute_cross_entropies(texts: pa.Array, models: Sequence[Model]) -> pa.StructArray:
    """Return each text's number of predicted `symbols` (0 if it has no letters) and per-model `bits` per symbol."""
    order = len(models[0])
    symbol_counts = [np.empty(0, np.int64)]
    entropies = [np.empty(0)]
    for chunk in iter_text_chunks(texts, _BLOCK_SIZE):
        chunk_texts = chunk.to_pylist()
        ngrams, sizes = _extract_ngrams(chunk_texts, order)
        text_idx = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        totals = np.zeros((len(models), len(sizes)))
        for start in range(0, len(ngrams), 2 * _BLOCK_SIZE):
            block = slice(start, start + 2 * _BLOCK_SIZE)
            distinct, inverse = _deduplicate_ngrams(ngrams[block])
            text_starts = find_run_starts(text_idx[block])
            for total, loss in zip(
                totals,
                -np.log2(compute_probabilities(models, distinct))
                * ~_is_padding(distinct),
            ):
                total[text_idx[block][text_starts]] += np.add.reduceat(
                    loss.take(inverse), text_starts
                )
        symbol_counts.append(
            (sizes - order + 1) * [any(map(str.isalpha, text)) for text in chunk_texts]
        )
        entropies.append((totals / np.maximum(symbol_counts[-1], 1)).T.ravel())
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(models)
    columns = [
        pa.array(np.concatenate(symbol_counts)),
        pa.ListArray.from_arrays(offsets, np.concatenate(entropies)),
    ]
    return pa.StructArray.from_arrays(columns, ["symbols", "bits"])
