"""Compute token ids that match the `tokenizers` library, using the much faster `tiktoken` where it is equivalent."""

import json

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

# A tokenizer and its tiktoken equivalent, if it has one.
Encoders = tuple[Tokenizer, tiktoken.Encoding | None]

# The byte-level BPE pre-tokenization pattern, and the bytes that map to their own code points in its vocabulary.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def _is_plain_byte_bpe(config: dict, tokenizer: Tokenizer) -> bool:
    """Return whether ranking merges by resulting token id, as tiktoken does, is equivalent to following the merge list."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex"),
    ]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options += [
        token[name]
        for token in added_tokens
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return False
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    merged_ids = [model["vocab"][token] for token in merged_tokens]
    regular_tokens = model["vocab"].keys() - {
        token["content"] for token in added_tokens
    }
    all_reachable = all(
        len(tokenizer.model.tokenize(token)) == 1 for token in merged_tokens
    )
    return (
        all_reachable
        and merged_ids == sorted(set(merged_ids))
        and len(regular_tokens) == 256 + len(merged_tokens)
    )


def load_encoders(tokenizer_file: str) -> Encoders:
    """Load a tokenizer with truncation and padding disabled, and build its tiktoken equivalent if possible."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer.to_str())
    if not _is_plain_byte_bpe(config, tokenizer):
        return tokenizer, None
    # Non-printable bytes are represented by consecutive code points starting at U+0100.
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 256)
    )
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    vocabulary = config["model"]["vocab"].items()
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary
        if token not in special_tokens
    }
    return tokenizer, tiktoken.Encoding(
        "bpe",
        pat_str=_WORD_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _encode_text(text: str, encoders: Encoders) -> np.ndarray:
    tokenizer, fast_encoder = encoders
    if fast_encoder:
        try:
            return np.array(fast_encoder.encode(text, allowed_special="all"), "<u4")
        except ValueError:
            # tiktoken's regex engine fails on runs of about a million similar characters; fall back to `tokenizers`.
            pass
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"
    )


def encode(
    texts: pa.Array, encoders: Encoders, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append `end_id` to each text's token ids, and return the concatenated ids and the per-text token counts."""
    encoded_texts = [_encode_text(text.as_py(), encoders) for text in texts]
    lengths = np.array([len(token_ids) for token_ids in encoded_texts])
    return (
        np.insert(np.concatenate(encoded_texts), np.cumsum(lengths), end_id),
        lengths + 1,
    )
