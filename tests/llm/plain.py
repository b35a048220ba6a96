"""Brute-force reference implementations of the corpus operators, and synthetic text generators."""

import itertools
import random
import re
from collections import Counter, defaultdict

from tests import brute_force

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# The syllables of two synthetic languages.
SYLLABLES = {
    "aa": "ka ki lo mu na pe ra so ti wa".split(),
    "bb": "brz dch egg fjö gru hül isch stv üx zy".split(),
}


def generate_text(seed, num_words, language="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def shingles(text, weighted):
    words = (text or "").lower().split()
    ngrams = [
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    ]
    return Counter(ngrams if weighted else set(ngrams))


def jaccard(left, right):
    return (left & right).total() / (left | right).total()


def similarity_classes(texts, weighted):
    """Map each id in `{id: text}` to the smallest id in its connected component at Jaccard similarity >= 0.8."""
    bags = {doc_id: shingles(text, weighted) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in itertools.combinations(ids, 2)
    }
    edges = [
        (left, right)
        for left, right in pairs
        if jaccard(bags[left], bags[right]) >= 0.8
    ]
    return brute_force.components([*edges, *((doc_id, doc_id) for doc_id in texts)])


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def find_well_formed_spans(text):
    """Return `(kind, start, end)` for each well-formed PII match, sorted by start and then by rule order."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(float, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])
