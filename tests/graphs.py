"""Small graphs for the algorithm tests, as `(src, dst, weight)` rows."""

from __future__ import annotations

import itertools
import random

LEAST_ID, GREATEST_ID = -(2**63), 2**63 - 1


def parse_edges(text):
    return [(*map(int, pair.split("-")), 1.0) for pair in text.split()]


def with_unit_weights(edges):
    return [(src, dst, 1.0) for src, dst, _ in edges]


COMPLETE_FOUR = [
    (src, dst, 1.0) for src, dst in itertools.product(range(1, 5), repeat=2)
]
THIRTEEN_VERTEX_GRAPH = parse_edges(
    "1-2 1-7 1-4 2-0 2-4 2-5 2-6 3-0 3-7 4-0 4-10 5-7 5-11 6-7 6-11 8-9 8-10 8-11 9-12"
)
DIRECTED_SEVEN = parse_edges("1-2 2-3 3-1 3-4 4-5 5-4 6-1 5-7")
SEPARATE_CLIQUES = [
    (*pair, 1.0)
    for start in (1, 5)
    for pair in itertools.combinations(range(start, start + 4), 2)
]
BRIDGED_CLIQUES = [*SEPARATE_CLIQUES, (4, 5, 1.0)]


def make_edge_case_graph(seed=7):
    """Build a random graph that covers common edge cases.

    It has cycles, a chain, a hub with a third of the edges, self-loops, duplicate edges,
    disconnected components and extreme ids.
    """
    rng = random.Random(seed)
    ids = [
        LEAST_ID,
        GREATEST_ID,
        0,
        2**53 + 1,
        *rng.sample(range(-500, 0), 30),
        *rng.sample(range(1, 500), 46),
    ]
    rng.shuffle(ids)
    pairs = [
        tuple(rng.choices(ids[start : start + 8], k=2))
        for start in range(0, 48, 8)
        for _ in range(14)
    ]
    pairs += itertools.pairwise(ids[47:60])
    pairs += [
        (ids[59], ids[54]),
        (ids[3], ids[20]),
        (ids[76], ids[76]),
        (ids[77], ids[78]),
        (ids[78], ids[77]),
    ]
    pairs += [(src, ids[0]) for src in rng.choices(ids[8:40] + ids[60:76], k=50)]
    return [(src, dst, float(rng.randint(1, 4))) for src, dst in pairs]


EDGE_CASE_GRAPH = make_edge_case_graph()
