"""Brute-force Python reference implementations of the algorithms, written from their definitions."""

from __future__ import annotations

import heapq
import itertools
import math
from collections import Counter, defaultdict
from datetime import datetime
from fractions import Fraction
from functools import reduce
from operator import or_

import numpy as np


def vertices(edges):
    return sorted({endpoint for edge in edges for endpoint in edge[:2]})


def neighbours(edges):
    adjacency = {vertex: set() for vertex in vertices(edges)}
    for src, dst, *_ in edges:
        if src != dst:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return adjacency


def hop_distances(adjacency, source, max_hops=math.inf):
    hops, queue = {source: 0}, [source]
    for vertex in queue:
        if hops[vertex] < max_hops:
            for neighbour in adjacency.get(vertex, ()):
                if neighbour not in hops:
                    hops[neighbour] = hops[vertex] + 1
                    queue.append(neighbour)
    return hops


def components(edges):
    adjacency, labels = neighbours(edges), {}
    for vertex in adjacency:
        if vertex not in labels:
            labels.update(dict.fromkeys(hop_distances(adjacency, vertex), vertex))
    return labels


def bounded_components(edges, max_hops):
    adjacency = neighbours(edges)
    return {
        vertex: min(hop_distances(adjacency, vertex, max_hops)) for vertex in adjacency
    }


def strong_components(edges):
    successors = defaultdict(set)
    predecessors = defaultdict(set)
    labels = {}
    for src, dst, *_ in edges:
        successors[src].add(dst)
        predecessors[dst].add(src)
    for vertex in vertices(edges):
        if vertex not in labels:
            component = (
                hop_distances(successors, vertex).keys()
                & hop_distances(predecessors, vertex).keys()
            )
            labels.update(dict.fromkeys(component, vertex))
    return labels


def bounded_strong_components(edges, max_iterations):
    """Label SCCs in passes: trim sources and sinks, then resolve the SCCs unreachable from a smaller vertex id."""
    exact = strong_components(edges)
    labels = {vertex: vertex for vertex in vertices(edges)}
    pairs = {edge[:2] for edge in edges}
    for _ in range(max_iterations - 1):
        while sources_and_sinks := {src for src, _ in pairs} ^ {
            dst for _, dst in pairs
        }:
            pairs = {pair for pair in pairs if sources_and_sinks.isdisjoint(pair)}
        successors, colours = defaultdict(set), {}
        for src, dst in pairs:
            successors[src].add(dst)
        for vertex in vertices(pairs):
            if vertex not in colours:
                colours = (
                    dict.fromkeys(hop_distances(successors, vertex), vertex) | colours
                )
        resolved = {
            vertex: colour
            for vertex, colour in colours.items()
            if exact[vertex] == colour
        }
        labels |= resolved
        pairs = {pair for pair in pairs if resolved.keys().isdisjoint(pair)}
    return labels


def pagerank(edges, iterations, reset_prob=0.15):
    out_weights = Counter()
    for src, _, weight in edges:
        out_weights[src] += weight
    ranks = dict.fromkeys(vertices(edges), 1.0)
    for _ in range(iterations):
        previous, ranks = ranks, dict.fromkeys(ranks, reset_prob)
        for src, dst, weight in edges:
            ranks[dst] += (1 - reset_prob) * previous[src] * weight / out_weights[src]
    total = sum(ranks.values())
    return {vertex: rank * len(ranks) / total for vertex, rank in ranks.items()}


def label_propagation(edges, iterations):
    labels = {vertex: vertex for vertex in vertices(edges)}
    for _ in range(iterations):
        votes = defaultdict(Counter)
        for src, dst, *_ in edges:
            votes[src][labels[dst]] += 1
            votes[dst][labels[src]] += 1
        labels = {
            vertex: min((-n, label) for label, n in counts.items())[1]
            for vertex, counts in votes.items()
        }
    return labels


def k_core(edges, k, max_iterations=None):
    for _ in itertools.count() if max_iterations is None else range(max_iterations):
        degrees = Counter(endpoint for edge in edges for endpoint in edge[:2])
        core = {vertex: degree for vertex, degree in degrees.items() if degree >= k}
        if len(core) == len(degrees):
            break
        edges = [edge for edge in edges if edge[0] in core and edge[1] in core]
    return core


def core_numbers(edges):
    coreness = {}
    for k in itertools.count(1):
        core = k_core(edges, k)
        if not core:
            return coreness
        coreness.update(dict.fromkeys(core, k))


def triangles(edges):
    adjacency = neighbours(edges)
    return {
        u: sum(len(adjacent & adjacency[v]) for v in adjacent) // 2
        for u, adjacent in adjacency.items()
    }


def shortest_paths(lengths, source):
    """Return the distance and the number of shortest paths to each vertex, given `lengths[src][dst]`."""
    distances = {}
    path_counts = Counter()
    heap = [(0, source, 1)]
    while heap:
        distance, vertex, count = heapq.heappop(heap)
        while heap and heap[0][:2] == (distance, vertex):
            count += heapq.heappop(heap)[2]
        if vertex not in distances:
            distances[vertex], path_counts[vertex] = distance, count
            for neighbour, length in lengths.get(vertex, {}).items():
                heapq.heappush(heap, (distance + length, neighbour, count))
    return distances, path_counts


def _min_arc_lengths(arcs):
    lengths = defaultdict(dict)
    for src, dst, weight in arcs:
        lengths[src][dst] = min(weight, lengths[src].get(dst, math.inf))
    return lengths


def landmark_distances(edges, landmarks):
    reverse_graph = _min_arc_lengths((dst, src, weight) for src, dst, weight in edges)
    vertex_ids = set(vertices(edges))
    return {
        (vertex, landmark): distance
        for landmark in vertex_ids.intersection(landmarks)
        for vertex, distance in shortest_paths(reverse_graph, landmark)[0].items()
    }


def betweenness(edges, max_hops):
    """Compute betweenness over edges with an endpoint fewer than `max_hops` from each source; weights are lengths."""
    adjacency = neighbours(edges)
    lengths = _min_arc_lengths(
        [*edges, *((dst, src, weight) for src, dst, weight in edges)]
    )
    scores = dict.fromkeys(adjacency, 0.0)
    for source in adjacency:
        subgraph = defaultdict(dict)
        for vertex in hop_distances(adjacency, source, max_hops - 1):
            for neighbour in adjacency[vertex]:
                subgraph[vertex][neighbour] = subgraph[neighbour][vertex] = lengths[
                    vertex
                ][neighbour]
        distances, path_counts = shortest_paths(subgraph, source)
        dependency = Counter()
        for vertex in sorted(distances, key=distances.get, reverse=True):
            for neighbour, length in subgraph[vertex].items():
                if distances[neighbour] + length == distances[vertex]:
                    dependency[neighbour] += (
                        path_counts[neighbour]
                        / path_counts[vertex]
                        * (1 + dependency[vertex])
                    )
            if vertex != source:
                scores[vertex] += dependency[vertex] / 2
    return scores


def neighbourhood_counts(edges, hops):
    adjacency, counts = neighbours(edges), {}
    for vertex, radius in itertools.product(adjacency, range(1, hops + 1)):
        interior = hop_distances(adjacency, vertex, radius - 1)
        incident_edges = {
            frozenset((src, dst)) for src in interior for dst in adjacency[src]
        }
        counts[vertex, radius] = (
            len(hop_distances(adjacency, vertex, radius)) - 1,
            len(incident_edges),
        )
    return counts


def louvain_levels(edges, levels, iterations, min_gain):
    """Return the community of every vertex after each level, using exact arithmetic."""
    total, strength = sum(Fraction(weight) for *_, weight in edges), Counter()
    arcs = [
        (a, b, Fraction(weight))
        for src, dst, weight in edges
        for a, b in ((src, dst), (dst, src))
    ]
    for node, _, weight in arcs:
        strength[node] += weight
    membership, history, converged = {node: node for node in strength}, [], False
    for _ in range(levels):
        singletons = {node: node for node in strength}
        community = (
            singletons
            if converged
            else _louvain_moves(arcs, strength, total, iterations, min_gain)
        )
        converged = community == singletons
        membership = {vertex: community[node] for vertex, node in membership.items()}
        history.append(membership)
        arcs = [
            (community[a], community[b], weight)
            for a, b, weight in arcs
            if community[a] != community[b]
        ]
        strength = _totals(community, strength)
    return history


def _totals(community, strength):
    totals = Counter()
    for node, label in community.items():
        totals[label] += strength[node]
    return totals


def _louvain_moves(arcs, strength, total, iterations, min_gain):
    community = {node: node for node in strength}
    for _ in range(iterations):
        totals, community_weights, targets = (
            _totals(community, strength),
            defaultdict(Counter),
            dict(community),
        )
        for node, neighbour, weight in arcs:
            community_weights[node][community[neighbour]] += weight
        for node, weights in community_weights.items():
            other_strength = {
                c: totals[c] - (strength[node] if c == community[node] else 0)
                for c in weights
            }
            loss, target = min(
                (other_strength[c] * strength[node] / total - weight, c)
                for c, weight in weights.items()
            )
            if -loss > min_gain:
                targets[node] = target
        if targets == community:
            break
        community = components(list(targets.items()))
    return community


def murmur64(data: bytes) -> int:
    """Return MurmurHash64A as a signed integer, using the seed for string keys."""
    multiplier, modulus = 0xC6A4A7935BD1E995, 2**64
    state = 0xC70F6907 ^ len(data) * multiplier % modulus
    for start in range(0, len(data), 8):
        word = int.from_bytes(data[start : start + 8], "little")
        if start + 8 <= len(data):
            word = word * multiplier % modulus
            word = (word ^ word >> 47) * multiplier % modulus
        state = (state ^ word) * multiplier % modulus
    state = (state ^ state >> 47) * multiplier % modulus
    state ^= state >> 47
    return state - modulus if state >= modulus // 2 else state


def s2_cell_id(lat, lng, level):
    """Return the signed S2 cell id of a point by subdividing its cube face `level` times."""
    phi, theta = math.radians(lat), math.radians(lng)
    x = math.cos(theta) * math.cos(phi)
    y = math.sin(theta) * math.cos(phi)
    z = math.sin(phi)
    _, axis = max((abs(x), 0), (abs(y), 1), (abs(z), 2))
    depth = (x, y, z)[axis]
    face = axis + 3 * (depth < 0)
    u, v = ((y, z), (-x, z), (-x, -y), (z, y), (z, -x), (-y, -x))[face]
    s, t = (
        math.sqrt(1 + 3 * c) / 2 if c >= 0 else 1 - math.sqrt(1 - 3 * c) / 2
        for c in (u / depth, v / depth)
    )
    i, j = (
        min(int(c * 2**level), 2**level - 1) for c in ((t, s) if face % 2 else (s, t))
    )
    cell = face
    for bit in reversed(range(level)):
        position = [(0, 0), (0, 1), (1, 1), (1, 0)].index((i >> bit & 1, j >> bit & 1))
        cell = cell * 4 + position
        i, j = {0: (j, i), 3: (~j, ~i)}.get(position, (i, j))
    cell = (cell * 2 + 1) << 2 * (30 - level)
    return cell - 2**64 if cell >= 2**63 else cell


def apply_changes(existing_rows, changes):
    """Apply `(sequence, mode, key, values)` changes in order to `{key: values}`, where values are dictionaries."""
    rows = dict(existing_rows)
    for _, mode, key, values in sorted(changes, key=lambda change: change[0]):
        if mode == "insert":
            rows[key] = values
        elif mode == "update" and key in rows:
            rows[key] = rows[key] | values
        elif mode == "delete":
            rows.pop(key, None)
    return rows


def reach(edges, hops):
    """Count the vertices within `hops` of each vertex, using integers as bitsets."""
    adjacency = neighbours(edges)
    bitsets = {vertex: 1 << bit for bit, vertex in enumerate(adjacency)}
    for _ in range(hops):
        bitsets = {
            v: reduce(or_, map(bitsets.get, adjacent), bitsets[v])
            for v, adjacent in adjacency.items()
        }
    return {vertex: bitset.bit_count() for vertex, bitset in bitsets.items()}


def logistic_weights(features, labels):
    """Fit an unpenalised logistic regression with Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ weights))
        weights += (
            np.linalg.pinv(features.T * probs * (1 - probs) @ features)
            @ features.T
            @ (labels - probs)
        )
    return weights


def as_text(value):
    match value:
        case None:
            return "null"
        case bool():
            return str(value).lower()
        case float() if value and not 1e-3 <= abs(value) < 1e7:
            mantissa, exponent = np.format_float_scientific(value, trim="0").split("e")
            return f"{mantissa}E{int(exponent)}"
        case datetime():
            fraction = "microseconds" if value.microsecond % 1000 else "milliseconds"
            return value.isoformat(
                timespec=(
                    fraction
                    if value.microsecond
                    else "seconds" if value.second else "minutes"
                )
            )
        case bytes():
            return value.decode(errors="replace")
        case list():
            return "[" + ", ".join(map(as_text, value)) + "]"
        case dict():
            return (
                "{"
                + ", ".join(f"{name}={as_text(inner)}" for name, inner in value.items())
                + "}"
            )
    return str(value)
