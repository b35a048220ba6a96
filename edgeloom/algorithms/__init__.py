"""Graph algorithms on DataFrames.

Each algorithm takes an edge list with non-null `src` and `dst` columns, plus `weight` for weighted
algorithms; `edge_list` builds one from any table. Vertices are derived from the edge endpoints
and identified by the `id` column in results.
"""

from edgeloom.algorithms.baskets import basket_pagerank
from edgeloom.algorithms.betweenness import betweenness, sampled_betweenness
from edgeloom.algorithms.components import bounded_components, connected_components
from edgeloom.algorithms.cores import core_numbers, k_core
from edgeloom.algorithms.degrees import degrees
from edgeloom.algorithms.edges import edge_list, vertices_of
from edgeloom.algorithms.label_propagation import label_propagation
from edgeloom.algorithms.louvain import louvain, louvain_levels
from edgeloom.algorithms.modularity import community_measures
from edgeloom.algorithms.neighbourhoods import estimated_reach, neighbourhood_counts
from edgeloom.algorithms.pagerank import converged_pagerank, pagerank
from edgeloom.algorithms.paths import landmark_distances, landmark_maps
from edgeloom.algorithms.profile import graph_profile
from edgeloom.algorithms.recommendations import recommend_by_community
from edgeloom.algorithms.scoring import logistic_scores
from edgeloom.algorithms.strong_components import (
    bounded_strong_components,
    strong_components,
)
from edgeloom.algorithms.triangles import (
    estimated_triangles,
    total_triangles,
    vertex_triangles,
)
from edgeloom.algorithms.weighted_betweenness import betweenness_by_length

__all__ = [
    "basket_pagerank",
    "betweenness",
    "betweenness_by_length",
    "bounded_components",
    "bounded_strong_components",
    "community_measures",
    "connected_components",
    "converged_pagerank",
    "core_numbers",
    "degrees",
    "edge_list",
    "estimated_reach",
    "estimated_triangles",
    "graph_profile",
    "k_core",
    "label_propagation",
    "landmark_distances",
    "landmark_maps",
    "logistic_scores",
    "louvain",
    "louvain_levels",
    "neighbourhood_counts",
    "pagerank",
    "recommend_by_community",
    "sampled_betweenness",
    "strong_components",
    "total_triangles",
    "vertex_triangles",
    "vertices_of",
]
