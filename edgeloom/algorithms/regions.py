"""Batched graph searches that shuffle a shared subgraph once per region instead of once per source.

Nearby sources traverse mostly the same edges. They are grouped into regions, joins find the edges
reachable from any source in a region, and a task searches that subgraph from each source in turn.
This avoids shuffling or storing (source, vertex) pairs. The grouping of sources affects only
performance, never the result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, pmod, when, xxhash64

from edgeloom.algorithms.iteration import Adjacency, GraphRun, propagate_minimum
from edgeloom.algorithms.search import breadth_first_search, union_layers
from edgeloom.kernels.searches import sum_over_sources
from edgeloom.operators.unions import union_all
from edgeloom.runtime.lineage import run_with_metrics

# Maximum number of edges a task holds in memory for one region.
EDGES_PER_TASK = 500_000
# Each source is assigned to the region of the minimum vertex hash within this many hops.
_REGION_HOPS = 4
# Regions are split to about this many sources, so that a dense graph still uses all tasks.
_REGION_SOURCES = 256
_SLICE_ROWS = 50_000


class RegionSearch:
    """Searches a symmetric adjacency to depth `hops`, with each task loading one region's edges at a time."""

    def __init__(self, run: GraphRun, adjacency: Adjacency, hops: int, task_links: int):
        self._run = run
        self._adjacency = adjacency
        self._hops = hops
        self._task_links = task_links
        hashes = adjacency.vertices.select("id", F.hash("id").alias("value"))
        self._centres = propagate_minimum(
            adjacency, hashes, _REGION_HOPS
        ).withColumnRenamed("value", "centre")
        self._degrees = run.materialize(
            adjacency.arcs.groupBy("id").agg((count("*") - 1).alias("links"))
        )

    def sums(
        self, sources: DataFrame, measure: Callable, *edge_columns: str
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return partial sums `(id, *factors)` for sources `(id, *factors)`, and the unprocessed sources or None.

        `measure` computes a value for each visited vertex, which is multiplied by each factor of the
        source. Regions too large for a task are retried with one region per source. Sources whose
        own neighbourhood is still too large are left unprocessed; the caller must search them with joins.
        """
        region_sums, unprocessed = self._sums_by_region(
            self._grouped(sources), measure, edge_columns
        )
        if unprocessed is None:
            return region_sums, None
        retry_sums, unprocessed = self._sums_by_region(
            unprocessed.withColumn("region", xxhash64("id")), measure, edge_columns
        )
        return union_all([region_sums, retry_sums]), unprocessed

    def _grouped(self, sources: DataFrame) -> DataFrame:
        assignments = sources.join(self._centres, "id")
        source_counts = self._run.joinable(assignments.groupBy("centre").count())
        salt = pmod(F.hash("id"), ceil(col("count") / _REGION_SOURCES))
        return assignments.join(source_counts, "centre").select(
            *sources.columns, F.hash("centre", salt).alias("region")
        )

    def _sums_by_region(
        self, sources: DataFrame, measure: Callable, edge_columns: tuple[str, ...]
    ) -> tuple[DataFrame, DataFrame | None]:
        run, unprocessed = self._run, None
        sources = run.materialize(sources)
        layers = breadth_first_search(
            run, self._adjacency, sources, self._hops - 1, origin="region"
        )
        interior_vertices = union_layers(layers).selectExpr("source AS region", "id")
        region_sizes = (
            interior_vertices.join(self._degrees, "id")
            .groupBy("region")
            .agg(F.sum("links").alias("links"))
        )
        is_oversized = col("links") > self._task_links
        eligible_edge_count = F.sum(when(~is_oversized, col("links")))
        region_sizes, metrics = run_with_metrics(
            run.materialize,
            region_sizes,
            links=eligible_edge_count,
            large=count_if(is_oversized),
        )
        if metrics["large"]:
            oversized = region_sizes.filter(is_oversized)
            unprocessed = run.materialize(
                sources.join(oversized, "region", "left_semi").drop("region")
            )
            sources, interior_vertices = (
                df.join(oversized, "region", "left_anti")
                for df in (sources, interior_vertices)
            )

        # Sorting roughly doubles the memory needed per row.
        run.resize(2 * (metrics["links"] or 0) + sum(layer.rows for layer in layers))
        edges = (
            self._adjacency.send(interior_vertices, bulky=True)
            .filter("NOT own")
            .select("region", "id", "to", *edge_columns)
        )
        search_input = edges.unionByName(
            sources.withColumn("to", col("id")), allowMissingColumns=True
        )
        search_input = search_input.repartition(
            run.partitions, "region"
        ).sortWithinPartitions("region")
        factors = sources.drop("region", "id").columns
        search_partition = partial(
            sum_over_sources,
            slice_rows=_SLICE_ROWS,
            hops=self._hops,
            measure=measure,
            factors=factors,
        )
        return (
            search_input.mapInArrow(
                search_partition, search_input.select("id", *factors).schema
            ),
            unprocessed,
        )
