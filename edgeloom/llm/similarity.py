"""Cluster similar texts using LSH banding for candidate generation and exact overlap for verification.

Texts are candidates if they share a bucket, meaning they match on all slots of one band. Candidate
pairs are never materialized. Candidates are partitioned into tiles of bounded size, where a task
compares them exactly and emits just enough edges to connect the similar ones. There are two passes:

1. Each candidate is assigned to one group (`family`), keyed by the smallest node ID in any of its
   buckets. A small group fits in one tile. A large group is hashed twice across several tiles, so
   that near duplicates merge into one cluster at linear cost.
2. A bucket is resolved if its texts were compared in one tile or already share a cluster. In the
   remaining buckets, texts outside the largest cluster are compared with all others, block by block.
   Bucket groups (`crowd`) that span several blocks are first pruned in linear time: texts that merely
   share a passage have too much unique content to be similar to any other, and are dropped.

Every candidate pair is therefore compared, connected or proven dissimilar, regardless of bucket skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    size,
    substring,
    transform,
    when,
    xxhash64,
)

from edgeloom.algorithms.components import find_component_roots
from edgeloom.algorithms.iteration import GraphRun
from edgeloom.errors import ConfigError
from edgeloom.functions.columns import field
from edgeloom.llm.frames import (
    digest,
    with_lookup_columns,
    materialize_lookup_table,
    text_or_empty,
    configure_arrow_batch_size,
)
from edgeloom.llm.kernels.overlap import Sketch, link_tiles, signatures
from edgeloom.llm.kernels.own_shares import settle_claims, stake_claims
from edgeloom.runtime.lineage import ScratchFolder, materialize, temporary_tables
from edgeloom.runtime.settings import at_least

SLOT_BYTES = 4

# Target text bytes per block. A fixed overhead per text also bounds the number of rows in a block.
BLOCK_BYTES = 2 << 20
_TEXT_OVERHEAD = 4096
# Target text bytes per task for tile comparison and for the shingle shuffle, respectively.
_TASK_BYTES = 32 << 20
_SHARD_BYTES = 8 << 20
# Well above the floating-point error from summing unique-content fractions.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for comparing texts on shingles of `shingle_words` words, as multisets if `weighted`.

    LSH misses a pair with similarity s with probability `(1 - s ** band_slots) ** bands`.
    """

    sketch: Sketch
    weighted: bool
    shingle_words: int
    bands: int
    band_slots: int
    seed: int

    def __post_init__(self) -> None:
        for name in ("shingle_words", "bands", "band_slots"):
            at_least(name, getattr(self, name), 1)
        at_least("seed", self.seed, 0)

    def signatures(self, *texts: Column) -> Column:
        """Return an array with the binary signature of each text."""
        settings = (
            self.sketch,
            self.shingle_words,
            self.bands * self.band_slots,
            self.seed,
        )

        @arrow_udf("array<binary>")
        def compute_signatures(rows: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(
                rows.offsets, signatures(rows.values, *settings)
            )

        return compute_signatures(array(*texts))

    def buckets(self, signature: Column) -> Column:
        """Hash each band of a signature to its LSH bucket."""
        band_bytes = self.band_slots * SLOT_BYTES
        bands = (
            substring(signature, i * band_bytes + 1, band_bytes)
            for i in range(self.bands)
        )
        return array(*(xxhash64(lit(i), band) for i, band in enumerate(bands)))


def with_classes(
    docs: DataFrame,
    measure: SimilarityConfig,
    threshold: float,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Add `class_id`, the smallest ID in each row's connected component, linking texts with similarity >= `threshold`."""
    if not 0 < threshold <= 1:
        raise ConfigError(f"threshold must be above 0 and at most 1, not {threshold!r}")
    configure_arrow_batch_size(docs.sparkSession)
    text = text_or_empty(text_column)
    rows = docs.select(
        field(id_column).alias("id"), digest(text).alias("key"), text.alias("text")
    )
    result_folder = ScratchFolder(docs.sparkSession)
    with temporary_tables(docs.sparkSession):
        texts = _deduplicate_texts(rows, measure)
        members = _get_bucket_members(texts)
        candidates = _assign_candidate_groups(texts, members)
        verifier = _Verifier(
            _fetch_candidate_texts(rows, candidates), measure, threshold
        )
        candidates = _merge_connected_labels(
            candidates, verifier.links(_assign_family_tiles(candidates))
        )
        bucket_groups = _prune_comparisons(
            _add_block_layout(_unresolved_bucket_groups(candidates, members)), verifier
        )
        candidates = _merge_connected_labels(
            candidates, verifier.links(_crowd_tiles(bucket_groups))
        )
        clusters = materialize_lookup_table(
            _assign_class_ids(texts, candidates),
            _id_bytes("class_id"),
            result_folder.materialize,
        )
    return with_lookup_columns(
        docs,
        digest(text),
        clusters,
        lambda match: {"class_id": coalesce(match["class_id"], field(id_column))},
    )


def _id_bytes(name: str) -> Column:
    return octet_length(text_or_empty(name))


def _blocks(load: Column) -> Column:
    return ceil(load / BLOCK_BYTES)


def _deduplicate_texts(rows: DataFrame, measure: SimilarityConfig) -> DataFrame:
    """Return `(key, id, copies, load, buckets, node)` per distinct text, with its smallest ID and a unique node ID."""
    load = (octet_length("text").cast("long") + _TEXT_OVERHEAD).alias("load")
    signatures_df = rows.select(
        "key", "id", load, measure.signatures(col("text"))[0].alias("signature")
    )
    buckets_df = signatures_df.select(
        "key", "id", "load", measure.buckets(col("signature")).alias("buckets")
    )
    texts = buckets_df.groupBy("key", "load", "buckets").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    # Materialize so that a recomputed task cannot assign different node IDs.
    return materialize(texts.withColumn("node", monotonically_increasing_id()))


def _get_bucket_members(texts: DataFrame) -> DataFrame:
    """Return `(bucket, node, size, pivot)` for buckets with multiple texts, where `pivot` is the smallest node ID."""
    members = texts.select(explode("buckets").alias("bucket"), "node")
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("pivot")
    )
    return materialize(
        members.join(materialize_lookup_table(buckets.filter("size > 1")), "bucket")
    )


def _assign_candidate_groups(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Return candidates with their group (`family`), its `blocks` and `centre`, and `label` set to their node ID."""
    assignments = members.groupBy("node").agg(
        F.min("pivot").alias("family"), F.sum("size").alias("company")
    )
    candidates = materialize(
        texts.select("node", "key", "id", "load").join(assignments, "node")
    )
    # The original of many near duplicates falls in the largest bucket of every band.
    centre = max_by("node", "company").alias("centre")
    groups = candidates.groupBy("family").agg(
        _blocks(F.sum("load")).alias("blocks"), centre
    )
    return candidates.join(materialize_lookup_table(groups), "family").withColumn(
        "label", col("node")
    )


def _fetch_candidate_texts(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fetch `(node, text)` for all candidates in one corpus scan, reading each from its row with the smallest ID."""
    lookup = materialize_lookup_table(
        candidates.selectExpr("key", "node", "id AS first_id"), _id_bytes("first_id")
    )
    return materialize(
        rows.join(lookup, "key")
        .filter("id <=> first_id")
        .select("node", "text")
        .distinct()
    )


def _assign_family_tiles(candidates: DataFrame) -> DataFrame:
    """Replicate a group's `centre` to all its blocks and hash each other text to up to two, so that blocks overlap."""
    hashed_blocks = array_distinct(
        array(*(pmod(xxhash64("key", lit(salt)), col("blocks")) for salt in range(2)))
    )
    blocks = when(
        col("node") == col("centre"), sequence(lit(0), col("blocks") - 1)
    ).otherwise(hashed_blocks)
    return candidates.withColumn(
        "tiles", transform(blocks, lambda block: xxhash64("family", block))
    )


def _unresolved_bucket_groups(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Return the candidates in unresolved buckets, keyed by bucket group (`crowd`).

    Candidates with the same `side`, initially their cluster label, do not need to be compared.
    """
    tile_key = when(col("blocks") == 1, col("family")).otherwise(-1 - col("node"))
    labeled_df = members.join(
        candidates.select("node", "label", "family", tile_key.alias("met_in")), "node"
    )
    is_unresolved = (F.min("label") != F.max("label")) & (
        F.min("met_in") != F.max("met_in")
    )
    # Buckets with the same minimum `family` contain mostly the same texts, so they are compared as one group.
    buckets = labeled_df.groupBy("bucket").agg(
        is_unresolved.alias("unsettled"), F.min("family").alias("crowd")
    )
    groups = (
        members.join(materialize_lookup_table(buckets.filter("unsettled")), "bucket")
        .select("crowd", "node")
        .distinct()
    )
    return groups.join(
        candidates.selectExpr("node", "load", "label", "label AS side"), "node"
    )


def _add_block_layout(crowds: DataFrame) -> DataFrame:
    """Add each bucket group's `largest` side and block counts for it (`main_blocks`) and the rest (`stray_blocks`)."""
    crowds = materialize(crowds.select("crowd", "node", "load", "label", "side"))
    side_loads = crowds.groupBy("crowd", "side").agg(F.sum("load").alias("load"))
    layouts = side_loads.groupBy("crowd").agg(
        max_by("side", "load").alias("largest"),
        _blocks(F.sum("load") - F.max("load")).alias("stray_blocks"),
        _blocks(F.max("load")).alias("main_blocks"),
    )
    return crowds.join(
        materialize_lookup_table(layouts.filter("stray_blocks > 0")), "crowd"
    )


def _prune_comparisons(crowds: DataFrame, verifier: _Verifier) -> DataFrame:
    """Prune comparisons in multi-tile bucket groups using each text's fraction of unique content.

    For threshold t, a text with a unique fraction above 1 - t cannot match any other. Texts above
    (1 - t) / (1 + t) cannot match each other, so they can all be assigned the same `side`.
    """
    is_large = col("stray_blocks") + col("main_blocks") > 2
    fractions = verifier.own_shares(crowds.filter(is_large))
    if fractions is None:
        return crowds
    unique_fraction = coalesce(
        when(is_large, col("own") - _ROUNDING_TOLERANCE), lit(0.0)
    )
    max_distance = 1 - verifier.threshold
    side = when(unique_fraction > max_distance / (2 - max_distance), -1).otherwise(
        col("side")
    )
    return _add_block_layout(
        crowds.join(fractions, "node", "left")
        .filter(unique_fraction <= max_distance)
        .withColumn("side", side)
    )


def _crowd_tiles(crowds: DataFrame) -> DataFrame:
    """Assign tiles that pair each block outside the largest side with every other block in its bucket group."""
    is_minor = col("side") != col("largest")
    minor_blocks = col("stray_blocks")
    main_blocks = col("main_blocks")
    block = when(is_minor, pmod(xxhash64("node"), minor_blocks)).otherwise(
        minor_blocks + pmod(xxhash64("node"), main_blocks)
    )
    other_blocks = array_remove(
        sequence(
            lit(0),
            when(is_minor, minor_blocks + main_blocks).otherwise(minor_blocks) - 1,
        ),
        block,
    )
    tiles = transform(
        other_blocks,
        lambda other: xxhash64("crowd", least(block, other), greatest(block, other)),
    )
    return crowds.withColumn("tiles", tiles)


@dataclass(frozen=True)
class _Verifier:
    """Verification steps that need the candidates' full texts. Each returns None if there are no candidates."""

    texts: DataFrame
    measure: SimilarityConfig
    threshold: float

    def links(self, assignments: DataFrame) -> DataFrame | None:
        """Replicate each candidate to its `tiles` and return edges between the labels of similar texts."""
        assignments = assignments.select(
            "node", "label", "tiles", (col("load") * size("tiles")).alias("load")
        )
        texts, load = self._fetch(assignments, 8 * size("tiles"))
        if not load:
            return None
        exploded_df = texts.selectExpr("explode(tiles) AS tile", "label", "text")
        tiles = exploded_df.repartition(
            self._tasks(load, _TASK_BYTES), "tile"
        ).sortWithinPartitions("tile")
        return tiles.mapInArrow(
            self._configured(link_tiles, threshold=self.threshold), "src long, dst long"
        )

    def own_shares(self, crowds: DataFrame) -> DataFrame | None:
        """Return `(node, own)`, a lower bound on the fraction of each text found under no other label in `crowds`."""
        texts, load = self._fetch(crowds.select("node", "label", "load").distinct())
        if not load:
            return None
        num_shards = self._tasks(load, _SHARD_BYTES)
        shingles = texts.mapInArrow(
            self._configured(stake_claims, shards=num_shards),
            "shard long, claims binary",
        )
        shingles = shingles.repartition(num_shards, "shard").sortWithinPartitions(
            "shard"
        )
        fractions = shingles.mapInArrow(
            settle_claims, "node long, share double"
        ).groupBy("node")
        return materialize_lookup_table(fractions.agg(F.sum("share").alias("own")))

    def _fetch(
        self, candidates: DataFrame, variable_bytes: Column | int = 0
    ) -> tuple[DataFrame, int | None]:
        """Return the candidates joined to their texts, and their total `load` in bytes."""
        lookup = materialize_lookup_table(candidates, variable_bytes)
        return self.texts.join(lookup, "node"), lookup.agg(F.sum("load")).first()[0]

    def _tasks(self, load: int, task_bytes: int) -> int:
        parallelism = self.texts.sparkSession.sparkContext.defaultParallelism
        return max(
            math.ceil(load / task_bytes),
            min(parallelism, math.ceil(load / BLOCK_BYTES)),
        )

    def _configured(self, kernel: Callable, **settings: float) -> Callable:
        return partial(
            kernel,
            width=self.measure.shingle_words,
            weighted=self.measure.weighted,
            **settings,
        )


def _merge_connected_labels(
    candidates: DataFrame, links: DataFrame | None
) -> DataFrame:
    """Relabel each candidate with the root of its label's connected component in `links`."""
    if links is None:
        return candidates
    with GraphRun(links, 1) as run:
        if not run.measures["edges"]:
            return candidates
        roots = materialize_lookup_table(
            find_component_roots(run, run.edges).withColumnRenamed("id", "label"),
            write=run.result,
        )
    merged = candidates.join(roots, "label", "left").withColumn(
        "label", coalesce("root", "label")
    )
    return materialize(merged.drop("root"))


def _assign_class_ids(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return `(key, class_id)` for texts with at least one row that is not its cluster's representative."""
    min_ids = materialize_lookup_table(
        candidates.groupBy("label").agg(F.min("id").alias("class_id")),
        _id_bytes("class_id"),
    )
    near_duplicates = candidates.join(min_ids, "label").filter(
        ~col("id").eqNullSafe(col("class_id"))
    )
    duplicates = near_duplicates.select("key", "class_id").union(
        texts.filter("copies > 1").select("key", "id")
    )
    return duplicates.groupBy("key").agg(F.min("class_id").alias("class_id"))
