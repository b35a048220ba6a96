"""Exact nearest-neighbor search over embeddings."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, IntegralType, LongType, StructType

from edgeloom.functions.columns import field
from edgeloom.llm.kernels.branch_and_bound import search_tiles
from edgeloom.runtime.settings import at_least, find_column, validate_choice

METRICS = ("inner_product", "squared_distance")


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite numbers."""
    all_finite = forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    return coalesce(all_finite, lit(False))


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    metric: str = "inner_product",
    skip_own: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 8192,
    block_dimensions: int = 16,
) -> DataFrame:
    """Return the `k` nearest corpus rows for each query as `(query_id, rank, id, score)`, ranked from 1.

    Rows are ranked by descending `inner_product` or ascending `squared_distance`, with ties broken by
    ascending ID. Integer vectors produce exact integer scores, which must fit in 64 bits. `skip_own`
    excludes corpus rows with the same ID as the query.

    Both inputs are hash-partitioned into blocks of about `block_rows` rows, and each tile pairs one query
    block with one corpus block. Scores are accumulated `block_dimensions` dimensions at a time, pruning
    candidates whose remaining dimensions cannot put them in the top `k`. Nothing is broadcast or collected.

    Rows with a null ID, a null vector or a null or non-finite component are dropped. Shorter vectors
    are zero-padded. Rows are deduplicated, and queries with the same ID share one ranking.
    Other columns are ignored. If either input is empty, so is the result.
    """
    for name, value in {
        "k": k,
        "block_rows": block_rows,
        "block_dimensions": block_dimensions,
    }.items():
        at_least(name, value, 1)
    euclidean = validate_choice("metric", metric, METRICS) == "squared_distance"
    vector_types = [
        find_column("the input", df.schema, vector_column).dataType
        for df in (queries, corpus)
    ]
    dtype = (
        LongType()
        if all(isinstance(t.elementType, IntegralType) for t in vector_types)
        else DoubleType()
    )
    query_blocks, corpus_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, corpus)
    )

    def hash_to_block(num_blocks: int) -> Column:
        return pmod(xxhash64("id", "vector"), num_blocks)

    def replicate(df: DataFrame, is_query: bool, tile_ids: Column) -> DataFrame:
        rows = df.select(
            field(id_column).alias("id"),
            field(vector_column).cast(ArrayType(dtype)).alias("vector"),
        )
        valid_df = rows.filter(
            col("id").isNotNull() & is_finite_vector(col("vector"))
        ).distinct()
        return valid_df.select(
            explode(tile_ids).alias("tile"),
            lit(is_query).alias("is_query"),
            "id",
            "vector",
        )

    num_tiles = query_blocks * corpus_blocks
    first_tile = hash_to_block(query_blocks) * corpus_blocks
    query_df = replicate(
        queries, True, sequence(first_tile, first_tile + corpus_blocks - 1)
    )
    corpus_df = replicate(
        corpus,
        False,
        sequence(hash_to_block(corpus_blocks), lit(num_tiles - 1), lit(corpus_blocks)),
    )
    tiles = query_df.unionByName(corpus_df).repartition(
        max(query_blocks, corpus_blocks), "tile"
    )

    id_type = tiles.schema["id"].dataType
    search = partial(
        search_tiles,
        k=k,
        euclidean=euclidean,
        skip_own=skip_own,
        block_dimensions=block_dimensions,
    )
    schema = (
        StructType().add("query_id", id_type).add("id", id_type).add("score", dtype)
    )
    hits = tiles.sortWithinPartitions("tile").mapInArrow(search, schema)
    window = Window.partitionBy("query_id").orderBy(
        asc("score") if euclidean else desc("score"), "id"
    )
    return hits.select(
        "query_id", row_number().over(window).alias("rank"), "id", "score"
    ).filter(col("rank") <= k)
