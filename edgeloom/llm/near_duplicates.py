"""Detect and remove near duplicates by weighted Jaccard similarity, using BagMinHash signatures."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, struct, xxhash64

from edgeloom.functions.columns import field
from edgeloom.llm.frames import materialize_lookup_table, text_or_empty
from edgeloom.llm.kernels.bag_minhash import bag_minhash
from edgeloom.llm.similarity import SimilarityConfig, with_classes


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_slots: int = 6,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `class_id`, the smallest id in each document's connected component of near duplicates.

    Each text is represented as a multiset of lower-cased word shingles, so a passage repeated ten times
    differs from a single occurrence. Two texts are near duplicates if their weighted Jaccard similarity
    (sum of minimum counts over sum of maximum counts) is at least `threshold`. BagMinHash LSH generates
    candidate pairs, and every edge is verified on the full texts. The default bands miss one in 17,000
    pairs at similarity 0.8, and practically none above.

    A text with fewer than `shingle_words` words is a single shingle, so null, empty and blank texts
    form one class. Every row is kept and compared by its text, even if its id is null or duplicated.
    A class with only null ids has a null `class_id`. An existing `class_id` column is overwritten.
    """
    config = SimilarityConfig(bag_minhash, True, shingle_words, bands, band_slots, seed)
    return with_classes(docs, config, threshold, id_column, text_column)


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **settings: Any,
) -> DataFrame:
    """Keep exactly one row per class from `near_duplicate_classes`, preserving all columns.

    The row with the smallest id is kept, with nulls last. Ties on both id and text are broken arbitrarily.
    """
    doc_id = field(id_column)
    text = text_or_empty(text_column)
    sort_key = struct(
        doc_id.isNull().alias("last"), doc_id.alias("id"), xxhash64(text).alias("tie")
    )
    keyed_df = docs.select(
        sort_key.alias("rank"),
        struct(*map(field, docs.columns)).alias("row"),
        text.alias("text"),
    )
    classes_df = near_duplicate_classes(keyed_df, id_column="rank", **settings)
    canonical_df = classes_df.filter(col("rank") == col("class_id")).select(
        "rank", "row"
    )

    # Limit the deduplication shuffle to rows with duplicate keys.
    duplicate_keys_df = keyed_df.groupBy("rank").count().filter("count > 1")
    duplicate_keys_df = materialize_lookup_table(
        duplicate_keys_df, octet_length(col("rank").cast("string"))
    )
    if not duplicate_keys_df.isEmpty():
        deduplicated_df = canonical_df.join(
            duplicate_keys_df, "rank", "left_semi"
        ).dropDuplicates(["rank"])
        canonical_df = canonical_df.join(
            duplicate_keys_df, "rank", "left_anti"
        ).unionByName(deduplicated_df)
    return canonical_df.select("row.*")
