"""Remove boilerplate lines that appear on many distinct sites."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from edgeloom.errors import ConfigError
from edgeloom.functions.columns import field
from edgeloom.llm.frames import (
    with_lookup_columns,
    let,
    materialize_lookup_table,
    text_or_empty,
)
from edgeloom.runtime.lineage import ScratchFolder, materialize, temporary_tables
from edgeloom.runtime.settings import at_least

# An estimate is trusted only if it is this many standard errors away from the threshold.
_CONFIDENCE_SIGMAS = 6
_TRIM_CHARS = " \t\r\f\v\xa0"


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def find_frequent_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return `(line, sites, exact)` for lines on at least `min_sites` sites, given `(line, site)` occurrences.

    Each task builds a HyperLogLog sketch of 2^`sketch_bits` registers per line, and the aggregation
    merges them, so a line on a million sites costs one small sketch per task. Exact distinct counts
    are computed only for lines whose estimate is within the error margin of the threshold.
    """
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites")
    margin = math.ceil(
        _CONFIDENCE_SIGMAS * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    )
    candidates = materialize(
        occurrences.groupBy("line")
        .agg(estimate)
        .filter(col("sites") >= min_sites - margin)
    )
    is_confident = col("sites") > min_sites + margin
    borderline = occurrences.join(
        materialize_lookup_table(candidates.filter(~is_confident).select("line")),
        "line",
        "left_semi",
    )
    exact_counts = (
        borderline.groupBy("line")
        .agg(count_distinct("site").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    return (
        candidates.filter(is_confident)
        .withColumn("exact", lit(False))
        .union(exact_counts.withColumn("exact", lit(True)))
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    sketch_bits: int = 10,
    site_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that occur on at least `min_sites` sites from each document, and add `lines_removed`.

    Lines are split on line feeds and compared by hash after trimming whitespace. Blank lines are
    always kept, and repeats within one site count only once. Only hashes are shuffled to detect
    boilerplate; the documents are then joined once with the line numbers to remove.

    Null text stays null, and a document with all lines removed becomes an empty string. Null sites
    count as a single site. All rows are preserved, regardless of id or duplicates. An existing
    `lines_removed` column is overwritten.
    """
    at_least("min_sites", min_sites, 2)
    if not 7 <= sketch_bits <= 21:
        raise ConfigError(f"sketch_bits must be between 7 and 21, not {sketch_bits!r}")
    text = field(text_column).cast("string")
    # Include the id in the join key to avoid skew from duplicate texts.
    join_key = struct(
        xxhash64(field(id_column)).alias("id"),
        xxhash64(text_or_empty(text_column)).alias("text"),
    )
    keyed_docs = docs.select(
        join_key.alias("key"),
        xxhash64(field(site_column)).alias("site"),
        _split_lines(text).alias("lines"),
    )
    trimmed = btrim("content", lit(_TRIM_CHARS))
    nonblank_lines = keyed_docs.select(
        "key", "site", posexplode("lines").alias("number", "content")
    ).filter(trimmed != "")

    result_scratch = ScratchFolder(docs.sparkSession)
    with temporary_tables(docs.sparkSession):
        occurrences = materialize(
            nonblank_lines.select(
                "key", "site", "number", xxhash64(trimmed).alias("line")
            )
        )
        frequent_lines = materialize_lookup_table(
            find_frequent_lines(occurrences, min_sites, sketch_bits)
        )
        removals = (
            occurrences.join(frequent_lines, "line", "left_semi")
            .groupBy("key")
            .agg(collect_set("number").alias("numbers"))
        )
        removals = materialize_lookup_table(
            removals, 4 * size("numbers") + 32, result_scratch.materialize
        )

    def build_output_columns(matched: Column) -> dict[str, Column]:
        def join_retained_lines(lines: Column) -> Column:
            retained_indices = array_except(
                sequence(lit(0), size(lines) - 1), matched["numbers"]
            )
            return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

        cleaned = when(matched.isNull(), text).otherwise(
            let(_split_lines(text), join_retained_lines)
        )
        return {
            text_column: cleaned,
            "lines_removed": coalesce(array_size(matched["numbers"]), lit(0)),
        }

    return with_lookup_columns(docs, join_key, removals, build_output_columns)
