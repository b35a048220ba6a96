"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but
the last return the columns of `docs`. See the operators' docstrings for how nulls, duplicate rows
and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from edgeloom import llm
from edgeloom.functions.columns import field
from edgeloom.llm.queries import MIXTURE, packed_pieces, with_domain
from edgeloom.plans.tables import read_table
from edgeloom.runtime.lineage import materialize

# Fraction of the cleaned corpus used for training. Below 1 so that the mixture weights can rebalance it.
MIXTURE_SHARE = 0.8


def _select_operator_inputs(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns, and nest the full record in `row` so the operator cannot overwrite it."""
    return docs.select(*columns, struct(*map(field, docs.columns)).alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the `lang` column."""
    classified = llm.identify_language(
        _select_operator_inputs(docs, "text"), llm.fit_languages(docs)
    )
    return classified.filter("NOT rejected").select("row.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines common to many sources, and drop documents that contained only boilerplate."""
    inputs = _select_operator_inputs(docs, "doc_id", "source", "text").withColumn(
        "row", col("row").dropFields("text")
    )
    cleaned = llm.remove_boilerplate(inputs)
    filtered = cleaned.filter((col("lines_removed") == 0) | col("text").rlike(r"\S"))
    updated_cols = {"text": col("text"), "n_chars": length("text").cast("long")}
    return filtered.select(
        *(updated_cols.get(name, col("row")[name]).alias(name) for name in docs.columns)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return llm.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to match the target domain, language and source weights."""
    inputs = with_domain(
        _select_operator_inputs(docs, "doc_id", "text", "lang", "source")
    )
    return llm.mix_sources(inputs, MIXTURE, share=MIXTURE_SHARE).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per chunk with its tokens and position."""
    return packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the `documents` table, materializing each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
