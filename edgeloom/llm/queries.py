"""Predefined corpus jobs over three tables, with equivalent reference SQL where possible.

documents    doc_id, text, lang, source, n_chars
pages        page_id, url, html
embeddings   vec_id, embedding
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from edgeloom.llm.boilerplate import remove_boilerplate
from edgeloom.llm.extraction import extract_text
from edgeloom.llm.language import fit_languages, identify_language
from edgeloom.llm.mixing import Level, mix_sources
from edgeloom.llm.near_duplicates import near_duplicate_classes
from edgeloom.llm.packing import pack_documents
from edgeloom.llm.personal_data import find_personal_data, fit_span_classifier
from edgeloom.llm.search import is_finite_vector, top_k
from edgeloom.llm.url_filter import judge_urls
from edgeloom.plans.tables import read_table
from edgeloom.runtime.session import create_local_dataframe

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

# Curated sources by domain. All other sources map to `web`.
CURATED_SOURCES = {
    "reference": ["src12", "src13", "src14", "src15", "src16"],
    "books": ["src17", "src18", "src19"],
}
MIXTURE = [
    Level("domain", {"web": 0.6, "reference": 0.25, "books": 0.15}),
    Level("lang", {"en": 0.5, "de": 0.175, "fr": 0.175, "es": 0.15}, default=0.05),
    Level("source"),
]

TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th embedding by inner product, with vectors quantized to 1/256."""
    valid_df = read_table(spark, tables_dir, "embeddings").filter(
        is_finite_vector(col("embedding"))
    )
    quantized = transform("embedding", lambda value: floor(256 * value.cast("double")))
    vectors = valid_df.select(col("vec_id").cast("long"), quantized.alias("embedding"))
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5).withColumnRenamed(
        "id", "vec_id"
    )


NEAREST_EMBEDDINGS_SQL = """
WITH components AS MATERIALIZED (
  SELECT vec_id, generate_subscripts(embedding, 1) AS axis, floor(256 * unnest(embedding)::DOUBLE) AS steps
  FROM embeddings WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
  SELECT q.vec_id AS query_id, c.vec_id, sum(q.steps * c.steps)::BIGINT AS score
  FROM components q JOIN components c USING (axis) WHERE q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_text(read_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate each page's URL against `URL_RULES`. URLs that match no rule are allowed."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts = judge_urls(read_table(spark, tables_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}), places AS (
  SELECT row_number() OVER () AS row_no, page_id,
    translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM places p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(r.host || r.path) DESC) = 1
"""


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the representative to keep."""
    clusters = near_duplicate_classes(read_table(spark, tables_dir, "documents"))
    return clusters.select(
        "doc_id", "class_id", col("doc_id").eqNullSafe(col("class_id")).alias("keep")
    )


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, excluding the quarter of documents marked `held_out` from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out)
    predictions = identify_language(docs, fit_languages(docs.filter("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def texts_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    cleaned = remove_boilerplate(read_table(spark, tables_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "source",
        "text",
        length("text").cast("long").alias("n_chars"),
        "lines_removed",
    )


TEXTS_WITHOUT_BOILERPLATE_SQL = """
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM documents), lines AS (
  SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13) || chr(160)) AS content
  FROM (SELECT row_no, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM docs))
), common AS (
  SELECT content, true AS removed FROM (SELECT DISTINCT content, source FROM lines WHERE content <> '')
  GROUP BY content HAVING count(*) >= 10
), cleaned AS (
  SELECT row_no, count(removed) AS lines_removed,
    coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (removed IS NULL), '') AS text
  FROM lines LEFT JOIN common USING (content) GROUP BY row_no
)
SELECT doc_id, source, c.text, length(c.text) AS n_chars, coalesce(lines_removed, 0) AS lines_removed
FROM docs LEFT JOIN cleaned c USING (row_no)
"""


def with_domain(docs: DataFrame) -> DataFrame:
    """Add the `domain` that each document's source belongs to."""
    domain_cases = [
        when(col("source").isin(sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    ]
    return docs.withColumn("domain", coalesce(*domain_cases, lit("web")))


def training_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample as many words as the corpus contains, weighted by `MIXTURE`, using each document at most twice."""
    mixed = mix_sources(
        with_domain(read_table(spark, tables_dir, "documents")), MIXTURE, max_epochs=2
    )
    return mixed.select(
        "doc_id", "domain", "lang", "source", "epoch", "draw", "tokens", "text"
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of 512, 1024 and 2048 tokens, and add a checksum of each chunk's token IDs.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    chunks = pack_documents(docs, tokenizer_file, END_OF_DOCUMENT)
    layout_columns = ["sequence_id", "offset", "tier", "step_id", "device"]
    checksum = "crc32(token_ids) AS ids_crc32"
    return chunks.selectExpr(
        "id AS doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        *layout_columns,
        "token_ids",
    )


def packing_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packed_pieces(read_table(spark, tables_dir, "documents")).drop("token_ids")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's serialized PII spans, plus per-kind counts and a digest of the `certain` spans."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    def count_certain_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, tables_dir, "documents")
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(docs, fit_span_classifier(docs)).select(
        "doc_id",
        *map(count_certain_spans, ("email", "ip", "card", "phone")),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )
