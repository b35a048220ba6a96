"""Extract the main text content from web pages."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from edgeloom.errors import ConfigError
from edgeloom.llm.frames import text_or_empty, configure_arrow_batch_size
from edgeloom.llm.kernels.tag_ratios import extract_article_text


def extract_text(
    pages: DataFrame, html_column: str = "html", smoothing: float = 1.0
) -> DataFrame:
    """Add each page's article as `text`, one block per line, and its length as `n_chars`.

    The standard library's HTML parser streams through the page, and each text block becomes a line
    with a text-to-tag ratio. Link text and text marked up as menus, ads, comments or similar is not
    counted. The ratios are smoothed with a Gaussian kernel of `smoothing` lines and split into two
    clusters. The article is the container with the most text from the high-ratio cluster, or with much
    of that text plus the headline. Short lines within it are kept. No shuffle is required.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null or
    empty pages and pages without an article yield an empty string. Malformed HTML is parsed on a
    best-effort basis. All rows are preserved, including duplicates. Existing `text` and `n_chars`
    columns are overwritten.
    """
    if not 0.1 <= smoothing <= 100:
        raise ConfigError(
            f"smoothing must be between 0.1 and 100 lines, not {smoothing!r}"
        )
    configure_arrow_batch_size(pages.sparkSession)

    @arrow_udf("string")
    def extract_article_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(page.as_py(), smoothing) for page in html],
            pa.string(),
        )

    extracted = pages.withColumn(
        "text", extract_article_udf(text_or_empty(html_column))
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))
