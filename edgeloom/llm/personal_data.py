"""PII detection by weak supervision: labeling functions vote, and a classifier is trained on their votes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    element_at,
    exp,
    get,
    greatest,
    inline_outer,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from edgeloom.errors import ConfigError
from edgeloom.functions.columns import field
from edgeloom.llm.frames import let, prefix_scan, text_or_empty
from edgeloom.llm.label_model import estimate_reliabilities, train_classifier
from edgeloom.llm.span_labelers import (
    SPAN_KINDS,
    LABELERS,
    SHAPE_FEATURES,
    map_candidates,
)


@dataclass(frozen=True)
class SpanClassifier:
    """Labeler reliabilities and logistic regression weights (intercept first) for each span kind."""

    reliabilities: dict[str, dict[str, float]]
    weights: dict[str, list[float]]


def fit_span_classifier(
    docs: DataFrame, base_rate: float = 0.3, text_column: str = "text"
) -> SpanClassifier:
    """Train a PII span classifier on unlabeled texts.

    The format, gazetteer, context and boundary labelers vote on every candidate span. Spark counts
    the combinations of votes and shape features, of which there are at most 648 per kind. From these
    counts, expectation-maximization estimates each labeler's reliability, and the resulting soft labels
    train a logistic classifier. `base_rate` is the prior probability that a candidate with no votes is PII.
    A kind with no candidates, as in an empty table, falls back to the priors.
    """
    if not 0 < base_rate < 1:
        raise ConfigError(f"base_rate must be between 0 and 1, not {base_rate!r}")

    def to_feature_row(kind_index: int, candidate: Column) -> Column:
        return struct(
            lit(kind_index).alias("number"), candidate["features"].alias("features")
        )

    # inline_outer stops Spark from evaluating the array a second time to filter out empty arrays.
    candidates = docs.select(
        inline_outer(map_candidates(text_or_empty(text_column), to_feature_row))
    )
    feature_counts = candidates.groupBy("number", "features").count().collect()

    reliabilities = {}
    weights = {}
    priors = np.array(list(LABELERS.values()))
    for kind_index, kind in enumerate(SPAN_KINDS):
        kind_rows = sorted(
            [*features, count]
            for row_kind, features, count in feature_counts
            if row_kind == kind_index
        )
        matrix = np.array(kind_rows, float).reshape(
            -1, len(LABELERS) + len(SHAPE_FEATURES) + 1
        )
        features, counts = matrix[:, :-1], matrix[:, -1]
        reliability = estimate_reliabilities(
            features[:, : len(LABELERS)], counts, priors
        )
        reliabilities[kind.name] = dict(zip(LABELERS, reliability.tolist()))
        weights[kind.name] = train_classifier(
            features, counts, reliability, base_rate
        ).tolist()
    return SpanClassifier(reliabilities, weights)


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add `spans`, an array of `(kind, start, end, score, certain)` with end-exclusive code point offsets.

    Well-formed email addresses, IPv4 addresses, card numbers that pass the Luhn check and
    international phone numbers are `certain` and always reported. Other candidates, including
    local phone numbers, national IDs, secrets and names, are reported if they score at least
    `min_score`. Spans are sorted by start and then kind, and spans of different kinds may overlap.
    The full text is scanned with built-in functions, without a shuffle.

    Null or empty texts have no spans. All rows are preserved, including duplicates. An existing
    `spans` column is overwritten.
    """

    def score_candidate(kind_index: int, candidate: Column) -> Column:
        intercept, *weights = classifier.weights[SPAN_KINDS[kind_index].name]
        features = candidate["features"]
        log_odds = sum(
            (features[i] * weight for i, weight in enumerate(weights)), lit(intercept)
        )
        return struct(
            candidate["start"].alias("start"),
            lit(kind_index).alias("number"),
            candidate["end"].alias("end"),
            (1 / (1 + exp(-log_odds))).alias("score"),
            (lit(SPAN_KINDS[kind_index].certain) & (features[0] > 0)).alias("certain"),
        )

    def resolve_kind_name(span: Column) -> Column:
        kind = lit([kind.name for kind in SPAN_KINDS])[span["number"]]
        return struct(
            kind.alias("kind"),
            *(span[name].alias(name) for name in ("start", "end", "score", "certain")),
        )

    candidates = map_candidates(text_or_empty(text_column), score_candidate)
    accepted = F.filter(
        candidates, lambda span: span["certain"] | (span["score"] >= min_score)
    )
    return docs.withColumn("spans", transform(sort_array(accepted), resolve_kind_name))


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace the `spans` from `find_personal_data` with placeholders for their kind, such as `<EMAIL>`.

    Overlapping spans merge into one placeholder with the first span's kind. Span offsets still refer
    to the original text. Null texts, and texts whose `spans` is null or empty, are unchanged. All rows
    are preserved, and there is no shuffle.
    """
    text = field(text_column).cast("string")
    spans = col("spans")

    def mask_spans(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = transform(sequence(start, end - 1), lambda offset: chars[offset])
            return when(start < end, array_join(segment, "")).otherwise("")

        def render_gap_and_placeholder(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(element_at(max_ends, -1), size(chars))
        return concat(
            array_join(transform(spans, render_gap_and_placeholder), ""), suffix
        )

    # Use a character array: indexing a string scans from its start, while indexing an array is O(1).
    max_ends = prefix_scan(spans["end"], greatest)
    redacted = let(
        split(text, ""),
        lambda chars: let(max_ends, lambda ends: mask_spans(chars, ends)),
    )
    return docs.withColumn(
        text_column, when(array_size(spans) > 0, redacted).otherwise(text)
    )
