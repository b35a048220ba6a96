"""Language identification using character n-gram language models."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    arrow_udf,
    broadcast,
    col,
    exp,
    floor,
    greatest,
    length,
    lit,
    log2,
    percentile_approx,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from edgeloom.errors import ConfigError
from edgeloom.functions.columns import field
from edgeloom.llm.frames import (
    with_derived_columns,
    text_or_empty,
    uniform,
    configure_arrow_batch_size,
)
from edgeloom.llm.kernels.kneser_ney import (
    Model,
    count_grams,
    compute_cross_entropies,
    estimate_model,
)
from edgeloom.runtime.lineage import materialize, temporary_tables
from edgeloom.runtime.settings import at_least

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# The sample is split into this many folds, one of which is held out to calibrate the rejection thresholds.
_CALIBRATION_FOLDS = 5
# The cross-entropy of n symbols may exceed the threshold by this many bits divided by sqrt(n).
_NOISE_BITS = 6.0
# Minimum assumed cross-entropy gap, in bits per symbol, between an unknown language and a model's own.
_MIN_GAP = 2.0
# The log-odds of being in a known language, for a text with that language's median cross-entropy.
_TYPICAL_LOG_ODDS = 8.0
_NO_LIMIT = 1e9


@dataclass(frozen=True)
class LanguageModels:
    """The model, median held-out cross-entropy and rejection threshold of each language."""

    languages: list[str]
    models: list[Model]
    typical_bits: list[float]
    limit_bits: list[float]


def fit_languages(
    labelled_df: DataFrame,
    order: int = 5,
    sample_chars: int = 16_000_000,
    false_rejections: float = 0.002,
    language_column: str = "lang",
    text_column: str = "text",
) -> LanguageModels:
    """Fit an interpolated Kneser-Ney character n-gram model and a rejection threshold for each language.

    Training uses a sample of whole, distinct texts totalling about `sample_chars` characters, split
    evenly across languages with at least one text each. This bounds the data that is collected and
    later broadcast. Rows with a null label or no letters are ignored.

    Thresholds are calibrated on a held-out fifth of the sample. Each is the midpoint between a language's
    cross-entropy under its own model and under the best other model, raised if the false rejection
    rate would exceed `false_rejections`. A language with no held-out text rejects nothing.
    """
    at_least("order", order, 2)
    at_least("sample_chars", sample_chars, 1)
    if not 0 <= false_rejections < 1:
        raise ConfigError(
            f"false_rejections must be at least 0 and below 1, not {false_rejections!r}"
        )
    texts_df = labelled_df.select(
        field(language_column).cast("string").alias("language"),
        text_or_empty(text_column).alias("text"),
    )
    texts_df = texts_df.filter(
        col("language").isNotNull() & col("text").rlike(r"\p{L}")
    )
    with temporary_tables(labelled_df.sparkSession):
        languages, sample_df = _sample_texts(texts_df, sample_chars)
        if not languages:
            return LanguageModels([], [], [], [])
        splits_df = sample_df.select(
            (2 * col("number") + col("held_out").cast("int")).alias("part"), "text"
        )
        partial_counts_df = splits_df.mapInArrow(
            partial(count_grams, order=order), "part int, gram binary, count long"
        )
        ngram_counts = (
            partial_counts_df.groupBy("part", "gram")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )

        def fit_model(*split_ids: int) -> Model:
            split_counts = ngram_counts.filter(pc.field("part").isin(split_ids))
            return estimate_model(
                split_counts["gram"].to_numpy(), split_counts["count"].to_numpy(), order
            )

        lang_indices = range(len(languages))
        calibration = _calibrate(
            sample_df.filter("held_out"),
            [fit_model(2 * index) for index in lang_indices],
            false_rejections,
        )
    return LanguageModels(
        languages,
        [fit_model(2 * index, 2 * index + 1) for index in lang_indices],
        *calibration,
    )


def identify_language(
    docs: DataFrame, language_models: LanguageModels, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, its `cross_entropy` in bits per symbol, and `rejected`.

    The prediction is the language with the lowest cross-entropy over the whole text, with ties broken
    alphabetically. A text is rejected if it exceeds that language's threshold, with a wider margin for
    shorter texts. The score is the language's normalised likelihood times the calibrated probability
    that the text is in any known language. No shuffle is required.

    A text that is null or has no letters is labelled `und`, scored 0 and rejected, as is every text if no
    language was fitted. All rows are kept, including duplicates. Existing output columns are overwritten.
    """
    defaults = {
        "lang_pred": lit(UNDETERMINED),
        "score": lit(0.0),
        "cross_entropy": lit(None).cast("double"),
    }
    defaults["rejected"] = lit(True)
    if not language_models.languages:
        return docs.withColumns(defaults)

    def build_prediction_columns(entropies: Column) -> dict[str, Column]:
        num_symbols = entropies["symbols"]
        min_bits = array_min(entropies["bits"])
        best_index = (array_position(entropies["bits"], min_bits) - 1).cast("int")
        median_bits = lit(language_models.typical_bits)[best_index]
        threshold = lit(language_models.limit_bits)[best_index]
        relative_margin = (threshold + _noise_margin(num_symbols) - min_bits) / (
            threshold - median_bits
        )
        likelihood_ratio_sum = aggregate(
            entropies["bits"],
            lit(0.0),
            lambda acc, bits: acc + F.pow(2, num_symbols * (min_bits - bits)),
        )
        score = (
            1 / likelihood_ratio_sum / (1 + exp(-_TYPICAL_LOG_ODDS * relative_margin))
        )
        prediction = {
            "lang_pred": lit(language_models.languages)[best_index],
            "score": score,
            "cross_entropy": min_bits,
        }
        prediction["rejected"] = relative_margin < 0
        return {
            name: when(num_symbols > 0, value).otherwise(defaults[name])
            for name, value in prediction.items()
        }

    return with_derived_columns(
        docs,
        _score_cross_entropy(
            docs.sparkSession, language_models.models, text_or_empty(text_column)
        ),
        build_prediction_columns,
    )


def _noise_margin(num_symbols: Column) -> Column:
    return _NOISE_BITS / sqrt(greatest(num_symbols, lit(1)))


def _score_cross_entropy(
    spark: SparkSession, models: list[Model], text: Column
) -> Column:
    configure_arrow_batch_size(spark)
    broadcast_models = spark.sparkContext.broadcast(models)

    @arrow_udf("symbols long, bits array<double>")
    def cross_entropy_udf(texts: pa.Array) -> pa.Array:
        return compute_cross_entropies(texts, broadcast_models.value)

    # Mark the UDF nondeterministic so that Spark does not evaluate it twice when filtering on the result.
    return cross_entropy_udf.asNondeterministic()(text)


def _sample_texts(
    texts_df: DataFrame, sample_chars: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and a stratified sample of their texts as `(number, held_out, text)`."""
    # Each hash bucket holds 4% more texts than the previous one, so a few hundred buckets cover any corpus.
    bucket = floor(16 * log2(1 - uniform(col("draw")))).alias("level")
    texts_df = texts_df.withColumn("draw", xxhash64("text"))
    lengths_df = texts_df.select(
        "language", "draw", length("text").alias("chars")
    ).distinct()
    buckets_df = materialize(
        lengths_df.groupBy("language", bucket).agg(F.sum("chars").alias("chars"))
    )
    languages = sorted(
        row[0]
        for row in buckets_df.select("language").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ConfigError(f"the labels name more than {MAX_LANGUAGES} languages")

    cumulative_chars = F.sum("chars").over(
        Window.partitionBy("language").orderBy("level")
    )
    flagged_df = buckets_df.withColumn(
        "fits",
        (cumulative_chars * len(languages) <= sample_chars)
        | (cumulative_chars == col("chars")),
    )
    cutoffs_df = (
        flagged_df.filter("fits")
        .groupBy("language")
        .agg(F.max("level").alias("cutoff"))
    )
    lang_index = (
        array_position(lit(languages).cast("array<string>"), col("language")).cast(
            "int"
        )
        - 1
    )
    is_held_out = pmod("draw", _CALIBRATION_FOLDS) == 0
    sample_df = texts_df.join(broadcast(cutoffs_df), "language").filter(
        bucket <= col("cutoff")
    )
    return languages, materialize(
        sample_df.select(
            lang_index.alias("number"), is_held_out.alias("held_out"), "text"
        ).distinct()
    )


def _calibrate(
    held_out_df: DataFrame, models: list[Model], false_rejections: float
) -> tuple[list[float], list[float]]:
    """Compute each language's median cross-entropy and rejection threshold from held-out texts."""
    scored_df = held_out_df.select(
        "number",
        _score_cross_entropy(held_out_df.sparkSession, models, col("text")).alias(
            "costs"
        ),
    )
    true_lang_bits = col("costs.bits")[col("number")]
    best_other_bits = array_min(
        F.filter("costs.bits", lambda _, index: index != col("number"))
    )
    rejection_quantile = percentile_approx(
        true_lang_bits - _noise_margin(col("costs.symbols")), 1 - false_rejections
    )
    medians = (
        percentile_approx(bits, 0.5) for bits in (true_lang_bits, best_other_bits)
    )
    stats_df = scored_df.groupBy("number").agg(*medians, rejection_quantile)
    typical_bits = [0.0] * len(models)
    limit_bits = [_NO_LIMIT] * len(models)
    for lang_index, median_bits, other_median_bits, min_threshold in stats_df.collect():
        gap = max(
            (
                median_bits
                if other_median_bits is None
                else other_median_bits - median_bits
            ),
            _MIN_GAP,
        )
        typical_bits[lang_index], limit_bits[lang_index] = median_bits, max(
            median_bits + gap / 2, min_threshold
        )
    return typical_bits, limit_bits
