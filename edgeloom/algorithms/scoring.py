"""Binary classification of vertices using graph metrics as features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, greatest, least, lit, log1p

from edgeloom.runtime.lineage import materialize, run_with_metrics

# Minimal regularization to keep the coefficients finite when the classes are separable.
_PENALTY = 1e-5
# Clip log-odds to this magnitude so probabilities never saturate at exactly 0 or 1.
_MAX_LOG_ODDS = 30.0


def logistic_scores(
    vertices: DataFrame, feature_cols: Sequence[str], label: Column
) -> DataFrame:
    """Add `score`, the positive-class probability from a model trained on rows where `label` is not null.

    The model is a logistic regression on ln(1 + x) of the features, which are long-tailed counts.
    Vertices with identical features and label are aggregated into one weighted example, which greatly
    reduces the training set. If either class is missing, every vertex gets the smoothed base rate.
    """
    examples = (
        vertices.filter(label.isNotNull())
        .groupBy(*feature_cols, label.cast("double").alias("label"))
        .count()
    )
    examples, metrics = run_with_metrics(
        materialize,
        examples,
        all=F.sum("count"),
        true=F.sum(col("count") * col("label")),
    )
    num_labelled = metrics["all"] or 0
    num_positive = metrics["true"] or 0
    if not 0 < num_positive < num_labelled:
        return vertices.withColumn(
            "score", lit((num_positive + 1) / (num_labelled + 2))
        )

    features = [log1p(name) for name in feature_cols]
    training = examples.withColumn("features", array_to_vector(array(*features)))
    model = LogisticRegression(weightCol="count", regParam=_PENALTY, tol=1e-4).fit(
        training
    )
    log_odds = sum(
        (float(weight) * x for weight, x in zip(model.coefficients, features)),
        lit(model.intercept),
    )
    clipped_log_odds = least(
        greatest(log_odds, lit(-_MAX_LOG_ODDS)), lit(_MAX_LOG_ODDS)
    )
    return vertices.withColumn("score", 1 / (1 + exp(-clipped_log_odds)))
