"""Sample a corpus to match target mixture weights over a tree of domains, languages and sources."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    sequence,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from edgeloom.errors import ConfigError
from edgeloom.functions.columns import field
from edgeloom.llm.frames import (
    with_derived_columns,
    with_lookup_columns,
    materialize_lookup_table,
    text_or_empty,
    uniform,
)
from edgeloom.runtime.lineage import ScratchFolder, materialize, temporary_tables


@dataclass(frozen=True)
class Level:
    """One level of the tree: a column, and the weight of each of its values relative to its siblings.

    Nulls and values missing from `weights` get the `default` weight.
    """

    column: str
    weights: Mapping[str, float] | None = None
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf
            for weight in [self.default, *(self.weights or {}).values()]
        ):
            raise ConfigError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def weight(self, value: Column) -> Column:
        """Look up the weight of `value`, falling back to `default`."""
        entries = [
            lit(item)
            for name, weight in (self.weights or {}).items()
            for item in (str(name), float(weight))
        ]
        configured_weight = (
            try_element_at(create_map(*entries), value) if entries else lit(None)
        )
        return coalesce(configured_weight, lit(float(self.default)))


def allocate_token_quotas(
    leaves_df: DataFrame,
    levels: Sequence[Level],
    budget: int | None = None,
    share: float = 1.0,
    max_epochs: float = 1.0,
) -> DataFrame:
    """Add each leaf's token `quota` to `(path, available)` rows, where `path` has one value per level.

    The root gets `budget` tokens or, if that is None, the fraction `share` of all available tokens. Each
    node splits its quota among its children by weight. A child is capped at `max_epochs` times the tokens
    in its subtree. Any excess is redistributed to its siblings, and reaches the parent's siblings only
    once all of those are capped too. Quotas are rounded to whole tokens.
    """
    path = col("path")
    weight = col("weight")
    capacity = col("capacity")
    has_positive_weight = (
        array_min(
            array(*(level.weight(path[depth]) for depth, level in enumerate(levels)))
        )
        > 0
    )
    leaves_df = leaves_df.withColumn(
        "capacity",
        when(has_positive_weight, col("available") * float(max_epochs)).otherwise(0.0),
    )
    total_budget = (
        F.sum("available") * float(share) if budget is None else lit(float(budget))
    )
    quotas_df = leaves_df.groupBy(F.slice(path, 1, 0).alias("path")).agg(
        total_budget.alias("quota")
    )

    # Water-filling: siblings saturate in order of capacity / weight. Whichever prefix is assumed saturated,
    # the quota per unit of weight left for the rest is at most the true rate, so the true rate is the maximum.
    sibling_window = Window.partitionBy("parent")
    ascending_window = sibling_window.orderBy(capacity / weight, "path")
    preceding_capacity = (
        F.sum(capacity).over(
            ascending_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - capacity
    )
    descending_window = sibling_window.orderBy((capacity / weight).desc(), desc("path"))
    remaining_weight = F.sum(weight).over(
        descending_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    for depth, level in enumerate(levels):
        nodes_df = leaves_df.groupBy(F.slice(path, 1, depth + 1).alias("path")).agg(
            F.sum(capacity).alias("capacity")
        )
        nodes_df = nodes_df.withColumns(
            {"parent": F.slice(path, 1, depth), "weight": level.weight(path[depth])}
        )
        nodes_df = nodes_df.filter(capacity > 0).join(
            quotas_df.withColumnRenamed("path", "parent"), "parent"
        )
        rates_df = nodes_df.withColumn(
            "rate", (col("quota") - preceding_capacity) / remaining_weight
        )
        quotas_df = rates_df.select(
            "path",
            least(capacity, weight * F.max("rate").over(sibling_window)).alias("quota"),
        )
    rounded_quota = coalesce(F.round("quota").cast("long"), lit(0))
    return (
        leaves_df.join(quotas_df, "path", "left")
        .withColumn("quota", rounded_quota)
        .drop("capacity")
    )


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Level],
    budget: int | None = None,
    share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    token_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per sampled document and epoch, with its `tokens`, zero-based `epoch` and sampling hash `draw`.

    `allocate_token_quotas` assigns each leaf of the tree a quota. Each epoch orders the leaf's documents
    by a new seeded `draw`, and every document that starts before the quota is reached is selected.
    Token counts come from `token_column` if set, and otherwise from whitespace-delimited words.

    To avoid sorting a whole leaf, tokens are summed per hash range and only the range in which the
    quota is reached is sorted. The documents are then joined once to a lookup table with one row per leaf.

    Null is treated as a regular value at each level. Null texts and null or negative counts contribute
    zero tokens. Rows with the same id and text share a hash, so they are kept or dropped together.
    Existing output columns are overwritten. Empty input produces empty output.
    """
    if not levels or not all(
        0 <= value < math.inf for value in (budget or 0, share, max_epochs)
    ):
        raise ConfigError(
            "a mixture needs levels, and a budget, share and max_epochs that are finite and not negative"
        )
    raw_count = (
        field(token_column)
        if token_column
        else regexp_count(text_or_empty(text_column), lit(r"\S+"))
    )
    token_count = greatest(raw_count.cast("long"), lit(0))
    path = array(*(field(level.column).cast("string") for level in levels))
    doc_hash = xxhash64(lit(seed), field(id_column), text_or_empty(text_column))

    outer_scratch = ScratchFolder(docs.sparkSession)
    with temporary_tables(docs.sparkSession):
        doc_tokens_df = materialize(
            docs.select(
                path.alias("path"),
                doc_hash.alias("identity"),
                token_count.alias("tokens"),
            )
        )
        leaves_df = doc_tokens_df.groupBy("path").agg(
            F.sum("tokens").alias("available"), count("*").alias("docs")
        )
        quotas_df = allocate_token_quotas(
            materialize(leaves_df), levels, budget, share, max_epochs
        ).filter("quota > 0")
        epoch_exprs = ["quota DIV available AS epochs", "quota % available AS rest"]
        plan_df = quotas_df.selectExpr(
            "to_json(path) AS key", *epoch_exprs, "ceil(sqrt(docs)) AS ranges"
        )
        plan_df = materialize_lookup_table(plan_df, octet_length("key"))
        cutoffs_df = _find_partial_epoch_cutoffs(
            doc_tokens_df.withColumn("key", to_json("path")).join(
                plan_df.filter("rest > 0"), "key"
            )
        )
        leaf_limits = (
            plan_df.select("key", "epochs")
            .unionByName(cutoffs_df, allowMissingColumns=True)
            .groupBy("key")
        )
        leaf_limits = leaf_limits.agg(
            F.max("epochs").alias("epochs"), F.max("last_draw").alias("last_draw")
        )
        leaf_limits = materialize_lookup_table(
            leaf_limits, octet_length("key"), outer_scratch.materialize
        )

    def build_sampling_columns(leaf: Column) -> dict[str, Column]:
        extra_epoch = when(
            xxhash64(doc_hash, leaf["epochs"]) <= leaf["last_draw"], 1
        ).otherwise(0)
        return {
            "tokens": token_count,
            "epoch": leaf["epochs"] + extra_epoch - 1,
            "draw": doc_hash,
        }

    sampled_df = with_lookup_columns(
        docs, to_json(path), leaf_limits, build_sampling_columns
    ).filter("epoch >= 0")
    epochs = explode(sequence(lit(0), col("epoch")))
    return with_derived_columns(
        sampled_df,
        epochs,
        lambda epoch: {"epoch": epoch, "draw": xxhash64("draw", epoch)},
    )


def _find_partial_epoch_cutoffs(doc_tokens_df: DataFrame) -> DataFrame:
    """Return `(key, last_draw)`: the sampling hash of the last document selected in each leaf's partial epoch."""
    sampling_hash = xxhash64("identity", "epochs")
    doc_tokens_df = doc_tokens_df.withColumns(
        {"draw": sampling_hash, "range": floor(uniform(sampling_hash) * col("ranges"))}
    )

    def find_quota_boundary(df: DataFrame, order_column: str) -> DataFrame:
        """Sum tokens by `order_column` and keep the value that exhausts each leaf's remaining quota (`rest`)."""
        totals_df = df.groupBy("key", "rest", order_column).agg(
            F.sum("tokens").alias("tokens")
        )
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("key").orderBy(order_column)
        ) - col("tokens")
        return (
            totals_df.withColumn("rest", col("rest") - preceding_tokens)
            .filter("rest > 0 AND rest <= tokens")
            .drop("tokens")
        )

    boundary_ranges_df = materialize_lookup_table(
        find_quota_boundary(doc_tokens_df, "range"), octet_length("key")
    )
    cutoffs_df = find_quota_boundary(
        doc_tokens_df.drop("rest").join(boundary_ranges_df, ["key", "range"]), "draw"
    )
    return cutoffs_df.select("key", col("draw").alias("last_draw"))
