"""Convert string keys to integer ids by hashing them or assigning persistent surrogate ids."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from edgeloom.errors import ConcurrentWriteError
from edgeloom.functions.keys import hashed_id
from edgeloom.operators.numbering import number_rows
from edgeloom.store.graph import GraphStore


def resolve_ids(
    store: GraphStore, df: DataFrame, policies: Mapping[str, str]
) -> DataFrame:
    """Replace each key column in `policies` with integer ids according to its policy (hash or uuid)."""
    uuid_columns = [name for name, policy in policies.items() if policy == "uuid"]
    if uuid_columns:
        id_mapping = assign_ids(
            store, df.select(explode(array(*uuid_columns)).alias("vid"))
        )
        for name in uuid_columns:
            df = (
                df.join(id_mapping.toDF(name, "_id"), name)
                .withColumn(name, col("_id"))
                .drop("_id")
            )
    hashed_columns = {
        name: hashed_id(col(name))
        for name, policy in policies.items()
        if policy == "hash"
    }
    return df.withColumns(hashed_columns) if hashed_columns else df


def assign_ids(store: GraphStore, keys: DataFrame) -> DataFrame:
    """Assign an id to each new key in `vid` and return the graph's full `(vid, generated_id)` mapping.

    New ids continue from the current maximum, so they never collide, and are committed before
    any row references them. The assignment is retried on a concurrent write conflict.
    """
    while True:
        id_table = store.generated_ids()
        existing_ids = id_table.read()
        new_ids, new_count = number_rows(
            keys.distinct().join(existing_ids, "vid", "left_anti"),
            ["vid"],
            "generated_id",
        )
        if not new_count:
            return existing_ids
        next_id = (
            existing_ids.agg(F.max("generated_id")).first()[0] + 1
            if id_table.version
            else 1
        )
        try:
            id_table.upsert(
                new_ids.withColumn("generated_id", col("generated_id") + next_id)
            )
        except ConcurrentWriteError:
            continue
        return id_table.read()
