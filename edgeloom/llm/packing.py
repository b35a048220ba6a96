"""Pack documents into training sequences of several lengths."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from edgeloom.errors import ConfigError
from edgeloom.functions.columns import field
from edgeloom.llm.frames import (
    materialize_lookup_table,
    text_or_empty,
    configure_arrow_batch_size,
)
from edgeloom.llm.kernels.tiers import pack_pools
from edgeloom.llm.kernels.token_ids import load_encoders
from edgeloom.runtime.lineage import (
    ScratchFolder,
    materialize,
    run_with_metrics,
    temporary_tables,
)
from edgeloom.runtime.settings import at_least

_PIECE_COLUMNS = """start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long,
    tier long, step_id long, device long"""
# Per-document overhead added to the text size when sizing pools.
_ROW_BYTES = 128


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    tiers: Sequence[int] = (512, 1024, 2048),
    devices: int = 8,
    pool_bytes: int = 8 << 20,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack all tokens into sequences. Return one row per piece.

    Each piece has its document's `id` and `doc_tokens`, its `start` and `length` within that document, its
    `token_ids` (32-bit little-endian), and its `offset` in the sequence `sequence_id`. That sequence has
    a capacity of `tier` tokens and is assigned to `device` in training step `step_id`.

    Documents are hash-partitioned into pools of about `pool_bytes`, which are packed independently. Full
    windows of the longest tier are split off each document, and the remainder goes to the smallest tier
    that fits it. Tiers are packed by best fit, longest first, and gaps are filled from the shorter tiers.
    A piece is split only if none fits. Each pool therefore has at most one partially filled sequence.
    A step gives each of the `devices` the same number of tokens from one tier, at a similar attention cost;
    the last step of a tier in a pool may be incomplete. Sequence and step ids are unique but not consecutive.

    `tokenizer_file` is a local file in the `tokenizers` library's format. A null text is treated as empty
    and yields only `end_id`. Every row is packed regardless of its id, including duplicates. Other
    columns are ignored. Empty input produces empty output.
    """
    tiers = sorted({at_least("a tier", size, 1) for size in tiers})
    if not tiers or any(tiers[-1] % size for size in tiers):
        raise ConfigError(
            f"there must be tiers, and each must divide the longest, not {tiers}"
        )
    at_least("end_id", end_id, 0)
    at_least("devices", devices, 1)
    at_least("pool_bytes", pool_bytes, 1)
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_encoders = docs.sparkSession.sparkContext.broadcast(
        load_encoders(tokenizer_file)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pack_pools(batches, broadcast_encoders.value, end_id, tiers, devices)

    texts_df = docs.select(
        field(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    schema = StructType(
        [
            StructField("id", texts_df.schema["id"].dataType),
            *StructType.fromDDL(_PIECE_COLUMNS),
        ]
    )
    return _assign_pools(texts_df, pool_bytes, seed).mapInArrow(pack_partition, schema)


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Concatenate pieces into `(sequence_id, tier, step_id, device, token_ids, lengths)` rows, with one length per piece."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "token_ids"))
    ).alias("parts")
    sequences_df = pieces_df.groupBy("sequence_id", "tier", "step_id", "device").agg(
        sorted_pieces
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences_df.withColumns(
        {"token_ids": token_ids, "lengths": col("parts.length")}
    ).drop("parts")


def _assign_pools(texts_df: DataFrame, pool_bytes: int, seed: int) -> DataFrame:
    """Return `(pool, id, text)`, sorted within partitions so that packing is deterministic across task retries."""
    texts_df = texts_df.withColumn("draw", xxhash64(lit(seed), "id", "text"))
    size_bytes = F.sum(octet_length("text") + _ROW_BYTES).alias("load")
    key_sizes_df = texts_df.groupBy("draw").agg(size_bytes, count("*").alias("rows"))
    outer_scratch = ScratchFolder(texts_df.sparkSession)
    with temporary_tables(texts_df.sparkSession):
        key_sizes_df, metrics = run_with_metrics(
            materialize, key_sizes_df, load=F.sum("load")
        )
        skewed_keys_df = key_sizes_df.filter(
            (col("rows") > 1) & (col("load") > pool_bytes / 8)
        )
        skewed_keys_df = materialize_lookup_table(
            skewed_keys_df, write=outer_scratch.materialize
        )
    num_pools = max(1, math.ceil((metrics["load"] or 0) / pool_bytes))
    if not skewed_keys_df.isEmpty():
        # Salt heavily duplicated rows to avoid pool skew. Materialize them so that the salts are stable across retries.
        salted_df = texts_df.join(skewed_keys_df, "draw", "left_semi").withColumn(
            "draw", xxhash64(monotonically_increasing_id())
        )
        texts_df = texts_df.join(skewed_keys_df, "draw", "left_anti").unionByName(
            outer_scratch.materialize(salted_df)
        )
    pooled_df = texts_df.select(
        pmod("draw", num_pools).alias("pool"), "draw", "id", "text"
    ).repartition(num_pools, "pool")
    return pooled_df.sortWithinPartitions("pool", "draw", "id").drop("draw")
