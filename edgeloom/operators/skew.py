"""Detect hot keys that have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

from edgeloom.functions.columns import field

_BUCKETS_PER_PARTITION = 16
_MAX_BUCKETS = 1 << 16
# A bucket is hot above this multiple of the mean size, a threshold of a quarter of a shuffle partition.
_HOT_FACTOR = 4


def may_be_hot(df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Return a non-null predicate matching the hot keys of `df` and any keys in the same hash buckets.

    Eagerly counts rows in a bounded number of hash buckets, so only partial counts are shuffled.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(num_partitions * _BUCKETS_PER_PARTITION, _MAX_BUCKETS)
    bucket = pmod(xxhash64(*map(field, key_cols)), num_buckets)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = _HOT_FACTOR * sum(bucket_sizes.values()) / num_buckets
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )
