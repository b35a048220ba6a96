"""Map keys to vertex ids, ids to store partitions, and partitions to readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, pmod, when
from pyspark.sql.types import LongType

from edgeloom.functions.property_types import is_string
from edgeloom.kernels.murmur import murmur64


def hashed_id(key: Column) -> Column:
    """Return the 64-bit id of a string key under the hash policy: MurmurHash64A of its UTF-8 bytes.

    This matches the hash that graph servers compute; none of Spark's built-in hash functions does.
    """
    return arrow_udf(murmur64, LongType())(key.cast("binary"))


def get_store_partition(
    vertex_id: Column, num_partitions: int, id_type: str = "int64"
) -> Column:
    """Return the 1-based store partition, from the unsigned id (or string id's hash) modulo `num_partitions`."""
    numeric_id = hashed_id(vertex_id) if is_string(id_type) else vertex_id
    # The unsigned value of a negative id is id + 2^64. Reduce both terms modulo `num_partitions` before adding.
    unsigned_offset = when(numeric_id < 0, 2**64 % num_partitions).otherwise(0)
    return (
        (pmod(numeric_id, lit(num_partitions)) + unsigned_offset) % num_partitions + 1
    ).cast("int")


def get_partition_reader(partition: Column, num_readers: int) -> Column:
    """Return the 1-based reader that scans a store partition. Partitions are assigned round-robin."""
    return ((partition - 1) % num_readers + 1).cast("int")


def get_reader_partitions(
    reader: int, num_readers: int, num_partitions: int
) -> list[int]:
    """Return the store partitions assigned to a reader; the inverse of `get_partition_reader`."""
    return list(range(reader, num_partitions + 1, num_readers))
