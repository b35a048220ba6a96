"""Streaming sources for JSON messages from a broker and for files arriving in a directory.

All message sources return the same columns: `topic`, `shard` and `msg_offset`, which uniquely identify
a message, `published_at`, the raw `payload`, and the payload's declared `fields` as strings. They
require exactly one of `topic`, `topics` (a list) or `topic_pattern`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from edgeloom.errors import ConfigError
from edgeloom.functions.conversions import is_full_match
from edgeloom.functions.json_records import decode_json

MESSAGE_SCHEMA = "topic string, shard int, msg_offset bigint, published_at timestamp_ntz, payload string"
MESSAGE_IDENTITY = ("topic", "shard", "msg_offset")
MESSAGE_ORDER = ("published_at", *MESSAGE_IDENTITY)

Options = Mapping[str, Any] | None


def _topic_names(
    topic: str | None, topics: Sequence[str] | None, topic_pattern: str | None
) -> list[str] | None:
    """Return the configured topic names, or None when subscribing by pattern."""
    if sum(map(bool, (topic, topics, topic_pattern))) != 1:
        raise ConfigError(
            "a message source needs exactly one of topic, topics and topic_pattern"
        )
    if topics:
        return topics.split(",") if isinstance(topics, str) else list(topics)
    return [topic] if topic else None


def decode_kafka_messages(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Decode records that have the schema of Spark's Kafka source."""
    exprs = [
        "topic",
        "partition AS shard",
        "offset AS msg_offset",
        "timestamp AS published_at",
    ]
    return decode_json(
        df.selectExpr(*exprs, "CAST(value AS STRING) AS payload"), "payload", fields
    )


def decode_pulsar_messages(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Decode records that have the Pulsar connector's schema, where each partition is a separate topic."""
    exprs = [
        "__topic AS topic",
        "0 AS shard",
        "hex(__messageId) AS msg_offset",
        "__publishTime AS published_at",
    ]
    return decode_json(
        df.selectExpr(*exprs, "CAST(value AS STRING) AS payload"), "payload", fields
    )


def read_kafka(
    spark: SparkSession,
    servers: str,
    fields: Sequence[str],
    topic: str | None = None,
    topics: Sequence[str] | None = None,
    topic_pattern: str | None = None,
    options: Options = None,
) -> DataFrame:
    """Stream Kafka messages from the earliest offsets. Requires Spark's Kafka connector on the classpath."""
    topic_names = _topic_names(topic, topics, topic_pattern)
    subscription = (
        {"subscribe": ",".join(topic_names)}
        if topic_names
        else {"subscribePattern": topic_pattern}
    )
    settings = {
        "kafka.bootstrap.servers": servers,
        "startingOffsets": "earliest",
        **subscription,
        **(options or {}),
    }
    return decode_kafka_messages(
        spark.readStream.load(format="kafka", **settings), fields
    )


def read_pulsar(
    spark: SparkSession,
    service_url: str,
    admin_url: str,
    fields: Sequence[str],
    topic: str | None = None,
    topics: Sequence[str] | None = None,
    topic_pattern: str | None = None,
    options: Options = None,
) -> DataFrame:
    """Stream Pulsar messages from the earliest offsets. Requires the Pulsar Spark connector on the classpath."""
    topic_names = _topic_names(topic, topics, topic_pattern)
    subscription = (
        {"topics": ",".join(topic_names)}
        if topic_names
        else {"topicsPattern": topic_pattern}
    )
    urls = {"service.url": service_url, "admin.url": admin_url}
    settings = {
        **urls,
        "startingOffsets": "earliest",
        **subscription,
        **(options or {}),
    }
    return decode_pulsar_messages(
        spark.readStream.load(format="pulsar", **settings), fields
    )


def read_message_files(
    spark: SparkSession,
    path: str,
    fields: Sequence[str],
    topic: str | None = None,
    topics: Sequence[str] | None = None,
    topic_pattern: str | None = None,
    options: Options = None,
) -> DataFrame:
    """Stream broker messages archived to a directory as Parquet files with `MESSAGE_SCHEMA`."""
    topic_names = _topic_names(topic, topics, topic_pattern)
    topic_filter = (
        col("topic").isin(topic_names)
        if topic_names
        else is_full_match(col("topic"), topic_pattern)
    )
    messages_df = read_file_stream(spark, path, MESSAGE_SCHEMA, options=options)
    return decode_json(messages_df.filter(topic_filter), "payload", fields)


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    format: str = "parquet",
    options: Options = None,
) -> DataFrame:
    """Stream records from existing and newly arriving files in a directory."""
    return spark.readStream.load(path, format, schema, **(options or {}))
