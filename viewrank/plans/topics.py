"""Topic tools: reading archives as lines, resuming at offsets, consumer lag, replays.

The topic archives are tables of message records (``key, value, topic,
partition, offset, timestamp, timestampType``); these jobs read them the way
the ranking jobs' topic sources do, and audit the consumer offset commits.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.operators import copies, offsets, sinks
from viewrank.plans.tables import (
    CONSUMER_COMMITS,
    access_records,
    behavior_records,
    read_table,
)
from viewrank.session import checkpoint_dir
from viewrank.sources import topics

BEHAVIOR_TOPIC = "shop.behavior"
ACCESS_TOPIC = "web.access"


def _archive(spark: SparkSession, tables_dir: str, archive: str) -> DataFrame:
    if archive == "behavior":
        return behavior_records(spark, tables_dir)
    if archive == "access":
        return access_records(spark, tables_dir)
    raise ValueError(f"unknown archive {archive!r}")


def behavior_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The behaviour topic as text lines with their positions (null payloads kept)."""
    return topics.record_lines(behavior_records(spark, tables_dir))


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The access-log topic as text lines with their positions (null payloads kept)."""
    return topics.record_lines(access_records(spark, tables_dir))


def live_topic_lines(spark: SparkSession, servers: str, group: str, topic: str, starting: str = "earliest") -> DataFrame:
    """A live topic's payloads as a stream of lines with positions (Kafka connector needed)."""
    return topics.record_lines(topics.topic_stream(spark, servers, topic, group, starting))


def records_with_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour payloads tagged ``<line> : <offset>``."""
    return topics.records_with_offset(behavior_records(spark, tables_dir))


def json_with_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour payloads that are JSON objects, with ``partition`` and ``offset`` added."""
    return topics.json_with_position(behavior_records(spark, tables_dir))


def records_from_offsets(
    spark: SparkSession,
    tables_dir: str,
    archive: str = "behavior",
    start: str | Mapping[int, int] = "earliest",
) -> DataFrame:
    """An archive read from ``earliest``, ``latest`` or per-partition start offsets."""
    return topics.records_from_offsets(_archive(spark, tables_dir, archive), start)


def commit_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits whose offset went back: consumer restarts from an earlier position."""
    return offsets.commit_resets(read_table(spark, tables_dir, CONSUMER_COMMITS))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and partition, how far the last commit trails the stored topic end."""
    commits = read_table(spark, tables_dir, CONSUMER_COMMITS)
    return offsets.consumer_lag(commits, behavior_records(spark, tables_dir), access_records(spark, tables_dir))


def records_after_commits(
    spark: SparkSession,
    tables_dir: str,
    group_id: str = "hot-items-job",
    topic: str = BEHAVIOR_TOPIC,
) -> DataFrame:
    """The records a restarted consumer group reads: each partition from its last commit."""
    commits = read_table(spark, tables_dir, CONSUMER_COMMITS)
    both = behavior_records(spark, tables_dir).unionByName(access_records(spark, tables_dir))
    return offsets.records_after_commits(both, commits, group_id, topic)


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of both topics stored again at a later offset, as producer retries leave them."""
    both = behavior_records(spark, tables_dir).unionByName(access_records(spark, tables_dir))
    return copies.duplicate_records(both)


def access_log_file_lines(spark: SparkSession, log_path: str) -> DataFrame:
    """An access log kept as a plain text file (or folder of files), one row per line."""
    return topics.text_lines(spark, log_path)


def backfill_topic(
    spark: SparkSession,
    tables_dir: str,
    archive: str = "behavior",
    target_topic: str = "shop.behavior.replay",
    target_dir: str | None = None,
    partitions: int = 4,
) -> DataFrame:
    """Replay an archive's stored lines into a topic as keyless records, read back.

    One record per non-null stored value, repeats kept. Without a broker the
    target topic is an archive folder (by default a new one under the
    session's checkpoint folder); ``sinks.publish_to_kafka`` writes to a live
    topic instead.
    """
    values = _archive(spark, tables_dir, archive).where(F.col("value").isNotNull()).select("value")
    if target_dir is None:
        target_dir = f"{checkpoint_dir(spark).rstrip('/')}/topics/{target_topic}-{uuid.uuid4().hex}"
    sinks.publish_to_archive(values, target_topic, target_dir, partitions)
    return topics.read_archive(spark, target_dir).select("key", "value", "topic", "partition", "offset")
