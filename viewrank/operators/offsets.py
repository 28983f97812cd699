"""Consumer offsets: restarts, lag, and where to resume reading an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP_KEY = ["group_id", "topic", "partition"]


def commit_resets(commits: DataFrame) -> DataFrame:
    """Commits whose offset went back compared with the group's previous commit
    in the same partition (ordered by commit time, then commit id)."""
    w = Window.partitionBy(*GROUP_KEY).orderBy("committed_at", "commit_id")
    with_prev = commits.withColumn("previous_offset", F.lag("committed_offset").over(w))
    return with_prev.where(F.col("committed_offset") < F.col("previous_offset")).select(
        "commit_id", *GROUP_KEY, "committed_at", "committed_offset", "previous_offset"
    )


def last_commits(commits: DataFrame) -> DataFrame:
    """Per group, topic and partition, the latest commit (ties by larger commit id).

    A grouped maximum of a struct: partial aggregation keeps it cheap however
    many commits a group makes.
    """
    best = F.max(F.struct("committed_at", "commit_id", "committed_offset")).alias("last")
    return commits.groupBy(*GROUP_KEY).agg(best).select(
        *GROUP_KEY,
        F.col("last.committed_offset").alias("last_offset"),
        F.col("last.committed_at").alias("last_commit_at"),
    )


def end_offsets(*archives: DataFrame) -> DataFrame:
    """Per topic and partition, one past the largest stored offset."""
    positions = None
    for a in archives:
        p = a.select("topic", "partition", "offset")
        positions = p if positions is None else positions.unionByName(p)
    return positions.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(commits: DataFrame, *archives: DataFrame) -> DataFrame:
    """How far each group's last committed offset trails the end of the stored topic."""
    last = last_commits(commits)
    ends = end_offsets(*archives)
    joined = last.join(ends, ["topic", "partition"], "left")
    return joined.select(
        *GROUP_KEY, "last_offset", "last_commit_at", "end_offset",
        (F.col("end_offset") - F.col("last_offset")).alias("lag"),
    )


def records_after_commits(records: DataFrame, commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Records at or after each partition's last committed offset of ``group_id``.

    The latest commit wins even when it went back (a reset to the earliest
    offset). Partitions the group never committed are read from their start.
    """
    mine = commits.where((F.col("group_id") == F.lit(group_id)) & (F.col("topic") == F.lit(topic)))
    starts = last_commits(mine).select("partition", F.col("last_offset").alias("_start"))
    cols = records.columns
    # One row per partition of the topic: bounded by the topic's partition
    # count, so the archive is never shuffled on that handful of keys.
    kept = records.where(F.col("topic") == F.lit(topic)).join(F.broadcast(starts), "partition", "left")
    return kept.where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))).select(*cols)
