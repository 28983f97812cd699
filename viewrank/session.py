"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that every job assumes: UTC session clock (window ends and report
# labels are UTC), ANSI semantics, adaptive execution for runtime
# broadcast / skew-join decisions and partition coalescing.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows of a few bytes in a shuffle take up to fifty times as much memory when they are sorted.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session and return it."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(app: str = "viewrank", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for trials and tests (the UI stays off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Rows of a table for which one more partition is made.
TASK_ROWS = 200_000


def partitions_for(table: DataFrame) -> int:
    """Partitions to deal the rows of a stored table to, so that a task's memory doesn't grow with the table.

    Never fewer than the session's own number. File footers alone answer the count.
    """
    return max(int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-table.count() // TASK_ROWS))


INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def fit_shuffles(table: DataFrame) -> DataFrame:
    """``table``, after letting the session's shuffles begin with as many partitions as it needs.

    Adaptive execution merges small partitions, but never splits those of a
    window or an aggregate, so a fixed number would let their memory grow with the table.
    """
    conf = table.sparkSession.conf
    conf.set(INITIAL_PARTITIONS, max(int(conf.get(INITIAL_PARTITIONS, "1")), partitions_for(table)))
    return table


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Give the session other settings for a while, then put its own back."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder for checkpoints and job outputs: ``spark.checkpoint.dir``.

    Where the cluster names none, ``fallback`` is used and recorded in the
    session (as in local tests); without a fallback, a folder under the
    session's warehouse location, which is shared storage on a cluster.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if fallback is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        fallback = f"{warehouse.rstrip('/')}/viewrank-checkpoints"
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir() or fallback


def written_once(rows: DataFrame, name: str, **options: str) -> DataFrame:
    """``rows``, written to a new folder in the shared checkpoint folder and read from there.

    For values that another run of the same plan could give differently, such as
    the parts that rows are dealt to: every later step sees the same ones. ``options`` are those of the Parquet writer.
    """
    spark = rows.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
