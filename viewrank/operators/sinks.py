"""Where rankings and records go: leaderboard tables, topics and the console.

Every writer here is idempotent per load: a load is stamped with a
``batch_id`` and writing the same id again replaces (file tables) or skips
(JDBC) that load, so a retried task, a restarted stream or a replayed batch
never doubles rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrank.operators.leaderboard import LEADERBOARD_COLUMNS, current_rows
from viewrank.session import written_once
from viewrank.sources.topics import RECORD_COLUMNS

# Low 33 bits of monotonically_increasing_id(): the row's position within its
# Spark partition (the upper bits hold the partition id).
_ROW_IN_PARTITION = (1 << 33) - 1


class LeaderboardTable:
    """A leaderboard kept as parquet files, one folder per load.

    ``load`` overwrites exactly the folder of its load (dynamic partition
    overwrite), so a replayed load replaces itself; ``seed`` takes over the rows
    of another table as one load, however many batches they hold; ``current``
    gives each window's row of the highest batch id.
    """

    SEED = -1

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def load(self, rows: DataFrame, load_id: Column | None = None) -> None:
        """Write ``rows`` (leaderboard columns), replacing earlier loads of their batch ids."""
        (
            rows.select(*LEADERBOARD_COLUMNS, (F.col("batch_id") if load_id is None else load_id).alias("load_id"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_id")
            .parquet(self.path)
        )

    def seed(self, rows: DataFrame) -> None:
        """Take over the rows of another table."""
        self.load(rows, F.lit(self.SEED))

    def exists(self) -> bool:
        """Whether anything has been loaded."""
        try:
            self.rows()
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False
            raise
        return True

    def rows(self) -> DataFrame:
        """Every stored row, all batches."""
        return self.spark.read.parquet(self.path).select(*LEADERBOARD_COLUMNS)

    def current(self, with_revisions: bool = False) -> DataFrame:
        return current_rows(self.rows(), with_revisions)


def jdbc_load_batch(rows: DataFrame, url: str, table: str, batch_id: int, properties: dict | None = None) -> bool:
    """Append one load to a JDBC table unless that ``batch_id`` is already stored.

    The load is written from one partition, i.e. in one transaction, so a
    stored batch id is always a complete load and skipping it on replay is
    exact. Returns whether rows were written. A load holds at most one row
    per window, so one partition is bounded by the ranking's output rate.
    """
    props = dict(properties or {})
    spark = rows.sparkSession
    try:
        seen = spark.read.jdbc(url, f"(SELECT batch_id FROM {table} WHERE batch_id = {int(batch_id)}) AS b", properties=props)
        if not seen.isEmpty():
            return False
    except Exception as err:
        # The table does not exist yet: the first load creates it.
        if "exist" not in str(err).lower() and "not found" not in str(err).lower():
            raise
    rows.select(*LEADERBOARD_COLUMNS).coalesce(1).write.jdbc(url, table, mode="append", properties=props)
    return True


def keyless_records(values: DataFrame, topic: str, partitions: int, value_col: str = "value") -> DataFrame:
    """Payloads as new topic records with no key, spread over ``partitions`` topic partitions.

    Each Spark partition of ``values`` goes wholly to topic partition
    ``spark partition id mod partitions``. ``offset`` counts from 0 within
    each topic partition, densely: a table with one row per Spark partition
    holds its row count, a running sum over it gives each Spark partition
    its first offset, and a row's offset is that plus its position in its
    Spark partition. The payloads are written once before they are numbered, as
    a second scan might split them differently. No topic partition is written
    by a single task, and nothing is sorted. ``timestamp`` is the write time.
    """
    payloads = values.select(
        F.col(value_col).cast("binary").alias("value"),
        F.spark_partition_id().alias("_sp"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_PARTITION))).alias("_pos"),
    )
    placed = written_once(payloads, "payloads").withColumn("_tp", F.pmod(F.col("_sp"), F.lit(partitions)))
    sizes = placed.groupBy("_tp", "_sp").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_tp").orderBy("_sp").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("_sp", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    # One row per Spark partition of the input: bounded by its split count.
    numbered = placed.join(F.broadcast(bases), "_sp")
    return numbered.select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.lit(topic).alias("topic"),
        F.col("_tp").cast("int").alias("partition"),
        (F.col("_base") + F.col("_pos")).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish_to_archive(values: DataFrame, topic: str, path: str, partitions: int = 4) -> str:
    """Write payloads as keyless records of ``topic`` into a topic archive folder."""
    keyless_records(values, topic, partitions).select(*RECORD_COLUMNS).write.mode("append").parquet(path)
    return path


def publish_to_kafka(values: DataFrame, servers: str, topic: str, value_col: str = "value") -> None:
    """Write payloads to a live topic with Spark's Kafka sink, keyless (needs the Kafka connector)."""
    values.select(F.col(value_col).cast("binary").alias("value")).write.format("kafka").option(
        "kafka.bootstrap.servers", servers
    ).option("topic", topic).save()
