"""Hot pages on a live access-log stream.

One query counts GET requests per URL in ten-minute windows sliding by five
seconds, ranks every window and sets late requests aside; the stateful steps
are in ``pagewindows``. With ``M`` the largest event time of all parsed lines
in earlier micro-batches:

* a request counts in window ``E`` unless ``M >= E + 61 s`` (1 s of disorder plus
  one minute of allowed lateness), and goes to the late output if that leaves no
  window at all;
* the top 3 of a window is published once ``M >= E + 2 s``, and again whenever one
  of its counts changes later;
* at ``M >= E + 61 s`` the window's state is removed.

As one step decides about each request, none is both counted and late, or
neither. Published rankings are loaded into a leaderboard table as one wide row
per window and micro-batch. A second query stores the lines that do not parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewrank.operators.ingest import ACCESS_COLUMNS, REJECT_COLUMNS, parse_access
from viewrank.operators.leaderboard import stamp_batch, wide_to_ranked
from viewrank.operators.ranking import leaderboard_wide
from viewrank.operators.sinks import LeaderboardTable
from viewrank.plans.pages import late_lines
from viewrank.session import settings
from viewrank.streaming.batches import AT_ONCE, read_batch, read_batches, run_until_idle, write_batch, write_text_batch
from viewrank.streaming.pagewindows import COUNTS, RANKED, each_window, window_counts_stream, window_rankings_stream

SIZE = 600
SLIDE = 5
TOP_N = 3
DISORDER = 1
LATENESS = 60
# A window's first ranking waits for event time to pass its end by the
# disorder bound plus one second; it takes rows until end + disorder + lateness.
RANKS_AFTER = DISORDER + 1
CLOSES_AFTER = DISORDER + LATENESS
LATE_LABEL = "lates"

REJECTS = "topic string, partition int, offset long, line string"

# Keyed state with timers needs this state store, which also holds more than fits in memory.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def _late(rows: DataFrame) -> DataFrame:
    """The late requests among stored rows, with the columns of parsed records."""
    found = rows.where("second IS NOT NULL").withColumn("event_time", F.timestamp_seconds("second")).withColumn("method", F.lit("GET"))
    return found.select(*ACCESS_COLUMNS)


def _ranked(rows: DataFrame) -> DataFrame:
    return rows.where("rank IS NOT NULL").withColumn("window_end", F.timestamp_seconds("window_end"))


class HotPagesStream:
    """The hot pages job on a stream of access-log records.

    ``out_dir`` receives ``published/`` (all rankings and late requests),
    ``leaderboard/``, ``late_lines/`` (the late requests as text) and ``rejects/``;
    ``checkpoint_dir`` holds offsets and state. Restarting with the same
    folders resumes where the last run stopped.
    """

    def __init__(self, spark: SparkSession, out_dir: str, checkpoint_dir: str, n: int = TOP_N):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.checkpoints = checkpoint_dir.rstrip("/")
        self.n = n
        self.board = LeaderboardTable(spark, f"{self.out}/leaderboard")

    def _path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def process_batch(self, published: DataFrame, batch_id: int) -> None:
        """Store what one micro-batch publishes, load its rankings and write its late requests as text."""
        write_batch(published, self._path("published"), batch_id)
        stored = read_batch(self.spark, self._path("published"), batch_id, RANKED)
        newest = F.max("revision").over(Window.partitionBy("window_end"))
        ranked = _ranked(stored).withColumn("newest", newest).where("revision = newest")
        self.board.load(stamp_batch(leaderboard_wide(ranked, "url", self.n), batch_id))
        write_text_batch(late_lines(_late(stored), LATE_LABEL).select("line"), self._path("late_lines"), batch_id)

    def start(self, records: DataFrame, trigger: dict | None = None) -> list[StreamingQuery]:
        """Start the ranking and quarantine queries on a record stream."""
        trigger = trigger or {"processingTime": "1 second"}
        parsed = parse_access(records)
        with settings(self.spark, STATE_STORE):
            ranking = (
                window_rankings_stream(parsed.where("parsed_ok"), SIZE, SLIDE, self.n, RANKS_AFTER, CLOSES_AFTER).writeStream
                .foreachBatch(self.process_batch)
                .option("checkpointLocation", f"{self.checkpoints}/ranking")
                .trigger(**trigger)
                .start()
            )
        rejects = (
            parsed.where(~F.col("parsed_ok")).select(*REJECT_COLUMNS)
            .writeStream.format("parquet").outputMode("append")
            .option("path", self._path("rejects"))
            .option("checkpointLocation", f"{self.checkpoints}/rejects")
            .trigger(**trigger)
            .start()
        )
        return [ranking, rejects]

    def run_available(self, records: DataFrame) -> None:
        """Process everything available now, then stop."""
        run_until_idle(self.start(records, AT_ONCE))

    def leaderboard(self) -> DataFrame:
        """Every loaded wide row, all micro-batches."""
        return self.board.rows()

    def current_rankings(self) -> DataFrame:
        """The last published ranking of every published window, one row per rank."""
        return wide_to_ranked(self.board.current()).drop("batch_id")

    def ranking_revisions(self) -> DataFrame:
        """Every published ranking in publication order: ``revision`` 0 is a window's first."""
        return _ranked(read_batches(self.spark, self._path("published"), RANKED)).select(
            "batch_id", "window_end", "revision", "rank", "url", "view_count"
        )

    def late_rows(self) -> DataFrame:
        """Every request that came too late for all its windows."""
        return _late(read_batches(self.spark, self._path("published"), RANKED))

    def rejects(self) -> DataFrame:
        return self.spark.read.schema(REJECTS).parquet(self._path("rejects"))


class PageCountsStream:
    """The counts behind the rankings, as a changelog: every change of a URL's count in a window, with its new value."""

    def __init__(self, spark: SparkSession, out_dir: str, checkpoint_dir: str):
        self.spark = spark
        self.path = f"{out_dir.rstrip('/')}/changes"
        self.checkpoint = f"{checkpoint_dir.rstrip('/')}/changes"

    def process_batch(self, changed: DataFrame, batch_id: int) -> None:
        write_batch(changed.where("view_count IS NOT NULL"), self.path, batch_id)

    def run_available(self, records: DataFrame) -> None:
        """Process everything available now, then stop."""
        parsed = parse_access(records).where("parsed_ok")
        with settings(self.spark, STATE_STORE):
            query = (
                window_counts_stream(parsed, SIZE, SLIDE, CLOSES_AFTER).writeStream
                .foreachBatch(self.process_batch)
                .option("checkpointLocation", self.checkpoint)
                .trigger(**AT_ONCE)
                .start()
            )
        run_until_idle([query])

    def _changes(self) -> DataFrame:
        return read_batches(self.spark, self.path, COUNTS).select("url", "first_end", "last_end", "view_count", "batch_id")

    def changelog(self) -> DataFrame:
        """Every count change of a URL in a window, with its micro-batch id."""
        return each_window(self._changes(), SLIDE).select("url", F.timestamp_seconds("window_end").alias("window_end"), "view_count", "batch_id")

    def latest_counts(self) -> DataFrame:
        """Per URL and window, the last emitted count."""
        # Where one micro-batch alone has changed a URL's counts, they are the last ones; only the others are compared window by window.
        span = F.explode(F.sequence(F.floor(F.col("first_end") / SIZE), F.floor(F.col("last_end") / SIZE)))
        parts = self._changes().withColumn("span", span).withColumns({
            "first_end": F.greatest("first_end", F.col("span") * SIZE),
            "last_end": F.least("last_end", F.col("span") * SIZE + SIZE - SLIDE),
        })
        together = Window.partitionBy("url", "span")
        parts = parts.withColumn("alone", F.min("batch_id").over(together) == F.max("batch_id").over(together))
        alone = each_window(parts.where("alone"), SLIDE).select("url", "window_end", "view_count")
        others = each_window(parts.where("NOT alone"), SLIDE).groupBy("url", "window_end").agg(F.max_by("view_count", "batch_id").alias("view_count"))
        return alone.unionByName(others).select("url", F.timestamp_seconds("window_end").alias("window_end"), "view_count")
