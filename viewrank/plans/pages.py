"""Hot pages: the most requested URLs per sliding ten minutes, from the access log.

Every 5 s of event time, the three URLs with the most ``GET`` requests in
the last 10 minutes. Event time may run 1 s out of order and windows accept
late rows for one more minute, so a window is first ranked once event time
passes its end by 2 s, revised by late rows for a minute, and rows too late
for every window go to a separate output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.reports import page_reports
from viewrank.functions.timing import ceil_to, epoch_seconds
from viewrank.operators import ingest
from viewrank.operators.arrival import with_prior_max
from viewrank.operators.lateness import (
    M,
    counts_after_close,
    lateness_class,
    revised_windows,
    too_late,
    windows_missed,
)
from viewrank.operators.ranking import leaderboard_wide as wide_rows
from viewrank.operators.ranking import rank_all, ranked_rows, top_n
from viewrank.operators.windows import event_windows, window_counts
from viewrank.plans.tables import access_records, parsed_access, parsed_behavior
from viewrank.sources.topics import POSITION

# Hot pages settings: ten-minute windows sliding by five seconds, top three,
# one second of disorder and one minute of allowed lateness.
SIZE = 600
SLIDE = 5
TOP_N = 3
DISORDER = 1
LATENESS = 60
# A window fires when event time passes its end plus the disorder bound and
# the ranking timer (1 s later); it stops accepting rows after the lateness.
FIRES_AFTER = DISORDER
CLOSES_AFTER = DISORDER + LATENESS
RANKS_AFTER = DISORDER + 1

# How the job prints a late request (the record's text form).
LATE_LINE_TEMPLATE = "ApacheLogEvent{ip='%s', userId='%s', timestamp=%d, method='%s', url='%s'}"


def ingest_access_log(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Typed access-log rows with record positions; unparseable lines excluded."""
    return ingest.ingest_access_log(access_records(spark, tables_dir), zone)


def access_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access-log records that do not parse, kept with positions for inspection."""
    return ingest.access_log_rejects(access_records(spark, tables_dir))


def filter_get_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed access rows whose method is exactly ``GET``."""
    return ingest.filter_get_requests(ingest_access_log(spark, tables_dir))


def page_event_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each GET row in each of its 120 ten-minute windows."""
    return event_windows(filter_get_requests(spark, tables_dir), POSITION + ["url"], SIZE, SLIDE)


def page_view_counts(spark: SparkSession, tables_dir: str, as_runs: bool = False) -> DataFrame:
    """GET requests per URL and sliding window, every row counted (``as_runs`` as in ``window_counts``)."""
    return window_counts(filter_get_requests(spark, tables_dir), "url", SIZE, SLIDE, as_runs=as_runs)


def page_rank_in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every URL ranked within each window (no rank limit)."""
    return ranked_rows(rank_all(page_view_counts(spark, tables_dir, as_runs=True), "url", SLIDE), "url")


def top_pages(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most requested URLs per window, counting every GET row however late."""
    counts = window_counts(filter_get_requests(spark, tables_dir), "url", SIZE, SLIDE, top=n)
    return ranked_rows(top_n(counts, "url", n), "url")


def get_requests_with_prior_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GET rows with ``prior_max``, the largest earlier event time of any parsed row."""
    return ingest.filter_get_requests(with_prior_max(parsed_access(spark, tables_dir), "event_time", M))


def latest_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final URL counts per window after one minute of allowed lateness."""
    rows = get_requests_with_prior_max(spark, tables_dir)
    return counts_after_close(rows, "url", SIZE, SLIDE, CLOSES_AFTER)


def hot_pages_from(rows: DataFrame) -> DataFrame:
    """The ranking of ``hot_pages`` for GET rows with ``prior_max``."""
    return ranked_rows(top_n(counts_after_close(rows, "url", SIZE, SLIDE, CLOSES_AFTER, top=TOP_N), "url", TOP_N), "url")


def hot_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most requested URLs per window under the one-minute lateness rule."""
    return hot_pages_from(get_requests_with_prior_max(spark, tables_dir))


def late_page_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GET requests too late for every one of their windows (the late-row output)."""
    rows = get_requests_with_prior_max(spark, tables_dir)
    return rows.where(too_late(SIZE, SLIDE, CLOSES_AFTER)).select(*ingest.ACCESS_COLUMNS)


def late_lines(late: DataFrame, label: str | None = None) -> DataFrame:
    """Late requests as the text lines the job prints, optionally prefixed ``<label>> ``."""
    line = F.format_string(
        LATE_LINE_TEMPLATE,
        F.col("ip"), F.col("user_id"), F.unix_millis(F.col("event_time")), F.col("method"), F.col("url"),
    )
    if label is not None:
        line = F.concat(F.lit(f"{label}> "), line)
    return late.select(*POSITION, line.alias("line"))


def late_event_lines(spark: SparkSession, tables_dir: str, label: str | None = None) -> DataFrame:
    """The late GET requests rendered as the job's printed lines."""
    return late_lines(late_page_events(spark, tables_dir), label)


def page_lateness_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every GET request classified by how its lateness affected its windows."""
    rows = get_requests_with_prior_max(spark, tables_dir)
    return rows.select(
        *POSITION,
        "url",
        "event_time",
        lateness_class(SLIDE, SIZE, DISORDER, LATENESS).alias("lateness_class"),
        windows_missed(SIZE, SLIDE, CLOSES_AFTER).alias("windows_missed"),
    )


def page_window_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window, the late GET requests that revised it after it first fired."""
    rows = get_requests_with_prior_max(spark, tables_dir)
    revised = revised_windows(rows, ["url"], SIZE, SLIDE, FIRES_AFTER, CLOSES_AFTER)
    per_url = revised.groupBy("window_end", "url").agg(F.count(F.lit(1)).alias("n"))
    return per_url.groupBy("window_end").agg(
        F.sum("n").alias("revisions"), F.count(F.lit(1)).alias("distinct_urls")
    )


def _first_rankings(parsed: DataFrame) -> DataFrame:
    rows = ingest.filter_get_requests(parsed)
    first_end = ceil_to(epoch_seconds(F.col(M)) - (RANKS_AFTER - 1), SLIDE)
    counts = window_counts(rows, "url", SIZE, SLIDE, first_end=first_end, top=TOP_N)
    # Only windows whose ranking point was reached by some row are published.
    horizon = parsed.select(F.max("event_time")).scalar()
    published = counts.where(F.unix_seconds(F.col("window_end")) + RANKS_AFTER <= F.unix_seconds(horizon))
    return ranked_rows(top_n(published, "url", TOP_N), "url")


def first_page_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window's top 3 as first published, before late rows revised it.

    A window is first ranked once event time reaches its end plus 2 s; the
    rows counted then are those that arrived while the largest event time
    seen was still below that point, i.e. with ``M < E + 2 s``.
    """
    return _first_rankings(with_prior_max(parsed_access(spark, tables_dir), "event_time", M))


def ranking_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per published window, which of its three ranks hold another URL in the last ranking than in the first."""
    parsed = with_prior_max(parsed_access(spark, tables_dir), "event_time", M)
    final = hot_pages_from(ingest.filter_get_requests(parsed))
    first = wide_rows(_first_rankings(parsed), "url", TOP_N).alias("first")
    last = wide_rows(final, "url", TOP_N).alias("last")
    ranks = range(1, TOP_N + 1)
    moved = [(~F.col(f"first.url_{i}").eqNullSafe(F.col(f"last.url_{i}"))).alias(f"rank_{i}_moved") for i in ranks]
    compared = first.join(last, "window_end", "left").select("window_end", *moved)
    changed = F.greatest(*[f"rank_{i}_moved" for i in ranks])
    return compared.select("window_end", changed.alias("changed"), *[f"rank_{i}_moved" for i in ranks])


def leaderboard_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window's hot pages top 3 as one wide leaderboard row."""
    return wide_rows(hot_pages(spark, tables_dir), "url", TOP_N)


def page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window of the hot pages ranking as the text report sent to the loader."""
    return page_reports(hot_pages(spark, tables_dir))


def windowed_top_n(
    spark: SparkSession,
    tables_dir: str,
    source: str = "behavior",
    value: str = "pv",
    size: int = 3600,
    slide: int = 300,
    n: int = 5,
) -> DataFrame:
    """The ranking pattern of both jobs with source, predicate, window and N as arguments.

    ``source`` is ``behavior`` (key ``item_id``, predicate on ``behavior``) or
    ``access`` (key ``url``, predicate on ``method``). Rows are
    ``(window_end, rank, key, view_count)`` with the key as text.
    """
    if source == "behavior":
        rows = parsed_behavior(spark, tables_dir)
        key, field = "item_id", "behavior"
    elif source == "access":
        rows = parsed_access(spark, tables_dir)
        key, field = "url", "method"
    else:
        raise ValueError(f"unknown source {source!r}")
    counts = window_counts(rows.where(F.col(field) == F.lit(value)), key, size, slide, top=n)
    ranked = top_n(counts, key, n)
    return ranked.select("window_end", F.col("rank").cast("int").alias("rank"), F.col(key).cast("string").alias("key"), "view_count")
