"""Hot items: the most viewed items per sliding hour, from the behaviour topic.

Every 5 minutes of event time, the five items with the most page views
(``behavior = 'pv'``) in the preceding hour. The table form counts every
kept row; the lateness audits reproduce what a live job with no allowed
lateness drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.reports import item_reports
from viewrank.operators import ingest
from viewrank.operators.arrival import with_prior_max
from viewrank.operators.lateness import M, counts_after_close, too_late, windows_missed
from viewrank.operators.ranking import rank_all, ranked_rows, top_n
from viewrank.operators.windows import event_windows, window_counts
from viewrank.plans.tables import behavior_records, parsed_behavior
from viewrank.sources.topics import POSITION

# Hot items settings: one-hour windows sliding by five minutes, top five.
SIZE = 3600
SLIDE = 300
TOP_N = 5
# A window closes when event time reaches its end (no allowed lateness).
CLOSES_AFTER = 0
BEHAVIORS = ["pv", "cart", "fav", "buy"]


def ingest_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed behaviour rows with record positions; unparseable records excluded."""
    return ingest.ingest_behavior(behavior_records(spark, tables_dir))


def behavior_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour records that do not parse, kept with positions for inspection."""
    return ingest.behavior_rejects(behavior_records(spark, tables_dir))


def filter_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed behaviour rows whose behaviour is exactly ``pv``."""
    return ingest.filter_page_views(ingest_behavior(spark, tables_dir))


def item_event_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page-view row in each of its twelve one-hour windows."""
    return event_windows(filter_page_views(spark, tables_dir), POSITION + ["item_id"], SIZE, SLIDE)


def item_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per item and sliding hour, every row counted."""
    return window_counts(filter_page_views(spark, tables_dir), "item_id", SIZE, SLIDE)


def item_rank_in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item ranked within each window (no rank limit)."""
    return ranked_rows(rank_all(item_view_counts(spark, tables_dir), "item_id"), "item_id")


def hot_items_from(behavior: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` page-viewed items per sliding hour of a parsed behaviour table."""
    counts = window_counts(ingest.filter_page_views(behavior), "item_id", SIZE, SLIDE, top=n)
    return ranked_rows(top_n(counts, "item_id", n), "item_id")


def hot_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 5 minutes of event time, the five most viewed items of the preceding hour."""
    return hot_items_from(ingest_behavior(spark, tables_dir))


def hot_items_by_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hot items ranking for each of pv, cart, fav and buy, in one pass."""
    rows = ingest_behavior(spark, tables_dir).where(F.col("behavior").isin(*BEHAVIORS))
    counts = window_counts(rows, "item_id", SIZE, SLIDE, top=TOP_N, by=["behavior"])
    return ranked_rows(top_n(counts, "item_id", TOP_N, by=["behavior"]), "item_id", by=["behavior"])


def item_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window of the hot items ranking as the printed text report."""
    return item_reports(hot_items(spark, tables_dir))


def _page_views_with_prior_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    # M is taken over every parsed row (any behaviour): filtered-out rows
    # still advance event time.
    return ingest.filter_page_views(with_prior_max(parsed_behavior(spark, tables_dir), "event_time", M))


def item_counts_after_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item views per sliding hour, leaving rows out of windows already closed on arrival."""
    rows = _page_views_with_prior_max(spark, tables_dir)
    return counts_after_close(rows, "item_id", SIZE, SLIDE, CLOSES_AFTER)


def item_lateness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-view rows a stream with no allowed lateness leaves out of some windows."""
    rows = _page_views_with_prior_max(spark, tables_dir)
    audited = rows.select(*POSITION, "item_id", "event_time", windows_missed(SIZE, SLIDE, CLOSES_AFTER).alias("windows_missed"))
    return audited.where(F.col("windows_missed") >= 1)


def late_item_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-view rows too late for every one of their windows: what the live job loses entirely."""
    rows = _page_views_with_prior_max(spark, tables_dir)
    return rows.where(too_late(SIZE, SLIDE, CLOSES_AFTER)).select(*ingest.BEHAVIOR_COLUMNS)
