"""Leaderboard jobs: the stored page leaderboard and legacy ranking reports.

The leaderboard holds one wide row (top 3 URLs and their views) per page
window and load batch; a higher batch id is the newer ranking of a window.
Legacy reports are the ranking texts an older loader received; these jobs
recover typed rows from them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.operators import leaderboard as board_ops
from viewrank.operators.lateness import counts_after_close
from viewrank.operators.ranking import leaderboard_wide
from viewrank.operators.sinks import LeaderboardTable
from viewrank.plans import pages
from viewrank.plans.tables import PAGE_LEADERBOARD, RANKING_REPORTS, read_table
from viewrank.session import checkpoint_dir

REPORT_KEEP = ["report_id", "emitted_at"]


def current_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window's current ranking: its row of the highest load batch, with a revision count."""
    return board_ops.current_rows(read_table(spark, tables_dir, PAGE_LEADERBOARD), with_revisions=True)


def reports_to_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window, rank, URL and views recovered from stored report texts."""
    return board_ops.report_rows(read_table(spark, tables_dir, RANKING_REPORTS), REPORT_KEEP)


def report_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored reports set aside because they lack a valid window-end line."""
    return board_ops.report_rejects(read_table(spark, tables_dir, RANKING_REPORTS))


def reports_to_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored report texts as typed leaderboard rows, each window's latest report flagged."""
    return board_ops.reports_to_wide(reports_to_rows(spark, tables_dir))


def legacy_ranking_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page window, whether its last legacy report agrees with the rebuilt ranking; a check before switching over."""
    rows = pages.get_requests_with_prior_max(spark, tables_dir)
    counts = counts_after_close(rows, "url", pages.SIZE, pages.SLIDE, pages.CLOSES_AFTER)
    legacy = reports_to_leaderboard(spark, tables_dir).where("is_current")
    return board_ops.compare_rankings(legacy, pages.hot_pages_from(rows), counts)


def next_batch_id(board: DataFrame) -> int:
    """One more than every stored batch id (1 for an empty table)."""
    top = board.select(F.max("batch_id")).first()[0]
    return 1 if top is None else int(top) + 1


def write_page_leaderboard(
    spark: SparkSession,
    tables_dir: str,
    table_dir: str | None = None,
    batch_id: int | None = None,
) -> DataFrame:
    """Merge the hot pages ranking into the leaderboard as a new load batch.

    ``table_dir`` holds the target table; a new one (by default under the
    session's checkpoint folder) first takes over the stored leaderboard. The new
    rankings are loaded under ``batch_id``, by default one more than every id in
    the target. A batch id that the target already holds is not loaded again, so
    a repeated load leaves the table as it was. Returns the table's current rows,
    one per window.
    """
    if table_dir is None:
        table_dir = f"{checkpoint_dir(spark).rstrip('/')}/leaderboard-{uuid.uuid4().hex}"
    table = LeaderboardTable(spark, table_dir)
    if not table.exists():
        table.seed(read_table(spark, tables_dir, PAGE_LEADERBOARD))
    bid = next_batch_id(table.rows()) if batch_id is None else batch_id
    if table.rows().where(F.col("batch_id") == bid).isEmpty():
        table.load(board_ops.stamp_batch(leaderboard_wide(pages.hot_pages(spark, tables_dir), "url", pages.TOP_N), bid))
    return table.current()
