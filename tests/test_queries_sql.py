"""Every stored-table query against its reference SQL, on the smallest tables and the odd ones.

The odd tables hold nulls, repeated rows and repeated keys, so each query is
also checked on input that is not well formed.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, data_dir, duck
from viewrank.plans import intake, items, items_sql, leaderboard, leaderboard_sql, pages, pages_sql, topics, topics_sql
from viewrank.plans import shoppers, shoppers_sql, traffic, traffic_sql, visitors, visitors_sql, visits, visits_sql

CASES = [
    ("ingest_behavior", items.ingest_behavior, items_sql.INGEST_BEHAVIOR_SQL),
    ("behavior_rejects", items.behavior_rejects, items_sql.BEHAVIOR_REJECTS_SQL),
    ("filter_page_views", items.filter_page_views, items_sql.FILTER_PAGE_VIEWS_SQL),
    ("item_event_windows", items.item_event_windows, items_sql.ITEM_EVENT_WINDOWS_SQL),
    ("item_view_counts", items.item_view_counts, items_sql.ITEM_VIEW_COUNTS_SQL),
    ("item_rank_in_window", items.item_rank_in_window, items_sql.ITEM_RANK_IN_WINDOW_SQL),
    ("hot_items", items.hot_items, items_sql.HOT_ITEMS_SQL),
    ("hot_items_by_behavior", items.hot_items_by_behavior, items_sql.HOT_ITEMS_BY_BEHAVIOR_SQL),
    ("item_report", items.item_report, items_sql.ITEM_REPORT_SQL),
    ("item_counts_after_drop", items.item_counts_after_drop, items_sql.ITEM_COUNTS_AFTER_DROP_SQL),
    ("item_lateness_audit", items.item_lateness_audit, items_sql.ITEM_LATENESS_AUDIT_SQL),
    ("ingest_access_log", pages.ingest_access_log, pages_sql.INGEST_ACCESS_LOG_SQL),
    ("access_log_rejects", pages.access_log_rejects, pages_sql.ACCESS_LOG_REJECTS_SQL),
    ("filter_get_requests", pages.filter_get_requests, pages_sql.FILTER_GET_REQUESTS_SQL),
    ("page_event_windows", pages.page_event_windows, pages_sql.PAGE_EVENT_WINDOWS_SQL),
    ("page_view_counts", pages.page_view_counts, pages_sql.PAGE_VIEW_COUNTS_SQL),
    ("page_rank_in_window", pages.page_rank_in_window, pages_sql.PAGE_RANK_IN_WINDOW_SQL),
    ("top_pages", pages.top_pages, pages_sql.TOP_PAGES_SQL),
    ("latest_page_counts", pages.latest_page_counts, pages_sql.LATEST_PAGE_COUNTS_SQL),
    ("hot_pages", pages.hot_pages, pages_sql.HOT_PAGES_SQL),
    ("late_page_events", pages.late_page_events, pages_sql.LATE_PAGE_EVENTS_SQL),
    ("late_event_lines", pages.late_event_lines, pages_sql.LATE_EVENT_LINES_SQL),
    ("page_lateness_classes", pages.page_lateness_classes, pages_sql.PAGE_LATENESS_CLASSES_SQL),
    ("page_window_revisions", pages.page_window_revisions, pages_sql.PAGE_WINDOW_REVISIONS_SQL),
    ("first_page_rankings", pages.first_page_rankings, pages_sql.FIRST_PAGE_RANKINGS_SQL),
    ("leaderboard_wide", pages.leaderboard_wide, pages_sql.LEADERBOARD_WIDE_SQL),
    ("page_report", pages.page_report, pages_sql.PAGE_REPORT_SQL),
    ("windowed_top_n", pages.windowed_top_n, pages_sql.WINDOWED_TOP_N_SQL),
    ("behavior_table", intake.behavior_table, items_sql.INGEST_BEHAVIOR_SQL),
    ("behavior_quarantine", intake.behavior_quarantine, items_sql.BEHAVIOR_REJECTS_SQL),
    ("access_log_table", intake.access_log_table, pages_sql.INGEST_ACCESS_LOG_SQL),
    ("access_log_quarantine", intake.access_log_quarantine, pages_sql.ACCESS_LOG_REJECTS_SQL),
    ("behavior_lines", topics.behavior_lines, topics_sql.BEHAVIOR_LINES_SQL),
    ("access_lines", topics.access_lines, topics_sql.ACCESS_LINES_SQL),
    ("records_with_offset", topics.records_with_offset, topics_sql.RECORDS_WITH_OFFSET_SQL),
    ("records_from_offsets", topics.records_from_offsets, topics_sql.RECORDS_FROM_EARLIEST_SQL),
    ("commit_resets", topics.commit_resets, topics_sql.COMMIT_RESETS_SQL),
    ("consumer_lag", topics.consumer_lag, topics_sql.CONSUMER_LAG_SQL),
    ("records_after_commits", topics.records_after_commits, topics_sql.RECORDS_AFTER_COMMITS_SQL),
    ("current_leaderboard", leaderboard.current_leaderboard, leaderboard_sql.CURRENT_LEADERBOARD_SQL),
    ("legacy_ranking_check", leaderboard.legacy_ranking_check, leaderboard_sql.LEGACY_RANKING_CHECK_SQL),
    ("reports_to_rows", leaderboard.reports_to_rows, leaderboard_sql.REPORTS_TO_ROWS_SQL),
    ("late_item_events", items.late_item_events, items_sql.LATE_ITEM_EVENTS_SQL),
    ("ranking_stability", pages.ranking_stability, pages_sql.RANKING_STABILITY_SQL),
    ("duplicate_records", topics.duplicate_records, topics_sql.DUPLICATE_RECORDS_SQL),
    ("user_visits", visits.user_visits, visits_sql.USER_VISITS_SQL),
    ("purchase_funnel", visits.purchase_funnel, visits_sql.PURCHASE_FUNNEL_SQL),
    ("user_profiles", shoppers.user_profiles, shoppers_sql.USER_PROFILES_SQL),
    ("user_retention", shoppers.user_retention, shoppers_sql.USER_RETENTION_SQL),
    ("rising_items", shoppers.rising_items, shoppers_sql.RISING_ITEMS_SQL),
    ("abandoned_carts", shoppers.abandoned_carts, shoppers_sql.ABANDONED_CARTS_SQL),
    ("page_moves", visitors.page_moves, visitors_sql.PAGE_MOVES_SQL),
    ("login_alerts", visitors.login_alerts, visitors_sql.LOGIN_ALERTS_SQL),
    ("site_traffic", traffic.site_traffic, traffic_sql.SITE_TRAFFIC_SQL),
    ("crawler_share", traffic.crawler_share, traffic_sql.CRAWLER_SHARE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    path = data_dir(request.param)
    return path, duck(path)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, tables, name, query, sql):
    path, con = tables
    assert_same(query(spark, path), con, sql)


def test_records_from_given_offsets(spark, tables):
    path, con = tables
    df = topics.records_from_offsets(spark, path, start=topics_sql.RECORDS_FROM_OFFSETS_START)
    assert_same(df, con, topics_sql.RECORDS_FROM_OFFSETS_SQL)


def test_records_from_latest_is_empty(spark, tables):
    path, _ = tables
    assert topics.records_from_offsets(spark, path, start="latest").count() == 0


def test_windowed_top_n_on_access_matches_top_pages(spark, tables):
    path, con = tables
    df = pages.windowed_top_n(spark, path, source="access", value="GET", size=600, slide=5, n=pages.TOP_N)
    sql = f"SELECT window_end, rank, url AS key, view_count FROM ({pages_sql.TOP_PAGES_SQL})"
    assert_same(df, con, sql)


def test_backfill_topic_keeps_every_line(spark, tables, tmp_path):
    path, con = tables
    df = topics.backfill_topic(spark, path, target_dir=str(tmp_path / "replay"))
    assert df.where("key IS NOT NULL").count() == 0
    assert_same(df.select("key", "value"), con, topics_sql.BACKFILL_TOPIC_SQL)
    # offsets are unique and dense per partition, starting at 0
    gaps = df.groupBy("partition").agg(
        F.max("offset").alias("top"), F.count(F.lit(1)).alias("n"), F.count_distinct("offset").alias("distinct")
    ).collect()
    for row in gaps:
        assert row["distinct"] == row["n"] and row["top"] == row["n"] - 1
