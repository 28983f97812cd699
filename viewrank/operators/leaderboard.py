"""The page leaderboard: wide rows per window, versioned by load batch.

The table is an append-only log of wide rows, each stamped with the load's
``batch_id``; the current ranking of a window is its row with the highest
batch id. Writing a batch replaces exactly that batch, so a replayed load
leaves the table unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.functions.reports import PAGE_LINE, parse_window_line

WIDE_COLUMNS = ["url_1", "views_1", "url_2", "views_2", "url_3", "views_3"]
LEADERBOARD_COLUMNS = ["window_end", *WIDE_COLUMNS, "loaded_at", "batch_id"]


def current_rows(board: DataFrame, with_revisions: bool = False) -> DataFrame:
    """Per window, the row with the highest batch id (ties by latest load time).

    Identical copies collapse; among distinct rows still tied the struct
    order decides. ``revisions`` counts the distinct batch ids of the window.
    """
    best = F.max(F.struct("batch_id", "loaded_at", *WIDE_COLUMNS)).alias("best")
    aggs = [best]
    if with_revisions:
        aggs.append(F.count_distinct("batch_id").alias("revisions"))
    cur = board.groupBy("window_end").agg(*aggs)
    cols = [F.col(f"best.{c}").alias(c) for c in WIDE_COLUMNS + ["loaded_at", "batch_id"]]
    return cur.select("window_end", *cols, *(["revisions"] if with_revisions else []))


def stamp_batch(wide: DataFrame, batch_id: Column | int, loaded_at: Column | None = None) -> DataFrame:
    """Wide rows of one load: ``loaded_at`` (default: now) and ``batch_id`` added."""
    bid = batch_id if isinstance(batch_id, Column) else F.lit(batch_id)
    return wide.select(
        "window_end", *WIDE_COLUMNS,
        (loaded_at if loaded_at is not None else F.current_timestamp()).alias("loaded_at"),
        bid.cast("bigint").alias("batch_id"),
    )


def wide_to_ranked(wide: DataFrame) -> DataFrame:
    """Wide leaderboard rows as ``(window_end, batch_id, rank, url, view_count)``, one per filled rank."""
    ranks = F.array(
        *[
            F.struct(F.lit(i).alias("rank"), F.col(f"url_{i}").alias("url"), F.col(f"views_{i}").alias("view_count"))
            for i in (1, 2, 3)
        ]
    )
    return wide.select("window_end", "batch_id", F.inline(ranks)).where(F.col("url").isNotNull())


def report_rows(reports: DataFrame, keep: list[str]) -> DataFrame:
    """Rank rows recovered from page report texts.

    Reads a report only if its second line is a valid window-end line; each
    later line that is exactly a page rank line gives ``(rank, url,
    view_count)``, also the last one of a text that ends without a newline.
    The per-report work is array functions on the text, with no shuffle.
    """
    lines = F.split(F.regexp_replace(F.col("report"), "\r\n", "\n"), "\n", -1)
    staged = reports.select(
        *keep,
        parse_window_line(F.get(lines, 1)).alias("window_end"),
        F.filter(F.slice(lines, 3, F.greatest(F.size(lines) - 2, F.lit(0))), lambda x: x.rlike(PAGE_LINE)).alias("ranks"),
    ).where(F.col("window_end").isNotNull())
    exploded = staged.select(*keep, "window_end", F.explode("ranks").alias("l"))
    out = exploded.select(
        *keep,
        "window_end",
        F.regexp_extract("l", PAGE_LINE, 1).try_cast("int").alias("rank"),
        F.regexp_extract("l", PAGE_LINE, 2).alias("url"),
        F.regexp_extract("l", PAGE_LINE, 3).try_cast("bigint").alias("view_count"),
    )
    return out.where(F.col("rank").isNotNull() & F.col("view_count").isNotNull())


def report_rejects(reports: DataFrame) -> DataFrame:
    """Reports set aside because their second line is not a valid window-end line."""
    lines = F.split(F.regexp_replace(F.col("report"), "\r\n", "\n"), "\n", -1)
    return reports.where(parse_window_line(F.get(lines, 1)).isNull())


def reports_to_wide(rows: DataFrame) -> DataFrame:
    """One leaderboard-shaped row per report, flagging each window's current report.

    The current report of a window is the latest emitted, ties by larger
    report id; it is found with a grouped maximum and joined back by window.
    """
    aggs = []
    for i in (1, 2, 3):
        aggs.append(F.max(F.when(F.col("rank") == i, F.col("url"))).alias(f"url_{i}"))
        aggs.append(F.max(F.when(F.col("rank") == i, F.col("view_count"))).alias(f"views_{i}"))
    wide = rows.groupBy("report_id", "emitted_at", "window_end").agg(*aggs)
    latest = wide.groupBy("window_end").agg(F.max(F.struct("emitted_at", "report_id")).alias("_cur"))
    flagged = wide.join(latest, "window_end").withColumn(
        "is_current", F.col("report_id") == F.col("_cur.report_id")
    )
    return flagged.select(
        "report_id", "emitted_at", "window_end", *WIDE_COLUMNS, "is_current", F.current_timestamp().alias("loaded_at")
    )


def compare_rankings(legacy: DataFrame, ranked: DataFrame, counts: DataFrame) -> DataFrame:
    """Per window, whether a legacy ranking in wide form agrees with the rebuilt one, and the first rank that doesn't.

    ``counts`` holds the rebuilt counts of all URLs. The legacy job orders URLs
    with equal views by chance, so any URL with the right count may stand at a rank, but only once.
    """
    urls = [F.col(f"url_{i}") for i in (1, 2, 3)]
    places = [
        F.struct(
            F.lit(i).alias("rank"), url.alias("url"), F.col(f"views_{i}").alias("legacy_views"),
            reduce(lambda a, b: a | b, [url.eqNullSafe(u) for u in urls[: i - 1]], F.lit(False)).alias("again"),
        )
        for i, url in enumerate(urls, 1)
    ]
    old = legacy.select("window_end", F.lit(True).alias("legacy"), F.inline(F.array(*places)))
    # At most three places for each window, so that no task has to send the counts of all URLs.
    reported = F.broadcast(old.select("window_end", "url").distinct())
    views_of = counts.join(reported, ["window_end", "url"], "left_semi").select("window_end", "url", F.col("view_count").alias("url_views"))
    known = old.join(views_of, ["window_end", "url"], "left")
    both = known.join(ranked.select("window_end", "rank", "view_count"), ["window_end", "rank"], "full")
    views = F.col("legacy_views")
    same = (views == F.col("view_count")) & (views == F.col("url_views")) & ~F.col("again")
    agrees = (views.isNull() & F.col("view_count").isNull()) | F.coalesce(same, F.lit(False))
    windows = both.groupBy("window_end").agg(
        F.max("legacy").alias("legacy"), F.max("view_count").alias("rebuilt"), F.min(F.when(~agrees, F.col("rank"))).alias("first")
    )
    status = (
        F.when(F.col("legacy").isNull(), "only_rebuilt").when(F.col("rebuilt").isNull(), "only_legacy")
        .when(F.col("first").isNull(), "equal").otherwise("different")
    )
    return windows.withColumn("status", status).select(
        "window_end", "status", F.when(F.col("status") == "different", F.col("first")).alias("first_difference")
    )
