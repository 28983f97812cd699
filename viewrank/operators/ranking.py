"""Ranking within windows, top N, and wide leaderboard rows.

Ranks are ``row_number`` over the window end, ordered by count descending and
key ascending, so ties get distinct numbers decided by the key. With a rank
limit Spark plans a ``WindowGroupLimit`` before the shuffle, so at most N
rows per window leave each task. Ranking every key of a window has no such
limit, so ``rank_all`` spreads a window over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewrank.operators.ordered import PART, PLACE, ordered_places
from viewrank.operators.windows import every_window
from viewrank.session import written_once

RANKED_COLUMNS = ["window_end", "rank", "view_count"]

# Ranked rows for which one more part is made, so that a task can sort its rows in memory.
PART_ROWS = 1_000_000


def rank_in_window(counts: DataFrame, key: str, window_col: str = "window_end", by: list[str] | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each window by ``view_count`` desc, ``key`` asc."""
    parts = [window_col] + (by or [])
    w = Window.partitionBy(*parts).orderBy(F.col("view_count").desc(), F.col(key).asc())
    return counts.withColumn("rank", F.row_number().over(w))


def rank_all(counts: DataFrame, key: str, slide: int | None = None) -> DataFrame:
    """The ranks of ``rank_in_window`` for every key, however many one window holds.

    With the windows' ``slide``, ``counts`` are the runs of ``window_counts``. Where windows
    overlap a lot, these are far fewer than the rows to rank.

    Rows are dealt to parts in rank order and numbered there, so they cross the
    network once. A row's rank is its place, less that of the window's first row in
    the part, plus the window's rows in earlier parts. These differences are stored, as
    Spark then knows their size and can send them to all tasks instead of the ranked rows.
    """
    if slide is not None:
        return _rank_runs(counts, key, slide)
    placed = ordered_places(counts, "window_end", F.desc("view_count"), key)
    found = placed.groupBy("window_end", PART).agg(F.count("*").alias("_rows"), F.min(PLACE).alias("_first"))
    earlier = Window.partitionBy("window_end").orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1
    shifts = written_once(found.select("window_end", PART, shift.alias("_shift")), "shifts")
    return placed.join(shifts, ["window_end", PART]).select(*counts.columns, (F.col(PLACE) + F.col("_shift")).alias("rank"))


def _rank_runs(runs: DataFrame, key: str, slide: int) -> DataFrame:
    """``rank_all`` for runs: only these are stored and cross the network, not their rows of every window.

    Within a time block, runs have the same order in all windows. They are dealt to parts in this
    order, and each part numbers its rows of a window, beginning after those in earlier parts.
    """
    runs = written_once(runs, "runs")
    rows = runs.agg(F.sum((F.col("last") - F.col("e")) / slide + 1)).first()[0] or 0
    parts = int(rows // PART_ROWS) + 1
    placed = ordered_places(runs, "start", F.desc("view_count"), key, parts=parts)
    found = every_window(placed, [PART], slide).groupBy("window_end", PART).agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy("window_end").orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    split = found.select("window_end", PART, F.sum("_rows").over(earlier).alias("_earlier")).where("_earlier > 0")
    numbered = every_window(placed.repartitionById(parts, PART), [key, PART, PLACE], slide).withColumn(
        "_row", F.row_number().over(Window.partitionBy("window_end", PART).orderBy(PLACE))
    )
    ranked = numbered.join(written_once(split, "shifts"), ["window_end", PART], "left")
    return ranked.select(key, "window_end", "view_count", (F.col("_row") + F.coalesce("_earlier", F.lit(0))).alias("rank"))


def top_n(counts: DataFrame, key: str, n: int, window_col: str = "window_end", by: list[str] | None = None) -> DataFrame:
    """The first ``n`` ranks of each window (fewer if the window has fewer keys)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return rank_in_window(counts, key, window_col, by).where(F.col("rank") <= n)


def ranked_rows(ranked: DataFrame, key: str, by: list[str] | None = None) -> DataFrame:
    """Ranked rows in the ``(window_end, rank, key, view_count)`` layout."""
    return ranked.select(*(by or []), "window_end", F.col("rank").cast("int").alias("rank"), key, "view_count")


def leaderboard_wide(ranked: DataFrame, key: str = "url", n: int = 3) -> DataFrame:
    """One row per window with ``url_i, views_i`` for ranks 1..n (null where missing).

    A window holds at most ``n`` ranked rows, so the per-window aggregate is bounded.
    """
    aggs = []
    for i in range(1, n + 1):
        aggs.append(F.max(F.when(F.col("rank") == i, F.col(key))).alias(f"url_{i}"))
        aggs.append(F.max(F.when(F.col("rank") == i, F.col("view_count"))).alias(f"views_{i}"))
    return ranked.where(F.col("rank") <= n).groupBy("window_end").agg(*aggs)
