"""Effects of event-time lateness, computed on stored tables.

A stream judges each row by ``M``, the largest event time among the parsed
rows that arrived before it (see ``arrival``). Given ``M`` per row, each rule
below is a per-row window range plus the pane counting of ``windows``, so
these jobs give an exact, deterministic audit of what a live job keeps,
revises and sets aside, and they serve as the reference for the streams.

Rules, with ``p`` the event second floored to the slide and ``E`` a window end:

* no allowed lateness (hot items): a row is left out of window ``E`` if ``M >= E``;
* disorder ``d`` plus lateness ``l`` (hot pages, 1 s + 60 s): a row counts in
  ``E`` unless ``M >= E + d + l``; it revises ``E`` if ``E + d <= M < E + d + l``;
* a row is too late for every window once ``M >= p + size + d + l``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.functions.timing import ceil_to, epoch_seconds, pane_start, to_time
from viewrank.operators.windows import window_counts

M = "prior_max"


def _m_seconds() -> Column:
    return epoch_seconds(F.col(M))


def first_counted_end(slide: int, closes_after: int) -> Column:
    """Earliest window end ``E`` with ``M < E + closes_after`` (null where ``M`` is null)."""
    return ceil_to(_m_seconds() - (closes_after - 1), slide)


def counts_after_close(rows: DataFrame, key: str, size: int, slide: int, closes_after: int, top: int | None = None) -> DataFrame:
    """Counts per key and window, leaving a row out of windows with ``M >= E + closes_after``.

    ``top`` leaves out keys that are not among the first of a window, as in ``window_counts``.
    """
    return window_counts(rows, key, size, slide, first_end=first_counted_end(slide, closes_after), top=top)


def windows_missed(size: int, slide: int, closes_after: int) -> Column:
    """How many of a row's ``size / slide`` windows have ``M >= E + closes_after``."""
    t = epoch_seconds(F.col("event_time"))
    p = pane_start(t, slide)
    last_closed = pane_start(_m_seconds() - closes_after, slide)
    n = F.least(F.greatest((last_closed - p) / F.lit(slide), F.lit(0)), F.lit(size // slide))
    return F.coalesce(n.cast("int"), F.lit(0))


def too_late(size: int, slide: int, closes_after: int) -> Column:
    """True where a row is left out of all its windows: ``M >= p + size + closes_after``."""
    t = epoch_seconds(F.col("event_time"))
    p = pane_start(t, slide)
    return F.coalesce(_m_seconds() >= p + size + closes_after, F.lit(False))


def lateness_class(slide: int, size: int, disorder: int, lateness: int) -> Column:
    """``on_time``, ``late_accepted``, ``partly_dropped`` or ``too_late``.

    With ``p`` the pane start: on time if ``M`` is absent or ``M < p + slide +
    disorder``; accepted in every window below ``p + slide + disorder +
    lateness``; left out of some windows below ``p + size + disorder +
    lateness``; too late after that.
    """
    t = epoch_seconds(F.col("event_time"))
    p = pane_start(t, slide)
    m = _m_seconds()
    first_fire = p + slide + disorder
    return (
        F.when(F.col(M).isNull() | (m < first_fire), F.lit("on_time"))
        .when(m < first_fire + lateness, F.lit("late_accepted"))
        .when(m < p + size + disorder + lateness, F.lit("partly_dropped"))
        .otherwise(F.lit("too_late"))
    )


def revised_windows(rows: DataFrame, keep: list[str], size: int, slide: int, fires_after: int, closes_after: int) -> DataFrame:
    """One row per row and window it revises: ``E + fires_after <= M < E + closes_after``."""
    t = epoch_seconds(F.col("event_time"))
    p = pane_start(t, slide)
    m = _m_seconds()
    lo = F.greatest(p + slide, ceil_to(m - (closes_after - 1), slide))
    hi = F.least(p + size, pane_start(m - fires_after, slide))
    ranged = rows.where(F.col(M).isNotNull()).select(*keep, lo.alias("lo"), hi.alias("hi")).where(F.col("lo") <= F.col("hi"))
    fanned = ranged.select(*keep, F.explode(F.sequence("lo", "hi", F.lit(slide))).alias("e"))
    return fanned.select(*keep, to_time(F.col("e")).alias("window_end"))
