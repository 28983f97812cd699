"""Event-time arithmetic on whole epoch seconds.

Windows are epoch-aligned: a window of ``size`` seconds sliding by ``slide``
seconds is ``[E - size, E)`` with ``E`` a multiple of ``slide``. An event at
second ``t`` has pane start ``p = t`` floored to ``slide`` and belongs to the
windows ``E = p + slide, ..., p + size``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp (floored)."""
    return F.unix_seconds(ts)


def pane_start(seconds: Column, slide: int) -> Column:
    """``seconds`` floored to a multiple of ``slide`` (also for negative values)."""
    return seconds - F.pmod(seconds, F.lit(slide))


def ceil_to(seconds: Column, slide: int) -> Column:
    """Smallest multiple of ``slide`` that is ``>= seconds``."""
    return seconds + F.pmod(-seconds, F.lit(slide))


def check_window(size: int, slide: int) -> None:
    if size <= 0 or slide <= 0 or size % slide:
        raise ValueError(f"window size {size}s must be a positive multiple of the slide {slide}s")


def to_time(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds)


def window_end_label(ts: Column) -> Column:
    """A window end as ``yyyy-MM-dd HH:mm:ss.S`` (session zone, UTC for the jobs)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.S")
