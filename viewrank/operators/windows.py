"""Sliding event-time windows: assignment and counts.

Counting uses panes (Li et al., "No Pane, No Gain", SIGMOD Record 2005):
rows are first counted per key and pane (the event second floored to the
slide), which partial aggregation does before any shuffle, and only the
pane counts fan out to their ``size / slide`` windows. A hot key or a burst
of repeated lines costs one pane row, not one row per event and window.

The pane counts, not the fanned-out rows, are what crosses the network:
each pane row is sent to the time block(s) of ``block`` seconds that its
window ends fall in, partitioned by ``(key, block)``. A block is a function
of the window end, so nothing after that shuffles again, and a hot key is
spread over its time blocks instead of landing in one task.

Inside a partition the counts come from a difference array: a pane adds
``+n`` at its first window end in the block and ``-n`` one slide after its
last, and a running sum over the window ends gives the count, which stays
constant until the next change. Only those runs of constant count are
expanded to one row per window end, so a pane costs two rows and no
aggregation runs over the (``size / slide`` times larger) output.

Where only the leading keys of each window are wanted, runs aren't expanded
either. Each is cut into a few spans of 1, 2, 4, ... neighbouring window ends,
and only the leaders of a span can lead one of its windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrank.functions.timing import check_window, epoch_seconds, pane_start, to_time

# Groups that the keys of a time block are dealt to; at most so many tasks can count one block.
KEY_GROUPS = 32


def with_pane(events: DataFrame, slide: int, time_col: str = "event_time") -> DataFrame:
    """Add ``t`` (event epoch second) and ``p`` (its pane start)."""
    t = epoch_seconds(F.col(time_col))
    return events.withColumn("t", t).withColumn("p", pane_start(F.col("t"), slide))


def event_windows(events: DataFrame, keep: list[str], size: int, slide: int, time_col: str = "event_time") -> DataFrame:
    """One row per event and window it belongs to: ``keep`` columns plus window bounds."""
    check_window(size, slide)
    panes = with_pane(events, slide, time_col)
    end = F.explode(F.sequence(F.col("p") + slide, F.col("p") + size, F.lit(slide)))
    return panes.select(*keep, end.alias("e")).select(
        *keep, to_time(F.col("e") - size).alias("window_start"), to_time(F.col("e")).alias("window_end")
    )


def window_counts(
    events: DataFrame,
    key: str,
    size: int,
    slide: int,
    first_end: Column | None = None,
    time_col: str = "event_time",
    block: int | None = None,
    top: int | None = None,
    by: list[str] | None = None,
    as_runs: bool = False,
) -> DataFrame:
    """Rows per ``key`` and window as ``(*by, key, window_end, view_count)``.

    ``first_end`` optionally gives, per row, the earliest window end (epoch
    seconds) the row still counts in; windows before it leave the row out.
    Rows whose ``first_end`` lies past their last window count nowhere.
    ``block`` (default ``size``, a multiple of ``slide``) is the span of
    window ends that one partition of a key handles. With the columns ``by``,
    each of their values is counted apart. ``top`` leaves out keys that are not
    among the first ``top`` of a window (by count descending, key ascending); a
    few others may stay. ``as_runs`` gives the same counts in fewer rows, which
    ``every_window`` expands: one for all window ends from ``e`` to ``last`` (epoch
    seconds) between which a count doesn't change. No run goes beyond its time
    block, which begins at ``start``.
    """
    check_window(size, slide)
    keys = [*(by or []), key]
    panes = with_pane(events, slide, time_col)
    lo = F.col("p") + slide
    if first_end is None:
        # Conditions on ``lo`` would repeat the parsing of the event time until Java no longer compiles the step.
        panes = panes.where(F.col(time_col).isNotNull()).withColumn("lo", lo)
    else:
        panes = panes.withColumn("lo", F.greatest(lo, F.coalesce(first_end, lo))).where(F.col("lo") <= F.col("p") + size)
    per_pane = panes.groupBy(*keys, "p", "lo").agg(F.count(F.lit(1)).alias("n"))
    block = block or size
    check_window(block, slide)
    hi = F.col("p") + size
    first_block, last_block = F.floor(F.col("lo") / block), F.floor(hi / block)
    placed = per_pane.select(
        *keys, "p", "lo", "n", F.explode(F.sequence(first_block, last_block)).alias("b"),
        F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS)).alias("g"),
    ).repartition("b", "g")
    start = F.col("b") * block
    last_in_block = start + (block - slide)
    rise = F.struct(F.greatest(F.col("lo"), start).alias("e"), F.col("n").alias("d"))
    fall = F.struct((hi + slide).alias("e"), (-F.col("n")).alias("d"))
    steps = F.array(rise, F.when(hi < last_in_block, fall))
    deltas = placed.select("b", "g", *keys, F.inline(F.filter(steps, lambda x: x.isNotNull())))
    changes = deltas.groupBy("b", "g", *keys, "e").agg(F.sum("d").alias("d"))
    timeline = Window.partitionBy("b", "g", *keys).orderBy("e")
    runs = changes.select(
        *keys,
        "b",
        "e",
        F.sum("d").over(timeline.rowsBetween(Window.unboundedPreceding, 0)).alias("view_count"),
        F.lead("e").over(timeline).alias("next_e"),
    ).where(F.col("view_count") > 0)
    run_end = F.coalesce(F.col("next_e") - slide, F.col("b") * block + (block - slide))
    runs = runs.select(*keys, "e", run_end.alias("last"), "view_count", start.alias("start"))
    if top is not None:
        runs = _leading_spans(runs, key, by or [], slide, block // slide, top)
    return runs if as_runs else every_window(runs, keys, slide)


def every_window(runs: DataFrame, keep: list[str], slide: int) -> DataFrame:
    """Runs of constant count as one row per window: ``(*keep, window_end, view_count)``."""
    counts = runs.select(*keep, F.explode(F.sequence("e", "last", F.lit(slide))).alias("e"), "view_count")
    return counts.select(*keep, to_time(F.col("e")).alias("window_end"), "view_count")


def _leading_spans(runs: DataFrame, key: str, by: list[str], slide: int, ends: int, top: int) -> DataFrame:
    """Runs cut into spans of window ends, and of each span only the ``top`` first keys.

    A block of ``ends`` window ends has spans of 1, 2, 4, ... of them, each
    beginning at a multiple of its length. A run needs at most two of each length.
    """
    first, after = F.floor((F.col("e") - F.col("start")) / slide), F.floor((F.col("last") - F.col("start")) / slide) + 1
    levels = F.explode(F.array(*[F.lit(level) for level in range(ends.bit_length())]))
    kept = [*by, key, "start", "view_count"]
    fitting = runs.select(*kept, first.alias("first"), after.alias("after"), levels.alias("level")).select(
        *kept, "level", F.expr("shiftright(first + shiftleft(1L, level) - 1, level)").alias("a"), F.expr("shiftright(after, level)").alias("b")
    ).where("a < b")
    odd = F.array(F.when(F.col("a") % 2 == 1, F.col("a")), F.when(F.col("b") % 2 == 1, F.col("b") - 1))
    cut = fitting.select(*kept, "level", F.explode(odd).alias("span")).where("span IS NOT NULL")
    order = Window.partitionBy("start", "level", "span", *by).orderBy(F.desc("view_count"), key)
    leaders = cut.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top)
    length = F.expr("shiftleft(1L, level)")
    e = F.col("start") + F.col("span") * length * slide
    return leaders.select(*by, key, e.alias("e"), (e + (length - 1) * slide).alias("last"), "view_count")
