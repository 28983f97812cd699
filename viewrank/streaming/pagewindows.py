"""Page windows as state of a stream: counts of every URL, and the ranking of every window.

Two stateful steps follow each other in one query:

* ``UrlPanes`` has one state row for each ten minutes of a group of URLs: how many
  requests fell into each slide of event time (a pane). A window's count is a sum
  of panes, so a request changes one number, not one for each of its windows.
  Neighbouring windows with the same count are given as one row. The step decides
  once for every request whether it counts or is too late for all its windows.
* ``WindowRankings`` has one state row for the windows of ten minutes: their
  leading URLs. It gets only the leaders of each batch and task, because counts never
  fall. Timers publish a window's first ranking and remove it at last.

Both steps judge by ``M``, the largest event time of all parsed records in
earlier micro-batches. URLs and windows are keyed in groups, because a call for
each single key would take longer than its work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

LATE_COLUMNS = ["topic", "partition", "offset", "ip", "user_id", "second"]
LATE = "topic string, partition int, offset long, ip string, user_id string, second long"
# One count holds for all windows from ``first_end`` to ``last_end``.
COUNT_COLUMNS = ["first_end", "last_end", "url", "view_count"]
COUNTS = f"first_end long, last_end long, url string, view_count long, {LATE}"
RANKED = f"window_end long, revision int, rank int, url string, view_count long, {LATE}"

# Groups that URLs are dealt to; at most so many tasks can count. A stream keeps the number it began with.
URL_GROUPS = 256

# Rows of COUNTS that are compared at once; each may stand for all windows of a request.
COMPARED = 50_000

# Before any event time is known, nothing is late.
NEVER = -(1 << 62)


def _event_second(timer_values) -> int:
    reached = timer_values.getCurrentWatermarkInMs()
    return reached // 1000 if reached > 0 else NEVER


def _frame(columns: dict, schema: str) -> pd.DataFrame:
    """A frame with the columns of ``schema``; those not given are null."""
    size = len(next(iter(columns.values())))
    return pd.DataFrame({name: columns.get(name, [None] * size) for name in (part.split()[0] for part in schema.split(", "))})


class UrlPanes(StatefulProcessor):
    """Counts the requests of a group of URLs; gives the window counts they change, and the late requests."""

    # A pane's or window's place is URL number * SPAN + second.
    SPAN = 1 << 40

    def __init__(self, size: int, slide: int, closes_after: int):
        self.size, self.slide, self.closes_after = size, slide, closes_after

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.panes = handle.getMapState("blocks", "block long", "url array<string>, start array<long>, requests array<long>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        m = _event_second(timerValues)
        new, reached = [], m
        for frame in rows:
            reached = max(reached, int(frame["second"].max()))
            starts = frame["second"] // self.slide * self.slide
            late = starts + self.size + self.closes_after <= m
            if late.any():
                found = frame[late]
                yield _frame({"first_end": -found["second"], "last_end": -found["second"], "url": found["url"]} | {c: found[c] for c in LATE_COLUMNS}, COUNTS)
            new.append(pd.DataFrame({"url": frame["url"], "start": starts})[~late].value_counts().rename("requests").reset_index())
        new = pd.concat(new).assign(new=True)
        if new.empty:
            return
        changed = set((new["start"] // self.size).unique().tolist())
        held = {block for (block,) in self.panes.keys()}
        near = held & {block + i for block in changed for i in (-1, 0, 1)}
        before = [pd.DataFrame(dict(zip(("url", "start", "requests"), self.panes.getValue((block,))))) for block in near]
        panes = pd.concat([new, *(x.assign(new=False) for x in before)]).groupby(["url", "start"], as_index=False).agg({"requests": "sum", "new": "any"})
        yield self._changes(panes, m)

        # The next micro-batch begins with an M of at least ``reached``, so panes that lie in no open window by then aren't stored.
        kept = {block for block in changed if self._closes(block) > reached}
        block = panes["start"] // self.size
        for number, found in panes[block.isin(kept)].groupby(block):
            self.panes.updateValue((number,), tuple(found[c].tolist() for c in ("url", "start", "requests")))
        if held | kept and next(iter(self.handle.listTimers()), None) is None:
            self._wake(min(held | kept))

    def _changes(self, panes: pd.DataFrame, m: int) -> pd.DataFrame:
        """The counts of all open windows that a new pane lies in: a pane adds to them from its own end on, for ``size`` seconds."""
        numbers, urls = pd.factorize(panes["url"])
        enters = numbers * self.SPAN + panes["start"].to_numpy() + self.slide
        requests, new = panes["requests"].to_numpy(), panes["new"].to_numpy().astype(np.int64)
        places, which = np.unique(np.concatenate([enters, enters + self.size]), return_inverse=True)
        views, touched = (np.cumsum(np.bincount(which, np.concatenate([x, -x])).astype(np.int64))[:-1] for x in (requests, new))
        number = (places + self.SPAN // 2) // self.SPAN
        first, last = places[:-1] - number[:-1] * self.SPAN, places[1:] - number[:-1] * self.SPAN - self.slide
        first = np.maximum(first, ((m - self.closes_after) // self.slide + 1) * self.slide)
        given = (touched > 0) & (first <= last)
        return _frame({"first_end": first[given], "last_end": last[given], "url": urls.to_numpy()[number[:-1][given]], "view_count": views[given]}, COUNTS)

    def _closes(self, block: int) -> int:
        return (block + 2) * self.size - self.slide + self.closes_after

    def _wake(self, block: int) -> None:
        self.handle.registerTimer(self._closes(block) * 1000)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        """Forget the panes that lie in no open window."""
        m = _event_second(timerValues)
        held = {block for (block,) in self.panes.keys()}
        gone = {block for block in held if self._closes(block) <= m}
        for block in gone:
            self.panes.removeKey((block,))
        if held - gone:
            self._wake(min(held - gone))
        return iter(())

    def close(self) -> None:
        pass


def _leaders(counts: pd.DataFrame, slide: int, n: int) -> pd.DataFrame:
    """The n URLs with the highest counts of each window, in the same columns."""
    counts = counts.sort_values("first_end")
    first, after, views = (counts[c].to_numpy(np.int64) for c in ("first_end", "last_end", "view_count"))
    after = after + slide
    # Between two neighbouring bounds, all windows have the same counts.
    bounds = np.unique(np.concatenate([first, after]))
    first, after = np.searchsorted(bounds, first), np.searchsorted(bounds, after)
    # A count that n others of a window exceed can't lead there; most rows are below that in all their windows.
    least = np.zeros(len(bounds), np.int64)
    level = 1
    while level <= views.max():
        high = views >= level
        reached = np.cumsum(np.bincount(first[high], minlength=len(bounds)) - np.bincount(after[high], minlength=len(bounds)))
        least[reached >= n] = level
        level *= 2
    able = views >= np.minimum.reduceat(least, np.stack([first, after], 1).ravel())[::2]
    first, length, which = first[able], (after - first)[able], np.flatnonzero(able)
    row = np.repeat(np.arange(len(which)), length)
    place = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
    could = views[which[row]] >= least[place]
    row, place = which[row[could]], place[could]
    order = np.lexsort((pd.factorize(counts["url"], sort=True)[0][row], -views[row], place))
    row, place = row[order], place[order]
    rank = np.arange(len(place)) - np.searchsorted(place, place)
    row, place = row[rank < n], place[rank < n]
    return counts.iloc[row].assign(first_end=bounds[place], last_end=bounds[place + 1] - slide)


def leading(frames: Iterator[pd.DataFrame], slide: int, n: int) -> Iterator[pd.DataFrame]:
    """Of the rows of COUNTS in a task, the n URLs with the highest counts of each window, and all late requests."""
    best, waiting, rows = [], [], 0
    for frame in frames:
        late = frame["view_count"].isna()
        if late.any():
            yield frame[late]
        waiting.append(frame.loc[~late, COUNT_COLUMNS])
        rows += len(waiting[-1])
        if rows >= COMPARED:
            best, waiting, rows = [_leaders(pd.concat(best + waiting), slide, n)], [], 0
    if rows:
        best = [_leaders(pd.concat(best + waiting), slide, n)]
    for found in best:
        yield _frame(dict(found.items()), COUNTS)


class WindowRankings(StatefulProcessor):
    """Keeps the leading URLs of neighbouring windows; gives a ranking when it is due and whenever a count changes later."""

    STATE = "window_end array<long>, url array<string>, view_count array<long>, published array<long>"

    def __init__(self, n: int, ranks_after: int, closes_after: int):
        self.n, self.ranks_after, self.closes_after = n, ranks_after, closes_after

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.top = handle.getValueState("top", self.STATE)

    def _held(self) -> pd.DataFrame:
        names = [part.split()[0] for part in self.STATE.split(", ")]
        return pd.DataFrame(dict(zip(names, self.top.get() or [[]] * len(names)))).astype({"window_end": "int64", "view_count": "int64", "published": "int64"})

    def _publish(self, top: pd.DataFrame, chosen: pd.Series) -> pd.DataFrame:
        """The chosen rankings; they count as published in ``top`` from now on."""
        found = top[chosen]
        ranked = _frame({
            "window_end": found["window_end"], "revision": found["published"],
            "rank": found.groupby("window_end").cumcount() + 1, "url": found["url"], "view_count": found["view_count"],
        }, RANKED)
        top.loc[chosen, "published"] += 1
        return ranked

    def _keep(self, top: pd.DataFrame, m: int) -> None:
        """Store the windows that can still change, and wake up when the next one is due or closes."""
        top = top[top["window_end"] + self.closes_after > m]
        if top.empty:
            self.top.clear()
            return
        self.top.update(tuple(top[c].tolist() for c in top.columns))
        waits = np.where(top["published"] == 0, self.ranks_after, self.closes_after)
        self.handle.registerTimer(int((top["window_end"] + waits).min()) * 1000)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        m, new = _event_second(timerValues), []
        for frame in rows:
            late = frame["view_count"].isna()
            if late.any():
                yield _frame({c: frame.loc[late, c] for c in ("url", *LATE_COLUMNS)}, RANKED)
            new.append(frame.loc[~late, ["window_end", "url", "view_count"]].astype({"view_count": "int64"}))
        counts = pd.concat(new)
        if counts.empty:
            return
        top = self._held()
        due = (top["published"] == 0) & (top["window_end"] + self.ranks_after <= m)
        if due.any():  # these were due before the new requests came
            yield self._publish(top, due)
        published = top.groupby("window_end")["published"].first()
        top = pd.concat([top[counts.columns], counts]).groupby(["window_end", "url"], as_index=False)["view_count"].max()
        top = top.sort_values(["window_end", "view_count", "url"], ascending=[True, False, True]).groupby("window_end").head(self.n)
        top["published"] = top["window_end"].map(published).fillna(0).astype("int64")
        changed = top["window_end"].isin(counts["window_end"]) & (top["window_end"] + self.ranks_after <= m)
        if changed.any():
            yield self._publish(top, changed)
        self._keep(top, m)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        m, top = _event_second(timerValues), self._held()
        due = (top["published"] == 0) & (top["window_end"] + self.ranks_after <= m)
        if due.any():
            yield self._publish(top, due)
        self._keep(top, m)

    def close(self) -> None:
        pass


def _still_after(condition: Column) -> Column:
    """The same condition, in a form that Spark doesn't move to before the watermark: a random number is below 1, not below 0."""
    return F.rand() < F.when(condition, 1).otherwise(0)


def window_counts_stream(parsed: DataFrame, size: int, slide: int, closes_after: int) -> DataFrame:
    """Rows of COUNTS for a stream of parsed access-log records.

    Each request changes the counts of its open windows, which are given with
    their new value (``each_window`` gives a row for each); ``view_count`` is null for a request that is too late for all of them.
    Records of other methods move event time, but don't count.
    """
    timed = parsed.withWatermark("event_time", "0 seconds").where(_still_after(F.col("method") == "GET"))
    # Without the watermarked column, Spark passes late rows on.
    requests = timed.select("url", F.unix_seconds("event_time").alias("second"), "topic", "partition", "offset", "ip", "user_id")
    grouped = requests.withColumn("group", F.pmod(F.xxhash64("url"), F.lit(URL_GROUPS)))
    return grouped.groupBy("group").transformWithStateInPandas(UrlPanes(size, slide, closes_after), COUNTS, "append", "eventTime")


def each_window(counts: DataFrame, slide: int) -> DataFrame:
    """Rows of COUNTS with one row, and its ``window_end``, for each window."""
    return counts.withColumn("window_end", F.explode(F.sequence("first_end", "last_end", F.lit(slide)))).drop("first_end", "last_end")


def window_rankings_stream(parsed: DataFrame, size: int, slide: int, n: int, ranks_after: int, closes_after: int) -> DataFrame:
    """Rows of RANKED: every published ranking of every window, and the requests too late for all windows (rank null)."""
    counts = window_counts_stream(parsed, size, slide, closes_after).mapInPandas(lambda frames: leading(frames, slide, n), COUNTS)
    grouped = each_window(counts, slide).withColumn("group", F.floor(F.col("window_end") / size))
    return grouped.groupBy("group").transformWithStateInPandas(WindowRankings(n, ranks_after, closes_after), RANKED, "append", "eventTime")
