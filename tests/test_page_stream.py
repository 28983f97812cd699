"""The hot pages stream on a short log with one line per micro-batch. All lines are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from viewrank.session import settings
from viewrank.sources.topics import archive_stream
from viewrank.streaming import pagewindows
from viewrank.streaming.pages import HotPagesStream, PageCountsStream

DAY = dt.datetime(2015, 5, 17, tzinfo=dt.timezone.utc)
P = "/presentations/"

# A disordered log: time, URL (None for a blank line), and how many published rankings the line changes.
TRACE = [
    ("10:25:49", P, 0), ("10:25:50", P, 0), ("10:25:51", P, 0), ("10:25:56", "/present", 0), ("10:25:57", "/present", 0),
    ("10:26:01", "/", 0), ("10:26:02", "/pre", 0), ("10:25:46", P, 3), ("10:26:03", "/pre", 0), ("10:25:56", "/present", 1),
    ("10:26:03", "/p", 0), ("10:25:56", "/pre", 1), ("10:25:05", "/pre", 11), (None, None, 0), ("10:26:08", P, 0),
    ("10:26:09", P, 0), ("10:25:49", P, 4), ("10:25:53", P, 3), ("10:25:43", P, 5), ("10:25:47", "/present", 4),
    ("10:25:54", P, 3), ("10:25:55", P, 2), (None, None, 0), ("10:14:55", P, 0), ("10:14:53", P, 0), (None, None, 0),
    ("10:25:56", P, 2), (None, None, 0), ("10:14:55", P, 0), (None, None, 0), ("10:25:58", P, 2),
]
# The last line of another method moves event time on, so that all windows are published.
END = ("10:50:00", "/end", "POST")


def second(clock: str) -> int:
    return int(DAY.timestamp()) + sum(int(x) * f for x, f in zip(clock.split(":"), (3600, 60, 1)))


@pytest.fixture(scope="module")
def trace(spark, tmp_path_factory):
    """A folder with one record file per line of the log, oldest first."""
    folder = tmp_path_factory.mktemp("records")
    lines = [f"192.0.2.9 - - 17/05/2015:{t} +0000 GET {url}" if t else "" for t, url, _ in TRACE]
    lines += [f"192.0.2.9 - - 17/05/2015:{END[0]} +0000 {END[2]} {END[1]}", ""]
    for i, line in enumerate(lines):
        record = {"value": [line.encode()], "topic": ["web"], "partition": pa.array([0], pa.int32()), "offset": [i], "timestamp": [DAY]}
        path = folder / f"{i:03d}.parquet"
        pq.write_table(pa.table(record), path)
        os.utime(path, (1e9 + i, 1e9 + i))
    return str(folder)


def windows(clock: str) -> range:
    start = second(clock) // 5 * 5
    return range(start + 5, start + 601, 5)


def test_trace(spark, trace, tmp_path):
    job = HotPagesStream(spark, str(tmp_path / "out"), str(tmp_path / "checkpoints"))
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        job.run_available(archive_stream(spark, trace, max_files_per_trigger=1))

    late = sorted((r.offset, r.url, r.event_time) for r in job.late_rows().collect())
    assert [o for o, _, _ in late] == [23, 24, 28]
    texts = [r.value for r in spark.read.text(str(tmp_path / "out" / "late_lines")).collect()]
    assert len(texts) == 3 and all(t.startswith("lates> ") for t in texts)

    rows = job.ranking_revisions().withColumn("end", F.unix_seconds("window_end")).collect()
    reached = list(accumulate([0, *(second(clock) if clock else 0 for clock, _, _ in TRACE)], max))
    changed = defaultdict(set)
    for r in rows:
        # A ranking also appears when its window falls due, which event time decides.
        if r.revision or r.end + 2 <= reached[max(r.batch_id - 1, 0)]:
            changed[r.batch_id].add(r.end)
        assert r.batch_id >= len(TRACE) or r.end + 2 <= reached[r.batch_id] < r.end + 61
    assert [len(changed[i]) for i in range(len(TRACE))] == [n for _, _, n in TRACE]

    counts = defaultdict(lambda: defaultdict(int))
    for i, (clock, url, _) in enumerate(TRACE):
        for end in windows(clock) if clock and i not in (23, 24, 28) else ():
            counts[end][url] += 1
    want = {
        (end, rank): (url, n)
        for end, found in counts.items()
        for rank, (url, n) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:3], 1)
    }
    current = job.current_rankings().withColumn("end", F.unix_seconds("window_end")).collect()
    assert {(r.end, r["rank"]): (r.url, r.view_count) for r in current} == want
    assert want[second("10:25:50"), 1] == (P, 4) and want[second("10:26:10"), 1] == (P, 13)


def test_count_changes(spark, trace, tmp_path):
    job = PageCountsStream(spark, str(tmp_path / "out"), str(tmp_path / "checkpoints"))
    job.run_available(archive_stream(spark, trace))
    counts = job.latest_counts()
    # In one micro-batch nothing is late yet, so all 26 requests count in all their windows.
    assert counts.agg(F.sum("view_count")).first()[0] == 26 * 120
    # Windows with the same count share a row, so that a request doesn't write one for each of its windows.
    assert spark.read.parquet(str(tmp_path / "out" / "changes")).count() <= 2 * 26


def test_leaders_of_all_frames_together(monkeypatch):
    """A task passes on n URLs for each window, however many frames its counts come in."""
    monkeypatch.setattr(pagewindows, "COMPARED", 4)
    rows = [(5 * (i % 7), 5 * (i % 7) + 20, f"/{i:02d}", 1 + i * i % 11) for i in range(40)]
    counts = pd.DataFrame(rows, columns=pagewindows.COUNT_COLUMNS).assign(**dict.fromkeys(pagewindows.LATE_COLUMNS))
    found = defaultdict(list)
    for frame in pagewindows.leading((counts[i:i + 3] for i in range(0, 40, 3)), 5, 2):
        for r in frame.itertuples():
            for end in range(r.first_end, r.last_end + 1, 5):
                found[end].append((-r.view_count, r.url))
    for end in range(0, 55, 5):
        assert sorted(found[end]) == sorted((-n, url) for first, last, url, n in rows if first <= end <= last)[:2]


class HeldState(dict):
    """State of one key, kept in memory."""

    def getMapState(self, name, key_schema, value_schema):
        return self

    def keys(self):
        return iter([*super().keys()])

    getValue, updateValue, removeKey = dict.get, dict.__setitem__, dict.pop

    def listTimers(self):
        return iter(())

    def registerTimer(self, ms):
        self.timer = ms


class Reached:
    def __init__(self, seconds: int):
        self.seconds = seconds

    def getCurrentWatermarkInMs(self) -> int:
        return self.seconds * 1000


def test_only_panes_of_open_windows_are_stored():
    """A micro-batch of many hours leaves no more state than one of some minutes, and the next one goes on from it."""
    panes, held = pagewindows.UrlPanes(600, 5, 61), HeldState()
    panes.init(held)

    def count(seconds, m):
        frame = pd.DataFrame({"url": "/a", "second": seconds}).assign(**{c: None for c in pagewindows.LATE_COLUMNS if c != "second"})
        found = pd.concat(panes.handleInputRows((0,), iter([frame]), Reached(m)))
        return {end: r.view_count for r in found.itertuples() for end in range(r.first_end, r.last_end + 1, 5)}

    first, last = range(600_000, 672_000, 60), 672_000 - 60
    assert set(count(first, 0).values()) == set(range(1, 11))
    assert len(held) == 2 and held.timer == 1000 * (671_400 + 595 + 61)
    again = count([last + 1], last)
    assert again == {end: sum(end - 600 <= s < end for s in (*first, last)) for end in range(last + 5, last + 601, 5)}
