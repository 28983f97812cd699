"""Window counting and the arrival-order maximum against brute force on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

import pytest
from pyspark.sql import types as T

from viewrank import session
from viewrank.operators import copies, ranking, visits
from viewrank.operators.arrival import with_prior_max
from viewrank.operators.ordered import ordered_parts, ordered_places
from viewrank.operators.ranking import rank_all, rank_in_window, top_n
from viewrank.operators.windows import window_counts
from viewrank.plans import pages, traffic

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
ROW = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("key", T.StringType()),
    ]
)


def _rows(seed: int, n: int = 400):
    """Records of three partitions: offsets rise with record time, event times lag or lead,
    some records are stored twice, several share one record time, and some keys or event times are null."""
    rng = random.Random(seed)
    rows, clock = [], {p: 0 for p in range(3)}
    for i in range(n):
        p = rng.randrange(3)
        clock[p] += rng.choice([0, 0, 1, 7, 500, 1000, 90_000])
        ts = EPOCH + dt.timedelta(milliseconds=clock[p])
        lag = rng.choice([0, 1, 2, 30, 700, 4000, -60])
        ev = None if rng.random() < 0.03 else (ts - dt.timedelta(seconds=lag)).replace(microsecond=0)
        key = None if rng.random() < 0.05 else rng.choice(["/a", "/b", "/a?x=1", "/c"])
        off = sum(1 for r in rows if r[0] == p)
        rows.append((p, off, ts, ev, key))
        if rng.random() < 0.05:
            rows.append((p, off, ts, ev, key))
    return rows


def _brute_prior(rows):
    out = {}
    for r in rows:
        earlier = [o[3] for o in rows if (o[2], o[0], o[1]) < (r[2], r[0], r[1]) and o[3] is not None]
        out[(r[0], r[1])] = max(earlier) if earlier else None
    return out


@pytest.fixture
def many_parts(spark):
    """Keep small parts apart, as large ones are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("one_time", [False, True])
@pytest.mark.parametrize("seed", [1, 2])
def test_prior_max_matches_brute_force(spark, many_parts, seed, one_time):
    rows = [(r[0], r[1], EPOCH, *r[3:]) if one_time else r for r in _rows(seed)]
    df = spark.createDataFrame(rows, ROW)
    got = with_prior_max(df, "event_time").collect()
    assert len(got) == len(rows)
    want = _brute_prior(rows)
    for r in got:
        expected = want[(r["partition"], r["offset"])]
        if expected is not None:
            expected = expected.astimezone(dt.timezone.utc).replace(tzinfo=None)
        seen = r["prior_max"]
        # A stored copy may count its twin, whose event time equals its own.
        assert seen == expected or (seen == r["event_time"] and (expected is None or expected < seen)), r


def test_records_of_one_time_spread_over_parts(spark, many_parts):
    rows = [(r[0], r[1], EPOCH, *r[3:]) for r in _rows(3)]
    parts = ordered_parts(spark.createDataFrame(rows, ROW), "timestamp", "partition", "offset")
    assert parts.select("_part").distinct().count() > 4


def test_every_key_of_one_large_window_is_ranked(spark, many_parts):
    rng = random.Random(4)
    counts = [(EPOCH + dt.timedelta(seconds=5 * (i % 50 == 0)), f"/{i}", rng.randrange(9)) for i in range(600)]
    df = spark.createDataFrame(counts, "window_end timestamp, url string, view_count long")
    got = {(r["window_end"], r["url"]): r["rank"] for r in rank_all(df, "url").collect()}
    want = {(r["window_end"], r["url"]): r["rank"] for r in rank_in_window(df, "url").collect()}
    assert len(got) == 600 and got == want


def _brute_counts(rows, size, slide):
    counts = Counter()
    for r in rows:
        if r[3] is None:
            continue
        t = int(r[3].timestamp())
        p = t - t % slide
        for e in range(p + slide, p + size + 1, slide):
            counts[(r[4], e)] += 1
    return counts


@pytest.mark.parametrize("size,slide,block", [(600, 5, None), (600, 5, 5), (3600, 300, 900), (60, 60, None)])
def test_window_counts_match_brute_force(spark, size, slide, block):
    rows = _rows(3)
    df = spark.createDataFrame(rows, ROW).where("event_time IS NOT NULL")
    got = window_counts(df, "key", size, slide, block=block).collect()
    have = Counter({(r["key"], int(r["window_end"].replace(tzinfo=dt.timezone.utc).timestamp())): r["view_count"] for r in got})
    assert len(got) == len(have)
    assert have == _brute_counts(rows, size, slide)


def test_window_counts_reject_a_block_off_the_slide(spark):
    df = spark.createDataFrame(_rows(4, 10), ROW)
    with pytest.raises(ValueError):
        window_counts(df, "key", 600, 5, block=7)


@pytest.mark.parametrize("size, slide, n", [(600, 5, 2), (3600, 300, 1), (60, 60, 3)])
def test_leading_counts_rank_like_all_counts(spark, size, slide, n):
    df = spark.createDataFrame(_rows(5), ROW).where("event_time IS NOT NULL")
    every = window_counts(df, "key", size, slide, by=["partition"])
    leading = window_counts(df, "key", size, slide, top=n, by=["partition"])
    ranked = [sorted(map(str, top_n(counts, "key", n, by=["partition"]).select("partition", "window_end", "rank", "key", "view_count").collect())) for counts in (every, leading)]
    assert ranked[0] == ranked[1] and ranked[0]


def test_long_tail_of_a_window_is_not_ranked(spark):
    rows = [(EPOCH + dt.timedelta(seconds=i % 600), f"/{i}") for i in range(6000)]
    df = spark.createDataFrame(rows, "event_time timestamp, key string")
    leading = window_counts(df, "key", 600, 5, top=1)
    assert leading.count() < window_counts(df, "key", 600, 5).count() / 50


def test_copies_are_found_by_short_digests(spark, monkeypatch):
    """What is sent and stored for each record doesn't grow with its payload, and is 16 bytes."""
    stored = []

    def noted(rows, *order):
        stored.extend(r["n"] for r in rows.selectExpr("octet_length(content) AS n").collect())
        return ordered_parts(rows, *order)

    monkeypatch.setattr(copies, "ordered_parts", noted)
    contents = [(None, b"a" * 999), (b"", b"a" * 999), (None, b"a" * 999), (b"a", b"b"), (b"", b"a" * 999), (b"ab", b""), (None, b"a" * 999)]
    rows = [(bytearray(k) if k is not None else None, bytearray(v), "t", 0, i) for i, (k, v) in enumerate(contents)]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    found = {(r["offset"], r["previous_offset"]) for r in copies.duplicate_records(records).collect()}
    assert found == {(2, 0), (4, 1), (6, 2)}
    assert stored == [16] * 6


def test_visits_take_more_partitions_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(i % 7, "pv", start + dt.timedelta(minutes=20 * i)) for i in range(195)]
    behavior = spark.createDataFrame(rows, "user_id long, behavior string, event_time timestamp")
    partitions = session.partitions_for(behavior)
    assert partitions == 20 and session.partitions_for(behavior.limit(5)) == 8
    found = visits.user_visits(behavior, 1800, partitions)
    assert found.rdd.getNumPartitions() == 20
    assert found.count() == 195  # a user's actions are 140 minutes apart


def test_shuffles_of_a_larger_archive_begin_with_more_partitions(spark, monkeypatch, capsys, tmp_path):
    # Made-up log lines.
    lines = [(None, f"10.0.0.1 - - 02/03/2026:00:00:{i % 60:02} +0000 GET /{i}".encode(), "t", 0, i, EPOCH, 0) for i in range(400)]
    records = spark.createDataFrame(lines, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    records.write.parquet(f"{tmp_path}/access_records.parquet")
    monkeypatch.setattr(session, "TASK_ROWS", 20)
    with session.settings(spark, {session.INITIAL_PARTITIONS: "1"}):
        pages.leaderboard_wide(spark, str(tmp_path)).explain()
    assert set(re.findall(r"hashpartitioning\(.*?, (\d+)\)", capsys.readouterr().out)) == {"20"}


def test_full_rankings_are_dealt_out_once(spark, capsys):
    """Once the rows lie in rank order, numbering them moves none of them to another task."""
    rows = [(EPOCH + dt.timedelta(seconds=5 * (i % 3)), f"k{i * 7 % 100:02}", i % 4) for i in range(100)]
    counts = spark.createDataFrame(rows, "window_end timestamp, key string, view_count long")
    ranked = rank_all(counts, "key")
    ranked.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert {tuple(r) for r in ranked.collect()} == {tuple(r) for r in rank_in_window(counts, "key").collect()}


@pytest.mark.parametrize("size, slide, part_rows", [(600, 5, 500), (3600, 300, 7), (60, 60, 10**6)])
def test_runs_rank_like_their_windows(spark, monkeypatch, size, slide, part_rows):
    monkeypatch.setattr(ranking, "PART_ROWS", part_rows)
    df = spark.createDataFrame(_rows(6), ROW).where("event_time IS NOT NULL")  # some keys are null
    ranked = rank_all(window_counts(df, "key", size, slide, as_runs=True), "key", slide)
    want = rank_in_window(window_counts(df, "key", size, slide), "key")
    columns = ["window_end", "rank", "key", "view_count"]
    got = sorted(str(tuple(r)) for r in ranked.select(columns).collect())
    assert got == sorted(str(tuple(r)) for r in want.select(columns).collect()) and got
    assert rank_all(window_counts(df.limit(0), "key", size, slide, as_runs=True), "key", slide).count() == 0


def test_page_ranking_deals_out_runs_instead_of_windows(spark, monkeypatch, tmp_path):
    dealt = []

    def noted(rows, *order, **options):
        dealt.append(rows.count())
        return ordered_places(rows, *order, **options)

    monkeypatch.setattr(ranking, "ordered_places", noted)
    # Made-up log lines, each with a URL of its own.
    lines = [(None, f"10.0.0.1 - - 02/03/2026:00:00:{i:02} +0000 GET /{i}".encode(), "t", 0, i, EPOCH, 0) for i in range(60)]
    records = spark.createDataFrame(lines, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    records.write.parquet(f"{tmp_path}/access_records.parquet")
    assert pages.page_rank_in_window(spark, str(tmp_path)).count() == 60 * 120
    assert 60 <= sum(dealt) <= 2 * 60


def test_log_lines_are_counted_by_compiled_code(spark, capsys, tmp_path):
    """Java doesn't compile methods of 8,000 bytes and more, and runs them several times slower."""
    records = spark.createDataFrame([], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    records.write.parquet(f"{tmp_path}/access_records.parquet")
    counts = traffic.crawler_share(spark, str(tmp_path))
    with session.settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        counts.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_rows_without_event_time_are_in_no_window(spark):
    df = spark.createDataFrame(_rows(7), ROW)
    assert df.where("event_time IS NULL").count() > 0
    got = Counter({(r["key"], int(r["window_end"].replace(tzinfo=dt.timezone.utc).timestamp())): r["view_count"] for r in window_counts(df, "key", 3600, 300).collect()})
    assert got == _brute_counts(_rows(7), 3600, 300)
