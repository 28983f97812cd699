"""Odd payloads, reports and repeated loads, with expected rows written by hand. All inputs are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from viewrank.functions.parsing import access_fields, behavior_fields
from viewrank.operators.ingest import BEHAVIOR_COLUMNS, parse_behavior, write_parsed_and_rejects
from viewrank.operators.leaderboard import report_rows
from viewrank.operators.windows import window_counts
from viewrank.plans.leaderboard import next_batch_id, write_page_leaderboard
from viewrank.operators.sinks import LeaderboardTable
from viewrank.sources.topics import json_with_position

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_extreme_event_times_never_stop_a_job(spark):
    times = {"-9223372036854775808": False, "9223372036854775807": False, "9223372036854": False, "9223371950000": True, "-1": True, "1e3": False}
    lines = spark.createDataFrame([(f"1,2,3,pv,{t}",) for t in times], "line string")
    fields = behavior_fields(F.col("line"))
    rows = lines.select("line", fields["ok"].alias("ok"), fields["event_time"].alias("event_time"))
    assert {r.line.split(",")[4]: r.ok for r in rows.select("line", "ok").collect()} == times
    counts = window_counts(rows.where("ok").select("event_time", F.lit("k").alias("key")), "key", 3600, 300)
    assert counts.agg(F.sum("view_count")).first()[0] == 24


@pytest.mark.parametrize("token, ok", [("17/05/2015:10:05:59", True), ("17/05/2015:10:05:60", False), ("32/05/2015:10:05:00", False), ("01/01/0000:00:00:00", False), ("17/05/2015:10:05:59\r", False)])
def test_log_times(spark, token, ok):
    line = spark.createDataFrame([(f"1.2.3.4 - - {token} +0000 GET /a\r",)], "line string")
    fields = access_fields(F.col("line"))
    assert tuple(line.select(fields["ok"], fields["url"]).first()) == (ok, "/a\r")


def test_report_lines(spark):
    head = "=" * 35 + "\n窗口结束时间：2026-03-02 00:00:05.0\n"
    texts = [
        head + "NO 1: 页面URL = /a\r 浏览量 = 3\nNO 2: 页面URL = /b 浏览量 = 2",
        head + "NO 1: 页面URL = /a 浏览量 = 3\r\nNO 2: 页面URL = /b 浏",
        head.replace("05.0", "60.0") + "NO 1: 页面URL = /a 浏览量 = 3\n",
        "",
    ]
    found = report_rows(spark.createDataFrame(list(enumerate(texts)), "report_id int, report string"), ["report_id"])
    assert sorted((r.report_id, r["rank"], r.url, r.view_count) for r in found.collect()) == [(0, 1, "/a\r", 3), (0, 2, "/b", 2), (1, 1, "/a", 3)]


def test_json_objects_keep_their_members(spark):
    good = ['{"a":{"b":null},"n":%s}' % ("9" * 50), " {} ", '{"partition":"x","c":1}', '{"t":"}"}\n']
    bad = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "[1]", "1,2,3,pv,4", "", None, '{"a":']
    rows = [("t", 3, i, None if v is None else bytearray(v.encode())) for i, v in enumerate(good + bad)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    found = {r.offset: json.loads(r.json) for r in json_with_position(records).collect()}
    assert found == {i: json.loads(v) | {"partition": 3, "offset": i} for i, v in enumerate(good)}


def test_repeated_and_further_leaderboard_loads(spark, tmp_path):
    tables, target = data_dir("sf0.001"), str(tmp_path / "board")
    first = write_page_leaderboard(spark, tables, target, batch_id=900_000).collect()
    assert sorted(map(tuple, write_page_leaderboard(spark, tables, target, batch_id=900_000).collect()), key=str) == sorted(map(tuple, first), key=str)
    board = LeaderboardTable(spark, target)
    write_page_leaderboard(spark, tables, target)
    loaded = {r.batch_id: r["count"] for r in board.rows().where("batch_id >= 900000").groupBy("batch_id").count().collect()}
    assert set(loaded) == {900_000, 900_001} and len(set(loaded.values())) == 1
    assert next_batch_id(board.rows()) == 900_002
    assert len(list((tmp_path / "board").glob("load_id=*"))) == 3


def test_every_record_is_in_one_of_two_tables(spark, tmp_path):
    lines = ["1,2,3,pv,1772409600", "", "1,2", "x,2,3,pv,5", "1,2,3,pv,1772409601,more"]
    rows = [("t", 0, i, bytearray(v.encode()), EPOCH) for i, v in enumerate(lines)] + [("t", 0, 9, None, EPOCH)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary, timestamp timestamp")
    path = str(tmp_path / "behavior")
    first = write_parsed_and_rejects(parse_behavior(records), path, BEHAVIOR_COLUMNS)
    assert (first.n_parsed, first.n_rejected) == (2, 4)
    assert sorted(r.offset for r in first.parsed.collect()) == [0, 4]
    assert sorted((r.offset, r.line) for r in first.rejects.collect()) == [(1, ""), (2, "1,2"), (3, "x,2,3,pv,5"), (9, None)]
    more = write_parsed_and_rejects(parse_behavior(records.where("offset = 0")), path, BEHAVIOR_COLUMNS, mode="append")
    assert (more.n_parsed, more.n_rejected, more.parsed.count(), more.rejects.count()) == (1, 0, 3, 4)
