"""A text log split over many tasks gives the same records and rankings as the topic it was written from."""

from __future__ import annotations

import duckdb
import pytest

from oracle import data_dir
from viewrank.plans.pages import hot_pages
from viewrank.session import settings
from viewrank.sources.topics import text_records

SPLITS = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "0"}


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    """The stored lines in arrival order, as a table and as two text files; lines that a text file can't hold are left out."""
    folder = tmp_path_factory.mktemp("log")
    table = f"{folder}/access_records.parquet"
    duckdb.sql(f"""COPY (SELECT * FROM '{data_dir("sf0.001")}/access_records.parquet'
        WHERE value IS NOT NULL AND NOT regexp_matches(decode(value), '[\\r\\n]') ORDER BY timestamp, "partition", "offset") TO '{table}'""")
    lines = [v for (v,) in duckdb.sql(f"SELECT value FROM '{table}'").fetchall()]
    (folder / "text").mkdir()
    for name, part in (("a.log", lines[:900]), ("b.log", lines[900:])):
        (folder / "text" / name).write_bytes(b"".join(bytes(v) + b"\n" for v in part))
    return folder, [bytes(v) for v in lines]


def test_text_records(spark, archive):
    folder, lines = archive
    with settings(spark, SPLITS):
        records = text_records(spark, str(folder / "text"), "web")
        found = sorted((r.offset, bytes(r.value)) for r in records.collect())
    assert found == list(enumerate(lines))


def test_hot_pages_over_a_text_log(spark, archive):
    folder, _ = archive
    with settings(spark, SPLITS):
        text_records(spark, str(folder / "text"), "web").write.parquet(str(folder / "replayed" / "access_records.parquet"))
    want = sorted(map(tuple, hot_pages(spark, str(folder)).collect()))
    assert want and sorted(map(tuple, hot_pages(spark, str(folder / "replayed")).collect())) == want
