"""WARC archives: round trips, revisits and payloads of many chunks. All pages are made up for the test."""

import gzip
import hashlib
import random

import pytest

from viewrank.llm.warc import page_chunks, read_archives, write_archives

PAGES = "page_id long, url string, html string, data string"


def test_round_trip(spark, tmp_path):
    rng = random.Random(1)
    big = "".join(rng.choices("abé\r\n", k=5000))
    texts = {1: "x" * 200, 2: "short", 3: "x" * 200, 4: big, 5: None, 6: "short", 7: "", 8: "WARC/1.1\r\n\r\n" * 30, 9: big, 0: "é" * 50, 11: "é" * 50, 12: "y" * 99, 13: "y" * 99}
    rows = [(i, None if i == 2 else f"http://a.example/{i}\r\nX: y", t, "other") for i, t in texts.items()] + [(None, "u", "x" * 200, "")]
    chunks = page_chunks(spark.createDataFrame(rows, PAGES), chunk_bytes=700)
    folder = str(tmp_path / "archives")
    assert write_archives(chunks, folder, archive_bytes=1500) == len(rows)
    records = read_archives(spark, folder, chunk_bytes=333).collect()
    payloads, last = {}, {}
    for r in sorted(records, key=lambda r: r.chunk):
        payloads[r.record_id] = payloads.get(r.record_id, b"") + (r.data or b"")
        assert len(r.data or b"") <= 333
        if r.payload_digest:
            last[r.record_id] = r
    assert len(last) == len(rows)
    refers = {3: 1, 9: 4, 11: 0, None: 1}
    for i, _, text, _ in rows:
        name, data = f"urn:page:{'' if i is None else i}", (text or "").encode()
        r = last[name]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        if i in refers:
            assert (r.record_type, r.refers_to, payloads[name]) == ("revisit", f"urn:page:{refers[i]}", b"")
        else:
            assert (r.record_type, r.refers_to, payloads[name]) == ("response", None, data)
    short = read_archives(spark, folder, payloads=False)
    assert sorted(short.select("record_id", "payload_bytes", "payload_digest").collect()) == sorted((r.record_id, r.payload_bytes, r.payload_digest) for r in last.values())


def test_archives_that_break_off(spark, tmp_path):
    folder = tmp_path / "archives"
    write_archives(page_chunks(spark.createDataFrame([(1, "u", "z" * 900, "")], PAGES)), str(folder))
    (path,) = folder.glob("*.warc.gz")
    whole = gzip.decompress(path.read_bytes())
    path.write_bytes(gzip.compress(whole[:-300]))
    with pytest.raises(Exception, match="cut off"):
        read_archives(spark, str(folder)).collect()


def test_no_pages(spark, tmp_path):
    folder = str(tmp_path / "archives")
    assert write_archives(page_chunks(spark.createDataFrame([], PAGES)), folder) == 0
    assert read_archives(spark, folder).count() == 0
