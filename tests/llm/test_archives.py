"""WARC archives: exact round trip of payloads, revisits, and the order of the merged index."""

import hashlib
import random

from pyspark.sql import functions as F

from streetlens.llm import archives

LONG = "<p>" + "x" * 120 + "</p>"
# Made-up pages with line breaks like those that end a record.
PAGES = [
    (5, "http://b.example.com/1", LONG), (2, "http://a.example.com/", LONG), (9, "http://a.example.com/", LONG),
    (3, "https://c.org", None), (4, "https://c.org?q=1", ""), (6, None, "a\r\n\r\nb\r\n\r\nWARC/1.1\r\n\r\n"),
    (7, "http://x.org/a\r\nWARC-Type: x", "é😀" * 80), (8, "http://x.org/b", "short"), (10, "http://x.org/c", "short"),
    (None, "http://x.org/d", LONG), (2, "http://a.example.com/", LONG), (11, "http://x.org/e", "é😀" * 80 + "\r\n\r\n"),
]


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("value", F.lit(1))


def test_round_trip(spark, tmp_path):
    path = str(tmp_path / "warc")
    archives.write_archives(_pages(spark, PAGES), path, F.timestamp_seconds("page_id"), file_bytes=2000)
    index = archives.merge_runs(archives.capture_runs(spark, path)).orderBy("range", "place").collect()

    def expected(page_id, html):
        data = (html or "").encode()
        first = min(p for p, _, h in PAGES if h == html and p is not None)
        refers = first if len(data) >= 100 and first != page_id else None
        return page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers else "response", refers

    found = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in index]
    assert sorted(found, key=str) == sorted((expected(p, h) for p, _, h in PAGES), key=str)
    keys = [(r.url_key, r.captured, r.file, r.offset) for r in index]
    assert keys == sorted(keys)

    files = {r.path: bytes(r.content) for r in spark.read.format("binaryFile").load(path).collect()}
    payloads = {fields["WARC-Record-ID"]: payload for data in files.values() for _, fields, payload in archives.records(data) if fields["WARC-Type"] == "response"}
    assert payloads["<urn:page:6>"].decode() == PAGES[5][2]
    assert payloads["<urn:page:11>"].decode() == PAGES[-1][2]


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "warc")
    archives.write_archives(_pages(spark, []), path, F.timestamp_seconds("page_id"))
    assert archives.merge_runs(archives.capture_runs(spark, path)).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    draw = random.Random(1)
    for k in range(9):
        runs = [sorted((draw.randrange(20),) for _ in range(draw.randrange(6))) for _ in range(k)]
        assert list(archives.LoserTree(runs)) == sorted(x for run in runs for x in run)


def test_url_key():
    assert archives.url_key("http://News.Example.com/A?b") == "com,example,news)/A?b"
    assert archives.url_key("c.org") == "org,c)/"


def test_capture_times_are_utc_in_any_session_zone(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
        archives.write_archives(_pages(spark, [(0, "http://a.org", "x")]), str(tmp_path / "warc"), F.timestamp_seconds("page_id"))
        assert [r.captured for r in archives.capture_runs(spark, str(tmp_path / "warc")).collect()] == ["1970-01-01T00:00:00Z"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
