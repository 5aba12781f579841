"""Round trip of pages through web archives."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from rankpanel.llm import web_archives
from rankpanel.session import work_dir


def test_pages_survive_the_round_trip(spark):
    body = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n</p>" * 4
    rows = [(3, "http://a/3", body), (1, "http://a/1\nx", body), (2, None, body), (4, "http://a/4", "short"),
            (5, "http://a/5", "short"), (6, "http://a/6", None), (7, "http://a/7", ""), (8, "http://a/8", body + "!")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = work_dir(spark, "archives")
    web_archives.write_archives(pages, path)
    got = {r.page_id: r for r in web_archives.read_archives(spark, path).collect()}
    assert len(got) == len(rows)
    for i, _, html in rows:
        data = (html or "").encode()
        again = i in (2, 3)
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 1) if again else ("response", None))
    assert got[1].url == "http://a/1%0Ax" and got[2].url is None


@pytest.mark.parametrize("tail", ["", "\r", "\r\n", "\r\n\r", "\r\n\r\n", "\r\n\r\n\r\n", "\n\r\n", "\r\r\n\r\n\r"])
def test_payloads_may_end_like_records(spark, tail):
    htmls = [tail, "a" + tail, "\r\n\r\n" + tail, "b" * 70_000 + tail, "c" + tail]
    pages = spark.createDataFrame(list(enumerate(htmls)), "page_id long, html string").withColumn("url", F.lit("u"))
    path = work_dir(spark, "archives")
    web_archives.write_archives(pages.coalesce(1), path, least=10 ** 6)
    got = {r.page_id: r.payload_digest for r in web_archives.read_archives(spark, path).collect()}
    assert got == {i: hashlib.sha256(h.encode()).hexdigest() for i, h in enumerate(htmls)}


def test_a_cut_archive_is_an_error():
    whole = [b"WARC/1.1\r\nContent-Length: 9", b"abc", b"de"]
    assert [body for _, body in web_archives.records(whole)] == [b"abc\r\n\r\nde"]
    with pytest.raises(ValueError, match="within a record"):
        list(web_archives.records(whole[:2]))


def test_no_pages(spark):
    path = work_dir(spark, "archives")
    web_archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert web_archives.read_archives(spark, path).count() == 0
