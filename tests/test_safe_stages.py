"""Stages that must not lose rows or change values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rankpanel.session import work_dir
from rankpanel.sources import pages, snapshots
from rankpanel.streaming import snapshots as streams


def test_header_quotes_count_at_the_start_of_a_field_only(spark):
    rows = [("r/2020/round1.psv", 1, 'Institute#Academic "Program Name#"Quota#x"#Rank'), ("r/2020/round2.psv", 1, '#a"')]
    lines = spark.createDataFrame(rows, "path string, line_no int, line string").withColumn("arrived_at", F.lit(0).cast("timestamp"))
    got = {r.path[-5]: r.columns for r in snapshots.normalize_headers(lines).collect()}
    assert got == {"1": ["institute", 'academic_"program_name', "quota#x", "rank"], "2": ["", 'a"']}


def test_the_period_comes_from_the_path_of_a_url(spark):
    cells = "".join(f"<td>{c}</td>" for c in ("I", "P", "AI", "OPEN", "Gender-Neutral", "1", "2"))
    html = f"<table><tr><th>h</th></tr><tr>{cells}</tr></table>"
    rows = [(1, "https://h/2021/round-3/x", html), (2, "https://h/x?next=/2021/round-3/", html)]
    got = pages.scrape_to_rankings(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [(r.page_id, r.year, r["round"]) for r in got] == [(1, 2021, 3)]


def test_streamed_ids_have_no_gaps(spark):
    base = work_dir(spark, "stream")
    header = "Institute#Academic Program Name#Quota#Seat Type#Gender#Opening Rank#Closing Rank"
    for n in range(3):
        rows = [(f"r/2020/round{n * 2 + f}.psv", i, header if i == 1 else "I#P#AI#OPEN#Gender-Neutral#1#2")
                for f in (1, 2) for i in range(1, 5)]
        (spark.createDataFrame(rows, "path string, line_no int, line string").coalesce(1)
         .withColumn("arrived_at", F.lit(n).cast("timestamp")).write.mode("append").parquet(f"{base}/in"))
    lines = streams.read_landing(spark, f"{base}/in", streams.LINES_SCHEMA)
    streams.stream_load_snapshots(lines, f"{base}/out", f"{base}/state").awaitTermination()
    ids = [r.id for r in streams.read_stream_load(spark, f"{base}/out").collect()]
    assert sorted(ids) == list(range(1, 19))
