"""Captured-page extraction: hand-made pages and the stored captures."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from rankpanel.plans import jobs
from rankpanel.sources import pages as PG

PAGE_SCHEMA = "page_id bigint, url string, captured_at timestamp, html string"

# Made-up pages, several of them malformed on purpose.
CASES = [
    ("<table><tr><td>a</td></tr></table><table><tr><td>b</td></tr></table>", "ok", [["a"]]),
    ("<table><tr><th>h</th></tr><tr><td>A&nbsp;&amp;<br> B</td><td>x\n y</td></tr></table>",
     "ok", [["h"], ["A & B", "x y"]]),
    ("<table><tr>" + "<td></td>" * 7 + "</tr></table>", "ok", [[""] * 7]),
    ("<p>no table here</p>", "no_table", []),
    ("<table></table>", "empty_table", []),
    ("<table><tr><td> </td></tr></table>", "empty_table", []),
    ("<table><tr><td>a<td>b<tr><td>c</table>", "ok", [["a", "b"], ["c"]]),
    ("<table><tfoot><tr><td>f</td></tr></tfoot><tbody><tr><td>b</td></tr></tbody>"
     "<thead><tr><th>h</th></tr></thead></table>", "ok", [["h"], ["b"], ["f"]]),
    ("<table><tr><td>a<script>var s = '<td>x</td>';</script>b</td></tr></table>", "ok", [["ab"]]),
    ("<div>notice</div><TABLE><TR><TD>Up</TD></TR></TABLE>", "ok", [["Up"]]),
]


@pytest.mark.parametrize("html,status,rows", CASES)
def test_first_table(html, status, rows):
    found, got = PG.first_table(html)
    assert PG.table_status(found, got) == status
    if status == "ok":
        assert got == rows


def test_status_and_rows_on_spark(spark):
    pages = [(i, "https://h.example/2020/round-2/x", None, h) for i, (h, _, _) in enumerate(CASES)]
    pages.append((100, "file:///saved/page.html", None, CASES[0][0]))
    pages.append((101, "HTTP://h.example/2021/round-1/x", None, CASES[1][0]))
    df = spark.createDataFrame(pages, PAGE_SCHEMA)
    status = {r.page_id: (r.status, r.row_count) for r in PG.page_scrape_status(df).collect()}
    for i, (_, st, rows) in enumerate(CASES):
        assert status[i] == (st, len(rows) if st == "ok" else 0)
    assert status[100] == ("unsupported_url", 0)
    assert status[101][0] == "ok"
    rows = {(r.page_id, r.row_no): list(r.cells) for r in PG.scrape_page_tables(df).collect()}
    assert rows[(1, 2)] == ["A & B", "x y"]


def test_stored_pages_match_parser(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    pages = pq.read_table(f"{folder}/page_captures.parquet").to_pylist()
    want_status, want_rows = {}, {}
    for p in pages:
        if not p["url"].lower().startswith(("http:", "https:")):
            want_status[p["page_id"]] = ("unsupported_url", 0)
            continue
        found, rows = PG.first_table(p["html"])
        st = PG.table_status(found, rows)
        want_status[p["page_id"]] = (st, len(rows) if st == "ok" else 0)
        if st == "ok":
            for i, r in enumerate(rows, start=1):
                want_rows[(p["page_id"], i)] = r
    got = {r.page_id: (r.status, r.row_count) for r in jobs.page_scrape_status(spark, folder).collect()}
    assert got == want_status
    rows = {(r.page_id, r.row_no): list(r.cells) for r in jobs.scrape_page_tables(spark, folder).collect()}
    assert rows == want_rows


def test_page_files(spark, tmp_path):
    df = spark.createDataFrame([(1, "https://h/2020/round-3/a", None, CASES[1][0]),
                                (2, "https://h/2020/round-3/b", None, CASES[6][0])], PAGE_SCHEMA)
    lines = PG.table_lines(PG.scrape_page_tables(df))
    out = str(tmp_path / "pages")
    PG.write_page_files(lines, out)
    for pid, want in ((1, "h\nA & B#x y\n"), (2, "a#b\nc\n")):
        folder = os.path.join(out, f"page_id={pid}")
        files = [f for f in os.listdir(folder) if f.endswith(".txt")]
        assert len(files) == 1
        assert open(os.path.join(folder, files[0]), encoding="utf-8").read() == want


def test_scrape_to_rankings(spark):
    # A made-up results page; its second row has a malformed rank.
    html = ("<table><thead><tr><th>Institute</th><th>Academic Program Name</th><th>Quota</th>"
            "<th>Seat Type</th><th>Gender</th><th>Opening Rank</th><th>Closing Rank</th></tr></thead>"
            "<tr><td> NIT X </td><td>CSE</td><td>AI</td><td>OPEN</td><td>Gender-Neutral</td>"
            "<td>10</td><td>20.0</td></tr>"
            "<tr><td>NIT X</td><td>CSE</td><td>OS</td><td>OPEN</td><td>Gender-Neutral</td>"
            "<td>10</td><td>20P</td></tr></table>")
    df = spark.createDataFrame([(7, "https://h/2023/round-4/institute/1", None, html)], PAGE_SCHEMA)
    got = [tuple(r) for r in PG.scrape_to_rankings(df).collect()]
    assert got == [(7, 2, "NIT X", "CSE", "AI", "OPEN", "Gender-Neutral", 10.0, 20.0, 2023, 4)]


def test_rows_leave_python_some_pages_at_a_time():
    import pyarrow as pa

    page = "<table><tr><td>a</td><td>b</td></tr></table>"
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(120)), "html": [page] * 119 + [None]})
    parts = list(PG._extract_batches(iter([batch])))
    assert [p.num_rows for p in parts] == [50, 50, 20]
    assert [r for p in parts for r in p.to_pydict()["rows"]] == [[["a", "b"]]] * 119 + [[]]
