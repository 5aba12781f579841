"""Extraction of the cut-off table from captured result pages.

A captured page is (page_id, url, html). Only http and https captures are
read, and only the first ``<table>`` of a page counts. The URL check and a
cheap test for the text ``<table`` run as JVM expressions; only pages that
may hold a table reach Python, where the standard-library HTML parser walks
the first table in Arrow batches (``mapInArrow``), of which only some pages are
Python objects at a time. Input batches are capped in bytes by
``spark.sql.execution.arrow.maxBytesPerBatch``, so large pages do not build
large batches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankpanel.sources.snapshots import parse_data_lines

STATUS_SCHEMA = "page_id bigint, status string, row_count int, rows array<array<string>>"

_SPACE_RUN = re.compile(r"\s+")
_CHUNK = 16384
_PAGES = 50


class FirstTableParser(HTMLParser):
    """Collects the rows of the first table: head rows, body rows, foot rows.

    Character references are decoded by the parser; ``<br>`` becomes a space;
    script and style content is skipped; a cell left open ends at the next
    cell, row or table tag; the text of a nested table stays in its outer
    cell.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found = False
        self.done = False
        self.depth = 0
        self.skip = 0
        self.section = "body"
        self.parts: dict[str, list[list[str]]] = {"head": [], "body": [], "foot": []}
        self.row: list[str] | None = None
        self.cell: list[str] | None = None
        self.row_section = "body"

    def _end_cell(self) -> None:
        if self.cell is not None and self.row is not None:
            self.row.append(_SPACE_RUN.sub(" ", "".join(self.cell)).strip())
        self.cell = None

    def _end_row(self) -> None:
        self._end_cell()
        if self.row is not None:
            self.parts[self.row_section].append(self.row)
        self.row = None

    def _start_row(self) -> None:
        self._end_row()
        self.row = []
        self.row_section = self.section

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag in ("script", "style"):
            self.skip += 1
            return
        if tag == "table":
            if not self.found:
                self.found = True
                self.depth = 1
            else:
                self.depth += 1
                self._space()
            return
        if not self.found:
            return
        if self.depth > 1:
            if tag in ("br", "td", "th", "tr"):
                self._space()
            return
        if tag in ("thead", "tbody", "tfoot"):
            self._end_row()
            self.section = {"thead": "head", "tbody": "body", "tfoot": "foot"}[tag]
        elif tag == "tr":
            self._start_row()
        elif tag in ("td", "th"):
            self._end_cell()
            if self.row is None:
                self._start_row()
            self.cell = []
        elif tag == "br":
            self._space()

    def handle_startendtag(self, tag, attrs):
        if tag == "br":
            if not self.done and self.found:
                self._space()
            return
        self.handle_starttag(tag, attrs)
        if tag in ("td", "th", "tr", "table", "script", "style"):
            self.handle_endtag(tag)

    def _space(self) -> None:
        if self.cell is not None and not self.skip:
            self.cell.append(" ")

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
            return
        if self.done or not self.found:
            return
        if tag == "table":
            if self.depth == 1:
                self._end_row()
                self.done = True
            else:
                self.depth -= 1
                self._space()
            return
        if self.depth > 1:
            return
        if tag in ("td", "th"):
            self._end_cell()
        elif tag == "tr":
            self._end_row()
        elif tag in ("thead", "tbody", "tfoot"):
            self._end_row()
            self.section = "body"

    def handle_data(self, data):
        if self.skip or self.done or self.cell is None:
            return
        self.cell.append(data)

    def rows(self) -> list[list[str]]:
        self._end_row()
        return self.parts["head"] + self.parts["body"] + self.parts["foot"]


def first_table(html: str) -> tuple[bool, list[list[str]]]:
    """(whether a table element exists, its rows of cleaned cell texts)."""
    p = FirstTableParser()
    for i in range(0, len(html), _CHUNK):
        p.feed(html[i:i + _CHUNK])
        if p.done:
            break
    if not p.done:
        p.close()
    return p.found, p.rows()


def table_status(found: bool, rows: list[list[str]]) -> str:
    """'no_table', 'empty_table' (the rows as '#'-joined text are only white
    space) or 'ok'."""
    if not found:
        return "no_table"
    text = "".join("#".join(r) + "\n" for r in rows)
    return "ok" if text.strip() else "empty_table"


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse pages one after the other, and hand their rows on ``_PAGES`` pages at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _PAGES):
            part = batch.slice(start, _PAGES)
            statuses, counts, all_rows = [], [], []
            for html in part.column("html"):
                found, rows = first_table(html.as_py()) if html.is_valid else (False, [])
                status = table_status(found, rows)
                statuses.append(status)
                counts.append(len(rows) if status == "ok" else 0)
                all_rows.append(rows if status == "ok" else [])
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), pa.array(statuses, pa.string()), pa.array(counts, pa.int32()),
                 pa.array(all_rows, pa.list_(pa.list_(pa.string())))], ["page_id", "status", "row_count", "rows"])


def supported_url(url) -> F.Column:
    """http or https, scheme letter case ignored."""
    low = F.lower(url)
    return low.startswith("http:") | low.startswith("https:")


def page_tables(pages: DataFrame) -> DataFrame:
    """One row per page: status, row count and (for 'ok' pages) the table rows.

    Pages whose html lacks the text ``<table`` reach Python without their html
    and come back 'no_table'; unsupported URLs never reach Python.
    """
    ok_url = supported_url(F.col("url"))
    may_have = F.lower(F.col("html")).contains("<table")
    unsupported = pages.filter(~ok_url).select(
        "page_id", F.lit("unsupported_url").alias("status"), F.lit(0).alias("row_count"),
        F.lit(None).cast("array<array<string>>").alias("rows"))
    parsed = (pages.filter(ok_url)
              .select("page_id", F.when(may_have, F.col("html")).alias("html"))
              .mapInArrow(_extract_batches, STATUS_SCHEMA))
    return unsupported.unionByName(parsed)


def page_scrape_status(pages: DataFrame) -> DataFrame:
    return page_tables(pages).select("page_id", "status", "row_count")


def scrape_page_tables(pages: DataFrame) -> DataFrame:
    """One row per table row of every 'ok' page, numbered from 1."""
    t = page_tables(pages).filter(F.col("status") == "ok")
    return t.select("page_id", F.posexplode("rows").alias("pos", "cells")).select(
        "page_id", (F.col("pos") + 1).cast("int").alias("row_no"), "cells")


def table_lines(table_rows: DataFrame, sep: str = "#") -> DataFrame:
    """Each table row as snapshot text: cells joined with ``sep``, unescaped."""
    return table_rows.select("page_id", "row_no", F.array_join("cells", sep).alias("line"))


def write_page_files(lines: DataFrame, path: str) -> None:
    """One UTF-8 text file per page, lines in row order, each ending in a newline.

    All rows of a page go to one task (hash by page) and are sorted there,
    so the partitioned writer opens exactly one file per page.
    """
    (lines.repartition("page_id").sortWithinPartitions("page_id", "row_no")
     .select("page_id", "line").write.mode("errorifexists").partitionBy("page_id").text(path))


# The path of a URL, without scheme, host, query and fragment.
URL_PATH_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"
# Year and round of a results page, from '/<yyyy>/round-<n>/' in its URL's path.
URL_PERIOD_PATTERN = r"/([0-9]{4})/round-([0-9]+)/"


def scrape_to_rankings(pages: DataFrame) -> DataFrame:
    """Flat cut-off rows from 'ok' pages with a period in the URL.

    Row 1 of each table is its header and is dropped; the other rows are
    joined with '#' and parsed exactly like snapshot data lines.
    """
    path = F.regexp_extract("url", URL_PATH_PATTERN, 1)
    with_period = pages.filter(path.rlike(URL_PERIOD_PATTERN)).select(
        "page_id", "url", "html",
        F.regexp_extract(path, URL_PERIOD_PATTERN, 1).try_cast("int").alias("year"),
        F.regexp_extract(path, URL_PERIOD_PATTERN, 2).try_cast("int").alias("round"))
    rows = scrape_page_tables(with_period.select("page_id", "url", "html"))
    lines = table_lines(rows.filter(F.col("row_no") > 1))
    periods = with_period.select("page_id", "year", "round")
    parsed = parse_data_lines(lines.join(periods, "page_id"))
    return parsed.filter("loads").select(
        "page_id", "row_no", "institute", "academic_program_name", "quota", "seat_type", "gender",
        "opening_rank", "closing_rank", "year", "round")
