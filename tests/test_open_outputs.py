"""Queries whose exact values are open: checked by their stated laws or
against a brute-force restatement."""

from __future__ import annotations

import math
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import bruteforce as BF
from rankpanel.operators import history as H
from rankpanel.plans import jobs
from rankpanel.sources import pages as PG
from rankpanel.sources.tables import read_table


def test_approx_distinct_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    seg = H.segment_rows(read_table(spark, folder, "rankings"))
    exact = {r.year: (r.rows, r.n) for r in seg.groupBy("year").agg(
        F.count("*").alias("rows"),
        F.count_distinct("college_id", "academic_program_name_id").alias("n")).collect()}
    got = jobs.approx_distinct_entities_by_year(spark, folder).collect()
    assert {r.year for r in got} == set(exact)
    for r in got:
        rows, n = exact[r.year]
        assert r.rows == rows and abs(r.entities_estimate - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    vals = {}
    for r in read_table(spark, folder, "rankings").filter(F.col("closing_rank").isNotNull()).select(
            "academic_program_name_id", "year", "closing_rank").collect():
        vals.setdefault((r.academic_program_name_id, r.year), []).append(r.closing_rank)
    for r in jobs.approx_closing_quantiles_by_program(spark, folder).collect():
        v = sorted(vals[(r.academic_program_name_id, r.year)])
        n = len(v)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo = v[max(1, math.ceil(q * n - 0.01 * n)) - 1]
            hi = v[min(n, math.ceil(q * n + 0.01 * n)) - 1]
            assert lo <= got <= hi


def test_star_ids_stand_for_exact_names(spark, data_dir):
    folder = f"{data_dir}/odd"
    flat = read_table(spark, folder, "cutoffs")
    fact = jobs.build_star_schema(spark, folder)
    dims = jobs.name_dimensions(spark, folder)
    assert fact.count() == flat.count()
    joined = fact.join(flat.select("id", "institute", "academic_program_name"), "id")
    for id_col, name_col in (("college_id", "institute"),
                             ("academic_program_name_id", "academic_program_name")):
        pairs = joined.select(id_col, name_col).distinct()
        assert pairs.count() == pairs.select(id_col).distinct().count()
        assert pairs.count() == pairs.select(name_col).distinct().count()
    kinds = {r.kind: r["count"] for r in dims.groupBy("kind").count().collect()}
    assert kinds["college"] == flat.select("institute").distinct().count()
    assert kinds["program"] == flat.select("academic_program_name").distinct().count()
    by_kind = dims.groupBy("kind", "id").count()
    assert by_kind.filter("count > 1").count() == 0


def test_name_variants_match_plain_rule(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = pq.read_table(f"{folder}/colleges.parquet").to_pylist()
    groups = {}
    for r in rows:
        if r["name"] is None:
            continue
        key = re.sub(r"\s+", " ", r["name"].lower()).strip()
        groups.setdefault(key, []).append(r)
    want = {k: (sorted(x["id"] for x in v), sorted({x["name"] for x in v}, key=lambda s: s.encode("utf-8")))
            for k, v in groups.items() if len(v) >= 2}
    got = {r.normal_name: (list(r.ids), list(r.names))
           for r in jobs.college_name_variants(spark, folder).collect()}
    assert got == want


def test_scraped_rows_match_plain_parse(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    want = {}
    for p in pq.read_table(f"{folder}/page_captures.parquet").to_pylist():
        if not p["url"].lower().startswith(("http:", "https:")):
            continue
        m = re.search(r"/([0-9]{4})/round-([0-9]+)/", p["url"])
        if not m:
            continue
        found, rows = PG.first_table(p["html"])
        if PG.table_status(found, rows) != "ok":
            continue
        for i, cells in enumerate(rows[1:], start=2):
            reason, vals = BF.parse_line("#".join(cells))
            if reason is None:
                want[(p["page_id"], i)] = vals + (int(m.group(1)), int(m.group(2)))
    got = {(r.page_id, r.row_no): tuple(r)[2:] for r in jobs.scrape_to_rankings(spark, folder).collect()}
    assert got == want
