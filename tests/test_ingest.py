"""Snapshot loading against a plain-Python loader and hand-made dirty lines."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import bruteforce as BF
from rankpanel.plans import jobs
from rankpanel.sources import snapshots as S

LINES_SCHEMA = "path string, line_no int, line string, arrived_at timestamp"
HEADER = "Institute#Academic Program Name#Quota#Seat Type#Gender#Opening Rank#Closing Rank"


def _lines(spark, path, lines):
    rows = [(path, 1, HEADER, None)] + [(path, i + 2, l, None) for i, l in enumerate(lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_load_matches_plain_loader(spark, data_dir, dataset):
    folder = f"{data_dir}/{dataset}"
    rows = pq.read_table(f"{folder}/snapshot_lines.parquet").to_pylist()
    loaded, skipped = BF.load(rows)
    got = {(r.source_path, r.source_line): (r.institute, r.academic_program_name, r.quota,
                                            r.seat_type, r.gender, r.opening_rank,
                                            r.closing_rank, r.year, r.round)
           for r in jobs.load_snapshots(spark, folder).collect()}
    assert got == loaded
    quarantined = {(r.path, r.line_no): r.reason
                   for r in jobs.quarantine_snapshot_lines(spark, folder).collect()}
    assert quarantined == skipped
    report = jobs.snapshot_load_report(spark, folder).collect()
    assert sum(r.rows_inserted for r in report) == len(loaded)
    assert sum(r.rows_skipped for r in report) == len(skipped)


def test_dirty_lines(spark):
    # Deliberately malformed lines, made up for the test.
    lines = ["I#P#AI#OPEN#G#10#20", "I #P#AI#OPEN#G# 10 #1057910.0", "I#P#AI#OPEN#G#10#",
             "I##AI#OPEN#G#10#20", "I#P#AI#OPEN#G#10#20#x", "I#P#AI#OPEN#G#Gender-Neutral#20",
             '"I#J"#P#AI#OPEN#G#10#20', "I#P#AI#OPEN#G#10", "######", "",
             "I#P#AI#OPEN#G#10#20P", "I#P#AI#OPEN#G#10#20d", HEADER, "I#P#AI#OPEN#G#10#20\r",
             " I #P#AI#OPEN#G#\t5 #6"]
    df = _lines(spark, "r/2021/round3.psv", lines)
    got = {r.source_line: r for r in S.load_snapshots(df).collect()}
    assert (got[2].opening_rank, got[2].closing_rank) == (10.0, 20.0)
    assert (got[3].institute, got[3].opening_rank, got[3].closing_rank) == ("I", 10.0, 1057910.0)
    assert got[4].closing_rank is None
    assert got[5].academic_program_name == ""
    assert got[6].closing_rank == 20.0
    assert got[7].opening_rank == -1.0
    assert got[8].institute == "I#J"
    assert got[15].closing_rank == 20.0
    assert (got[16].institute, got[16].opening_rank) == ("I", 5.0)
    assert all(r.year == 2021 and r.round == 3 for r in got.values())
    reasons = {r.line_no: r.reason for r in S.quarantine_lines(df).collect()}
    assert reasons == {9: "short", 10: "blank", 11: "short", 12: "bad_rank", 13: "bad_rank",
                       14: "bad_rank"}
    report = S.load_report(df).first()
    assert report.rows_inserted + report.rows_skipped == len(lines)


def test_path_acceptance(spark):
    # Made-up paths, accepted and rejected shapes.
    paths = ["x/2021/round3.psv", "x/2021/Round03_final.psv", "2021/ROUND3.psv",
             "x/2021/round3 (1).psv", "x/2021/final.psv", "x/2021/round3.csv", "x/21/round3.psv",
             "x/2021/old/round3.psv", "x/2021/round.psv", "x/2021/round3.PSV"]
    df = spark.createDataFrame([(p, 1, HEADER, None) for p in paths], LINES_SCHEMA)
    got = {r.path: (r.accepted, r.year, r.round) for r in S.file_periods(df).collect()}
    for p in paths:
        want = BF.period(p)
        assert got[p] == ((True, *want) if want else (False, None, None)), p


def test_load_ids_are_gapless_in_load_order(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = pq.read_table(f"{folder}/snapshot_lines.parquet").to_pylist()
    loaded, _ = BF.load(rows)
    order = sorted(loaded, key=lambda k: (loaded[k][7], loaded[k][8], k[0].encode(), k[1]))
    lines = S.load_snapshots(spark.read.parquet(f"{folder}/snapshot_lines.parquet")).drop("id")
    # Small blocks force numbering to cross many block boundaries.
    got = S.assign_load_ids(lines, block_lines=7).select("source_path", "source_line", "id")
    by_id = sorted((r.id, (r.source_path, r.source_line)) for r in got.collect())
    assert [i for i, _ in by_id] == list(range(1, len(order) + 1))
    assert [k for _, k in by_id] == order


def test_more_rows_are_numbered_in_more_tasks(spark):
    rows = spark.range(6000).selectExpr("concat('a/2020/round', 1 + id % 3, '.psv') AS source_path", "2020 AS year",
                                        "cast(1 + id % 3 AS int) AS round", "cast(2 + id DIV 3 AS int) AS source_line")
    got = S.assign_load_ids(rows, block_lines=10, rows_per_task=100)
    per_task = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) > 40 and max(per_task) <= 300
    assert [r.id for r in got.orderBy("round", "source_line").select("id").collect()] == list(range(1, 6001))


def test_headers(spark):
    # Made-up header lines, one of them malformed on purpose.
    df = spark.createDataFrame([
        ("a/2020/round1.psv", 1, HEADER + "\r", None),
        ("a/2020/round2.psv", 1, "Institute#Academic-Program Name#Quota#Seat Type#Gender#Opening Rank", None),
        ("a/2020/round3.psv", 1, 'Institute#"Academic Program, Name"#Quota#Seat Type#Gender#Opening. Rank#Closing Rank#Extra', None),
    ], LINES_SCHEMA)
    got = {r.path: (r.columns, r.matches) for r in S.normalize_headers(df).collect()}
    assert got["a/2020/round1.psv"][1] is True
    assert got["a/2020/round1.psv"][0][-1] == "closing_rank"
    assert got["a/2020/round2.psv"][1] is False
    assert got["a/2020/round3.psv"][0] == ["institute", "academic_program,_name", "quota", "seat_type",
                                           "gender", "opening_rank", "closing_rank", "extra"]


def test_duplicate_copies_match_plain_check(spark, data_dir):
    for dataset in ("sf0.01", "sf0.1"):
        folder = f"{data_dir}/{dataset}"
        rows = pq.read_table(f"{folder}/snapshot_lines.parquet").to_pylist()
        want = BF.copies(rows)
        got = {r.first_path: (list(r.copies), r.lines)
               for r in jobs.duplicate_file_copies(spark, folder).collect()}
        assert got == {k: (list(v[0]), v[1]) for k, v in want.items()}


def test_files_round_trip(spark, tmp_path):
    folder = tmp_path / "snap" / "2022"
    folder.mkdir(parents=True)
    (folder / "round2.psv").write_text(HEADER + "\nI#P#AI#OPEN#G#1#2\n\nI#P#OS#OPEN#G#3#4\r\n")
    (folder / "round3.csv").write_text(HEADER + "\nI#P#AI#OPEN#G#1#2\n")
    lines = S.lines_from_files(spark, str(tmp_path / "snap"))
    got = sorted((r.source_line, r.quota, r.closing_rank, r.year, r.round)
                 for r in S.load_snapshots(lines).collect())
    assert got == [(2, "AI", 2.0, 2022, 2), (4, "OS", 4.0, 2022, 2)]
    assert S.quarantine_lines(lines).select("reason").first().reason == "short"


def test_header_schema():
    schema = S.header_schema(list(S.EXPECTED_COLUMNS))
    assert [f.dataType.simpleString() for f in schema.fields] == ["string"] * 5 + ["double"] * 2


def test_line_reader_numbers_across_splits(spark, tmp_path):
    folder = tmp_path / "big" / "2023"
    folder.mkdir(parents=True)
    # Made-up file with CRLF and LF endings and blank lines.
    body = [HEADER] + [f"I{i}#P#AI#OPEN#G#{i}#{i + 5}" + ("\r" if i % 7 == 0 else "")
                       for i in range(1, 400)] + ["", "######"]
    (folder / "round1.psv").write_text("\n".join(body) + "\n")
    (folder / "round2.psv").write_text(HEADER + "\nI#P#AI#OPEN#G#1#2")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
        split = S.lines_from_files(spark, str(tmp_path / "big"))
        got = sorted((r.path.rsplit("/", 1)[-1], r.line_no, r.line) for r in split.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    whole = S.lines_from_files(spark, str(tmp_path / "big"), whole_files=True)
    want = sorted((r.path.rsplit("/", 1)[-1], r.line_no, r.line) for r in whole.collect())
    assert got == want
    assert [l for (f, n, l) in got if f == "round1.psv"] == body


def test_dropped_and_parsed_lines_match_plain_loader(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = pq.read_table(f"{folder}/snapshot_lines.parquet").to_pylist()
    loaded, skipped = BF.load(rows)
    dropped = {(r.path, r.line_no): r.reason for r in jobs.drop_malformed_lines(spark, folder).collect()}
    assert dropped == {k: v for k, v in skipped.items() if v in ("short", "blank")}
    parsed = {(r.path, r.line_no): (r.opening_rank, r.closing_rank, r.rejected)
              for r in jobs.parse_rank_fields(spark, folder).collect()}
    want = {k: (v[5], v[6], False) for k, v in loaded.items()}
    want.update({k: (None, None, True) for k, v in skipped.items() if v == "bad_rank"})
    assert parsed == want


def read_lines(spark, folder):
    return spark.read.parquet(f"{folder}/snapshot_lines.parquet")
