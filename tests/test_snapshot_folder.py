"""Loading a folder of files as they are found: odd names, odd bytes, files to skip."""

from __future__ import annotations

from rankpanel.plans import jobs
from rankpanel.session import work_dir

# Made-up file contents, some of them not valid UTF-8.
HEADER = b"Institute#Academic Program Name#Quota#Seat Type#Gender#Opening Rank#Closing Rank\n"
ROW = b"%s#P#AI#OPEN#Gender-Neutral#1#2\n"


def test_names_bytes_and_report(spark, tmp_path):
    files = {
        "2020/round1.psv": HEADER + ROW % b"A" + b"\n" + ROW % b"caf\xe9 \xff" + b"short#line\n",
        "deep/er/2021/Round2 [new] (1)+50%25.psv": HEADER + ROW % "é".encode(),
        "2021/round3.psv": b"", "2021/round4.psv": HEADER, "2021/final.psv": HEADER + ROW % b"no", "2021/round1.csv": HEADER + ROW % b"no",
        "2021/old/round3.psv": HEADER + ROW % b"no", "21/round3.psv": HEADER + ROW % b"no",
    }
    for name, body in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(body)
    out = work_dir(spark, "folder")
    got = sorted((r.source_path, r.source_line, r.institute, r.year, r["round"])
                 for r in jobs.load_snapshot_folder(spark, str(tmp_path), out).collect())
    assert got == [("2020/round1.psv", 2, "A", 2020, 1), ("2020/round1.psv", 4, "caf� �", 2020, 1),
                   ("deep/er/2021/Round2 [new] (1)+50%25.psv", 2, "é", 2021, 2)]
    report = {r.path: (r.rows_inserted, r.rows_skipped) for r in spark.read.parquet(f"{out}/report").collect()}
    assert report == {"2020/round1.psv": (2, 2), "deep/er/2021/Round2 [new] (1)+50%25.psv": (1, 0)}
