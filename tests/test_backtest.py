"""Walk-forward forecasts: nothing of a test year or later reaches its predictions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rankpanel.operators import backtest as B
from rankpanel.plans import jobs
from rankpanel.session import work_dir

SUMMARY = "college_name string, academic_program_name string, year int, final_closing double"
SMALL = {"trees": 8, "depth": 5}


@pytest.fixture(scope="module")
def summary(spark):
    """Made-up finals of 60 colleges, with gaps, a NULL programme, new colleges and missing values."""
    rng = random.Random(3)
    rows = []
    for c in range(60):
        for p in ("Civil", "Mining", None):
            level = rng.uniform(100, 50000)
            for y in range(2018 + c % 5, 2025):
                if rng.random() < 0.8:
                    rows.append((f"College {c}", p, y, rng.choice([level * rng.uniform(0.9, 1.1)] * 9 + [None])))
    return spark.createDataFrame(rows, SUMMARY)


def by_key(df):
    return {(r.test_year, r.college_name, r.academic_program_name): r for r in df.collect()}


def test_later_years_change_no_prediction(spark, summary):
    before = by_key(B.backtest(summary, **SMALL))
    later = summary.withColumn("final_closing", F.when(F.col("year") >= 2023, 7 * F.col("final_closing") + 1).otherwise(F.col("final_closing")))
    after = by_key(B.backtest(later, **SMALL))
    assert set(before) == set(after) and {k[0] for k in before} == {2021, 2022, 2023, 2024}
    for k, r in before.items():
        if k[0] <= 2023:
            assert (after[k].predicted, after[k].last_known) == (r.predicted, r.last_known)
    assert any(after[k].predicted != r.predicted for k, r in before.items() if k[0] == 2024)


def test_rows_last_known_and_range(summary):
    finals = {(r.college_name, r.academic_program_name, r.year): r.final_closing for r in summary.collect() if r.final_closing is not None}
    got = by_key(B.backtest(summary, **SMALL))
    assert set(got) == {(y, c, p) for c, p, y in finals if y >= 2021}
    for (y, c, p), r in got.items():
        own = [finals[c, p, e] for e in range(2018, y) if (c, p, e) in finals]
        assert (r.actual, r.last_known) == (finals[c, p, y], own[-1] if own else None)
        earlier = [v for (_, _, e), v in finals.items() if e < y]
        assert min(earlier) - 1e-6 <= r.predicted <= max(earlier) + 1e-6


def test_the_first_year_has_no_forecast(summary):
    assert {r.test_year for r in B.backtest(summary.where("year >= 2022"), **SMALL).select("test_year").distinct().collect()} == {2023, 2024}
    assert B.backtest(summary.limit(0), **SMALL).count() == 0


def test_stored_errors_beat_the_spread_of_ranks(spark, data_dir):
    folder = work_dir(spark, "backtest")
    rows = jobs.backtest_forecast_by_year(spark, f"{data_dir}/sf0.01", folder)
    mse, spread, n = rows.agg(F.avg((F.col("predicted") - F.col("actual")) ** 2), F.var_pop("actual"), F.count("*")).first()
    assert mse < spread
    errors = spark.read.parquet(f"{folder}/errors").collect()
    assert sum(e.n for e in errors) == n
    for e in errors:
        own = [r for r in rows.collect() if r.test_year == e.test_year and r.last_known is not None]
        assert len(own) == e.n_known
        assert abs(sum(abs(r.last_known - r.actual) for r in own) / len(own) - e.mae_of_last_known) < 1e-6
