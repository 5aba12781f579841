"""Sinks: append, partition overwrite, merge by natural key, CSV stages and
the incremental history."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from rankpanel.operators import history as H
from rankpanel.plans import jobs
from rankpanel.sources import snapshots as S
from rankpanel.sources.tables import read_table, star_tables


def test_history_csv_round_trip(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    hist = H.history_features(*star_tables(spark, folder))
    back = jobs.history_csv_export(spark, folder)
    expect = hist.withColumn("college_name", F.nullif("college_name", F.lit(""))).withColumn(
        "academic_program_name", F.nullif("academic_program_name", F.lit("")))
    assert rows_of(back) == rows_of(expect)
