"""United spellings, corrections and chances of admission on small hand-made tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import rows_of, sorted_rows
from rankpanel.operators import consolidate as CO
from rankpanel.sources.tables import star_tables


def united(fact, colleges, programs):
    return CO.consolidate_rankings(fact, CO.id_map(colleges, programs))


def test_case_and_reloading_change_no_series(spark, data_dir):
    fact, colleges, programs = star_tables(spark, f"{data_dir}/odd")
    fact = fact.dropDuplicates(["id"])
    before = united(fact, colleges, programs)
    assert before.agg(F.sum("merged_rows")).first()[0] == fact.count()
    names = [c for c in before.columns if c.endswith("_name")]
    upper = [d.withColumn("name", F.translate("name", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")) for d in (colleges, programs)]
    assert sorted_rows(rows_of(united(fact, *upper).drop(*names))) == sorted_rows(rows_of(before.drop(*names)))
    top = fact.agg(F.max("id")).first()[0]
    again = united(fact.union(fact.withColumn("id", F.col("id") + top + 1)), colleges, programs)
    assert sorted_rows(rows_of(again.drop("last_id", "merged_rows"))) == sorted_rows(rows_of(before.drop("last_id", "merged_rows")))
