"""Small helpers: one-row attachment."""

from __future__ import annotations

from pyspark.sql import functions as F

from rankpanel.functions.columns import with_one_row


def test_with_one_row_keeps_every_row_once(spark):
    df = spark.range(50)
    one = df.agg(F.max("id").alias("top"))
    out = with_one_row(df, one)
    assert out.count() == 50
    assert {r.top for r in out.collect()} == {49}
    assert out.columns == ["id", "top"]
