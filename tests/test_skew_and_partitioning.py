"""Results hold when one entity carries a third of all rows, and do not
depend on the number of shuffle partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import duck, norm, rows_of
from rankpanel.operators import history as H
from rankpanel.sql import history_sql
from rankpanel.sources.tables import star_tables


def test_hot_entity(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    fact, colleges, programs = star_tables(spark, folder)
    seg = H.segment_rows(fact)
    hot = (seg.join(H.kept_colleges(colleges).select(F.col("id").alias("college_id")), "college_id")
           .groupBy("college_id", "academic_program_name_id").count()
           .orderBy(F.desc("count"), "college_id", "academic_program_name_id").first())
    rows = fact.filter((F.col("college_id") == hot.college_id)
                       & (F.col("academic_program_name_id") == hot.academic_program_name_id))
    total, n_hot = fact.count(), rows.count()
    copies = total // (2 * n_hot) + 1
    top = fact.agg(F.max("id")).first()[0]
    # Made-up skew for the test: repeated copies of one entity's rows, some
    # with shifted closing ranks, under new ids.
    extra = (rows.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(copies))))
             .withColumn("id", F.col("id") + F.col("_k") * F.lit(top + 1))
             .withColumn("closing_rank", F.when(F.col("_k") % 3 == 0, F.col("closing_rank") + 1)
                         .otherwise(F.col("closing_rank")))
             .drop("_k").select(*fact.columns))
    skewed = fact.unionByName(extra)
    assert skewed.filter((F.col("college_id") == hot.college_id)
                         & (F.col("academic_program_name_id") == hot.academic_program_name_id)
                         ).count() * 3 >= skewed.count()
    out = tmp_path / "skewed"
    skewed.write.parquet(str(out / "rankings.parquet"))
    colleges.write.parquet(str(out / "colleges.parquet"))
    programs.write.parquet(str(out / "academic_programs.parquet"))
    got = rows_of(H.history_features(*star_tables(spark, str(out))))
    con = duck(folder)
    con.execute(f"CREATE OR REPLACE VIEW rankings AS SELECT * FROM '{out}/rankings.parquet/*.parquet'")
    want = [norm(tuple(r)) for r in con.execute(history_sql()).fetchall()]
    assert got == want


def test_partition_count_does_not_change_results(spark, data_dir):
    folder = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(H.history_features(*star_tables(spark, folder)))
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = rows_of(H.history_features(*star_tables(spark, folder)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
