"""Model preparation, metrics, forest laws, persistence and the forecast report."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from rankpanel.operators import history as H
from rankpanel.operators import model as M
from rankpanel.session import cut_lineage
from rankpanel.sources.tables import star_tables

# Fewer trees keep the test fast; the laws hold for any forest size.
SMALL = M.ForestParams(num_trees=8, max_depth=6, max_bins=32)


@pytest.fixture(scope="module")
def prepared(spark, data_dir):
    hist = cut_lineage(H.history_features(*star_tables(spark, f"{data_dir}/sf0.01"), sort=False))
    stats = cut_lineage(M.standardize_stats(M.impute_prev_year_rank(hist)))
    cats = cut_lineage(M.category_indicators(hist))
    return hist, stats, cats, cut_lineage(M.prepare_model_table(hist, stats))


def test_population_sigma_and_nulls(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (None,), (40.0,)], "opening_rank double")
    st = M.standardize_stats(df, cols=("opening_rank",)).first()
    assert (st.n, round(st.mean, 4), round(st.stddev, 4)) == (3, 23.3333, 12.4722)


def test_metrics_small_case(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "closing_rank double, prediction double")
    m = M.regression_metrics(df).first()
    assert (round(m.mae, 4), round(m.mse, 4), round(m.rmse, 4), round(m.r2, 4)) == (0.6667, 1.3333, 1.1547, -1.0)


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,)], "x double")
    from rankpanel.functions.columns import round_half_even_long
    assert [r[0] for r in df.select(round_half_even_long(F.col("x"))).collect()] == [2, 4, -2]


def test_indicators_encode_and_decode(spark, prepared):
    hist, stats, cats, prep = prepared
    decoded = M.decode_indicators(prep, cats)
    bad = decoded.filter(~F.col("college_name").eqNullSafe(F.col("decoded_college_name"))
                         | ~F.col("academic_program_name").eqNullSafe(F.col("decoded_academic_program_name")))
    assert bad.count() == 0
    unseen = prep.limit(1).withColumn("college_name", F.lit("a college not in the list"))
    vec = M.feature_vectors(unseen, cats).first().features
    n_num = 2 * len(M.NUMERIC_FEATURES)
    n_col = cats.filter(F.col("column") == "college_name").count()
    n_prog = cats.filter(F.col("column") == "academic_program_name").count()
    assert len(vec) == n_num + n_col + n_prog
    assert all(vec[i] == 0.0 for i in range(n_num, n_num + n_col))
    assert sum(vec[i] for i in range(n_num + n_col, len(vec))) == 1.0


def test_many_names_share_few_indicators_and_stay_distinct(spark, prepared):
    row = prepared[3].limit(1).drop("college_name")
    many = row.join(spark.range(5000).select(F.format_string("college %05d", "id").alias("college_name"))).select(prepared[3].columns)
    cats = cut_lineage(M.category_indicators(many))
    decoded = M.decode_indicators(many, cats)
    assert decoded.filter("college_name = decoded_college_name").count() == 5000
    rows = M.feature_vectors(many, cats).select("features").distinct().collect()
    assert len(rows) == 5000 and len(rows[0].features) < 300
    unseen = M.feature_vectors(many.limit(1).withColumn("college_name", F.lit("not in the list")), cats).first().features
    assert sum(unseen[i] for i in range(2 * len(M.NUMERIC_FEATURES), len(unseen))) == 1.0  # the programme's


def test_split_statistics_of_a_pass_stay_small(spark, prepared):
    forest = M.fit_forest(M.training_rows(prepared[3]), prepared[2], M.ForestParams(num_trees=1, max_depth=2)).stages[-1]
    assert forest.getMaxMemoryInMB() <= 64


def test_refresh_chain_forecasts_every_entity(spark, data_dir):
    from rankpanel.plans import jobs
    folder = f"{data_dir}/sf0.001"
    report = jobs.refresh_forecast_end_to_end(spark, folder).collect()
    hist = jobs.load_to_history(spark, folder)
    assert len(report) == hist.select("college_name", "academic_program_name").distinct().count()
    preds = [r.predicted_closing_rank for r in report]
    assert preds == sorted(preds) and all(p is not None for p in preds)


def test_one_seed_gives_one_forest(spark, prepared):
    hist, stats, cats, prep = prepared
    train, test = M.training_rows(prep), M.test_rows(prep).limit(200).collect()
    test = spark.createDataFrame(test, prep.schema)
    runs = [[r.prediction for r in M.score(M.fit_forest(train.repartition(n), cats, SMALL), test).collect()]
            for n in (2, 7)]
    assert runs[0] == runs[1]
