"""Jobs around the saved forest: one training serves all forecasts, and figures follow their definitions."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from rankpanel.operators import model as M
from rankpanel.plans import jobs
from rankpanel.session import work_dir


@pytest.fixture(scope="module")
def saved(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    return folder, jobs.trained_forest(spark, folder, params=M.ForestParams(num_trees=10, max_depth=6))[0]


def test_rounds_come_from_the_saved_forest_alone(spark, saved, monkeypatch):
    folder, model = saved
    def fit(*args, **kwargs):
        raise AssertionError("fitted while forecasting")
    for owner, name in ((Pipeline, "fit"), (M, "standardize_stats"), (M, "category_indicators")):
        monkeypatch.setattr(owner, name, fit)
    report = work_dir(spark, "report")
    rounds = jobs.forecast_rounds_from_saved_model(spark, folder, model, report).collect()
    assert rounds == jobs.forecast_rounds_from_saved_model(spark, folder, model).collect()
    final = [tuple(r) for r in jobs.forecast_closing_ranks(spark, folder, model=model).collect()]
    assert sorted([tuple(r) for r in rounds if r["round"] == 6], key=str) == sorted(final, key=str)
    assert len(rounds) == 6 * len(final) and {r.year for r in rounds} == {2025}
    told = [r.predicted_closing_rank for r in rounds]
    assert None not in told and told == sorted(told)
    assert spark.read.option("header", True).csv(report).count() == len(rounds)


def test_a_missing_model_is_an_error(spark, saved):
    with pytest.raises(Exception, match="(?i)not exist|not found"):
        jobs.forecast_rounds_from_saved_model(spark, saved[0], work_dir(spark, "absent"))


def test_training_and_holdout(spark, saved, monkeypatch):
    folder, _ = saved
    small = lambda spark, root, f=jobs.trained_forest: f(spark, root, params=M.ForestParams(num_trees=10, max_depth=6))
    monkeypatch.setattr(jobs, "trained_forest", small)
    told = jobs.train_rank_forest(spark, folder).first()
    rows = jobs.holdout_predictions(spark, folder).collect()
    errors = [r.label - r.prediction for r in rows]
    assert told.test_rows == len(rows) and told.train_rows > 0
    assert math.isclose(told.mse, sum(e * e for e in errors) / len(rows), rel_tol=1e-9)
    assert math.isclose(told.mae, sum(map(abs, errors)) / len(rows), rel_tol=1e-9)
    assert math.isclose(told.rmse ** 2, told.mse) and told.r2 > 0


def test_saved_forest_scores_as_before(spark, saved, monkeypatch):
    monkeypatch.setattr(M.fit_forest, "__defaults__", (M.ForestParams(num_trees=5, max_depth=5),))
    rows = jobs.model_roundtrip(spark, saved[0])
    assert rows.where(F.col("prediction_before") == F.col("prediction_after")).count() == rows.count() > 0
