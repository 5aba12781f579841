"""Walk-forward test of the forecast: every year is predicted from earlier years only.

The forest that the reports use sees values of the year it predicts, so its
test error says little about the future. Here each test year has a forest of
its own. Its labels are the final-round closing ranks of all earlier years, and
every feature of a row, in training and in testing, is taken from the years
before that row's year. Nothing of the test year or later reaches a prediction.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankpanel.functions.columns import IIIT_PHRASE, NIT_PHRASE
from rankpanel.operators.model import in_fixed_parts
from rankpanel.session import cut_lineage

ENTITY = ("college_name", "academic_program_name")
TEST_YEARS = (2021, 2022, 2023, 2024)

# What is known of a college and programme before a year, of its programme in
# other colleges, and of its college in other programmes.
KNOWN = ("last_known", "years_since", "earlier_final", "mean_final", "lowest_final", "highest_final", "finals",
         "programme_mean", "programme_last_mean", "college_mean", "college_last_mean")
FLAGS = ("is_nit", "is_iiit")


def earlier_finals(summary: DataFrame) -> DataFrame:
    """Final closing ranks per entity and year, beside what the years before it tell.

    ``summary`` has one row per entity and year with ``final_closing``; rows
    without one are left out. ``last_known`` is the entity's final in its latest
    earlier year, however far back. A NULL programme name is one value.
    """
    finals = summary.where("final_closing IS NOT NULL").select(*ENTITY, "year", F.col("final_closing").alias("actual"))
    own = Window.partitionBy(*ENTITY).orderBy("year")
    before = own.rowsBetween(Window.unboundedPreceding, -1)
    lag = lambda c, n=1: F.lag(c, n).over(own)
    out = finals.select(
        "*", lag("actual").alias("last_known"), (F.col("year") - lag("year")).alias("years_since"), lag("actual", 2).alias("earlier_final"),
        F.avg("actual").over(before).alias("mean_final"), F.min("actual").over(before).alias("lowest_final"),
        F.max("actual").over(before).alias("highest_final"), F.count("actual").over(before).alias("finals"))
    for name, column in (("programme", "academic_program_name"), ("college", "college_name")):
        out = with_group_means(out, finals, column, name)
    low = F.lower("college_name")
    return out.withColumns({"is_nit": low.contains(NIT_PHRASE).cast("double"), "is_iiit": low.contains(IIIT_PHRASE).cast("double")})


def with_group_means(rows: DataFrame, finals: DataFrame, column: str, name: str) -> DataFrame:
    """Add the mean final of a group over all earlier years, and in the latest of them.

    The group is summed up by year first, so the window holds one row a year.
    """
    key = F.struct(column)  # equal to itself where the name is NULL
    years = Window.partitionBy("_key").orderBy("year")
    before = years.rowsBetween(Window.unboundedPreceding, -1)
    means = (finals.groupBy(key.alias("_key"), "year").agg(F.sum("actual").alias("_sum"), F.count("*").alias("_n"))
             .select("_key", "year", (F.sum("_sum").over(before) / F.sum("_n").over(before)).alias(f"{name}_mean"),
                     (F.lag("_sum").over(years) / F.lag("_n").over(years)).alias(f"{name}_last_mean")))
    return rows.withColumn("_key", key).join(means, ["_key", "year"]).drop("_key")


def features(rows: DataFrame) -> DataFrame:
    """Rows with their feature vector; what is not known is 0, with a flag."""
    missing = [f"{c}_missing" for c in KNOWN]
    ready = rows.withColumns({**{m: F.col(c).isNull().cast("double") for m, c in zip(missing, KNOWN, strict=True)},
                              **{f"{c}_value": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in KNOWN}})
    inputs = [*[f"{c}_value" for c in KNOWN], *missing, *FLAGS]
    return VectorAssembler(inputCols=inputs, outputCol="features").transform(ready).select(*rows.columns, "features")


def fit_before(rows: DataFrame, year: int, trees: int = 100, seed: int = 42, depth: int = 10) -> RandomForestRegressionModel:
    """The forest for one test year, fitted on the finals of all earlier years."""
    known = rows.where(F.col("year") < year).select("actual", "features", *ENTITY, "year")
    forest = RandomForestRegressor(featuresCol="features", labelCol="actual", numTrees=trees, seed=seed, maxDepth=depth,
                                   maxBins=64, minInstancesPerNode=3, featureSubsetStrategy="onethird")
    return forest.fit(in_fixed_parts(known, [*ENTITY, "year"]))


def backtest(summary: DataFrame, years: tuple[int, ...] = TEST_YEARS, **forest: int) -> DataFrame:
    """Predict the final closing rank of every entity in every test year.

    One forest for each year; a year with nothing before it gives no rows. A
    prediction is a mean of earlier finals, so it lies between their extremes.
    Returns ``test_year``, the names, ``actual``, ``last_known`` (NULL if the
    entity is new) and ``predicted``.
    """
    rows = cut_lineage(features(earlier_finals(summary)))
    first = rows.agg(F.min("year")).first()[0]
    parts = [fit_before(rows, year, **forest).transform(rows.where(F.col("year") == year))
             for year in years if first is not None and first < year]
    out = rows.limit(0).withColumn("prediction", F.lit(0.0))
    for part in parts:
        out = out.union(part)
    return out.select(F.col("year").alias("test_year"), *ENTITY, "actual", "last_known", F.col("prediction").alias("predicted"))


def backtest_errors(predictions: DataFrame) -> DataFrame:
    """MAE and RMSE per test year, and those of ``last_known`` taken as the forecast.

    To compare the two, the forecast's errors are also given over the rows that have a ``last_known``.
    """
    error, known = F.col("predicted") - F.col("actual"), F.col("last_known") - F.col("actual")
    same = F.when(known.isNotNull(), error)
    both = lambda e, name: [F.avg(F.abs(e)).alias(f"mae{name}"), F.sqrt(F.avg(e * e)).alias(f"rmse{name}")]
    return (predictions.groupBy("test_year")
            .agg(F.count("*").alias("n"), *both(error, ""), F.count("last_known").alias("n_known"), *both(same, "_of_known"),
                 *both(known, "_of_last_known"))
            .orderBy("test_year"))
