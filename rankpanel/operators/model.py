"""Model preparation, random-forest training, scoring and persistence.

The history is imputed, standardised and given a rank spread; colleges and
programmes become indicator blocks; a random forest regresses the scaled
closing rank on every other prepared column. Only fitted statistics and
category labels reach the driver; rows never do.

Note on meaning: several features (the spread, the year-over-year deltas,
the round changes and the two-year mean) contain the current closing rank,
and imputation and scaling are fitted on all years before the split. Holdout
scores therefore measure reconstruction of a known rank, not forecast skill.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankpanel.functions.columns import college_type, with_one_row

NAMES = ("college_name", "academic_program_name")

# The nine standardised columns, in history order.
SCALED_COLUMNS = ("opening_rank", "closing_rank", "prev_year_closing_rank",
                  "delta_closing_rank_1yr", "delta_closing_rank_2yr_avg",
                  "round_relative_rank_diff", "closing_rank_percent_change_from_round1",
                  "mean_closing_rank_last_2yrs", "weighted_moving_avg")

LABEL = "closing_rank"

# Numeric features in prepared-table order; the label is not among them.
NUMERIC_FEATURES = ("year", "round", "is_final_round", "opening_rank", "prev_year_closing_rank",
                    "delta_closing_rank_1yr", "delta_closing_rank_2yr_avg",
                    "round_relative_rank_diff", "closing_rank_percent_change_from_round1",
                    "mean_closing_rank_last_2yrs", "weighted_moving_avg", "rank_diff")

PREPARED_COLUMNS = ("college_name", "academic_program_name", "year", "round", "raw_opening_rank",
                    "raw_closing_rank", "is_final_round", *SCALED_COLUMNS, "rank_diff")

TRAIN_YEARS = (2020, 2021, 2022, 2023)
TEST_YEARS = (2024,)

# Indexer labels: every name carries a prefix, so '' stays a valid label, and a
# NULL name, a category of its own, has a label no prefixed name can take.
LABEL_PREFIX = "v:"
NULL_LABEL = "null"

# So many names have an indicator each. A forest holds every feature of every
# row, so more names are written with digits of at most this base.
MOST_SINGLE = 300
MOST_BASE = 64

# MB of split statistics that a task of a forest holds in one pass. Larger ones take
# more passes, each over fewer trees; they are never held, merged or sent all at once.
STATISTICS_MB = 64


@dataclass(frozen=True)
class ForestParams:
    """Random-forest settings. Trees and seed follow the published model; depth,
    bins and feature sampling are MLlib's limits on unbounded trees."""
    num_trees: int = 100
    seed: int = 42
    max_depth: int = 10
    max_bins: int = 64
    feature_subset: str = "onethird"
    min_instances_per_node: int = 1
    max_memory_mb: int = STATISTICS_MB
    # Least training rows per task; the number of tasks depends on the rows, not on the cluster.
    rows_per_task: int = 5000


def impute_group_mean(df: DataFrame, target: str, source: str, keys: tuple[str, ...],
                      fallback_global: bool = True) -> DataFrame:
    """Fill NULL ``target`` with the mean of another column, ``source``, over the
    row's group of ``keys`` (all rows of the group, any year); groups with a
    NULL key get no group mean. With ``fallback_global``, what is left takes
    the mean of ``source`` over the whole frame.

    Group means are aggregated and joined back (no window over a group); the
    overall mean is a one-row aggregate.
    """
    non_null_keys = F.lit(True)
    for k in keys:
        non_null_keys = non_null_keys & F.col(k).isNotNull()
    means = df.filter(non_null_keys).groupBy(*keys).agg(F.avg(source).alias("_group_mean"))
    out = df.join(means, list(keys), "left")
    fill = [F.col(target), F.col("_group_mean")]
    if fallback_global:
        out = with_one_row(out, df.agg(F.avg(source).alias("_overall_mean")))
        fill.append(F.col("_overall_mean"))
    return (out.withColumn(target, F.coalesce(*fill))
            .drop("_group_mean", "_overall_mean"))


def impute_prev_year_rank(hist: DataFrame) -> DataFrame:
    """Fill NULL previous-year ranks with the entity's mean closing rank over all
    years, else (unknown entity mean or NULL programme) the overall mean."""
    return impute_group_mean(hist, "prev_year_closing_rank", "closing_rank", NAMES)


def category_indicators(hist: DataFrame) -> DataFrame:
    """(column, value, position): sorted distinct names, NULL last, per name column.

    Each numbering window runs over the distinct names of one column.
    """
    parts = []
    for name in NAMES:
        vals = hist.select(F.col(name).alias("value")).distinct()
        w = Window.orderBy(F.col("value").asc_nulls_last())
        parts.append(vals.select(F.lit(name).alias("column"), "value",
                                 (F.row_number().over(w) - 1).cast("int").alias("position")))
    return parts[0].unionByName(parts[1])


def standardize_stats(imputed: DataFrame, cols=SCALED_COLUMNS) -> DataFrame:
    """Count, mean, population σ and scale (σ, or 1 when σ is 0) per column."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_pop(c).alias(f"{c}__sd")]
    wide = imputed.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"),
                              F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"))
                     for c in cols])
    return (wide.select(F.inline(rows))
            .withColumn("scale", F.when(F.col("stddev") == 0, F.lit(1.0)).otherwise(F.col("stddev"))))


def _wide_stats(stats: DataFrame, cols=SCALED_COLUMNS) -> DataFrame:
    """The statistics as one row, ready for a one-row broadcast join."""
    return stats.agg(*[F.max(F.when(F.col("column_name") == c, F.col(k))).alias(f"_{k}_{c}")
                       for c in cols for k in ("mean", "scale")])


def prepare_model_table(hist: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Impute, standardise the nine columns and add the scaled rank spread."""
    imputed = impute_prev_year_rank(hist)
    if stats is None:
        stats = standardize_stats(imputed)
    wide = _wide_stats(stats)
    scaled = with_one_row(imputed, wide)
    out = scaled.select(
        *NAMES, "year", "round",
        F.col("opening_rank").alias("raw_opening_rank"),
        F.col("closing_rank").alias("raw_closing_rank"),
        "is_final_round",
        *[((F.col(c) - F.col(f"_mean_{c}")) / F.col(f"_scale_{c}")).alias(c) for c in SCALED_COLUMNS],
    )
    return rank_diff(out)


def rank_diff(df: DataFrame) -> DataFrame:
    """``closing_rank − opening_rank`` of the scaled columns: a difference of
    scores, not of ranks."""
    return df.withColumn("rank_diff", F.col("closing_rank") - F.col("opening_rank"))


def year_split(prepared: DataFrame, train_years=TRAIN_YEARS, test_years=TEST_YEARS) -> DataFrame:
    """Rows and labelled rows per year with the set the year belongs to."""
    y = F.col("year")
    split = (F.when(y.isin(*train_years), F.lit("train"))
             .when(y.isin(*test_years), F.lit("test")))
    return (prepared.groupBy("year")
            .agg(F.count("*").alias("rows"), F.count(LABEL).alias("labelled"))
            .select("year", split.alias("split"), "rows", "labelled"))


def training_rows(prepared: DataFrame, years=TRAIN_YEARS) -> DataFrame:
    return prepared.filter(F.col("year").isin(*years) & F.col(LABEL).isNotNull())


def _labels(categories: DataFrame, column: str) -> list[str]:
    """Category labels of one column in position order; NULL as its stand-in label."""
    rows = (categories.filter(F.col("column") == column).orderBy("position")
            .select("value").collect())
    return [NULL_LABEL if r.value is None else LABEL_PREFIX + r.value for r in rows]


def _with_model_inputs(df: DataFrame) -> DataFrame:
    """Index keys for the names and 0-filled numbers with 0/1 missing flags."""
    return df.withColumns({
        **{f"_{n}_key": F.coalesce(F.concat(F.lit(LABEL_PREFIX), F.col(n)), F.lit(NULL_LABEL)) for n in NAMES},
        **{f"_{c}_missing": F.col(c).isNull().cast("double") for c in NUMERIC_FEATURES},
        **{f"_{c}_value": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC_FEATURES},
    })


def indicator_digits(names: int) -> tuple[int, int]:
    """How many digits, and of which base, tell so many names apart."""
    if names <= MOST_SINGLE:
        return 1, names
    digits = next(d for d in count(2) if MOST_BASE ** d >= names)
    return digits, next(b for b in count(2) if b ** digits >= names)


def feature_stages(categories: DataFrame) -> list:
    """Indexers from the category lists, indicator encoder and assembler; one column order for training and scoring.

    Each name has an indicator of its own. Where a column has more than
    ``MOST_SINGLE`` names, their positions are written with two or more digits
    and each value of a digit has an indicator, so every name still has a
    combination that no other has. Unseen names encode as all zeros.
    """
    stages, indices = [], []
    for n in NAMES:
        labels = _labels(categories, n)
        stages.append(StringIndexerModel.from_labels(labels, inputCol=f"_{n}_key", outputCol=f"_{n}_idx", handleInvalid="keep"))
        digits, base = indicator_digits(len(labels))
        if digits == 1:
            indices.append(f"_{n}_idx")
            continue
        parts = [f"_{n}_{d}" for d in range(digits)]
        values = [f"IF(_{n}_idx < {len(labels)}, CAST(_{n}_idx AS BIGINT) DIV {base ** d} % {base}, NULL) AS {c}" for d, c in enumerate(parts)]
        stages.append(SQLTransformer(statement=f"SELECT *, {', '.join(values)} FROM __THIS__"))
        stages += [StringIndexerModel.from_labels([str(v) for v in range(base)], inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
                   for c in parts]
        indices += [f"{c}_idx" for c in parts]
    blocks = [i.removesuffix("_idx") + "_vec" for i in indices]
    encoder = OneHotEncoder(inputCols=indices, outputCols=blocks, dropLast=True, handleInvalid="error")
    inputs = [f"_{c}_value" for c in NUMERIC_FEATURES] + [f"_{c}_missing" for c in NUMERIC_FEATURES] + blocks
    return [*stages, encoder, VectorAssembler(inputCols=inputs, outputCol="features")]


def in_fixed_parts(rows: DataFrame, key: list[str], rows_per_task: int = 5000) -> DataFrame:
    """Deal ``rows`` out by ``key``, so that equal input gives an equal forest.

    Trees draw their samples by partition. So the number of partitions comes from
    the number of rows, and the order within them from the key. Every task sends
    statistics of all nodes, so beyond 24 tasks each gets up to 40 times the rows first.
    """
    tasks = -(-rows.count() // rows_per_task)
    parts = min(tasks, max(24, -(-tasks // 40))) or 1
    return rows.repartition(parts, *key).sortWithinPartitions(F.hash(*key), *key)


def fit_forest(train: DataFrame, categories: DataFrame,
               params: ForestParams = ForestParams()) -> PipelineModel:
    """Fit encoders and the forest on the training rows."""
    forest = RandomForestRegressor(featuresCol="features", labelCol=LABEL,
                                   numTrees=params.num_trees, seed=params.seed,
                                   maxDepth=params.max_depth, maxBins=params.max_bins,
                                   featureSubsetStrategy=params.feature_subset,
                                   minInstancesPerNode=params.min_instances_per_node,
                                   maxMemoryInMB=params.max_memory_mb)
    pipe = Pipeline(stages=[*feature_stages(categories), forest])
    return pipe.fit(_with_model_inputs(in_fixed_parts(train, train.columns, params.rows_per_task)))


def feature_vectors(prepared: DataFrame, categories: DataFrame) -> DataFrame:
    """Each prepared row with its assembled feature vector."""
    model = Pipeline(stages=feature_stages(categories)).fit(_with_model_inputs(prepared.limit(0)))
    vec = model.transform(_with_model_inputs(prepared))
    return vec.select(*PREPARED_COLUMNS, "features")


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Prediction per row, in scaled units."""
    cols = df.columns
    return model.transform(_with_model_inputs(df)).select(*cols, "prediction")


def regression_metrics(scored: DataFrame, label: str = LABEL,
                       prediction: str = "prediction") -> DataFrame:
    """MAE, MSE, RMSE and R² (1 − SSres / SStot, NULL when SStot is 0) in one pass."""
    e = F.col(label) - F.col(prediction)
    m = scored.agg(F.count("*").alias("n"), F.avg(F.abs(e)).alias("mae"),
                   F.avg(e * e).alias("mse"), F.var_pop(label).alias("_var"))
    return m.select("n", "mae", "mse", F.sqrt("mse").alias("rmse"),
                    (F.lit(1.0) - F.try_divide(F.col("mse"), F.when(F.col("_var") != 0, F.col("_var"))))
                    .alias("r2"))


def test_rows(prepared: DataFrame, years=TEST_YEARS) -> DataFrame:
    return prepared.filter(F.col("year").isin(*years) & F.col(LABEL).isNotNull())


def save_model(model: PipelineModel, stats: DataFrame, categories: DataFrame, path: str) -> None:
    """Persist the fitted pipeline, scaling statistics and category lists."""
    model.write().save(f"{path}/pipeline")
    stats.write.mode("errorifexists").parquet(f"{path}/stats")
    categories.write.mode("errorifexists").parquet(f"{path}/categories")


@dataclass
class SavedModel:
    model: PipelineModel
    stats: DataFrame
    categories: DataFrame


def load_model(spark: SparkSession, path: str) -> SavedModel:
    """Load what :func:`save_model` wrote; nothing is refitted."""
    return SavedModel(PipelineModel.read().session(spark).load(f"{path}/pipeline"),
                      spark.read.parquet(f"{path}/stats"),
                      spark.read.parquet(f"{path}/categories"))


def decode_indicators(prepared: DataFrame, categories: DataFrame) -> DataFrame:
    """Names read back from each row's indicator blocks (all zeros give NULL)."""
    vec = Pipeline(stages=feature_stages(categories)[:-1]).fit(
        _with_model_inputs(prepared.limit(0))).transform(_with_model_inputs(prepared))
    out = vec
    for n in NAMES:
        labels = categories.filter(F.col("column") == n).select(
            F.col("position").alias(f"_{n}_pos"), F.col("value").alias(f"decoded_{n}"))
        digits, base = indicator_digits(labels.count())
        blocks = [f"_{n}_vec"] if digits == 1 else [f"_{n}_{d}_vec" for d in range(digits)]
        at = [F.nullif(F.array_position(vector_to_array(F.col(b)), 1.0), F.lit(0)) - 1 for b in blocks]
        pos = sum((p * base ** d for d, p in enumerate(at)), F.lit(0))
        out = (out.withColumn(f"_{n}_pos", pos.cast("int"))
               .join(labels, f"_{n}_pos", "left"))
    return out.select(*NAMES, "year", "round", "raw_opening_rank", "raw_closing_rank",
                      *[f"decoded_{n}" for n in NAMES])


def error_by_college_type(scored: DataFrame, label: str = LABEL,
                          prediction: str = "prediction") -> DataFrame:
    """Holdout error per college type and programme: rows, MAE and RMSE, in
    scaled units, to show where the forest is weakest."""
    e = F.col(label) - F.col(prediction)
    return (scored.withColumn("college_type", college_type(F.col("college_name")))
            .groupBy("college_type", "academic_program_name")
            .agg(F.count("*").alias("n"), F.avg(F.abs(e)).alias("mae"),
                 F.sqrt(F.avg(e * e)).alias("rmse")))
