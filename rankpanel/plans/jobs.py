"""One job per published query.

Every job takes a session and the folder that holds the stored tables, reads
what it needs and returns the result DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankpanel.functions.columns import with_one_row
from rankpanel.operators import backtest as B
from rankpanel.operators import chances as CH
from rankpanel.operators import consolidate as CO
from rankpanel.operators import forecast as P
from rankpanel.plans import chains as C
from rankpanel.operators import history as H
from rankpanel.operators import model as M
from rankpanel.operators import quality as Q
from rankpanel.operators import reports as R
from rankpanel.operators import star as STAR
from rankpanel.operators import trends as T
from rankpanel.session import cut_lineage, work_dir
from rankpanel.sources import pages as PG
from rankpanel.sources import sinks
from rankpanel.sources import snapshots as S
from rankpanel.sources.tables import read_table, star_tables

LOADED_COLUMNS = ["id", "institute", "academic_program_name", "quota", "seat_type", "gender",
                  "opening_rank", "closing_rank", "year", "round", "source_path", "source_line"]
FOLDER_COLUMNS = ["source_path", "source_line", "institute", "academic_program_name", "quota", "seat_type",
                  "gender", "opening_rank", "closing_rank", "year", "round"]
SCRAPED_COLUMNS = ["page_id", "row_no", "institute", "academic_program_name", "quota", "seat_type",
                   "gender", "opening_rank", "closing_rank", "year", "round"]
UPSERT_COLUMNS = ["year", "round", "institute", "academic_program_name", "quota", "seat_type",
                  "gender", "opening_rank", "closing_rank", "source_path", "source_line"]


def history_features(spark: SparkSession, root: str) -> DataFrame:
    """History table with first-row round lookups, sorted by names and period."""
    return H.history_features(*star_tables(spark, root), lookup="first_row")


def history_features_same_segment(spark: SparkSession, root: str) -> DataFrame:
    """History table with round lookups restricted to the segment rows."""
    return H.history_features(*star_tables(spark, root), lookup="same_segment")


def year_over_year_closing(spark: SparkSession, root: str) -> DataFrame:
    """Each named segment row against last calendar year's highest closing rank."""
    return H.year_over_year_closing(*star_tables(spark, root))


def segment_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of the modelled segment (gender-neutral, open seats, AI or OS quota)."""
    return H.segment_rows(read_table(spark, root, "rankings"))


def exclude_iit_colleges(spark: SparkSession, root: str) -> DataFrame:
    """Colleges kept in the history: named, and not Indian Institutes of Technology."""
    return H.kept_colleges(read_table(spark, root, "colleges"))


def attach_names(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row with its college and programme name by id."""
    return H.attach_names(*star_tables(spark, root)).select(
        "id", "college_name", "academic_program_name")


def yearly_average_closing(spark: SparkSession, root: str) -> DataFrame:
    """Mean and highest segment closing rank per college, programme and year."""
    return H.yearly_average_closing(read_table(spark, root, "rankings"))


def year_ordinals(spark: SparkSession, root: str) -> DataFrame:
    """Position of each observed segment year within its college and programme."""
    return H.year_ordinals(read_table(spark, root, "rankings"))


def prior_year_max_closing(spark: SparkSession, root: str) -> DataFrame:
    """Highest segment closing rank one and two calendar years earlier."""
    return H.prior_year_max_closing(read_table(spark, root, "rankings"))


def delta_closing_2yr_avg(spark: SparkSession, root: str) -> DataFrame:
    """Per segment row, closing rank minus the mean of the previous two years' highs."""
    return H.delta_closing_2yr_avg(read_table(spark, root, "rankings"))


def final_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Final counselling round and number of rounds per college, programme and year."""
    return H.final_rounds(read_table(spark, root, "rankings"))


def round_over_round_change(spark: SparkSession, root: str) -> DataFrame:
    """Per segment row, change from the previous round under both lookup rules."""
    return H.round_over_round_change(read_table(spark, root, "rankings"))


def pct_change_from_round1(spark: SparkSession, root: str) -> DataFrame:
    """Per segment row, percentage change from round 1 under both lookup rules."""
    return H.pct_change_from_round1(read_table(spark, root, "rankings"))


def trailing_two_year_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean of this and last year's average closing rank per entity-year."""
    return H.trailing_two_year_mean(read_table(spark, root, "rankings"))


def weighted_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """0.6/0.4 weighted mean of the previous two years' averages per entity-year."""
    return H.weighted_moving_average(read_table(spark, root, "rankings"))


def dedupe_observations(spark: SparkSession, root: str) -> DataFrame:
    """Named segment rows merged across quotas when period and ranks agree."""
    return H.dedupe_observations(*star_tables(spark, root))


def entity_year_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Calendar years a college and programme skip inside their observed span."""
    return H.entity_year_gaps(read_table(spark, root, "rankings"))


# --- star schema and data quality ----------------------------------------------



def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Split the flat cut-off table into a fact table and two dimensions, write all
    three, and return the stored fact table."""
    folder = work_dir(spark, "star")
    return C.write_star(STAR.build_star(read_table(spark, root, "cutoffs")), folder)[0]


def name_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """College and programme dimensions of the flat table: one id per exact name."""
    return STAR.name_dimensions(read_table(spark, root, "cutoffs"))


def repeated_natural_keys(spark: SparkSession, root: str) -> DataFrame:
    """Observations loaded more than once, and whether the copies disagree."""
    return Q.repeated_natural_keys(read_table(spark, root, "rankings"))


def rank_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing, sentinel, inverted and fractional ranks per year."""
    return Q.rank_quality_audit(read_table(spark, root, "rankings"))


def orphan_ranking_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ids used by fact rows that their dimension tables lack."""
    return Q.orphan_ranking_rows(*star_tables(spark, root))


def college_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Colleges listed under several ids whose names differ only in case or spacing."""
    return Q.college_name_variants(read_table(spark, root, "colleges"))


def classify_institutes(spark: SparkSession, root: str) -> DataFrame:
    """College type (NIT, IIIT or GFTI) from phrases in each name."""
    return Q.classify_institutes(read_table(spark, root, "colleges"))


# --- reports over the history -------------------------------------------------


def _history(spark: SparkSession, root: str) -> DataFrame:
    return H.history_features(*star_tables(spark, root), sort=False)


def _shared_history(spark: SparkSession, root: str) -> DataFrame:
    """The history written once to the shared checkpoint folder, for jobs that
    read it in several branches: each branch would otherwise recompute it,
    since differently pruned branches share no exchange."""
    return cut_lineage(_history(spark, root))


def entity_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """Observations, rounds, rank range and final closing rank per entity-year."""
    return R.entity_year_summary(_history(spark, root))


def round_closing_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Closing rank of rounds 1 to 6 side by side per entity-year."""
    return R.round_closing_matrix(_history(spark, root))


def program_final_round_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten colleges with the lowest final-round closing rank per programme and year."""
    return R.program_final_round_top10(_history(spark, root))


def college_type_year_stats(spark: SparkSession, root: str) -> DataFrame:
    """Colleges, observations and mean closing rank per college type and year."""
    return R.college_type_year_stats(_history(spark, root))


def program_median_closing(spark: SparkSession, root: str) -> DataFrame:
    """Exact median final-round closing rank per programme and year."""
    return R.program_median_closing(_history(spark, root))


def approx_distinct_entities_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct colleges and programmes per year."""
    return R.approx_distinct_entities_by_year(read_table(spark, root, "rankings"))


def approx_closing_quantiles_by_program(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimates of the median and 90th percentile closing rank."""
    return R.approx_closing_quantiles_by_program(read_table(spark, root, "rankings"))


# --- trend charts -------------------------------------------------------------


def list_programs(spark: SparkSession, root: str) -> DataFrame:
    """Programmes numbered by first appearance in the sorted history."""
    return T.list_programs(_history(spark, root))


def select_program(spark: SparkSession, root: str, number: int = 1) -> DataFrame:
    """History rows of the programme with the given number."""
    return T.select_program(_shared_history(spark, root), number)


def final_round_series(spark: SparkSession, root: str) -> DataFrame:
    """Final-round points of every college and programme, labelled by type."""
    return T.final_round_series(_history(spark, root))


def closest_point_to_rank(spark: SparkSession, root: str, rank: float = 25000) -> DataFrame:
    """Per series, the final-round point nearest a rank of interest."""
    return T.closest_point_to_rank(_history(spark, root), rank)


def series_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Per series, the last final-round point."""
    return T.series_endpoints(_history(spark, root))


def trend_band_summary(spark: SparkSession, root: str, rank: float = 25000) -> DataFrame:
    """Series, years, lowest closing rank and chart band per type and programme."""
    return T.trend_band_summary(_history(spark, root), rank)


def program_trend(spark: SparkSession, root: str, college_type: str = "NIT", number: int = 1,
                  rank: float = 25000) -> DataFrame:
    """Chart data of one college type and numbered programme."""
    return T.program_trend(_shared_history(spark, root), college_type, number, rank)


def trend_request_checks(spark: SparkSession, root: str) -> DataFrame:
    """Validity and first failing check of every trend request."""
    return T.trend_request_checks(read_table(spark, root, "trend_requests"), _shared_history(spark, root))


def trend_requests_report(spark: SparkSession, root: str) -> DataFrame:
    """Chart data answering every valid trend request at once."""
    return T.trend_requests_report(read_table(spark, root, "trend_requests"), _shared_history(spark, root))


# --- snapshot ingest ------------------------------------------------------------


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_lines")


def snapshot_file_periods(spark: SparkSession, root: str) -> DataFrame:
    """Whether each snapshot path is loaded, with its year and round."""
    return S.file_periods(_lines(spark, root))


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Normalised header fields of each accepted file and whether they match."""
    return S.normalize_headers(_lines(spark, root))


def drop_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines skipped before parsing as short or blank."""
    return S.drop_malformed_lines(_lines(spark, root))


def parse_rank_fields(spark: SparkSession, root: str) -> DataFrame:
    """Parsed ranks of every well-formed data line, with rejections."""
    return S.parse_rank_fields(_lines(spark, root))


def load_snapshots(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the snapshot lines and append them to a table partitioned by year and
    round; the stored rows are returned."""
    target = target or work_dir(spark, "flat-cutoffs")
    sinks.write_partitioned(S.load_snapshots(_lines(spark, root)), target, mode="append")
    return sinks.read_partitioned(spark, target, LOADED_COLUMNS)


def snapshot_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Inserted and skipped data lines per accepted file."""
    return S.load_report(_lines(spark, root))


def assign_load_ids(spark: SparkSession, root: str) -> DataFrame:
    """Gapless load-order ids; the parsed rows are written once, so counting
    and numbering read them instead of parsing the lines twice."""
    loaded = cut_lineage(S.loaded_rows(_lines(spark, root)))
    return S.assign_load_ids(loaded).select("source_path", "source_line", "id")


def quarantine_snapshot_lines(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Skipped data lines with their reason, written as a table of their own."""
    target = target or work_dir(spark, "quarantine")
    S.quarantine_lines(_lines(spark, root)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def duplicate_file_copies(spark: SparkSession, root: str) -> DataFrame:
    """Accepted files that are line-for-line copies of each other."""
    return S.duplicate_file_copies(_lines(spark, root))


def overwrite_snapshot_partitions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load twice with partition overwrite: the second load replaces the first."""
    target = target or work_dir(spark, "flat-overwrite")
    loaded = S.load_snapshots(_lines(spark, root))
    sinks.write_partitioned(loaded, target, mode="overwrite")
    sinks.write_partitioned(loaded, target, mode="overwrite")
    return sinks.read_partitioned(spark, target, LOADED_COLUMNS)


def upsert_snapshots(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the loaded rows into a current table keyed by the natural key, and return that table."""
    target = target or work_dir(spark, "current-cutoffs")
    sinks.merge_by_key(S.loaded_with_arrival(_lines(spark, root)), target)
    return sinks.read_merged(spark, target).select(*UPSERT_COLUMNS)


# --- model --------------------------------------------------------------------


def _prepared(spark: SparkSession, root: str) -> DataFrame:
    return M.prepare_model_table(_shared_history(spark, root))


def impute_prev_year_rank(spark: SparkSession, root: str) -> DataFrame:
    """History with missing previous-year ranks filled by entity and overall means."""
    return M.impute_prev_year_rank(_shared_history(spark, root)).select(
        "college_name", "academic_program_name", "year", "round", "opening_rank",
        "closing_rank", "prev_year_closing_rank")


def category_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Category lists of the college and programme indicators, with positions."""
    return M.category_indicators(_shared_history(spark, root))


def standardize_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population deviation of the nine scaled history columns."""
    return M.standardize_stats(M.impute_prev_year_rank(_shared_history(spark, root)))


def prepare_model_table(spark: SparkSession, root: str) -> DataFrame:
    """The model table: imputed, standardised, with the scaled rank spread."""
    return _prepared(spark, root)


def year_split(spark: SparkSession, root: str) -> DataFrame:
    """Rows and labelled rows per year with their training or test set."""
    return M.year_split(_prepared(spark, root))


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every prepared row with its assembled feature vector."""
    hist = _shared_history(spark, root)
    return M.feature_vectors(M.prepare_model_table(hist), M.category_indicators(hist))


def decode_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Names read back from each prepared row's indicator blocks."""
    hist = _shared_history(spark, root)
    return M.decode_indicators(M.prepare_model_table(hist), M.category_indicators(hist))


def baseline_holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Test-year error of the previous-year rank used as the prediction."""
    test = M.test_rows(_prepared(spark, root)).withColumn(
        "prediction", F.col("prev_year_closing_rank"))
    return M.regression_metrics(test)


def trained_forest(spark: SparkSession, root: str, path: str | None = None,
                   params: M.ForestParams = M.ForestParams()) -> tuple[str, DataFrame]:
    """Fit the forest on the training years and persist it with its statistics and
    categories; returns the model folder and the (checkpointed) prepared table."""
    path = path or work_dir(spark, "forest")
    hist = cut_lineage(_history(spark, root))
    stats = M.standardize_stats(M.impute_prev_year_rank(hist))
    categories = M.category_indicators(hist)
    prepared = cut_lineage(M.prepare_model_table(hist, stats))
    model = M.fit_forest(M.training_rows(prepared), categories, params)
    M.save_model(model, stats, categories, path)
    return path, prepared


def train_rank_forest(spark: SparkSession, root: str) -> DataFrame:
    """Train, persist, and report test-year error in scaled units."""
    path, prepared = trained_forest(spark, root)
    saved = M.load_model(spark, path)
    scored = M.score(saved.model, M.test_rows(prepared))
    metrics = M.regression_metrics(scored)
    train_n = M.training_rows(prepared).agg(F.count("*").alias("train_rows"))
    return with_one_row(train_n, metrics).select(
        "train_rows", F.col("n").alias("test_rows"), "mae", "mse", "rmse", "r2")


def holdout_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Forest predictions for the test year, in scaled units."""
    path, prepared = trained_forest(spark, root)
    scored = M.score(M.load_model(spark, path).model, M.test_rows(prepared))
    return scored.select("college_name", "academic_program_name", "year", "round",
                         "raw_opening_rank", "raw_closing_rank",
                         F.col("closing_rank").alias("label"), "prediction")


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the fitted forest beside those of its saved copy, loaded in
    a fresh session."""
    hist = cut_lineage(_history(spark, root))
    stats = M.standardize_stats(M.impute_prev_year_rank(hist))
    categories = M.category_indicators(hist)
    prepared = cut_lineage(M.prepare_model_table(hist, stats))
    model = M.fit_forest(M.training_rows(prepared), categories)
    path = work_dir(spark, "forest")
    M.save_model(model, stats, categories, path)
    keys = ["college_name", "academic_program_name", "year", "round", "raw_opening_rank",
            "raw_closing_rank"]
    test = M.test_rows(prepared)
    before = M.score(model, test).select(*keys, F.col("prediction").alias("prediction_before"))
    fresh = spark.newSession()
    saved = M.load_model(fresh, path)
    again = M.prepare_model_table(hist, saved.stats)
    after = M.score(saved.model, M.test_rows(again)).select(
        *keys, F.col("prediction").alias("prediction_after"))
    return before.join(after, [before[k].eqNullSafe(after[k]) for k in keys], "inner").select(
        *[before[k] for k in keys], "prediction_before", "prediction_after")


def latest_entity_state(spark: SparkSession, root: str) -> DataFrame:
    """Last known lag values per college and programme, retargeted to 2025 round 6."""
    return P.latest_entity_state(M.impute_prev_year_rank(_shared_history(spark, root)))


def forecast_closing_ranks(spark: SparkSession, root: str, report: str | None = None,
                           model: str | None = None) -> DataFrame:
    """Forecast 2025 round 6 and write the sorted CSV report. ``model`` is the folder
    of a saved forest, which then scores without training; otherwise one is fitted and saved."""
    if model:
        saved = M.load_model(spark, model)
        prepared = M.prepare_model_table(_shared_history(spark, root), saved.stats)
    else:
        path, prepared = trained_forest(spark, root)
        saved = M.load_model(spark, path)
    out = cut_lineage(P.forecast_report(prepared, saved.model, saved.stats))
    report = report or work_dir(spark, "forecast-report")
    sinks.write_stage_csv(out, report)
    return out


# --- end-to-end chains ----------------------------------------------------------


def history_csv_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The history written as a CSV stage with a header, read back with its types."""
    path = path or work_dir(spark, "history-csv")
    return C.export_history_csv(_history(spark, root), path)


def flat_history_features(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """History straight from the flat cut-off table, through written star tables."""
    folder = folder or work_dir(spark, "flat-history")
    return C.flat_to_history(read_table(spark, root, "cutoffs"), folder)


def load_to_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Raw snapshot lines to the stored history."""
    folder = folder or work_dir(spark, "load-history")
    return C.load_to_history(_lines(spark, root), folder)


def refresh_forecast_end_to_end(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Raw snapshot lines to the forecast report."""
    folder = folder or work_dir(spark, "refresh-forecast")
    return C.refresh_forecast(_lines(spark, root), folder)


def refresh_history_incremental(spark: SparkSession, root: str, batches: int = 4,
                                folder: str | None = None) -> DataFrame:
    """Apply the fact table as ``batches`` successive id ranges, updating the stored
    history after each; the final history is returned."""
    folder = folder or work_dir(spark, "incremental-history")
    fact, colleges, programs = star_tables(spark, root)
    return C.refresh_history_incremental(C.id_batches(fact, batches), colleges, programs, folder)


# --- captured result pages ------------------------------------------------------


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_captures")


def page_scrape_status(spark: SparkSession, root: str) -> DataFrame:
    """Extraction status and table row count of every captured page."""
    return PG.page_scrape_status(_pages(spark, root))


def scrape_page_tables(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned cell texts of every row of each page's first table."""
    return PG.scrape_page_tables(_pages(spark, root))


def export_page_snapshots(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Each scraped row as a '#'-joined line; one text file per page is written."""
    path = path or work_dir(spark, "page-snapshots")
    lines = cut_lineage(PG.table_lines(PG.scrape_page_tables(_pages(spark, root))))
    PG.write_page_files(lines, path)
    return lines


def scrape_to_rankings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Flat cut-off rows parsed from captured pages, appended to a flat table
    partitioned by year and round, with the status of every page in ``status``
    beside the rows; the stored rows are returned."""
    target = target or work_dir(spark, "scraped-cutoffs")
    PG.page_scrape_status(_pages(spark, root)).write.mode("append").parquet(f"{target}/status")
    sinks.write_partitioned(PG.scrape_to_rankings(_pages(spark, root)), f"{target}/rows", mode="append")
    return spark.read.parquet(f"{target}/rows").select(*SCRAPED_COLUMNS)


# --- further analyses -----------------------------------------------------------


def final_round_yoy_change(spark: SparkSession, root: str) -> DataFrame:
    """Final-round closing rank against the previous calendar year's, per entity."""
    return R.final_round_yoy_change(_history(spark, root))


def seat_type_closing_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Reserved seat types' closing ranks relative to the open seat."""
    return R.seat_type_closing_ratio(read_table(spark, root, "rankings"))


def rank_admission_options(spark: SparkSession, root: str, rank: float = 25000) -> DataFrame:
    """Pairs whose last final-round closing rank admits a candidate of ``rank``."""
    return T.rank_admission_options(_history(spark, root), rank)


def quota_closing_gap(spark: SparkSession, root: str) -> DataFrame:
    """Home-state against other-state closing ranks per entity and period."""
    return R.quota_closing_gap(read_table(spark, root, "rankings"))


def forecast_error_by_college_type(spark: SparkSession, root: str) -> DataFrame:
    """Test-year error of the trained forest per college type and programme."""
    path, prepared = trained_forest(spark, root)
    scored = M.score(M.load_model(spark, path).model, M.test_rows(prepared))
    return M.error_by_college_type(scored)


def backtest_forecast_by_year(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Final closing ranks of 2021 to 2024, each year predicted from earlier years only.

    The predictions are written to ``folder``/predictions and returned; their
    errors per year, beside those of the last known rank, to ``folder``/errors.
    """
    folder = folder or work_dir(spark, "backtest")
    B.backtest(entity_year_summary(spark, root)).write.mode("errorifexists").parquet(f"{folder}/predictions")
    predictions = spark.read.parquet(f"{folder}/predictions")
    B.backtest_errors(predictions).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/errors")
    return predictions


def admission_chances(spark: SparkSession, root: str) -> DataFrame:
    """How likely each college that a trend request asks for is to admit its rank next year."""
    return CH.admission_chances(read_table(spark, root, "trend_requests"), _shared_history(spark, root))


def consolidate_rankings(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The fact table with spellings united and corrections applied.

    The map from old to united ids is written to ``folder``/ids, the table to
    ``folder``/rankings, from where it is returned.
    """
    folder = folder or work_dir(spark, "consolidated")
    fact, colleges, programs = star_tables(spark, root)
    CO.id_map(colleges, programs).write.mode("errorifexists").parquet(f"{folder}/ids")
    CO.consolidate_rankings(fact, spark.read.parquet(f"{folder}/ids")).write.mode("errorifexists").parquet(f"{folder}/rankings")
    return spark.read.parquet(f"{folder}/rankings")


def load_snapshot_folder(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Load all snapshot files below the folder ``source``.

    The flat table, partitioned by year and round, is written to
    ``folder``/rows and returned; inserted and skipped lines of each file go to
    ``folder``/report. Unlike the other jobs, this one reads files, not tables.
    """
    folder = folder or work_dir(spark, "loaded-folder")
    lines = S.lines_from_files(spark, source)
    sinks.write_partitioned(S.loaded_rows(lines), f"{folder}/rows", mode="errorifexists")
    S.load_report(lines).write.mode("errorifexists").parquet(f"{folder}/report")
    return sinks.read_partitioned(spark, f"{folder}/rows", FOLDER_COLUMNS)


def forecast_rounds_from_saved_model(spark: SparkSession, root: str, model: str | None = None,
                                     report: str | None = None) -> DataFrame:
    """Forecast every round of 2025 with the forest saved in the folder ``model``, fitting nothing.

    Without ``model`` the forest is trained and saved first, as a run of its own.
    The report is also written as CSV, sorted by predicted rank.
    """
    saved = M.load_model(spark, model or trained_forest(spark, root)[0])
    prepared = M.prepare_model_table(_shared_history(spark, root), saved.stats)
    out = cut_lineage(P.forecast_report(prepared, saved.model, saved.stats, rounds=range(1, 7)))
    sinks.write_stage_csv(out, report or work_dir(spark, "rounds-report"))
    return out
