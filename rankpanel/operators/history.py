"""History features of the cut-off panel.

An *entity* is a (college, programme) pair observed per year and counselling
round. The history holds, for every distinct named segment observation, lags
by calendar year, changes from earlier rounds of the same year and moving
averages of yearly mean closing ranks.

Execution plan: the fact table is scanned once and aggregated to one row per
(entity, year, round) with partial (map-side) aggregation. Every window then
runs over that small table, partitioned by entity-year or entity, so a window
partition holds at most one row per round or per year however many fact rows
an entity has. Lags are range frames over the calendar year, never ``lag()``,
so a skipped year gives NULL instead of reaching back past the gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankpanel.functions.columns import in_segment, keeps_college

ENTITY = ("college_id", "academic_program_name_id")

HISTORY_COLUMNS = (
    "year", "round", "opening_rank", "closing_rank", "prev_year_closing_rank",
    "delta_closing_rank_1yr", "delta_closing_rank_2yr_avg", "is_final_round",
    "round_relative_rank_diff", "closing_rank_percent_change_from_round1",
    "mean_closing_rank_last_2yrs", "weighted_moving_avg", "college_name",
    "academic_program_name",
)

# Sort order of the history: names, period, then both ranks to make it total.
HISTORY_ORDER = ("college_name", "academic_program_name", "year", "round",
                 "opening_rank", "closing_rank")

LOOKUPS = ("first_row", "same_segment")


def history_order_cols() -> list[Column]:
    """Ascending, NULL first; strings compare in code-point order."""
    return [F.col(c).asc_nulls_first() for c in HISTORY_ORDER]


def segment_rows(rankings: DataFrame) -> DataFrame:
    """Fact rows of the modelled segment; every column unchanged."""
    return rankings.filter(in_segment())


def kept_colleges(colleges: DataFrame) -> DataFrame:
    """Colleges with a non-null name that lacks the excluded phrase."""
    return colleges.filter(keeps_college(F.col("name")))


def attach_names(rankings: DataFrame, colleges: DataFrame, programs: DataFrame) -> DataFrame:
    """Every fact row with its college and programme name (NULL when unknown)."""
    c = colleges.select(F.col("id").alias("_cid"), F.col("name").alias("college_name"))
    p = programs.select(F.col("id").alias("_pid"), F.col("name").alias("academic_program_name"))
    return (rankings
            .join(c, rankings["college_id"] == c["_cid"], "left")
            .join(p, F.col("academic_program_name_id") == p["_pid"], "left")
            .drop("_cid", "_pid"))


def round_table(rankings: DataFrame, entity=ENTITY) -> DataFrame:
    """One row per (entity, year, round) over all fact rows.

    c_first: closing rank of the lowest-id row of any quota, seat type or
    gender; c_same: the same over segment rows only. The segment sums feed the
    yearly statistics without a second scan of the fact table.
    """
    seg = in_segment()
    seg_closing = F.when(seg, F.col("closing_rank"))
    return (rankings
            .groupBy(*entity, "year", "round")
            .agg(F.min_by("closing_rank", "id").alias("c_first"),
                 F.min_by("closing_rank", F.when(seg, F.col("id"))).alias("c_same"),
                 F.sum(seg_closing).alias("seg_sum"),
                 F.count(seg_closing).alias("seg_nonnull"),
                 F.max(seg_closing).alias("seg_max"),
                 F.count_if(seg).alias("seg_rows")))


def yearly_table(rounds: DataFrame, entity=ENTITY) -> DataFrame:
    """Per entity and year with segment rows: mean, maximum and row count of
    the segment closing ranks (NULL closing ranks left out of mean and max)."""
    return (rounds
            .groupBy(*entity, "year")
            .agg(F.sum("seg_rows").alias("segment_rows"),
                 F.try_divide(F.sum("seg_sum"), F.sum("seg_nonnull")).alias("avg_closing_rank"),
                 F.max("seg_max").alias("max_closing_rank"))
            .filter(F.col("segment_rows") > 0))


def year_features(yearly: DataFrame, entity=ENTITY,
                  weights: tuple[float, float] = (0.6, 0.4)) -> DataFrame:
    """Calendar-year lags and moving averages per entity-year.

    The window holds one row per observed year of one entity. ``year_rank``
    counts observed years; the range frames address calendar years.
    """
    w = Window.partitionBy(*entity).orderBy("year")
    y1 = w.rangeBetween(-1, -1)
    y2 = w.rangeBetween(-2, -2)
    prev_avg = F.max("avg_closing_rank").over(y1)
    prev2_avg = F.max("avg_closing_rank").over(y2)
    return (yearly
            .withColumn("year_rank", F.row_number().over(w))
            .withColumn("prev_year_max", F.max("max_closing_rank").over(y1))
            .withColumn("prev2_year_max", F.max("max_closing_rank").over(y2))
            .withColumn("mean_closing_rank_last_2yrs",
                        F.avg("avg_closing_rank").over(w.rangeBetween(-1, 0)))
            .withColumn("weighted_moving_avg",
                        F.when(F.col("year_rank") == 1, F.lit(None).cast("double"))
                        .when(F.col("year_rank") == 2, prev_avg)
                        .otherwise(F.lit(weights[0]) * prev_avg + F.lit(weights[1]) * prev2_avg)))


def entity_features(rankings: DataFrame, entity=ENTITY,
                    weights: tuple[float, float] = (0.6, 0.4)) -> DataFrame:
    """All entity-level features keyed by (entity, year, round), from one scan.

    Every window runs over the per-round table: per entity-year (final round,
    round lookups, the year's segment totals) and per entity ordered by year
    with calendar range frames (last years' maxima and means, year ordinal).
    An entity holds at most one row per year and round here.
    """
    rt = round_table(rankings, entity)
    w_y = Window.partitionBy(*entity, "year")
    w_r = w_y.orderBy("round").rangeBetween(-1, -1)
    w_e = Window.partitionBy(*entity).orderBy("year")
    first_round = F.col("round") == 1

    def year_avg(frame) -> Column:
        return F.try_divide(F.sum("seg_sum").over(frame), F.sum("seg_nonnull").over(frame))

    avg_y, avg_y1, avg_y2 = (year_avg(w_y), year_avg(w_e.rangeBetween(-1, -1)),
                             year_avg(w_e.rangeBetween(-2, -2)))
    counted = lambda c: F.when(c.isNotNull(), 1).otherwise(0)
    opens_year = ((F.col("round") == F.min("round").over(w_y))
                  & (F.sum("seg_rows").over(w_y) > 0)).cast("int")
    out = (rt
           .withColumn("final_round", F.max("round").over(w_y))
           .withColumn("prev_first", F.max("c_first").over(w_r))
           .withColumn("prev_same", F.max("c_same").over(w_r))
           .withColumn("c1_first", F.max(F.when(first_round, F.col("c_first"))).over(w_y))
           .withColumn("c1_same", F.max(F.when(first_round, F.col("c_same"))).over(w_y))
           .withColumn("prev_year_max", F.max("seg_max").over(w_e.rangeBetween(-1, -1)))
           .withColumn("prev2_year_max", F.max("seg_max").over(w_e.rangeBetween(-2, -2)))
           .withColumn("_a0", avg_y).withColumn("_a1", avg_y1).withColumn("_a2", avg_y2)
           .withColumn("year_rank", F.sum(opens_year).over(
               w_e.rangeBetween(Window.unboundedPreceding, 0))))
    a0, a1, a2 = F.col("_a0"), F.col("_a1"), F.col("_a2")
    return (out
            .withColumn("mean_closing_rank_last_2yrs",
                        F.try_divide(F.coalesce(a0, F.lit(0.0)) + F.coalesce(a1, F.lit(0.0)),
                                     F.when(counted(a0) + counted(a1) > 0,
                                            counted(a0) + counted(a1)).cast("double")))
            .withColumn("weighted_moving_avg",
                        F.when(F.col("year_rank") == 1, F.lit(None).cast("double"))
                        .when(F.col("year_rank") == 2, a1)
                        .otherwise(F.lit(weights[0]) * a1 + F.lit(weights[1]) * a2))
            .drop("_a0", "_a1", "_a2"))


def round_diff(closing: Column, prev: Column, rnd: Column) -> Column:
    """closing − closing of the previous round; NULL in round 1."""
    return F.when(rnd == 1, F.lit(None).cast("double")).otherwise(closing - prev)


def pct_from_round1(closing: Column, c1: Column, rnd: Column) -> Column:
    """0 in round 1, else 100·(closing − c1)/c1; NULL operands or c1 = 0 give NULL."""
    return (F.when(rnd == 1, F.lit(0.0))
            .otherwise(F.try_divide((closing - c1) * F.lit(100.0),
                                    F.when(c1 != 0, c1))))


def delta_2yr(closing: Column, prev_max: Column, prev2_max: Column) -> Column:
    """closing − (max(y−1) + max(y−2)) / 2, a missing year counting as 0."""
    return closing - (F.coalesce(prev_max, F.lit(0.0)) + F.coalesce(prev2_max, F.lit(0.0))) / F.lit(2.0)


def history_features(rankings: DataFrame, colleges: DataFrame, programs: DataFrame,
                     lookup: str = "first_row", sort: bool = True) -> DataFrame:
    """The history table: one row per distinct named segment observation.

    Rows: segment rows whose college has a non-null name without the excluded
    phrase, grouped by (college name, programme name, year, round, opening,
    closing). Where entities share such a group, as when two programme ids have
    one name, the highest closing ranks of the two years before are the greatest
    among them; all other features are those of the group's lowest-id row.
    ``lookup`` picks the row the round lookups read: ``"first_row"`` is the
    entity's lowest-id row of the round in any quota, seat type and gender;
    ``"same_segment"`` the lowest-id segment row.
    """
    if lookup not in LOOKUPS:
        raise ValueError(f"lookup must be one of {LOOKUPS}")
    seg = segment_rows(rankings).select("id", *ENTITY, "year", "round",
                                        "opening_rank", "closing_rank")
    c = kept_colleges(colleges).select(F.col("id").alias("_cid"), F.col("name").alias("college_name"))
    p = programs.select(F.col("id").alias("_pid"), F.col("name").alias("academic_program_name"))
    named = (seg.join(c, seg["college_id"] == c["_cid"], "inner")
             .join(p, seg["academic_program_name_id"] == p["_pid"], "left"))
    obs = named.groupBy(*HISTORY_ORDER, *ENTITY).agg(F.min("id").alias("first_id"))
    prev, c1 = ("prev_first", "c1_first") if lookup == "first_row" else ("prev_same", "c1_same")
    of_first = ["final_round", prev, c1, "mean_closing_rank_last_2yrs", "weighted_moving_avg"]
    j = (obs.join(entity_features(rankings), [*ENTITY, "year", "round"], "left")
         .groupBy(*HISTORY_ORDER)
         .agg(F.max("prev_year_max").alias("prev_year_max"), F.max("prev2_year_max").alias("prev2_year_max"),
              F.min_by(F.struct(*of_first), "first_id").alias("_f"))
         .select(*HISTORY_ORDER, "prev_year_max", "prev2_year_max", "_f.*"))
    closing, rnd, prev, c1 = (F.col(c) for c in ("closing_rank", "round", prev, c1))
    out = j.select(
        "year", "round", "opening_rank", "closing_rank",
        F.col("prev_year_max").alias("prev_year_closing_rank"),
        (closing - F.col("prev_year_max")).alias("delta_closing_rank_1yr"),
        delta_2yr(closing, F.col("prev_year_max"), F.col("prev2_year_max")).alias("delta_closing_rank_2yr_avg"),
        F.when(rnd == F.col("final_round"), 1).otherwise(0).cast("int").alias("is_final_round"),
        round_diff(closing, prev, rnd).alias("round_relative_rank_diff"),
        pct_from_round1(closing, c1, rnd).alias("closing_rank_percent_change_from_round1"),
        "mean_closing_rank_last_2yrs", "weighted_moving_avg",
        "college_name", "academic_program_name",
    )
    return out.orderBy(*history_order_cols()) if sort else out


# --- entity-level operators, each a view of the same aggregated tables ----------


def yearly_average_closing(rankings: DataFrame) -> DataFrame:
    """Mean and maximum segment closing rank per entity and year, with the row count."""
    y = yearly_table(round_table(rankings))
    return y.select(*ENTITY, "year", "avg_closing_rank", "max_closing_rank", "segment_rows")


def _years(rankings: DataFrame) -> DataFrame:
    return year_features(yearly_table(round_table(rankings)))


def year_ordinals(rankings: DataFrame) -> DataFrame:
    """1-based position of each observed segment year within its entity."""
    return _years(rankings).select(*ENTITY, "year", F.col("year_rank").cast("int"))


def prior_year_max_closing(rankings: DataFrame) -> DataFrame:
    """Highest segment closing rank of one and two calendar years earlier."""
    return _years(rankings).select(*ENTITY, "year", F.col("prev_year_max"),
                                   F.col("prev2_year_max"))


def trailing_two_year_mean(rankings: DataFrame) -> DataFrame:
    """Mean of this and last calendar year's average closing rank, whichever exist."""
    return _years(rankings).select(*ENTITY, "year", "mean_closing_rank_last_2yrs")


def weighted_moving_average(rankings: DataFrame) -> DataFrame:
    """0.6/0.4 weighted average of the previous two calendar years' averages."""
    return _years(rankings).select(*ENTITY, "year", "weighted_moving_avg")


def final_rounds(rankings: DataFrame) -> DataFrame:
    """Greatest and number of distinct rounds per entity-year over all rows."""
    return (round_table(rankings)
            .groupBy(*ENTITY, "year")
            .agg(F.max("round").alias("final_round"), F.count("*").alias("rounds")))


def _segment_with(rankings: DataFrame) -> DataFrame:
    seg = segment_rows(rankings).select("id", *ENTITY, "year", "round", "closing_rank")
    return seg.join(entity_features(rankings), [*ENTITY, "year", "round"], "left")


def year_over_year_closing(rankings: DataFrame, colleges: DataFrame, programs: DataFrame) -> DataFrame:
    """Each named segment row's closing rank against last calendar year's maximum."""
    seg = segment_rows(rankings).select("id", *ENTITY, "year", "round", "closing_rank")
    c = kept_colleges(colleges).select(F.col("id").alias("_cid"), F.col("name").alias("college_name"))
    p = programs.select(F.col("id").alias("_pid"), F.col("name").alias("academic_program_name"))
    years = _years(rankings).select(*ENTITY, "year", "prev_year_max")
    j = (seg.join(c, seg["college_id"] == c["_cid"], "inner")
         .join(p, seg["academic_program_name_id"] == p["_pid"], "left")
         .join(years, [*ENTITY, "year"], "left"))
    return j.select("id", "college_name", "academic_program_name", "year", "round", "closing_rank",
                    F.col("prev_year_max").alias("prev_year_closing_rank"),
                    (F.col("closing_rank") - F.col("prev_year_max")).alias("delta_closing_rank_1yr"))


def delta_closing_2yr_avg(rankings: DataFrame) -> DataFrame:
    """Per segment row: closing − half the sum of the two previous years' maxima."""
    j = _segment_with(rankings)
    return j.select("id", delta_2yr(F.col("closing_rank"), F.col("prev_year_max"),
                                    F.col("prev2_year_max")).alias("delta_closing_rank_2yr_avg"))


def round_over_round_change(rankings: DataFrame) -> DataFrame:
    """Per segment row: change from the previous round under both lookup rules."""
    j = _segment_with(rankings)
    c, r = F.col("closing_rank"), F.col("round")
    return j.select("id", round_diff(c, F.col("prev_first"), r).alias("diff_first_row"),
                    round_diff(c, F.col("prev_same"), r).alias("diff_same_segment"))


def pct_change_from_round1(rankings: DataFrame) -> DataFrame:
    """Per segment row: percentage change from round 1 under both lookup rules."""
    j = _segment_with(rankings)
    c, r = F.col("closing_rank"), F.col("round")
    return j.select("id", pct_from_round1(c, F.col("c1_first"), r).alias("pct_first_row"),
                    pct_from_round1(c, F.col("c1_same"), r).alias("pct_same_segment"))


def dedupe_observations(rankings: DataFrame, colleges: DataFrame, programs: DataFrame) -> DataFrame:
    """Named segment rows merged on names, period and both ranks, whatever the quota."""
    seg = segment_rows(rankings)
    c = kept_colleges(colleges).select(F.col("id").alias("_cid"), F.col("name").alias("college_name"))
    p = programs.select(F.col("id").alias("_pid"), F.col("name").alias("academic_program_name"))
    named = (seg.join(c, seg["college_id"] == c["_cid"], "inner")
             .join(p, seg["academic_program_name_id"] == p["_pid"], "left"))
    return (named.groupBy(*HISTORY_ORDER)
            .agg(F.count("*").alias("rows"),
                 F.sort_array(F.collect_set("quota")).alias("quotas")))


def entity_year_gaps(rankings: DataFrame) -> DataFrame:
    """Calendar years an entity skips between its first and last segment year."""
    years = segment_rows(rankings).select(*ENTITY, "year").distinct()
    span = years.groupBy(*ENTITY).agg(F.min("year").alias("first"), F.max("year").alias("last"))
    cand = (span.filter(F.col("last") - F.col("first") > 1)
            .select(*ENTITY, F.explode(F.sequence(F.col("first") + 1, F.col("last") - 1))
                    .alias("year")))
    return (cand.join(years, [*ENTITY, "year"], "left_anti")
            .select(*ENTITY, F.col("year").cast("int").alias("missing_year")))
