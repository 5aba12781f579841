"""A hand-worked history: year gaps, segment edges and both lookup rules."""

from __future__ import annotations

import pytest
from rankpanel.operators import history as H
from rankpanel.operators import model as M

FACT = "id bigint, college_id bigint, academic_program_name_id bigint, quota string, " \
       "seat_type string, gender string, opening_rank double, closing_rank double, year int, round int"

# Made-up rows worked by hand: (id, college, year, round, quota, opening,
# closing); programme P, OPEN, Gender-Neutral.
ROWS = [
    (1, 1, 2020, 1, "HS", 150, 200),
    (2, 1, 2020, 1, "OS", 50, 100),
    (3, 1, 2020, 2, "OS", 60, 120),
    (4, 1, 2021, 1, "OS", 70, 150),
    (5, 1, 2021, 2, "OS", 80, 130),
    (6, 1, 2022, 1, "OS", 90, 160),
    (7, 1, 2022, 2, "HS", 200, 300),
    (8, 1, 2024, 1, "OS", 95, 180),
    (9, 2, 2020, 1, "AI", 1, 10),
]


@pytest.fixture()
def star(spark):
    fact = spark.createDataFrame(
        [(i, c, 1, q, "OPEN", "Gender-Neutral", float(o), float(cl), y, r)
         for i, c, y, r, q, o, cl in ROWS], FACT)
    colleges = spark.createDataFrame([(1, "National Institute of Technology A"),
                                      (2, "INDIAN INSTITUTE OF TECHNOLOGY B")], "id bigint, name string")
    programs = spark.createDataFrame([(1, "P")], "id bigint, name string")
    return fact, colleges, programs


# year, round, closing, prev, delta1, delta2, final, round diff, pct, mean2, weighted
EXPECTED = [
    (2020, 1, 100, None, None, 100, 0, None, 0, 110, None),
    (2020, 2, 120, None, None, 120, 1, -80, -40, 110, None),
    (2021, 1, 150, 120, 30, 90, 0, None, 0, 125, 110),
    (2021, 2, 130, 120, 10, 70, 1, -20, -13.3333, 125, 110),
    (2022, 1, 160, 150, 10, 25, 0, None, 0, 150, 128),
    (2024, 1, 180, None, None, 100, 1, None, 0, 180, None),
]


def _r(v):
    return None if v is None else round(v, 4)


def test_first_row_lookup(star):
    got = H.history_features(*star).collect()
    assert [(r.year, r.round, r.closing_rank, _r(r.prev_year_closing_rank),
             _r(r.delta_closing_rank_1yr), _r(r.delta_closing_rank_2yr_avg), r.is_final_round,
             _r(r.round_relative_rank_diff), _r(r.closing_rank_percent_change_from_round1),
             _r(r.mean_closing_rank_last_2yrs), _r(r.weighted_moving_avg)) for r in got] == EXPECTED


def test_same_segment_lookup(star):
    got = H.history_features(*star, lookup="same_segment").collect()
    changed = {(r.year, r.round): (r.round_relative_rank_diff,
                                   r.closing_rank_percent_change_from_round1) for r in got}
    assert changed[(2020, 2)] == (20.0, 20.0)
    assert changed[(2021, 2)][0] == -20.0


def test_entities_of_one_name_share_the_highest_ranks_of_earlier_years(spark, star):
    """Programmes 1 and 2 have one name; row 20 closes like row 4 of programme 1 but has the higher rank a year before."""
    fact, colleges, programs = star
    more = [(20, 1, 2, "OS", "OPEN", "Gender-Neutral", 70.0, 150.0, 2021, 1),
            (21, 1, 2, "OS", "OPEN", "Gender-Neutral", 1.0, 900.0, 2020, 1)]
    programs = programs.union(spark.createDataFrame([(2, "P")], programs.schema))
    got = H.history_features(fact.union(spark.createDataFrame(more, FACT)), colleges, programs).collect()
    row = next(r for r in got if (r.year, r.round, r.closing_rank) == (2021, 1, 150))
    assert (row.prev_year_closing_rank, row.delta_closing_rank_1yr, row.delta_closing_rank_2yr_avg) == (900, -750, -300)
    assert (row.mean_closing_rank_last_2yrs, row.weighted_moving_avg) == (125, 110)
