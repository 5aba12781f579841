"""Every deterministic job against its reference SQL, on two datasets.

The SQL uses joins on calendar offsets and per-round lookup tables; the Spark
jobs use range-frame windows over pre-aggregated tables. Agreement on the
odd dataset (NULL names, repeated rows and keys) covers the NULL rules.
"""

from __future__ import annotations

import pytest

from rankpanel.plans import jobs
from rankpanel.sql import history_sql

from helpers import duck, norm, rows_of, sorted_rows

DATASETS = ["sf0.01", "odd"]


def _compare(spark, folder, name, sql):
    got = jobs.__dict__[name](spark, folder)
    ref = duck(folder).execute(sql)
    want = [tuple(r) for r in ref.fetchall()]
    assert [c for c in got.columns] == [d[0] for d in ref.description]
    from helpers import norm
    assert sorted_rows(rows_of(got)) == sorted_rows([norm(r) for r in want])


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("lookup", ["first_row", "same_segment"])
def test_history_features_sorted(spark, data_dir, dataset, lookup):
    folder = f"{data_dir}/{dataset}"
    job = jobs.history_features if lookup == "first_row" else jobs.history_features_same_segment
    got = rows_of(job(spark, folder))
    from helpers import norm
    want = [norm(tuple(r)) for r in duck(folder).execute(history_sql(lookup)).fetchall()]
    assert got == want
