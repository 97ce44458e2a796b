"""Approximate queries stay within their stated error: quantiles within one
percent of rank of the exact order statistics, distinct counts within 5% and
exact below 100."""

import math
import os

import pytest

from quarry.plans import analysis, quality
from quarry.plans.incidents import with_live_sql
from tests.support import data_root, duck

SCALES = ["sf0.01", "odd"]


def _within_rank(value, ordered, q):
    n = len(ordered)
    lo = min(max(math.ceil((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return ordered[lo - 1] - 1e-9 <= value <= ordered[hi - 1] + 1e-9


@pytest.mark.parametrize("scale", SCALES)
def test_killed_percentiles_within_one_percent_of_rank(spark, scale):
    d = os.path.join(data_root(), scale)
    got = {r["Region"]: r for r in analysis.approx_killed_percentiles(spark, d).collect()}
    rows = duck(d).execute(with_live_sql(
        "SELECT Region, list(Number_of_Killed ORDER BY Number_of_Killed) FROM live "
        "WHERE Region IS NOT NULL AND Number_of_Killed IS NOT NULL GROUP BY Region")).fetchall()
    assert set(got) == {r[0] for r in rows}
    for region, ordered in rows:
        g = got[region]
        assert g["n"] == len(ordered)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert g[col] in ordered and _within_rank(g[col], ordered, q)


@pytest.mark.parametrize("scale", SCALES)
def test_report_lag_quantiles_within_one_percent_of_rank(spark, scale):
    d = os.path.join(data_root(), scale)
    got = {r["iyear"]: r for r in quality.report_lag_quantiles(spark, d).collect()}
    exact = {}
    for r in quality._lag_frame(spark, d).select("iyear", "lag_days").collect():
        exact.setdefault(r["iyear"], []).append(r["lag_days"])
    assert set(got) == set(exact)
    for year, lags in exact.items():
        lags.sort()
        assert got[year]["rows"] == len(lags)
        assert _within_rank(got[year]["p50_days"], lags, 0.5)
        assert _within_rank(got[year]["p90_days"], lags, 0.9)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_within_five_percent(spark, scale):
    d = os.path.join(data_root(), scale)
    got = {r["column_name"]: r for r in quality.approx_distinct_profile(spark, d).collect()}
    con = duck(d)
    cols = [c[0] for c in con.execute("DESCRIBE incidents").fetchall()]
    assert set(got) == set(cols)
    for c in cols:
        nn, exact = con.execute(
            f"SELECT count({c}), count(DISTINCT CAST({c} AS VARCHAR)) FROM incidents").fetchone()
        assert got[c]["non_null"] == nn
        if exact < 100:
            assert got[c]["approx_distinct"] == exact, c
        else:
            assert abs(got[c]["approx_distinct"] - exact) <= 0.05 * exact, c
