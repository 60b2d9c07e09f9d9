"""Adjusted effects against a regression with every base rate spelled out."""

import datetime as dt

import numpy as np
import pytest

from transitlens.operators.effects import adjusted_effects, day_cells
from transitlens.plans import jobs
from transitlens.plans.analysis import Analysis


def full_regression(days, terms):
    """Coefficients and clustered errors of the plain regression with one column for each month."""
    months = sorted({d.strftime("%Y-%m") for d, *_ in days})
    month = np.array([months.index(d.strftime("%Y-%m")) for d, *_ in days])
    flags = np.array([r[2:] for r in days], float)
    x, y = np.c_[flags, np.eye(len(months))[month]], np.array([r[1] for r in days], float)
    b = np.r_[np.zeros(len(terms)), np.log([y[month == m].mean() for m in range(len(months))])]
    for _ in range(60):
        mu = np.exp(x @ b)
        b = b + np.linalg.pinv((x * mu[:, None]).T @ x) @ (x.T @ (y - mu))
    mu = np.exp(x @ b)
    bread = np.linalg.pinv((x * mu[:, None]).T @ x)
    scores = np.array([(x * (y - mu)[:, None])[month == m].sum(0) for m in range(len(months))])
    return b[:len(terms)], np.sqrt(np.diag(bread @ scores.T @ scores @ bread))[:len(terms)]


def test_effects_of_made_up_days(spark):
    rng, terms = np.random.default_rng(7), ["snow", "rain", "weekend", "never", "twin", "rare"]
    days = []
    for i in range(500):
        snow, rain, weekend = (bool(rng.random() < p) for p in (0.2, 0.1, 0.3))
        rate = 8 * np.exp(0.3 * snow - 0.2 * weekend + 0.1 * np.sin(i / 50))
        days.append((dt.date(2023, 1, 5) + dt.timedelta(i), int(rng.poisson(rate)) + 1, snow, rain, weekend, False, rain, i == 77))
    table = spark.createDataFrame(days, "date date, incident_count int, " + ", ".join(f"{t} boolean" for t in terms))
    got = {r.term: r for r in adjusted_effects(day_cells(table, terms), terms).collect()}
    b, error = full_regression(days, terms)
    for i, t in enumerate(terms):
        r = got[t]
        assert r.flag_days == sum(d[2 + i] for d in days)
        if t in ("never", "rain", "twin"):
            assert (r.rate_ratio, r.ci_low, r.ci_high) == (None,) * 3
        else:
            assert np.allclose([r.rate_ratio, r.ci_low, r.ci_high], np.exp(b[i] + np.array([0, -1.96, 1.96]) * error[i]), rtol=1e-6)
    none = adjusted_effects(day_cells(table.limit(0), terms), terms).collect()
    assert [tuple(r) for r in none] == [(t, 0, None, None, None) for t in terms]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_adjusted_condition_effects(spark, data_root, scale):
    folder, terms = f"{data_root}/{scale}", list(jobs.ADJUSTED_TERMS)
    got = {r.term: r for r in jobs.adjusted_condition_effects(spark, folder).collect()}
    days = Analysis(spark, folder).day_context.where("in_trimmed").select("date", "incident_count", *terms).collect()
    b, error = full_regression([tuple(r) for r in days], terms)
    assert list(got) == terms
    for i, t in enumerate(terms):
        assert got[t].flag_days == sum(r[t] for r in days)
        if got[t].rate_ratio is not None:
            assert np.allclose([got[t].rate_ratio, got[t].ci_high], np.exp([b[i], b[i] + 1.96 * error[i]]), rtol=1e-5)
    assert sum(r.rate_ratio is not None for r in got.values()) > 4
