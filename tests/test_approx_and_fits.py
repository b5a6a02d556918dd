"""Approximate queries within their stated error bounds, and curve fits on known curves."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest

from wellflow.plans import  decline, north_dakota


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_approx_quantiles_rank_within_1_percent(spark, data_root, sample):
    d = f"{data_root}/{sample}"
    nd = pd.read_parquet(f"{d}/nd_production.parquet")
    v = nd["BBLS_Oil"].str.strip()
    keep = v.str.fullmatch(r"[0-9]+", na=False)
    nd = nd[keep].assign(v=v[keep].astype("int64"), pool=nd["Pool"][keep].str.strip().str.upper())
    got = {r.pool: r for r in north_dakota.approx_oil_quantiles_by_pool(spark, d).collect()}
    assert set(got) == set(nd["pool"].unique())
    for pool, g in nd.groupby("pool"):
        vals = sorted(g["v"])
        n = len(vals)
        assert got[pool].n_values == n
        for q, est in ((0.5, got[pool].p50), (0.9, got[pool].p90)):
            lo = sum(1 for x in vals if x < est) + 1
            hi = sum(1 for x in vals if x <= est)
            assert est in vals
            assert lo - 0.01 * n <= q * n + 1e-9 and hi + 0.01 * n >= q * n - 1e-9


def _well_month(spark, rows):
    return spark.createDataFrame(rows, "api_no string, month date, state string, oil_bbl long, gas_mcf long, "
                                       "water_bbl long, days_produced long")


def test_exponential_fit_recovers_known_decline(spark):
    # An invented well declining 5% a month from 1000 bbl.
    start = dt.date(2010, 1, 1)
    rows = [("W1", (pd.Timestamp(start) + pd.DateOffset(months=t)).date(), "ND",
             int(round(1000 * math.exp(-0.05 * t))), 0, 0, 30) for t in range(24)]
    rows += [("W2", start, "ND", 5, 0, 0, 30)]
    fit = {r.api_no: r for r in decline.exponential_fit(_well_month(spark, rows)).collect()}
    assert set(fit) == {"W1"}
    assert abs(fit["W1"].decline_per_month - 0.05) < 1e-3 and abs(fit["W1"].qi_bbl - 1000) < 5
    assert fit["W1"].r2 > 0.999


def test_hyperbolic_fit_and_forecast(spark):
    start = pd.Timestamp(2010, 1, 1)
    qi, di, b = 800.0, 0.12, 0.8
    rows = [("W1", (start + pd.DateOffset(months=t)).date(), "ND",
             int(round(qi / (1 + b * di * t) ** (1 / b))), 100, 10, 30) for t in range(36)]
    wm = _well_month(spark, rows)
    h = decline.hyperbolic_fit(wm).collect()[0]
    assert abs(h.b - b) <= 0.1 and abs(h.qi_bbl - qi) / qi < 0.05
    assert h.eur_bbl >= h.cum_oil_bbl
    f = decline.forecast(wm).orderBy("horizon").collect()
    assert [r.horizon for r in f] == list(range(1, 13))
    assert all(a.oil_bbl >= b_.oil_bbl for a, b_ in zip(f, f[1:]))
    assert str(f[0].month) == "2013-01-01"


def test_hyperbolic_fit_takes_many_wells_at_once(spark):
    # Invented wells: one follows a curve exactly, one never declines, one has too few producing months.
    start = pd.Timestamp(2010, 1, 1)
    curve = {"W1": lambda t: round(9e6 / (1 + 0.5 * 0.1 * t) ** 2), "W2": lambda t: 500 + 10 * t, "W3": lambda t: 100 if t < 5 else 0}
    rows = [(w, (start + pd.DateOffset(months=t)).date(), "ND", oil(t), 100, 10, 30) for w, oil in curve.items() for t in range(24)]
    fits = decline.hyperbolic_fit(_well_month(spark, rows))
    assert "FlatMapGroupsInPandas" not in fits._jdf.queryExecution().toString()  # a data frame for each well
    got = {r.api_no: r for r in fits.collect()}
    assert "W3" not in got and got["W1"].n == 24 and got["W1"].b == 0.5
    assert abs(got["W1"].qi_bbl - 9e6) < 10 and abs(got["W1"].di_per_month - 0.1) < 1e-5
    assert got["W1"].cum_oil_bbl == sum(curve["W1"](t) for t in range(24))


def _invented_wells(spark, folder):
    from tables import MT_PRODUCTION, MT_WELL_DATA, by_position, write_text_table
    import random
    rng = random.Random(17)
    prod, data = [], []
    # Invented wells: oil wells make mostly oil, gas wells mostly gas, injection wells little but water.
    for i in range(240):
        kind = ("Oil", "Gas", "Injection")[i % 3]
        api = f"25{i:08d}"
        data.append(by_position(MT_WELL_DATA, {0: api, 4: kind if i % 11 else None}))
        for m in range(1, 13):
            oil = {"Oil": 800, "Gas": 30, "Injection": 0}[kind] * rng.uniform(0.5, 1.5)
            gas = {"Oil": 400, "Gas": 9000, "Injection": 0}[kind] * rng.uniform(0.5, 1.5)
            wtr = {"Oil": 300, "Gas": 100, "Injection": 50}[kind] * rng.uniform(0.5, 1.5)
            prod.append((f"{m:02d}/28/2015", api, "F1", "", "U1", "7", "Acme", str(int(oil)), str(int(gas)),
                         str(int(wtr)), "30", "N", "P", "2016-01-01 00:00:00"))
    write_text_table(spark, folder, "mt_well_production", MT_PRODUCTION, prod)
    write_text_table(spark, folder, "mt_well_data", MT_WELL_DATA, data)
