"""Decline-curve fits and production forecasts per well.

* ``exponential_decline_fit`` - least-squares line through ln(oil) against
  months since first production, with Spark's built-in regression
  aggregates (``regr_slope``, ``regr_intercept``, ``regr_r2``), which combine
  partially before the shuffle.
* ``hyperbolic_decline_eur`` - Arps hyperbolic curves fitted per well with
  numpy from its months as one row (a few hundred values), many wells to a
  batch, then estimated ultimate recovery down to an economic limit.
* ``production_forecast`` - next twelve months of oil, gas and water per
  well from an exponential fit of its recent months, all as built-in
  expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from wellflow.functions import months_between_months
from wellflow.operators.shipping import ship_by_value
from wellflow.plans.production import load_well_month


def exponential_fit(wm: DataFrame, min_rows: int = 6) -> DataFrame:
    """Per-well least-squares fit of ln(oil) against months since first production."""
    rows = wm.where(F.col("oil_bbl") > 0)
    first = F.min("month").over(Window.partitionBy("api_no"))
    pts = rows.select("api_no", F.ln("oil_bbl").alias("y"),
                      months_between_months(F.col("month"), first).cast("double").alias("t"))
    fit = pts.groupBy("api_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_intercept("y", "t").alias("a"),
        F.regr_slope("y", "t").alias("b"),
        F.regr_r2("y", "t").alias("r2_raw"),
        F.var_pop("y").alias("var_y"))
    return (fit.where(F.col("n") >= min_rows)
            .select("api_no", "n", F.exp("a").alias("qi_bbl"), (-F.col("b")).alias("decline_per_month"),
                    F.when(F.col("var_y") > 0, F.col("r2_raw")).alias("r2")))


def exponential_decline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial rate and monthly decline from ln(oil) = a - D t per well."""
    return exponential_fit(load_well_month(spark, data_dir))


# ------------------------------------------------------------- hyperbolic

HYPERBOLIC_SCHEMA = StructType([
    StructField("api_no", StringType()), StructField("n", LongType()),
    StructField("qi_bbl", DoubleType()), StructField("di_per_month", DoubleType()),
    StructField("b", DoubleType()), StructField("cum_oil_bbl", DoubleType()),
    StructField("remaining_bbl", DoubleType()), StructField("eur_bbl", DoubleType()),
    StructField("months_to_limit", DoubleType()), StructField("reaches_limit", BooleanType()),
    StructField("rmse_log", DoubleType()),
])

B_GRID = np.round(np.arange(0.0, 2.0001, 0.05), 2)


def _arps_cum(qi: float, di: float, b: float, t: float) -> float:
    """Cumulative volume of an Arps curve from 0 to t months."""
    if di <= 0:
        return qi * t
    if b < 1e-9:
        return qi / di * (1.0 - np.exp(-di * t))
    if abs(b - 1.0) < 1e-9:
        return qi / di * np.log1p(di * t)
    return qi / ((1.0 - b) * di) * (1.0 - (1.0 + b * di * t) ** (1.0 - 1.0 / b))


def _fit_one(t: np.ndarray, q: np.ndarray):
    """Best (qi, di, b) on the b grid: for fixed b the curve is linear in t after
    the transform q^-b (b > 0) or ln q (b = 0). The lines of all b are fitted at once."""
    lq, b = np.log(q), B_GRID[1:, None]
    z = np.vstack([lq, np.exp(-b * lq)])
    level, middle = z.mean(axis=1), t.mean()
    away = t - middle
    with np.errstate(all="ignore"):  # curves that do not exist are left out below
        slope = (z - level[:, None]) @ away / (away @ away)
        icpt = level - slope * middle
        qi = np.append(np.exp(icpt[0]), np.where(icpt[1:] > 0, icpt[1:], np.nan) ** (-1.0 / B_GRID[1:]))
        di = np.append(-slope[0], slope[1:] / (icpt[1:] * B_GRID[1:]))
        drop = np.vstack([di[0] * t, np.log1p(b * di[1:, None] * t) / b])
        err = np.sqrt(np.mean((lq - np.log(qi)[:, None] + drop) ** 2, axis=1))
    best = None
    for i in np.flatnonzero(np.isfinite(qi) & np.isfinite(di) & (di >= 0)):
        if best is None or err[i] < err[best] - 1e-12:
            best = i
    return None if best is None else (float(qi[best]), float(di[best]), float(B_GRID[best]), float(err[best]))


def _well_curve(months: np.ndarray, oil: np.ndarray, cum: float, limit_bbl: float) -> tuple | None:
    """The columns of ``HYPERBOLIC_SCHEMA`` after ``n`` for one well's producing months, in order; None without a fit."""
    t = (months - months[0]).astype(float)
    best = _fit_one(t, oil)
    if best is None:
        return None
    qi, di, b, err = best
    t_now = float(t[-1])
    q_now = qi if di == 0 else (qi * np.exp(-di * t_now) if b == 0 else qi / (1 + b * di * t_now) ** (1 / b))
    reaches = bool(q_now <= limit_bbl or di > 0)
    if q_now <= limit_bbl:
        t_lim = t_now
    elif not reaches:
        t_lim = np.nan
    elif b == 0:
        t_lim = np.log(qi / limit_bbl) / di
    else:
        t_lim = ((qi / limit_bbl) ** b - 1.0) / (b * di)
    remaining = _arps_cum(qi, di, b, t_lim) - _arps_cum(qi, di, b, t_now) if reaches else np.nan
    return qi, di, b, cum, remaining, cum + remaining, t_lim - t_now, reaches, err


def _hyperbolic(limit_bbl: float):
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for wells in batches:
            rows = []
            for api, cum, months, oil in zip(wells["api_no"], wells["cum"], wells["months"], wells["oil"]):
                if curve := _well_curve(months, oil, cum, limit_bbl):
                    rows.append((api, len(oil), *curve))
            yield pd.DataFrame(rows, columns=HYPERBOLIC_SCHEMA.fieldNames())
    return fit


def hyperbolic_fit(wm: DataFrame, limit_bbl: float = 10.0) -> DataFrame:
    """Arps hyperbolic fit and EUR per well with at least six producing months.

    The curve is integrated until it falls to ``limit_bbl`` a month. Where it
    never does, ``reaches_limit`` is false and the remaining volume, the EUR
    and the months to the limit are null.
    """
    month = F.year("month") * 12 + F.month("month")
    producing = F.when(F.col("oil_bbl") > 0, F.struct(month.alias("month"), F.col("oil_bbl").cast("double").alias("oil")))
    wells = wm.groupBy("api_no").agg(F.sum("oil_bbl").cast("double").alias("cum"), F.sort_array(F.collect_list(producing)).alias("series"))
    return (wells.where(F.size("series") >= 6)
            .select("api_no", "cum", F.col("series.month").alias("months"), F.col("series.oil").alias("oil"))
            .mapInPandas(_hyperbolic(limit_bbl), HYPERBOLIC_SCHEMA))


def hyperbolic_decline_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hyperbolic decline parameters and estimated ultimate recovery per well."""
    return hyperbolic_fit(load_well_month(spark, data_dir))


# --------------------------------------------------------------- forecast

def forecast(wm: DataFrame, horizon: int = 12, half_life_months: float = 12.0, min_points: int = 3) -> DataFrame:
    """Monthly forecast per well and stream for the months after the data's last one.

    For each stream, ln(volume) of all positive months is fitted against time
    by least squares. A month's weight halves with every ``half_life_months``
    of age, so recent months lead and none is left out. The fitted level is
    carried forward with the fitted decline (never growth) from the well's last
    month. Streams with fewer than ``min_points`` positive months carry their
    weighted average forward, and wells that stopped reporting over a year
    before the data's end are forecast at zero.
    """
    last = wm.groupBy("api_no").agg(F.max("month").alias("last_month"))
    end = wm.select(F.max("month")).scalar()
    rows = (wm.join(last, "api_no")
            .withColumn("t", months_between_months(F.col("month"), F.col("last_month")).cast("double"))
            .withColumn("w", F.pow(F.lit(0.5), -F.col("t") / half_life_months)))
    aggs = []
    for s in ("oil_bbl", "gas_mcf", "water_bbl"):
        w, t, y = F.when(F.col(s) > 0, F.col("w")), F.col("t"), F.ln(s)
        aggs += [F.count(w).alias(f"{s}_n"), F.sum(w).alias(f"{s}_w"), F.sum(w * t).alias(f"{s}_t"),
                 F.sum(w * y).alias(f"{s}_y"), F.sum(w * t * t).alias(f"{s}_tt"), F.sum(w * t * y).alias(f"{s}_ty"),
                 (F.sum(F.col("w") * F.col(s)) / F.sum(F.when(F.col(s).isNotNull(), F.col("w")))).alias(f"{s}_avg")]
    fit = rows.groupBy("api_no", "last_month").agg(*aggs).withColumn("data_end", end)
    out = (fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
           .withColumn("silent", months_between_months(F.col("data_end"), F.col("last_month"))))
    ahead = F.col("silent") + F.col("horizon")
    cols = []
    for s in ("oil_bbl", "gas_mcf", "water_bbl"):
        n, w, t, y, tt, ty = (F.col(f"{s}_{k}") for k in ("n", "w", "t", "y", "tt", "ty"))
        spread = w * tt - t * t
        slope = F.coalesce(F.when(spread > 1e-9, (w * ty - t * y) / spread), F.lit(0.0))
        level = (y - slope * t) / w
        flat = F.coalesce(F.col(f"{s}_avg"), F.lit(0.0))
        value = F.when(n >= min_points, F.exp(level + F.least(slope, F.lit(0.0)) * ahead)).otherwise(flat)
        cols.append(F.when(F.col("silent") > 12, 0.0).otherwise(value).alias(s))
    return out.select("api_no", F.add_months("data_end", F.col("horizon")).alias("month"),
                      F.col("horizon").cast("int"), *cols)


def production_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next twelve months of oil, gas and water per well."""
    return forecast(load_well_month(spark, data_dir))

ship_by_value(__name__)
