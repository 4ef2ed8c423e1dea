"""Monthly demand forecast per product category.

The monthly units per category come from the star by a grouped aggregation
(Spark).  Each category's series is then short (one value per month), so
the model choice runs per category in ``applyInPandas``: candidate
forecasters (last value, moving means, drift) are
back-tested on the category's own recent history, and the one with the
lowest error makes the three-month forecast.  The last-value forecaster is
always a candidate and is kept unless another one is clearly better in the
back-test.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.joins import ensure_adaptive
from strata.plans import gold
from strata.plans.analytics import month_of

HORIZON = 3
BACKTEST_ORIGINS = 6
REQUIRED_GAIN = 0.3
MIN_BACKTEST_POINTS = 6

FORECAST_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("forecast_month", T.DateType()),
    T.StructField("forecast_units", T.DoubleType()),
])


def monthly_units(star: gold.Star) -> DataFrame:
    s = star.joined(["category"], []).where(F.col("category").isNotNull() & F.col("order_date").isNotNull())
    return s.groupBy("category", month_of("order_date").alias("month")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units")
    )


def default_cutoff(star: gold.Star) -> dt.date | None:
    """The third-last month that has any sale."""
    months = star.fact_sales.where(F.col("order_date").isNotNull()).select(month_of("order_date").alias("m")).distinct()
    last = months.orderBy(F.col("m").desc()).limit(3).collect()
    return last[-1]["m"] if len(last) == 3 else (last[-1]["m"] if last else None)


def _add_months(d: dt.date, n: int) -> dt.date:
    m = d.month - 1 + n
    return dt.date(d.year + m // 12, m % 12 + 1, 1)


def _candidates(y: np.ndarray, h: int) -> dict[str, float]:
    """Forecast ``h`` months after the end of ``y`` by each candidate."""
    out = {"last": y[-1]}
    for w in (3, 6, 12):
        if len(y) >= w:
            out[f"mean{w}"] = float(y[-w:].mean())
    if len(y) >= 13:
        slope = (y[-1] - y[-13]) / 12.0
        out["drift"] = y[-1] + slope * h
    return {k: max(0.0, float(v)) for k, v in out.items()}


def _choose(y: np.ndarray) -> str:
    """Candidate with the lowest back-tested mean absolute percentage error."""
    errors: dict[str, list[float]] = {}
    n = len(y)
    for origin in range(max(1, n - BACKTEST_ORIGINS - HORIZON), n - 1):
        for h in range(1, HORIZON + 1):
            t = origin + h - 1
            if t >= n or y[t] <= 0:
                continue
            for name, f in _candidates(y[:origin], h).items():
                errors.setdefault(name, []).append(abs(f - y[t]) / y[t])
    if not errors or "last" not in errors:
        return "last"
    scores = {k: float(np.mean(v)) for k, v in errors.items() if len(v) == len(errors["last"])}
    best = min(scores.values())
    # Leave the last value only for a clear back-tested gain; small noisy series keep it.
    if scores["last"] <= best * (1.0 + REQUIRED_GAIN) or len(errors["last"]) < MIN_BACKTEST_POINTS:
        return "last"
    return min(scores, key=lambda k: (scores[k], k))


def forecast_category(cutoff: dt.date):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        category = pdf["category"].iloc[0]
        series = pdf.set_index(pd.to_datetime(pdf["month"]))["units"].sort_index()
        start = series.index.min()
        index = pd.date_range(start, pd.Timestamp(cutoff), freq="MS")
        y = series.reindex(index, fill_value=0.0).to_numpy(dtype=float)
        if len(y) == 0:
            return pd.DataFrame(columns=[f.name for f in FORECAST_SCHEMA.fields])
        model = _choose(y)
        rows = []
        for h in range(1, HORIZON + 1):
            cands = _candidates(y, h)
            rows.append((category, _add_months(cutoff, h), cands.get(model, cands["last"])))
        return pd.DataFrame(rows, columns=[f.name for f in FORECAST_SCHEMA.fields])
    return run


def forecast(star: gold.Star, cutoff: dt.date | None = None) -> DataFrame:
    cutoff = cutoff or default_cutoff(star)
    units = monthly_units(star)
    if cutoff is None:
        return units.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    history = units.where(F.col("month") <= F.lit(cutoff))
    # Ship this module's per-category code with the task, so executors need no installed package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return history.groupBy("category").applyInPandas(forecast_category(cutoff), FORECAST_SCHEMA)


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_adaptive(spark)
    return forecast(gold.star_from_raw(spark, source_dir))
