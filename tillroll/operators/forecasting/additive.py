"""Additive trend-plus-seasonality forecasts (piecewise-linear trend, Fourier seasonality).

The model follows Taylor and Letham (2018): a linear trend whose rate may
change at up to 25 changepoints placed evenly in the first 80% of history,
weekly seasonality of Fourier order 3 and yearly of order 10, no holidays.
Rate changes get a Laplace prior (an L1 penalty, so few are used) and
seasonal coefficients a Gaussian one; the MAP fit is found by proximal
gradient descent on the scaled design matrix.  Bounds are the 10% and 90%
quantiles of the in-sample residuals added to the fitted values, so they
omit trend uncertainty.

Each series is fitted in one ``applyInPandas`` group of daily rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import ship_package

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_SCALE = 0.05
SEASONALITY_SCALE = 10.0
WEEKLY_ORDER = 3
YEARLY_ORDER = 10
INTERVAL = 0.8


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        angle = 2.0 * np.pi * k * days / period
        cols += [np.sin(angle), np.cos(angle)]
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


class AdditiveFit:
    """Fitted parameters of one series; evaluates the model at any dates."""

    def __init__(self, dates: pd.Series, y: np.ndarray):
        ds = pd.to_datetime(dates).to_numpy(dtype="datetime64[D]").astype(np.int64).astype(np.float64)
        self.t0 = ds[0]
        self.span = max(ds[-1] - ds[0], 1.0)
        self.scale = max(np.abs(y).max(), 1e-12) if len(y) else 1.0
        t = (ds - self.t0) / self.span
        n_hist = len(t)
        n_cp = min(N_CHANGEPOINTS, max(0, int(np.floor(n_hist * CHANGEPOINT_RANGE)) - 1))
        if n_cp > 0:
            idx = np.linspace(0, np.floor(n_hist * CHANGEPOINT_RANGE) - 1, n_cp + 1).round().astype(int)[1:]
            self.changepoints = t[idx]
        else:
            self.changepoints = np.zeros(0)
        x = self._design(ds)
        self.beta = self._fit(x, y / self.scale, n_cp)
        resid = y - self.predict_days(ds)
        lo_q, hi_q = (1 - INTERVAL) / 2, 1 - (1 - INTERVAL) / 2
        self.lower_offset = float(np.quantile(resid, lo_q)) if len(resid) else 0.0
        self.upper_offset = float(np.quantile(resid, hi_q)) if len(resid) else 0.0

    def _design(self, ds: np.ndarray) -> np.ndarray:
        t = (ds - self.t0) / self.span
        hinge = np.maximum(t[:, None] - self.changepoints[None, :], 0.0)
        return np.column_stack(
            [np.ones_like(t), t, hinge, _fourier(ds, 7.0, WEEKLY_ORDER), _fourier(ds, 365.25, YEARLY_ORDER)]
        )

    def _fit(self, x: np.ndarray, y: np.ndarray, n_cp: int) -> np.ndarray:
        p = x.shape[1]
        cp = slice(2, 2 + n_cp)
        seas = slice(2 + n_cp, p)
        ridge = np.zeros(p)
        ridge[seas] = 1.0 / SEASONALITY_SCALE**2
        ridge[cp] = 1e-6
        beta = np.linalg.solve(x.T @ x + np.diag(ridge) + 1e-9 * np.eye(p), x.T @ y)
        sigma2 = max(float(np.mean((y - x @ beta) ** 2)), 1e-8)
        l1 = np.zeros(p)
        l1[cp] = sigma2 / CHANGEPOINT_SCALE
        step = 1.0 / (np.linalg.norm(x, 2) ** 2 + ridge.max() * sigma2 + 1e-12)
        z, b_prev, tk = beta.copy(), beta.copy(), 1.0
        for _ in range(3000):
            grad = x.T @ (x @ z - y) + ridge * sigma2 * z
            b = z - step * grad
            b = np.sign(b) * np.maximum(np.abs(b) - step * l1, 0.0)
            t_next = (1 + np.sqrt(1 + 4 * tk * tk)) / 2
            z = b + ((tk - 1) / t_next) * (b - b_prev)
            if np.max(np.abs(b - b_prev)) < 1e-10:
                b_prev = b
                break
            b_prev, tk = b, t_next
        return b_prev

    def predict_days(self, ds: np.ndarray) -> np.ndarray:
        return self._design(ds) @ self.beta * self.scale


def additive_forecast(
    series: DataFrame,
    keys: list[str],
    horizon: int = 30,
    value: str = "revenue",
    date: str = "date",
) -> DataFrame:
    """Fitted values for every history date plus ``horizon`` future days, with 80% bounds, per series.

    Columns: keys, ds (the date at midnight), yhat, yhat_lower, yhat_upper, is_future.
    """
    single = not keys
    if single:
        series = series.withColumn("_series", F.lit(0))
        keys = ["_series"]
    key_schema = ", ".join(f"{k} {dict(series.dtypes)[k]}" for k in keys)
    schema = f"{key_schema}, ds timestamp_ntz, yhat double, yhat_lower double, yhat_upper double, is_future boolean"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(date)
        y = pdf[value].to_numpy(dtype=np.float64)
        hist = pd.to_datetime(pdf[date]).to_numpy(dtype="datetime64[D]")
        future = hist[-1] + np.arange(1, horizon + 1).astype("timedelta64[D]")
        all_days = np.concatenate([hist, future])
        fit = AdditiveFit(pdf[date], y)
        yhat = fit.predict_days(all_days.astype(np.int64).astype(np.float64))
        out = pd.DataFrame(
            {
                "ds": all_days.astype("datetime64[ns]"),
                "yhat": yhat,
                "yhat_lower": yhat + min(fit.lower_offset, 0.0),
                "yhat_upper": yhat + max(fit.upper_offset, 0.0),
                "is_future": np.arange(len(all_days)) >= len(hist),
            }
        )
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out

    ship_package(series.sparkSession)
    out = series.select(*keys, date, F.col(value).cast("double").alias(value)).groupBy(*keys).applyInPandas(run, schema)
    return out.drop("_series") if single else out
