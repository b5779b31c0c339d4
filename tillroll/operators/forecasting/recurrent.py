"""A small LSTM forecaster trained per series.

The network has one LSTM layer (50 units, ReLU cell and output activations,
sigmoid gates) and one linear output, trained with Adam on squared error in
mini-batches of 16 for 10 epochs (Hochreiter and Schmidhuber, 1997; Kingma and
Ba, 2015).  Inputs are min-max scaled windows of seven consecutive rows.  The
network has about ten thousand weights, so it is trained with NumPy inside the
``applyInPandas`` group of its series, with a fixed seed; gradients are clipped
by their global norm, since ReLU cells can otherwise diverge.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import ship_package

UNITS = 50
WINDOW = 7
EPOCHS = 10
BATCH = 16
LEARNING_RATE = 1e-3
CLIP_NORM = 5.0


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -50, 50)))


class LSTMRegressor:
    """One LSTM layer and a dense output, for inputs of shape (batch, steps, 1)."""

    def __init__(self, units: int = UNITS, seed: int = 42):
        rng = np.random.default_rng(seed)
        h = units
        limit = np.sqrt(6.0 / (1 + 4 * h))
        self.w = rng.uniform(-limit, limit, size=(1, 4 * h))
        q, _ = np.linalg.qr(rng.normal(size=(4 * h, h)))
        self.u = q.T.copy()
        self.b = np.zeros(4 * h)
        self.b[h : 2 * h] = 1.0
        limit_d = np.sqrt(6.0 / (h + 1))
        self.wd = rng.uniform(-limit_d, limit_d, size=(h, 1))
        self.bd = np.zeros(1)
        self.h = h
        self.params = [self.w, self.u, self.b, self.wd, self.bd]
        self.m = [np.zeros_like(p) for p in self.params]
        self.v = [np.zeros_like(p) for p in self.params]
        self.t = 0

    def _forward(self, x):
        n, steps, _ = x.shape
        h = np.zeros((n, self.h))
        c = np.zeros((n, self.h))
        cache = []
        for s in range(steps):
            z = x[:, s, :] @ self.w + h @ self.u + self.b
            i = _sigmoid(z[:, : self.h])
            f = _sigmoid(z[:, self.h : 2 * self.h])
            g_pre = z[:, 2 * self.h : 3 * self.h]
            g = np.maximum(g_pre, 0.0)
            o = _sigmoid(z[:, 3 * self.h :])
            c_new = f * c + i * g
            rc = np.maximum(c_new, 0.0)
            h_new = o * rc
            cache.append((x[:, s, :], h, c, i, f, g, g_pre, o, c_new, rc))
            h, c = h_new, c_new
        out = h @ self.wd + self.bd
        return out[:, 0], h, cache

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self._forward(x)[0]

    def _gradients(self, x, y):
        pred, h_last, cache = self._forward(x)
        n = len(y)
        dout = (2.0 / n) * (pred - y)[:, None]
        gwd = h_last.T @ dout
        gbd = dout.sum(axis=0)
        dh = dout @ self.wd.T
        dc = np.zeros_like(dh)
        gw = np.zeros_like(self.w)
        gu = np.zeros_like(self.u)
        gb = np.zeros_like(self.b)
        for xs, h_prev, c_prev, i, f, g, g_pre, o, c_new, rc in reversed(cache):
            do = dh * rc
            dc_total = dc + dh * o * (c_new > 0)
            di = dc_total * g
            df = dc_total * c_prev
            dg = dc_total * i * (g_pre > 0)
            dz = np.concatenate([di * i * (1 - i), df * f * (1 - f), dg, do * o * (1 - o)], axis=1)
            gw += xs.T @ dz
            gu += h_prev.T @ dz
            gb += dz.sum(axis=0)
            dh = dz @ self.u.T
            dc = dc_total * f
        return [gw, gu, gb, gwd, gbd], float(np.mean((pred - y) ** 2))

    def _adam(self, grads):
        norm = np.sqrt(sum(float((g * g).sum()) for g in grads))
        if norm > CLIP_NORM:
            grads = [g * (CLIP_NORM / norm) for g in grads]
        self.t += 1
        b1, b2, eps = 0.9, 0.999, 1e-7
        for p, g, m, v in zip(self.params, grads, self.m, self.v):
            m *= b1
            m += (1 - b1) * g
            v *= b2
            v += (1 - b2) * g * g
            m_hat = m / (1 - b1**self.t)
            v_hat = v / (1 - b2**self.t)
            p -= LEARNING_RATE * m_hat / (np.sqrt(v_hat) + eps)

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = EPOCHS, batch: int = BATCH, seed: int = 42):
        rng = np.random.default_rng(seed)
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for s in range(0, len(y), batch):
                idx = order[s : s + batch]
                grads, _ = self._gradients(x[idx], y[idx])
                self._adam(grads)
        return self


def lstm_series_rmse(values: np.ndarray, train_fraction: float = 0.8, fit_on: str = "train", seed: int = 42):
    """Test RMSE (original units) of one-step LSTM predictions and the number of test windows."""
    y = np.asarray(values, dtype=np.float64)
    m = len(y) - WINDOW
    if m <= 1:
        return None, 0
    n_train = (m * int(round(train_fraction * 1000))) // 1000
    n_test = m - n_train
    if n_train < 1 or n_test < 1:
        return None, 0
    fit_rows = y if fit_on == "all" else y[: n_train + WINDOW]
    lo, hi = float(fit_rows.min()), float(fit_rows.max())
    rng = hi - lo if hi - lo != 0 else 1.0
    scaled = (y - lo) / rng
    x = np.stack([scaled[i : i + WINDOW] for i in range(m)])[:, :, None]
    target = scaled[WINDOW:]
    net = LSTMRegressor(seed=seed).fit(x[:n_train], target[:n_train], seed=seed)
    pred = net.predict(x[n_train:]) * rng + lo
    actual = y[WINDOW + n_train :]
    return float(np.sqrt(np.mean((actual - pred) ** 2))), n_test


def lstm_forecast_rmse(series: DataFrame, keys: list[str], value: str = "revenue", date: str = "date") -> DataFrame:
    """One row per series: test RMSE of the LSTM and its number of test windows (null and 0 when too short)."""
    single = not keys
    if single:
        series = series.withColumn("_series", F.lit(0))
        keys = ["_series"]
    key_schema = ", ".join(f"{k} {dict(series.dtypes)[k]}" for k in keys)
    schema = f"{key_schema}, rmse double, test_windows bigint"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(date)
        rmse, n_test = lstm_series_rmse(pdf[value].to_numpy(dtype=np.float64))
        row = {k: [pdf[k].iloc[0]] for k in keys}
        row |= {"rmse": [rmse], "test_windows": [n_test]}
        return pd.DataFrame(row)

    ship_package(series.sparkSession)
    out = series.select(*keys, date, F.col(value).cast("double").alias(value)).groupBy(*keys).applyInPandas(run, schema)
    return out.drop("_series") if single else out
