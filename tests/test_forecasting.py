"""Forecasters on planted signals, and robustness on degenerate series."""

import datetime as dt

import numpy as np
import pandas as pd

from tillroll.operators.forecasting import additive, demand, recurrent


def frame(spark, values, key="X", start=dt.date(2021, 1, 4)):
    rows = [(key, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "country string, date date, revenue double")


def weekly(n, noise=1.0, seed=1):
    rng = np.random.default_rng(seed)
    t = np.arange(n)
    return 100 + 30 * np.sin(2 * np.pi * t / 7) + rng.normal(0, noise, n)


def test_lstm_beats_training_mean():
    y = weekly(500)
    rmse, n_test = recurrent.lstm_series_rmse(y)
    m = len(y) - 7
    train_mean = y[: (m * 8) // 10 + 7].mean()
    assert rmse < np.sqrt(np.mean((y[7 + (m * 8) // 10 :] - train_mean) ** 2))
    assert n_test == m - (m * 8) // 10


def test_additive_recovers_bend_and_cycle():
    rng = np.random.default_rng(5)
    n = 730
    t = np.arange(n)
    trend = np.where(t < 400, 100 + 0.2 * t, 180 - 0.1 * (t - 400))
    y = trend + 15 * np.sin(2 * np.pi * t / 7) + rng.normal(0, 3, n)
    dates = pd.Series(pd.date_range("2022-01-03", periods=n, freq="D"))
    fit = additive.AdditiveFit(dates, y)
    days = dates.to_numpy(dtype="datetime64[D]").astype(np.int64).astype(np.float64)
    yhat = fit.predict_days(days)
    assert np.sqrt(np.mean((yhat - trend - 15 * np.sin(2 * np.pi * t / 7)) ** 2)) < 3
    inside = np.mean((y >= yhat + fit.lower_offset) & (y <= yhat + fit.upper_offset))
    assert 0.7 <= inside <= 0.9


def test_demand_forecast_beats_naive_on_weekly_cycle(spark):
    rng = np.random.default_rng(2)
    start = dt.date(2021, 1, 4)
    n = 120
    units = [int(max(0, 10 + 8 * np.sin(2 * np.pi * i / 7) + rng.normal(0, 1))) for i in range(n)]
    rows = [("P1", start + dt.timedelta(days=i), u) for i, u in enumerate(units)]
    df = spark.createDataFrame(rows[:90], "stock_code string, date date, units long")
    last = start + dt.timedelta(days=89)
    fc = demand.weekday_profile_forecast(df, last, horizon=30).orderBy("date").toPandas()
    actual = np.array(units[90:], dtype=float)
    assert (fc["yhat"] >= 0).all() and len(fc) == 30
    assert np.sqrt(np.mean((fc["yhat"] - actual) ** 2)) < np.sqrt(np.mean((units[89] - actual) ** 2))


def test_older_history_changes_a_demand_forecast(spark):
    start, last = dt.date(2021, 1, 4), dt.date(2021, 12, 26)
    days = [(start + dt.timedelta(days=i)) for i in range((last - start).days + 1)]

    def forecast(early):
        rows = [("P1", d, early if d.month < 7 else 5) for d in days]
        df = spark.createDataFrame(rows, "stock_code string, date date, units long")
        return demand.weekday_profile_forecast(df, last, horizon=1).first()["yhat"]

    assert abs(forecast(5) - 5) < 1e-9 and 5 < forecast(100) < 10
