"""Series operators on a planted series whose rows and days differ."""

import datetime as dt
from tillroll.operators.forecasting import baselines


def planted(spark, keys=True):
    start = dt.date(2020, 1, 1)
    rows = [("X", start + dt.timedelta(days=2 * i), float(10 * (i + 1))) for i in range(20)]
    df = spark.createDataFrame(rows, "country string, date date, revenue double")
    return df if keys else df.drop("country")


def test_seasonal_naive_and_naive(spark):
    df = planted(spark)
    snaive = baselines.seasonal_naive_forecast(df, ["country"], horizon=10, period=7).orderBy("step").collect()
    assert [r["yhat"] for r in snaive] == [140.0, 150.0, 160.0, 170.0, 180.0, 190.0, 200.0, 140.0, 150.0, 160.0]
    assert snaive[0]["date"] == dt.date(2020, 2, 8) + dt.timedelta(days=1)
    naive = baselines.naive_forecast(df.drop("country"), [], horizon=3).collect()
    assert [r["yhat"] for r in naive] == [200.0] * 3
