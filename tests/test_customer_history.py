"""Customers over time: countries, activity, taste and calibrated churn, on small made-up purchases."""

import datetime as dt
import random

import duckdb
import pytest

from tillroll.operators import calibration, customer_countries
from tillroll.operators.active_customers import active_in_both, active_in_both_months, daily_customer_sketches

FACT = "customer_id long, invoice_date date, country string, total_amount double"
day = lambda n: dt.date(2024, 1, n)


def test_periods_of_a_customer_who_moves_back(spark):
    fact = spark.createDataFrame([
        (1, day(1), " France", 1.0), (1, day(3), "FRANCE ", 2.0), (1, day(5), "Spain", 4.0), (1, day(5), "France", 8.0),
        (1, day(9), "france", 16.0), (2, day(2), "Italy", 0.5), (2, day(2), "Italy", 0.5),
    ], FACT)
    history = customer_countries.customer_country_history(fact)
    assert {tuple(r) for r in history.collect()} == {
        (1, day(1), day(4), "FRANCE", 3.0), (1, day(5), day(8), "SPAIN", 12.0), (1, day(9), None, "FRANCE", 16.0), (2, day(2), None, "ITALY", 1.0),
    }
    lines = spark.createDataFrame([(1, day(4)), (1, day(6)), (1, day(30)), (1, dt.date(2023, 1, 1)), (3, day(1))], "customer_id long, invoice_date date")
    got = {(r.customer_id, r.invoice_date): r.valid_country for r in customer_countries.with_valid_country(lines, history).collect()}
    assert list(got.values()).count(None) == 2 and got[1, day(4)] == "FRANCE" and got[1, day(6)] == "SPAIN" and got[1, day(30)] == "FRANCE"


def test_active_customers_within_five_percent(spark):
    draw = random.Random(1)
    months = {m: {draw.randrange(40_000) + 10_000 * m for _ in range(30_000)} for m in (1, 2, 4)}
    rows = [(c, dt.date(2024, m, 1 + c % 28)) for m, customers in months.items() for c in customers] + [(10**6, dt.date(2024, 7, 1))] * 2
    mart = daily_customer_sketches(spark.createDataFrame(rows, "customer_id long, invoice_date date"))
    months[7] = {10**6}
    got = {(r.first_month.month, r.second_month.month): (r.active_either, r.active_both) for r in active_in_both_months(mart).collect()}
    assert set(got) == {(a, b) for a in months for b in months if a < b}
    for (a, b), (either, both) in got.items():
        exact = len(months[a] | months[b])
        assert abs(either - exact) <= exact * 0.05 and abs(both - len(months[a] & months[b])) <= exact * 0.05 and 0 <= both <= either
    ranges = [("x", day(1), day(31), dt.date(2024, 2, 1), dt.date(2024, 2, 29)), ("none", dt.date(2023, 1, 1), dt.date(2023, 1, 2), day(1), day(1))]
    periods = spark.createDataFrame(ranges, "name string, first_from date, first_to date, second_from date, second_to date")
    rows = {r.name: (r.active_either, r.active_both) for r in active_in_both(mart, periods).collect()}
    assert rows["x"] == got[1, 2] and rows["none"][1] == 0 < rows["none"][0]


@pytest.mark.parametrize("labels", ["planted", "equal", "none"])
def test_calibration_keeps_order_and_lowers_error(spark, labels):
    draw = random.Random(3)
    schema = "customer_id long, churned int, probability double"

    def rows(n):
        for i in range(n):
            score = round(draw.random(), 2)
            yield i, int(draw.random() < score**3) if labels == "planted" else 1, score

    train = spark.createDataFrame(list(rows(0 if labels == "none" else 4000)), schema)
    got = sorted(calibration.calibrate(train, spark.createDataFrame(list(rows(2000)), schema)).collect(), key=lambda r: r.raw)
    assert len(got) == 2000 and all(a.probability <= b.probability for a, b in zip(got, got[1:]))
    if labels == "planted":
        error = lambda name: sum((r[name] - r.churned) ** 2 for r in got) / len(got)
        assert error("probability") < error("raw") * 0.8
        assert abs(sum(r.probability - r.churned for r in got)) < 0.05 * len(got)
