"""What customers buy next and when, on small made-up purchases, against brute force and planted rates."""

import datetime as dt
import itertools
import math
import random

from tillroll.operators.forecasting.demand import weekday_profile_forecast
from tillroll.operators.forecasting.levels import forecast_demand_by_level
from tillroll.operators.next_purchase import predict_next_purchase
from tillroll.operators.purchase_sequences import mine_purchase_sequences

FACT = "customer_id long, invoice_date date, stock_code string"
START = dt.date(2023, 1, 1)


def follows(history, steps):
    days = iter(history)
    return all(any(set(step) <= day for day in days) for step in steps)


def test_sequences_equal_brute_force(spark):
    draw = random.Random(8)
    rows = [(c, START + dt.timedelta(draw.randrange(4)), draw.choice("aabbcZ")) for c in range(10) for _ in range(6)]
    rows += [(99, START, "rare"), (99, START, "rare")]
    histories = {}
    for customer, day, code in sorted(rows):
        histories.setdefault(customer, {}).setdefault(day, set()).add(code)
    histories = [list(days.values()) for days in histories.values()]
    steps = [s for k in (1, 2, 3, 4) for s in itertools.combinations(sorted("abcZ"), k)]
    want, longer = {}, [[s] for s in steps]
    while longer:
        kept = [s for s in longer if sum(follows(h, s) for h in histories) / len(histories) >= 0.3]
        want |= {tuple(s): sum(follows(h, s) for h in histories) for s in kept if len(s) > 1}
        longer = [[*s, step] for s in kept for step in steps]
    found = mine_purchase_sequences(spark.createDataFrame(rows, FACT), 0.3).collect()
    assert len(found) > 5 and {tuple(map(tuple, r.steps)): r.customers for r in found} == want
    assert all(r.support == r.customers / len(histories) for r in found)
    assert mine_purchase_sequences(spark.createDataFrame([], FACT)).collect() == []


def test_sequences_read_the_lines_three_times_at_most(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = [(customer, START + dt.timedelta(day), code) for customer in range(10) for day, code in enumerate("ab")]
    found = mine_purchase_sequences(spark.createDataFrame(rows, FACT).mapInPandas(seen, FACT), 0.5).collect()
    assert [(r.steps, r.customers) for r in found] == [([["a"], ["b"]], 10)]
    assert read.value <= 3 * len(rows)


def test_planted_rates_are_recovered(spark):
    draw = random.Random(9)
    cutoff, rates, rows = START + dt.timedelta(700), {}, []
    for customer in range(250):
        rates[customer] = 1 / draw.choice((5, 10, 20, 30))
        at = draw.expovariate(rates[customer])
        while at <= 760:
            rows.append((customer, START + dt.timedelta(int(at)), "a"))
            at += draw.expovariate(rates[customer])
    rows.append((999, cutoff, "a"))
    found = {r.customer_id: r for r in predict_next_purchase(spark.createDataFrame(rows, FACT), cutoff).collect()}
    assert len(found) == 251 and all(0 <= r.buy_30 <= r.buy_90 <= 1 and (r.median_days <= 30) == (r.buy_30 >= 0.5) for r in found.values())
    errors = [abs(found[c].buy_30 - (1 - math.exp(-30 * rate))) for c, rate in rates.items()]
    assert sum(errors) / len(errors) <= 0.1
    before = [row for row in rows if row[1] <= cutoff]
    assert {r.customer_id: r for r in predict_next_purchase(spark.createDataFrame(before, FACT), cutoff).collect()} == found


def test_without_a_second_purchase_nothing_is_known(spark):
    rows = predict_next_purchase(spark.createDataFrame([(1, START, "a"), (2, START, "a")], FACT), START).collect()
    assert [(r.buy_30, r.buy_90, r.median_days) for r in rows] == [(0.0, 0.0, None)] * 2


def test_levels_add_up_and_follow_the_week(spark):
    draw = random.Random(10)
    units = lambda n, day: max(0, round(10 + n + 8 * math.sin(2 * math.pi * day / 7 + n / 10) + draw.gauss(0, 2)))
    rows = [(f"p{n}", START + dt.timedelta(day), units(n, day)) for n in range(12) for day in range(20 * (n % 3), 150)]
    rows += [("new", START + dt.timedelta(119), 4), ("zero", START + dt.timedelta(100), 0)]
    past = [row for row in rows if row[1] < START + dt.timedelta(120)]
    last = START + dt.timedelta(119)
    schema = "stock_code string, date date, units long"
    products = spark.createDataFrame([(f"p{n}", f"c{n % 3}") for n in range(10)], "stock_code string, category string")
    found = {(r.level, r.name, r.date): r.yhat for r in forecast_demand_by_level(spark.createDataFrame(past, schema), products, last).collect()}
    assert len(found) == 30 * (14 + 4 + 1) and min(found.values()) >= 0
    of = {f"p{n}": f"c{n % 3}" if n < 10 else "unlisted" for n in range(12)} | {"new": "unlisted", "zero": "unlisted"}
    actual, errors = {}, {}
    for code, date, n in rows:
        if date > last:
            for key in (("product", code, date), ("category", of[code], date), ("total", "ALL", date)):
                actual[key] = actual.get(key, 0) + n
    for day in range(120, 150):
        date = START + dt.timedelta(day)
        sums = {c: sum(found["product", p, date] for p in of if of[p] == c) for c in set(of.values())}
        assert all(math.isclose(found["category", c, date], s, rel_tol=1e-6) for c, s in sums.items())
        assert math.isclose(found["total", "ALL", date], sum(sums.values()), rel_tol=1e-6)
    rmse = lambda pairs: math.sqrt(sum((a - b) ** 2 for a, b in pairs) / len(pairs))
    summed = {}
    for r in weekday_profile_forecast(spark.createDataFrame(past, schema), last).collect():
        summed[r.date] = summed.get(r.date, 0) + r.yhat
    for level in ("product", "category", "total"):
        keys = [k for k in actual if k[0] == level]
        repeated = {name: sum(n for code, date, n in rows if date == last and (name in (code, of[code], "ALL"))) for _, name, _ in keys}
        errors[level] = rmse([(found[k], actual[k]) for k in keys])
        assert errors[level] < rmse([(repeated[k[1]], actual[k]) for k in keys])
    assert errors["total"] <= 1.05 * rmse([(summed[k[2]], actual[k]) for k in actual if k[0] == "total"])
