"""Customer reports: cancellations, suggestions and moves between segments, on small made-up purchases."""

import datetime as dt

from tillroll.operators import baskets, retention
from tillroll.operators.cancellations import match_cancellations
from tillroll.operators.cleaning import clean_transactions
from tillroll.operators.recommendations import recommend_to_customers
from tillroll.plans import jobs
from tillroll.plans.context import JobContext
from tillroll.sources.tables import RAW_LINES_SCHEMA

FACT = "invoice_no string, invoice_date date, stock_code string, customer_id long, total_amount double"


def test_cancellation_takes_latest_large_enough_sale(spark):
    def line(invoice, units, day, price="2.5", customer="7.0"):
        cells = {"export_id": 1, "invoice": invoice, "stockcode": "A", "quantity": units, "invoicedate": f"2024-01-{day} 10:00:00",
                 "price": price, "customer_id": customer, "country": "UK", "description": None}
        return tuple(cells[f.name] for f in RAW_LINES_SCHEMA.fields)

    raw = spark.createDataFrame([
        line("1", "5", "01"), line("2", "5", "03"), line("3", "1", "04"), line("4", "9", "09"), line("22", "6", "03"),
        line("C5", "-2", "05"), line("C5", "-2", "05"), line("C6", "-10", "20"), line("C7", "-9", "09"),
        line("C8", "-1", "05", customer=None), line("C9", "-1", "05", price="3"), line("C10", "1", "05"),
    ], RAW_LINES_SCHEMA)
    got = {r["invoice_no"]: (r["sale_invoice_no"], r["amount"]) for r in match_cancellations(raw, clean_transactions(raw)).collect()}
    assert got == {"C5": ("22", -5.0), "C6": (None, -25.0), "C7": ("4", -22.5), "C9": (None, -3.0)}


def test_suggestions_equal_brute_force(spark, data_root):
    fact = JobContext(spark, f"{data_root}/sf0.001").fact
    rules = baskets.association_rules(baskets.invoice_baskets(fact, "stock_code"), 0.02, 0.3)
    bought = {}
    for row in fact.select("customer_id", "stock_code").distinct().collect():
        bought.setdefault(row["customer_id"], set()).add(row["stock_code"])
    known, want = rules.collect(), set()
    for customer, products in bought.items():
        best = {}
        for rule in known:
            suggested = rule["consequent"][0]
            if set(rule["antecedent"]) <= products and suggested not in products:
                best[suggested] = max(best.get(suggested, 0), rule["confidence"])
        ranked = sorted(best.items(), key=lambda item: (-item[1], item[0]))[:10]
        want |= {(customer, rank, code, confidence) for rank, (code, confidence) in enumerate(ranked, 1)}
    assert want and {tuple(r) for r in recommend_to_customers(fact, rules).collect()} == want


def test_suggestions_do_not_pair_customers_with_rules(spark):
    fact = spark.createDataFrame([("1", None, code, customer, 1.0) for customer in (1, 2, 3) for code in "ABC"[:customer]], FACT)
    rules = spark.createDataFrame(
        [(["A"], ["C"], 0.5), (["A", "B"], ["C"], 0.75), (["A"], ["B"], 0.5), (["A"], ["D"], 0.5), (["C", "D"], ["E"], 0.9)],
        "antecedent array<string>, consequent array<string>, confidence double",
    )
    suggested = recommend_to_customers(fact, rules, 2)
    assert sorted(map(tuple, suggested.collect())) == [(1, 1, "B", 0.5), (1, 2, "C", 0.5), (2, 1, "C", 0.75), (2, 2, "D", 0.5), (3, 1, "D", 0.5)]
    assert "Generate" not in suggested.drop("rank")._jdf.queryExecution().optimizedPlan().toString().split("LeftSemi")[0]


def test_quarterly_features_see_only_earlier_lines(spark):
    fact = spark.createDataFrame([
        ("1", dt.date(2023, 2, 1), "A", 1, 10.0), ("1", dt.date(2023, 5, 1), "B", 1, 1.0), ("2", dt.date(2023, 11, 30), "A", 1, 5.0),
        ("3", dt.date(2023, 9, 30), "A", 2, 7.5),
    ], FACT)
    got = {(r["customer_id"], str(r["quarter_end"])): tuple(r)[2:] for r in retention.quarterly_rfm(fact, dt.date(2023, 11, 30)).collect()}
    assert got == {
        (1, "2023-03-31"): (58, 1, 10.0), (1, "2023-06-30"): (60, 1, 11.0), (1, "2023-09-30"): (152, 1, 11.0),
        (1, "2023-12-31"): (31, 2, 16.0), (2, "2023-09-30"): (0, 1, 7.5), (2, "2023-12-31"): (92, 1, 7.5),
    }


def test_moves_carry_every_customer_on(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = jobs.segment_migration_job(spark, data_dir).collect()
    ends = sorted({r["quarter_end"] for r in rows})
    for earlier, later in zip(ends, ends[1:]):
        for label in {r["to_label"] for r in rows}:
            held = sum(r["customers"] for r in rows if r["quarter_end"] == earlier and r["to_label"] == label)
            assert held == sum(r["customers"] for r in rows if r["quarter_end"] == later and r["from_label"] == label)
    everyone = JobContext(spark, data_dir).fact.select("customer_id").distinct().count()
    assert sum(r["customers"] for r in rows if r["quarter_end"] == ends[-1]) == everyone


def test_stored_churn_model_scores_like_the_fitted_one(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    published = {r["customer_id"]: r["probability"] for r in jobs.publish_churn_model_job(spark, data_dir).collect()}
    ctx = JobContext(spark, data_dir)
    stored_before = ctx.wh.read("churn_model").first()
    predicted = {r["customer_id"]: r["probability"] for r in jobs.predict_churn_job(spark, data_dir).collect()}
    assert published == predicted and all(0 <= p <= 1 for p in predicted.values())
    assert ctx.wh.read("churn_model").first() == stored_before


def test_serving_leaves_the_stored_rules_alone(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    jobs.mine_association_rules_job(spark, data_dir)
    files = sorted(JobContext(spark, data_dir).wh.read("mart_association_rules").inputFiles())
    assert jobs.serve_recommendations_job(spark, data_dir).count() <= 20
    jobs.rules_for_item_job(spark, data_dir).collect()
    assert sorted(JobContext(spark, data_dir).wh.read("mart_association_rules").inputFiles()) == files
