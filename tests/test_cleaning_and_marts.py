"""Cleaning rules, the fact table and the daily and customer marts on a small hand-made export."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from tillroll.operators import cleaning, marts, warehouse
from tillroll.sources.tables import RAW_COLUMNS, normalize_headers

# Made-up export lines covering every cleaning rule: a repeated line, a numeric
# stock code, cancellations in both cases, a walk-in sale, zero, negative and
# NaN values, a missing invoice number and a missing description.
HEADERS = [" Invoice ", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
ROWS = [
    ("1001", "A1", "  RED MUG ", "2", "2010-01-04 09:00:00", "2.5", "1.0", "UK"),
    ("1001", "A1", "  RED MUG ", "2", "2010-01-04 09:00:00", "2.5", "1.0", "UK"),
    ("1001", "200", "BLUE PLATE", "1", "2010-01-04 09:00:00", "4.0", "1.0", "UK"),
    ("1002", "A1", "RED MUG", "4", "2010-01-05 23:59:59", "2.5", "2.0", "France"),
    ("C1003", "A1", "RED MUG", "1", "2010-01-05 10:00:00", "2.5", "2.0", "France"),
    ("c1004", "200", None, "3", "2010-01-07 10:00:00", "4.0", "1.0", "Spain"),
    ("1005", "A1", "RED MUG", "1", "2010-01-07 11:00:00", "2.5", None, "UK"),
    ("1006", "A1", "RED MUG", "0", "2010-01-07 11:00:00", "2.5", "3.0", "UK"),
    ("1007", "A1", "RED MUG", "-2", "2010-01-07 11:00:00", "2.5", "3.0", "UK"),
    ("1008", "A1", "RED MUG", "1", "2010-01-07 11:00:00", "0", "3.0", "UK"),
    ("1009", "A1", "RED MUG", "1", "2010-01-07 11:00:00", "NaN", "3.0", "UK"),
    (None, "B7", "PAD", "1", "2010-01-07 12:00:00", "0.001", "3.0", "UK"),
]


def raw_lines(spark):
    df = spark.createDataFrame(ROWS, ", ".join(f"`{h}` string" for h in HEADERS))
    df = normalize_headers(df).withColumn("export_id", F.lit(1).cast("bigint"))
    return df.select(*RAW_COLUMNS)


def test_headers_are_trimmed_lowered_and_aliased(spark):
    assert raw_lines(spark).columns == RAW_COLUMNS


def test_rules_keep_six_lines_and_account_for_all(spark):
    raw = raw_lines(spark)
    clean = cleaning.clean_transactions(raw)
    assert clean.count() == 6
    audit = {r["reason"]: r["lines"] for r in cleaning.cleaning_audit(raw).collect()}
    assert audit == {"no_customer": 1, "cancelled": 1, "bad_quantity": 2, "bad_price": 2, "kept": 6}
    rejected = cleaning.quarantine_invalid_lines(raw)
    assert rejected.count() + clean.count() == raw.count()


def test_clean_values(spark):
    clean = cleaning.clean_transactions(raw_lines(spark)).collect()
    invoices = sorted(r["invoice_no"] for r in clean)
    assert invoices == ["1001", "1001", "1001", "1002", "c1004", "nan"]
    c1004 = next(r for r in clean if r["invoice_no"] == "c1004")
    assert c1004["description"] == "nan"
    mug = next(r for r in clean if r["stock_code"] == "A1")
    assert mug["description"] == "RED MUG"
    assert mug["customer_id"] == 1
    assert mug["invoice_date"] == dt.datetime(2010, 1, 4, 9, 0)
    pad = next(r for r in clean if r["stock_code"] == "B7")
    assert abs(pad["total_amount"] - 0.001) < 1e-12


def test_unicode_space_is_stripped(spark):
    raw = raw_lines(spark).limit(1).withColumn("description", F.lit(" \t RED MUG　 "))
    assert cleaning.clean_transactions(raw).first()["description"] == "RED MUG"


def test_bad_date_on_kept_line_fails(spark):
    raw = raw_lines(spark).limit(1).withColumn("invoicedate", F.lit("04/01/2010 09:00"))
    try:
        cleaning.clean_transactions(raw).collect()
    except Exception as exc:
        assert "invoice date" in str(exc)
    else:
        raise AssertionError("a malformed date on a kept line must fail the job")


def test_rfm_and_daily_sales(spark):
    fact = warehouse.fact_rows(cleaning.clean_transactions(raw_lines(spark)))
    rfm = {r["customer_id"]: r for r in marts.customer_rfm(fact, "2010-01-10").collect()}
    assert (rfm[1]["last_purchase_date"], rfm[1]["frequency"], rfm[1]["monetary"], rfm[1]["recency"]) == (
        dt.date(2010, 1, 7), 2, 26.0, 3)
    assert (rfm[2]["frequency"], rfm[2]["monetary"], rfm[2]["recency"]) == (1, 10.0, 5)
    assert abs(rfm[3]["monetary"] - 0.001) < 1e-12
    daily = [(r["date"], round(r["revenue"], 6), r["orders"]) for r in marts.daily_sales(fact).collect()]
    assert daily == [
        (dt.date(2010, 1, 4), 14.0, 1),
        (dt.date(2010, 1, 5), 10.0, 1),
        (dt.date(2010, 1, 7), 12.001, 2),
    ]


def test_dimensions(spark):
    fact = warehouse.fact_rows(cleaning.clean_transactions(raw_lines(spark)))
    customers = {r["customer_id"]: r["country"] for r in warehouse.build_dim_customer(fact).collect()}
    assert customers == {1: "Spain", 2: "France", 3: "UK"}
    products = {r["stock_code"]: r["description"] for r in warehouse.build_dim_product(fact).collect()}
    assert products["200"] == "BLUE PLATE"
    dates = warehouse.build_dim_date(fact).orderBy("date").collect()
    assert len(dates) == 4 and dates[0]["day_of_week"] == 0 and dates[0]["week"] == 1
    dims = {
        "dim_customer": (warehouse.build_dim_customer(fact), "customer_id"),
        "dim_product": (warehouse.build_dim_product(fact), "stock_code"),
    }
    assert warehouse.key_violations(dims).count() == 0
    dup = warehouse.build_dim_customer(fact).unionByName(warehouse.build_dim_customer(fact).limit(1))
    assert warehouse.key_violations({"dim_customer": (dup, "customer_id")}).count() == 1


def test_no_python_in_cleaning_or_marts(spark):
    fact = warehouse.fact_rows(cleaning.clean_transactions(raw_lines(spark)))
    for df in (marts.customer_rfm(fact, "2010-01-10"), marts.daily_kpis(fact)):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain("formatted")
        plan = out.getvalue()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sketched_kpis_stay_within_bounds(spark, data_root):
    from tillroll.plans.context import JobContext

    for folder in ("sf0.001", "odd"):
        fact = JobContext(spark, f"{data_root}/{folder}").fact
        exact = marts.daily_kpis(fact).alias("e")
        approx = marts.daily_kpis(fact, approximate=True).alias("a")
        joined = exact.join(approx, "date")

        def rel(c):
            return F.abs(F.col(f"a.{c}") - F.col(f"e.{c}")) / F.col(f"e.{c}")

        row = joined.agg(
            F.max(rel("orders")).alias("orders"),
            F.max(rel("customers")).alias("customers"),
            F.min((F.col("a.revenue") == F.col("e.revenue")).cast("int")).alias("revenue"),
            F.count(F.lit(1)).alias("days"),
        ).first()
        assert row["orders"] <= 0.10 and row["customers"] <= 0.10 and row["revenue"] == 1
        assert row["days"] == exact.count()
