"""Rows that can't match are dropped before they are shuffled; made-up lines show that none is lost."""

from datetime import datetime

from pyspark.sql import functions as F

from tillroll.functions.presence import possible_matches, with_match_flag
from tillroll.operators import cancellations, cleaning, warehouse
from tillroll.sources.tables import RAW_COLUMNS, RAW_LINES_SCHEMA
from tillroll.sources.warehouse import Warehouse


def test_no_match_is_lost_and_few_others_stay(spark):
    rows = spark.range(100_000).select("id", F.when(F.col("id") % 1000 != 0, F.col("id").cast("string")).alias("text"))
    wanted = rows.where("id % 100 = 0")
    found = {r["id"] for r in possible_matches(rows, ["id", "text"], wanted).collect()}
    assert set(range(0, 100_000, 100)) <= found and len(found) < 1_100
    flagged = with_match_flag(rows, ["id", "text"], wanted, "maybe")
    assert flagged.count() == 100_000 and flagged.where("maybe").count() == len(found)
    assert possible_matches(rows, ["id"], wanted.limit(0)).isEmpty()


def test_only_repeated_lines_are_shuffled_with_their_cells(spark):
    raw = spark.range(50).select(
        F.least("id", F.lit(0)).alias("export_id"), *(F.when(F.col("id") > 2, F.col("id")).cast("string").alias(c) for c in RAW_COLUMNS[1:])
    )
    report = cleaning.duplicate_lines_report(raw)
    assert [tuple(r) for r in report.collect()] == [(0, *[None] * 8, 3)]
    plan = cleaning.duplicate_lines_report(raw)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan.split("Exchange hashpartitioning(export_id")[1]


def test_only_resent_invoices_look_for_their_latest_export(spark, scratch_dir, monkeypatch):
    resent = []
    flag = warehouse.with_match_flag
    monkeypatch.setattr(warehouse, "with_match_flag", lambda *a: resent.append(out := flag(*a)) or out)
    lines = [(1, "A"), (1, "A"), (2, "A"), (1, "B"), (2, "C"), (1, "nan"), (2, "nan")]
    clean = spark.createDataFrame(lines, "export_id long, invoice_no string").select(
        "*", F.lit(datetime(2024, 1, 5)).cast("timestamp_ntz").alias("invoice_date"), F.lit(1.0).alias("quantity"),
        *(F.lit("x").alias(c) for c in ("stock_code", "description", "country")),
        *(F.lit(1.0).alias(c) for c in ("unit_price", "customer_id", "total_amount")),
    )
    exports = spark.createDataFrame([(n, datetime(2024, 6, n)) for n in (1, 2)], "export_id long, exported_at timestamp_ntz")
    merged = warehouse.merge_resent_invoices(Warehouse(spark, scratch_dir), clean, exports, "m")
    assert sorted(r["invoice_no"] for r in merged.collect()) == ["A", "B", "C", "nan", "nan"]
    assert [r["invoice_no"] for r in resent[0].where("resent").collect()] == ["A"] * 3


def test_sales_are_not_repeated_for_every_quantity_cancelled(spark, monkeypatch):
    stored = []
    keep = cancellations.reliable_checkpoint
    monkeypatch.setattr(cancellations, "reliable_checkpoint", lambda df: stored.append(out := keep(df)) or out)

    def line(invoice, code, units, hour):
        cells = {"export_id": 1, "invoice": invoice, "stockcode": code, "quantity": str(units), "invoicedate": f"2024-01-05 {hour:02d}:00:00",
                 "price": "2.5", "customer_id": "7.0", "country": "UK", "description": None}
        return tuple(cells[f.name] for f in RAW_LINES_SCHEMA.fields)

    sales = {(str(hour), 1 + hour * 7 % 10): hour for hour in range(0, 20, 2)}
    cancelled = {(f"C{units}-{hour}", units): hour for units in range(1, 12) for hour in (5, 12, 23)}
    raw = spark.createDataFrame(
        [line(n, "A", units, hour) for (n, units), hour in sales.items()]
        + [line(n, "A", -units, hour) for (n, units), hour in cancelled.items()]
        + [line(str(n), "never cancelled", 1, 1) for n in range(100, 200)], RAW_LINES_SCHEMA)
    got = {r["invoice_no"]: r["sale_invoice_no"] for r in cancellations.match_cancellations(raw, cleaning.clean_transactions(raw)).collect()}
    fits = lambda units, hour: [(at, sale) for (sale, sold), at in sales.items() if sold >= units and at <= hour]
    assert got == {n: max(fits(units, hour), default=(None, None))[1] for (n, units), hour in cancelled.items()}
    assert stored[1].count() == len(sales)
