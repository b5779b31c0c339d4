"""The whole pipeline in order, resumable after a stop.

Every step is a job that stores its tables in the warehouse.  A step log
records each finished step with the run it belongs to; a run started again
after a stop skips the steps its log already holds and continues with the
next one.  Steps replace their tables (or, for staging, skip staged exports),
so a step re-run after a stop in the middle of it gives the same tables.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.aggregates import exact_sum
from tillroll.operators import warehouse
from tillroll.plans import jobs
from tillroll.plans.context import FACT_SOURCE_CONF, JobContext
from tillroll.session import unique_suffix
from tillroll.sources.warehouse import Warehouse

def _reload_known_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the fact with the clean lines of all exports in the manifest, the ones that an incremental load takes."""
    ctx = JobContext(spark, data_dir)
    return warehouse.load_fact_sales(ctx.wh, ctx.clean.join(ctx.exports.select("export_id"), "export_id", "left_semi"))


# Pipeline steps in execution order: ingest, cleaning, load, dimensions,
# marts, models and the tables the serving queries read.
STEPS: list[tuple[str, Callable[[SparkSession, str], DataFrame]]] = [
    ("ingest_exports", jobs.ingest_exports_job),
    ("clean_transactions", jobs.clean_transactions_job),
    ("quarantine_invalid_lines", jobs.quarantine_invalid_lines_job),
    ("load_fact_sales", _reload_known_exports),
    ("build_dim_customer", jobs.build_dim_customer_job),
    ("build_dim_product", jobs.build_dim_product_job),
    ("build_dim_date", jobs.build_dim_date_job),
    ("build_customer_rfm", jobs.build_customer_rfm_job),
    ("build_daily_sales", jobs.build_daily_sales_job),
    ("daily_kpis", jobs.daily_kpis_job),
    ("mine_association_rules", jobs.mine_association_rules_job),
    ("segment_customers", jobs.segment_customers_job),
    ("score_forecast_models", jobs.score_forecast_models_job),
    ("additive_revenue_forecast", jobs.additive_revenue_forecast_job),
]


def _load_new_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load only exports not yet in the fact table."""
    ctx = JobContext(spark, data_dir)
    return warehouse.incremental_fact_load(ctx.wh, ctx.raw, ctx.exports, table="fact_sales")


# Incremental variant: stage and load only exports not seen before (cleaning
# happens inside the load, per export), then rebuild the marts and models from
# the stored fact.  The full variant re-cleans and reloads every line.
INCREMENTAL_STEPS: list[tuple[str, Callable[[SparkSession, str], DataFrame]]] = [
    ("ingest_exports", jobs.ingest_exports_job),
    ("load_new_exports", _load_new_exports),
    *[(name, job) for name, job in STEPS if name not in ("ingest_exports", "clean_transactions",
                                                          "quarantine_invalid_lines", "load_fact_sales")],
]

LOAD_STEPS = {"load_fact_sales", "load_new_exports"}

LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("step_no", T.IntegerType()),
        T.StructField("step", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("finished_at", T.TimestampNTZType()),
    ]
)
LOG_TABLE = "refresh_log"


def _open_run(wh: Warehouse, steps: list, variant: str) -> tuple[str, set[str]]:
    """The run to continue, or a new run id: the latest run, if it is of this variant and has steps left."""
    log = wh.entries(LOG_TABLE, LOG_SCHEMA)
    runs = log.groupBy("run_id").agg(F.max("finished_at").alias("t"))
    latest = runs.orderBy(F.col("t").desc()).first()
    if latest is not None and latest["run_id"].startswith(f"{variant}-"):
        done = {r["step"] for r in log.where(F.col("run_id") == latest["run_id"]).select("step").collect()}
        if not {name for name, _ in steps} <= done:
            return latest["run_id"], done
    return f"{variant}-{dt.datetime.now():%Y%m%dT%H%M%S}-{unique_suffix()}", set()


def refresh_all(
    spark: SparkSession, data_dir: str, stop_after: int | None = None, incremental: bool = False
) -> DataFrame:
    """Run every pipeline step not yet finished in the current run; return the run's step log.

    ``stop_after`` ends the call after that many steps of this call, as a
    stopped run would; the next call resumes where it ended.  With
    ``incremental`` only exports not loaded before are cleaned and loaded.
    """
    steps = INCREMENTAL_STEPS if incremental else STEPS
    wh = Warehouse.for_inputs(spark, data_dir)
    run_id, done = _open_run(wh, steps, "incremental" if incremental else "full")
    ran = 0
    previous_source = spark.conf.get(FACT_SOURCE_CONF, "raw")
    try:
        loaded = False
        for step_no, (name, job) in enumerate(steps, start=1):
            if name in done:
                loaded = loaded or name in LOAD_STEPS
                continue
            if stop_after is not None and ran >= stop_after:
                break
            # Steps after the load read the stored fact instead of re-parsing raw text.
            spark.conf.set(FACT_SOURCE_CONF, "warehouse" if loaded else "raw")
            start = time.time()
            rows = job(spark, data_dir).count()
            entry = [(run_id, step_no, name, int(rows), round(time.time() - start, 3), dt.datetime.now())]
            wh.add_entry(spark.createDataFrame(entry, LOG_SCHEMA), LOG_TABLE)
            ran += 1
            loaded = loaded or name in LOAD_STEPS
    finally:
        spark.conf.set(FACT_SOURCE_CONF, previous_source)
    log = wh.entries(LOG_TABLE, LOG_SCHEMA).where(F.col("run_id") == run_id)
    return log.orderBy("step_no").select("run_id", "step_no", "step", "rows", "seconds", "finished_at")


def refresh_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run or resume the whole pipeline over an input folder."""
    return refresh_all(spark, data_dir)


# Stored tables of a refresh, with the column of those that hold amounts.
REFRESHED_TABLES = {
    "fact_sales": "total_amount",
    "dim_customer": None,
    "dim_product": None,
    "dim_date": None,
    "mart_customer_rfm": "monetary",
    "mart_daily_sales": "revenue",
    "mart_daily_kpis": "revenue",
    "mart_customer_segments": None,
    "mart_customer_segment_profile": None,
    "mart_model_performance": None,
    "mart_forecast": None,
    "mart_association_rules": None,
}


def refresh_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only exports not loaded before, rebuild everything from the stored fact; rows and amount of each table."""
    refresh_all(spark, data_dir, incremental=True)
    wh = Warehouse.for_inputs(spark, data_dir)
    counted = [
        wh.read(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("rows"),
            (exact_sum(amount) if amount else F.lit(None).cast("double")).alias("amount"),
        )
        for name, amount in REFRESHED_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, counted)
