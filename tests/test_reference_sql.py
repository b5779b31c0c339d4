"""Jobs against their reference SQL, run by DuckDB over the same raw tables."""

import math

import duckdb
import pytest

from tillroll.plans import jobs
from tillroll.plans.reference_sql import reference_sql

# Job and the SQL file that states its result.
CASES = [
    ("clean_transactions_job", "clean_lines.sql"),
    ("quarantine_invalid_lines_job", "rejected_lines.sql"),
    ("cleaning_audit_job", "lines_per_reason.sql"),
    ("duplicate_lines_report_job", "repeated_raw_lines.sql"),
    ("late_lines_report_job", "late_lines_per_export.sql"),
    ("match_cancellations_job", "cancelled_sales.sql"),
    ("monthly_market_report_job", "monthly_markets.sql"),
    ("cohort_retention_job", "cohort_months.sql"),
    ("ingest_exports_job", "staged_export_lines.sql"),
    ("load_fact_sales_job", "loaded_fact.sql"),
    ("incremental_fact_load_job", "loaded_fact_of_known_exports.sql"),
    ("merge_resent_invoices_job", "latest_export_lines.sql"),
    ("build_dim_customer_job", "customer_latest_country.sql"),
    ("build_dim_product_job", "product_latest_description.sql"),
    ("build_dim_date_job", "calendar_days.sql"),
    ("key_violations_job", "dimension_key_violations.sql"),
    ("orphan_facts_job", "uncatalogued_codes.sql"),
    ("row_audit_job", "stage_row_counts.sql"),
    ("build_customer_rfm_job", "customer_rfm.sql"),
    ("build_daily_sales_job", "daily_revenue.sql"),
    ("country_daily_sales_job", "country_daily_revenue.sql"),
    ("product_daily_units_job", "product_daily_units.sql"),
    ("daily_kpis_job", "daily_kpis.sql"),
    ("lag_features_job", "country_revenue_lags.sql"),
    ("rolling_features_job", "country_revenue_rolling.sql"),
    ("sliding_sequences_job", "country_revenue_windows.sql"),
    ("chronological_split_job", "country_train_test_split.sql"),
    ("minmax_scale_job", "country_revenue_minmax.sql"),
    ("time_series_folds_job", "country_expanding_folds.sql"),
    ("future_dates_job", "country_future_dates.sql"),
    ("naive_forecast_job", "country_naive_forecast.sql"),
    ("seasonal_naive_forecast_job", "country_seasonal_naive_forecast.sql"),
    ("forecast_errors_job", "country_holdout_errors.sql"),
    ("standardize_rfm_job", "standardized_rfm_features.sql"),
    ("segment_profile_job", "frequency_band_profile.sql"),
    ("segment_distribution_job", "frequency_band_sizes.sql"),
    ("rank_segments_job", "frequency_band_ranking.sql"),
    ("silhouette_score_job", "frequency_band_silhouette.sql"),
    ("churn_labels_job", "churn_labels_at_cutoff.sql"),
]

# Jobs also checked on the folder of deliberately irregular tables.
ODD_CASES = {
    "clean_transactions_job",
    "quarantine_invalid_lines_job",
    "cleaning_audit_job",
    "duplicate_lines_report_job",
    "late_lines_report_job",
    "match_cancellations_job",
    "monthly_market_report_job",
    "cohort_retention_job",
    "merge_resent_invoices_job",
    "build_dim_customer_job",
    "build_dim_product_job",
    "build_customer_rfm_job",
    "daily_kpis_job",
    "seasonal_naive_forecast_job",
    "forecast_errors_job",
}


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(data_dir: str):
    con = duckdb.connect()
    for table in ("invoice_lines", "line_exports", "product_master"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con


@pytest.mark.parametrize("job,sql_file", CASES)
def test_job_matches_reference_sql(spark, data_root, job, sql_file):
    folders = ["sf0.001"] + (["odd"] if job in ODD_CASES else [])
    for folder in folders:
        data_dir = f"{data_root}/{folder}"
        got = _rows(getattr(jobs, job)(spark, data_dir).collect())
        want = _rows(_duck(data_dir).execute(reference_sql(sql_file)).fetchall())
        assert got == want, f"{job} differs from {sql_file} on {folder}"
