"""Jobs over an input folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that store a table (the lake copy, the fact table, marts, model outputs)
write it into the warehouse of the input folder and return the rows read back
from it.  Jobs are independent: each plans what it needs from the raw tables,
so they can run in any order.  Expensive fits (churn models, segments, model
scores, backtests) are done once per application and input and then reused by
the jobs that serve or compare them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import (
    baskets,
    cancellations,
    churn,
    cleaning,
    market_report,
    marts,
    recommendations,
    retention,
    segmentation,
    silhouette,
    warehouse,
)
from tillroll.operators import series as series_ops
from tillroll.operators.forecasting import additive, autoregressive, backtest, baselines, boosted, demand, recurrent
from tillroll.plans.context import JobContext, mark_stored, served_table, session_memo
from tillroll.sources.exports import stage_exports, write_json_records

# Default reference date of recency in the jobs; callers pass their own.
DEFAULT_AS_OF = dt.date(2025, 1, 1)


def clean_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw lines, overwrite the clean-lines lake table and report row and column counts."""
    ctx = JobContext(spark, data_dir)
    # Both counts are answered from Parquet row-group metadata, without reading columns.
    print(f"raw lines: {ctx.raw.count()} rows x {len(ctx.raw.columns)} columns")
    stored = ctx.wh.overwrite(cleaning.clean_transactions(ctx.raw), "transactions")
    print(f"clean lines: {stored.count()} rows x {len(stored.columns)} columns")
    return stored.select(*cleaning.CLEAN_COLUMNS)


def quarantine_invalid_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw lines cleaning drops, each with its first failed rule, to the quarantine table."""
    ctx = JobContext(spark, data_dir)
    return ctx.wh.overwrite(cleaning.quarantine_invalid_lines(ctx.raw), "quarantine_lines")


def cleaning_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per first failed cleaning rule, and lines kept."""
    return cleaning.cleaning_audit(JobContext(spark, data_dir).raw)


def duplicate_lines_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines repeated within one export, with their number of copies."""
    return cleaning.duplicate_lines_report(JobContext(spark, data_dir).raw)


def late_lines_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export, lines dated before the export's period and the largest lateness."""
    ctx = JobContext(spark, data_dir)
    return cleaning.late_lines_report(ctx.raw, ctx.exports)


def match_cancellations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled lines with the sale that each reverses."""
    ctx = JobContext(spark, data_dir)
    return cancellations.match_cancellations(ctx.raw, ctx.clean)


def ingest_exports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw lines of every export not yet staged, with file name and export time."""
    ctx = JobContext(spark, data_dir)
    return stage_exports(ctx.wh, ctx.raw, ctx.exports)


def load_fact_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the warehouse tables if missing, then replace every fact row with the clean lines."""
    ctx = JobContext(spark, data_dir)
    return warehouse.load_fact_sales(ctx.wh, ctx.clean)


def incremental_fact_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exports not yet in the incrementally loaded fact table, oldest first."""
    ctx = JobContext(spark, data_dir)
    return warehouse.incremental_fact_load(ctx.wh, ctx.raw, ctx.exports, table="fact_sales_incremental")


def merge_resent_invoices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge clean lines into the fact by invoice number, keeping each invoice's latest export."""
    ctx = JobContext(spark, data_dir)
    return warehouse.merge_resent_invoices(ctx.wh, ctx.clean, ctx.exports)


def build_dim_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the customer dimension with each customer's latest country."""
    ctx = JobContext(spark, data_dir)
    return ctx.wh.overwrite(warehouse.build_dim_customer(ctx.fact), "dim_customer")


def build_dim_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the product dimension with each code's latest non-missing description."""
    ctx = JobContext(spark, data_dir)
    return ctx.wh.overwrite(warehouse.build_dim_product(ctx.fact), "dim_product")


def build_dim_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the date dimension with every day of the fact's date range."""
    ctx = JobContext(spark, data_dir)
    return ctx.wh.overwrite(warehouse.build_dim_date(ctx.fact), "dim_date")


def key_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated keys of the three dimensions as built from the fact."""
    ctx = JobContext(spark, data_dir)
    return warehouse.key_violations(
        {
            "dim_customer": (warehouse.build_dim_customer(ctx.fact), "customer_id"),
            "dim_product": (warehouse.build_dim_product(ctx.fact), "stock_code"),
            "dim_date": (warehouse.build_dim_date(ctx.fact), "date"),
        }
    )


def orphan_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes of the fact missing from the product catalogue, with lines and revenue."""
    ctx = JobContext(spark, data_dir)
    return warehouse.orphan_facts(ctx.fact, ctx.products)


def row_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of raw lines, clean lines and fact rows."""
    ctx = JobContext(spark, data_dir)
    return warehouse.row_audit(ctx.raw, ctx.clean, ctx.fact)


def monthly_market_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, register its tables by name and report monthly sales per country from them in SQL."""
    ctx = JobContext(spark, data_dir)
    fact = warehouse.load_fact_sales(ctx.wh, ctx.clean)
    ctx.wh.overwrite(warehouse.build_dim_customer(fact), "dim_customer")
    ctx.wh.overwrite(warehouse.build_dim_product(fact), "dim_product")
    ctx.wh.overwrite(warehouse.build_dim_date(fact), "dim_date")
    return market_report.monthly_market_report(ctx.wh)


def build_customer_rfm_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Overwrite the customer recency, frequency and monetary mart."""
    ctx = JobContext(spark, data_dir)
    return ctx.wh.overwrite(marts.customer_rfm(ctx.fact, as_of), "mart_customer_rfm")


def build_daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the daily sales mart; rows come back in date order."""
    ctx = JobContext(spark, data_dir)
    return ctx.wh.overwrite(marts.daily_sales(ctx.fact), "mart_daily_sales").orderBy("date")


def country_daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue and distinct invoices per country text."""
    return marts.daily_sales(JobContext(spark, data_dir).fact, ["country"])


def product_daily_units_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled daily units per stock code."""
    return marts.product_daily_units(JobContext(spark, data_dir).fact)


def daily_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the daily KPI mart."""
    ctx = JobContext(spark, data_dir)
    return ctx.wh.overwrite(marts.daily_kpis(ctx.fact), "mart_daily_kpis").orderBy("date")


def approx_daily_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPIs with sketched distinct counts of orders and customers."""
    return marts.daily_kpis(JobContext(spark, data_dir).fact, approximate=True)


def export_mart_json_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write the customer mart as JSON lines, null fields kept, and return the records."""
    ctx = JobContext(spark, data_dir)
    rfm = marts.customer_rfm(ctx.fact, as_of)
    return write_json_records(rfm, ctx.wh.path("export/mart_customer_rfm_json"))


# Series operators, over the per-country daily sales.

SERIES_KEYS = ["country"]


def _country_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_sales(JobContext(spark, data_dir).fact, SERIES_KEYS, ordered=False)


def lag_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of the previous one to seven rows of each country series."""
    return series_ops.lag_features(_country_series(spark, data_dir), SERIES_KEYS)


def rolling_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7- and 28-row statistics of revenue, current row excluded."""
    return series_ops.rolling_features(_country_series(spark, data_dir), SERIES_KEYS)


def sliding_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row revenue windows with the following revenue as target."""
    return series_ops.sliding_sequences(_country_series(spark, data_dir), SERIES_KEYS)


def chronological_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 80% of each country series as training rows, the rest as test rows."""
    split = series_ops.chronological_split(_country_series(spark, data_dir), SERIES_KEYS)
    return split.select("country", "date", "row_number", "split")


def minmax_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue scaled to 0-1 with each country's training minimum and range."""
    split = series_ops.chronological_split(_country_series(spark, data_dir), SERIES_KEYS)
    return series_ops.minmax_scale(split, SERIES_KEYS).select("country", "date", "scaled", "lo", "range")


def time_series_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five expanding-window folds per country series."""
    return series_ops.time_series_folds(_country_series(spark, data_dir), SERIES_KEYS)


def future_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed dates plus the next 30 days of each country series."""
    return series_ops.future_dates(_country_series(spark, data_dir), SERIES_KEYS)


def naive_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last revenue of each country repeated over the next 30 days."""
    return baselines.naive_forecast(_country_series(spark, data_dir), SERIES_KEYS)


def seasonal_naive_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last seven rows of each country repeated over the next 30 days."""
    return baselines.seasonal_naive_forecast(_country_series(spark, data_dir), SERIES_KEYS)


def holdout_pairs(series: DataFrame, keys: list[str], holdout_days: int = 30, period: int = 7) -> DataFrame:
    """Seasonal naive forecasts of each series' last ``holdout_days`` calendar days, paired with actuals.

    The forecaster sees only rows dated at least ``holdout_days`` before the
    series' last date; pairs join on keys and date.
    """
    last = series.groupBy(*keys).agg(F.max("date").alias("_last"))
    marked = series.join(last, keys).withColumn(
        "_held", F.col("date") > F.date_sub("_last", holdout_days)
    )
    train = marked.where(~F.col("_held")).drop("_held", "_last")
    actual = marked.where(F.col("_held")).select(*keys, "date", F.col("revenue").alias("y"))
    forecast = baselines.seasonal_naive_forecast(train, keys, horizon=holdout_days, period=period)
    return actual.join(forecast.select(*keys, "date", "yhat"), [*keys, "date"])


def forecast_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and MAPE of seasonal naive forecasts on each country's last 30 days."""
    pairs = holdout_pairs(_country_series(spark, data_dir), SERIES_KEYS)
    return series_ops.forecast_errors(pairs, SERIES_KEYS)


# Basket mining over invoices.

BASKET_ITEM = "description"
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.3
CATEGORY_MIN_SUPPORT = 0.05


def frequent_itemsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description sets bought together on at least 1% of invoices."""
    ctx = JobContext(spark, data_dir)
    return baskets.frequent_itemsets(baskets.invoice_baskets(ctx.fact, BASKET_ITEM), MIN_SUPPORT)


def _store_rules(ctx: JobContext) -> DataFrame:
    rules = baskets.association_rules(baskets.invoice_baskets(ctx.fact, BASKET_ITEM), MIN_SUPPORT, MIN_CONFIDENCE)
    stored = ctx.wh.replace(rules, "mart_association_rules")
    mark_stored(ctx, "mart_association_rules")
    return stored


def mine_association_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine cross-sell rules between descriptions and overwrite the rules mart."""
    return _store_rules(JobContext(spark, data_dir))


def category_association_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-sell rules between catalogue categories."""
    ctx = JobContext(spark, data_dir)
    return baskets.association_rules(
        baskets.category_baskets(ctx.fact, ctx.products), CATEGORY_MIN_SUPPORT, MIN_CONFIDENCE
    )


def rules_for_item_job(spark: SparkSession, data_dir: str, item: str | None = None, limit: int = 20) -> DataFrame:
    """Stored rules whose antecedent holds ``item`` (default: the item on the most invoices), highest lift first."""
    ctx = JobContext(spark, data_dir)
    rules = served_table(ctx, "mart_association_rules", _store_rules)
    if item is None:
        item = baskets.most_supported_item(baskets.invoice_baskets(ctx.fact, BASKET_ITEM))
    return baskets.rules_for_item(rules, item, limit)


def serve_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 stored rules with the highest lift, as served to clients."""
    ctx = JobContext(spark, data_dir)
    return baskets.top_rules(served_table(ctx, "mart_association_rules", _store_rules), 20)


def recommend_to_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten products per customer that rules between stock codes link to what they have bought."""
    ctx = JobContext(spark, data_dir)
    rules = baskets.association_rules(baskets.invoice_baskets(ctx.fact, "stock_code"), MIN_SUPPORT, MIN_CONFIDENCE)
    return recommendations.recommend_to_customers(ctx.fact, ctx.wh.overwrite(rules, "stock_code_rules"))


# Customer segmentation.

SEGMENT_K = 4
KMEANS_STARTS = 10
SWEEP_KS = range(2, 11)


def _rfm(ctx: JobContext, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return marts.customer_rfm(ctx.fact, as_of)


def _points(scaled: DataFrame, segments: DataFrame) -> DataFrame:
    return scaled.join(segments, "customer_id").select(
        F.col("customer_id").alias("id"), F.col("segment").alias("cluster"), *segmentation.Z_FEATURES
    )


def standardize_rfm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of recency, log frequency and log spend per customer."""
    scaled, _ = segmentation.standardize_rfm(_rfm(JobContext(spark, data_dir)))
    return scaled


def segment_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and labels of the frequency-band segments."""
    rfm = _rfm(JobContext(spark, data_dir))
    return segmentation.labelled_profile(
        segmentation.log_features(rfm), segmentation.frequency_band_segments(rfm)
    )


def segment_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per frequency-band segment, largest first."""
    rfm = _rfm(JobContext(spark, data_dir))
    return segmentation.segment_distribution(segmentation.frequency_band_segments(rfm))


def rank_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled profile means, score, rank and label of the frequency-band segments."""
    rfm = _rfm(JobContext(spark, data_dir))
    profile = segmentation.segment_profile_means(
        segmentation.log_features(rfm), segmentation.frequency_band_segments(rfm)
    )
    return segmentation.rank_segments(profile)


def silhouette_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact silhouette of the frequency-band segments in the scaled feature space."""
    rfm = _rfm(JobContext(spark, data_dir)).persist()
    scaled, _ = segmentation.standardize_rfm(rfm)
    points = _points(scaled, segmentation.frequency_band_segments(rfm))
    score = silhouette.silhouette_score(points, segmentation.Z_FEATURES)
    rfm.unpersist()
    return score


def approx_silhouette_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the frequency-band segments on a fixed sample of 5,000 customers."""
    rfm = _rfm(JobContext(spark, data_dir))
    scaled, _ = segmentation.standardize_rfm(rfm)
    points = _points(scaled, segmentation.frequency_band_segments(rfm))
    return silhouette.approx_silhouette(points, segmentation.Z_FEATURES, 5000)


def _fit_segments(ctx: JobContext):
    """Fit the segmentation, store the segment, profile and model tables; return the stored segments."""
    rfm = _rfm(ctx)
    # Per-customer features feed the scaling statistics, the clustering and the profile.
    features = segmentation.log_features(rfm).persist()
    stats = segmentation.feature_stats(features)
    scaled = segmentation.apply_scaling(features, stats)
    segments, model, _ = segmentation.kmeans_segments(scaled, SEGMENT_K, KMEANS_STARTS)
    segments = ctx.wh.overwrite(segments, "segment_assignments")
    profile = ctx.wh.overwrite(segmentation.labelled_profile(features, segments), "mart_customer_segment_profile")
    labels = profile.select("segment", "segment_label")
    labelled = segments.join(labels, "segment").select("customer_id", "segment", "segment_label")
    stored = ctx.wh.overwrite(labelled, "mart_customer_segments")
    centroids = segmentation.centroids_table(model, ctx.spark).join(labels, "segment", "left")
    stat_cols = {f"{c}_mean": F.lit(float(stats[c][0])) for c in segmentation.FEATURES}
    stat_cols |= {f"{c}_sd": F.lit(float(stats[c][1])) for c in segmentation.FEATURES}
    ctx.wh.overwrite(centroids.withColumns(stat_cols), "segment_model")
    for row in segmentation.segment_distribution(stored).collect():
        print(f"segment {row['segment']}: {row['count']} customers")
    features.unpersist()
    return stored


def _segments_table(ctx: JobContext) -> DataFrame:
    """The segment mart, fitted and stored once per application and input."""

    def run() -> str:
        _fit_segments(ctx)
        return "mart_customer_segments"

    return ctx.wh.read(session_memo(ctx, "segments", run))


def segment_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four labelled segments and write the segment and profile marts."""
    return _segments_table(JobContext(spark, data_dir))


def serve_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 labelled customers with the smallest ids, from the segment mart."""
    ctx = JobContext(spark, data_dir)
    return _segments_table(ctx).orderBy("customer_id").limit(100)


def assign_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place customers into the stored segments with the stored scaling and centroids."""
    ctx = JobContext(spark, data_dir)
    return _placed(ctx, _rfm(ctx))


def _placed(ctx: JobContext, rfm: DataFrame) -> DataFrame:
    """Segment and label of each row of ``rfm`` (``customer_id`` and the three features) by the stored model."""
    _segments_table(ctx)
    model = ctx.wh.read("segment_model").orderBy("segment").collect()
    stats = {c: (model[0][f"{c}_mean"], model[0][f"{c}_sd"]) for c in segmentation.FEATURES}
    scaled = segmentation.apply_scaling(segmentation.log_features(rfm), stats)
    placed = segmentation.nearest_segment(scaled, [list(r["centroid"]) for r in model])
    labels = ctx.spark.createDataFrame([(r["segment"], r["segment_label"]) for r in model], "segment int, segment_label string")
    return placed.join(F.broadcast(labels), "segment", "left").select("customer_id", "segment", "segment_label")


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers and revenue of each first-purchase month in every later month."""
    return retention.cohort_retention(JobContext(spark, data_dir).fact)


def segment_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving between value segments from quarter to quarter, placed by the stored model."""
    ctx = JobContext(spark, data_dir)
    rfm = retention.quarterly_rfm(ctx.fact, marts.last_fact_date(ctx.fact))
    # The placement carries one id per row: here, a customer in a quarter.
    placed = _placed(ctx, rfm.withColumn("customer_id", F.struct("customer_id", "quarter_end")))
    return retention.segment_moves(placed.select("customer_id.*", "segment_label"))


def kmeans_sweep(scaled: DataFrame, ks=SWEEP_KS, starts: int = KMEANS_STARTS) -> DataFrame:
    """Inertia and exact silhouette of the best of ``starts`` k-means fits for each k.

    The silhouettes of all k share one blocked distance computation.
    """
    ks = list(ks)
    vectors = segmentation.cached_vectors(scaled)
    inertia = []
    labels = vectors
    for i, k in enumerate(ks):
        model = segmentation.best_kmeans(vectors, k, starts)
        inertia.append(float(model.summary.trainingCost))
        labels = model.setPredictionCol(f"_k{i}").transform(labels)
    points = labels.select(
        F.col("customer_id").alias("id"),
        F.array(*[F.col(f"_k{i}") for i in range(len(ks))]).alias("labels"),
        *segmentation.Z_FEATURES,
    )
    sil = {r["labeling"]: r["silhouette"] for r in silhouette.silhouette_scores(points, segmentation.Z_FEATURES, len(ks)).collect()}
    vectors.unpersist()
    rows = [(k, inertia[i], float(sil[i])) for i, k in enumerate(ks)]
    return scaled.sparkSession.createDataFrame(rows, "k int, inertia double, silhouette double")


def kmeans_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and silhouette for k = 2 to 10 on the scaled customer features."""
    ctx = JobContext(spark, data_dir)

    def run() -> list[tuple]:
        rfm = _rfm(ctx).persist()
        scaled, _ = segmentation.standardize_rfm(rfm)
        rows = [tuple(r) for r in kmeans_sweep(scaled).collect()]
        rfm.unpersist()
        return rows

    return spark.createDataFrame(session_memo(ctx, "kmeans_sweep", run), "k int, inertia double, silhouette double")


def best_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k of the sweep with the highest silhouette, smallest k on a tie."""
    sweep = kmeans_sweep_job(spark, data_dir)
    return sweep.orderBy(F.col("silhouette").desc(), "k").limit(1).select("k", "silhouette")


# Churn.

CHURN_CUTOFF = dt.date(2024, 6, 30)
CHURN_HORIZON_DAYS = 90


def churn_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features as of the churn cutoff, labelled by purchases in the 90 days after it."""
    return churn.churn_labels(JobContext(spark, data_dir).fact, CHURN_CUTOFF, CHURN_HORIZON_DAYS)


def churn_sets(ctx: JobContext) -> tuple[DataFrame, DataFrame]:
    labelled = churn.with_split(churn.churn_labels(ctx.fact, CHURN_CUTOFF, CHURN_HORIZON_DAYS))
    features = churn.packed(churn.model_features(labelled))
    return features.where(F.col("is_train")), features.where(~F.col("is_train"))


def churn_model(ctx: JobContext, name: str, train: DataFrame) -> churn.ChurnModel:
    """A fitted churn model, fitted once per application and input."""
    return session_memo(ctx, f"churn:{name}", lambda: churn.fit_model(name, train))


def _churn_predictions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    train, test = churn_sets(ctx)
    return churn.test_predictions(churn_model(ctx, name, train), test)


def churn_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of test customers from logistic regression."""
    return _churn_predictions(spark, data_dir, "logistic")


def churn_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of test customers from a 100-tree random forest."""
    return _churn_predictions(spark, data_dir, "forest")


def churn_adaboost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of test customers from 50 rounds of boosted stumps."""
    return _churn_predictions(spark, data_dir, "adaboost")


def churn_boosted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of test customers from 100 gradient-boosted trees."""
    return _churn_predictions(spark, data_dir, "boosted")


def _all_churn_models(ctx: JobContext):
    train, test = churn_sets(ctx)
    models = [churn_model(ctx, name, train) for name in churn.MODEL_NAMES]
    return models, test


def churn_feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised importance of recency, frequency and spend in each churn model."""
    models, _ = _all_churn_models(JobContext(spark, data_dir))
    return churn.feature_importance(spark, models)


def _churn_metrics(ctx: JobContext) -> DataFrame:
    models, test = _all_churn_models(ctx)
    preds = []
    aucs = {}
    for m in models:
        p = churn.test_predictions(m, test).persist()
        aucs[m.name] = churn.area_under_roc(p)
        preds.append(p.withColumn("model", F.lit(m.name)))
    union = preds[0]
    for p in preds[1:]:
        union = union.unionByName(p)
    return churn.classifier_metrics(union, aucs)


def churn_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall, F1 and AUC of the four churn models."""
    return _churn_metrics(JobContext(spark, data_dir))


def churn_model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four churn models ranked by test AUC."""
    return churn.compare_models(_churn_metrics(JobContext(spark, data_dir)))


def _publish_churn_model(ctx: JobContext) -> None:
    train, test = churn_sets(ctx)
    model = churn_model(ctx, "boosted", train)
    churn.publish_model(ctx.wh, model, CHURN_CUTOFF, churn.area_under_roc(churn.test_predictions(model, test)))
    mark_stored(ctx, churn.STORED_MODEL_TABLE)


def publish_churn_model_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Fit and store the boosted-tree churn model with its test score, then score all customers from the stored copy."""
    ctx = JobContext(spark, data_dir)
    _publish_churn_model(ctx)
    model, cutoff, auc = churn.published_model(ctx.wh)
    scored = model.probability(churn.model_features(marts.customer_rfm(ctx.fact, as_of)))
    return scored.select(
        "customer_id", F.col("probability").cast("double"), F.lit(cutoff).alias("cutoff"), F.lit(auc).alias("auc")
    )


def predict_churn_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Churn probability and flag for every customer of the RFM mart, from the stored boosted-tree model."""
    ctx = JobContext(spark, data_dir)
    served_table(ctx, churn.STORED_MODEL_TABLE, _publish_churn_model)
    model, _, _ = churn.published_model(ctx.wh)
    scored = model.probability(churn.model_features(marts.customer_rfm(ctx.fact, as_of)))
    return scored.select(
        "customer_id", F.col("probability").cast("double"), (F.col("probability") >= 0.5).alias("churn_flag")
    )


# Forecasting.

FORECAST_HORIZON = 30


def _daily_series(ctx: JobContext) -> DataFrame:
    return marts.daily_sales(ctx.fact, ordered=False)


def arima_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """AR(5) on differences per country, forecasting each series' last fifth from one origin."""
    return autoregressive.arima_holdout(_country_series(spark, data_dir), SERIES_KEYS)


def boosted_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step boosted-tree predictions of each country's test rows from seven lags."""
    return boosted.boosted_forecast(_country_series(spark, data_dir), SERIES_KEYS)


def _store_model_scores(ctx: JobContext) -> DataFrame:
    daily = _daily_series(ctx).persist()
    arima = autoregressive.arima_holdout(daily, [])
    arima_rmse = arima.agg(F.sqrt(F.avg((F.col("y") - F.col("yhat")) ** 2)).alias("rmse"))
    # A few hundred noisy days: large leaves, and half of the rows for each tree, keep the trees from learning the noise.
    gbt = boosted.boosted_forecast(daily, [], exog=["orders"], leaf_rows=(60, 200), sample=0.5)
    gbt_rmse = gbt.agg(F.sqrt(F.avg((F.col("y") - F.col("yhat")) ** 2)).alias("rmse"))
    scores = arima_rmse.select(F.lit("ARIMA").alias("model"), "rmse").unionByName(
        gbt_rmse.select(F.lit("GBT").alias("model"), "rmse")
    )
    stored = ctx.wh.overwrite(scores, "mart_model_performance")
    daily.unpersist()
    return stored


def _model_scores_table(ctx: JobContext) -> DataFrame:
    def run() -> str:
        _store_model_scores(ctx)
        return "mart_model_performance"

    return ctx.wh.read(session_memo(ctx, "model_scores", run))


def score_forecast_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of AR(5)-on-differences and boosted trees on daily revenue, stored as model scores."""
    return _model_scores_table(JobContext(spark, data_dir))


def serve_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored model score, by model name."""
    return _model_scores_table(JobContext(spark, data_dir)).orderBy("model")


def _store_additive(ctx: JobContext, horizon: int = FORECAST_HORIZON) -> DataFrame:
    fitted = additive.additive_forecast(_daily_series(ctx), [], horizon)
    stored = ctx.wh.replace(fitted, "forecast_with_bounds")
    ctx.wh.replace(stored.select("ds", "yhat"), "mart_forecast")
    mark_stored(ctx, "forecast_with_bounds")
    for row in stored.orderBy(F.col("ds").desc()).limit(5).orderBy("ds").collect():
        print(f"{row['ds']:%Y-%m-%d} yhat={row['yhat']:.2f} [{row['yhat_lower']:.2f}, {row['yhat_upper']:.2f}]")
    return stored


def additive_revenue_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the trend-plus-seasonality model to daily revenue; store fitted and next-30-day values."""
    ctx = JobContext(spark, data_dir)
    _store_additive(ctx)
    return ctx.wh.read("mart_forecast")


def forecast_intervals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted and future values of the additive model with 80% bounds."""
    stored = served_table(JobContext(spark, data_dir), "forecast_with_bounds", _store_additive)
    return stored.select("ds", "yhat", "yhat_lower", "yhat_upper")


def forecast_tail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five latest forecast rows with bounds, oldest first."""
    stored = served_table(JobContext(spark, data_dir), "forecast_with_bounds", _store_additive)
    return stored.orderBy(F.col("ds").desc()).limit(5).orderBy("ds").select("ds", "yhat", "yhat_lower", "yhat_upper")


def serve_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 latest dates of the stored forecast, newest first."""
    ctx = JobContext(spark, data_dir)
    served_table(ctx, "forecast_with_bounds", _store_additive)
    return ctx.wh.read("mart_forecast").orderBy(F.col("ds").desc()).limit(30)


def revenue_forecast_job(spark: SparkSession, data_dir: str, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Future daily revenue for ``horizon`` days from the additive model."""
    fitted = additive.additive_forecast(_daily_series(JobContext(spark, data_dir)), [], horizon)
    return fitted.where(F.col("is_future")).select("ds", "yhat")


def lstm_revenue_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of a small LSTM on scaled seven-day windows of daily revenue."""
    out = recurrent.lstm_forecast_rmse(_daily_series(JobContext(spark, data_dir)), [])
    return out.select(F.lit(None).cast("string").alias("country"), "rmse", "test_windows")


def sarima_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA forecasts of the next 30 days per country."""
    return autoregressive.sarima_forecast(_country_series(spark, data_dir), SERIES_KEYS, FORECAST_HORIZON)


def _backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward scores, stored once per application and input, then read back."""
    ctx = JobContext(spark, data_dir)

    def run() -> str:
        scores = backtest.walk_forward(_country_series(spark, data_dir), SERIES_KEYS)
        ctx.wh.overwrite(scores, "backtest_scores")
        return "backtest_scores"

    return ctx.wh.read(session_memo(ctx, "backtest", run))


def walk_forward_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold walk-forward scores of naive, seasonal naive, ARIMA and boosted trees per country."""
    return _backtest_scores(spark, data_dir)


def forecast_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best forecaster per country by mean walk-forward RMSE."""
    return backtest.leaderboard(_backtest_scores(spark, data_dir), SERIES_KEYS)


def demand_forecast_job(spark: SparkSession, data_dir: str, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Units per product for the 30 days after the last fact date."""
    ctx = JobContext(spark, data_dir)
    last = marts.last_fact_date(ctx.fact)
    units = marts.product_daily_units(ctx.fact, last=last)
    return demand.weekday_profile_forecast(units, last, horizon)
