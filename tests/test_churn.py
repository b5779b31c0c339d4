"""Churn labels, planted churn and exact metrics."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tillroll.operators import churn
from tillroll.sources.warehouse import Warehouse


def planted_fact(spark, n=600, seed=11):
    """Made-up purchase history: the longer a customer has been away, the likelier they stay away."""
    rng = random.Random(seed)
    cutoff = dt.date(2024, 6, 30)
    rows = []
    for c in range(n):
        last_gap = rng.randint(1, 400)
        visits = rng.randint(1, 12)
        for v in range(visits):
            day = cutoff - dt.timedelta(days=last_gap + 30 * v)
            rows.append((f"I{c}-{v}", day, "P", "x", 1, 10.0, c, "UK", 10.0 * rng.randint(1, 5)))
        if rng.random() > min(0.95, last_gap / 300):
            rows.append((f"R{c}", cutoff + dt.timedelta(days=rng.randint(1, 90)), "P", "x", 1, 10.0, c, "UK", 10.0))
    rows.append(("END", cutoff + dt.timedelta(days=120), "P", "x", 1, 10.0, n + 1, "UK", 10.0))
    schema = (
        "invoice_no string, invoice_date date, stock_code string, description string, quantity int, "
        "unit_price double, customer_id long, country string, total_amount double"
    )
    return spark.createDataFrame(rows, schema)


def test_labels_ignore_later_lines(spark):
    fact = planted_fact(spark)
    labels = churn.churn_labels(fact, dt.date(2024, 6, 30), 90)
    late = fact.withColumn("total_amount", F.when(F.col("invoice_date") > F.lit(dt.date(2024, 6, 30)), 1e6).otherwise(F.col("total_amount")))
    again = churn.churn_labels(late, dt.date(2024, 6, 30), 90)
    assert sorted(labels.collect()) == sorted(again.collect())
    with pytest.raises(ValueError):
        churn.churn_labels(fact, dt.date(2024, 6, 30), 200)


def test_models_learn_planted_churn(spark):
    labelled = churn.with_split(churn.churn_labels(planted_fact(spark), dt.date(2024, 6, 30), 90))
    feats = churn.model_features(labelled).persist()
    train, test = feats.where("is_train"), feats.where("not is_train")
    models = [churn.fit_logistic(train), churn.fit_forest(train, trees=20), churn.fit_adaboost(train, rounds=8)]
    for model in models:
        preds = churn.test_predictions(model, test)
        assert churn.area_under_roc(preds) > 0.7, model.name
        assert model.importances.index(max(model.importances)) == 0, model.name
        assert abs(sum(model.importances) - 1) < 1e-9


def test_boosted_stumps_do_not_grow_with_customers(spark, monkeypatch):
    fitted = []
    fit = churn.DecisionTreeClassifier.fit
    monkeypatch.setattr(churn.DecisionTreeClassifier, "fit", lambda self, data: fitted.append(data.count()) or fit(self, data))
    labelled = churn.with_split(churn.churn_labels(planted_fact(spark), dt.date(2024, 6, 30), 90))
    train = churn.packed(churn.model_features(labelled))
    once = churn.fit_adaboost(train, rounds=3)
    copies = churn.fit_adaboost(train.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(20)))), rounds=3)
    assert fitted[:3] == fitted[3:] and train.rdd.getNumPartitions() == 1
    scores = [sorted((r["customer_id"], round(r["probability"], 9)) for r in m.probability(train).collect()) for m in (once, copies)]
    assert scores[0] == scores[1]


def test_boosted_trees_do_not_grow_with_customers(spark, monkeypatch, scratch_dir):
    fitted = []
    fit = churn.GBTClassifier.fit
    monkeypatch.setattr(churn.GBTClassifier, "fit", lambda self, data: fitted.append(data.count()) or fit(self, data))
    labelled = churn.with_split(churn.churn_labels(planted_fact(spark), dt.date(2024, 6, 30), 90))
    features = churn.packed(churn.model_features(labelled))
    train, test = features.where("is_train"), features.where("not is_train")
    once = churn.fit_boosted(train, trees=3)
    copies = churn.fit_boosted(train.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(20)))), trees=3)
    assert fitted[0] == fitted[1]
    assert churn.area_under_roc(churn.test_predictions(once, test)) > 0.7
    wh = Warehouse(spark, scratch_dir)
    churn.publish_model(wh, once, dt.date(2024, 6, 30), 0.5)
    models = (once, copies, churn.published_model(wh)[0])
    scores = [sorted((r["customer_id"], round(r["probability"], 9)) for r in m.probability(test).collect()) for m in models]
    assert scores[0] == scores[1] == scores[2]


def test_metrics_are_exact(spark):
    rows = [
        ("m", 1, 0.9), ("m", 1, 0.6), ("m", 0, 0.6), ("m", 0, 0.2), ("m", 1, 0.4), ("m", 0, 0.1),
    ]
    preds = spark.createDataFrame(rows, "model string, churned int, probability double")
    auc = churn.area_under_roc(preds)
    # Positive-negative pairs: 9, of which 7 ordered right and one tie (counted half).
    assert abs(auc - 7.5 / 9) < 1e-12
    m = churn.classifier_metrics(preds, {"m": auc}).first()
    assert (m["tp"], m["fp"], m["tn"], m["fn"]) == (2, 1, 2, 1)
    assert abs(m["precision"] - 2 / 3) < 1e-12 and abs(m["f1"] - 2 / 3) < 1e-12
    ranked = churn.compare_models(
        spark.createDataFrame([("a", 0.8, 0.5), ("b", 0.9, 0.4), ("c", 0.9, 0.3)], "model string, auc double, f1 double")
    ).collect()
    assert [(r["model"], r["rank"], r["is_best"]) for r in sorted(ranked, key=lambda r: r["rank"])] == [
        ("b", 1, True), ("c", 2, False), ("a", 3, False)]


def test_labels_read_the_lines_once(spark):
    lines = spark.sparkContext.accumulator(0)
    fact = planted_fact(spark).persist()

    def counted(batches):
        for batch in batches:
            lines.add(batch.num_rows)
            yield batch

    labelled = churn.churn_labels(fact.mapInArrow(counted, fact.schema), dt.date(2024, 6, 30), 90)
    assert labelled.count() > 0 and lines.value == fact.count()


def test_training_rows_are_gathered_after_they_are_grouped(spark):
    train = churn.model_features(churn.churn_labels(planted_fact(spark), dt.date(2024, 6, 30), 90))
    alike = churn._alike(train, churn._bin_edges(train))
    assert alike.rdd.getNumPartitions() == 1
    assert "Coalesce" not in alike._jdf.queryExecution().executedPlan().toString()
