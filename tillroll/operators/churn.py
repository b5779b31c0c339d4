"""Churn labels and classifiers.

Features are computed only from lines on or before a cutoff and the label only
from lines after it, so no feature sees the outcome.  Customers are split into
training and test sets by a fixed hash of their id, which is stable across runs
and partitionings.  Models are MLlib estimators; discrete AdaBoost, which MLlib
lacks, is a reweighting loop over weighted depth-1 decision trees.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll import session
from tillroll.functions.aggregates import exact_sum
from tillroll.operators.marts import customer_rfm
from tillroll.session import reliable_checkpoint, unique_suffix
from tillroll.sources.warehouse import Warehouse

FEATURES = ["recency", "frequency", "monetary"]
MODEL_NAMES = ["logistic", "forest", "adaboost", "boosted"]
TRAIN_PERCENT = 80
SEED = 42
#: Values of a feature that boosted stumps tell apart, as many as MLlib's trees do.
BINS = 32


def churn_labels(fact: DataFrame, cutoff: dt.date | str, horizon_days: int = 90) -> DataFrame:
    """Features as of ``cutoff`` and ``churned`` = 1 when the customer buys nothing in the horizon after it.

    Fails when the fact does not reach ``cutoff + horizon_days``, since churn
    could not be observed for the whole horizon.  The lines are read once: their
    sums per customer, invoice and day answer everything else.
    """
    cutoff_date = dt.date.fromisoformat(str(cutoff))
    horizon_end = cutoff_date + dt.timedelta(days=horizon_days)
    fact = reliable_checkpoint(
        fact.groupBy("customer_id", "invoice_no", "invoice_date").agg(exact_sum("total_amount").alias("total_amount"))
    )
    last = fact.agg(F.max("invoice_date")).first()[0]
    if last is None or last < horizon_end:
        raise ValueError(f"fact ends {last}, before the end of the churn horizon {horizon_end}")
    before = fact.where(F.col("invoice_date") <= F.lit(cutoff_date))
    features = customer_rfm(before, cutoff_date)
    buyers = (
        fact.where((F.col("invoice_date") > F.lit(cutoff_date)) & (F.col("invoice_date") <= F.lit(horizon_end)))
        .select("customer_id")
        .distinct()
        .withColumn("_returned", F.lit(1))
    )
    labelled = features.join(buyers, "customer_id", "left")
    return labelled.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        F.when(F.col("_returned").isNull(), 1).otherwise(0).cast("int").alias("churned"),
    )


def with_split(labelled: DataFrame, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add ``is_train``: a fixed hash of customer_id puts ``train_percent`` of customers in training."""
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(100))
    return labelled.withColumn("is_train", bucket < train_percent)


def model_features(labelled: DataFrame) -> DataFrame:
    """recency, ln(1 + frequency) and ln(1 + monetary) as doubles, with the label."""
    return labelled.select(
        "customer_id",
        F.col("recency").cast("double").alias("recency"),
        F.log1p(F.col("frequency").cast("double")).alias("frequency"),
        F.log1p(F.col("monetary").cast("double")).alias("monetary"),
        *([F.col("churned").cast("double").alias("label")] if "churned" in labelled.columns else []),
        *(["is_train"] if "is_train" in labelled.columns else []),
    )


def packed(features: DataFrame) -> DataFrame:
    """``features`` cached in few partitions."""
    return session.packed(features, "customer_id")


def _vectors(df: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol="features").transform(df)


class ChurnModel:
    """A fitted churn classifier: how to turn customer rows into a churn probability."""

    def __init__(
        self, name: str, scorer, importances: list[float], scaling: dict | None = None, fitted: Model | None = None,
        edges: dict[str, list[float]] | None = None,
    ):
        self.name = name
        self.fitted = fitted
        self._scorer = scorer
        self.importances = importances
        self.scaling = scaling
        self.edges = edges

    def _prepare(self, features: DataFrame) -> DataFrame:
        if self.scaling:
            features = features.select(
                *[c for c in features.columns if c not in FEATURES],
                *[((F.col(c) - F.lit(m)) / F.lit(s if s > 0 else 1.0)).alias(c) for c, (m, s) in self.scaling.items()],
            )
        return _vectors(_binned(features, self.edges) if self.edges else features)

    def probability(self, features: DataFrame) -> DataFrame:
        """Input rows with a ``probability`` column of churn in [0, 1]."""
        return self._scorer(self._prepare(features)).drop("features")


def _spark_model_scorer(model: Model):
    def score(vectors: DataFrame) -> DataFrame:
        out = model.transform(vectors)
        return out.withColumn("probability", vector_to_array("probability")[1]).drop("rawPrediction", "prediction")

    return score


def _normalised(values: list[float]) -> list[float]:
    total = sum(values)
    return [v / total for v in values] if total > 0 else [1.0 / len(values)] * len(values)


def _bin_edges(train: DataFrame) -> dict[str, list[float]]:
    """Upper edges of up to ``BINS`` about equally filled bins of each feature; the last bin is open."""
    shares = F.array(*[F.lit(i / BINS) for i in range(1, BINS)])
    row = train.agg(*[F.percentile_approx(c, shares).alias(c) for c in FEATURES]).first()
    return {c: sorted(set(row[c] or [])) for c in FEATURES}


def _binned(features: DataFrame, edges: dict[str, list[float]]) -> DataFrame:
    """The rows with each feature replaced by the number of its bin."""
    return features.withColumns({c: _bin(c, edges[c]).cast("double") for c in FEATURES})


def _alike(train: DataFrame, edges: dict[str, list[float]]) -> DataFrame:
    """Vectors of the binned features with the label and ``w``, the number of customers alike in all of them.

    A tree treats customers with equal bins and label alike, so they share one weighted row: at most ``2 * BINS ** 3``
    rows remain, however many customers there are.
    """
    alike = _binned(train, edges).groupBy(*FEATURES, "label").agg(F.count("*").cast("double").alias("w"))
    # Not coalesced: one task would then group the customers of all partitions.
    return _vectors(alike.repartition(1).sortWithinPartitions(*FEATURES, "label")).select("features", "label", "w")


def _bin(feature: str, edges: list[float]) -> Column:
    """Number of the bin that a feature's value lies in."""
    above = F.filter(F.array(*map(F.lit, edges)).cast("array<double>"), lambda edge: edge < F.col(feature))
    return F.size(above)


def fit_logistic(train: DataFrame) -> ChurnModel:
    """Logistic regression on features standardised with training means and population deviations."""
    aggs = []
    for c in FEATURES:
        aggs += [F.avg(c).alias(f"{c}_m"), F.stddev_pop(c).alias(f"{c}_s")]
    row = train.agg(*aggs).first()
    scaling = {c: (row[f"{c}_m"] or 0.0, row[f"{c}_s"] or 0.0) for c in FEATURES}
    holder = ChurnModel("logistic", None, [], scaling)
    model = LogisticRegression(maxIter=100, standardization=False).fit(holder._prepare(train))
    holder._scorer = _spark_model_scorer(model)
    holder.importances = _normalised([abs(float(c)) for c in model.coefficients])
    return holder


def fit_forest(train: DataFrame, trees: int = 100) -> ChurnModel:
    model = RandomForestClassifier(numTrees=trees, seed=SEED).fit(_vectors(train))
    return ChurnModel("forest", _spark_model_scorer(model), _normalised(list(model.featureImportances.toArray())))


def fit_boosted(train: DataFrame, trees: int = 100, step: float = 0.1) -> ChurnModel:
    """Gradient-boosted trees on binned features; customers alike in all bins share one weighted row."""
    edges = _bin_edges(train)
    data = _alike(train, edges).persist()
    model = GBTClassifier(maxIter=trees, stepSize=step, seed=SEED, weightCol="w", maxBins=BINS).fit(data)
    data.unpersist()
    return _boosted(model, edges)


def _boosted(model: GBTClassificationModel, edges: dict[str, list[float]] | None) -> ChurnModel:
    importances = _normalised(list(model.featureImportances.toArray()))
    return ChurnModel("boosted", _spark_model_scorer(model), importances, fitted=model, edges=edges)


STORED_MODEL_TABLE = "churn_model"


def publish_model(wh: Warehouse, model: ChurnModel, cutoff: dt.date, auc: float) -> None:
    """Store a fitted boosted-tree model with its cutoff, test score and the bins of its features.

    Each model gets a folder of its own; the small table that names the current
    one is replaced last, so readers find either the old model or the new.
    """
    path = wh.path(f"churn_models/{unique_suffix()}")
    model.fitted.write().save(path)
    row = [(path, cutoff, float(auc), model.edges)]
    schema = "path string, cutoff date, auc double, edges map<string, array<double>>"
    wh.overwrite(wh.spark.createDataFrame(row, schema), STORED_MODEL_TABLE)


def published_model(wh: Warehouse) -> tuple[ChurnModel, dt.date, float]:
    """The stored model, its cutoff and its test score."""
    row = wh.read(STORED_MODEL_TABLE).first()
    # Models stored before features were binned have no edges.
    edges = row["edges"] if "edges" in row else None
    return _boosted(GBTClassificationModel.load(row["path"]), edges), row["cutoff"], row["auc"]


def fit_adaboost(train: DataFrame, rounds: int = 50, checkpoint_every: int = 10) -> ChurnModel:
    """Discrete AdaBoost over depth-1 trees.

    Each round fits a stump to the current weights, measures its weighted error
    in one aggregate, and raises the weights of the rows it misclassified.  The
    score is the alpha-weighted vote of the stumps (each voting -1 or +1), and
    the probability is its logistic transform.

    Features count by bin, and customers alike in all bins share one weighted
    row.  A stump looks at one feature, so all votes together are one
    number per feature and bin.  The reweighted table is cached each round and
    written to the checkpoint folder every ``checkpoint_every`` rounds.
    """
    edges = _bin_edges(train)
    data = _alike(train, edges).persist()
    previous = None
    votes = {c: [0.0] * (len(edges[c]) + 1) for c in FEATURES}
    weights = [0.0] * len(FEATURES)

    def add(stump: Model, alpha: float) -> None:
        importances = stump.featureImportances.toArray()
        feature = int(importances.argmax())
        for place in range(len(votes[FEATURES[feature]])):
            at = Vectors.dense([float(place) if i == feature else 0.0 for i in range(len(FEATURES))])
            votes[FEATURES[feature]][place] += alpha * (2 * stump.predict(at) - 1)
        for i, v in enumerate(importances):
            weights[i] += alpha * float(v)

    for r in range(rounds):
        stump = DecisionTreeClassifier(maxDepth=1, maxBins=BINS, weightCol="w", seed=SEED).fit(data)
        # The fit has materialised this round's weights; the older table can go.
        if previous is not None:
            previous.unpersist()
            previous = None
        pred = stump.transform(data).withColumn("_miss", (F.col("prediction") != F.col("label")).cast("double"))
        row = pred.agg(F.sum("w").alias("total"), F.sum(F.col("w") * F.col("_miss")).alias("wrong")).first()
        err = (row["wrong"] or 0.0) / row["total"] if row["total"] else 0.5
        if err >= 0.5:
            if r == 0:
                add(stump, 1.0)
            break
        err = max(err, 1e-10)
        alpha = 0.5 * math.log((1 - err) / err)
        add(stump, alpha)
        if err <= 1e-10:
            break
        factor = F.exp(F.lit(alpha) * (2 * F.col("_miss") - 1))
        nxt = pred.select("features", "label", (F.col("w") * factor / F.lit(row["total"])).alias("w"))
        previous, data = data, (reliable_checkpoint(nxt) if (r + 1) % checkpoint_every == 0 else nxt.persist())
    if previous is not None:
        previous.unpersist()
    data.unpersist()

    def score(vectors: DataFrame) -> DataFrame:
        vote = sum(F.get(F.array(*map(F.lit, votes[c])), _bin(c, edges[c])) for c in FEATURES)
        return vectors.withColumn("probability", 1 / (1 + F.exp(-2 * vote)))

    return ChurnModel("adaboost", score, _normalised(weights))


FITTERS = {"logistic": fit_logistic, "forest": fit_forest, "adaboost": fit_adaboost, "boosted": fit_boosted}


def fit_model(name: str, train: DataFrame) -> ChurnModel:
    return FITTERS[name](train)


def test_predictions(model: ChurnModel, test: DataFrame) -> DataFrame:
    """customer_id, churned and probability of the test customers."""
    scored = model.probability(test)
    return scored.select(
        "customer_id", F.col("label").cast("int").alias("churned"), F.col("probability").cast("double")
    )


def feature_importance(spark: SparkSession, models: list[ChurnModel]) -> DataFrame:
    """One row per model and feature with its normalised importance."""
    rows = [(m.name, f, float(v)) for m in models for f, v in zip(FEATURES, m.importances)]
    return spark.createDataFrame(rows, "model string, feature string, importance double")


def area_under_roc(scored: DataFrame) -> float:
    """Exact area under the ROC curve of ``probability`` against ``churned``; tied scores count half."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(scored.select(F.col("probability"), F.col("churned").cast("double").alias("label"))))


def classifier_metrics(predictions: DataFrame, aucs: dict[str, float]) -> DataFrame:
    """Confusion counts at probability >= 0.5, precision, recall, F1 and AUC per model."""
    predicted = F.col("probability") >= 0.5
    actual = F.col("churned") == 1
    counts = predictions.groupBy("model").agg(
        F.count_if(predicted & actual).alias("tp"),
        F.count_if(predicted & ~actual).alias("fp"),
        F.count_if(~predicted & ~actual).alias("tn"),
        F.count_if(~predicted & actual).alias("fn"),
    )
    precision = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
    recall = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    out = counts.withColumns({"precision": precision, "recall": recall})
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    auc_map = F.create_map(*[x for name, v in aucs.items() for x in (F.lit(name), F.lit(float(v)))])
    return out.withColumns({"f1": f1, "auc": auc_map[F.col("model")]}).select(
        "model",
        *[F.col(c).cast("bigint") for c in ("tp", "fp", "tn", "fn")],
        "precision",
        "recall",
        "f1",
        "auc",
    )


def compare_models(metrics: DataFrame) -> DataFrame:
    """Models ranked by AUC (ties by name); ``is_best`` marks rank 1.

    The input has one row per model, so the ranking window is tiny.
    """
    rank = F.row_number().over(Window.orderBy(F.col("auc").desc_nulls_last(), "model"))
    return metrics.select("model", "auc", "f1", rank.cast("int").alias("rank")).withColumn(
        "is_best", F.col("rank") == 1
    )
