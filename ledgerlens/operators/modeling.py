"""Training, tuning and applying default models with Spark MLlib.

Rows are split by customer with a seeded hash, so every row of a customer
falls on the same side and the split does not depend on partitioning.
Imputation and scaling are stages of the fitted pipeline, so they are fitted
on training rows only and travel with the saved model. A saved model version
is never replaced: saving a version that exists fails.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.schemas import FEATURE_COLUMNS, LABEL

IMPUTED = ["debit_to_credit_ratio", "income_stability_ratio", "avg_amount",
           "days_since_last_credit"]


def labelled_rows(training: DataFrame, label: str = LABEL) -> DataFrame:
    """Training rows whose label is 0 or 1, with a double ``label`` column."""
    return (training.filter(F.col(label).isin(0, 1))
            .withColumn("label", F.col(label).cast("double")))


def customer_bucket(seed: int, buckets: int) -> Column:
    """A stable pseudo-random bucket per customer."""
    return F.pmod(F.xxhash64(F.col("customer_id"), F.lit(seed)), F.lit(buckets)).cast("int")


def split_by_customer(rows: DataFrame, test_share: float, seed: int) -> tuple[DataFrame, DataFrame]:
    b = customer_bucket(seed, 10_000)
    cut = int(round(test_share * 10_000))
    return rows.filter(b >= cut), rows.filter(b < cut)


def feature_pipeline(features: list[str], classifier) -> Pipeline:
    """Impute nullable features by their training median, assemble, scale, classify."""
    present = [c for c in IMPUTED if c in features]
    filled = {c: f"_f_{c}" for c in present}
    inputs = [filled.get(c, c) for c in features]
    stages = []
    if present:
        stages.append(Imputer(strategy="median", inputCols=present,
                              outputCols=[filled[c] for c in present]))
    stages += [VectorAssembler(inputCols=inputs, outputCol="_raw", handleInvalid="keep"),
               StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
               classifier]
    return Pipeline(stages=stages)


def default_classifier(seed: int = 42, **params) -> RandomForestClassifier:
    """A random forest: on held-out customers it ranks defaults better than a
    linear model on these features, which are skewed and interact."""
    settings = {"numTrees": 200, "maxDepth": 5, **params}
    return RandomForestClassifier(featuresCol="features", labelCol="label", seed=seed,
                                  **settings)


def cast_features(df: DataFrame, features: list[str]) -> DataFrame:
    return df.select(*[c for c in df.columns if c not in features],
                     *[F.col(c).cast("double").alias(c) for c in features])


def positive_probability(scored: DataFrame) -> Column:
    return vector_to_array(F.col("probability"))[1]


def auc(scored: DataFrame) -> float | None:
    """Area under the ROC curve of ``probability`` against ``label`` (MLlib)."""
    counts = scored.agg(F.count_if(F.col("label") == 1).alias("p"),
                        F.count_if(F.col("label") == 0).alias("n")).first()
    if not counts.p or not counts.n:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                       metricName="areaUnderROC")
    return ev.evaluate(scored)


def train(training: DataFrame, model_path: str, version: str, seed: int = 42,
          test_share: float = 0.2, features: list[str] | None = None,
          classifier=None) -> DataFrame:
    """Fit on the training share, save the model with its metadata, and return
    the test rows with their probability of default."""
    features = features or FEATURE_COLUMNS
    rows = cast_features(labelled_rows(training), features)
    train_rows, test_rows = split_by_customer(rows, test_share, seed)
    model = feature_pipeline(features, classifier or default_classifier(seed)).fit(train_rows)
    scored = model.transform(test_rows)
    test_auc = auc(scored)
    model.write().save(f"{model_path}/{version}/model")
    spark = training.sparkSession
    meta = {"version": version, "trained_at": dt.datetime.now(dt.timezone.utc).isoformat(),
            "features": features, "seed": seed, "test_share": test_share,
            "test_auc": test_auc, "test_rows": scored.count()}
    spark.createDataFrame([(json.dumps(meta),)], "metadata string").write \
        .text(f"{model_path}/{version}/metadata")
    return scored.select("customer_id", F.col(LABEL).cast("int").alias(LABEL),
                         positive_probability(scored).alias("probability"))


def load(spark: SparkSession, model_path: str, version: str) -> PipelineModel:
    """Load a saved model; a missing model is an error."""
    return PipelineModel.load(f"{model_path}/{version}/model")


def read_metadata(spark: SparkSession, model_path: str, version: str) -> dict:
    return json.loads(spark.read.text(f"{model_path}/{version}/metadata").first().value)


def activate(spark: SparkSession, model_path: str, version: str) -> None:
    """Records a saved version as the active one; with an earlier version, this rolls back."""
    read_metadata(spark, model_path, version)  # fails when there is no such version
    spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc))], "version string, since timestamp") \
        .write.mode("append").parquet(f"{model_path}/_active")


def active_version(spark: SparkSession, model_path: str) -> str:
    """The version activated last."""
    try:
        return spark.read.parquet(f"{model_path}/_active").agg(F.max_by("version", "since")).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        raise LookupError(f"no model below {model_path} is active") from e


def score_features(model: PipelineModel, features_df: DataFrame,
                   features: list[str] | None = None, threshold: float = 0.5) -> DataFrame:
    """Probability of default per customer and the class at ``threshold`` (inclusive)."""
    features = features or FEATURE_COLUMNS
    scored = model.transform(cast_features(features_df, features))
    p = positive_probability(scored)
    return scored.select("customer_id", p.alias("probability"),
                         F.when(p >= threshold, 1).otherwise(0).alias("prediction"))


DEFAULT_CANDIDATES = [{"maxDepth": 3, "numTrees": 100}, {"maxDepth": 5, "numTrees": 100},
                      {"maxDepth": 8, "numTrees": 100}]


def candidate_text(settings: dict) -> str:
    return "random forest, " + ", ".join(f"{k}={v}" for k, v in sorted(settings.items()))


def tune(training: DataFrame, model_path: str, version: str,
         candidates: list[dict] | None = None, folds: int = 3, seed: int = 42,
         features: list[str] | None = None) -> DataFrame:
    """Cross-validate candidate forest settings with folds split by customer,
    refit the best on all training rows and save it; one row per candidate."""
    features = features or FEATURE_COLUMNS
    candidates = candidates or DEFAULT_CANDIDATES
    rows = cast_features(labelled_rows(training), features).withColumn(
        "fold", customer_bucket(seed + 1, folds))
    rf = default_classifier(seed)
    pipeline = feature_pipeline(features, rf)
    grid = []
    for settings in candidates:
        grid.append({getattr(rf, k): v for k, v in settings.items()})
    ev = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                       metricName="areaUnderROC")
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=ev,
                        numFolds=folds, foldCol="fold", seed=seed)
    fitted = cv.fit(rows)
    fitted.bestModel.write().save(f"{model_path}/{version}/model")
    scores = list(fitted.avgMetrics)
    best = max(range(len(scores)), key=lambda i: scores[i])
    spark = training.sparkSession
    meta = {"version": version, "trained_at": dt.datetime.now(dt.timezone.utc).isoformat(),
            "features": features, "cv_auc": scores[best],
            "chosen": candidate_text(candidates[best])}
    spark.createDataFrame([(json.dumps(meta),)], "metadata string").write \
        .text(f"{model_path}/{version}/metadata")
    return spark.createDataFrame(
        [(candidate_text(c), float(s), i == best) for i, (c, s) in enumerate(zip(candidates, scores))],
        "candidate string, mean_auc double, chosen boolean")
