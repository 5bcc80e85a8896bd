"""Model jobs: train, tune and apply default models saved under a model root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.operators import modeling as ML
from ledgerlens.operators.service import roc_auc
from ledgerlens.plans.features import build_training_set
from ledgerlens.session import work_path
from ledgerlens.sources import tables
from ledgerlens.sources.sinks import write_and_reload


def train_model_to(spark: SparkSession, data_dir: str, model_root: str, version: str,
                   seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Train on the training set from ``data_dir`` and save under ``model_root/version``."""
    return ML.train(build_training_set(spark, data_dir), model_root, version, seed, test_share)


def train_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_model_to(spark, data_dir, work_path(spark, "models", fresh=True), "v1")


def tune_model_to(spark: SparkSession, data_dir: str, model_root: str, version: str,
                  candidates: list[dict] | None = None, seed: int = 42) -> DataFrame:
    return ML.tune(build_training_set(spark, data_dir), model_root, version, candidates, seed=seed)


def tune_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return tune_model_to(spark, data_dir, work_path(spark, "models", fresh=True), "tuned")


def score_with_model(spark: SparkSession, data_dir: str, model_root: str, version: str,
                     output_path: str) -> DataFrame:
    """Score current customer features with a saved model and write the scores."""
    model = ML.load(spark, model_root, version)
    features = feat.training_features(tables.read_bank_txns(spark, data_dir))
    return write_and_reload(spark, ML.score_features(model, features), output_path)


def retrain_and_promote(spark: SparkSession, data_dir: str, model_root: str, version: str) -> DataFrame:
    """Train ``version`` and make it active if it ranks defaults better than the active model.

    Both are compared on the customers that the active model's own split held out; the
    new model is trained with the same split, so neither has seen them. Returns a row for
    candidate and current: held-out rows, area under the ROC curve, and which is active.
    Earlier versions stay as they are; ``ML.activate`` goes back to one. A model that
    learned from all customers, as tuned ones do, cannot be compared and is an error.
    """
    current = ML.active_version(spark, model_root)
    known = ML.read_metadata(spark, model_root, current)
    if "seed" not in known or "test_share" not in known:
        raise ValueError(f"model {current} held out no customers to compare with; activate a trained version first")
    training = build_training_set(spark, data_dir)
    ML.train(training, model_root, version, known["seed"], known["test_share"])
    rows = ML.cast_features(ML.labelled_rows(training), known["features"])
    held_out = ML.split_by_customer(rows, known["test_share"], known["seed"])[1]
    scored = None
    for name, saved in (("candidate", version), ("current", current)):
        found = ML.load(spark, model_root, saved).transform(held_out)
        found = found.select(F.lit(name).alias("model"), "label", ML.positive_probability(found).alias("probability"))
        scored = found if scored is None else scored.unionByName(found)
    scored = write_and_reload(spark, scored, work_path(spark, "held_out_scores", fresh=True))
    n_test = scored.filter("model = 'candidate'").count()
    area = {r.model: r.auc for r in roc_auc(scored, ["model"]).collect()}  # two rows
    better = area.get("candidate") is not None and area["candidate"] > area["current"]
    if better:
        ML.activate(spark, model_root, version)
    return spark.createDataFrame([("candidate", n_test, area.get("candidate"), better),
                                  ("current", n_test, area.get("current"), not better)],
                                 "model string, n_test bigint, auc double, active boolean")
