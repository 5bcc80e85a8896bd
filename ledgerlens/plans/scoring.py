"""Scoring jobs: validate payloads, build model inputs, apply a logistic model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import feature_prep as FP
from ledgerlens.operators import features as feat
from ledgerlens.operators import modeling as ML
from ledgerlens.operators import scoring as SC
from ledgerlens.operators.scoring import LogisticModel
from ledgerlens.session import checkpoint_root, work_path
from ledgerlens.sources import tables
from ledgerlens.sources.schemas import MODEL_INPUTS
from ledgerlens.sources.sinks import write_and_reload


def validate_score_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.validate_payloads(tables.read_score_requests(spark, data_dir)).select(
        "request_id", "valid", *MODEL_INPUTS)


def model_input_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.model_input_features(tables.read_bank_txns(spark, data_dir))


def validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated requests stored once in the checkpoint folder.

    Later steps filter and join on ``valid``; reading a stored table keeps the
    optimizer from copying the whole validation into those steps.
    """
    checkpoint_root(spark)
    return SC.validate_payloads(tables.read_score_requests(spark, data_dir)).checkpoint(
        eager=True)


def payload_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    built = SC.model_input_features(tables.read_bank_txns(spark, data_dir))
    return SC.payload_feature_skew(validated_requests(spark, data_dir), built)


def score_payloads(spark: SparkSession, data_dir: str,
                   model: LogisticModel | None = None) -> DataFrame:
    """Score the valid requests with ``model``; without a model this is an error."""
    model = SC.require_model(model)
    return SC.score_valid(validated_requests(spark, data_dir), model).select(
        "request_id", "customer_id", "probability", "prediction")


def score_customers_batch(spark: SparkSession, data_dir: str, output_path: str,
                          model: LogisticModel | None = None) -> DataFrame:
    """Score every customer from transactions and write the scores to ``output_path``."""
    model = SC.require_model(model)
    scores = SC.score_customers(tables.read_bank_txns(spark, data_dir), model)
    return write_and_reload(spark, scores, output_path)


def explain_customer_scores(spark: SparkSession, data_dir: str, model: LogisticModel | None = None) -> DataFrame:
    """The reasons behind every customer's score, built from the posted transactions."""
    model = SC.require_model(model)
    inputs = write_and_reload(spark, SC.model_input_features(tables.read_bank_txns(spark, data_dir)),
                              work_path(spark, "explained_inputs", fresh=True))
    return SC.explain_scores(inputs, model)


def customer_risk_report(spark: SparkSession, data_dir: str, output_path: str, model: LogisticModel | None = None,
                         model_root: str | None = None, version: str | None = None) -> DataFrame:
    """Each customer's score, risk bands, recent salary and missing ratios, written to ``output_path``.

    The score is that of the supplied ``model``, or else of the saved ``version`` below
    ``model_root``. Nothing is imputed: a band is null where its ratio is missing.
    """
    if model is None and (model_root is None or version is None):
        raise ValueError("the report needs supplied weights or a saved model")
    saved = ML.load(spark, model_root, version) if model is None else None
    tx = tables.read_bank_txns(spark, data_dir)
    features = write_and_reload(spark, feat.training_features(tx), work_path(spark, "report_features", fresh=True))
    scores = SC.score_customers(tx, model) if saved is None else ML.score_features(saved, features)
    bands = FP.risk_bands(features, *[F.col(c).isNull().cast("int").alias(f"{c}_missing") for c in FP.RATIO_FEATURES])
    return write_and_reload(spark, scores.join(bands, "customer_id"), output_path)


# Reference SQL (DuckDB) for the model inputs built from transactions.
MODEL_INPUT_FEATURES_SQL = r"""
WITH r AS (
  SELECT customer_id, transaction_id, amount,
    trim(regexp_replace(lower(coalesce(description, '')), '[^a-z]+', ' ', 'g')) AS c
  FROM bank_txns WHERE customer_id IS NOT NULL)
SELECT customer_id, count(transaction_id)::DOUBLE AS txn_count,
  coalesce(sum(amount) FILTER (WHERE amount < 0), 0)::DOUBLE AS total_debit,
  coalesce(sum(amount) FILTER (WHERE amount > 0), 0)::DOUBLE AS total_credit,
  CASE WHEN count(amount) > 0 THEN sum(amount)::DOUBLE / count(amount) END AS avg_amount,
  max(CASE WHEN regexp_matches(c, '(^| )rent( |$)') THEN 1 ELSE 0 END)::INT AS kw_rent,
  max(CASE WHEN regexp_matches(c, '(^| )netflix( |$)') THEN 1 ELSE 0 END)::INT AS kw_netflix,
  max(CASE WHEN regexp_matches(c, '(^| )tesco( |$)') THEN 1 ELSE 0 END)::INT AS kw_tesco,
  max(CASE WHEN regexp_matches(c, '(^| )payroll( |$)') THEN 1 ELSE 0 END)::INT AS kw_payroll,
  max(CASE WHEN regexp_matches(c, '(^| )bonus( |$)') THEN 1 ELSE 0 END)::INT AS kw_bonus
FROM r GROUP BY customer_id
"""
