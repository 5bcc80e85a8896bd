"""Streaming jobs run to completion over the tables in ``data_dir``.

Each reads its table as a file stream, processes everything available and
stops; state and output live under a fresh folder of the checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.scoring import LogisticModel
from ledgerlens.session import work_path
from ledgerlens.sources import tables
from ledgerlens.streaming import jobs


def stream_ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.ingest_landing(spark, tables.table_path(data_dir, "txn_landing"),
                               work_path(spark, "stream_ingest", fresh=True))


def incremental_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.incremental_features(spark, tables.table_path(data_dir, "bank_txns"),
                                     work_path(spark, "incremental_features", fresh=True))


def approx_latency_percentiles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.latency_windows(spark, tables.table_path(data_dir, "request_log"),
                                work_path(spark, "latency_windows", fresh=True))


def score_request_stream(spark: SparkSession, data_dir: str,
                         model: LogisticModel | None = None) -> DataFrame:
    """Score requests as a stream with ``model``; without a model this is an error."""
    return jobs.score_requests(spark, tables.table_path(data_dir, "score_requests"),
                               work_path(spark, "request_scores", fresh=True), model)


def service_levels_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.service_levels_stream(spark, tables.table_path(data_dir, "request_log"),
                                      work_path(spark, "service_levels", fresh=True))
