"""The daily monitoring job."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import alerts as AL
from ledgerlens.session import work_path
from ledgerlens.sources import tables


def raise_alerts_to(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Check every limit and add new alerts to the table at ``output_path``; returns the current alerts.

    The table only grows, and ``raised_at`` tells the run. An alert that is there already
    with the same value is not added again, so the job can be repeated at any time; one
    whose value has changed since (a day that went on filling up) gets a new row.
    """
    raw = spark.read.parquet(tables.table_path(data_dir, "txn_landing"))
    found = (AL.service_alerts(tables.read_request_log(spark, data_dir))
             .unionByName(AL.data_alerts(tables.read_bank_txns(spark, data_dir)))
             .unionByName(AL.landing_alerts(tables.as_text(raw, raw.columns))))
    try:
        found = found.subtract(AL.current_alerts(spark.read.parquet(output_path)))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    found.withColumn("raised_at", F.lit(now.isoformat()).cast("timestamp_ntz")).write.mode("append").parquet(output_path)
    return AL.current_alerts(spark.read.parquet(output_path))


def raise_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return raise_alerts_to(spark, data_dir, work_path(spark, "alerts", fresh=True))
