"""Alerts: every breached limit of the scoring service, the posted transactions and newly landed lines.

All sources give the same columns: source, alert, column_name, period_start, value, threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators import quality as Q
from ledgerlens.operators.monitoring import input_completeness
from ledgerlens.operators.service import service_levels

ALERT_KEY = ["source", "alert", "column_name", "period_start"]


def _breaches(periods: DataFrame, source: str, start: str, limits: list[tuple[str, str, str, float]]) -> DataFrame:
    """A row for each period and each (alert, flag column, value column, threshold) whose flag is set."""
    checks = F.array(*[F.struct(F.col(flag).alias("raised"), F.lit(alert).alias("alert"),
                                F.col(value).cast("double").alias("value"), F.lit(threshold).alias("threshold"))
                       for alert, flag, value, threshold in limits])
    found = periods.select(F.col(start).cast("timestamp_ntz").alias("period_start"),
                           F.inline(F.filter(checks, lambda c: c.raised)))
    return found.select(F.lit(source).alias("source"), "alert", F.lit(None).cast("string").alias("column_name"),
                        "period_start", "value", "threshold")


def service_alerts(log: DataFrame, latency_ms: float = 100.0, error_rate: float = 0.01) -> DataFrame:
    """Hours whose 95th latency percentile or share of failed requests is above its limit."""
    levels = service_levels(log, latency_alert_ms=latency_ms, error_alert_rate=error_rate)
    return _breaches(levels, "service", "window_start", [
        ("latency_p95", "alert_latency", "p95_ms", latency_ms), ("error_rate", "alert_errors", "rate_failed", error_rate)])


def data_alerts(tx: DataFrame, missing_rate: float = 0.2, volume_change: float = 0.5) -> DataFrame:
    """Load days with too many missing values, or far more or fewer rows than the day before."""
    days = input_completeness(tx, missing_alert=missing_rate, volume_alert=volume_change)
    return _breaches(days, "data", "day", [
        ("missing_rate", "alert_missing", "missing_rate", missing_rate),
        ("volume_change", "alert_volume", "volume_change", volume_change)])


def landing_alerts(landing: DataFrame) -> DataFrame:
    """Departures of landed lines from the expected schema, and lines with impossible dates."""
    dates = (Q.out_of_range_dates(landing).groupBy("issue").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("column_name", F.lit("txn_timestamp")))
    found = Q.schema_violations(landing).unionByName(dates)
    return found.select(F.lit("landing").alias("source"), F.col("issue").alias("alert"), "column_name",
                        F.lit(None).cast("timestamp_ntz").alias("period_start"),
                        F.col("n").cast("double").alias("value"), F.lit(0.0).alias("threshold"))


def current_alerts(history: DataFrame) -> DataFrame:
    """Of an alert table that grew over many runs, the latest state of each alert."""
    latest = F.max_by(F.struct("value", "threshold"), "raised_at").alias("_latest")
    return history.groupBy(*ALERT_KEY).agg(latest).select(*ALERT_KEY, "_latest.*")
