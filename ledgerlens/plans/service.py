"""Jobs over the scoring service's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import served_models as SM
from ledgerlens.operators import service as SV
from ledgerlens.session import work_path
from ledgerlens.sources import tables
from ledgerlens.sources.sinks import write_and_reload


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return SV.classify_responses(tables.read_request_log(spark, data_dir))


def throughput_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return SV.throughput_stats(tables.read_request_log(spark, data_dir))


def latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return SV.latency_stats(tables.read_request_log(spark, data_dir))


def load_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return SV.load_test_report(tables.read_request_log(spark, data_dir))


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return SV.error_summary(tables.read_request_log(spark, data_dir))


def monitor_service_levels(spark: SparkSession, data_dir: str,
                           period_seconds: int = 3600) -> DataFrame:
    return SV.service_levels(tables.read_request_log(spark, data_dir), period_seconds)


def prediction_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    return SV.prediction_drift_psi(tables.read_request_log(spark, data_dir))


def evaluate_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return SV.evaluate_model_versions(tables.read_request_log(spark, data_dir),
                                      tables.read_score_requests(spark, data_dir),
                                      tables.read_credit_labels(spark, data_dir))


def served_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return SV.served_score_calibration(tables.read_request_log(spark, data_dir),
                                       tables.read_score_requests(spark, data_dir),
                                       tables.read_credit_labels(spark, data_dir))


def compare_served_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one served model version is better than another, or the difference may be chance."""
    return SM.compare_model_versions(tables.read_request_log(spark, data_dir),
                                     tables.read_score_requests(spark, data_dir),
                                     tables.read_credit_labels(spark, data_dir))


def recalibrate_to(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Learn a correction for each model version, save it at ``output_path`` and apply it to all served scores."""
    log = tables.read_request_log(spark, data_dir)
    scores = SM.labelled_scores(log, tables.read_score_requests(spark, data_dir), tables.read_credit_labels(spark, data_dir))
    corrections = write_and_reload(spark, SM.fit_corrections(scores.filter("probability BETWEEN 0 AND 1")), output_path)
    return SM.apply_corrections(SM.served_probabilities(log), corrections)


def recalibrate_served_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return recalibrate_to(spark, data_dir, work_path(spark, "corrections", fresh=True))


# Reference SQL (DuckDB) for the strict and lenient response rules. JSON types
# come from DuckDB's json_type; the checks run in the same order.
CLASSIFIED_LOG_SQL = r"""
WITH j AS (
  SELECT *,
    CASE WHEN json_valid(body) THEN json_type(body::JSON) END AS body_type,
    CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT'
         THEN json_type(body::JSON, '$.prediction') END AS pred_type,
    CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT'
         THEN TRY_CAST(json_extract(body::JSON, '$.prediction') AS DOUBLE) END AS pred
  FROM request_log)
SELECT *, CASE
    WHEN status IS NULL THEN 'transport'
    WHEN status <> 200 THEN 'status'
    WHEN body_type IS NULL OR body_type <> 'OBJECT' THEN 'json'
    WHEN pred_type IS NULL THEN 'missing'
    WHEN pred_type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'type'
    WHEN pred NOT IN (0, 1) THEN 'value' END AS reason
FROM j
"""

CLASSIFY_RESPONSES_SQL = f"""
SELECT request_id, started_at, reason IS NULL AS ok, reason, coalesce(status = 200, false) AS ok_lenient
FROM ({CLASSIFIED_LOG_SQL})
"""

ERROR_SUMMARY_SQL = f"""
WITH f AS (
  SELECT CASE WHEN status IS NULL THEN transport_error
              WHEN status <> 200 THEN 'HTTP ' || CAST(status AS VARCHAR)
              ELSE 'invalid response: ' || reason END AS err
  FROM ({CLASSIFIED_LOG_SQL}) WHERE reason IS NOT NULL)
SELECT trim(split_part(err, ':', 1)) AS error_kind, count(*)::BIGINT AS n FROM f GROUP BY 1
"""

MONITOR_SERVICE_LEVELS_SQL = r"""
SELECT time_bucket(INTERVAL 1 HOUR, started_at) AS window_start, count(*)::BIGINT AS requests,
  quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
  quantile_cont(latency_ms, 0.99) AS p99_ms, count(*) / 3600.0 AS per_s,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) / count(*)::DOUBLE AS rate_4xx,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*)::DOUBLE AS rate_5xx,
  count(*) FILTER (WHERE status IS NULL OR status BETWEEN 400 AND 599) / count(*)::DOUBLE AS rate_failed,
  coalesce(quantile_cont(latency_ms, 0.95) > 100, false) AS alert_latency,
  count(*) FILTER (WHERE status IS NULL OR status BETWEEN 400 AND 599) / count(*)::DOUBLE > 0.01 AS alert_errors
FROM request_log GROUP BY 1
"""

_LOG_TOTALS_SQL = f"""
WITH c AS ({CLASSIFIED_LOG_SQL}),
t AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE reason IS NULL) AS successful,
    coalesce((max(epoch_us(started_at) + coalesce(latency_ms, 0) * 1000)
              - min(epoch_us(started_at))) / 1e6, 0) AS duration_s
  FROM c),
l AS (
  SELECT count(*) AS n, avg(latency_ms) AS mean_ms, min(latency_ms) AS min_ms, max(latency_ms) AS max_ms,
    quantile_cont(latency_ms, 0.5) AS median_ms, stddev_samp(latency_ms) AS std_ms
  FROM c WHERE reason IS NULL AND latency_ms IS NOT NULL)
"""

THROUGHPUT_STATS_SQL = _LOG_TOTALS_SQL + """
SELECT total::BIGINT AS total, successful::BIGINT AS successful, (total - successful)::BIGINT AS failed,
  CASE WHEN total > 0 THEN 100.0 * successful / total ELSE 0.0 END AS success_pct,
  duration_s::DOUBLE AS duration_s,
  CASE WHEN duration_s > 0 THEN total / duration_s ELSE 0.0 END AS requests_per_s,
  CASE WHEN duration_s > 0 THEN successful / duration_s ELSE 0.0 END AS successful_per_s
FROM t
"""

LATENCY_STATS_SQL = _LOG_TOTALS_SQL + """
SELECT n::BIGINT AS n, coalesce(mean_ms, 0.0) AS mean_ms, coalesce(min_ms, 0.0) AS min_ms,
  coalesce(max_ms, 0.0) AS max_ms, coalesce(median_ms, 0.0) AS median_ms,
  CASE WHEN n >= 2 THEN std_ms END AS std_ms
FROM l
"""

LOAD_TEST_REPORT_SQL = _LOG_TOTALS_SQL + """
SELECT total::BIGINT AS total, successful::BIGINT AS successful, (total - successful)::BIGINT AS failed,
  CASE WHEN total > 0 THEN 100.0 * successful / total ELSE 0.0 END AS success_pct,
  duration_s::DOUBLE AS duration_s,
  CASE WHEN duration_s > 0 THEN total / duration_s ELSE 0.0 END AS requests_per_s,
  CASE WHEN duration_s > 0 THEN successful / duration_s ELSE 0.0 END AS successful_per_s,
  coalesce(mean_ms, 0.0) AS mean_ms, coalesce(min_ms, 0.0) AS min_ms, coalesce(max_ms, 0.0) AS max_ms,
  coalesce(median_ms, 0.0) AS median_ms, CASE WHEN n >= 2 THEN std_ms END AS std_ms
FROM t, l
"""

SERVED_SCORE_CALIBRATION_SQL = f"""
WITH s AS (
  SELECT request_id, model_version, date_trunc('month', started_at)::DATE AS month,
    CASE WHEN reason IS NULL AND json_type(body::JSON, '$.probability') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract(body::JSON, '$.probability') AS DOUBLE) END AS p
  FROM ({CLASSIFIED_LOG_SQL})),
b AS (
  SELECT model_version, month, least(floor(p * 10) + 1, 10)::INT AS band, p, defaulted_within_90d AS label
  FROM s JOIN score_requests USING (request_id) JOIN credit_labels USING (customer_id)
  WHERE p BETWEEN 0 AND 1 AND defaulted_within_90d IN (0, 1))
SELECT model_version, month, band, count(*)::BIGINT AS n, avg(p) AS mean_probability, avg(label) AS default_rate,
  avg(label) - avg(p) AS gap
FROM b GROUP BY ALL
"""
