"""Profiling and exploration jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import profile as prof
from ledgerlens.plans.features import TRAINING_SET_SQL, build_training_set, training_rows
from ledgerlens.sources import tables


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored schemas: columns as the files have them, not as the readers declare them."""
    stored = {"transactions": "bank_txns", "labels": "credit_labels"}
    return prof.table_overview({name: spark.read.parquet(tables.table_path(data_dir, table))
                                for name, table in stored.items()})


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5,
                 order_by: list[str] | None = None) -> DataFrame:
    return prof.preview(tables.read_bank_txns(spark, data_dir), n, order_by)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.describe_columns(tables.read_bank_txns(spark, data_dir), numeric=["amount"],
                                 text=["transaction_id", "customer_id", "txn_type", "description"])


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.label_summary(tables.read_credit_labels(spark, data_dir))


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.transaction_summary(tables.read_bank_txns(spark, data_dir))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.date_range(tables.read_bank_txns(spark, data_dir))


def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.amount_stats(tables.read_bank_txns(spark, data_dir))


def transactions_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.transactions_per_customer(tables.read_bank_txns(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.class_distribution(training_rows(spark, data_dir))


def credit_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.credit_box_stats(build_training_set(spark, data_dir))


def approx_credit_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.approx_credit_box_stats(build_training_set(spark, data_dir))


def rent_rate_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.rate_by_class(training_rows(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.approx_amount_quantiles(tables.read_bank_txns(spark, data_dir))


# Reference SQL (DuckDB, views named after the tables) for the profiles.
DESCRIBE_COLUMNS_SQL = r"""
WITH num AS (
  SELECT 'amount' AS column_name, count(amount) AS count,
    sum(amount)::DOUBLE / nullif(count(amount), 0) AS mean, stddev_samp(amount::DOUBLE) AS std,
    min(amount)::DOUBLE AS min, quantile_cont(amount::DOUBLE, 0.25) AS p25,
    quantile_cont(amount::DOUBLE, 0.5) AS p50, quantile_cont(amount::DOUBLE, 0.75) AS p75,
    max(amount)::DOUBLE AS max, NULL::BIGINT AS n_unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq
  FROM bank_txns),
long AS (
  SELECT 'transaction_id' AS column_name, transaction_id AS value FROM bank_txns
  UNION ALL SELECT 'customer_id', customer_id FROM bank_txns
  UNION ALL SELECT 'txn_type', txn_type FROM bank_txns
  UNION ALL SELECT 'description', description FROM bank_txns),
freq AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS rk FROM freq),
txt AS (
  SELECT column_name, sum(n)::BIGINT AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min,
    NULL::DOUBLE AS p25, NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max,
    count(*)::BIGINT AS n_unique, max(CASE WHEN rk = 1 THEN value END) AS top,
    max(CASE WHEN rk = 1 THEN n END)::BIGINT AS freq
  FROM ranked GROUP BY column_name)
SELECT * FROM num UNION ALL SELECT * FROM txt
"""

AMOUNT_STATS_SQL = """
SELECT min(amount)::DOUBLE AS min, max(amount)::DOUBLE AS max,
  sum(amount)::DOUBLE / nullif(count(amount), 0) AS mean,
  quantile_cont(amount::DOUBLE, 0.5) AS median, stddev_samp(amount::DOUBLE) AS std
FROM bank_txns
"""

TRANSACTIONS_PER_CUSTOMER_SQL = """
SELECT count(*)::BIGINT AS n_customers, min(c)::BIGINT AS min, max(c)::BIGINT AS max,
  avg(c)::DOUBLE AS mean, quantile_cont(c::DOUBLE, 0.5) AS median
FROM (SELECT count(*) AS c FROM bank_txns WHERE customer_id IS NOT NULL GROUP BY customer_id)
"""

TRANSACTION_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE txn_type = 'credit')::BIGINT AS n_credit,
  coalesce(sum(amount) FILTER (WHERE txn_type = 'credit'), 0)::DECIMAL(38,2) AS sum_credit,
  count(*) FILTER (WHERE txn_type = 'debit')::BIGINT AS n_debit,
  coalesce(sum(amount) FILTER (WHERE txn_type = 'debit'), 0)::DECIMAL(38,2) AS sum_debit,
  coalesce(sum(amount), 0)::DECIMAL(38,2) AS net_amount
FROM bank_txns
"""

LABEL_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS n_rows, coalesce(sum(defaulted_within_90d), 0)::BIGINT AS n_defaults,
  count(*) FILTER (WHERE defaulted_within_90d = 0)::BIGINT AS n_zeros,
  avg(defaulted_within_90d)::DOUBLE AS default_rate
FROM credit_labels
"""

DATE_RANGE_SQL = """
SELECT min(txn_timestamp) AS earliest, max(txn_timestamp) AS latest,
  date_sub('day', min(txn_timestamp), max(txn_timestamp))::BIGINT AS span_days
FROM bank_txns
"""


def training_sql_view(select: str) -> str:
    """Wrap a query over the training rows ``t`` around the training-set SQL."""
    return f"WITH t AS ({TRAINING_SET_SQL}) {select}"


CREDIT_BOX_STATS_SQL = training_sql_view("""
, q AS (
  SELECT defaulted_within_90d, count(*)::BIGINT AS n,
    quantile_cont(total_credit, 0.25) AS q1, quantile_cont(total_credit, 0.5) AS median,
    quantile_cont(total_credit, 0.75) AS q3
  FROM t WHERE defaulted_within_90d IS NOT NULL GROUP BY 1),
w AS (
  SELECT q.*, min(t.total_credit) FILTER (WHERE t.total_credit >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
    max(t.total_credit) FILTER (WHERE t.total_credit <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
  FROM q JOIN t USING (defaulted_within_90d) GROUP BY ALL)
SELECT w.*, (SELECT count(*) FROM t WHERE t.defaulted_within_90d = w.defaulted_within_90d
  AND (t.total_credit < lower_whisker OR t.total_credit > upper_whisker))::BIGINT AS n_outliers
FROM w
""")

RENT_RATE_BY_CLASS_SQL = training_sql_view("""
, g AS (SELECT defaulted_within_90d, count(*)::BIGINT AS n, avg(flag_rent_mortgage)::DOUBLE AS rate
       FROM t WHERE defaulted_within_90d IS NOT NULL GROUP BY 1)
SELECT defaulted_within_90d, n, rate,
  (rate + pow(1.959964, 2) / (2 * n)) / (1 + pow(1.959964, 2) / n)
    - 1.959964 * sqrt(rate * (1 - rate) / n + pow(1.959964, 2) / (4 * n * n)) / (1 + pow(1.959964, 2) / n) AS ci_low,
  (rate + pow(1.959964, 2) / (2 * n)) / (1 + pow(1.959964, 2) / n)
    + 1.959964 * sqrt(rate * (1 - rate) / n + pow(1.959964, 2) / (4 * n * n)) / (1 + pow(1.959964, 2) / n) AS ci_high
FROM g
""")

CLASS_DISTRIBUTION_SQL = training_sql_view("""
SELECT defaulted_within_90d, count(*)::BIGINT AS n FROM t
WHERE defaulted_within_90d IS NOT NULL GROUP BY 1
""")
