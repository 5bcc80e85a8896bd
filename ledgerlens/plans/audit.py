"""Audit jobs over landed transaction lines and credit labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import quality as Q
from ledgerlens.session import work_path
from ledgerlens.sources import tables
from ledgerlens.sources.schemas import CREDIT_LABELS, TXN_LANDING
from ledgerlens.sources.sinks import write_and_reload


def parse_landed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.parse_landed(tables.read_txn_landing(spark, data_dir))


def read_credit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every label row, typed, with ``is_valid`` (a customer and a label of 0 or 1)."""
    labels = tables.read_credit_labels(spark, data_dir)
    return labels.select(
        "customer_id", "defaulted_within_90d",
        (F.col("customer_id").isNotNull()
         & F.coalesce(F.col("defaulted_within_90d").isin(0, 1), F.lit(False))).alias("is_valid"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.null_counts(tables.read_txn_landing(spark, data_dir),
                         tables.read_labels_text(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_rows(tables.read_txn_landing(spark, data_dir),
                            tables.read_labels_text(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_keys(tables.read_txn_landing(spark, data_dir),
                            tables.read_labels_text(spark, data_dir))


def invalid_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.invalid_timestamps(tables.read_txn_landing(spark, data_dir))


def invalid_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.invalid_categories(tables.read_txn_landing(spark, data_dir),
                                tables.read_labels_text(spark, data_dir))


def non_numeric_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.non_numeric_amounts(tables.read_txn_landing(spark, data_dir))


def extreme_amounts(spark: SparkSession, data_dir: str,
                    limit: float = Q.DEFAULT_LIMIT) -> DataFrame:
    return Q.extreme_amounts(tables.read_txn_landing(spark, data_dir), limit)


def zero_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.zero_amounts(tables.read_txn_landing(spark, data_dir))


def out_of_range_dates(spark: SparkSession, data_dir: str,
                       as_of: dt.datetime = Q.DEFAULT_AS_OF) -> DataFrame:
    return Q.out_of_range_dates(tables.read_txn_landing(spark, data_dir), as_of)


def sign_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.sign_mismatches(tables.read_txn_landing(spark, data_dir))


def unlabelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.unlabelled_customers(tables.read_bank_txns(spark, data_dir),
                                  tables.read_credit_labels(spark, data_dir))


def inactive_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.inactive_customers(tables.read_bank_txns(spark, data_dir),
                                tables.read_credit_labels(spark, data_dir))


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = spark.read.parquet(tables.table_path(data_dir, "txn_landing"))
    return Q.schema_violations(tables.as_text(raw, raw.columns))


def audit_to(spark: SparkSession, landing_path: str, labels_path: str, output_path: str,
             as_of: dt.datetime = Q.DEFAULT_AS_OF) -> DataFrame:
    """The audit as one job: read both inputs with every column as text, check,
    and write the report to ``output_path``. Issues neither fail the job nor
    remove data."""
    landing = tables.as_text(spark.read.parquet(landing_path), TXN_LANDING.fieldNames())
    labels = tables.as_text(spark.read.parquet(labels_path), CREDIT_LABELS.fieldNames())
    report = Q.quality_report(landing, labels, as_of)
    return write_and_reload(spark, report, output_path)


def audit_input_quality(spark: SparkSession, data_dir: str,
                        as_of: dt.datetime = Q.DEFAULT_AS_OF) -> DataFrame:
    return audit_to(spark, tables.table_path(data_dir, "txn_landing"),
                    tables.table_path(data_dir, "credit_labels"),
                    work_path(spark, "audit_report", fresh=True), as_of)


MISSING_MARKERS_SQL = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'NULL', 'null', 'None', '<NA>', '#N/A')"

# Reference SQL (DuckDB) for the landed-line parser.
PARSE_LANDED_SQL = r"""
WITH t AS (
  SELECT file_name, line_no,
    CASE WHEN transaction_id IN {m} THEN NULL ELSE transaction_id END AS transaction_id,
    CASE WHEN customer_id IN {m} THEN NULL ELSE customer_id END AS customer_id,
    CASE WHEN txn_timestamp IN {m} THEN NULL ELSE txn_timestamp END AS ts,
    CASE WHEN amount IN {m} THEN NULL ELSE trim(amount, ' ') END AS amt,
    CASE WHEN txn_type IN {m} THEN NULL ELSE txn_type END AS txn_type,
    CASE WHEN description IN {m} THEN NULL ELSE description END AS description
  FROM txn_landing)
SELECT file_name, line_no, transaction_id, customer_id,
  CASE WHEN regexp_full_match(ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN try_strptime(ts, '%Y-%m-%dT%H:%M:%S') END AS txn_timestamp,
  CASE WHEN regexp_full_match(amt, '[+-]?[0-9]+(\.[0-9]{{1,2}})?') THEN TRY_CAST(amt AS DECIMAL(18,2)) END AS amount,
  txn_type, description
FROM t
""".format(m=MISSING_MARKERS_SQL)

# Reference SQL (DuckDB) for the audit report.
AUDIT_SQL = r"""
WITH p AS ({parse}),
raw AS (SELECT * FROM txn_landing),
lab AS (SELECT customer_id, CAST(defaulted_within_90d AS VARCHAR) AS label FROM credit_labels),
checks AS (
  SELECT 'transactions' AS table_name, 'null_values' AS issue, 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL OR transaction_id IN {m}) AS n FROM raw
  UNION ALL SELECT 'transactions', 'null_values', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL OR customer_id IN {m}) FROM raw
  UNION ALL SELECT 'transactions', 'null_values', 'txn_timestamp', count(*) FILTER (WHERE txn_timestamp IS NULL OR txn_timestamp IN {m}) FROM raw
  UNION ALL SELECT 'transactions', 'null_values', 'amount', count(*) FILTER (WHERE amount IS NULL OR amount IN {m}) FROM raw
  UNION ALL SELECT 'transactions', 'null_values', 'txn_type', count(*) FILTER (WHERE txn_type IS NULL OR txn_type IN {m}) FROM raw
  UNION ALL SELECT 'transactions', 'null_values', 'description', count(*) FILTER (WHERE description IS NULL OR description IN {m}) FROM raw
  UNION ALL SELECT 'labels', 'null_values', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM lab
  UNION ALL SELECT 'labels', 'null_values', 'defaulted_within_90d', count(*) FILTER (WHERE label IS NULL) FROM lab
  UNION ALL SELECT 'transactions', 'duplicate_rows', NULL, coalesce(sum(c - 1), 0) FROM (
      SELECT count(*) AS c FROM raw GROUP BY transaction_id, customer_id, txn_timestamp, amount, txn_type, description)
  UNION ALL SELECT 'labels', 'duplicate_rows', NULL, coalesce(sum(c - 1), 0) FROM (
      SELECT count(*) AS c FROM lab GROUP BY customer_id, label)
  UNION ALL SELECT 'labels', 'duplicate_keys', 'customer_id', coalesce(sum(c - 1), 0) FROM (
      SELECT count(*) AS c FROM lab GROUP BY customer_id)
  UNION ALL SELECT 'transactions', 'duplicate_keys', 'transaction_id', coalesce(sum(c - 1), 0) FROM (
      SELECT count(*) AS c FROM raw GROUP BY transaction_id)
  UNION ALL SELECT 'transactions', 'invalid_timestamp', 'txn_timestamp', count(*) FILTER (
      WHERE raw.txn_timestamp IS NOT NULL AND raw.txn_timestamp NOT IN {m} AND p.txn_timestamp IS NULL)
      FROM raw JOIN p USING (file_name, line_no)
  UNION ALL SELECT 'labels', 'invalid_value', 'defaulted_within_90d', count(*) FILTER (WHERE label IS NULL OR label NOT IN ('0', '1')) FROM lab
  UNION ALL SELECT 'transactions', 'invalid_value', 'txn_type', count(*) FILTER (WHERE txn_type IS NULL OR txn_type NOT IN ('credit', 'debit')) FROM p
  UNION ALL SELECT 'transactions', 'non_numeric', 'amount', count(*) FILTER (
      WHERE amount IS NOT NULL AND amount NOT IN {m}
        AND NOT regexp_full_match(trim(amount, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) FROM raw
  UNION ALL SELECT 'transactions', 'extreme_amount', 'amount', count(*) FILTER (WHERE abs(amount) > 1000000) FROM p
  UNION ALL SELECT 'transactions', 'zero_amount', 'amount', count(*) FILTER (WHERE amount = 0) FROM p
  UNION ALL SELECT 'transactions', 'future_date', 'txn_timestamp', count(*) FILTER (WHERE txn_timestamp > TIMESTAMP '2026-07-08 00:00:00') FROM p
  UNION ALL SELECT 'transactions', 'date_before_2000', 'txn_timestamp', count(*) FILTER (WHERE txn_timestamp < TIMESTAMP '2000-01-01 00:00:00') FROM p
  UNION ALL SELECT 'transactions', 'credit_negative', 'amount', count(*) FILTER (WHERE txn_type = 'credit' AND amount < 0) FROM p
  UNION ALL SELECT 'transactions', 'debit_positive', 'amount', count(*) FILTER (WHERE txn_type = 'debit' AND amount > 0) FROM p
  UNION ALL SELECT 'transactions', 'unlabelled_customer', 'customer_id', count(*) FROM (
      SELECT customer_id FROM p EXCEPT SELECT customer_id FROM lab)
  UNION ALL SELECT 'labels', 'inactive_customer', 'customer_id', count(*) FROM (
      SELECT customer_id FROM lab EXCEPT SELECT customer_id FROM p))
SELECT table_name, issue, column_name, CAST(n AS BIGINT) AS n FROM checks WHERE n > 0
""".format(parse=PARSE_LANDED_SQL, m=MISSING_MARKERS_SQL)

# Reference SQL (DuckDB) for the per-check queries.
DUPLICATE_KEYS_SQL = r"""
SELECT 'labels' AS table_name, customer_id AS key_value, CAST(count(*) AS BIGINT) AS n_rows,
       count(DISTINCT coalesce(CAST(defaulted_within_90d AS VARCHAR), '<null>')) > 1 AS conflicting
FROM credit_labels GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'transactions', transaction_id, CAST(count(*) AS BIGINT), false
FROM txn_landing GROUP BY transaction_id HAVING count(*) > 1
"""

UNLABELLED_CUSTOMERS_SQL = """
SELECT customer_id FROM bank_txns EXCEPT SELECT customer_id FROM credit_labels
"""

INACTIVE_LABELLED_CUSTOMERS_SQL = """
SELECT customer_id FROM credit_labels EXCEPT SELECT customer_id FROM bank_txns
"""

OUT_OF_RANGE_DATES_SQL = r"""
WITH p AS ({parse})
SELECT file_name, line_no, txn_timestamp,
  CASE WHEN txn_timestamp > TIMESTAMP '2026-07-08 00:00:00' THEN 'future_date' ELSE 'date_before_2000' END AS issue
FROM p WHERE txn_timestamp > TIMESTAMP '2026-07-08 00:00:00' OR txn_timestamp < TIMESTAMP '2000-01-01 00:00:00'
""".format(parse=PARSE_LANDED_SQL)

SIGN_MISMATCHES_SQL = r"""
WITH p AS ({parse})
SELECT file_name, line_no, txn_type, amount,
  CASE WHEN txn_type = 'credit' THEN 'credit_negative' ELSE 'debit_positive' END AS issue
FROM p WHERE (txn_type = 'credit' AND amount < 0) OR (txn_type = 'debit' AND amount > 0)
""".format(parse=PARSE_LANDED_SQL)

INVALID_CATEGORIES_SQL = r"""
SELECT 'labels' AS table_name, 'defaulted_within_90d' AS column_name,
       CAST(defaulted_within_90d AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n
FROM credit_labels WHERE defaulted_within_90d IS NULL OR defaulted_within_90d NOT IN (0, 1) GROUP BY 3
UNION ALL
SELECT 'transactions', 'txn_type', t, CAST(count(*) AS BIGINT) FROM (
  SELECT CASE WHEN txn_type IN {m} THEN NULL ELSE txn_type END AS t FROM txn_landing)
WHERE t IS NULL OR t NOT IN ('credit', 'debit') GROUP BY 3
""".format(m=MISSING_MARKERS_SQL)

_NULL_COUNT_PARTS = "\nUNION ALL ".join(
    f"SELECT 'transactions' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL OR {c} IN {MISSING_MARKERS_SQL}) AS n FROM txn_landing"
    for c in ("transaction_id", "customer_id", "txn_timestamp", "amount", "txn_type", "description"))

NULL_COUNTS_SQL = f"""
WITH c AS ({_NULL_COUNT_PARTS}
UNION ALL SELECT 'labels', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM credit_labels
UNION ALL SELECT 'labels', 'defaulted_within_90d', count(*) FILTER (WHERE defaulted_within_90d IS NULL) FROM credit_labels)
SELECT table_name, column_name, n::BIGINT AS n FROM c WHERE n > 0
"""

DUPLICATE_ROWS_SQL = """
WITH c AS (
  SELECT 'transactions' AS table_name, coalesce(sum(k - 1), 0) AS n FROM (
    SELECT count(*) AS k FROM txn_landing
    GROUP BY transaction_id, customer_id, txn_timestamp, amount, txn_type, description)
  UNION ALL
  SELECT 'labels', coalesce(sum(k - 1), 0) FROM (
    SELECT count(*) AS k FROM credit_labels GROUP BY customer_id, defaulted_within_90d))
SELECT table_name, n::BIGINT AS n FROM c WHERE n > 0
"""

INVALID_TIMESTAMPS_SQL = r"""
SELECT file_name, line_no, txn_timestamp FROM txn_landing
WHERE txn_timestamp IS NOT NULL AND txn_timestamp NOT IN {m}
  AND (NOT regexp_full_match(txn_timestamp, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       OR try_strptime(txn_timestamp, '%Y-%m-%dT%H:%M:%S') IS NULL)
""".format(m=MISSING_MARKERS_SQL)

NON_NUMERIC_AMOUNTS_SQL = r"""
SELECT file_name, line_no, amount FROM txn_landing
WHERE amount IS NOT NULL AND amount NOT IN {m}
  AND NOT regexp_full_match(trim(amount, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
""".format(m=MISSING_MARKERS_SQL)

EXTREME_AMOUNTS_SQL = f"""
SELECT file_name, line_no, amount FROM ({PARSE_LANDED_SQL}) WHERE abs(amount) > 1000000
"""

ZERO_AMOUNTS_SQL = f"""
SELECT p.file_name, p.line_no, l.amount AS amount_text
FROM ({PARSE_LANDED_SQL}) p JOIN txn_landing l USING (file_name, line_no) WHERE p.amount = 0
"""

READ_CREDIT_LABELS_SQL = """
SELECT customer_id, defaulted_within_90d,
  customer_id IS NOT NULL AND coalesce(defaulted_within_90d IN (0, 1), false) AS is_valid
FROM credit_labels
"""
