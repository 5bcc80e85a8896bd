"""Cleaning jobs: explicit, opt-in repairs of missing transaction values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning as CL
from ledgerlens.operators.features import training_features
from ledgerlens.session import work_path
from ledgerlens.sources import tables
from ledgerlens.sources.schemas import BANK_TXNS, TRAINING_COLUMNS
from ledgerlens.sources.sinks import write_and_reload, write_table


def drop_incomplete_rows(spark: SparkSession, data_dir: str,
                         table: str = "transactions") -> DataFrame:
    """Labels with any null, or transactions with a null id, customer or amount, removed."""
    if table == "labels":
        return CL.drop_incomplete(tables.read_credit_labels(spark, data_dir),
                                  ["customer_id", "defaulted_within_90d"])
    if table != "transactions":
        raise ValueError("table is 'transactions' or 'labels'")
    return CL.drop_incomplete(tables.read_bank_txns(spark, data_dir), CL.REQUIRED_TXN).select(
        *BANK_TXNS.fieldNames())


def impute_time_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.impute_time_from_neighbours(tables.read_bank_txns(spark, data_dir),
                                          carry=["amount"]).select(
        "transaction_id", "customer_id", "txn_timestamp", "amount", "imputed")


def impute_time_from_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.impute_time_from_median(tables.read_bank_txns(spark, data_dir)).select(
        "transaction_id", "customer_id", "txn_timestamp", "imputed")


def infer_type_from_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.infer_type_from_sign(tables.read_bank_txns(spark, data_dir)).select(
        "transaction_id", "amount", "txn_type", "imputed")


def infer_type_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.infer_type_from_text(tables.read_bank_txns(spark, data_dir)).select(
        "transaction_id", "description", "txn_type", "imputed")


def impute_descriptions(spark: SparkSession, data_dir: str, mode: str = "fill") -> DataFrame:
    return CL.impute_descriptions(tables.read_bank_txns(spark, data_dir), mode).select(
        "transaction_id", "txn_type", "description", "was_missing")


def _write_repaired(tx: DataFrame, output_root: str) -> DataFrame:
    """Writes all repaired and removed rows of ``tx`` with a report; returns the repaired ones."""
    outcome = F.when(F.col("reason").isNull(), "cleaned").otherwise("quarantined")
    cleaned = CL.clean_transactions(tx).withColumn("outcome", outcome)
    write_table(cleaned, f"{output_root}/rows", partition_by=["outcome"])
    written = tx.sparkSession.read.schema(cleaned.schema).parquet(f"{output_root}/rows")
    write_table(CL.cleaning_report(written), f"{output_root}/report")
    return written.filter("outcome = 'cleaned'")


def clean_transactions_to(spark: SparkSession, data_dir: str, output_root: str) -> DataFrame:
    """Repairs the posted transactions and writes them below ``output_root``.

    ``rows/outcome=cleaned`` is the table ready for features and is returned;
    ``rows/outcome=quarantined`` has the removed rows with their reason, and ``report``
    the rows read, removed and filled by each step.
    """
    return _write_repaired(tables.read_bank_txns(spark, data_dir), output_root).select(
        *BANK_TXNS.fieldNames(), "time_imputed", "type_imputed", "description_imputed")


def clean_training_set_to(spark: SparkSession, data_dir: str, output_root: str) -> DataFrame:
    """The training set without known faults, written to ``output_root/training_set``.

    Features come from the latest delivery of each transaction, repaired as in
    ``clean_transactions_to``. A customer is in it if it has such transactions and its valid
    labels agree. What was left out lies beside it: ``transactions/rows/outcome=quarantined``,
    ``superseded`` (earlier deliveries and copies, with their number) and ``rejected_labels``.
    """
    tx, labels = tables.read_bank_txns(spark, data_dir), tables.read_credit_labels(spark, data_dir)
    latest = write_and_reload(spark, CL.latest_deliveries(tx), work_path(spark, "latest_deliveries", fresh=True))
    superseded = CL.superseded_deliveries(tx, latest).withColumn("reason", F.lit("superseded delivery"))
    write_table(superseded, f"{output_root}/superseded")
    settled = CL.settled_labels(labels)
    write_table(CL.rejected_labels(labels, settled), f"{output_root}/rejected_labels")
    repaired = _write_repaired(latest, f"{output_root}/transactions")
    return write_and_reload(spark, training_features(repaired).join(settled, "customer_id"),
                            f"{output_root}/training_set", columns=TRAINING_COLUMNS)


def build_clean_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_training_set_to(spark, data_dir, work_path(spark, "clean_training_set", fresh=True))


def clean_posted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_transactions_to(spark, data_dir, work_path(spark, "cleaned", fresh=True))


def row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.row_accounting(tables.read_bank_txns(spark, data_dir))


MISSING_TIME_MEDIAN_SQL = r"""
WITH k AS (SELECT customer_id, epoch_us(txn_timestamp) AS us FROM bank_txns WHERE txn_timestamp IS NOT NULL),
c AS (SELECT customer_id, quantile_cont(us::DOUBLE, 0.5) AS med FROM k WHERE customer_id IS NOT NULL GROUP BY 1),
a AS (SELECT quantile_cont(us::DOUBLE, 0.5) AS med FROM k)
SELECT t.transaction_id, t.customer_id,
  coalesce(t.txn_timestamp, make_timestamp(floor(coalesce(c.med, a.med))::BIGINT)) AS txn_timestamp,
  t.txn_timestamp IS NULL AND coalesce(c.med, a.med) IS NOT NULL AS imputed
FROM bank_txns t LEFT JOIN c ON t.customer_id = c.customer_id, a
"""

INFER_TYPE_FROM_TEXT_SQL = r"""
WITH r AS (SELECT *, trim(regexp_replace(lower(coalesce(description, '')), '[^a-z]+', ' ', 'g')) AS c FROM bank_txns),
g AS (SELECT *, regexp_matches(c, '(^| )(bonus|credit|deposit|payment|payroll)( |$)') AS cw,
             regexp_matches(c, '(^| )(debit|fee|purchase|rent|withdrawal)( |$)') AS dw FROM r)
SELECT transaction_id, description,
  coalesce(txn_type, CASE WHEN cw AND NOT dw THEN 'credit' WHEN dw AND NOT cw THEN 'debit' END) AS txn_type,
  txn_type IS NULL AND (cw <> dw) AS imputed
FROM g
"""

ROW_ACCOUNTING_SQL = r"""
WITH a AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL) AS kept,
    count(*) FILTER (WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL
                     AND txn_type IS NULL AND amount <> 0) AS typed,
    count(*) FILTER (WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL
                     AND description IS NULL) AS described
  FROM bank_txns)
SELECT 'drop_incomplete_rows' AS step, n::BIGINT AS rows_in, (n - kept)::BIGINT AS rows_dropped, 0::BIGINT AS rows_imputed, kept::BIGINT AS rows_out FROM a
UNION ALL SELECT 'infer_type_from_sign', kept::BIGINT, 0::BIGINT, typed::BIGINT, kept::BIGINT FROM a
UNION ALL SELECT 'impute_descriptions', kept::BIGINT, 0::BIGINT, described::BIGINT, kept::BIGINT FROM a
"""


def latest_posted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted transactions with re-deliveries collapsed to the latest row per id."""
    return CL.latest_deliveries(tables.read_bank_txns(spark, data_dir)).select(
        *BANK_TXNS.fieldNames())

DROP_INCOMPLETE_ROWS_SQL = """
SELECT * FROM bank_txns
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL
"""

INFER_TYPE_FROM_SIGN_SQL = """
SELECT transaction_id, amount,
  coalesce(txn_type, CASE WHEN amount > 0 THEN 'credit' WHEN amount < 0 THEN 'debit' END) AS txn_type,
  txn_type IS NULL AND coalesce(amount <> 0, false) AS imputed
FROM bank_txns
"""

IMPUTE_DESCRIPTIONS_SQL = """
SELECT transaction_id, txn_type,
  coalesce(description, CASE lower(trim(txn_type)) WHEN 'credit' THEN 'CREDIT TRANSACTION'
                             WHEN 'debit' THEN 'DEBIT TRANSACTION' ELSE 'UNKNOWN TRANSACTION' END) AS description,
  description IS NULL AS was_missing
FROM bank_txns
"""

LATEST_POSTED_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, txn_timestamp, amount, txn_type, description, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC, amount DESC NULLS LAST,
                               txn_timestamp DESC NULLS LAST) AS rk
  FROM bank_txns WHERE transaction_id IS NOT NULL) WHERE rk = 1
UNION ALL SELECT * FROM bank_txns WHERE transaction_id IS NULL
"""
