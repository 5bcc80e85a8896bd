"""Feature jobs: each reads the tables in ``data_dir`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.session import work_path
from ledgerlens.sources import tables
from ledgerlens.sources.schemas import TRAINING_COLUMNS
from ledgerlens.sources.sinks import write_and_reload


def training_set(tx: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per customer (per label row) with the eleven features and the label.

    A plain left join: unlabelled customers keep a null label, a customer
    with k label rows gives k rows, label-only customers are absent, and label
    values are copied as they are. The feature side comes out of its aggregate
    already partitioned by customer, so only the labels move for the join;
    adaptive execution broadcasts them instead when their measured size is small.
    """
    return label_features(feat.training_features(tx), labels)


def label_features(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Feature rows with their customers' labels, as the training set has them."""
    return (features
            .join(labels.filter(F.col("customer_id").isNotNull())
                  .select("customer_id", "defaulted_within_90d"), "customer_id", "left")
            .select(*TRAINING_COLUMNS))


def build_training_set_to(spark: SparkSession, data_dir: str, output_path: str,
                          fmt: str = "parquet") -> DataFrame:
    """Build the training set from ``data_dir`` and write it to ``output_path``.

    The job's purpose is to refresh the training set, so it replaces the
    previous training set at ``output_path``. Returns the table as written.
    """
    df = training_set(tables.read_bank_txns(spark, data_dir),
                      tables.read_credit_labels(spark, data_dir))
    return write_and_reload(spark, df, output_path, columns=TRAINING_COLUMNS, fmt=fmt,
                            mode="overwrite")


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main batch job: training rows written as a table under the work folder.

    Jobs that read the rows several times start from here, so features are computed once.
    """
    return build_training_set_to(spark, data_dir,
                                 work_path(spark, "training_set", fresh=True))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows as a plan, without writing them (input to later steps)."""
    return training_set(tables.read_bank_txns(spark, data_dir),
                        tables.read_credit_labels(spark, data_dir))


def dataset_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.time_bounds(tables.read_bank_txns(spark, data_dir)).select(
        "first_ts", "ref_ts", "n_dated")


def clean_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.clean_descriptions(tables.read_bank_txns(spark, data_dir))


def tag_keyword_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.tag_keyword_sets(tables.read_bank_txns(spark, data_dir))


def customer_base_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.customer_features(tables.read_bank_txns(spark, data_dir)).select(
        "customer_id", "txn_count", "total_debit", "total_credit", "avg_amount",
        "debit_to_credit_ratio")


def credit_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.customer_features(tables.read_bank_txns(spark, data_dir)).select(
        "customer_id", "last_credit_ts", "days_since_last_credit")


def recent_credit_30d(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    return feat.customer_features(tables.read_bank_txns(spark, data_dir),
                                  recent_days=days).select("customer_id", "credit_last_30d")


def income_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.customer_features(tables.read_bank_txns(spark, data_dir)).select(
        "customer_id", "days_active", "months_active", "avg_monthly_credit",
        "income_stability_ratio")


def monthly_salary_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.monthly_salary_months(tables.read_bank_txns(spark, data_dir)).select(
        "customer_id", "month", "n_credits", "has_salary")


def salary_consistency(spark: SparkSession, data_dir: str,
                       min_ratio: float = 0.9) -> DataFrame:
    return feat.customer_features(tables.read_bank_txns(spark, data_dir),
                                  min_salary_ratio=min_ratio).select(
        "customer_id", "credit_months", "salary_months", "salary_ratio",
        "flag_consistent_salary")


def spending_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.customer_features(tables.read_bank_txns(spark, data_dir)).select(
        "customer_id", "flag_risky_spend", "flag_rent_mortgage", "flag_subscription")


# Reference SQL (DuckDB, over views named after the tables) for the training
# set; used by the tests as an independent statement of the same result.
TRAINING_SET_SQL = r"""
WITH b AS (SELECT min(txn_timestamp) AS first_ts, max(txn_timestamp) AS ref_ts FROM bank_txns),
r AS (
  SELECT t.*, trim(regexp_replace(lower(coalesce(description, '')), '[^a-z]+', ' ', 'g')) AS c
  FROM bank_txns t WHERE customer_id IS NOT NULL),
m AS (
  SELECT customer_id, date_trunc('month', txn_timestamp) AS month,
         max(CASE WHEN amount > 0 THEN txn_timestamp END) AS lc,
         bool_or(amount > 0 AND regexp_matches(c, '(^| )(payroll|salary|dividend|dwp|payout|bonus)( |$)')) AS sal
  FROM r GROUP BY 1, 2),
s AS (
  SELECT customer_id,
         count(*) FILTER (WHERE month IS NOT NULL AND lc IS NOT NULL) AS credit_months,
         count(*) FILTER (WHERE month IS NOT NULL AND lc IS NOT NULL AND sal) AS salary_months
  FROM m GROUP BY 1),
a AS (
  SELECT customer_id,
    count(transaction_id) AS txn_count,
    coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0)::DOUBLE AS total_debit,
    coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0)::DOUBLE AS total_credit,
    sum(amount)::DOUBLE AS amount_sum, count(amount) AS amount_n,
    min(txn_timestamp) AS min_ts, max(txn_timestamp) AS max_ts,
    max(CASE WHEN amount > 0 THEN txn_timestamp END) AS last_credit_ts,
    coalesce(sum(CASE WHEN amount > 0 AND txn_timestamp >= (SELECT ref_ts FROM b) - INTERVAL 30 DAY
                      THEN amount END), 0)::DOUBLE AS credit_last_30d,
    max(CASE WHEN transaction_id IS NOT NULL AND regexp_matches(c, '(^| )(bet|casino|crypto|gambling)( |$)') THEN 1 ELSE 0 END) AS flag_risky_spend,
    max(CASE WHEN transaction_id IS NOT NULL AND regexp_matches(c, '(^| )(rent|mortgage|housing|council)( |$)') THEN 1 ELSE 0 END) AS flag_rent_mortgage,
    max(CASE WHEN transaction_id IS NOT NULL AND regexp_matches(c, '(^| )(netflix|amazon prime|hulu)( |$)') THEN 1 ELSE 0 END) AS flag_subscription
  FROM r GROUP BY 1),
f AS (
  SELECT a.*, s.credit_months, s.salary_months,
    CASE WHEN amount_n > 0 THEN amount_sum / amount_n END AS avg_amount,
    CASE WHEN total_credit > 0 THEN abs(total_debit) / total_credit END AS debit_to_credit_ratio,
    coalesce(date_sub('day', last_credit_ts, (SELECT ref_ts FROM b)),
             date_sub('day', (SELECT first_ts FROM b), (SELECT ref_ts FROM b)) + 1) AS days_since_last_credit,
    CASE WHEN min_ts IS NOT NULL THEN greatest(1.0, (date_sub('day', min_ts, max_ts) + 1) / 30.0) END AS months_active
  FROM a JOIN s USING (customer_id)),
g AS (
  SELECT f.*, total_credit / months_active AS avg_monthly_credit FROM f)
SELECT g.customer_id, txn_count, total_debit, total_credit, avg_amount, debit_to_credit_ratio,
  days_since_last_credit,
  CASE WHEN avg_monthly_credit > 0 THEN credit_last_30d / avg_monthly_credit END AS income_stability_ratio,
  CASE WHEN credit_months > 0 AND salary_months::DOUBLE / credit_months >= 0.9 THEN 1 ELSE 0 END AS flag_consistent_salary,
  flag_risky_spend, flag_rent_mortgage, flag_subscription, l.defaulted_within_90d
FROM g LEFT JOIN credit_labels l ON g.customer_id = l.customer_id
"""


# Reference SQL (DuckDB) for every per-customer intermediate, shared by the
# per-feature queries below.
_CLEAN_SQL = "trim(regexp_replace(lower(coalesce(description, '')), '[^a-z]+', ' ', 'g'))"
_SETS_SQL = {
    "salary": "(^| )(payroll|salary|dividend|dwp|payout|bonus)( |$)",
    "risky": "(^| )(bet|casino|crypto|gambling)( |$)",
    "housing": "(^| )(rent|mortgage|housing|council)( |$)",
    "subscription": "(^| )(netflix|amazon prime|hulu)( |$)",
}

CUSTOMER_FEATURES_SQL = f"""
WITH b AS (SELECT min(txn_timestamp) AS first_ts, max(txn_timestamp) AS ref_ts FROM bank_txns),
r AS (SELECT t.*, {_CLEAN_SQL} AS c FROM bank_txns t WHERE customer_id IS NOT NULL),
m AS (
  SELECT customer_id, date_trunc('month', txn_timestamp) AS month,
         max(CASE WHEN amount > 0 THEN txn_timestamp END) AS lc,
         bool_or(amount > 0 AND regexp_matches(c, '{_SETS_SQL["salary"]}')) AS sal
  FROM r GROUP BY 1, 2),
s AS (
  SELECT customer_id,
         count(*) FILTER (WHERE month IS NOT NULL AND lc IS NOT NULL) AS credit_months,
         count(*) FILTER (WHERE month IS NOT NULL AND lc IS NOT NULL AND sal) AS salary_months
  FROM m GROUP BY 1),
a AS (
  SELECT customer_id, count(transaction_id) AS txn_count,
    coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0)::DOUBLE AS total_debit,
    coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0)::DOUBLE AS total_credit,
    CASE WHEN count(amount) > 0 THEN sum(amount)::DOUBLE / count(amount) END AS avg_amount,
    min(txn_timestamp) AS min_ts, max(txn_timestamp) AS max_ts,
    max(CASE WHEN amount > 0 THEN txn_timestamp END) AS last_credit_ts,
    coalesce(sum(CASE WHEN amount > 0 AND txn_timestamp >= (SELECT ref_ts FROM b) - INTERVAL 30 DAY
                      THEN amount END), 0)::DOUBLE AS credit_last_30d,
    max(CASE WHEN transaction_id IS NOT NULL AND regexp_matches(c, '{_SETS_SQL["risky"]}') THEN 1 ELSE 0 END)::INT AS flag_risky_spend,
    max(CASE WHEN transaction_id IS NOT NULL AND regexp_matches(c, '{_SETS_SQL["housing"]}') THEN 1 ELSE 0 END)::INT AS flag_rent_mortgage,
    max(CASE WHEN transaction_id IS NOT NULL AND regexp_matches(c, '{_SETS_SQL["subscription"]}') THEN 1 ELSE 0 END)::INT AS flag_subscription
  FROM r GROUP BY 1),
f AS (
  SELECT a.*, s.credit_months::BIGINT AS credit_months, s.salary_months::BIGINT AS salary_months,
    CASE WHEN total_credit > 0 THEN abs(total_debit) / total_credit END AS debit_to_credit_ratio,
    coalesce(date_sub('day', last_credit_ts, (SELECT ref_ts FROM b)),
             date_sub('day', (SELECT first_ts FROM b), (SELECT ref_ts FROM b)) + 1) AS days_since_last_credit,
    CASE WHEN min_ts IS NOT NULL THEN date_sub('day', min_ts, max_ts) + 1 END AS days_active
  FROM a JOIN s USING (customer_id)),
g AS (
  SELECT f.*, CASE WHEN days_active IS NOT NULL THEN greatest(1.0, days_active / 30.0) END AS months_active
  FROM f),
h AS (
  SELECT g.*, total_credit / months_active AS avg_monthly_credit,
    CASE WHEN credit_months > 0 THEN salary_months::DOUBLE / credit_months END AS salary_ratio
  FROM g)
SELECT h.*, CASE WHEN avg_monthly_credit > 0 THEN credit_last_30d / avg_monthly_credit END AS income_stability_ratio,
  CASE WHEN salary_ratio >= 0.9 THEN 1 ELSE 0 END AS flag_consistent_salary
FROM h
"""


def _from_features(columns: str) -> str:
    return f"SELECT {columns} FROM ({CUSTOMER_FEATURES_SQL})"


CUSTOMER_BASE_AGGREGATES_SQL = _from_features(
    "customer_id, txn_count, total_debit, total_credit, avg_amount, debit_to_credit_ratio")
CREDIT_RECENCY_SQL = _from_features("customer_id, last_credit_ts, days_since_last_credit")
RECENT_CREDIT_30D_SQL = _from_features("customer_id, credit_last_30d")
INCOME_STABILITY_SQL = _from_features(
    "customer_id, days_active, months_active, avg_monthly_credit, income_stability_ratio")
SALARY_CONSISTENCY_SQL = _from_features(
    "customer_id, credit_months, salary_months, salary_ratio, flag_consistent_salary")
SPENDING_FLAGS_SQL = _from_features(
    "customer_id, flag_risky_spend, flag_rent_mortgage, flag_subscription")

MONTHLY_SALARY_MONTHS_SQL = f"""
SELECT customer_id, date_trunc('month', txn_timestamp)::DATE AS month, count(*)::BIGINT AS n_credits,
  max(CASE WHEN regexp_matches({_CLEAN_SQL}, '{_SETS_SQL["salary"]}') THEN 1 ELSE 0 END)::INT AS has_salary
FROM bank_txns WHERE customer_id IS NOT NULL AND amount > 0 AND txn_timestamp IS NOT NULL
GROUP BY 1, 2
"""

DATASET_TIME_BOUNDS_SQL = """
SELECT min(txn_timestamp) AS first_ts, max(txn_timestamp) AS ref_ts, count(txn_timestamp)::BIGINT AS n_dated
FROM bank_txns
"""

CLEAN_DESCRIPTIONS_SQL = f"""
SELECT transaction_id, customer_id, description, {_CLEAN_SQL} AS clean_desc FROM bank_txns
"""

MONTHLY_AFFORDABILITY_SQL = f"""
WITH t AS (
  SELECT customer_id, date_trunc('month', txn_timestamp)::DATE AS month, amount, -least(amount, 0) AS spent,
    regexp_matches({_CLEAN_SQL}, '{_SETS_SQL["housing"]}') AS h,
    regexp_matches({_CLEAN_SQL}, '{_SETS_SQL["subscription"]}') AS s,
    regexp_matches({_CLEAN_SQL}, '{_SETS_SQL["risky"]}') AS r
  FROM bank_txns WHERE customer_id IS NOT NULL AND txn_timestamp IS NOT NULL AND amount IS NOT NULL),
m AS (
  SELECT customer_id, month, sum(greatest(amount, 0)) AS income, sum(spent) AS spending,
    sum(CASE WHEN h THEN spent ELSE 0 END) AS housing, sum(CASE WHEN s THEN spent ELSE 0 END) AS subscription,
    sum(CASE WHEN r THEN spent ELSE 0 END) AS risky, sum(CASE WHEN h OR s THEN spent ELSE 0 END) AS committed
  FROM t GROUP BY ALL)
SELECT a.customer_id, a.month, a.income, a.spending, a.housing, a.subscription, a.risky,
  CASE WHEN a.income > 0 THEN a.committed::DOUBLE / a.income::DOUBLE END AS commitment_ratio,
  CASE WHEN a.month > min(a.month) OVER (PARTITION BY a.customer_id) THEN a.income - coalesce(b.income, 0) END
    AS income_change
FROM m a LEFT JOIN m b ON a.customer_id = b.customer_id AND b.month + INTERVAL 1 MONTH = a.month
"""

TAG_KEYWORD_SETS_SQL = f"""
SELECT transaction_id, customer_id, amount,
  coalesce(amount > 0, false) AND regexp_matches({_CLEAN_SQL}, '{_SETS_SQL["salary"]}') AS is_salary,
  regexp_matches({_CLEAN_SQL}, '{_SETS_SQL["risky"]}') AS is_risky,
  regexp_matches({_CLEAN_SQL}, '{_SETS_SQL["housing"]}') AS is_housing,
  regexp_matches({_CLEAN_SQL}, '{_SETS_SQL["subscription"]}') AS is_subscription
FROM bank_txns
"""
