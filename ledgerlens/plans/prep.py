"""Jobs that prepare training features for models and watch them over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import feature_prep as FP
from ledgerlens.operators import features as feat
from ledgerlens.operators import monitoring as MON
from ledgerlens.operators.joint_drift import joint_drift
from ledgerlens.plans.features import TRAINING_SET_SQL, build_training_set, training_rows
from ledgerlens.session import checkpoint_root, work_path
from ledgerlens.sources import tables
from ledgerlens.sources.schemas import CONTINUOUS_FEATURES, FEATURE_COLUMNS, LABEL
from ledgerlens.sources.sinks import write_table

SNAPSHOT_FIRST = dt.date(2024, 1, 1)
SNAPSHOT_LAST = dt.date(2025, 6, 1)
DRIFT_BASELINE = dt.date(2024, 12, 1)
DRIFT_CURRENT = dt.date(2025, 6, 1)


def monthly_transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FP.monthly_transaction_counts(tables.read_bank_txns(spark, data_dir))


def amount_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return FP.amount_volatility(tables.read_bank_txns(spark, data_dir))


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return FP.risk_bands(feat.training_features(tables.read_bank_txns(spark, data_dir)))


def impute_feature_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return FP.impute_feature_nulls(build_training_set(spark, data_dir)).select(
        "customer_id", "debit_to_credit_ratio", "debit_to_credit_ratio_missing",
        "income_stability_ratio", "income_stability_ratio_missing", LABEL)


def cap_feature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return FP.cap_feature_outliers(build_training_set(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FP.standardize(build_training_set(spark, data_dir))


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return FP.feature_label_correlation(training_rows(spark, data_dir))


def model_specific_sets(training: DataFrame) -> dict[str, DataFrame]:
    """The tree variant (values as they are) and the regression variant (ratios
    imputed by their medians, then the seven continuous features standardised),
    both restricted to rows with a label."""
    regression = FP.standardize(FP.impute_feature_nulls(training), CONTINUOUS_FEATURES)
    cols = ["customer_id", *[F.col(c).cast("double").alias(c) for c in CONTINUOUS_FEATURES],
            *FEATURE_COLUMNS[7:], LABEL]
    return {
        "tree": training.filter(F.col(LABEL).isNotNull()).select(*cols),
        "regression": regression.filter(F.col(LABEL).isNotNull()).select(*cols),
    }


def write_model_specific_sets(spark: SparkSession, data_dir: str, output_root: str) -> DataFrame:
    """Write each variant as its own table under ``output_root``; return both as read back."""
    sets = model_specific_sets(build_training_set(spark, data_dir))
    out = None
    for name, df in sets.items():
        path = f"{output_root.rstrip('/')}/{name}"
        write_table(df, path)
        back = spark.read.parquet(path).select(F.lit(name).alias("variant"), *df.columns)
        out = back if out is None else out.unionByName(back)
    return out


def model_specific_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_model_specific_sets(spark, data_dir,
                                     work_path(spark, "model_training_sets", fresh=True))


def monthly_feature_snapshots(spark: SparkSession, data_dir: str,
                              first_month: dt.date = SNAPSHOT_FIRST,
                              last_month: dt.date = SNAPSHOT_LAST) -> DataFrame:
    return feat.monthly_feature_snapshots(tables.read_bank_txns(spark, data_dir),
                                          first_month, last_month)


def _compared_snapshots(spark: SparkSession, data_dir: str, baseline: dt.date, current: dt.date) -> list[DataFrame]:
    """The feature rows of two months, stored once: every branch of a comparison reads them."""
    checkpoint_root(spark)
    snaps = feat.monthly_feature_snapshots(tables.read_bank_txns(spark, data_dir), min(baseline, current),
                                           max(baseline, current), only=[baseline, current]).checkpoint(eager=True)
    return [snaps.filter(F.col("snapshot_month") == month) for month in (baseline, current)]


def feature_drift_psi(spark: SparkSession, data_dir: str, baseline: dt.date = DRIFT_BASELINE,
                      current: dt.date = DRIFT_CURRENT) -> DataFrame:
    return MON.feature_drift_psi(*_compared_snapshots(spark, data_dir, baseline, current), FEATURE_COLUMNS)


def joint_feature_drift(spark: SparkSession, data_dir: str, baseline: dt.date = DRIFT_BASELINE,
                        current: dt.date = DRIFT_CURRENT, seed: int = 42) -> DataFrame:
    return joint_drift(*_compared_snapshots(spark, data_dir, baseline, current), FEATURE_COLUMNS, seed)


def monthly_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    return MON.monthly_affordability(tables.read_bank_txns(spark, data_dir))


def monitor_input_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return MON.input_completeness(tables.read_bank_txns(spark, data_dir))


def keyword_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return MON.keyword_hit_rates(tables.read_bank_txns(spark, data_dir))


def unmatched_frequent_words(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    return MON.unmatched_frequent_words(tables.read_bank_txns(spark, data_dir), k)


# Reference SQL (DuckDB) for the preparation jobs.
_T = f"WITH t AS ({TRAINING_SET_SQL})"

IMPUTE_FEATURE_NULLS_SQL = _T + r"""
, m AS (SELECT quantile_cont(debit_to_credit_ratio, 0.5) AS md, quantile_cont(income_stability_ratio, 0.5) AS mi FROM t)
SELECT customer_id, coalesce(debit_to_credit_ratio, md) AS debit_to_credit_ratio,
  (debit_to_credit_ratio IS NULL)::INT AS debit_to_credit_ratio_missing,
  coalesce(income_stability_ratio, mi) AS income_stability_ratio,
  (income_stability_ratio IS NULL)::INT AS income_stability_ratio_missing, defaulted_within_90d
FROM t, m
"""

CAP_FEATURE_OUTLIERS_SQL = _T + r"""
, q AS (SELECT quantile_cont(days_since_last_credit::DOUBLE, 0.01) AS dlo, quantile_cont(days_since_last_credit::DOUBLE, 0.99) AS dhi,
               quantile_cont(income_stability_ratio, 0.01) AS ilo, quantile_cont(income_stability_ratio, 0.99) AS ihi FROM t),
c AS (SELECT customer_id,
             CASE WHEN days_since_last_credit IS NOT NULL THEN least(greatest(days_since_last_credit::DOUBLE, dlo), dhi) END AS days_since_last_credit,
             CASE WHEN income_stability_ratio IS NOT NULL THEN least(greatest(income_stability_ratio, ilo), ihi) END AS income_stability_ratio FROM t, q)
SELECT customer_id, days_since_last_credit, income_stability_ratio,
  ln(1 + days_since_last_credit) AS log_days_since_last_credit, ln(1 + income_stability_ratio) AS log_income_stability_ratio
FROM c
"""

STANDARDIZE_FEATURES_SQL = _T + r"""
, s AS (SELECT """ + ", ".join(
    f"avg({c}::DOUBLE) AS m_{c}, stddev_samp({c}::DOUBLE) AS s_{c}" for c in CONTINUOUS_FEATURES) + r""" FROM t)
SELECT customer_id, """ + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} IS NULL OR s_{c} = 0 THEN 0.0 "
    f"ELSE ({c}::DOUBLE - m_{c}) / s_{c} END AS {c}" for c in CONTINUOUS_FEATURES) + r""",
  flag_consistent_salary, flag_risky_spend, flag_rent_mortgage, flag_subscription, defaulted_within_90d
FROM t, s
"""

FEATURE_LABEL_CORRELATION_SQL = _T + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, count(*) FILTER (WHERE {c} IS NOT NULL AND defaulted_within_90d IS NOT NULL)::BIGINT AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND defaulted_within_90d IS NOT NULL) >= 2 "
    f"AND stddev_samp({c}::DOUBLE) FILTER (WHERE defaulted_within_90d IS NOT NULL) > 0 "
    f"AND stddev_samp(defaulted_within_90d::DOUBLE) FILTER (WHERE {c} IS NOT NULL) > 0 "
    f"THEN corr({c}::DOUBLE, defaulted_within_90d::DOUBLE) END AS pearson FROM t"
    for c in FEATURE_COLUMNS)

AMOUNT_VOLATILITY_SQL = r"""
SELECT customer_id, stddev_samp(amount::DOUBLE) AS std_all,
  stddev_samp(amount::DOUBLE) FILTER (WHERE amount < 0) AS std_debit,
  stddev_samp(amount::DOUBLE) FILTER (WHERE amount > 0) AS std_credit
FROM bank_txns WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

KEYWORD_HIT_RATES_SQL = r"""
WITH r AS (SELECT date_trunc('month', txn_timestamp)::DATE AS month, amount,
  trim(regexp_replace(lower(coalesce(description, '')), '[^a-z]+', ' ', 'g')) AS c FROM bank_txns),
h AS (SELECT month, count(*) AS n,
  count(*) FILTER (WHERE amount > 0 AND regexp_matches(c, '(^| )(bonus|dividend|dwp|payout|payroll|salary)( |$)')) AS salary,
  count(*) FILTER (WHERE regexp_matches(c, '(^| )(bet|casino|crypto|gambling)( |$)')) AS risky,
  count(*) FILTER (WHERE regexp_matches(c, '(^| )(council|housing|mortgage|rent)( |$)')) AS housing,
  count(*) FILTER (WHERE regexp_matches(c, '(^| )(amazon prime|hulu|netflix)( |$)')) AS subscription
  FROM r GROUP BY month)
SELECT month, keyword_set, n::BIGINT AS n, hits::BIGINT AS hits, hits / n::DOUBLE AS rate
FROM h UNPIVOT (hits FOR keyword_set IN (salary, risky, housing, subscription))
"""

UNMATCHED_FREQUENT_WORDS_SQL = r"""
WITH r AS (SELECT trim(regexp_replace(lower(coalesce(description, '')), '[^a-z]+', ' ', 'g')) AS c FROM bank_txns),
u AS (SELECT row_number() OVER () AS rid, c FROM r WHERE c <> '' AND NOT regexp_matches(c,
  '(^| )(bonus|dividend|dwp|payout|payroll|salary|bet|casino|crypto|gambling|council|housing|mortgage|rent|amazon prime|hulu|netflix)( |$)')),
w AS (SELECT rid, unnest(string_split(c, ' ')) AS word FROM u),
g AS (SELECT word, count(*)::BIGINT AS n_occurrences, count(DISTINCT rid)::BIGINT AS n_rows FROM w GROUP BY word)
SELECT * FROM g ORDER BY n_occurrences DESC, word ASC LIMIT 50
"""

MONITOR_INPUT_COMPLETENESS_SQL = r"""
WITH d AS (SELECT loaded_at::DATE AS day, count(*) AS rows,
  count(*) FILTER (WHERE transaction_id IS NULL OR customer_id IS NULL OR txn_timestamp IS NULL OR amount IS NULL) AS miss
  FROM bank_txns GROUP BY 1),
cal AS (SELECT unnest(generate_series((SELECT min(day) FROM d), (SELECT max(day) FROM d), INTERVAL 1 DAY))::DATE AS day),
f AS (SELECT cal.day, coalesce(rows, 0) AS rows, coalesce(miss, 0) AS miss FROM cal LEFT JOIN d USING (day)),
l AS (SELECT *, lag(rows) OVER (ORDER BY day) AS prev FROM f)
SELECT day, rows::BIGINT AS rows, CASE WHEN rows > 0 THEN miss / rows::DOUBLE END AS missing_rate,
  coalesce(CASE WHEN rows > 0 THEN miss / rows::DOUBLE END > 0.2, false) AS alert_missing,
  CASE WHEN prev > 0 THEN rows / prev::DOUBLE - 1 END AS volume_change,
  coalesce(abs(CASE WHEN prev > 0 THEN rows / prev::DOUBLE - 1 END) > 0.5, false) OR (rows = 0 AND coalesce(prev > 0, false)) AS alert_volume
FROM l
"""

RISK_BANDS_SQL = _T + r"""
SELECT DISTINCT customer_id,
  CASE WHEN debit_to_credit_ratio < 0.5 THEN 'low' WHEN debit_to_credit_ratio <= 1 THEN 'medium'
       WHEN debit_to_credit_ratio > 1 THEN 'high' END AS debit_band,
  CASE WHEN income_stability_ratio = 0 THEN 'none' WHEN income_stability_ratio > 0 AND income_stability_ratio < 1 THEN 'below'
       WHEN income_stability_ratio = 1 THEN 'steady' WHEN income_stability_ratio > 1 THEN 'above' END AS stability_band,
  days_since_last_credit < 30 AS has_recent_salary
FROM t
"""


def posted_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return MON.redeliveries(tables.read_bank_txns(spark, data_dir))


def landing_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return MON.landing_lag(tables.read_bank_txns(spark, data_dir))


POSTED_REDELIVERIES_SQL = r"""
WITH a AS (
  SELECT transaction_id, amount, count(*) AS n, min(loaded_at) AS lo, max(loaded_at) AS hi
  FROM bank_txns WHERE transaction_id IS NOT NULL GROUP BY 1, 2)
SELECT transaction_id, sum(n)::BIGINT AS n_deliveries, count(amount)::BIGINT AS n_amounts,
  min(lo) AS first_loaded_at, max(hi) AS last_loaded_at,
  arg_min_null(amount, lo) AS first_amount, arg_max_null(amount, hi) AS last_amount,
  arg_max_null(amount, hi) - arg_min_null(amount, lo) AS amount_change
FROM a GROUP BY transaction_id HAVING sum(n) > 1
"""

LANDING_LAG_PROFILE_SQL = r"""
WITH r AS (
  SELECT loaded_at::DATE AS day, (epoch_us(loaded_at) - epoch_us(txn_timestamp)) / 3.6e9 AS lag_hours
  FROM bank_txns WHERE loaded_at IS NOT NULL AND txn_timestamp IS NOT NULL)
SELECT day, count(*)::BIGINT AS n, quantile_cont(lag_hours, 0.5) AS median_hours,
  quantile_cont(lag_hours, 0.95) AS p95_hours, avg((lag_hours > 48)::INT::DOUBLE) AS late_share
FROM r GROUP BY day
"""

MONTHLY_TRANSACTION_COUNTS_SQL = r"""
WITH f AS (
  SELECT customer_id, count(transaction_id) AS txn_count,
    CASE WHEN min(txn_timestamp) IS NOT NULL
         THEN greatest(1.0, (date_sub('day', min(txn_timestamp), max(txn_timestamp)) + 1) / 30.0) END AS months_active
  FROM bank_txns WHERE customer_id IS NOT NULL GROUP BY 1),
m AS (
  SELECT customer_id, date_trunc('month', txn_timestamp)::DATE AS month, count(transaction_id)::BIGINT AS n_txns
  FROM bank_txns WHERE customer_id IS NOT NULL AND txn_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT m.customer_id, month, n_txns, txn_count / months_active AS txns_per_month
FROM m LEFT JOIN f USING (customer_id)
"""
