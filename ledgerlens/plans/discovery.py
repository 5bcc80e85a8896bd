"""Jobs that look for payments and phrases the fixed keyword sets do not name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import flag_phrases as FL
from ledgerlens.operators import recurring as RE
from ledgerlens.sources import tables


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's regular payments: payee, period, usual amount, next date, and whether they stopped."""
    return RE.recurring_payments(tables.read_bank_txns(spark, data_dir))


def find_flag_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates for new feature flags, with how strongly each goes together with default."""
    return FL.flag_phrases(tables.read_bank_txns(spark, data_dir), tables.read_credit_labels(spark, data_dir))


# Reference SQL (DuckDB) for recurring payments.
RECURRING_PAYMENTS_SQL = r"""
WITH spent AS (
  SELECT customer_id, txn_timestamp::DATE AS d, -amount::DOUBLE AS paid,
    array_to_string(list_filter(string_split(trim(regexp_replace(lower(coalesce(description, '')), '[^a-z]+', ' ', 'g')), ' '),
      lambda w: w NOT IN ('jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec')), ' ') AS payee
  FROM bank_txns WHERE customer_id IS NOT NULL AND txn_timestamp IS NOT NULL AND amount < 0),
days AS (SELECT DISTINCT customer_id, payee, d FROM spent WHERE payee <> ''),
gaps AS (SELECT *, d - lag(d) OVER (PARTITION BY customer_id, payee ORDER BY d) AS gap FROM days),
periods AS (SELECT customer_id, payee, count(*) AS n, median(gap)::DOUBLE AS p, min(d) AS a, max(d) AS z
  FROM gaps GROUP BY ALL HAVING count(*) >= 4 AND median(gap) >= 5),
regular AS (SELECT customer_id, payee FROM gaps JOIN periods USING (customer_id, payee) WHERE gap IS NOT NULL
  GROUP BY ALL HAVING 100 * count(*) FILTER (WHERE 5 * abs(gap - p) <= p OR 5 * abs(gap - 2 * p) <= p) >= 80 * count(*))
SELECT customer_id, payee, n AS n_payments, p AS period_days, median(paid) AS typical_amount, a AS first_date,
  z AS last_date, (z + floor(p)::INT)::DATE AS next_date,
  (SELECT max(txn_timestamp)::DATE FROM bank_txns) - z > 2 * p AS stopped
FROM regular JOIN periods USING (customer_id, payee) JOIN spent USING (customer_id, payee)
GROUP BY customer_id, payee, n, p, a, z
"""

# Reference SQL (DuckDB) for phrases that go together with default.
FLAG_PHRASES_SQL = r"""
WITH who AS (SELECT customer_id, min(defaulted_within_90d) AS y FROM credit_labels
  WHERE defaulted_within_90d IN (0, 1) AND customer_id IN (SELECT customer_id FROM bank_txns WHERE customer_id IS NOT NULL)
  GROUP BY 1 HAVING min(defaulted_within_90d) = max(defaulted_within_90d)),
texts AS (SELECT DISTINCT customer_id, y, string_split(c, ' ') AS w FROM (
  SELECT customer_id, trim(regexp_replace(lower(coalesce(description, '')), '[^a-z]+', ' ', 'g')) AS c FROM bank_txns)
  JOIN who USING (customer_id)
  WHERE c <> '' AND NOT regexp_matches(c, '(^| )(payroll|salary|dividend|dwp|payout|bonus|bet|casino|crypto|gambling|rent|mortgage|housing|council|netflix|amazon prime|hulu)( |$)')),
held AS (SELECT DISTINCT customer_id, y, array_to_string(w[i:i + k - 1], ' ') AS phrase
  FROM (SELECT *, unnest(range(1, len(w) + 1)) AS i FROM texts), range(1, 4) AS t(k) WHERE i + k - 1 <= len(w)),
cells AS (SELECT phrase, count(*) AS h, sum(y) AS b, (SELECT count(*) FROM who) AS n, (SELECT sum(y) FROM who) AS t
  FROM held GROUP BY phrase)
SELECT phrase, h AS n_customers, b::BIGINT AS n_defaulted, b / h AS default_rate,
  CASE WHEN n > h THEN (t - b) / (n - h) END AS other_rate,
  2 * (CASE WHEN b > 0 THEN b * ln(b * n / (h * t)) ELSE 0 END
    + CASE WHEN h > b THEN (h - b) * ln((h - b) * n / (h * (n - t))) ELSE 0 END
    + CASE WHEN t > b THEN (t - b) * ln((t - b) * n / ((n - h) * t)) ELSE 0 END
    + CASE WHEN n - h - t + b > 0 THEN (n - h - t + b) * ln((n - h - t + b) * n / ((n - h) * (n - t))) ELSE 0 END) AS score
FROM cells WHERE 100 * h >= n
"""
