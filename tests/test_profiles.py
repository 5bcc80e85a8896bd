"""Profiles agree with SQL; approximate quantiles stay within their rank bound."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.plans import profiles
from tests.oracle import assert_same, duck

SQL_CASES = [
    ("describe_columns", profiles.DESCRIBE_COLUMNS_SQL),
    ("amount_stats", profiles.AMOUNT_STATS_SQL),
    ("transactions_per_customer", profiles.TRANSACTIONS_PER_CUSTOMER_SQL),
    ("transaction_summary", profiles.TRANSACTION_SUMMARY_SQL),
    ("label_summary", profiles.LABEL_SUMMARY_SQL),
    ("date_range", profiles.DATE_RANGE_SQL),
    ("credit_box_stats", profiles.CREDIT_BOX_STATS_SQL),
    ("rent_rate_by_class", profiles.RENT_RATE_BY_CLASS_SQL),
    ("class_distribution", profiles.CLASS_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", SQL_CASES)
def test_profile_matches_sql(spark, data_root, folder, name, sql):
    d = str(data_root / folder)
    assert_same(getattr(profiles, name)(spark, d), d, sql)


def test_table_overview(spark, sf_small):
    rows = profiles.table_overview(spark, sf_small).collect()
    tx = [r for r in rows if r.table_name == "transactions"]
    assert [r.column_name for r in sorted(tx, key=lambda r: r.position)][:4] == [
        "transaction_id", "customer_id", "txn_timestamp", "amount"]
    assert {r.data_type for r in tx if r.column_name == "amount"} == {"decimal(18,2)"}
    assert all(r.n_columns == 7 and r.n_rows > 0 for r in tx)


def test_preview_rows(spark, sf_small):
    got = profiles.preview_rows(spark, sf_small, n=5).collect()
    expected = duck(sf_small, "SELECT loaded_at FROM bank_txns ORDER BY loaded_at NULLS FIRST, "
                              "transaction_id NULLS FIRST LIMIT 5")
    assert [r.loaded_at for r in got] == [v.to_pydatetime() for v in expected.loaded_at]


def _within_rank(values: np.ndarray, got: float, p: float, tol: float = 0.01) -> bool:
    values = np.sort(values)
    n = len(values)
    if got not in set(values.tolist()):
        return False
    lo = np.searchsorted(values, got, side="left")
    hi = np.searchsorted(values, got, side="right") - 1
    # Ranks are 0-based positions; p * (n - 1) and p * n - 1 are both accepted
    # readings of "the exact rank", so allow one position of slack.
    target = p * (n - 1)
    return lo - tol * n - 1 <= target <= hi + tol * n + 1


def test_approx_amount_quantiles(spark, data_root):
    d = str(data_root / "sf0.01")
    out = profiles.approx_amount_quantiles(spark, d).collect()
    raw = duck(d, "SELECT date_trunc('month', txn_timestamp)::DATE AS m, amount::DOUBLE AS a "
                  "FROM bank_txns WHERE amount IS NOT NULL")
    for r in out:
        sel = raw[raw.m.isna()] if r.month is None else raw[raw.m == np.datetime64(r.month)]
        vals = sel.a.to_numpy()
        assert r.n == len(vals)
        for k, p in [("p01", .01), ("p25", .25), ("p50", .5), ("p75", .75), ("p99", .99)]:
            assert _within_rank(vals, r[k], p), (r.month, k)
