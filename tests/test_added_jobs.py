"""Re-delivery report, latest-delivery cleaning and landing lag profile."""

from __future__ import annotations

import pytest

from ledgerlens.plans import cleaning, features, prep
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", [
    ("posted_redeliveries", prep.POSTED_REDELIVERIES_SQL),
    ("landing_lag_profile", prep.LANDING_LAG_PROFILE_SQL),
    ("monthly_affordability", features.MONTHLY_AFFORDABILITY_SQL),
])
def test_matches_sql(spark, data_root, folder, name, sql):
    d = str(data_root / folder)
    assert_same(getattr(prep, name)(spark, d), d, sql, tol=1e-8)


def test_latest_posted_transactions(spark, data_root):
    d = str(data_root / "odd")
    got = cleaning.latest_posted_transactions(spark, d).toPandas()
    raw = duck(d, "SELECT * FROM bank_txns")
    keyed = raw[raw.transaction_id.notna()]
    assert len(got) == keyed.transaction_id.nunique() + int(raw.transaction_id.isna().sum())
    got_keyed = got[got.transaction_id.notna()].set_index("transaction_id")
    assert got_keyed.index.is_unique
    latest = keyed.sort_values("loaded_at").groupby("transaction_id").tail(1).set_index(
        "transaction_id")
    assert (got_keyed.loaded_at.sort_index() == latest.loaded_at.sort_index()).all()
