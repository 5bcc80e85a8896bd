"""Per-feature and simple cleaning queries agree with their reference SQL."""

from __future__ import annotations

import pytest

from ledgerlens.plans import cleaning, features, prep
from tests.oracle import assert_same

CASES = [
    (features, "customer_base_aggregates", features.CUSTOMER_BASE_AGGREGATES_SQL),
    (features, "credit_recency", features.CREDIT_RECENCY_SQL),
    (features, "recent_credit_30d", features.RECENT_CREDIT_30D_SQL),
    (features, "income_stability", features.INCOME_STABILITY_SQL),
    (features, "salary_consistency", features.SALARY_CONSISTENCY_SQL),
    (features, "spending_flags", features.SPENDING_FLAGS_SQL),
    (features, "monthly_salary_months", features.MONTHLY_SALARY_MONTHS_SQL),
    (features, "dataset_time_bounds", features.DATASET_TIME_BOUNDS_SQL),
    (features, "clean_descriptions", features.CLEAN_DESCRIPTIONS_SQL),
    (features, "tag_keyword_sets", features.TAG_KEYWORD_SETS_SQL),
    (cleaning, "drop_incomplete_rows", cleaning.DROP_INCOMPLETE_ROWS_SQL),
    (cleaning, "infer_type_from_sign", cleaning.INFER_TYPE_FROM_SIGN_SQL),
    (cleaning, "impute_descriptions", cleaning.IMPUTE_DESCRIPTIONS_SQL),
    (cleaning, "latest_posted_transactions", cleaning.LATEST_POSTED_TRANSACTIONS_SQL),
    (prep, "monthly_transaction_counts", prep.MONTHLY_TRANSACTION_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, data_root, folder, module, name, sql):
    d = str(data_root / folder)
    assert_same(getattr(module, name)(spark, d), d, sql)
