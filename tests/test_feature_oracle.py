"""Feature jobs agree with independent SQL over the stored tables."""

from __future__ import annotations

import pytest

from ledgerlens.plans import features as jobs
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_training_set_matches_sql(spark, data_root, folder):
    data_dir = str(data_root / folder)
    n = assert_same(jobs.training_rows(spark, data_dir), data_dir, jobs.TRAINING_SET_SQL)
    assert n > 0


def test_build_training_set_writes_table(spark, sf_small):
    out = jobs.build_training_set(spark, sf_small)
    assert out.columns[0] == "customer_id" and out.columns[-1] == "defaulted_within_90d"
    assert out.count() == jobs.training_rows(spark, sf_small).count()
